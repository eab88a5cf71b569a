"""Problematic-region catalogue: building it from browser tracks and selecting from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvloom.functions import genomic as G
from cnvloom.operators import intervals as I

REGION_COLUMNS = ["Chr", "Start", "End", "Region", "GenomeVersion"]

# Major histocompatibility complex on chr6, added whole to the problematic regions.
MHC = {"GRCh38": ("chr6", 28510120, 33480577), "GRCh37": ("chr6", 28477797, 33448354)}

# Pseudoautosomal regions and the X-transposed region on chrX, appended as their own labels.
FIXED_CHRX = {
    "GRCh38": [("PAR1", 10001, 2781479), ("PAR2", 155701383, 156030895), ("XTR", 89140845, 93328068)],
    "GRCh37": [("PAR1", 60001, 2699520), ("PAR2", 154931044, 155260560), ("XTR", 88395845, 92583067)],
}

# Tracks whose rows enter the catalogue unmerged and unfiltered.
OTHER_PROBLEM_TRACKS = ["exclusion_list", "low_mappability", "false_duplication"]


def _track_rows(tracks: DataFrame, track: str) -> DataFrame:
    return tracks.filter(F.col("track") == track)


def _label(df: DataFrame, region: str) -> DataFrame:
    return df.select("Chr", "Start", "End", F.lit(region).alias("Region"),
                     F.col("build").alias("GenomeVersion"))


def _as_intervals(df: DataFrame) -> DataFrame:
    return df.select("build", F.col("chrom").alias("Chr"), F.col("chromStart").alias("Start"),
                     F.col("chromEnd").alias("End"))


def segdup_regions(tracks: DataFrame) -> DataFrame:
    """Segmental duplications merged per build and contig, then kept on canonical contigs."""
    merged = I.merge_intervals(_as_intervals(_track_rows(tracks, "segdups")), ["build", "Chr"])
    return _label(merged.filter(G.is_canonical("Chr")), "segmentaldup")


def centromere_regions(tracks: DataFrame) -> DataFrame:
    """``acen`` bands on canonical contigs, merged per build and contig."""
    bands = _track_rows(tracks, "cytoband").filter(
        (F.col("gieStain") == "acen") & G.is_canonical("chrom"))
    return _label(I.merge_intervals(_as_intervals(bands), ["build", "Chr"]), "centromere")


def telomere_regions(tracks: DataFrame) -> DataFrame:
    """Telomere gaps on any contig, unmerged, repeats kept."""
    gaps = _track_rows(tracks, "gap").filter(F.col("type") == "telomere")
    return _label(_as_intervals(gaps), "telomere")


def problem_track_union(tracks: DataFrame) -> DataFrame:
    """Exclusion-list, low-mappability and false-duplication rows as problematic regions."""
    rows = tracks.filter(F.col("track").isin(OTHER_PROBLEM_TRACKS))
    return _label(_as_intervals(rows), "problematic_regions")


def fixed_intervals(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """(MHC rows per build, PAR/XTR rows per build) as small constant tables."""
    mhc = spark.createDataFrame(
        [(c, s, e, "problematic_regions", b) for b, (c, s, e) in MHC.items()],
        "Chr string, Start bigint, End bigint, Region string, GenomeVersion string")
    chrx = spark.createDataFrame(
        [("chrX", s, e, r, b) for b, rows in FIXED_CHRX.items() for (r, s, e) in rows],
        "Chr string, Start bigint, End bigint, Region string, GenomeVersion string")
    return mhc, chrx


def region_catalog(spark: SparkSession, tracks: DataFrame) -> DataFrame:
    """Problematic-region catalogue for both builds.

    Segdups, centromeres, telomeres, the other problem tracks and the MHC are
    merged per build and contig into ``problematic_regions``; the PAR and XTR
    intervals are appended with their own labels. Every row carries its own build.
    """
    mhc, chrx = fixed_intervals(spark)
    parts = (segdup_regions(tracks).unionByName(centromere_regions(tracks))
             .unionByName(telomere_regions(tracks)).unionByName(problem_track_union(tracks))
             .unionByName(mhc))
    merged = I.merge_intervals(parts.select("GenomeVersion", "Chr", "Start", "End"),
                               ["GenomeVersion", "Chr"])
    problem = merged.select("Chr", "Start", "End", F.lit("problematic_regions").alias("Region"),
                            "GenomeVersion")
    return problem.unionByName(chrx)


def merged_problem_regions(regions: DataFrame, label: str = "problematic_regions") -> DataFrame:
    """Disjoint islands of one region label per build and canonical contig."""
    sel = regions.filter((F.col("Region") == label) & G.is_canonical("Chr")).select(
        "GenomeVersion", "Chr", "Start", "End")
    return I.merge_intervals(sel, ["GenomeVersion", "Chr"])


def build_islands(regions: DataFrame, build: str, label: str = "problematic_regions") -> DataFrame:
    """``Chr, region_start, region_end`` islands of one label and build."""
    one = regions.filter(F.col("GenomeVersion") == build)
    m = merged_problem_regions(one, label)
    return m.select("Chr", F.col("Start").alias("region_start"), F.col("End").alias("region_end"))


def named_coverage(variants: DataFrame, regions: DataFrame) -> DataFrame:
    """``CNV_ID, region_set, Overlap`` for every variant and every set of ``regions(region_set, Chr, Start, End)``.

    Overlapping and touching intervals of a set are merged first; sets are whatever names
    the table holds, and a set that a variant does not touch gives 0.
    """
    islands = I.merge_intervals(regions, ["region_set", "Chr"]).select(
        "region_set", "Chr", F.col("Start").alias("region_start"), F.col("End").alias("region_end"))
    # One row holds the names of all sets.
    names = regions.agg(F.collect_set("region_set").alias("names"), F.lit(1).alias("one"))
    every = variants.withColumn("one", F.lit(1)).join(F.broadcast(names), "one").withColumn("region_set", F.explode("names"))
    length = (F.col("End") - F.col("Start") + 1).cast("double")
    return I.with_covered_length(every, islands, ["region_set", "Chr"], "shared").select(
        "CNV_ID", "region_set", (F.col("shared") / length).alias("Overlap"))
