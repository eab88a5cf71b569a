"""Gene sets of curated recurrent-CNV loci: the genes each locus mostly deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.functions import genomic as G
from cnvloom.operators import intervals as I

BUILDS = ("GRCh37", "GRCh38")
BUILD_SUFFIX = {"GRCh37": "37", "GRCh38": "38"}
MIN_TRANSCRIPT_COVER_PCT = 50
MAX_PROBLEM_FRACTION = 0.5


def parse_loci(loci: DataFrame) -> DataFrame:
    """``rCNV_ID`` plus typed ``Chr37, Start37, End37, Chr38, Start38, End38``; repeats kept."""
    cols = ["rCNV_ID"]
    for b in BUILDS:
        c, s, e = G.parse_locus(b)
        sfx = BUILD_SUFFIX[b]
        cols += [c.alias(f"Chr{sfx}"), s.alias(f"Start{sfx}"), e.alias(f"End{sfx}")]
    return loci.select(*cols)


def loci_long(parsed: DataFrame) -> DataFrame:
    """One row per locus and build with a parsed interval: ``rCNV_ID, build, Chr, Start, End``."""
    parts = []
    for b in BUILDS:
        sfx = BUILD_SUFFIX[b]
        parts.append(parsed.select("rCNV_ID", F.lit(b).alias("build"),
                                   F.col(f"Chr{sfx}").alias("Chr"), F.col(f"Start{sfx}").alias("Start"),
                                   F.col(f"End{sfx}").alias("End")))
    out = parts[0].unionByName(parts[1])
    return out.filter(F.col("Chr").isNotNull())


def locus_candidates(loci: DataFrame, features: DataFrame,
                     min_pct: float = MIN_TRANSCRIPT_COVER_PCT) -> DataFrame:
    """Canonical protein-coding transcripts covered over ``min_pct`` percent by a locus.

    One row per distinct ``(rCNV_ID, build, Transcript_ID)`` with the greatest
    ``OverlapPC`` when a locus ID is listed more than once.
    """
    tx = features.filter((F.col("feature") == "transcript") & F.col("canonical")
                         & (F.col("transcript_biotype") == "protein_coding")).select(
        "build", "Chr", F.col("start").alias("tStart"), F.col("end").alias("tEnd"),
        F.col("transcript_id").alias("Transcript_ID"), F.col("gene_id").alias("Gene_ID"))
    pairs = I.overlap_pairs(loci.select("rCNV_ID", "build", "Chr", "Start", "End"), tx,
                            ["build", "Chr"], ("Start", "End"), ("tStart", "tEnd"))
    shared = I.closed_share(F.col("Start"), F.col("End"), F.col("tStart"), F.col("tEnd"))
    pct = F.lit(100.0) * shared / (F.col("tEnd") - F.col("tStart") + 1)
    hits = pairs.withColumn("OverlapPC", pct).filter(F.col("OverlapPC") > min_pct)
    return (hits.groupBy("rCNV_ID", "build", "Transcript_ID")
            .agg(F.first("Gene_ID").alias("Gene_ID"), F.first("Chr").alias("Chr"),
                 F.first("tStart").alias("Start"), F.first("tEnd").alias("Stop"),
                 F.max("OverlapPC").alias("OverlapPC"))
            .select("rCNV_ID", "build", "Transcript_ID", "Gene_ID", "Chr",
                    F.col("Start").cast("bigint"), F.col("Stop").cast("bigint"), "OverlapPC"))


def transcript_match_audit(candidates: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Per build: distinct candidates, those in the transcript catalogue and those not.

    ``catalogs`` holds ``build, Transcript_ID`` of every build's catalogue.
    """
    c = candidates.select("build", "Transcript_ID").distinct()
    known = catalogs.select("build", "Transcript_ID").distinct().withColumn("_hit", F.lit(1))
    j = c.join(known, on=["build", "Transcript_ID"], how="left")
    return (j.groupBy("build").agg(F.count(F.lit(1)).alias("total"),
                                   F.count("_hit").alias("matched"))
            .withColumn("unmatched", F.col("total") - F.col("matched"))
            .select("build", F.col("total").cast("bigint"), F.col("matched").cast("bigint"),
                    F.col("unmatched").cast("bigint")))


def drop_problematic(candidates: DataFrame, islands: DataFrame,
                     max_fraction: float = MAX_PROBLEM_FRACTION) -> DataFrame:
    """Keep candidates whose legacy problematic coverage is below ``max_fraction``.

    ``islands`` has ``build, Chr, region_start, region_end`` (Chr with 'chr').
    """
    items = (candidates.select("build", "Transcript_ID", "Chr", "Start", "Stop").distinct()
             .withColumn("_chr", F.concat(F.lit("chr"), F.col("Chr"))))
    isl = islands.select("build", F.col("Chr").alias("_chr"), "region_start", "region_end")
    length = F.col("Stop") - F.col("Start") + 1
    cov = I.with_covered_length(items, isl, ["build", "_chr"], "_shared", end="Stop").select(
        "build", "Transcript_ID", (F.col("_shared") / length).alias("_cov"))
    return (candidates.join(cov, on=["build", "Transcript_ID"], how="left")
            .filter(F.col("_cov") < max_fraction).drop("_cov"))


def collapse_gene_sets(parsed: DataFrame, kept: DataFrame) -> DataFrame:
    """One row per rCNV_ID with a non-empty set in both builds, genes sorted and comma-joined."""
    sets = (kept.groupBy("rCNV_ID", "build")
            .agg(F.array_join(F.array_sort(F.collect_set("Gene_ID")), ",").alias("geneset"))
            .filter(F.col("geneset") != ""))
    wide = (sets.groupBy("rCNV_ID").pivot("build", list(BUILDS)).agg(F.first("geneset"))
            .withColumnRenamed("GRCh37", "geneset_GRCh37")
            .withColumnRenamed("GRCh38", "geneset_GRCh38")
            .filter(F.col("geneset_GRCh37").isNotNull() & F.col("geneset_GRCh38").isNotNull()))
    text = []
    for b in BUILDS:
        sfx = BUILD_SUFFIX[b]
        locus = F.concat(F.col(f"Chr{sfx}"), F.lit(":"), F.col(f"Start{sfx}").cast("string"),
                         F.lit("-"), F.col(f"End{sfx}").cast("string"))
        text.append(F.min(locus).alias(b))
    loci_text = parsed.groupBy("rCNV_ID").agg(*text)
    return wide.join(loci_text, on="rCNV_ID", how="left").select(
        "rCNV_ID", "GRCh37", "GRCh38", "geneset_GRCh37", "geneset_GRCh38")
