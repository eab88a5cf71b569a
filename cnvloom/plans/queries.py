"""One function per named query: ``fn(spark, data_dir) -> DataFrame``.

Each reads the cohort tables in ``data_dir`` and returns a lazy DataFrame.
Queries whose job includes writing tables (cnvDB, geneDB, quarantine, exports)
write them under ``out_dir`` (default: a fresh folder under the session's
checkpoint root) and return the written table read back, which also cuts the
lineage for whoever consumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvloom.functions import genomic as G
from cnvloom.operators import calls as C
from cnvloom.operators import clusters as CL
from cnvloom.operators import consequences as CQ
from cnvloom.operators import genes as GN
from cnvloom.operators import genesets as D
from cnvloom.operators import intervals as I
from cnvloom.operators import model as M
from cnvloom.operators import population as P
from cnvloom.operators import profile as PR
from cnvloom.operators import recurrent as R
from cnvloom.operators import regions as RG
from cnvloom.operators import skew as SK
from cnvloom.operators import transcripts as TX
from cnvloom.plans.cohort import Cohort
from cnvloom.session import materialize, new_work_dir
from cnvloom.sources import io


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, name)


# ---- calls -------------------------------------------------------------------

def clean_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated, normalized calls; failing rows are written to the quarantine table."""
    co = Cohort(spark, data_dir)
    out = _out(spark, out_dir, "clean_calls")
    io.write_parquet(co.rejected, f"{out}/quarantine")
    return co.clean


def rejected_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing call row, unchanged, with the first rule it breaks."""
    return Cohort(spark, data_dir).rejected


def unique_variants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct variants with call and sample counts; exported as sorted tab text."""
    co = Cohort(spark, data_dir)
    out = _out(spark, out_dir, "unique_variants")
    path = io.write_parquet(co.variants, f"{out}/unique_variants.parquet")
    variants = spark.read.parquet(path)
    export = variants.select(*C.VARIANT_KEY, "Strand").orderBy("Chr", "Start", "End")
    io.write_tsv(export, f"{out}/unique_variants.bed", header=False)
    return variants


def repeated_call_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows that occur more than once verbatim, with their copy count."""
    return C.repeated_rows(Cohort(spark, data_dir).raw_calls)


# ---- regions and coverage ----------------------------------------------------

def merged_problem_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.merged_problem_regions(Cohort(spark, data_dir).regions)


def variant_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    co = Cohort(spark, data_dir)
    cov = C.variant_coverage(co.variants, co.islands())
    return cov.select(G.variant_id().alias("CNV_ID"), "problematic_regions_Overlap")


def region_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    co = Cohort(spark, data_dir)
    v = co.variants.select("CNV_ID", *C.VARIANT_KEY)
    pairs = I.region_overlap_pairs(v, co.islands(), ["CNV_ID"])
    return v.join(pairs, on="CNV_ID", how="left").select(
        "CNV_ID", "Chr", "Start", "End", "region_start", "region_end",
        F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"))


REGION_SETS = ["problematic_regions", "PAR1", "PAR2", "XTR"]


def multi_region_coverage(spark: SparkSession, data_dir: str, build: str = "GRCh38") -> DataFrame:
    """Coverage of each variant by every named region set of a build, one column per set."""
    co = Cohort(spark, data_dir, build)
    sel = co.regions.filter((F.col("GenomeVersion") == build) & F.col("Region").isin(REGION_SETS)
                            & G.is_canonical("Chr"))
    islands = I.merge_intervals(sel.select(F.col("Region").alias("set"), "Chr", "Start", "End"),
                                ["set", "Chr"])
    isl = islands.select("set", "Chr", F.col("Start").alias("region_start"),
                         F.col("End").alias("region_end"))
    v = co.variants.select("CNV_ID", *C.VARIANT_KEY)
    return I.multi_coverage(v, isl, ["CNV_ID"], REGION_SETS).select(
        "CNV_ID", *[f"{s}_Overlap" for s in REGION_SETS])


def named_region_coverage(spark: SparkSession, data_dir: str, region_files: dict[str, str]) -> DataFrame:
    """Coverage of each variant by the region sets in ``region_files``: names with interval files."""
    variants = Cohort(spark, data_dir).variants.select("CNV_ID", *C.VARIANT_KEY)
    return RG.named_coverage(variants, io.read_region_sets(spark, region_files))


# ---- gene models and transcripts ----------------------------------------------

def gtf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cohort(spark, data_dir).features


def transcript_problem_overlap(spark: SparkSession, data_dir: str, build: str = "GRCh38") -> DataFrame:
    co = Cohort(spark, data_dir, build)
    return co.catalog(build).select("Transcript_ID", "Transcript_problematic_regions_Overlap")


def transcript_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    h = Cohort(spark, data_dir).hits
    return h.select("CNV_ID", "Transcript_ID", "Gene_ID", "Gene_Name", "BIOTYPE", "CANONICAL",
                    "MANE", "Strand", "overlap_bp", "OverlapPC")


def exon_intron_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cohort(spark, data_dir).exon_ranges


def consequence_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cohort(spark, data_dir).consequences


def native_exonic_gene_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    co = Cohort(spark, data_dir)
    return TX.native_exonic_gene_hits(co.hits, co.exon_ranges)


def gene_db_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """geneDB computed from calls, gene models and population sites, no annotator needed."""
    return Cohort(spark, data_dir).native_gene_db


# ---- population sites ---------------------------------------------------------

def sv_sites_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cohort(spark, data_dir).sites


def reciprocal_frequency_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cohort(spark, data_dir).matches


def variant_max_population_af(spark: SparkSession, data_dir: str) -> DataFrame:
    co = Cohort(spark, data_dir)
    return P.variant_max_af(co.variants, co.matches)


# ---- gene table -------------------------------------------------------------------

def annotation_table_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cohort(spark, data_dir).annotations


def gene_db_from_annotations(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    co = Cohort(spark, data_dir)
    out = _out(spark, out_dir, "cohort")
    path = io.write_parquet(co.gene_db, f"{out}/geneDB.parquet")
    return spark.read.parquet(path)


def annotation_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Agreement of annotator rows with computed hits; pairs per status go to a tab file."""
    co = Cohort(spark, data_dir)
    out = _out(spark, out_dir, "comparison")
    path = io.write_parquet(GN.compare_annotations(co.annotations, co.hits, co.exon_ranges), f"{out}/comparison.parquet")
    compared = spark.read.parquet(path)
    io.write_tsv(compared.groupBy("status").count(), f"{out}/pairs_per_status.tsv", single_file=True)
    return compared


def variant_consequence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most severe consequence of each annotated variant, overall and on canonical transcripts."""
    return CQ.most_severe_consequence(Cohort(spark, data_dir).gene_db)


# ---- recurrent CNVs ---------------------------------------------------------------

def gene_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cohort(spark, data_dir).members


def gene_set_full_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cohort(spark, data_dir).full_matches


def recurrent_flagging(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       build: str = "GRCh38") -> DataFrame:
    """Flagged cnvDB written as Parquet, with per-set sample counts as tab text."""
    co = Cohort(spark, data_dir, build)
    out = _out(spark, out_dir, "cohort")
    path = io.write_parquet(co.flagged, f"{out}/cnvDB_rCNV.parquet")
    flagged = spark.read.parquet(path)
    io.write_tsv(R.recurrent_sample_counts(flagged, co.gene_sets), f"{out}/rCNV_counts.tsv",
                 header=True, single_file=True)
    return flagged


def recurrent_sample_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Carriers of every recurrent CNV, computed once and also written as tab text."""
    co = Cohort(spark, data_dir)
    calls, counts = co.clean.select("CNV_ID", "SampleID"), co.variants.select("CNV_ID", "n_calls")
    carriers = (SK.salted_join(calls, R.recurrent_labels(co.full_matches), ["CNV_ID"], counts, "n_calls", "inner")
                .select("rCNV_ID", "SampleID").distinct())
    out = _out(spark, out_dir, "cohort")
    path = io.write_parquet(R.recurrent_sample_counts(carriers, co.gene_sets), f"{out}/rCNV_counts.parquet")
    counts = spark.read.parquet(path).orderBy("rCNV_ID")
    io.write_tsv(counts, f"{out}/rCNV_counts.tsv", header=True, single_file=True)
    return counts


def sample_rcnv_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sample_carriers(Cohort(spark, data_dir).flagged)


# ---- burden -------------------------------------------------------------------------


def cnv_most_constrained_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    g = Cohort(spark, data_dir).gene_db.filter((F.col("Exon_Overlap") > 0) & F.col("CANONICAL"))
    best = F.min(F.when(F.col("LOEUF").isNotNull(),
                        F.struct(F.col("LOEUF"), F.col("Gene_ID").isNull(), F.col("Gene_ID"))))
    agg = g.groupBy("CNV_ID").agg(F.countDistinct("Gene_ID").alias("n_genes"), best.alias("b"))
    return agg.select("CNV_ID", F.col("n_genes").cast("bigint"),
                      F.col("b.LOEUF").alias("min_loeuf"), F.col("b.Gene_ID").alias("Gene_ID"))


# ---- profiles -------------------------------------------------------------------------

def _profiled(co: Cohort, kind: str) -> dict[str, DataFrame]:
    """The columns of one kind of cnvDB and geneDB, written once for profiles that read them repeatedly."""
    tables = {"cnvDB": co.flagged, "geneDB": co.gene_db}
    return {name: materialize(df.select(*[f.name for f in df.schema.fields if PR.column_kind(f.dataType) == kind]))
            for name, df in tables.items()}


def column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    co = Cohort(spark, data_dir)
    return PR.column_ranges(co.flagged, "cnvDB").unionByName(PR.column_ranges(co.gene_db, "geneDB"))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _profiled(Cohort(spark, data_dir), "numeric")
    return PR.union_all([PR.numeric_histograms(df, name, PR.column_ranges(df, name)) for name, df in tables.items()])


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _profiled(Cohort(spark, data_dir), "categorical")
    return PR.union_all([PR.top_values(df, name) for name, df in tables.items()])


def output_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All three profiles of cnvDB and geneDB in one long table, tagged by ``profile``.

    The two tables are written once and profiled from the written copies, so
    the three profiles do not recompute the joins behind them.
    """
    co = Cohort(spark, data_dir)
    out = _out(spark, out_dir, "profiles")
    cnv = spark.read.parquet(io.write_parquet(co.flagged, f"{out}/cnvDB_rCNV.parquet"))
    gene = spark.read.parquet(io.write_parquet(co.gene_db, f"{out}/geneDB.parquet"))
    p = PR.profile_tables({"cnvDB": cnv, "geneDB": gene})
    return (p["column_ranges"].withColumn("profile", F.lit("column_ranges"))
            .unionByName(p["numeric_histograms"].withColumn("profile", F.lit("numeric_histograms")),
                         allowMissingColumns=True)
            .unionByName(p["top_values"].withColumn("profile", F.lit("top_values")),
                         allowMissingColumns=True))


# ---- region catalogue -----------------------------------------------------------------

def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Cohort(spark, data_dir).table("region_tracks")


def segdup_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.segdup_regions(_tracks(spark, data_dir))


def centromere_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.centromere_regions(_tracks(spark, data_dir))


def telomere_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.telomere_regions(_tracks(spark, data_dir))


def problem_track_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.problem_track_union(_tracks(spark, data_dir))


def region_catalog_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    catalog = RG.region_catalog(spark, _tracks(spark, data_dir))
    out = _out(spark, out_dir, "regions")
    path = io.write_parquet(catalog, f"{out}/genome_regions.parquet")
    written = spark.read.parquet(path)
    io.write_tsv(written.orderBy("GenomeVersion", "Chr", "Start"), f"{out}/genome_regions.tsv",
                 header=True, single_file=True)
    return written


# ---- gene-set construction ------------------------------------------------------------

def rcnv_loci_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.parse_loci(Cohort(spark, data_dir).table("rcnv_loci"))


def _candidates(co: Cohort) -> DataFrame:
    parsed = D.parse_loci(co.table("rcnv_loci"))
    return D.locus_candidates(D.loci_long(parsed), co.features)


def locus_gene_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _candidates(Cohort(spark, data_dir))


def _all_catalogs(co: Cohort) -> DataFrame:
    return (co.features.filter(F.col("feature") == "transcript")
            .select("build", F.col("transcript_id").alias("Transcript_ID")))


def transcript_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    co = Cohort(spark, data_dir)
    return D.transcript_match_audit(_candidates(co), _all_catalogs(co))


def gene_set_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gene sets of the curated loci in both builds, written as tab text with an audit."""
    co = Cohort(spark, data_dir)
    parsed = D.parse_loci(co.table("rcnv_loci"))
    cands = D.locus_candidates(D.loci_long(parsed), co.features)
    islands = RG.merged_problem_regions(co.regions).select(
        F.col("GenomeVersion").alias("build"), "Chr", F.col("Start").alias("region_start"),
        F.col("End").alias("region_end"))
    kept = D.drop_problematic(cands, islands)
    sets = D.collapse_gene_sets(parsed, kept)
    out = _out(spark, out_dir, "gene_sets")
    io.write_tsv(D.transcript_match_audit(cands, _all_catalogs(co)), f"{out}/transcript_audit.tsv",
                 header=True, single_file=True)
    path = io.write_parquet(sets, f"{out}/gene_sets.parquet")
    written = spark.read.parquet(path)
    io.write_tsv(written.orderBy("rCNV_ID"), f"{out}/gene_sets.tsv", header=True, single_file=True)
    return written


# ---- clusters, model and the whole run ------------------------------------------------

def cnv_region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of unique variants under 50% reciprocal overlap."""
    return CL.variant_clusters(Cohort(spark, data_dir).variants)


def call_support_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probability that a second caller confirms each call."""
    return M.call_support_scores(Cohort(spark, data_dir).cnv_db)
