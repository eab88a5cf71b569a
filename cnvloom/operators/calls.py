"""Call validation, the unique-variant table and the call-level variant table (cnvDB)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.functions import genomic as G
from cnvloom.operators import intervals as I
from cnvloom.operators import skew as SK
from cnvloom.session import materialize

VARIANT_KEY = ["Chr", "Start", "End", "Type"]

# Validation rules, checked in this order; a row is rejected for the first it breaks.
REJECT_REASONS = ["missing_coordinate", "bad_coordinates", "bad_contig", "bad_type"]


def _reject_reason():
    chr_n = G.normalize_chr("Chr")
    type_n = G.normalize_type("Type")
    return (F.when(F.col("Start").isNull() | F.col("End").isNull(), F.lit("missing_coordinate"))
            .when((F.col("Start") < 1) | (F.col("Start") > F.col("End")), F.lit("bad_coordinates"))
            .when(~F.coalesce(chr_n.isin(G.CANONICAL_CONTIGS), F.lit(False)), F.lit("bad_contig"))
            .when(~F.coalesce(type_n.isin(G.VARIANT_TYPES), F.lit(False)), F.lit("bad_type")))


def with_reject_reason(calls: DataFrame) -> DataFrame:
    return calls.withColumn("reason", _reject_reason())


def clean_calls(calls: DataFrame) -> DataFrame:
    """Calls passing validation, normalized, with ``CNV_ID`` first; repeats kept.

    ``Chr`` becomes ``chr`` + upper-cased contig, ``Type`` is trimmed and
    upper-cased; ``SampleID`` and the other columns are untouched.
    """
    passed = calls.filter(_reject_reason().isNull())
    normalized = (passed.withColumn("Chr", G.normalize_chr("Chr"))
                  .withColumn("Type", G.normalize_type("Type")))
    rest = [c for c in calls.columns if c not in ("SampleID", "Chr", "Start", "End", "Type")]
    return normalized.select(G.variant_id().alias("CNV_ID"), "SampleID", *VARIANT_KEY, *rest)


def rejected_calls(calls: DataFrame) -> DataFrame:
    """Quarantine: failing rows unchanged, with the first rule each one breaks."""
    return with_reject_reason(calls).filter(F.col("reason").isNotNull())


def unique_variants(clean: DataFrame) -> DataFrame:
    """One row per distinct ``(Chr, Start, End, Type)`` with call and sample counts.

    The distinct sample count is planned as a two-level aggregate (first on the
    variant and sample, then on the variant), so a variant carried by a third of
    the cohort is still spread over many tasks.
    """
    return (clean.groupBy(*VARIANT_KEY)
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.countDistinct("SampleID").alias("n_samples"))
            .select(*VARIANT_KEY, F.lit(".").alias("Strand"), G.variant_id().alias("CNV_ID"),
                    "n_calls", "n_samples"))


def repeated_rows(calls: DataFrame) -> DataFrame:
    """Rows that occur more than once verbatim (nulls compare equal), with their copy count."""
    cols = calls.columns
    return (calls.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def variant_coverage(variants: DataFrame, islands: DataFrame,
                     out_col: str = "problematic_regions_Overlap",
                     bin_size: int = I.DEFAULT_BIN) -> DataFrame:
    """``(variant key, out_col)`` for each distinct variant, legacy convention."""
    keys = variants.select(*VARIANT_KEY).distinct()
    return I.coverage_fraction(keys, islands, VARIANT_KEY, out_col, bin_size=bin_size)


def build_cnv_db(clean: DataFrame, islands: DataFrame, bin_size: int = I.DEFAULT_BIN,
                 rows_per_salt: int = SK.ROWS_PER_SALT) -> DataFrame:
    """Every valid call with the problematic-region fraction of its variant.

    Coverage is computed once per distinct variant and joined back on the typed
    key; repeated calls stay, so the row count equals the valid-call count. The
    join back is salted, so a variant carried by a large share of the cohort is
    spread over several tasks instead of one.
    """
    counts = materialize(clean.groupBy(*VARIANT_KEY).agg(F.count(F.lit(1)).alias("_n")))
    cov = I.coverage_fraction(counts, islands, VARIANT_KEY, "problematic_regions_Overlap",
                              bin_size=bin_size)
    joined = SK.salted_join(clean, cov.drop("_n"), VARIANT_KEY, counts, "_n", "left",
                            rows_per_salt)
    return joined.select(*clean.columns, F.coalesce("problematic_regions_Overlap", F.lit(0.0))
                         .alias("problematic_regions_Overlap"))


def check_build(build: str) -> str:
    if build not in G.GENOME_BUILDS:
        raise ValueError(f"genome build must be one of {G.GENOME_BUILDS}, got {build!r}")
    return build
