"""Recurrent CNVs: which curated gene set a variant fully hits (relational division)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvloom.functions import genomic as G
from cnvloom.operators import skew as SK


def exonic_canonical_hits(gene_db: DataFrame) -> DataFrame:
    """Distinct ``(CNV_ID, Gene_ID)`` with an exon hit on a canonical transcript, and the type."""
    return (gene_db.filter((F.col("Exon_Overlap") > 0) & F.col("CANONICAL"))
            .select("CNV_ID", "Gene_ID", F.col("Allele").alias("Type"))
            .filter(F.col("Gene_ID").isNotNull())
            .groupBy("CNV_ID", "Gene_ID").agg(F.min("Type").alias("Type")))


def gene_set_members(gene_sets: DataFrame, builds: tuple[str, ...] = ("GRCh37", "GRCh38")) -> DataFrame:
    """``rCNV_ID, build, Gene_ID, set_size``: trimmed, non-empty, distinct members."""
    parts = []
    for b in builds:
        parts.append(gene_sets.select(
            "rCNV_ID", F.lit(b).alias("build"),
            F.explode(F.split(F.col(f"geneset_{b}"), ",")).alias("Gene_ID")))
    exploded = parts[0]
    for p in parts[1:]:
        exploded = exploded.unionByName(p)
    members = (exploded.withColumn("Gene_ID", G.strip_ws("Gene_ID"))
               .filter(F.col("Gene_ID") != "").distinct())
    sizes = members.groupBy("rCNV_ID", "build").agg(F.count(F.lit(1)).alias("set_size"))
    return members.join(sizes, on=["rCNV_ID", "build"]).select(
        "rCNV_ID", "build", "Gene_ID", F.col("set_size").cast("bigint"))


def full_matches(hits: DataFrame, members: DataFrame, build: str = "GRCh38") -> DataFrame:
    """Largest gene set each variant fully hits (ties to the smallest ID), with match sizes.

    ``hits`` are exonic canonical hits; only genes belonging to some set are
    used. Output: ``CNV_ID, rCNV_ID, Type, matched_genes, total_genes_per_CNV,
    recurrent_total_genes``.
    """
    m = members.filter(F.col("build") == build).select("rCNV_ID", "Gene_ID", "set_size")
    set_genes = m.select("Gene_ID").distinct()
    h = hits.join(set_genes, on="Gene_ID", how="left_semi")
    per_cnv = h.groupBy("CNV_ID").agg(F.countDistinct("Gene_ID").alias("total_genes_per_CNV"),
                                      F.min("Type").alias("Type"))
    counts = (h.join(m, on="Gene_ID", how="inner")
              .groupBy("CNV_ID", "rCNV_ID")
              .agg(F.countDistinct("Gene_ID").alias("matched_genes"),
                   F.first("set_size").alias("recurrent_total_genes")))
    full = counts.filter(F.col("matched_genes") == F.col("recurrent_total_genes"))
    best = Window.partitionBy("CNV_ID").orderBy(F.desc("recurrent_total_genes"), F.asc("rCNV_ID"))
    top = full.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") == 1).drop("_r")
    return top.join(per_cnv, on="CNV_ID").select(
        "CNV_ID", "rCNV_ID", "Type", F.col("matched_genes").cast("bigint"),
        F.col("total_genes_per_CNV").cast("bigint"),
        F.col("recurrent_total_genes").cast("bigint"))


def recurrent_labels(matches: DataFrame) -> DataFrame:
    """``CNV_ID, rCNV_ID`` where the label is ``<set>_<type in lower case>``."""
    return matches.select("CNV_ID", F.concat(F.col("rCNV_ID"), F.lit("_"),
                                             F.lower(F.col("Type"))).alias("rCNV_ID"))


def flag_recurrent(cnv_db: DataFrame, labels: DataFrame, counts: DataFrame) -> DataFrame:
    """cnvDB plus ``rCNV_ID`` (null without a full match); the row count is unchanged.

    ``counts`` has the number of calls ``n_calls`` of each ``CNV_ID``, by which variants
    that a large share of the cohort carries are spread over several tasks.
    """
    joined = SK.salted_join(cnv_db, labels, ["CNV_ID"], counts.select("CNV_ID", "n_calls"), "n_calls")
    return joined.select(*cnv_db.columns, "rCNV_ID")


def recurrent_sample_counts(flagged: DataFrame, gene_sets: DataFrame) -> DataFrame:
    """Distinct carriers of every set as ``_del`` and ``_dup``, zeros included, sorted by label."""
    labels = gene_sets.select(F.explode(F.array(
        F.concat(F.col("rCNV_ID"), F.lit("_del")),
        F.concat(F.col("rCNV_ID"), F.lit("_dup")))).alias("rCNV_ID"))
    counts = (flagged.filter(F.col("rCNV_ID").isNotNull())
              .groupBy("rCNV_ID").agg(F.countDistinct("SampleID").alias("num_samples")))
    return (labels.join(counts, on="rCNV_ID", how="left")
            .select("rCNV_ID", F.coalesce("num_samples", F.lit(0)).cast("bigint")
                    .alias("num_samples"))
            .orderBy("rCNV_ID"))


def sample_carriers(flagged: DataFrame) -> DataFrame:
    """Per sample and recurrent label: call count, sorted distinct CNV IDs, best support."""
    return (flagged.filter(F.col("rCNV_ID").isNotNull())
            .groupBy("SampleID", "rCNV_ID")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.array_sort(F.collect_set("CNV_ID")).alias("CNV_IDs"),
                 F.max("Two_Algorithm_Overlap").alias("best_support")))


def member_carriers(members: DataFrame, sample_hits: DataFrame, build: str = "GRCh38") -> DataFrame:
    """Each gene-set member with the number of samples carrying an exonic hit on it (0 if none).

    ``sample_hits`` holds one row per (SampleID, Gene_ID) with an exonic hit, so a
    count per gene is its number of carrier samples; members no call touches keep 0.
    """
    carriers = sample_hits.groupBy("Gene_ID").agg(F.count(F.lit(1)).alias("carriers"))
    m = members.filter(F.col("build") == build).select("rCNV_ID", "Gene_ID", "set_size")
    return (m.join(carriers, on="Gene_ID", how="left")
            .select("rCNV_ID", "Gene_ID", "set_size",
                    F.coalesce("carriers", F.lit(0)).cast("bigint").alias("carriers")))
