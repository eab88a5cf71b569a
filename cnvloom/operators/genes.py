"""The gene table (geneDB): one row per variant and transcript, with overlaps,
population frequency, constraint and transcript metadata.

It can be built from an external annotator's tab output (``format_annotations``)
or natively from gene models and population sites (``native_gene_db``); both give
the same schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnvloom.functions import genomic as G

PLACEHOLDER = "-"
FREQ_PREFIX = "gnomad_"
# Percentages are given with two decimals, so equal ones may differ by one unit of the last.
PERCENT_TOLERANCE = 0.015

ANNOTATION_COLUMNS = ["CNV_ID", "Location", "Allele", "Gene_ID", "Transcript_ID", "Consequence",
                      "BIOTYPE", "CANONICAL", "MANE", "EXON", "INTRON", "Exon_Overlap",
                      "Transcript_Overlap", "Gnomad_Max_AF"]
METADATA_COLUMNS = ["Gene_Name", "Transcript_Start", "Transcript_Stop", "Exon_count",
                    "Transcript_problematic_regions_Overlap"]
GENE_DB_COLUMNS = ANNOTATION_COLUMNS + ["LOEUF"] + METADATA_COLUMNS


def placeholders_to_null(df: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Every string value exactly equal to ``placeholder`` becomes null."""
    return df.select(*[
        F.when(F.col(f.name) == placeholder, F.lit(None).cast("string")).otherwise(F.col(f.name))
        .alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def exon_overlap_expr(exon: str = "EXON", overlap_pc: str = "OverlapPC"):
    """Share of exons hit, read from ``k/n`` (1/n) or ``a-b/n`` ((|b-a|+1)/n) text.

    Without a usable EXON value, a transcript-overlap text containing '100' means
    full cover (1.0); anything else is null.
    """
    single = r"^\s*(\d+)\s*/\s*(\d+)\s*$"
    span = r"^\s*(\d+)\s*-\s*(\d+)\s*/\s*(\d+)\s*$"
    e = F.col(exon)
    n1 = F.regexp_extract(e, single, 2).try_cast("double")
    a = F.regexp_extract(e, span, 1).try_cast("double")
    b = F.regexp_extract(e, span, 2).try_cast("double")
    n2 = F.regexp_extract(e, span, 3).try_cast("double")
    return (F.when(e.rlike(single) & (n1 != 0), F.lit(1.0) / n1)
            .when(e.rlike(span) & (n2 != 0), (F.abs(b - a) + 1) / n2)
            .when(F.coalesce(F.col(overlap_pc).contains("100"), F.lit(False)), F.lit(1.0)))


def max_population_af(df: DataFrame, prefix: str = FREQ_PREFIX) -> DataFrame:
    """Largest value over all comma lists of the frequency columns; 0.0 if none. Drops them."""
    freq_cols = [c for c in df.columns if c.startswith(prefix)]
    if not freq_cols:
        return df.withColumn("Gnomad_Max_AF", F.lit(0.0))
    per_col = [F.array_max(F.transform(F.split(F.col(c), ","), lambda x: G.to_double(x)))
               for c in freq_cols]
    best = per_col[0] if len(per_col) == 1 else F.greatest(*per_col)
    return df.withColumn("Gnomad_Max_AF", F.coalesce(best, F.lit(0.0))).drop(*freq_cols)


def format_annotations(raw: DataFrame) -> DataFrame:
    """Raw annotator rows to typed gene-table rows, repeats kept."""
    df = placeholders_to_null(raw)
    if "#Uploaded_variation" in df.columns:
        df = df.withColumnRenamed("#Uploaded_variation", "Uploaded_variation")
    allele = F.upper(F.substring(F.col("Allele"), 1, 3))
    df = (df.withColumn("Allele", allele)
          .withColumn("CNV_ID", F.translate(F.concat(F.col("Location"), F.lit("_"),
                                                     F.col("Allele")), ":|-", "___"))
          .withColumnRenamed("Gene", "Gene_ID").withColumnRenamed("Feature", "Transcript_ID")
          .withColumn("CANONICAL", F.when(F.col("Transcript_ID").isNotNull(), F.coalesce(
              F.col("CANONICAL").contains("YES"), F.lit(False))))
          .withColumn("Consequence", F.split(F.col("Consequence"), ","))
          .withColumn("Exon_Overlap", exon_overlap_expr())
          .withColumn("Transcript_Overlap", G.to_double("OverlapPC") / 100))
    df = max_population_af(df)
    return df.select(*ANNOTATION_COLUMNS)


def constraint_scores(constraint: DataFrame) -> DataFrame:
    """``transcript, LOEUF`` with 'NA' and other non-numbers as null."""
    return constraint.select(F.col("transcript").alias("_tx"),
                             G.to_double("lof_oe_ci_upper").alias("LOEUF"))


def transcript_key(genes: DataFrame) -> Column:
    """Transcript ID to join on; rows without one get a key that matches none.

    Variants between genes have no transcript. As null keys they would all meet in one
    task, so each gets a key of its own variant instead.
    """
    if "CNV_ID" not in genes.columns:
        return genes["Transcript_ID"]
    return F.coalesce(genes["Transcript_ID"], F.concat(F.lit("no transcript: "), genes["CNV_ID"]))


def attach_constraint(genes: DataFrame, constraint: DataFrame) -> DataFrame:
    """Add LOEUF by transcript ID; every gene row is kept (once per matching score row)."""
    c = constraint_scores(constraint)
    return genes.join(c, transcript_key(genes) == c["_tx"], "left").drop("_tx")


def attach_transcript_metadata(genes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add gene name, bounds, exon count and problematic fraction by transcript ID.

    A transcript that the catalogue lists more than once counts once, with its least
    ``(name, start, stop, exon count, fraction)``, so no gene row is repeated.
    """
    meta = catalog.select(F.col("Transcript_ID").alias("_tx"), "Gene_Name",
                          F.col("Start").cast("bigint").alias("Transcript_Start"),
                          F.col("Stop").cast("bigint").alias("Transcript_Stop"),
                          F.col("Exon_count").cast("bigint").alias("Exon_count"),
                          "Transcript_problematic_regions_Overlap")
    least = F.min(F.struct(*[c for c in meta.columns if c != "_tx"]))
    meta = meta.groupBy("_tx").agg(least.alias("m")).select("_tx", "m.*")
    return genes.join(meta, transcript_key(genes) == meta["_tx"], "left").drop("_tx")


def gene_db(annotations: DataFrame, constraint: DataFrame, catalog: DataFrame) -> DataFrame:
    """geneDB from formatted annotations, constraint scores and the transcript catalogue."""
    out = attach_transcript_metadata(attach_constraint(annotations, constraint), catalog)
    return out.select(*GENE_DB_COLUMNS)


def native_annotations(hits: DataFrame, ranges: DataFrame, consequences: DataFrame,
                       max_af: DataFrame) -> DataFrame:
    """Annotation rows computed from transcript hits instead of annotator output.

    Exon overlap is the covered share of exons and transcript overlap the
    covered share of the transcript, both numeric. A variant has one row for each
    transcript ID, also if gene models list the transcript twice.
    """
    keys = ["CNV_ID", "Transcript_ID"]
    hits = (hits.groupBy(*keys).agg(F.min(F.struct(*[c for c in hits.columns if c not in keys])).alias("h"))
            .select(*keys, "h.*"))
    j = (hits.join(ranges, on=["CNV_ID", "Transcript_ID"], how="left")
         .join(consequences, on=["CNV_ID", "Transcript_ID"], how="left")
         .join(max_af, on="CNV_ID", how="left"))
    lo = F.regexp_extract("EXON", r"^(\d+)", 1).try_cast("bigint")
    hi_txt = F.regexp_extract("EXON", r"^\d+-(\d+)/", 1)
    hi = F.when(hi_txt != "", hi_txt.try_cast("bigint")).otherwise(lo)
    tlen = F.col("tEnd") - F.col("tStart") + 1
    allele = F.when(F.col("Type") == "DEL", F.lit("DEL")).otherwise(F.lit("DUP"))
    return j.select(
        "CNV_ID",
        F.concat(F.col("Chr"), F.lit(":"), F.col("Start").cast("string"), F.lit("-"),
                 F.col("End").cast("string")).alias("Location"),
        allele.alias("Allele"), "Gene_ID", "Transcript_ID",
        F.when(F.col("Transcript_ID").isNull(), F.array(F.lit("intergenic_variant")))
        .otherwise(F.col("Consequence")).alias("Consequence"), "BIOTYPE",
        F.when(F.col("Transcript_ID").isNotNull(), F.coalesce("CANONICAL", F.lit(False)))
        .alias("CANONICAL"),
        F.when(F.col("MANE"), F.lit("MANE_Select")).alias("MANE"), "EXON", "INTRON",
        F.when(F.col("EXON").isNotNull(), (hi - lo + 1) / F.col("n_exons")).alias("Exon_Overlap"),
        F.when(F.col("overlap_bp") > 0, F.col("overlap_bp") / tlen).alias("Transcript_Overlap"),
        F.coalesce("Gnomad_Max_AF", F.lit(0.0)).alias("Gnomad_Max_AF"))


def compare_annotations(annotations: DataFrame, hits: DataFrame, ranges: DataFrame) -> DataFrame:
    """Whether annotator rows and computed transcript hits agree, per variant and transcript.

    ``status`` is ``annotator_only``, ``computed_only``, ``same`` if a row of each side has
    the same exons and, within rounding, the same percent of the transcript, or else
    ``different``. Rows without transcript count as transcript ``-``; rows without variant
    are left out and repeated rows change nothing.
    """
    keys = ["CNV_ID", "Transcript_ID"]

    def side(rows: DataFrame, percent: Column, name: str) -> DataFrame:
        return (rows.filter(F.col("CNV_ID").isNotNull())
                .select("CNV_ID", F.coalesce("Transcript_ID", F.lit("-")).alias("Transcript_ID"),
                        F.struct("EXON", percent.alias("percent")).alias(name)).distinct())

    told = side(annotations, F.col("Transcript_Overlap") * 100, "told")
    computed = side(hits.join(ranges.select(*keys, "EXON"), keys, "left"), F.col("OverlapPC"), "computed")
    a, b = F.col("told.percent"), F.col("computed.percent")
    agree = F.col("told.EXON").eqNullSafe(F.col("computed.EXON")) & F.coalesce(
        F.abs(a - b) < PERCENT_TOLERANCE, a.isNull() & b.isNull())
    status = (F.when(F.max("computed").isNull(), "annotator_only").when(F.max("told").isNull(), "computed_only")
              .when(F.bool_or(agree), "same").otherwise("different"))
    return told.join(computed, keys, "full").groupBy(*keys).agg(status.alias("status"))
