"""Readers and writers for the file formats a cohort run meets.

Text formats are read with declared schemas (no inference pass over the data);
Parquet is read with column pruning and predicate pushdown left to Catalyst.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnvloom.sources import block_gzip as BG

# Declared schema of a call table. The five variant columns are required; the
# others are known optional columns; anything else in the input is passed through.
CALL_REQUIRED = ["SampleID", "Chr", "Start", "End", "Type"]
CALL_SCHEMA = T.StructType([
    T.StructField("SampleID", T.StringType()),
    T.StructField("Chr", T.StringType()),
    T.StructField("Start", T.LongType()),
    T.StructField("End", T.LongType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Two_Algorithm_Overlap", T.DoubleType()),
    T.StructField("Score", T.DoubleType()),
    T.StructField("NumProbes", T.LongType()),
    T.StructField("Caller", T.StringType()),
    T.StructField("Batch", T.StringType()),
    T.StructField("called_at", T.TimestampType()),
    T.StructField("Flags", T.StringType()),
])

PARQUET_EXTENSIONS = (".parquet", ".parq")


class MissingColumnsError(ValueError):
    pass


def _is_parquet(path: str) -> bool:
    """Whether a name says Parquet: by its extension, or by having none, as table folders do.

    Only the name counts, so a path means the same on every kind of storage.
    """
    name = path.rstrip("/").rpartition("/")[2].lower()
    return name.endswith(PARQUET_EXTENSIONS) or "." not in name


def _delimited(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = "\t",
               header: bool = False, **options: str) -> DataFrame:
    """Delimited text, typed by ``schema`` or, with a header, named by it.

    A block-gzipped file is read by many tasks; Spark reads all other text.
    """
    if not BG.is_block_gzip(path):
        reader = spark.read.options(sep=sep, header=header, **options)
        return (reader.schema(schema) if schema else reader).csv(path)
    if schema is None:
        first = BG.read_lines(spark, path).first()
        names = next(csv.reader([first.value if first else ""], delimiter=sep))
        schema = T.StructType([T.StructField(n if header else f"_c{i}", T.StringType()) for i, n in enumerate(names)])
    lines = BG.read_lines(spark, path, skip_first=header).filter("value <> ''")
    if "comment" in options:
        lines = lines.filter(~F.col("value").startswith(options["comment"]))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return lines.select(F.from_csv("value", kinds, {"sep": sep, **options}).alias("row")).select("row.*")


def resolve_columns(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Rename columns whose names match ``wanted`` ignoring case to the wanted spelling."""
    lower = {c.lower(): c for c in df.columns}
    missing = [w for w in wanted if w.lower() not in lower]
    if missing:
        raise MissingColumnsError(f"missing required columns: {missing}")
    for w in wanted:
        actual = lower[w.lower()]
        if actual != w:
            df = df.withColumnRenamed(actual, w)
    return df


def read_calls(spark: SparkSession, path: str) -> DataFrame:
    """Read a call table (Parquet, or headered TSV optionally gzipped).

    Required names are matched ignoring case, ``SampleID`` is always text and
    extra columns are kept. Parquet is read with the types of the file, so a table
    whose sample IDs are whole numbers is read too. Optional columns that the table lacks
    stay absent, so that later steps can tell them from empty ones.
    """
    if _is_parquet(path):
        df = resolve_columns(spark.read.parquet(path), CALL_REQUIRED)
        own = {c.lower(): c for c in df.columns}
        declared = [F.col(own[f.name.lower()]).cast(f.dataType).alias(f.name)
                    for f in CALL_SCHEMA.fields if f.name.lower() in own]
        known = {f.name.lower() for f in CALL_SCHEMA.fields}
        return df.select(*declared, *[c for c in df.columns if c.lower() not in known])
    raw = resolve_columns(_delimited(spark, path, header=True), CALL_REQUIRED)
    cols = []
    for f in raw.schema.fields:
        target = next((d for d in CALL_SCHEMA.fields if d.name.lower() == f.name.lower()), None)
        if target is None or isinstance(target.dataType, T.StringType):
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).try_cast(target.dataType).alias(target.name))
    return raw.select(*cols)


def read_table(spark: SparkSession, path: str, required: list[str] | None = None,
               sep: str | None = None) -> DataFrame:
    """TSV, CSV or Parquet chosen by extension; missing required columns raise."""
    p = path.lower()
    if _is_parquet(path):
        df = spark.read.parquet(path)
    elif p.endswith((".tsv", ".tsv.gz", ".txt", ".txt.gz", ".tab", ".bed", ".bed.gz")):
        df = _delimited(spark, path, sep=sep or "\t", header=True)
    elif p.endswith((".csv", ".csv.gz")):
        df = _delimited(spark, path, sep=sep or ",", header=True)
    else:
        raise ValueError(f"unsupported table format: {path}")
    if required:
        missing = [c for c in required if c not in df.columns]
        if missing:
            raise MissingColumnsError(f"{path}: missing required columns {missing}")
    return df


def read_parquet_dataset(spark: SparkSession, path: str) -> DataFrame:
    """One Parquet file, a flat directory or a nested directory tree."""
    return spark.read.option("recursiveFileLookup", True).parquet(path)


INTERVAL_SCHEMA = T.StructType([
    T.StructField("Chr", T.StringType()),
    T.StructField("Start", T.LongType()),
    T.StructField("End", T.LongType()),
])


def read_intervals(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """BED-like ``Chr, Start, End`` text (optionally gzipped); extra columns are ignored."""
    raw = _delimited(spark, path, header=header, comment="#")
    first = raw.columns[:3]
    return raw.select(F.col(first[0]).alias("Chr"),
                      F.col(first[1]).try_cast("bigint").alias("Start"),
                      F.col(first[2]).try_cast("bigint").alias("End"))


def read_annotation_tab(spark: SparkSession, path: str) -> DataFrame:
    """Read an annotator's tab output: ``##`` preamble lines, then a ``#``-prefixed header.

    The file is read as text lines so the header can be recognised; all fields
    stay text, as the annotator writes them.
    """
    lines = BG.read_lines(spark, path) if BG.is_block_gzip(path) else spark.read.text(path)
    header_row = lines.filter(F.col("value").startswith("#") & ~F.col("value").startswith("##")).first()
    if header_row is None:
        raise ValueError(f"{path}: no header line")
    names = header_row[0].lstrip("#").split("\t")
    body = lines.filter(~F.col("value").startswith("#"))
    parts = F.split(F.col("value"), "\t", -1)
    return body.select(*[parts.getItem(i).alias(n) for i, n in enumerate(names)])


def load_raw_annotations(spark: SparkSession, path: str) -> DataFrame:
    """Annotator output as Parquet (already tabulated) or as its native tab text."""
    if _is_parquet(path):
        return spark.read.parquet(path)
    return read_annotation_tab(spark, path)


def read_region_sets(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Named interval files, plain or gzipped, as one table ``region_set, Chr, Start, End``."""
    sets = [read_intervals(spark, path).select(F.lit(name).alias("region_set"), "Chr", "Start", "End")
            for name, path in files.items()]
    return reduce(DataFrame.unionByName, sets)


GTF_SCHEMA = T.StructType([
    T.StructField("seqname", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("score", T.StringType()),
    T.StructField("strand", T.StringType()),
    T.StructField("frame", T.StringType()),
    T.StructField("attribute", T.StringType()),
])


def read_gtf(spark: SparkSession, path: str, build: str | None = None) -> DataFrame:
    """Nine-column gene model text (optionally gzipped) as a feature table."""
    df = _delimited(spark, path, GTF_SCHEMA, comment="#", quote="")
    if build is not None:
        df = df.withColumn("build", F.lit(build))
    return df


VCF_SCHEMA = T.StructType([
    T.StructField("CHROM", T.StringType()),
    T.StructField("POS", T.LongType()),
    T.StructField("ID", T.StringType()),
    T.StructField("REF", T.StringType()),
    T.StructField("ALT", T.StringType()),
    T.StructField("QUAL", T.StringType()),
    T.StructField("FILTER", T.StringType()),
    T.StructField("INFO", T.StringType()),
])


def read_vcf_sites(spark: SparkSession, path: str, build: str) -> DataFrame:
    """The first eight VCF columns (sites only), tagged with the build."""
    df = _delimited(spark, path, VCF_SCHEMA, comment="#", quote="")
    return df.withColumn("QUAL", F.col("QUAL").try_cast("double")).withColumn("build", F.lit(build))


PARQUET_CODECS = ("zstd", "lz4", "snappy", "gzip", "none", "uncompressed")


def write_parquet(df: DataFrame, path: str, codec: str = "zstd",
                  partition_by: list[str] | None = None, order_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` and return the path.

    With ``order_by`` each file holds its own range of these columns, in order, so a lookup
    by position skips most files and row groups. End the list with a column that varies
    where the others repeat (a common variant), so that those rows can span several files.
    """
    if codec not in PARQUET_CODECS:
        raise ValueError(f"unsupported codec {codec}")
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    w = df.write.mode("overwrite").option("compression", codec)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def _text_safe(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(f.name), ",").alias(f.name))
        elif isinstance(f.dataType, (T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_tsv(df: DataFrame, path: str, header: bool = True, gzip: bool = False,
              single_file: bool = False) -> str:
    """Tab text with or without header, optionally gzipped.

    ``single_file`` coalesces to one task and is meant for lookup-sized outputs
    only (catalogues, per-set counts); cohort-sized tables keep their partitions.
    """
    out = _text_safe(df)
    if single_file:
        out = out.coalesce(1)
    w = (out.write.mode("overwrite").option("sep", "\t").option("header", header)
         .option("nullValue", "").option("emptyValue", ""))
    if gzip:
        w = w.option("compression", "gzip")
    w.csv(path)
    return path
