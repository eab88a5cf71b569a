"""Column profiles of output tables: ranges, fixed-width histograms and top values.

Columns are unpivoted into long form with ``explode`` over an array of structs, so one
aggregation covers all columns instead of one scan per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnvloom.session import materialize

N_BINS = 50
TOP_K = 20
# Values a column's summary tracks, and how many of them are counted exactly.
TRACKED, CANDIDATES = 8192, 200

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)


def column_kind(dt: T.DataType) -> str:
    if isinstance(dt, NUMERIC_TYPES):
        return "numeric"
    if isinstance(dt, (T.StringType, T.BooleanType)):
        return "categorical"
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StringType):
        return "categorical"
    return "other"


def column_ranges(df: DataFrame, table: str) -> DataFrame:
    """One row per column: kind, min and max (numeric only, as double) and null count."""
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if column_kind(f.dataType) == "numeric":
            aggs += [F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}")]
    row = df.agg(*aggs)
    cells = []
    for i, f in enumerate(fields):
        numeric = column_kind(f.dataType) == "numeric"
        cells.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(column_kind(f.dataType)).alias("kind"),
            (F.col(f"lo{i}") if numeric else F.lit(None).cast("double")).alias("min_value"),
            (F.col(f"hi{i}") if numeric else F.lit(None).cast("double")).alias("max_value"),
            F.col(f"n{i}").cast("bigint").alias("n_null")))
    return row.select(F.explode(F.array(*cells)).alias("c")).select(
        F.lit(table).alias("table"), "c.*")


def numeric_histograms(df: DataFrame, table: str, ranges: DataFrame | None = None,
                       bins: int = N_BINS) -> DataFrame:
    """Counts per ``floor((x - min) / w)``, ``w = (max - min) / bins`` (1 for constant columns).

    The maximum lands in bin ``bins``; ``bin_start`` is the bin's left edge.
    Empty bins and all-null columns give no rows.
    """
    numeric = [f.name for f in df.schema.fields if column_kind(f.dataType) == "numeric"]
    if not numeric:
        return df.sparkSession.createDataFrame(
            [], "table string, column string, bin bigint, bin_start double, count bigint")
    if ranges is None:
        ranges = column_ranges(df.select(*[F.col(f"`{c}`") for c in numeric]), table)
    r = ranges.filter(F.col("kind") == "numeric").select("column", "min_value", "max_value")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("x"))
        for c in numeric])).alias("v")).select("v.*").filter(F.col("x").isNotNull())
    j = long.join(F.broadcast(r), on="column")
    width = F.when(F.col("max_value") == F.col("min_value"), F.lit(1.0)).otherwise(
        (F.col("max_value") - F.col("min_value")) / bins)
    binned = j.withColumn("bin", F.floor((F.col("x") - F.col("min_value")) / width).cast("bigint"))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count"),
                                                 F.first("min_value").alias("_lo"),
                                                 F.first("max_value").alias("_hi"))
    return counts.select(F.lit(table).alias("table"), "column", "bin",
                         (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins)
                         .alias("bin_start"), "count")


def _value_text(f: T.StructField):
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if isinstance(f.dataType, T.ArrayType):
        return F.when(c.isNotNull(), F.concat(F.lit("["), F.array_join(c, ","), F.lit("]")))
    return c


def _ranked(counts: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("column").orderBy(F.desc("count"), F.asc_nulls_first("value"))
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_values(df: DataFrame, table: str, k: int = TOP_K, tracked: int = TRACKED) -> DataFrame:
    """The ``k`` most frequent values of each categorical column, ties by value (null first).

    A summary of at most ``tracked`` values a column names the candidates, and a second
    pass counts those exactly, so the values of ID columns are not shuffled. The summary
    also bounds how often any other value can occur. Only columns in which that bound
    reaches the last of the top values are counted in full. ``df`` is read up to three
    times, so it should be a written table.
    """
    cats = [f for f in df.schema.fields if column_kind(f.dataType) == "categorical"]
    if not cats:
        return df.sparkSession.createDataFrame(
            [], "table string, column string, rank int, value string, count bigint")

    def unpivoted(fields: list[T.StructField]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column"), _value_text(f).cast("string").alias("value"))
            for f in fields])).alias("v")).select("v.*")

    candidates = max(CANDIDATES, k)
    summary = materialize(unpivoted(cats).groupBy("column").agg(
        F.expr(f"approx_top_k(value, {candidates}, {max(tracked, candidates)})").alias("top"), F.count(F.lit(1)).alias("n")))
    named = F.broadcast(summary.select(F.col("column").alias("_column"), F.explode("top.item").alias("_value")))
    rows = unpivoted(cats)
    counts = materialize(rows.join(named, (F.col("column") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_value")))
                         .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))
    ranked = _ranked(counts, k)
    # A value that the summary leaves out occurs in at most 7 / tracked of the rows, or no
    # more often than the last candidate if there were too many of them.
    others = F.greatest(F.col("n") * 7 / max(tracked, candidates),
                        F.when(F.size("top") == candidates, F.element_at("top", -1)["count"]).otherwise(0))
    last = ranked.filter(F.col("rank") == k).select("column", F.col("count").alias("last"))
    seen = counts.groupBy("column").agg(F.sum("count").alias("seen"))
    proven = (F.col("seen") == F.col("n")) | (F.col("last") > others)
    unproven = (summary.join(seen, "column", "left").join(last, "column", "left")
                .filter(~F.coalesce(proven, F.lit(False))).select("column"))
    in_full = {r["column"] for r in unproven.collect()}
    if in_full:
        full = unpivoted([f for f in cats if f.name in in_full]).groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))
        ranked = ranked.filter(~F.col("column").isin(*in_full)).unionByName(_ranked(full, k))
    return ranked.select(F.lit(table).alias("table"), "column", F.col("rank").cast("int"), "value", "count")


def profile_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Ranges, histograms and top values of several written tables, each profile a union over tables."""
    ranges, hists, tops = [], [], []
    for name, df in tables.items():
        rg = column_ranges(df, name)
        ranges.append(rg)
        hists.append(numeric_histograms(df, name, rg))
        tops.append(top_values(df, name))
    return {"column_ranges": union_all(ranges), "numeric_histograms": union_all(hists),
            "top_values": union_all(tops)}


def union_all(xs: list[DataFrame]) -> DataFrame:
    out = xs[0]
    for x in xs[1:]:
        out = out.unionByName(x)
    return out
