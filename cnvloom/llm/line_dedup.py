"""Removal of lines that many documents share, with an index of levelled sorted runs.

Long lines are known by 128 bits of hash. Documents are indexed in batches, from the
largest ids down. A batch counts its own lines, leaves out those whose fate earlier
batches have settled (a merge anti-join with each run), and adds the rest as a new run.
Once a level holds ``FANOUT`` runs, they are merged into one run of the next level, so a
batch meets few runs however many came before. Runs are tables bucketed and sorted by
hash: joining a batch with them moves the batch alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvloom.llm.tables import parts_for, whole_row
from cnvloom.operators.skew import salted_join
from cnvloom.session import new_work_dir

FANOUT = 4
BATCHES = 8
#: Index rows of about 32 bytes; a bucket of a run holds this many bytes of them.
BUCKET_BYTES = 64 << 20
#: Lines of one hash that a task joins; more are spread over several.
ROWS_PER_SALT = 50_000
KEY = ["k1", "k2"]
RUN = "k1 long, k2 long, n_docs long, last_id long"
_SPACES = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_SPACES))
    # In plain ASCII `lower` changes the same letters and is much faster.
    return F.when(F.char_length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _long_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """Place and hash of each line whose key has at least ``min_chars`` characters."""
    lines = rows.filter("id is not null").select("id", "print", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    keys = lines.filter(F.char_length("line") >= min_chars).withColumn("key", line_key(F.col("line")))
    return keys.filter(F.char_length("key") >= min_chars).select(
        "id", "print", "pos", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))


class LineRuns:
    """Index of line hashes with the number of documents that hold each and the largest id."""

    def __init__(self, spark: SparkSession, min_docs: int, buckets: int):
        self.spark, self.min_docs, self.buckets = spark, min_docs, buckets
        self.levels: list[list[str]] = []

    def save(self, rows: DataFrame) -> str:
        """Write a run, one sorted file for each bucket, and return its folder."""
        path = new_work_dir(self.spark, "line_run")
        (rows.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", path).saveAsTable(self._name(path)))
        return path

    @staticmethod
    def _name(path: str) -> str:
        return path.rpartition("/")[2].replace("-", "_")

    def run(self, path: str) -> DataFrame:
        return self.spark.table(self._name(path))

    def _merge(self, runs: list[str]) -> DataFrame:
        # Read as plain files: Spark 4.1 takes a union of bucketed tables for one that is dealt
        # out by hash already, and then leaves equal keys apart.
        rows = self.spark.read.schema(RUN).parquet(*runs)
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch; its document ids must all be below those of earlier batches.

        A line that one run already counts in ``min_docs`` documents is settled: it is
        frequent, and the last document that holds it is known.
        """
        new = lines.groupBy(*KEY).agg(F.countDistinct("id").alias("n_docs"), F.max("id").alias("last_id"))
        for level in self.levels:
            for run in level:
                new = new.join(self.run(run).filter(F.col("n_docs") >= self.min_docs), KEY, "left_anti")
        self._push(new, 0)

    def _push(self, rows: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.save(rows))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._push(self._merge(full), level + 1)

    def frequent(self) -> DataFrame:
        """Lines of at least ``min_docs`` documents: ``k1, k2, n_docs, last_id``."""
        merged = self._merge([run for level in self.levels for run in level])
        return merged.filter(F.col("n_docs") >= self.min_docs)


def _batched(lines: DataFrame, rows: DataFrame) -> tuple[DataFrame, int]:
    """Write the lines in ``BATCHES`` ranges of falling ids; also their number."""
    share = [k / BATCHES for k in range(1, BATCHES)]
    cuts = sorted(set(rows.agg(F.percentile_approx("id", share)).first()[0] or []))
    batch = sum([(F.col("id") <= c).cast("int") for c in cuts], F.lit(0))
    path = new_work_dir(rows.sparkSession, "lines")
    lines.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lines.schema) + ", batch int"
    return rows.sparkSession.read.schema(kinds).parquet(path), len(cuts) + 1


def _without(lines: Column, gone: Column) -> Column:
    """``lines`` without the places in the sorted array ``gone``, put together from the pieces between them."""
    begin = F.concat(F.array(F.lit(0)), F.transform(gone, lambda p: p + 1))
    end = F.concat(gone, F.array(F.size(lines)))
    pieces = F.transform(F.arrays_zip(begin.alias("a"), end.alias("b")), lambda x: F.slice(lines, x["a"] + 1, x["b"] - x["a"]))
    return F.array_join(F.flatten(pieces), "\n")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop each long line that at least ``min_docs`` documents hold from all but the last of them.

    Lines count as equal when they agree but for white space at their ends and the case of
    A-Z; only those of at least ``min_chars`` characters then are looked at. The document
    with the largest id keeps all its copies. Returns ``row`` (all columns of ``docs`` as
    they were), ``n_lines``, ``n_dropped`` and ``kept_text``. A null text counts as empty,
    which is one empty line. Rows without an id lose no line and do not count; rows with
    equal ids count as one document. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       whole_row(docs).alias("row")).withColumn("print", F.xxhash64("text"))
    lines, batches = _batched(_long_lines(rows, min_chars), rows)
    runs = LineRuns(docs.sparkSession, min_docs, parts_for(lines.count() * 32, BUCKET_BYTES))
    for k in range(batches):
        runs.add(lines.filter(F.col("batch") == k))
    frequent = runs.run(runs.save(runs.frequent()))
    found = salted_join(lines.drop("batch"), frequent, KEY, frequent, "n_docs", "inner", ROWS_PER_SALT)
    gone = (found.filter("id < last_id").groupBy("id", "print")
            .agg(F.array_sort(F.collect_set("pos")).alias("gone")))
    out = rows.join(gone, ["id", "print"], "left").withColumn("lines", F.split("text", "\n"))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without(F.col("lines"), F.col("gone")))
    return out.select("row", F.size("lines").cast("long").alias("n_lines"),
                      F.size(F.coalesce("gone", F.array().cast("array<int>"))).cast("long").alias("n_dropped"),
                      kept.alias("kept_text"))
