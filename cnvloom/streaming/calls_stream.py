"""Structured Streaming jobs over call batches arriving as files.

Each job reads new call files with a declared schema and processes every
micro-batch with ``foreachBatch``. Batch output goes to a folder named by the
batch ID and is written with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it; together with the query's
checkpoint (which fixes the files of each batch ID) this gives exactly-once
results across stops and restarts. No watermark is used: late rows are ordinary
rows and are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cnvloom.operators import calls as C
from cnvloom.operators import recurrent as R
from cnvloom.operators.skew import salted_join
from cnvloom.sources.io import CALL_SCHEMA


def read_call_stream(spark: SparkSession, source_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CALL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def utc_day(ts: str):
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(micros_per_day)).cast("int"))


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/stream_batch={batch_id}"


def _run(stream: DataFrame, fn, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# ---- cnvDB kept current -------------------------------------------------------

def start_cnv_db_stream(spark: SparkSession, source_dir: str, islands: DataFrame, sink_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each batch's valid calls, with coverage, to ``sink_dir/cnvDB``; rejected
    rows go to ``sink_dir/quarantine``. ``islands`` are the static merged regions."""
    def process(batch: DataFrame, batch_id: int) -> None:
        io_batch = batch.persist()
        cnv = C.build_cnv_db(C.clean_calls(io_batch), islands)
        cnv.write.mode("overwrite").parquet(_batch_path(f"{sink_dir}/cnvDB", batch_id))
        (C.rejected_calls(io_batch).write.mode("overwrite")
         .parquet(_batch_path(f"{sink_dir}/quarantine", batch_id)))
        io_batch.unpersist()

    return _run(read_call_stream(spark, source_dir, max_files_per_trigger), process,
                checkpoint_dir, available_now)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batch outputs under ``root`` as one table (the batch folder column dropped)."""
    return spark.read.parquet(root).drop("stream_batch")


def cnv_db_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_batches(spark, f"{sink_dir}/cnvDB")


# ---- daily call counts ------------------------------------------------------------

def start_daily_counts_stream(spark: SparkSession, source_dir: str, state_dir: str,
                              checkpoint_dir: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per batch, write calls per (day, Type, SampleID) as a compact delta."""
    def process(batch: DataFrame, batch_id: int) -> None:
        delta = (C.clean_calls(batch)
                 .groupBy(utc_day("called_at").alias("day"), "Type", "SampleID")
                 .agg(F.count(F.lit(1)).alias("n")))
        delta.write.mode("overwrite").parquet(_batch_path(f"{state_dir}/deltas", batch_id))

    return _run(read_call_stream(spark, source_dir, max_files_per_trigger), process,
                checkpoint_dir, available_now)


def daily_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current totals per (day, Type): valid calls and distinct samples over all deltas."""
    d = read_batches(spark, f"{state_dir}/deltas")
    return d.groupBy("day", "Type").agg(F.sum("n").cast("bigint").alias("n_calls"),
                                        F.countDistinct("SampleID").alias("n_samples"))


# ---- recurrent carrier counts ------------------------------------------------------

def start_recurrent_counts_stream(spark: SparkSession, source_dir: str, labels: DataFrame,
                                  state_dir: str, checkpoint_dir: str, available_now: bool = True,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per batch, write the distinct (rCNV label, SampleID) pairs of its flagged calls.

    ``labels`` (``CNV_ID, rCNV_ID``) is the static result of gene-set matching.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        calls = C.clean_calls(batch).select("CNV_ID", "SampleID")
        counts = calls.groupBy("CNV_ID").agg(F.count(F.lit(1)).alias("_n"))
        flagged = salted_join(calls, labels, ["CNV_ID"], counts, "_n", "inner")
        (flagged.select("rCNV_ID", "SampleID").distinct().write.mode("overwrite")
         .parquet(_batch_path(f"{state_dir}/deltas", batch_id)))

    return _run(read_call_stream(spark, source_dir, max_files_per_trigger), process,
                checkpoint_dir, available_now)


def recurrent_counts(spark: SparkSession, state_dir: str, gene_sets: DataFrame) -> DataFrame:
    """Distinct carriers of every label over all deltas, zeros included, sorted by label."""
    seen = read_batches(spark, f"{state_dir}/deltas").withColumn("Two_Algorithm_Overlap", F.lit(None))
    return R.recurrent_sample_counts(seen, gene_sets)
