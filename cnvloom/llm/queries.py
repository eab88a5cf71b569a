"""Corpus queries: each applies one operator to its whole table in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvloom.llm.decontaminate import find_leaks
from cnvloom.llm.html_text import extract_pages
from cnvloom.llm.line_dedup import drop_repeated_lines
from cnvloom.llm.mixture import mix_sources
from cnvloom.llm.near_duplicates import link_near_duplicates
from cnvloom.llm.neighbours import nearest
from cnvloom.llm.quality import quality_score, train_quality
from cnvloom.llm.suffix_dedup import remove_repeated_passages
from cnvloom.llm.token_alignment import align_tokens
from cnvloom.llm.toxicity import above_threshold, toxicity_score, train_toxicity
from cnvloom.llm.web_archive import archived

ACCEPT = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat 50 or more bytes of a smaller document."""
    cut = remove_repeated_passages(table(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from four of five folds of the labels."""
    docs, held_out = table(spark, data_dir, "documents"), fold("doc_id", 5) == 0
    model = train_quality(docs.filter(~held_out), table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the words of question and answer they share."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of each document under links of 80% shared four-word shingles."""
    return link_near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, percent=80)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    return mix.select("row.doc_id", "size", "source_size", "target", "taken", "repeats")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laid-out visible text of each web page."""
    return extract_pages(table(spark, data_dir, "pages"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's record after a round trip through web archives."""
    records = archived(table(spark, data_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three of four folds of the labels.

    ``above_threshold`` applies the threshold calibrated for the document's language.
    """
    docs, held_out = table(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    model, thresholds = train_toxicity(docs.filter(~held_out), table(spark, data_dir, "labels"), ~held_out)
    scored = docs.select("doc_id", "lang", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
                         above_threshold(F.col("score"), F.col("lang"), thresholds).alias("above_threshold"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that go because at least five documents hold them."""
    cut = drop_repeated_lines(table(spark, data_dir, "documents"))
    return cut.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Agreement of a byte-level and a sentence-piece vocabulary on each document.

    ``tokenizers`` is the folder of their files, by default that of ``TOKENIZER_DIR``.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    out = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return out.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
