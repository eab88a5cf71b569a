"""Training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last one adds how often the mix takes each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvloom.llm.decontaminate import find_leaks
from cnvloom.llm.mixture import mix_sources
from cnvloom.llm.near_duplicates import link_near_duplicates
from cnvloom.llm.quality import quality_score, train_quality
from cnvloom.llm.queries import ACCEPT, table
from cnvloom.llm.suffix_dedup import remove_repeated_passages
from cnvloom.llm.tables import written


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold.

    A null text is scored as an empty one; without labelled documents all are kept.
    """
    model = train_quality(docs, table(spark, data_dir, "labels"))
    return docs.filter(quality_score(F.col("text"), model) >= ACCEPT)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    Documents without words are alike to none and stay; rows with the id of a kept
    document stay with it.
    """
    gone = link_near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages of 50 or more bytes that a smaller document holds.

    A null text stays null. ``n_chars`` is counted anew where the table has it.
    """
    cut = remove_repeated_passages(docs)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept_text"))
    fixed = {"text": text}
    if "n_chars" in docs.columns:
        fixed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select([fixed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those without text hold none."""
    leaks = find_leaks(docs, table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weighted mix takes, with their number of ``repeats``.

    That column takes the place of one of the same name. Documents without words have
    nothing to give and are left out; a null source is one of its own.
    """
    rows = [F.col(f"row.`{c}`") for c in docs.columns if c != "repeats"]
    return mix_sources(docs).filter("repeats > 0").select(*rows, "repeats")


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_items", without_benchmark_items),
    ("mixture", mixed_by_weight),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
