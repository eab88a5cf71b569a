"""Models learned from all labelled texts, in shards side by side.

Each shard of some thousand texts learns a model of its own from the same start. The
models are then averaged, each number weighted by how many texts it was learned from, so
that a word only one shard has seen keeps what that shard learned. The number of shards
grows with the labels; neither a task nor the driver ever holds more than one shard or the
model.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 12_000
#: Pieces of a model that are averaged apart from each other.
PIECES = 64
#: Documents for each row of a shard up to which all of them may meet in the shard's place.
UNLABELLED = 4


def labelled_shards(docs: DataFrame, labels: DataFrame, label_col: str, usable: Column, id_col: str = "doc_id",
                    text_col: str = "text", lang_col: str | None = None, shard_rows: int = SHARD_ROWS,
                    value: Column | None = None) -> DataFrame:
    """``shard, text, lang, label`` of every labelled document, and the columns that ``in_order`` sorts by.

    ``usable`` says which rows of ``labels`` may be learned from. ``value`` is a column of
    ``docs`` to return as ``text`` instead of the text itself.

    Texts and labels meet in the place where their shard is learned, so that each text
    moves once. Where few texts are labelled, they meet in smaller parts, and only the
    labelled ones move on to their shard.
    """
    picked = (labels.filter(usable & F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .dropDuplicates(["id"]))
    shards = max(1, -(-picked.count() // shard_rows))
    lang = F.col(lang_col) if lang_col else F.lit(None)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"),
                        (F.col(text_col) if value is None else value).alias("text"), lang.cast("string").alias("lang"), F.lit(True).alias("is_text"))
    rows = texts.unionByName(picked.withColumn("is_text", F.lit(False)), allowMissingColumns=True).filter("id is not null")
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    together = docs.count() <= UNLABELLED * shards * shard_rows
    rows = rows.repartitionById(shards, "shard") if together else rows.repartition("shard", "id")
    told = rows.withColumn("label", F.max("label").over(Window.partitionBy("shard", "id")))
    return told.filter("is_text and label is not null").select(
        "shard", F.xxhash64("id").alias("place"), "id", "print", "text", "lang", "label")


def in_order(shard: pa.Table) -> pa.Table:
    """The rows of a shard in the same order on every run."""
    return shard.sort_by([(c, "ascending") for c in ("place", "id", "print")])


def average_model(shards: DataFrame, fit: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> np.ndarray | None:
    """The average of what ``fit`` learns from each shard, or None without any labelled text.

    ``fit`` returns the numbers of a model and, for each, how many texts it was learned from.
    """
    def learn(table: pa.Table) -> pa.Table:
        pieces = [[x.astype(np.float32).tobytes() for x in np.array_split(part, PIECES)] for part in fit(in_order(table))]
        return pa.table({"piece": pa.array(range(PIECES), pa.int32()), "shard": pa.array([table["shard"][0].as_py()] * PIECES, pa.int64()),
                         "value": pa.array(pieces[0], pa.binary()), "weight": pa.array(pieces[1], pa.binary())})

    def average(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        total = weights = plain = 0.0
        for value, weight in zip(table["value"], table["weight"]):
            value, weight = (np.frombuffer(x.as_py(), np.float32).astype(float) for x in (value, weight))
            total, weights, plain = total + weight * value, weights + weight, plain + value / table.num_rows
        mean = np.where(weights > 0, total / np.maximum(weights, 1), plain)
        return pa.table({"piece": table["piece"][:1], "value": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

    learned = shards.groupBy("shard").applyInArrow(learn, "piece int, shard long, value binary, weight binary")
    pieces = learned.groupBy("piece").applyInArrow(average, "piece int, value binary").collect()
    return np.frombuffer(b"".join(r.value for r in sorted(pieces)), np.float32) if pieces else None
