"""Text quality: logistic regression on hashed word n-grams, trained online.

Every single word and word pair of a text is a feature, known by a slot of a fixed table
of weights. Weights follow the regularised leader (FTRL-proximal): each slot has its own
learning rate, and slots without lasting evidence stay exactly zero. A score is one
sparse dot product, so whole texts are scored at the speed of hashing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvloom.llm import text as T
from cnvloom.llm.training import SHARD_ROWS, average_model, labelled_shards

SLOT_BITS = 20
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 0.5


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and word pairs, text by text, and their number in each text."""
    hashes, count = T.words(texts)
    slots, owners = [], []
    for n in (1, 2):
        value, owner = T.shingles(hashes, count, n)
        slots.append((value >> T.U(64 - SLOT_BITS)).astype(np.int64))
        owners.append(owner)
    slot, owner = np.concatenate(slots), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return slot[order], np.bincount(owner, minlength=len(texts))


def _fit(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias learned from a shard, and the number of texts behind each."""
    texts, labels, rows, seen = T.utf8(table["text"]), table["label"].to_pylist(), [], np.zeros((1 << SLOT_BITS) + 1)
    seen[-1] = len(texts)
    for i, j in T.blocks(texts):
        slot, count = _features(texts[i:j])
        for own in np.split(slot, np.cumsum(count)[:-1]):
            at, times = np.unique(own, return_counts=True)
            seen[at] += 1
            rows.append((at.astype(np.int32), (times / max(1, len(own)) ** 0.5).astype(np.float32)))
    z, n = np.zeros((2, 1 << SLOT_BITS))
    shift = np.zeros(2)

    def weights(z, n):
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, x = rows[k]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            bias = -shift[0] / ((BETA + shift[1] ** 0.5) / ALPHA)
            error = 1 / (1 + np.exp(-np.clip(w @ x + bias, -30, 30))) - labels[k]
            g = error * x
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / ALPHA * w
            n[at] = ni + g * g
            shift += (error - ((shift[1] + error ** 2) ** 0.5 - shift[1] ** 0.5) / ALPHA * bias, error ** 2)
    bias = -shift[0] / ((BETA + shift[1] ** 0.5) / ALPHA)
    return np.append(weights(z, n), bias), seen


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label_col: str = "quality",
                  shard_rows: int = SHARD_ROWS, **columns: str) -> np.ndarray:
    """Weights (one for each slot, then the bias) learned from all labelled texts, ``shard_rows`` at a time.

    Without any labelled text all weights are zero and every score is 0.5.
    """
    usable = F.lit(True) if usable is None else usable
    model = average_model(labelled_shards(docs, labels, label_col, usable, shard_rows=shard_rows, **columns), _fit)
    return np.zeros((1 << SLOT_BITS) + 1, np.float32) if model is None else model


def quality_score(text: Column, model: np.ndarray) -> Column:
    """Probability that a text is labelled 1. Null and empty texts get the bias alone."""
    def score(column: pa.Array) -> pa.Array:
        texts, out = T.utf8(column), []
        for i, j in T.blocks(texts):
            slot, count = _features(texts[i:j])
            total = np.concatenate(([0.0], np.cumsum(model[slot], dtype=float)))
            end = np.cumsum(count)
            out.append((total[end] - total[end - count]) / np.sqrt(np.maximum(count, 1)))
        margin = np.concatenate(out or [np.zeros(0)]) + model[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))), pa.float64())

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text)
