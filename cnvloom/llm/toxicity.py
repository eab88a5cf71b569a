"""Toxic text: a convolutional classifier over hashed word embeddings, trained in numpy.

Each word has an embedding, the sum of two rows of one table picked by two hashes, so
that words sharing one row still differ. Filters over one, two and three neighbouring
words slide over the whole text and each keeps its strongest answer, so a single phrase
is seen in a text of any length. Gradients flow only through those strongest places.
A quarter of the labelled texts sets the scale of the scores and, by language, the
threshold with the best F1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvloom.llm import text as T
from cnvloom.llm.tables import written
from cnvloom.llm.training import SHARD_ROWS, average_model, in_order, labelled_shards

SLOT_BITS, DIM, FILTERS, WIDTHS = 17, 8, 8, (1, 2, 3)
EPOCHS, BATCH, RATE = 4, 32, 0.05
PAD = max(WIDTHS)
#: Labelled positives that a language needs for a threshold of its own.
OWN_THRESHOLD = 20
#: Margins are counted in steps of this size to set scale and thresholds.
STEP = 0.001


def _slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Both table rows of each word; every text ends in ``PAD`` empty words (row 0)."""
    hashes, count = T.words(texts)
    slots = np.zeros((2, int(count.sum()) + PAD * len(texts)), np.int32)
    at = np.arange(len(hashes)) + PAD * np.repeat(np.arange(len(texts)), count)
    slots[0, at] = (hashes >> T.U(64 - SLOT_BITS)).astype(np.int32) + 1
    slots[1, at] = (hashes & T.U((1 << SLOT_BITS) - 1)).astype(np.int32) + 1
    return slots, count + PAD


def _answers(model: dict, slots: np.ndarray, size: np.ndarray):
    """Embedded words, and each filter's answer at each place by width."""
    words = model["table"][slots[0]] + model["table"][slots[1]]
    end, out = np.cumsum(size), []
    for w in WIDTHS:
        answer = np.zeros((len(words), FILTERS), np.float32)
        for k in range(w):
            answer[:len(words) - k] += words[k:] @ model[f"filter{w}"][k]
        for k in range(1, w):
            answer[end - k] = -1e9
        out.append(answer + model[f"bias{w}"])
    return words, out


def _margin(model: dict, slots: np.ndarray, size: np.ndarray) -> np.ndarray:
    start = np.cumsum(size) - size
    pooled = [np.maximum.reduceat(a, start) for a in _answers(model, slots, size)[1]]
    return np.maximum(np.concatenate(pooled, axis=1), 0) @ model["out"] + model["shift"][0]


def _new_model(rows: list[np.ndarray], labels: np.ndarray) -> tuple[dict, np.ndarray]:
    """Random filters and embeddings, but for the first coordinate of a word: its log odds in ``rows``.

    Also the number of rows that hold each word.
    """
    rng = np.random.default_rng(2)
    seen = np.zeros((2, (1 << SLOT_BITS) + 1))
    for slots, label in zip(rows, labels):
        seen[label, np.unique(slots)] += 1
    base = (labels.sum() + 1) / (len(labels) + 2)
    table = rng.normal(0, 0.01, (seen.shape[1], DIM)).astype(np.float32)
    table[:, 0] = (np.log((seen[1] + 5 * base) / (seen[0] + 5 * (1 - base))) - np.log(base / (1 - base))) / 4
    table[0] = 0
    model = {"table": table, "out": np.full(FILTERS * len(WIDTHS), 0.3, np.float32), "shift": np.array([-2.0], np.float32)}
    for w in WIDTHS:
        model[f"filter{w}"] = rng.normal(0, 0.1, (w, DIM, FILTERS)).astype(np.float32)
        model[f"filter{w}"][:, 0] += 1 / w
        model[f"bias{w}"] = np.full(FILTERS, -0.5, np.float32)
    return model, seen.sum(0)


def _learn(model: dict, rows: list[np.ndarray], labels: np.ndarray) -> None:
    """Adagrad over small batches of whole texts."""
    past = {k: np.full(v.shape, 0.1, np.float32) for k, v in model.items()}

    def move(name, gradient, at=slice(None)):
        if name == "table":
            np.add.at(past[name], at, gradient ** 2)
            np.add.at(model[name], at, -RATE * gradient / np.sqrt(past[name][at]))
        else:
            past[name] += gradient ** 2
            model[name] -= RATE * gradient / np.sqrt(past[name])

    rng = np.random.default_rng(3)
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), BATCH):
            own = order[i:i + BATCH]
            slots, size = np.concatenate([rows[k] for k in own], axis=1), np.array([rows[k].shape[1] for k in own])
            start = np.cumsum(size) - size
            words, answers = _answers(model, slots, size)
            best = [np.stack([a[s:s + n].argmax(0) + s for s, n in zip(start, size)]) for a in answers]
            pooled = np.concatenate([np.take_along_axis(a, b, 0) for a, b in zip(answers, best)], axis=1)
            active = np.maximum(pooled, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ model["out"] + model["shift"][0], -30, 30))) - labels[own]).astype(np.float32) / len(own)
            back = error[:, None] * model["out"] * (pooled > 0)
            move("out", error @ active)
            move("shift", error.sum(keepdims=True))
            for c, w in enumerate(WIDTHS):
                flow, at = back[:, c * FILTERS:(c + 1) * FILTERS], best[c]
                filters = np.zeros_like(model[f"filter{w}"])
                for k in range(w):
                    place = np.minimum(at + k, len(words) - 1)
                    filters[k] = np.einsum("df,dfe->ef", flow, words[place])
                    step = (flow[:, :, None] * model[f"filter{w}"][k].T[None]).reshape(-1, DIM)
                    for slot in slots:
                        move("table", step, slot[place].ravel())
                move(f"filter{w}", filters)
                move(f"bias{w}", flow.sum(0))
            model["table"][0] = 0


def _best_threshold(score: np.ndarray, count: np.ndarray, hits: np.ndarray) -> float:
    """Threshold with the best F1 over ``count`` texts at each score, ``hits`` of them toxic."""
    order = np.argsort(-score, kind="stable")
    f1 = 2 * np.cumsum(hits[order]) / (np.cumsum(count[order]) + hits.sum())
    at = int(f1.argmax())
    return float((score[order][at] + score[order][min(at + 1, len(score) - 1)]) / 2)


def _held_back(table: pa.Table) -> np.ndarray:
    """Which texts of an ordered shard are not learned from but kept to calibrate."""
    return np.arange(table.num_rows) % 4 == 3


def _fit(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the model learned from a shard, and the number of texts behind each."""
    table = table.filter(pa.array(~_held_back(table)))
    texts, labels, rows = T.utf8(table["text"]), np.array(table["label"].to_pylist(), int), []
    for i, j in T.blocks(texts):
        slots, size = _slots(texts[i:j])
        rows += np.split(slots, np.cumsum(size)[:-1], axis=1)
    model, seen = _new_model(rows, labels)
    _learn(model, rows, labels)
    weight = {k: np.full(v.shape, len(rows)) for k, v in model.items()} | {"table": np.repeat(seen, DIM)}
    return tuple(np.concatenate([part[k].ravel() for k in model]) for part in (model, weight))


def _named(numbers: np.ndarray) -> dict:
    """The model whose numbers ``_fit`` has joined."""
    start, _ = _new_model([], np.zeros(0, int))
    cuts = np.cumsum([v.size for v in start.values()])[:-1]
    return {k: part.reshape(v.shape).copy() for (k, v), part in zip(start.items(), np.split(numbers, cuts))}


def _margins(column: pa.Array, model: dict) -> np.ndarray:
    texts, out = T.utf8(column), [np.zeros(0)]
    for i, j in T.blocks(texts, 1 << 20):
        out.append(_margin(model, *_slots(texts[i:j])).astype(float))
    return np.clip(np.concatenate(out), -30, 30)


def _margin_step(text: Column, model: dict) -> Column:
    """A text's margin in steps of ``STEP``."""
    def step(column: pa.Array) -> pa.Array:
        return pa.array(np.rint(_margins(column, model) / STEP).astype(np.int64))

    step.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(step, "long")(text)


def _held_steps(table: pa.Table) -> pa.Table:
    table = in_order(table)
    held = table.filter(pa.array(_held_back(table)))
    return pa.table({"lang": held["lang"], "step": held["text"], "label": held["label"].cast(pa.int64())})


def _calibrate(model: dict, shards: DataFrame) -> dict:
    """Scale the model's margins to probabilities, and return the thresholds by language.

    ``shards`` has the texts' margins in place of the texts.
    """
    margins = shards.groupBy("shard").applyInArrow(_held_steps, "lang string, step long, label long")
    held = written(margins.groupBy("lang", "step").agg(F.count("*").alias("n"), F.sum("label").alias("hits")), "margins")

    def columns(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        step, count, hits = np.array([(r.step, r.n, r.hits) for r in rows], float).reshape(-1, 3).T
        return step * STEP, count, hits

    thresholds = {None: 0.5}
    margin, count, hits = columns(held.groupBy("step").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).orderBy("step").collect())
    total = count.sum()
    if not 0 < hits.sum() < total:
        return thresholds
    slope, shift = 1.0, 0.0
    spread = np.sqrt((count * margin ** 2).sum() / total - ((count * margin).sum() / total) ** 2)

    def score(margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))

    for _ in range(500):
        error = count * score(margin) - hits
        slope, shift = max(0.1, slope - 0.1 * (error * margin).sum() / total / (1 + spread)), shift - 0.5 * error.sum() / total
    model["out"], model["shift"] = model["out"] * np.float32(slope), (model["shift"] * slope + shift).astype(np.float32)
    thresholds[None] = _best_threshold(score(margin), count, hits)
    frequent = held.filter("lang <> ''").groupBy("lang").agg(F.sum("hits").alias("all")).filter(F.col("all") >= OWN_THRESHOLD)
    by_lang: dict[str, list] = {}
    for r in held.join(frequent, "lang").orderBy("lang", "step").collect():
        by_lang.setdefault(r.lang, []).append(r)
    for name, rows in by_lang.items():
        margin, count, hits = columns(rows)
        thresholds[name] = _best_threshold(score(margin), count, hits)
    return thresholds


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, label_col: str = "toxic",
                   lang_col: str | None = "lang", shard_rows: int = SHARD_ROWS, **columns: str) -> tuple[dict, dict]:
    """The model and the thresholds by language (key None: all others), from all labelled texts, ``shard_rows`` at a time.

    Without any labelled text every score is 0.5 and so is the threshold.
    """
    usable = F.lit(True) if usable is None else usable
    def shards(value: Column | None = None) -> DataFrame:
        return labelled_shards(docs, labels, label_col, usable, lang_col=lang_col, shard_rows=shard_rows, value=value, **columns)

    found = average_model(shards(), _fit)
    if found is None:
        return {k: v * 0 for k, v in _new_model([], np.zeros(0, int))[0].items()}, {None: 0.5}
    model = _named(found)
    # Texts are scored where they lie; only their margins move.
    return model, _calibrate(model, shards(_margin_step(F.col(columns.get("text_col", "text")), model)))


def toxicity_score(text: Column, model: dict) -> Column:
    """Probability that a text is toxic; null and empty texts have one too."""
    def score(column: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-_margins(column, model))), pa.float64())

    score.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text)


def above_threshold(score: Column, lang: Column, thresholds: dict) -> Column:
    """Is a score above the threshold of its language?"""
    limit = F.lit(thresholds[None])
    for name, value in thresholds.items():
        if name is not None:
            limit = F.when(lang == name, F.lit(value)).otherwise(limit)
    return score >= limit
