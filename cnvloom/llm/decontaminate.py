"""Training documents that contain benchmark items.

Benchmark items form an inverted index of word pairs with BM25 impacts, each divided by
the item's own best score, so that 1 means the whole item. Every passage of every
document is a query. Upper bounds decide what is scored, as in block-max WAND: first the
largest impact of each pair over all items, then over each block of items; only blocks
that can still reach the threshold are scored exactly, so nothing above it is missed.
Retrieved items are scored again in passages of their own length, so that no other item
has a say in where they are found, and confirmed on the words of question and answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.llm import text as T
from cnvloom.llm.tables import parts_for, written

K1, B = 1.2, 0.75
BLOCK_ITEMS = 8
#: Words that a passage advances by at least, however short the item.
LEAST_REACH = 32
#: Benchmark text that one task indexes; documents meet a larger benchmark part by part.
INDEX_BYTES = 2 << 20
#: Document text that one task searches.
BLOCK_BYTES = 6 << 20
ITEM = "key long, item long, n_pairs long, n_words long, question binary, answer binary, pairs array<struct<pair:long,times:int>>"
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions of the ranges from ``first`` up to ``last``."""
    size = last - first
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


class _Index:
    """Postings ``(pair, item, impact)`` in this order, with their maxima by block and over all.

    ``n_items``, ``mean`` pairs of an item and ``reach`` describe the whole benchmark, of
    which ``items`` may be a part.
    """

    def __init__(self, items: pa.Table, n_items: int, mean: float, reach: int):
        self.ids, self.reach = items["item"].to_numpy(), reach
        self.own_reach = np.maximum(LEAST_REACH, items["n_words"].to_numpy())
        self.question, self.answer = ([np.frombuffer(x, T.U) for x in items[c].to_pylist()] for c in ("question", "answer"))
        posting = items["postings"].combine_chunks()
        owner = np.repeat(np.arange(len(self.ids)), posting.value_lengths().to_numpy())
        pair, times, held = (posting.flatten().field(k).to_numpy() for k in range(3))
        length = items["n_pairs"].to_numpy()[owner]
        impact = np.log(1 + (n_items - held + 0.5) / (held + 0.5)) * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean))
        impact /= np.maximum(np.bincount(owner, impact, len(self.ids)), 1e-9)[owner]
        order = np.lexsort((owner, pair.view(T.U)))
        pair, self.item, self.impact = pair.view(T.U)[order], owner[order], impact[order]
        block = self.item // BLOCK_ITEMS
        new = np.concatenate(([True], pair[1:] != pair[:-1]))
        self.run = np.flatnonzero(new | np.concatenate(([True], block[1:] != block[:-1])))
        self.block, self.by_block = block[self.run], np.maximum.reduceat(self.impact, self.run)
        self.pairs, self.most = pair[new], np.maximum.reduceat(self.impact, np.flatnonzero(new))
        by_item = np.argsort(self.item, kind="stable")
        self.item_pairs, self.item_impact = (np.cumsum(new) - 1)[by_item], self.impact[by_item]
        self.item_edge = np.searchsorted(self.item[by_item], np.arange(len(self.ids) + 1))
        self.first_run = np.append(np.searchsorted(self.run, np.flatnonzero(new)), len(self.run))
        self.run = np.append(self.run, len(pair))
        self.bits = max(16, int(len(self.pairs)).bit_length() + 6)
        self.seen = np.zeros(1 << self.bits, bool)
        self.seen[self.pairs >> T.U(64 - self.bits)] = True

    def scores(self, own: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
        """Items that reach ``least`` with the pairs ``own``, and their scores."""
        runs = _spread(self.first_run[own], self.first_run[own + 1])
        bound = np.bincount(self.block[runs], self.by_block[runs])
        runs = runs[bound[self.block[runs]] >= least]
        at = _spread(self.run[runs], self.run[runs + 1])
        score = np.bincount(self.item[at], self.impact[at])
        for item in np.flatnonzero(score >= least):
            yield int(item), float(score[item])

    def search(self, texts: list[bytes], least: float, overlap: float) -> Iterator[tuple]:
        """Text index, item id, score and overlaps of each item found in each text."""
        hashes, count = T.words(texts)
        pair, owner = T.shingles(hashes, count, 2)
        hit = np.flatnonzero(self.seen[pair >> T.U(64 - self.bits)])
        at = np.minimum(np.searchsorted(self.pairs, pair[hit]), len(self.pairs) - 1)
        ok = self.pairs[at] == pair[hit]
        hit, at, doc = hit[ok], at[ok], owner[hit[ok]]
        if not len(hit):
            return
        # Passages of three times the longest item, one begun at each length, hold whole any
        # passage of twice an item's own length.
        own_first = np.searchsorted(owner, np.arange(len(texts)))
        place = hit - own_first[doc]
        first = np.cumsum(count // self.reach + 3) - (count // self.reach + 3)
        passage = np.concatenate([first[doc] + place // self.reach + k for k in range(3)])
        key = np.unique(passage.astype(np.int64) * len(self.pairs) + np.tile(at, 3))
        passage, pairs = key // len(self.pairs), key % len(self.pairs)
        edge = np.flatnonzero(np.concatenate(([True], passage[1:] != passage[:-1])))
        last = np.append(edge[1:], len(pairs))
        best: dict[tuple[int, int], tuple] = {}
        words_at = np.cumsum(count) - count
        doc_edge = np.searchsorted(doc, np.arange(len(texts) + 1))
        for k in np.flatnonzero(np.add.reduceat(self.most[pairs], edge) >= least):
            for item, _ in self.scores(pairs[edge[k]:last[k]], least):
                d = int(np.searchsorted(first, passage[edge[k]], "right")) - 1
                begin = (int(passage[edge[k]] - first[d]) - 2) * self.reach
                near = slice(*(doc_edge[d] + np.searchsorted(place[doc_edge[d]:doc_edge[d + 1]], (begin, begin + 3 * self.reach))))
                words = hashes[words_at[d]:words_at[d] + count[d]]
                for found in self.confirmed(item, place[near], at[near], words, least, overlap):
                    best[d, item] = max(found, best.get((d, item), found))
        for (d, item), found in best.items():
            yield d, int(self.ids[item]), *found

    def confirmed(self, item: int, place: np.ndarray, pairs: np.ndarray, words: np.ndarray, least: float, overlap: float) -> Iterator[tuple]:
        """Score and overlaps of an item in each passage of twice its length that holds enough of it."""
        own = slice(self.item_edge[item], self.item_edge[item + 1])
        known, impact, reach = self.item_pairs[own], self.item_impact[own], int(self.own_reach[item])
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        held = known[at] == pairs
        part = place[held] // reach
        key = np.unique(np.concatenate((part, part + 1)) * len(known) + np.tile(at[held], 2))
        score = np.bincount(key // len(known), impact[key % len(known)])
        for k in np.flatnonzero(score >= least):
            near = words[max(0, k - 1) * reach:(k + 1) * reach + 1]
            shares = [float(np.isin(x[item], near).mean()) if len(x[item]) else 1.0 for x in (self.question, self.answer)]
            if min(shares) >= overlap:
                yield float(score[k]), *shares


def _read_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and word pairs of each item that has at least two words."""
    for batch in batches:
        out = []
        for key, item, question, answer in zip(*[batch[c].to_pylist() for c in ("key", "item", "question", "answer")]):
            words, (n, more) = T.words([(question or "").encode(), (answer or "").encode()])
            if len(words) > 1:
                n = n if more else n - n // 4
                pair, times = np.unique(T.shingles(words, np.array([len(words)]), 2)[0].view(np.int64), return_counts=True)
                out.append({"key": key, "item": item, "n_pairs": len(words) - 1, "n_words": len(words),
                            "question": np.unique(words[:n]).tobytes(), "answer": np.unique(words[n:]).tobytes(),
                            "pairs": [{"pair": p, "times": t} for p, t in zip(pair.tolist(), times.tolist())]})
        kinds = {"key": pa.int64(), "item": pa.int64(), "n_pairs": pa.int64(), "n_words": pa.int64(), "question": pa.binary(),
                 "answer": pa.binary(), "pairs": pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int32())]))}
        yield pa.RecordBatch.from_pylist(out, pa.schema(list(kinds.items())))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, overlap: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               question_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for each item in each document.

    ``least`` is the share of an item's BM25 score that a passage must reach, ``overlap``
    the share of distinct words of the question, and of the answer, that it must hold.
    Without ``answer_col`` the last quarter of an item's words counts as its answer.
    Items without at least two words and rows with a null id or text take no part. Items
    that repeat are each reported.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None)
    items = benchmark.select(F.monotonically_increasing_id().alias("key"), F.col(item_col).cast("long").alias("item"),
                             F.col(question_col).alias("question"), answer.cast("string").alias("answer"))
    items = written(items.filter("item is not null").mapInArrow(_read_items, ITEM), "benchmark-items")
    n_items, mean, longest, n_words = items.agg(F.count("*"), F.avg("n_pairs"), F.max("n_words"), F.sum("n_words")).first()
    if not n_items:
        return docs.sparkSession.createDataFrame([], FOUND)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null and text is not null")
    n_blocks = parts_for(rows.agg(F.sum(F.octet_length("text"))).first()[0], BLOCK_BYTES)
    # A word takes about six bytes of text.
    parts = parts_for(6 * n_words, INDEX_BYTES)

    single = items.select("key", F.inline("pairs"))
    held = single.groupBy("pair").agg(F.count("*").alias("held"))
    postings = single.join(held, "pair").groupBy("key").agg(F.collect_list(F.struct("pair", "times", "held")).alias("postings"))
    index = written(items.drop("pairs").join(postings, "key").withColumn("part", F.expr(f"pmod(xxhash64(key), {parts})")), "benchmark-index")
    index = index.withColumn("block", F.explode(F.expr(f"sequence(0L, {n_blocks - 1}L)")))
    rows = rows.withColumn("block", F.expr(f"pmod(xxhash64(id, text), {n_blocks})"))
    rows = rows.withColumn("part", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
    search = _searched(n_items, mean, max(LEAST_REACH, longest), least, overlap)
    return rows.groupBy("block", "part").cogroup(index.groupBy("block", "part")).applyInArrow(search, FOUND)


def _searched(n_items: int, mean: float, reach: int, least: float, overlap: float):
    def run(docs: pa.Table, items: pa.Table) -> pa.Table:
        out = []
        if docs.num_rows and items.num_rows:
            index = _Index(items, n_items, mean, reach)
            texts, ids = T.utf8(docs["text"]), docs["id"].to_numpy()
            for i, j in T.blocks(texts):
                out += [(int(ids[i + d]), *rest) for d, *rest in index.search(texts[i:j], least, overlap)]
        return pa.table({name: pa.array([r[c] for r in out], pa.int64() if c < 2 else pa.float64())
                         for c, name in enumerate(("doc_id", "item_id", "score", "question_overlap", "answer_overlap"))})
    return run
