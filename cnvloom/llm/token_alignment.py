"""Alignment of two tokenizers: which of their tokens end at the same bytes of the same texts.

Most tokens of one vocabulary also stand in the other. An array, made once, gives for each
id of the first vocabulary the id with the same bytes in the second; pairs that follow it
are counted in one vector as long as the vocabulary. Only the other pairs are shuffled,
and of those each block of documents sends every distinct one once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.llm import text as T
from cnvloom.llm.tables import parts_for, whole_row, written

#: How a byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of packed pairs in a block of documents.
BLOCK_BYTES = 16 << 20
_COUNTS = "array<struct<id:bigint,n:bigint>>"


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: visible Latin-1 characters
    stand for themselves, the other bytes for the letters from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabularies:
    """Two tokenizers, the bytes of their tokens and the ids they share.

    ``byte_bpe`` is a byte-level BPE vocabulary in JSON, ``piece_model`` a sentence-piece
    model that puts a space before each text.
    """

    def __init__(self, byte_bpe: str, piece_model: str):
        with open(byte_bpe, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [b.id_to_piece(i) for i in range(b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        # A piece goes before the single byte of the same value, which only stands in for missing pieces.
        first = {t: i for i, t in enumerate(self.b_bytes) if b.is_byte(i)}
        first |= {t: i for i, t in enumerate(self.b_bytes) if not b.is_byte(i)}
        self.same = np.array([first.get(t, -1) for t in self.a_bytes])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers for a space and each text; none where either loses bytes."""
        a = [self.a.encode_ordinary(f" {t}") if t else [] for t in texts]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = b" " + text.encode() if text else b""
            if any(b"".join(map(known.__getitem__, ids)) != whole for known, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))):
                a[i], b[i] = [], []
        return a, b


@lru_cache(maxsize=1)
def _vocabularies(byte_bpe: str, piece_model: str) -> Vocabularies:
    return Vocabularies(byte_bpe, piece_model)


def _flat(ids: list[list[int]], known: list[bytes], first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids of a block, the byte at which each token ends, and the number of ids of each text."""
    count = np.array([len(x) for x in ids], np.int64)
    flat = np.fromiter(chain.from_iterable(ids), np.int64, int(count.sum()))
    end = np.cumsum(np.array([len(t) for t in known], np.int64)[flat])
    start = np.concatenate(([0], end))[np.cumsum(count) - count]
    return flat, end + np.repeat(first - start, count), count


def _written_out(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray) -> tuple[bytes, np.ndarray]:
    """``a1,a2|b1;`` for all groups, and where the text of each group ends."""
    n_a, n_b = len(a), len(b)
    a_stop, b_stop = np.flatnonzero(a_last) + 1, np.flatnonzero(b_last) + 1
    ids, sign = np.empty(n_a + n_b, np.int64), np.empty(n_a + n_b, np.uint8)
    # A token comes after all groups before its own; those of B also after the A side of theirs.
    at_a = np.arange(n_a) + np.concatenate(([0], b_stop))[np.cumsum(a_last) - a_last]
    at_b = np.arange(n_b) + a_stop[np.cumsum(b_last) - b_last]
    ids[at_a], ids[at_b] = a, b
    sign[at_a], sign[at_b] = np.where(a_last, ord("|"), ord(",")), np.where(b_last, ord(";"), ord(","))
    width = len(str(int(ids.max(initial=0))))
    digits = np.empty((len(ids), width + 1), np.uint8)
    digits[:, width] = sign
    shown = np.ones(digits.shape, bool)
    for k in range(width):
        power = 10 ** (width - 1 - k)
        digits[:, k] = ids // power % 10 + ord("0")
        shown[:, k] = (ids >= power) | (power == 1)
    length = np.cumsum(shown.sum(axis=1))
    return digits[shown].tobytes(), length[at_b[b_last]]


def _counted(ids: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """For each text its distinct ids with their numbers."""
    order = np.lexsort((ids, owner))
    ids, owner = ids[order], owner[order]
    new = np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (owner[1:] != owner[:-1])))[:len(ids)])
    n = np.diff(np.append(new, len(ids)))
    rows = pa.StructArray.from_arrays([pa.array(ids[new], pa.int64()), pa.array(n, pa.int64())], ["id", "n"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[new], np.arange(texts + 1)), pa.int32()), rows)


def _align(vocabularies: Vocabularies, texts: list[str]) -> dict[str, pa.Array]:
    """Token groups and links of a block of texts."""
    v, n = vocabularies, len(texts)
    a_ids, b_ids = v.encode(texts)
    size = np.array([len(t.encode()) + 1 for t in texts], np.int64)
    first = np.cumsum(size) - size
    (a, a_end, n_a), (b, b_end, n_b) = _flat(a_ids, v.a_bytes, first), _flat(b_ids, v.b_bytes, first)
    ends = np.zeros((2, int(size.sum()) + 1), bool)
    ends[0, a_end], ends[1, b_end] = True, True
    a_last, b_last = ends[1, a_end], ends[0, b_end]
    text, stop = _written_out(a, b, a_last, b_last)
    owner = np.searchsorted(first, a_end[a_last] - 1, "right") - 1
    edge = np.searchsorted(owner, np.arange(n + 1))
    cut = np.concatenate(([0], stop))[edge]
    # One token on each side, with the same bytes: the array of shared ids tells the pair.
    single = (np.diff(np.flatnonzero(a_last), prepend=-1) == 1) & (np.diff(np.flatnonzero(b_last), prepend=-1) == 1)
    left, right = a[a_last], b[b_last]
    plain = single & (v.same[left] == right)
    return {
        "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.diff(edge)),
        "groups": pa.array([text[i:max(i, j - 1)].decode() for i, j in zip(cut[:-1], cut[1:])], pa.string()),
        "plain": _counted(left[plain], owner[plain], n),
        "pairs": _counted((left * len(v.b_bytes) + right)[~plain], owner[~plain], n)}


def token_groups(docs: DataFrame, byte_bpe: str, piece_model: str, text_col: str = "text") -> DataFrame:
    """Cut the tokens of each text into the smallest groups that cover the same bytes.

    Returns ``row`` (the columns of ``docs`` besides the text), ``n_a``, ``n_b`` (tokens), ``n_groups``,
    ``groups`` (ids of both sides, ``a1,a2|b1;a3|b2``) and the links, which are the last
    tokens of each group: ``plain`` has the A ids linked with the B id of the same bytes,
    ``pairs`` the other links as ``a * vocabulary size of B + b``, each with its number.
    Texts that are null or empty, or of which a tokenizer loses bytes, have no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabularies(byte_bpe, piece_model)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for i, j in T.blocks([t.encode() for t in texts]):
                found = _align(known, texts[i:j])
                yield pa.RecordBatch.from_arrays([batch["row"][i:j], *found.values()], ["row", *found])

    rows = docs.select(whole_row(docs.drop(text_col)).alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, n_a long, n_b long, n_groups long, groups string, plain {_COUNTS}, pairs {_COUNTS}")


def _links(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and numbers of all links, and where those of each text begin and end."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    links = lists.flatten()
    edge = np.concatenate(([0], np.cumsum(np.asarray(lists.value_lengths(), np.int64))))
    return np.asarray(pc.struct_field(links, "id")), np.asarray(pc.struct_field(links, "n")), edge


def _count_plain(size: int):
    """Add up one vector of counts for a whole task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            ids, n, _ = _links(batch["plain"])
            np.add.at(total, ids, n)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])
    return run


def _score(plain: np.ndarray, best: np.ndarray, same: np.ndarray):
    """Look up the count of every link of a block of documents."""
    def sums(value: np.ndarray, edge: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(value)))[edge])

    def run(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("id")
        known, total = np.asarray(pairs["id"]), np.asarray(pairs["total"])
        a, n, edge = _links(docs["plain"])
        n_best, count_sum = sums(n * (plain[a] == best[same[a]]), edge), sums(n * plain[a], edge)
        pair, n, edge = _links(docs["pairs"])
        count = total[np.searchsorted(known, pair)]
        n_best += sums(n * (count == best[pair % len(best)]), edge)
        count_sum += sums(n * count, edge)
        return docs.select(KEPT).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))
    return run


KEPT = ["row", "n_a", "n_b", "n_groups", "groups_sha256"]


def align_tokens(docs: DataFrame, byte_bpe: str, piece_model: str, text_col: str = "text") -> DataFrame:
    """How well two tokenizers agree on each text, judged by all texts together.

    A link is a pair of tokens that end at the same byte; its count is the number of links
    with the same two ids in the whole table. Returns ``row`` (the columns of ``docs``
    besides the text, at least one), ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose count no other pair with the same B id exceeds), ``count_sum`` (over the
    links) and ``groups_sha256`` (of ``groups`` as ``token_groups`` writes them). Texts
    without tokens have zeros and an empty ``groups_sha256``. Repeated rows count each
    time; an empty table gives no rows.
    """
    v = _vocabularies(byte_bpe, piece_model)
    groups = token_groups(docs, byte_bpe, piece_model, text_col)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    # The number of a row is written with it, so its block stays the same however often it is read.
    found = written(groups.withColumns({"groups_sha256": digest, "number": F.monotonically_increasing_id()}).drop("groups"), "token_groups")

    per_task = found.select("plain").mapInArrow(_count_plain(len(v.a_bytes)), "id long, n long")
    plain, best = np.zeros(len(v.a_bytes), np.int64), np.zeros(len(v.b_bytes), np.int64)
    # One number for each id of a vocabulary comes back, however many texts there are.
    for a, n in per_task.groupBy("id").agg(F.sum("n")).collect():
        plain[a] = n
    np.maximum.at(best, v.same[plain > 0], plain[plain > 0])

    packed = found.agg(F.sum(F.size("pairs") + F.size("plain"))).first()[0] or 0
    found = found.withColumn("block", F.pmod(F.xxhash64("number"), F.lit(parts_for(packed * 16, BLOCK_BYTES))))
    sent = written(found.select("block", F.explode("pairs").alias("x")).groupBy("block", "x.id").agg(F.sum("x.n").alias("n")), "token_pairs")
    total = sent.groupBy("id").agg(F.sum("n").alias("total"))
    for b, n in total.groupBy(F.col("id") % len(best)).agg(F.max("total")).collect():
        best[b] = max(best[b], n)

    pairs = sent.select("block", "id").join(total, "id")
    kinds = ", ".join(f"{c} {found.schema[c].dataType.simpleString()}" for c in KEPT)
    scored = found.groupBy("block").cogroup(pairs.groupBy("block")).applyInArrow(
        _score(plain, best, v.same), f"{kinds}, n_best long, count_sum long")
    return scored.withColumn("n_links", F.col("n_groups"))
