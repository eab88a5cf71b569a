"""Removal of repeated byte passages by distributed suffix sorting.

A byte goes when a string of ``length`` bytes that covers it also starts in a document
with a smaller id. The work is cut by content. Each window of ``length`` bytes is known by
its anchor, the least hash among its 16-byte strings; equal windows have equal anchors, and
neighbouring windows mostly share one, so a run of windows travels as one segment.

Documents, grouped into blocks once, are the fixed side of each step. A block sends the
anchors of its distinct segments and learns which others hold too. It sends each of those
segments once, with the smallest id that has it, and learns the smallest id for every
window. Copies of a segment thus cost one comparison. Suffixes are sorted only where one
anchor has different segments, by bucket-pointer refinement: buckets of equal 7-byte
strings are refined by the bucket numbers found at later offsets, the finer numbers serve
the buckets that follow at once, and a bucket with one suffix left is finished. An anchor
that very many segments share, such as one inside a line of every third document, would
load one task; its segments are sent as single windows instead, spread by all their bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.llm import text as T
from cnvloom.llm.tables import parts_for, whole_row, written

GRAM = 16
FIRST = 7
BLOCK_BYTES = 6 << 20
#: Text bytes whose anchors one task compares.
PART_BYTES = 3 << 19
#: Segments with one anchor, each counted once for a block, above which they travel as single windows.
HOT_SEGMENTS = 5000
#: Groups of buckets that are refined one after the other.
PASSES = 4
_NONE = np.iinfo(np.int64).max


def _binary(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(x).tobytes() for x in arrays]


def _ordered(table: pa.Table) -> tuple[pa.Table, list[bytes]]:
    """A block's documents in an order that depends on their content alone."""
    table = table.sort_by([("id", "ascending"), ("print", "ascending")])
    return table, T.utf8(table["text"])


def _segments(texts: list[bytes], length: int):
    """Anchor, document, start and number of windows of each segment, and the joined texts."""
    size = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
    first = np.cumsum(size) - size
    width, found = length - GRAM + 1, []
    step = 1 << 18
    for at in range(0, int(size.sum()), step):
        part = data[at:at + step + length]
        eight = np.ndarray(len(part) - 7, "<u8", part, strides=(1,)).astype(T.U)
        least = T.mix(eight[:len(part) - GRAM + 1] * T.U(0x9E3779B97F4A7C15) + eight[8:8 + len(part) - GRAM + 1])
        reach = 1
        while reach * 2 <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < width:
            least = np.minimum(least[:reach - width], least[width - reach:])
        least = least[:min(step, int(size.sum()) - at)]
        new = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        found.append((new + at, least[new]))
    start = np.concatenate([x[0] for x in found] or [np.zeros(0, np.int64)])
    anchor = np.concatenate([x[1] for x in found] or [np.zeros(0, T.U)])
    # A run also ends with its document; windows that would cross into the next one are none.
    cut = first[size >= length]
    at = np.searchsorted(start, cut, "right") - 1
    start, anchor = np.concatenate((start, cut)), np.concatenate((anchor, anchor[at]))
    order = np.argsort(start, kind="stable")
    start, anchor = start[order], anchor[order]
    stop = np.append(start[1:], int(size.sum()))
    doc = np.searchsorted(first, start, "right") - 1
    count = np.minimum(stop, (first + size)[doc] - length + 1) - start
    ok = count > 0
    return anchor[ok], doc[ok], start[ok], count[ok], data, first


def _usable(table: pa.Table, texts: list[bytes]) -> list[bytes]:
    """Texts of rows without an id take no part."""
    return [t if ok else b"" for t, ok in zip(texts, table["id"].is_valid().to_pylist())]


def _by_part(part: np.ndarray, parts: int):
    order = np.argsort(part, kind="stable")
    edge = np.searchsorted(part[order], np.arange(parts + 1))
    return [(p, order[edge[p]:edge[p + 1]]) for p in np.flatnonzero(np.diff(edge))]


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``start, start + 1, ..`` for each of the given counts, one after another."""
    return np.arange(int(count.sum())) + np.repeat(start - (np.cumsum(count) - count), count)


class _Block:
    """The segments of a block of documents, and which of them are copies of one string."""

    def __init__(self, table: pa.Table, length: int, parts: int):
        self.table, self.texts = _ordered(table)
        self.length, self.parts = length, parts
        self.anchor, self.doc, self.start, self.count, self.data, self.first = _segments(_usable(self.table, self.texts), length)
        self.ids = np.asarray(self.table["id"].fill_null(0))
        ends = self.start + self.count + length - 1
        self.string, self.at = _numbered(self.data.tobytes(), self.start, ends)
        self.least = _least(self.string, self.ids[self.doc], len(self.at))
        self.own = _by_part((self.anchor[self.at] % T.U(parts)).astype(np.int64), parts)

    def states(self, marks: dict[int, bytes]) -> np.ndarray:
        """For each string: 0 no other block has its anchor, 1 some have, 2 very many have."""
        state = np.zeros(len(self.at), np.uint8)
        for part, own in self.own:
            state[own] = np.frombuffer(marks[part], np.uint8)
        return state

    def windows(self, state: np.ndarray):
        """Windows of the strings with frequent anchors: their places, numbers, and one place for each number."""
        hot = self.at[state == 2]
        place = _spread(self.start[hot], self.count[hot])
        number, at = _numbered(self.data.tobytes(), place, place + self.length)
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        mixed = np.zeros(len(at), T.U)
        for k in [*range(0, self.length - 8, 8), self.length - 8]:
            mixed = T.mix(mixed ^ eight[place[at] + k])
        return place, number, at, _by_part((mixed % T.U(self.parts)).astype(np.int64), self.parts)


def _numbered(data: bytes, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each string, equal for equal ones, and one place of each number."""
    known: dict[bytes, int] = {}
    number = np.fromiter((known.setdefault(data[a:b], len(known)) for a, b in zip(start.tolist(), end.tolist())), np.int64, len(start))
    return number, np.unique(number, return_index=True)[1]


def _least(number: np.ndarray, value: np.ndarray, size: int) -> np.ndarray:
    """The least value of each number."""
    out = np.full(size, _NONE)
    np.minimum.at(out, number, value)
    return out


def _send_anchors(length: int, parts: int):
    """One row for each part of the anchors, with four bytes of each."""
    def run(table: pa.Table) -> pa.Table:
        block = _Block(table, length, parts)
        short = (block.anchor[block.at] >> T.U(32)).astype(np.uint32)
        return pa.table({
            "part": pa.array([p for p, _ in block.own], pa.int64()),
            "block": pa.array([table["block"][0].as_py()] * len(block.own), pa.int64()),
            "anchors": pa.array([short[x].tobytes() for _, x in block.own], pa.binary())})
    return run


def _mark_repeated(hot: int):
    """The state of each anchor: held once, by several segments, or by more than ``hot``."""
    def run(table: pa.Table) -> pa.Table:
        blobs = table["anchors"].to_pylist()
        _, which, count = np.unique(np.frombuffer(b"".join(blobs), np.uint32), return_inverse=True, return_counts=True)
        state = ((count > 1).astype(np.uint8) + (count > hot))[which].astype(np.uint8)
        cuts = np.cumsum([len(b) // 4 for b in blobs])[:-1]
        return pa.table({"block": table["block"], "part": table["part"],
                         "marks": pa.array([x.tobytes() for x in np.split(state, cuts)], pa.binary())})
    return run


def _send_strings(length: int, parts: int):
    """Each string whose anchor others have, or each of its windows, with its smallest id."""
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        out = {k: [] for k in ("part", "block", "single", "strings", "counts", "ids", "anchors")}
        if docs.num_rows and marks.num_rows:
            block = _Block(docs, length, parts)
            data, number = block.data.tobytes(), docs["block"][0].as_py()
            state = block.states(dict(zip(marks["part"].to_pylist(), marks["marks"].to_pylist())))

            def add(part: int, single: bool, start: np.ndarray, count: np.ndarray, ids: np.ndarray, anchor: np.ndarray) -> None:
                text = b"".join([data[a:b] for a, b in zip(start.tolist(), (start + count + length - 1).tolist())])
                for k, v in zip(out, (part, number, single, text, *_binary(count.astype(np.int32), ids, (anchor >> T.U(32)).astype(np.uint32)))):
                    out[k].append(v)

            for part, own in block.own:
                own = own[state[own] == 1]
                if len(own):
                    at = block.at[own]
                    add(part, False, block.start[at], block.count[at], block.least[own], block.anchor[at])
            place, which, at, spread = block.windows(state)
            hot = np.flatnonzero(state == 2)
            least = _least(which, np.repeat(block.least[hot], block.count[block.at[hot]]), len(at))
            for part, own in spread:
                add(part, True, place[at[own]], np.ones(len(own), np.int64), least[own], np.zeros(len(own), T.U))
        kinds = [pa.int64()] * 2 + [pa.bool_()] + [pa.binary()] * 4
        return pa.table({k: pa.array(v, t) for (k, v), t in zip(out.items(), kinds)})
    return run


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``length`` bytes."""
    padded, n = np.concatenate((data, np.zeros(FIRST, np.uint8))), len(data)
    key = np.zeros(n, T.U)
    for k in range(FIRST):
        key = (key << T.U(8)) | padded[k:k + n]
    order = np.argsort(key, kind="stable")
    # A bucket's number is the place of its first suffix, so finer buckets fit in between.
    new = np.concatenate(([True], np.diff(key[order]) != 0))
    bucket = np.empty(n, np.int64)
    bucket[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    cuts = np.flatnonzero(new)[np.linspace(0, new.sum(), PASSES + 1).astype(np.int64)[:-1]]
    for first, last in zip(cuts, [*cuts[1:], n]):
        place = np.arange(first, last)
        for depth in range(FIRST, length, FIRST):
            own = bucket[order[place]]
            edge = np.concatenate(([True], own[1:] != own[:-1], [True]))
            place = place[~(edge[:-1] & edge[1:])]
            if not len(place):
                break
            suffix = order[place]
            own, later = bucket[suffix], bucket[np.minimum(suffix + depth, n - 1)]
            by = np.lexsort((later, own))
            suffix, own, later = suffix[by], own[by], later[by]
            new = np.concatenate(([True], (own[1:] != own[:-1]) | (later[1:] != later[:-1])))
            order[place] = suffix
            bucket[suffix] = place[np.maximum.accumulate(np.where(new, np.arange(len(place)), 0))]
    return order


def equal_windows(data: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` bytes at each of ``windows``, equal where they are equal."""
    index = np.full(len(data), -1)
    index[windows] = np.arange(len(windows))
    order = index[suffix_order(data, length)]
    order = order[order >= 0]
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    other = np.zeros(max(len(order) - 1, 0), bool)
    for k in [*range(0, length - 8, 8), length - 8]:
        word = eight[windows[order] + k]
        other |= word[1:] != word[:-1]
    number = np.empty(len(windows), np.int64)
    number[order] = np.cumsum(np.concatenate(([False], other)))[:len(order)]
    return number


def _find_least(length: int):
    """The smallest document id for every window of every string, in runs of equal ids."""
    def run(table: pa.Table) -> pa.Table:
        read = lambda c, kind: np.frombuffer(b"".join(table[c].to_pylist()), kind)
        data, count, ids = b"".join(table["strings"].to_pylist()), read("counts", np.int32).astype(np.int64), read("ids", np.int64)
        rows = np.array([len(x) // 8 for x in table["ids"].to_pylist()], np.int64)
        single = np.repeat(np.asarray(table["single"].to_pylist(), bool), rows)
        end = np.cumsum(count + length - 1)
        number, at = _numbered(data, end - count - length + 1, end)
        least = _least(number, ids, len(at))
        each = count[at]
        first, window = np.cumsum(each) - each, np.repeat(least, each)
        _, which, n = np.unique(read("anchors", np.uint32)[at], return_inverse=True, return_counts=True)
        several = np.flatnonzero((n[which] > 1) & ~single[at])
        if len(several):
            text = np.frombuffer(b"".join([data[a:b] for a, b in zip((end - count - length + 1)[at[several]].tolist(), end[at[several]].tolist())]), np.uint8)
            size = each[several] + length - 1
            same = equal_windows(text, _spread(np.cumsum(size) - size, each[several]), length)
            window[_spread(first[several], each[several])] = _least(same, np.repeat(least[several], each[several]), int(same.max()) + 1)[same]
        told = window[_spread(first[number], count)]
        # Runs end with their row; the strings of a row follow each other.
        stop = np.cumsum(np.add.reduceat(count, np.cumsum(rows) - rows)) if len(rows) else rows
        new = np.flatnonzero(np.concatenate(([True], told[1:] != told[:-1])) | np.isin(np.arange(len(told)), stop))
        length_of = np.diff(np.append(new, len(told))).astype(np.int32)
        cuts = np.searchsorted(new, stop)[:-1]
        return pa.table({"block": table["block"], "part": table["part"], "kind": pa.array(np.where(table["single"].to_pylist(), 2, 1), pa.int32()),
                         "told": pa.array([x.tobytes() for x in np.split(length_of, cuts)], pa.binary()),
                         "ids": pa.array([x.tobytes() for x in np.split(told[new], cuts)], pa.binary())})
    return run


def _repeated(block: _Block, told: pa.Table) -> np.ndarray:
    """Document, begin and end of each run of bytes that a smaller document holds."""
    answers = {(r["kind"], r["part"]): r for r in told.to_pylist()}
    ids_of = lambda kind, part: np.repeat(np.frombuffer(answers[kind, part]["ids"], np.int64), np.frombuffer(answers[kind, part]["told"], np.int32))
    state = block.states({part: r["told"] for (kind, part), r in answers.items() if kind == 0})
    count = block.count[block.at]
    first, window = np.cumsum(count) - count, np.repeat(block.least, count)
    for part, own in block.own:
        own = own[state[own] == 1]
        if len(own):
            window[_spread(first[own], count[own])] = ids_of(1, part)
    _, which, at, spread = block.windows(state)
    least = np.empty(len(at), np.int64)
    for part, own in spread:
        least[own] = ids_of(2, part)
    hot = np.flatnonzero(state == 2)
    window[_spread(first[hot], count[hot])] = least[which]

    own = np.flatnonzero(((state > 0) | (np.bincount(block.string, minlength=len(state)) > 1))[block.string])
    number = block.count[own]
    gone = window[_spread(first[block.string[own]], number)] < np.repeat(block.ids[block.doc[own]], number)
    place = _spread(block.start[own], number)[gone]
    edge = np.flatnonzero(np.concatenate(([True], np.diff(place) != 1, [True]))) if len(place) else np.zeros(1, np.int64)
    begin, end = place[edge[:-1]], place[edge[1:] - 1] + block.length
    doc = np.searchsorted(block.first, begin, "right") - 1
    return np.stack((doc, begin - block.first[doc], end - block.first[doc]), axis=1)


def _cut(length: int, parts: int):
    """Remove the repeated bytes from each document of a block."""
    def run(docs: pa.Table, told: pa.Table) -> pa.Table:
        block = _Block(docs, length, parts)
        docs, texts, cuts = block.table, block.texts, _repeated(block, told)
        edge = np.searchsorted(cuts[:, 0], np.arange(len(texts) + 1))
        out = {k: [] for k in ("n_removed", "n_spans", "kept_sha256", "kept_text")}
        for text, i, j in zip(texts, edge[:-1], edge[1:]):
            kept, n_spans, at = text, 0, 0
            if i < j:
                begin, end = cuts[i:j, 1], np.maximum.accumulate(cuts[i:j, 2])
                new = np.flatnonzero(np.concatenate(([True], begin[1:] > end[:-1])))
                begin, end = begin[new], end[np.append(new[1:], j - i) - 1]
                kept, n_spans = b"".join([text[a:b] for a, b in zip([0, *end], [*begin, len(text)])]), len(new)
            out["n_removed"].append(len(text) - len(kept))
            out["n_spans"].append(n_spans)
            out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
            out["kept_text"].append(kept.decode(errors="ignore"))
        table = docs.select(["row"]).append_column("n_bytes", pa.array([len(t) for t in texts], pa.int64()))
        for name, kind in (("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept_text", pa.string())):
            table = table.append_column(name, pa.array(out[name], kind))
        return table
    return run


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 50) -> DataFrame:
    """Cut every passage of ``length`` or more bytes that a smaller document also holds.

    Returns ``row`` (all columns of ``docs`` as they were), ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` (of the bytes kept) and
    ``kept_text`` (those bytes as text; parts of a character whose other bytes went are
    left out). Strings are judged on the input, not on what is left, and never cross
    documents. A null text counts as empty. Rows with a null id neither lose passages nor
    cause others to; rows with equal ids do not shorten each other.
    """
    if length < 2 * GRAM:
        raise ValueError(f"passages must have at least {2 * GRAM} bytes")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0]
    n_blocks, parts = parts_for(total, BLOCK_BYTES), parts_for(total, PART_BYTES)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), whole_row(docs).alias("row"))
    rows = rows.withColumn("print", F.xxhash64("id", "text")).withColumn("block", F.expr(f"pmod(print, {n_blocks})"))
    blocks = rows.groupBy("block")
    marks = written(blocks.applyInArrow(_send_anchors(length, parts), "part long, block long, anchors binary")
                    .groupBy("part").applyInArrow(_mark_repeated(HOT_SEGMENTS), "block long, part long, marks binary"), "anchor_marks")
    least = (blocks.cogroup(marks.groupBy("block"))
             .applyInArrow(_send_strings(length, parts), "part long, block long, single boolean, strings binary, "
                           "counts binary, ids binary, anchors binary")
             .groupBy("part").applyInArrow(_find_least(length), "block long, part long, kind int, told binary, ids binary"))
    told = least.unionByName(marks.select("block", "part", F.lit(0).alias("kind"), F.col("marks").alias("told"), F.lit(None).cast("binary").alias("ids")))
    kind = rows.select("row").schema["row"].dataType.simpleString()
    return blocks.cogroup(told.groupBy("block")).applyInArrow(
        _cut(length, parts), f"row {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
