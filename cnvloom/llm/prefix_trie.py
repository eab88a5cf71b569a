"""Trie of the prefixes that conversations share, from their sorted order.

Conversations are sorted by their turns, so those with a common prefix stand together. The
lengths of the prefixes that neighbours share go into a sparse table of range minima; each
candidate prefix finds by binary search how far its members reach to the left and to the
right, independently of all others. Conversations are sorted in parts of bounded size. A
prefix that crosses from one part into the next is summed up over its parts at the end:
at most one per depth and border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvloom.llm.tables import parts_for, written

#: Turns in a part.
PART_TURNS = 1 << 19
#: Characters of a list of ids that travel in one row.
PIECE = 1 << 16
_DIGEST = 16
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_bytes long, ends_sha256 string, key binary, parent_key binary")


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path, sizes``: a digest and the text's bytes for every turn, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.struct("turn", F.md5(F.concat(F.md5(role), text)).alias("code"),
                                            F.octet_length(text).cast("long").alias("size")).alias("x"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    whole = (rows.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
             .agg(F.array_sort(F.collect_list("x")).alias("x")))
    return whole.select("conv_id", F.unhex(F.array_join("x.code", "")).alias("path"), F.col("x.size").alias("sizes"))


class RangeMinima:
    """Sparse table: the least of any ``2 ** k`` neighbouring values."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            last, half = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from each ``first`` to its ``last``, both included."""
        k = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for level, row in enumerate(self.rows):
            own = np.flatnonzero(k == level)
            out[own] = np.minimum(row[first[own]], row[last[own] + 1 - (1 << level)])
        return out

    def extent(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far rows around ``at`` share ``depth`` turns; value i stands between rows i - 1 and i."""
        left, right = at.copy(), at.copy()
        for level in reversed(range(len(self.rows))):
            row, step = self.rows[level], 1 << level
            begin = left - step + 1
            left = np.where((begin > 0) & (row[np.maximum(begin, 0)] >= depth), left - step, left)
            ok = right + step < len(self.rows[0])
            right = np.where(ok & (row[np.where(ok, right + 1, 0)] >= depth), right + step, right)
        return left, right


def _common(a: bytes | None, b: bytes) -> int:
    """Turns that two paths share at their beginning; -1 without a neighbour."""
    if a is None:
        return -1
    n = min(len(a), len(b)) // _DIGEST
    x, y = (np.frombuffer(p, np.uint64, 2 * n).reshape(n, 2) for p in (a, b))
    other = np.flatnonzero((x != y).any(axis=1))
    return int(other[0]) if len(other) else n


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of each prefix of a path down to ``depth``."""
    state, keys = hashlib.md5(), []
    for d in range(depth + 1):
        keys.append(state.digest())
        state.update(path[d * _DIGEST:(d + 1) * _DIGEST])
    return keys


def _nodes(rows: pa.Table, border: pa.Table) -> pa.Table:
    """All prefixes in a part; those that reach into a neighbouring part have a ``key``."""
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    paths, ids, n = rows["path"].to_pylist(), np.asarray(rows["conv_id"]), rows.num_rows
    length = np.array([len(p) // _DIGEST for p in paths])
    start = np.cumsum(length) - length
    turns = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    total = np.concatenate(([0], np.cumsum(np.asarray(rows["sizes"].combine_chunks().flatten(), np.int64))))

    shared = np.concatenate(([-1], np.minimum(length[1:], length[:-1])))
    owner = np.repeat(np.arange(n), np.maximum(shared, 0))
    step = np.arange(len(owner)) - np.repeat(np.cumsum(np.maximum(shared, 0)) - np.maximum(shared, 0), np.maximum(shared, 0))
    other = np.flatnonzero((turns[start[owner] + step] != turns[start[owner - 1] + step]).any(axis=1))
    np.minimum.at(shared, owner[other], step[other])
    before, after = _common(border["before"][0].as_py(), paths[0]), _common(border["after"][0].as_py(), paths[-1])

    # Members of a prefix change only where a conversation ends or two neighbours part.
    table = RangeMinima(shared)
    at, depth = np.concatenate((np.arange(n), np.arange(1, n))), np.concatenate((length, shared[1:]))
    left, right = table.extent(at, depth)
    interval, first = np.unique(left * n + right, return_index=True)
    left, right, deepest = left[first], right[first], depth[first]
    edge = np.append(shared, -1)
    above = np.maximum(edge[left], edge[right + 1])
    stop = np.cumsum(deepest - above)
    outer = np.searchsorted(interval, np.dot((n, 1), table.extent(left, np.maximum(above, 0))))

    # One node for each depth between the enclosing interval's and the own.
    own = np.repeat(np.arange(len(interval)), deepest - above)
    node = np.arange(len(own))
    d = node - (stop - (deepest - above))[own] + above[own] + 1
    parent = np.where(d == above[own] + 1, stop[outer[own]] - 1, node - 1)
    parent[d == 0] = -1
    l, r = left[own], right[own]
    from_left, to_right = (l == 0) & (d <= before), (r == n - 1) & (d <= after)
    crossing = from_left | to_right

    upto = np.cumsum(np.append(shared[1:], after) < length)
    n_leaves = upto[r] - np.where(l > 0, upto[l - 1], 0)
    path_bytes = total[start + np.maximum(shared, 0)] - total[start]
    saved = np.cumsum(path_bytes)
    above_bytes = total[start[l] + np.maximum(d - 1, 0)] - total[start[l]]
    n_saved = saved[r] - saved[l] - (r - l) * above_bytes
    n_saved[from_left] += (total[start[0] + max(before, 0)] - total[start[0]]) - above_bytes[from_left]
    n_children = np.bincount(parent[(d > 0) & ~from_left], minlength=len(own))
    smallest = RangeMinima(ids).least(left, right)[own]

    alike = np.concatenate(([False], (shared[1:] == length[1:]) & (length[1:] == length[:-1])))
    run_end = np.append(np.flatnonzero(~alike)[1:], n)[np.cumsum(~alike) - 1]
    ending = length[l] == d
    left_keys, right_keys = _prefix_keys(paths[0], max(before, 0)), _prefix_keys(paths[-1], max(after, 0))
    key = [None] * len(own)
    for i in np.flatnonzero(crossing):
        key[i] = left_keys[d[i]] if from_left[i] else right_keys[d[i]]
    nothing, texts = hashlib.sha256().hexdigest(), [None] * len(own)
    extra = []
    for i in range(len(own)):
        members = ",".join(map(str, ids[l[i]:run_end[l[i]]].tolist())) if ending[i] else ""
        if not crossing[i]:
            texts[i] = hashlib.sha256(members.encode()).hexdigest() if members else nothing
        elif members:
            extra += [(i, members[k:k + PIECE]) for k in range(0, len(members), PIECE)]

    inner = (d > 0) & ~crossing[parent]
    zeros = np.zeros(len(extra), np.int64)
    more = np.array([i for i, _ in extra], np.int64)
    parts = border["part"][0].as_py()
    both = lambda x, y=zeros: pa.array(np.concatenate((x, y)), pa.int64())
    return pa.table({
        "conv_id": both(smallest, smallest[more]), "depth": both(d, d[more]),
        "parent_conv_id": pa.array(np.append(smallest[parent], zeros), pa.int64(), mask=~np.append(inner, zeros > 0)),
        "n_convs": both(r - l + 1), "n_children": both(n_children), "n_leaves": both(n_leaves), "saved_bytes": both(n_saved),
        "ends_sha256": pa.array(texts + [None] * len(extra), pa.string()),
        "key": pa.array(key + [key[i] for i in more], pa.binary()),
        "parent_key": pa.array([key[p] if k else None for p, k in zip(parent, d > 0)] + [key[parent[i]] if d[i] else None for i in more], pa.binary()),
        "part": pa.array([parts] * (len(own) + len(extra)), pa.int64()),
        "piece": both(np.full(len(own), -1), np.arange(len(extra))),
        "ends": pa.array([None] * len(own) + [t for _, t in extra], pa.string())})


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put prefixes that cross parts together; their rows come in order, pieces of ids last in each part."""
    names = [c.split()[0] for c in _NODE.split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string()] + [pa.binary()] * 2
    row, state, last_part = None, None, None

    def done() -> pa.RecordBatch:
        row["ends_sha256"] = state.hexdigest()
        return pa.RecordBatch.from_arrays([pa.array([row[c]], k) for c, k in zip(names, kinds)], names)

    for batch in batches:
        for new in batch.to_pylist():
            if row is None or new["key"] != row["key"]:
                if row is not None:
                    yield done()
                row, state, last_part = new, hashlib.sha256(), None
            else:
                row["conv_id"] = min(row["conv_id"], new["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_bytes"):
                    row[c] += new[c]
            if new["ends"]:
                if last_part not in (None, new["part"]):
                    state.update(b",")
                state.update(new["ends"].encode())
                last_part = new["part"]
    if row is not None:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix that conversations begin with, from the empty one at the root.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name more ``conv_id``,
    which have no turns. A null role or text counts as empty, a null ``turn`` comes first,
    and turns of one number follow each other in an order that depends on their content
    alone. Rows without a ``conv_id`` are left out; repeated rows are turns of their own.

    Returns for each prefix ``conv_id`` (the smallest of its members, whose first ``depth``
    turns it is), ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (prefixes below that no conversation continues, or itself),
    ``saved_bytes`` (bytes of text that need not be stored or computed again when members
    share this prefix and those below) and ``ends_sha256`` (of the ids of conversations that
    end here, joined by commas). Without conversations there are no rows. The digests of one
    conversation's turns must fit into memory, texts need not.
    """
    whole = written(_paths(turns, conversations), "paths")
    parts = parts_for(whole.agg(F.sum(F.size("sizes") + 1)).first()[0], PART_TURNS)
    # A part is written with its rows, so that no later read can deal them out differently.
    ranged = whole.repartitionByRange(parts, "path", "conv_id").withColumn("part", F.spark_partition_id().cast("long"))
    ranged = written(ranged, "sorted_paths")
    ends = ranged.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    # One row for each part.
    order = Window.orderBy("part")
    borders = ends.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    found = written(ranged.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(
        _nodes, f"{_NODE}, part long, piece long, ends string"), "prefixes")

    names = [c.split()[0] for c in _NODE.split(", ")]
    crossing = found.filter("key is not null").repartition("key").sortWithinPartitions("key", "part", "piece")
    crossing = written(crossing.mapInArrow(_sum_up, _NODE), "crossing_prefixes")
    nodes = found.filter("key is null").select(names).unionByName(crossing)
    parents = crossing.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = nodes.filter("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return nodes.filter("parent_key is null").select(names[:8]).unionByName(below.select(names[:8]))
