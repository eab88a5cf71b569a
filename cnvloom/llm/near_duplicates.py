"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents branch down several independent
trees: at each level a node's documents part by minwise tokens of their sets, so similar
sets stay together with a probability equal to their similarity. Nodes that are small
are compared exhaustively on sketches; only large nodes branch on. Pairs whose sketches
come near the threshold are confirmed on the full sets, and confirmed links are joined
to components.

Nothing is compared twice for nothing: documents with equal sets count as one, a first
pass keeps two partners for each document of a node, and a second pass looks only at
nodes that still hold more than one component, where it takes all remaining pairs. Nodes
that stay large after the last level (a third of all documents may be one family) are
cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.llm import text as T
from cnvloom.llm.components import components
from cnvloom.llm.tables import parts_for, written

TREES = 6
LEVELS = 3
SKETCH = 128
NODE_ROWS = 1500
#: Sketches of sets at the threshold fall this far below it with a chance of about 1 in 30,000.
SLACK = 4 * 0.5 / SKETCH**0.5 * 0.8


def _signatures(shingle_words: int):
    """Set size, 128-bit set fingerprint, branch tokens and sketch of each text."""
    rng = np.random.default_rng(7)
    factor = rng.integers(0, 2**32, SKETCH, dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 2**32, SKETCH, dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = T.utf8(batch["text"])
            for i, value, count in T.shingle_sets(texts, shingle_words):
                full = np.flatnonzero(count)
                first = (np.cumsum(count) - count)[full]
                least = np.empty((SKETCH, len(full)), np.uint32)
                low = (value >> T.U(32)).astype(np.uint32)
                if len(full):
                    for k in range(SKETCH):
                        least[k] = np.minimum.reduceat(low * factor[k] + shift[k], first)
                    one, two = (np.add.reduceat(T.mix(value ^ T.U(salt)), first) for salt in (11, 13))
                least = np.ascontiguousarray(least.T)
                keep = least[:, : TREES * (2 * LEVELS - 1)].astype(np.int64)
                key, sketch = np.full(len(count), None, object), np.full(len(count), None, object)
                tokens = np.full(len(count), None, object)
                for row, k in enumerate(full):
                    key[k] = one[row].tobytes() + two[row].tobytes()
                    sketch[k] = least[row].astype(np.uint8).tobytes()
                    tokens[k] = keep[row]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(i, len(count)), pa.array(count, pa.int64()), pa.array(key, pa.binary()),
                     pa.array(tokens, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                    names=["id", "n_shingles", "set_key", "tokens", "sketch"])
    return run


def _alike(sketches: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of each sketch with each of the others."""
    same = np.empty((len(sketches), len(others)), np.float32)
    step = max(1, (1 << 22) // max(1, others.size))
    for i in range(0, len(sketches), step):
        same[i:i + step] = np.count_nonzero(sketches[i:i + step, None] == others[None], axis=2)
    return (same / SKETCH - 1 / 256) / (1 - 1 / 256)


def _sides(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows and columns to compare in each node of a task, and their estimated similarity.

    Pairs that share a label are marked as unlike: nothing is to be found there.
    """
    order = np.lexsort([table[c].to_numpy() for c in ("id", "side", "node")])
    node, side, label = (table[c].to_numpy()[order] for c in ("node", "side", "label"))
    sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)[order]
    edge = np.flatnonzero(np.concatenate(([True], node[1:] != node[:-1], [True])))
    for i, j in zip(edge[:-1], edge[1:]):
        if side[i] == 0:
            cut = i + int(np.searchsorted(side[i:j], 1))
            rows, cols = slice(i, cut), slice(cut if cut < j else i, j)
            same = _alike(sketch[rows], sketch[cols])
            same[label[rows][:, None] == label[cols][None]] = -1
            yield order[rows], order[cols], same


def _partners(least: float):
    """For each document of a node its nearest partner, and the first one that is almost surely linked."""
    def run(table: pa.Table) -> pa.Table:
        ids, found = table["id"].to_numpy(), [np.zeros((2, 0), np.int64)]
        for rows, cols, same in _sides(table):
            # Columns need a partner of their own: between two blocks they are no rows of the task.
            a = np.concatenate((np.tile(np.arange(len(same)), 2), same.argmax(0)))
            b = np.concatenate((same.argmax(1), (same >= 0.9).argmax(1), np.arange(same.shape[1])))
            close = same[a, b] >= least
            found.append(np.sort(np.stack((ids[rows][a[close]], ids[cols][b[close]])), axis=0))
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": a, "b": b})
    return run


def _remaining(least: float, shingle_words: int, percent: int):
    """All links of a node between documents whose components are still apart.

    Full sets are compared right here, so pairs that turn out unlinked are never written;
    of two components one link is enough.
    """
    def run(table: pa.Table) -> pa.Table:
        ids, label, sets = table["id"].to_numpy(), table["label"].to_numpy().copy(), []
        for _, value, count in T.shingle_sets(T.utf8(table["text"]), shingle_words):
            sets += np.split(value, np.cumsum(count)[:-1])
        found = []
        for rows, cols, same in _sides(table):
            for row, near in zip(rows, same):
                others = cols[near >= least]
                others = others[label[others] != label[row]]
                if not len(others):
                    continue
                own, size = sets[row], np.array([len(sets[k]) for k in others])
                value = np.concatenate([sets[k] for k in others])
                hit = own[np.minimum(np.searchsorted(own, value), len(own) - 1)] == value
                both = np.add.reduceat(hit.astype(np.int64), np.cumsum(size) - size)
                for other in others[100 * both >= percent * (len(own) + size - both)]:
                    if label[other] != label[row]:
                        found.append((ids[row], ids[other]))
                        label[label == label[other]] = label[row]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})
    return run


def _confirm(shingle_words: int, percent: int):
    """Keep pairs with 100 * shared >= percent * union on the full shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(T.utf8(batch["text_a"]), T.utf8(batch["text_b"]))
            keep, first = [], None
            for _, value, count in T.shingle_sets([x for pair in sides for x in pair], shingle_words):
                for own in np.split(value, np.cumsum(count)[:-1]):
                    if first is None:
                        first = own
                        continue
                    both = len(np.intersect1d(first, own, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= percent * (len(first) + len(own) - both))
                    first = None
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _nodes(sets: DataFrame) -> DataFrame:
    """``id, node, n`` of every node with two or more documents at which a path ends."""
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    keys = sets.select("id", "tokens", tree).select(
        "id", "tree", F.xxhash64("tree", F.get("tokens", F.col("tree"))).alias("node"))
    ends = None
    for level in range(1, LEVELS + 1):
        size = keys.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        members = written(keys.join(size, "node"), "nodes")
        large = members.filter(F.col("n") > NODE_ROWS)
        last = level == LEVELS or large.isEmpty()
        done = members if last else members.filter(F.col("n") <= NODE_ROWS)
        ends = done if ends is None else ends.unionByName(done)
        if last:
            return ends.select("id", "node", "n")
        pick = F.explode(F.array(*[F.get("tokens", F.col("tree") + TREES * (2 * level - 1 + k)) for k in (0, 1)]))
        keys = (large.join(sets.select("id", "tokens"), "id").select("id", "tree", "node", pick.alias("token"))
                .select("id", "tree", F.xxhash64("node", "token").alias("node")))
    return ends


def _tasks(members: DataFrame, full: bool) -> DataFrame:
    """Nodes as comparison tasks: whole, or for a large node its pairs of blocks.

    Unless ``full``, each block meets only itself and the first block.
    """
    n_blocks = F.ceil(F.col("n") / NODE_ROWS).cast("int")
    cut = members.withColumn("blocks", n_blocks).withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    if not full:
        others = F.when(F.col("own") == 0, others).otherwise(F.array(F.lit(0), F.col("own")))
    met = cut.withColumn("other", F.explode(others))
    return met.select("id", "label", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"),
                      (F.col("own") < F.col("other")).cast("int").alias("side"))


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` of every row of ``docs``.

    Two documents are linked when their sets of word shingles share at least ``percent``
    per cent of their union; ``component_id`` is the smallest id reachable over links and
    ``kept`` marks the document with that id. A text with fewer words than a shingle is
    one shingle; null, empty and blank texts have no shingle, are linked with nothing and
    stay. Rows with a null id take no part (null component) and stay; rows that repeat an
    id count as one document. Other columns of ``docs`` are not looked at. An empty table
    gives an empty result.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = written(rows.mapInArrow(_signatures(shingle_words), "id long, n_shingles long, set_key binary, "
                                   "tokens array<long>, sketch binary"), "shingle-sets")
    full = sets.filter("set_key is not null and id is not null")
    first = full.groupBy("set_key").agg(F.min("id").alias("first"))
    own = written(full.select("id", "set_key").join(first, "set_key").select("id", "first").distinct(), "equal-sets")
    kinds = full.join(own.filter("id = first").select("id").distinct(), "id", "left_semi").dropDuplicates(["id", "set_key"])
    members = _nodes(kinds)
    texts = rows.join(own.select("id").distinct(), "id", "left_semi")
    labels = kinds.select("id", F.col("id").alias("label")).distinct()
    least, links, pairs = percent / 100 - SLACK, None, None
    hot = not members.filter(F.col("n") > NODE_ROWS).isEmpty()
    for last in (False, False, True) if hot else (False, True):
        named = members.join(labels, "id")
        mixed = named.groupBy("node").agg(F.min("label").alias("l"), F.max("label").alias("h")).filter("l < h")
        open_nodes = written(named.join(mixed.select("node"), "node", "left_semi"), "open-nodes")
        tasks = _tasks(open_nodes, pairs is not None).join(kinds.select("id", "sketch"), "id")
        tasks = tasks.withColumn("part", F.expr(f"pmod(node, {parts_for(open_nodes.count(), NODE_ROWS)})"))
        if last:
            new = tasks.join(texts, "id").groupBy("part").applyInArrow(_remaining(least, shingle_words, percent), "a long, b long")
        else:
            found = written(tasks.groupBy("part").applyInArrow(_partners(least), "a long, b long").distinct(), "pairs")
            complete = not hot or pairs is not None
            pairs = found if pairs is None else pairs.union(found)
            new = (found.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                   .mapInArrow(_confirm(shingle_words, percent), "a long, b long"))
            # Who has no partner near the threshold after all blocks were compared will not have one later.
            partnered = pairs.select("a").union(pairs.select("b")).toDF("id").distinct()
            members = members.join(partnered, "id", "left_semi") if complete else members
        new = written(new, "links")
        if links is not None and new.isEmpty():
            continue
        links = new if links is None else links.union(new)
        labels = kinds.select("id").distinct().join(components(links), "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    named = own.withColumnRenamed("first", "kind").join(labels.withColumnRenamed("id", "kind"), "kind")
    named = named.groupBy("id").agg(F.min("label").alias("label"))
    out = sets.select("id", "n_shingles").join(named, "id", "left").select(
        "id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("label", "id")).alias("component_id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
