"""Approximate nearest neighbours by inner product on small-world graphs.

Distinct vectors are dealt to shards by hash. A shard's index is a hierarchy of graphs
held as flat arrays: each layer has a row of neighbours for each of its vectors, upper
layers hold ever fewer vectors, and a search walks from the top down. Searches run for a
whole block of queries at once. To turn the largest inner product into a nearest point,
vectors get one more coordinate that makes them equally long.

Equal vectors are one point of the graph with its smallest ids, as many as a query can
return: a vector that a third of all rows share neither clogs the graph nor loses rows.

How many points a search must hold to find the nearest depends on the data, so each shard
measures it once its graph is built: it searches for some of its own vectors, compares the
results with a full scan, and widens the search until enough of them agree.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvloom.llm.tables import parts_for, written

LINKS = 16
BUILD_WIDTH, SEARCH_WIDTH = 64, 160
#: Share of the true neighbours that a shard's searches find for its trial queries.
RECALL, TRIALS = 0.95, 256
SHARD_ROWS, QUERY_ROWS = 12_000, 8_000
_CHUNK = 256


def _walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int):
    """The ``width`` nearest points found for each query from its entry points, nearest first.

    Each step opens the four nearest points not opened yet; a query ends when all it
    holds are open.
    """
    n = len(queries)
    rows = np.arange(n)[:, None]
    seen = np.zeros((n, len(points) + 1), bool)
    near = np.full((n, width), len(points))
    score = np.full((n, width), -np.inf, np.float32)
    near[:, :entry.shape[1]] = entry
    score[:, :entry.shape[1]] = np.einsum("qd,qed->qe", queries, points[entry])
    seen[rows, entry] = True
    opened = near == len(points)
    live = np.arange(n)
    while len(live):
        waiting = np.where(opened[live], -np.inf, score[live])
        pick = np.argpartition(-waiting, 3, axis=1)[:, :4]
        good = np.isfinite(np.take_along_axis(waiting, pick, 1))
        live, pick, good = live[good.any(1)], pick[good.any(1)], good[good.any(1)]
        if not len(live):
            break
        own = live[:, None]
        opened[own, pick] = True
        to = np.where(good[:, :, None], links[np.minimum(near[own, pick], len(points) - 1)], len(points)).reshape(len(live), -1)
        to = np.sort(to, axis=1)
        fresh = (to < len(points)) & ~seen[own, to]
        fresh[:, 1:] &= to[:, 1:] != to[:, :-1]
        seen[own, np.where(fresh, to, len(points))] = True
        value = np.full(to.shape, -np.inf, np.float32)
        q, k = np.nonzero(fresh)
        value[q, k] = np.einsum("nd,nd->n", queries[live[q]], points[to[q, k]])
        all_near, all_score = np.concatenate((near[live], to), 1), np.concatenate((score[live], value), 1)
        all_open = np.concatenate((opened[live], ~fresh), 1)
        best = np.argpartition(-all_score, width - 1, axis=1)[:, :width]
        near[live], score[live], opened[live] = (np.take_along_axis(x, best, 1) for x in (all_near, all_score, all_open))
    order = np.argsort(-score, axis=1, kind="stable")
    return np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)


def _diverse(points: np.ndarray, near: np.ndarray, score: np.ndarray, keep: int) -> np.ndarray:
    """Up to ``keep`` of each row's candidates (nearest first), passing over those nearer to one already kept.

    Places that stay free go to the nearest of those passed over.
    """
    n, rows = len(points), np.arange(len(near))
    kept = np.zeros(near.shape, bool)
    held = np.zeros((len(near), keep, points.shape[1]), np.float32)
    used = np.zeros(len(near), int)
    for k in range(near.shape[1]):
        own = points[np.minimum(near[:, k], n - 1)]
        rival = np.einsum("rkd,rd->rk", held, own)
        rival[np.arange(keep)[None] >= used[:, None]] = -np.inf
        ok = np.isfinite(score[:, k]) & (used < keep) & (rival.max(1) < score[:, k])
        kept[:, k] = ok
        held[rows[ok], used[ok]] = own[ok]
        used += ok
    rank = np.where(kept, 0, np.where(np.isfinite(score), 1, 2)) * near.shape[1] + np.arange(near.shape[1])
    order = np.argsort(rank, axis=1)[:, :keep]
    return np.where(np.isfinite(np.take_along_axis(score, order, 1)), np.take_along_axis(near, order, 1), n)


def _layer(points: np.ndarray, first: int, entry_of) -> np.ndarray:
    """Neighbours of each point; the ``first`` points, those of the layer above, are linked first."""
    n, width = len(points), 2 * LINKS
    links = np.full((n, width), n)
    done = 0
    while done < n:
        stop = min(n, done + max(1, min(_CHUNK, done)), first if done < first else n)
        new = np.arange(done, stop)
        among = points[new] @ points[new].T
        np.fill_diagonal(among, -np.inf)
        near, score = np.tile(new, (len(new), 1)), among
        if len(new) > LINKS:
            top = np.argpartition(-among, LINKS - 1, axis=1)[:, :LINKS]
            near, score = top + done, np.take_along_axis(among, top, 1)
        if done:
            entry = entry_of(points[new]) if done >= first > 0 else np.zeros((len(new), 1), int)
            old, value = _walk(points[:done], np.where(links[:done] < done, links[:done], done), points[new], entry, BUILD_WIDTH)
            near, score = np.concatenate((near, old), 1), np.concatenate((score, value), 1)
        order = np.argsort(-score, axis=1, kind="stable")
        near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
        links[new, :LINKS] = np.where((pick := _diverse(points, near, score, LINKS)) < n, pick, n)
        # Links back: each point keeps a diverse choice of its old and new neighbours.
        source, target = np.repeat(new, LINKS), links[new, :LINKS].ravel()
        ok = target < n
        source, target = source[ok], target[ok]
        order = np.lexsort((-np.einsum("nd,nd->n", points[source], points[target]), target))
        source, target = source[order], target[order]
        touched, at = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(at, np.diff(np.append(at, len(target))))
        more = np.full((len(touched), width), n)
        ok = place < width
        more[np.searchsorted(touched, target[ok]), place[ok]] = source[ok]
        near = np.sort(np.concatenate((links[touched], more), 1), axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        full = (near < n).sum(1) > width
        score = np.where(near < n, 0.0, -np.inf).astype(np.float32)
        order = np.argsort(-score, axis=1, kind="stable")
        links[touched[~full]] = np.take_along_axis(near, order, 1)[~full, :width]
        for part in np.array_split(np.flatnonzero(full), len(touched) // 1024 + 1):
            if len(part):
                own = points[touched[part]]
                value = np.where(near[part] < n, np.einsum("rd,rkd->rk", own, points[np.minimum(near[part], n - 1)]), -np.inf)
                order = np.argsort(-value, axis=1, kind="stable")
                links[touched[part]] = _diverse(points, np.take_along_axis(near[part], order, 1),
                                                np.take_along_axis(value, order, 1).astype(np.float32), width)
        done = stop
    return links


def build_graph(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Layered graph of distinct vectors: their order, the end of each layer, and neighbours by layer."""
    length = (vectors.astype(float) ** 2).sum(1)
    extra = np.sqrt(np.maximum(length.max() - length, 0))
    order = np.random.default_rng(4).permutation(len(vectors))
    points = np.ascontiguousarray(np.concatenate((vectors, extra[:, None]), 1)[order].astype(np.float32))
    sizes = [len(points)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    graph = {"order": order, "points": points, "sizes": np.array(sizes[::-1])}
    for k, size in enumerate(graph["sizes"]):
        above = int(graph["sizes"][k - 1]) if k else 0
        graph[f"links{k}"] = _layer(points[:size], above, lambda q, k=k: _descend(graph, q, k)).astype(np.int32)
    return graph


def _descend(graph: dict, queries: np.ndarray, layers: int) -> np.ndarray:
    """Entry points for a layer: the nearest ones of the layer above."""
    entry = np.zeros((len(queries), 1), int)
    for k in range(layers):
        size = int(graph["sizes"][k])
        near, _ = _walk(graph["points"][:size], graph[f"links{k}"], queries, entry, min(8, size))
        entry = np.where(near[:, :4] < size, near[:, :4], near[:, :1])
    return entry[:, :1] if layers == 0 else entry


def search_graph(graph: dict, queries: np.ndarray, width: int) -> np.ndarray:
    """Positions (in the vectors given to ``build_graph``) of the nearest points found; -1 where there are fewer."""
    out, last = [], len(graph["sizes"]) - 1
    queries = np.concatenate((queries, np.zeros((len(queries), 1))), 1).astype(np.float32)
    queries /= np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-30)
    size = len(graph["points"])
    for i in range(0, len(queries), _CHUNK):
        own = queries[i:i + _CHUNK]
        near, _ = _walk(graph["points"], graph[f"links{last}"], own, _descend(graph, own, last), min(max(width, 4), max(size, 4)))
        out.append(np.where(near < size, graph["order"][np.minimum(near, size - 1)], -1))
    return np.concatenate(out)


def search_width(graph: dict, vectors: np.ndarray, k: int) -> int:
    """Least width, doubled from ``SEARCH_WIDTH``, at which searches for up to ``TRIALS`` of the vectors reach ``RECALL``."""
    trial = vectors[graph["order"][:TRIALS]]
    k, width = min(k, len(vectors)), max(SEARCH_WIDTH, 2 * k)
    value = trial @ vectors.T
    least = np.partition(value, len(vectors) - k, axis=1)[:, len(vectors) - k, None]
    while width < len(vectors):
        near = search_graph(graph, trial, width)
        found = (near >= 0) & (np.take_along_axis(value, near, 1) >= least)
        if np.minimum(found.sum(1), k).mean() >= RECALL * k:
            break
        width *= 2
    return width


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return np.asarray(flat.flatten(), dtype=np.float64).reshape(len(flat), -1)


def _index(k: int):
    def run(table: pa.Table) -> pa.Table:
        vectors = _matrix(table["vector"])
        graph = build_graph(vectors)
        packed = io.BytesIO()
        np.savez(packed, vectors=vectors, width=search_width(graph, vectors, k + 1), **graph)
        return pa.table({"shard": table["shard"][:1], "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                         "graph": pa.array([packed.getvalue()], pa.binary())})
    return run


def _searched(k: int):
    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        out = [np.zeros((0, 2), np.int64)], [np.zeros(0)]
        if queries.num_rows and index.num_rows:
            graph = dict(np.load(io.BytesIO(index["graph"][0].as_py())))
            ids, asked, own = index["ids"][0].as_py(), _matrix(queries["vector"]), queries["id"].to_pylist()
            for q, query, near in zip(own, asked, search_graph(graph, asked, int(graph["width"]))):
                near = near[near >= 0]
                score = np.einsum("nd,d->n", graph["vectors"][near], query)
                best = np.argsort(-score, kind="stable")
                # Equal scores may compete by id, so all points that tie with the last one stay in.
                best = best[score[best] >= score[best[min(k, len(best) - 1)]]]
                found = [(i, s) for p, s in zip(near[best], score[best]) for i in ids[p] if i != q]
                found = sorted(found, key=lambda x: (-x[1], x[0]))[:k]
                out[0].append(np.array([(q, i) for i, _ in found], np.int64).reshape(-1, 2))
                out[1].append(np.array([s for _, s in found]))
        pairs = np.concatenate(out[0])
        return pa.table({"query_id": pairs[:, 0], "vec_id": pairs[:, 1], "score": np.concatenate(out[1]).astype(float)})
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product found for each query.

    A query never finds the row with its own id. Ties go to the smaller id. Rows take no
    part if their id or vector is null, or the vector is empty, all zero, or holds a null
    or a value that is not finite. All vectors have the same length. Repeated rows count
    once; an id with several vectors is found once for each, and asks with the smallest.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        rows = df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.filter(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    first = Window.partitionBy("vector").orderBy("id")
    points = (rows.withColumn("place", F.dense_rank().over(first)).filter(F.col("place") <= k + 1)
              .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    points = written(points, "distinct-vectors")
    shards, blocks = parts_for(points.count(), SHARD_ROWS), parts_for(asked.count(), QUERY_ROWS)
    index = written(points.withColumn("shard", F.expr(f"pmod(xxhash64(vector), {shards})")).groupBy("shard")
                    .applyInArrow(_index(k), "shard long, ids array<array<long>>, graph binary"), "graphs")
    asked = asked.withColumn("block", F.expr(f"pmod(xxhash64(id), {blocks})")).withColumn("shard", F.expr(f"explode(sequence(0L, {shards - 1}L))"))
    tasks = index.withColumn("block", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
    found = asked.groupBy("shard", "block").cogroup(tasks.groupBy("shard", "block")).applyInArrow(
        _searched(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
