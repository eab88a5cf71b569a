"""Nearest neighbours on data without clusters, where graph searches have the hardest time."""

import numpy as np

from cnvloom.llm import neighbours as N


def recall(found: dict[int, set[int]], vectors: np.ndarray, k: int) -> float:
    hits = 0
    for q, own in found.items():
        score = vectors @ vectors[q]
        score[q] = -np.inf
        hits += len(own & set(np.argsort(-score)[:k].tolist()))
    return hits / (k * len(found))


def test_a_full_shard_of_random_vectors():
    vectors = np.random.default_rng(5).normal(size=(N.SHARD_ROWS, 64))
    graph = N.build_graph(vectors)
    width = N.search_width(graph, vectors, 21)
    assert width > N.SEARCH_WIDTH
    asked = range(0, N.SHARD_ROWS, 40)
    near = N.search_graph(graph, vectors[list(asked)], width)
    found = {q: set([p for p in row.tolist() if p != q][:20]) for q, row in zip(asked, near)}
    assert recall(found, vectors, 20) >= 0.9


def test_shards_are_merged(spark, monkeypatch):
    monkeypatch.setattr(N, "SHARD_ROWS", 1500)
    monkeypatch.setattr(N, "QUERY_ROWS", 60)
    vectors = np.random.default_rng(6).normal(size=(6000, 48))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {}
    for r in N.nearest(df, df.filter("vec_id % 40 = 0"), 20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert len(found) == 150 and all(len(own) == 20 for own in found.values())
    assert recall(found, vectors, 20) >= 0.9


def test_repeated_rows_count_once(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.9, 0.1]), (3, [0.5, 0.5])]
    df = spark.createDataFrame(rows + rows[:2], "vec_id long, embedding array<double>")
    got = [(r.query_id, r["rank"], r.vec_id) for r in N.nearest(df, df.filter("vec_id = 1"), 5).collect()]
    assert sorted(got) == [(1, 1, 2), (1, 2, 3)]
