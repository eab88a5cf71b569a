import math
import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from cnvloom.llm import decontaminate as D
from cnvloom.llm import mixture as M
from cnvloom.llm import queries as Q
from cnvloom.llm.decontaminate import find_leaks
from tests.conftest import data_root


@pytest.fixture(scope="module")
def data():
    return os.path.join(data_root(), "sf0.01")


def auc(rows):
    """Chance that a labelled 1 scores above a labelled 0."""
    good, bad = ([s for s, l in rows if l == k] for k in (1, 0))
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


def test_quality_separates_held_out_labels(spark, data):
    scores = Q.quality_scores(spark, data)
    labelled = scores.filter("held_out").join(Q.table(spark, data, "labels"), "doc_id")
    assert auc([tuple(r) for r in labelled.select("score", "quality").collect()]) > 0.9
    assert scores.filter("score is null or score < 0 or score > 1").count() == 0


def plain_targets(sizes, weights, epochs):
    """Give shares by weight again and again, stopping sources at their limit."""
    target, free = {}, dict(zip(sizes, weights))
    while free:
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in free if share[s] > epochs * sizes[s]]
        if not over:
            return target | share
        target |= {s: epochs * sizes[s] for s in over}
        free = {s: w for s, w in free.items() if s not in over}
    return target


def test_mixture_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), ["a", "b", "c", "d", None, "é"][min(i % 17, 5)], 1) for i in range(3000)]
    rows += [(5000, None, "empty", 1), (5001, "  ", "empty", 1), (None, "x y", None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    out = M.mix_sources(df).select("row.source", "size", "source_size", "target", "taken").collect()
    names = ["a", "b", "c", "d", "empty", "é", None]
    sizes = {s: sum(r[1] for r in out if r[0] == s) for s in names}
    want = plain_targets(sizes, [5, 2, 1, 5, 2, 1, 5], 3)
    assert len(out) == len(rows)
    for r in out:
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * max(1, want[r.source])
        assert r.taken <= 3 * r.size
    for s in names:
        assert abs(sum(r.taken for r in out if r.source == s) - want[s]) <= 4
    assert M.mix_sources(df.limit(0)).collect() == []


def test_leaks_are_found_and_clean_documents_are_not(spark, data):
    items = {r.item_id: r.text for r in Q.table(spark, data, "benchmark").collect()}
    docs = {r.doc_id: r.text or "" for r in Q.table(spark, data, "documents").collect()}
    want = {(d, i) for d, t in docs.items() for i, x in items.items() if x in t}
    got = {(r.doc_id, r.item_id) for r in Q.benchmark_leaks(spark, data).collect()}
    assert want and want <= got
    for d, i in got - want:
        words = set(re.findall(r"\S+", items[i].lower()))
        assert len(words & set(re.findall(r"\S+", docs[d].lower()))) >= 0.8 * len(words)


def test_leaks_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one two three four five six " * 3000), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "four FIVE six one"), (1, None), (None, "a b"), (2, ""), (3, "word")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(3, 1)]
    assert find_leaks(docs, items.limit(0)).collect() == []


def test_scores_do_not_depend_on_how_the_benchmark_is_cut(spark, monkeypatch):
    texts = ["in which year " + " ".join(f"w{k * n % 23}" for k in range(5 + n)) for n in range(1, 20)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = spark.createDataFrame([(n, f"before {t[3:]} after") for n, t in enumerate(texts)], "doc_id long, text string")

    def found():
        return {(r.doc_id, r.item_id): round(r.score, 9) for r in find_leaks(docs, items).collect()}

    whole = found()
    monkeypatch.setattr(D, "INDEX_BYTES", 200)
    assert len(whole) >= 10 and found() == whole


def plain_leaks(docs, items, least=0.5, overlap=0.8):
    """Every item scored in every passage of twice its length, without an index."""
    words = {i: t.lower().split() for i, t in items.items()}
    pairs = {i: Counter(zip(w, w[1:])) for i, w in words.items()}
    held = Counter(p for own in pairs.values() for p in own)
    mean = sum(len(w) - 1 for w in words.values()) / len(words)
    found = {}
    for i, own in pairs.items():
        length = 1 - D.B + D.B * (len(words[i]) - 1) / mean
        impact = {p: math.log(1 + (len(items) - held[p] + 0.5) / (held[p] + 0.5)) * n * (D.K1 + 1) / (n + D.K1 * length) for p, n in own.items()}
        reach, n = max(32, len(words[i])), len(words[i]) - len(words[i]) // 4
        for d, text in docs.items():
            said = text.lower().split()
            for k in range(len(said) // reach + 2):
                near = said[max(0, k - 1) * reach:(k + 1) * reach + 1]
                score = sum(impact[p] for p in set(zip(near, near[1:])) & set(impact)) / sum(impact.values())
                shares = [len(set(x) & set(near)) / len(set(x)) if x else 1 for x in (words[i][:n], words[i][n:])]
                if score >= least and min(shares) >= overlap:
                    found[d, i] = max(found.get((d, i), 0), round(score, 6))
    return found


def test_no_score_is_lost_to_pruning(spark):
    rng = random.Random(9)
    word = lambda: f"w{int(rng.random() ** 3 * 60)}"
    items = {i: " ".join(word() for _ in range(rng.choice([4, 8, 20, 70]))) for i in range(40)}
    docs = {}
    for d in range(120):
        parts = [" ".join(word() for _ in range(rng.randint(0, 90)))]
        for text in rng.sample(list(items.values()), 2):
            kept = [w if rng.random() < 0.93 else word() for w in text.split()]
            parts += [" ".join(kept), " ".join(word() for _ in range(rng.randint(0, 90)))]
        docs[d] = " ".join(parts)
    found = find_leaks(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                       spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.score, 6) for r in found.collect()} == plain_leaks(docs, items)


def test_a_long_item_does_not_widen_the_passages_of_others(spark):
    apart = "alpha beta gamma " + " ".join(f"x{k}" for k in range(180)) + " gamma delta epsilon zeta"
    docs = spark.createDataFrame([(1, apart)], "doc_id long, text string")
    items = [(1, "alpha beta gamma delta epsilon zeta"), (2, " ".join(f"y{k}" for k in range(300)))]
    assert find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect() == []


def test_pipeline_keeps_columns_and_shrinks(spark, data):
    docs = Q.table(spark, data, "documents")
    out = corpus_pipeline.run(spark, data)
    assert out.columns == [*docs.columns, "repeats"]
    assert 0 < out.count() < docs.count()


STAGES = dict(corpus_pipeline.STAGES)
MADE_UP = "doc_id long, text string, source string, repeats string"


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_odd_rows(spark, data, name):
    """Nulls, a repeated row, a clashing column name and no column ``n_chars``."""
    text = " ".join(f"word{k * k % 97}" for k in range(80))
    rows = [(1, None, None, "x"), (2, "", "a", None), (3, text, "a", "x"), (3, text, "a", "x"), (4, text + " end", None, "x"), (5, "short", "b", "x")]
    out = STAGES[name](spark, spark.createDataFrame(rows, MADE_UP), data)
    assert out.columns == ["doc_id", "text", "source", "repeats"]
    got = sorted((r.doc_id, r.text) for r in out.collect() if r.text)
    if name == "near_duplicates":
        assert got == [(3, text), (3, text), (5, "short")]
    elif name == "repeated_passages":
        assert got == [(3, text), (3, text), (4, " end"), (5, "short")] and out.filter("text is null").count() == 1
    elif name == "benchmark_items":
        assert out.count() == len(rows)


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_empty_tables(spark, data, name):
    assert STAGES[name](spark, spark.createDataFrame([], MADE_UP), data).collect() == []
