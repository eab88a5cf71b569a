import random

import numpy as np
import pyarrow as pa

from cnvloom.llm import near_duplicates as N


def brute_force(rows, n, percent):
    """Component of each id by comparing every pair of shingle sets."""
    sets = {}
    for i, text in rows:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def made_up_rows():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n ", "One two", "one TWO", "É one two three", "é one two three"]
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(3, 150))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 6)):
            copy = [w if rng.random() > 0.02 else rng.choice(vocabulary) for w in base]
            texts.append("  ".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k]) for i, k in enumerate(order)]


def found(spark, rows, **options):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, label string")
    return {r[0]: tuple(r[1:]) for r in N.link_near_duplicates(df, **options).collect()}


def test_components_equal_brute_force(spark):
    rows = made_up_rows()
    assert found(spark, rows, shingle_words=4) == brute_force(rows, 4, 80)


def test_large_nodes_branch_on_and_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "NODE_ROWS", 3)
    rows = made_up_rows()
    assert found(spark, rows, shingle_words=4) == brute_force(rows, 4, 80)


def test_every_document_of_two_blocks_gets_a_partner():
    """Document 1 is close to 2 and 3, which are too unlike to pair with each other."""
    hub = np.arange(N.SKETCH, dtype=np.uint8)
    left, right = hub.copy(), hub.copy()
    left[:25] += 128
    right[-26:] += 128
    task = pa.table({"id": [1, 2, 3], "label": [1, 2, 3], "node": [0, 0, 0], "side": [0, 1, 1],
                     "sketch": [x.tobytes() for x in (hub, left, right)]})
    got = N._partners(0.8 - N.SLACK)(task)
    assert list(zip(got["a"].to_pylist(), got["b"].to_pylist())) == [(1, 2), (1, 3)]


def test_empty_table_and_null_ids(spark):
    assert found(spark, []) == {}
    df = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, N.link_near_duplicates(df).collect()), key=str) == [(1, 2, 1, True), (None, 2, None, True)]
