import hashlib
import random
import re
from collections import defaultdict

import pytest

from cnvloom.llm import line_dedup as L
from cnvloom.llm import queries as Q
from tests.conftest import data_root

KIND = "doc_id long, text string, lines string, gone int"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def brute_force(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abÀÉçd") for _ in range(rng.randint(2, 9)))
    pool = [" ".join(word() for _ in range(n)) for n in (4, 7, 7, 8, 9, 9, 10, 12)] + ["é" * 39, "é" * 40, "x" * 39 + " ", " " * 50]
    change = [str, str.upper, lambda x: f"\t {x}\r", lambda x: re.sub("[a-z]", lambda m: m[0].upper(), x)]
    rows = [(i, "\n".join(rng.choice(change)(rng.choice(pool)) if rng.random() < 0.4 else word() * 9 for _ in range(rng.randint(1, 9))))
            for i in range(-40, 80)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "\n".join(pool * 30)), (104, pool[4] + "\n" + pool[4]), (None, pool[4])]
    rows += [(7, pool[5]), (7, pool[5]), rows[3]]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("batches, fanout, salt", [(8, 4, 50_000), (7, 2, 3), (1, 4, 50_000)])
def test_equals_brute_force(spark, monkeypatch, batches, fanout, salt):
    monkeypatch.setattr(L, "BATCHES", batches)
    monkeypatch.setattr(L, "FANOUT", fanout)
    monkeypatch.setattr(L, "ROWS_PER_SALT", salt)
    rows = made_up_rows()
    out = L.drop_repeated_lines(spark.createDataFrame([(*r, "x", 1) for r in rows], KIND))
    assert sorted(((r.row.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in out.collect()), key=str) == brute_force(rows)


def test_empty_table(spark):
    assert L.drop_repeated_lines(spark.createDataFrame([], KIND)).collect() == []


def test_levels_hold_few_runs(spark, monkeypatch):
    monkeypatch.setattr(L, "FANOUT", 2)
    runs = L.LineRuns(spark, 5, 3)
    for k in range(5):
        runs.add(spark.createDataFrame([(9 - k, 1, 1), (9 - k, k, 0)], "id long, k1 long, k2 long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [tuple(r) for r in runs.frequent().collect()] == [(1, 1, 5, 9)]


def test_query_agrees_on_the_documents(spark):
    folder = f"{data_root()}/sf0.01"
    rows = [tuple(r) for r in Q.table(spark, folder, "documents").select("doc_id", "text").collect()]
    want = {i: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in brute_force(rows)}
    got = {r[0]: tuple(r[1:]) for r in Q.shared_lines(spark, folder).collect()}
    assert got == want and any(gone for _, gone, _ in want.values())
