import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from cnvloom.llm import suffix_dedup as S


def brute_force(rows, length):
    first = {}
    data = {i: (t or "").encode() for i, t in rows}
    for i in sorted(data):
        for p in range(len(data[i]) - length + 1):
            first.setdefault(data[i][p:p + length], i)
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for p in range(len(d) - length + 1):
            if first[d[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_rows():
    rng = random.Random(5)
    passage = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [passage(n) for n in (30, 49, 50, 51, 80, 300)] + ["a" * 200, "ab" * 60]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 5000]
    for _ in range(60):
        texts.append("".join(rng.choice(shared) if rng.random() < 0.5 else passage(rng.randint(0, 120)) for _ in range(5)))
    texts += [texts[9], texts[9], texts[20] + "x"]
    rng.shuffle(texts)
    return list(enumerate(texts, -3))


@pytest.mark.parametrize("block, part, hot", [(S.BLOCK_BYTES, S.PART_BYTES, S.HOT_SEGMENTS), (3000, 700, S.HOT_SEGMENTS), (3000, 700, 2), (9000, 2000, 0)])
def test_equals_brute_force(spark, monkeypatch, block, part, hot):
    monkeypatch.setattr(S, "BLOCK_BYTES", block)
    monkeypatch.setattr(S, "PART_BYTES", part)
    monkeypatch.setattr(S, "HOT_SEGMENTS", hot)
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, n_bytes long, block string")
    out = S.remove_repeated_passages(df).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert {r[0]: tuple(r[1:]) for r in out.collect()} == brute_force(rows, 50)


def test_frequent_anchors_are_spread_over_tasks():
    """A line that every third document holds, each time between other words."""
    rng = random.Random(3)
    line = "this line stands in every third document of the table, whatever else it says"
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(60))
    texts = [word() + (line if k % 3 == 0 else word()) + word() for k in range(900)]
    docs = pa.table({"id": range(900), "print": range(900), "text": texts, "block": [0] * 900})
    anchors = S._send_anchors(50, 31)(docs)
    sent = [S._send_strings(50, 31)(docs, S._mark_repeated(hot)(anchors)) for hot in (5, 10 ** 6)]
    share = [max(map(len, t["strings"].to_pylist())) / sum(map(len, t["strings"].to_pylist())) for t in sent]
    assert share[0] < 0.1 < share[1]


def test_windows_are_numbered_by_their_bytes():
    for letters, length in (("ab", 12), ("a", 30), ("a\0", 50), ("abcdefgh", 9)):
        data = np.frombuffer("".join(random.Random(1).choice(letters) for _ in range(3000)).encode(), np.uint8)
        windows = np.flatnonzero(np.arange(len(data) - length + 1) % 7 < 5)
        number = S.equal_windows(data, windows, length)
        strings = [data[i:i + length].tobytes() for i in windows]
        rank = {s: i for i, s in enumerate(sorted(set(strings)))}
        assert [rank[s] for s in strings] == number.tolist()


def test_empty_null_and_repeated_ids(spark):
    kind = "doc_id long, text string"
    assert S.remove_repeated_passages(spark.createDataFrame([], kind)).collect() == []
    text = "the same long text " * 5
    out = S.remove_repeated_passages(spark.createDataFrame([(None, text), (7, text), (7, text), (8, text)], kind))
    assert sorted((str(r.row.doc_id), r.n_removed) for r in out.collect()) == [("7", 0), ("7", 0), ("8", 95), ("None", 0)]
