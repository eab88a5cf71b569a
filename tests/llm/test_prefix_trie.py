import hashlib
import random
from collections import defaultdict

import pytest

from cnvloom.llm import prefix_trie as P

KIND = "conv_id long, turn long, role string, text string, depth int"
NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_trie(conversations):
    """The same figures from a dictionary of all prefixes."""
    members = defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    below = {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        below[p] = (sum(below[c][0] for c in children[p]) or 1, own + sum(below[c][1] for c in children[p]))
    out = []
    for p, m in members.items():
        ends = ",".join(str(i) for i in sorted(m) if len(conversations[i]) == len(p))
        out.append((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), *below[p],
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def nodes(df):
    return sorted((tuple(r[c] for c in NAMES) for r in df.collect()), key=str)


def made_up_conversations(seed):
    """Invented chat turns: many common beginnings, a large pile of copies and some long ones."""
    rng = random.Random(seed)
    said = [("user", "hi"), ("user", "é"), ("assistant", "hi"), ("", ""), ("us", "erhi")]
    out = {i: [rng.choice(said[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 7))] for i in range(300)}
    out |= {i: [said[0], said[2], said[1]] for i in range(1000, 1200)}
    out |= {5000: [said[0]] * 90, 5001: [said[0]] * 89, 5002: [said[0]] * 90 + [said[1]]}
    return out


@pytest.mark.parametrize("part, piece", [(P.PART_TURNS, P.PIECE), (150, 11), (40, 3)])
def test_equals_dictionary_of_prefixes(spark, monkeypatch, part, piece):
    monkeypatch.setattr(P, "PART_TURNS", part)
    monkeypatch.setattr(P, "PIECE", piece)
    convs = made_up_conversations(part)
    rows = [(i, None if k == 0 else k, role or None, text or None, 1) for i, turns in convs.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in convs], "conv_id long")
    got = nodes(P.prefix_trie(spark.createDataFrame(rows, KIND), ids))
    assert got == plain_trie(convs)


def test_few_rows(spark):
    none = spark.createDataFrame([], KIND)
    assert P.prefix_trie(none).collect() == []
    for convs in ({7: []}, {7: [], 8: []}, {7: [("user", "a")]}, {3: [("user", "a")], 4: []}):
        rows = [(i, k, *t, 1) for i, turns in convs.items() for k, t in enumerate(turns)] + [(None, 1, "user", "x", 1)]
        ids = spark.createDataFrame([(i,) for i in convs], "conv_id long")
        assert nodes(P.prefix_trie(spark.createDataFrame(rows, KIND), ids)) == plain_trie(convs)
