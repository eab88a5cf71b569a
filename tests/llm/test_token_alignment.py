import base64
import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cnvloom.llm import queries as Q
from cnvloom.llm import token_alignment as A
from tests.conftest import data_root

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
ALPHABET = {v: k for k, v in A._byte_letters().items()}
NAMES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def plain_alignment(texts):
    """The same figures token by token, with the library that the first vocabulary is made for."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letter = {c: b for b, c in ALPHABET.items()}
    docs = []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(letter[c] for c in first.id_to_token(i))) for i in first.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a = b = []
        groups, links, x, y = [], [], [[], 0], [[], 0]
        a, b = iter(a), iter(b)
        while x[1] < len(whole) and text:
            for side, more in ((x, a), (y, b)):
                if side is x and x[1] <= y[1] or side is y and y[1] < x[1]:
                    i, t = next(more, (None, b""))
                    if i is None:
                        break
                    side[0].append(i)
                    side[1] += len(t)
            else:
                while x[1] != y[1]:
                    side, more = (x, a) if x[1] < y[1] else (y, b)
                    i, t = next(more)
                    side[0].append(i)
                    side[1] += len(t)
                groups.append((x[0], y[0]))
                links.append((x[0][-1], y[0][-1]))
                x[0], y[0] = [], []
                continue
            break
        docs.append((groups, links))
    count = Counter(link for _, links in docs for link in links)
    top = Counter()
    for (_, b), n in count.items():
        top[b] = max(top[b], n)
    out = []
    for groups, links in docs:
        shown = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                    sum(count[x] == top[x[1]] for x in links), sum(count[x] for x in links),
                    hashlib.sha256(shown.encode()).hexdigest() if groups else ""))
    return out


def made_up_texts():
    rng = random.Random(2)
    texts = [None, "", " ", "a", "\n", "<|endoftext|> </s> <unk>", "▁", "é ﬁ \U0001F389", "x" * 3000, " " * 500, "\0 \x85\r\n"]
    words = ["the", "Straße", "naïve", "don't", "1234567", "\U0001F389", "\t", "  ", "ththe", "==", "日本語"]
    texts += ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    return texts + texts[20:40]


@pytest.mark.parametrize("block", [A.BLOCK_BYTES, 5000])
def test_equals_token_by_token(spark, monkeypatch, block):
    monkeypatch.setattr(A, "BLOCK_BYTES", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a int, block string")
    got = {r.row.doc_id: tuple(r[c] for c in NAMES) for r in A.align_tokens(docs, *FILES).collect()}
    assert [got[i] for i in range(len(texts))] == plain_alignment(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert A.align_tokens(docs, *FILES).collect() == []


def test_groups_cover_the_text(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    v = A.Vocabularies(*FILES)
    for r in A.token_groups(docs, *FILES).collect():
        sides = [[b"".join(known[int(i)] for i in side.split(",")) for side, known in zip(g.split("|"), (v.a_bytes, v.b_bytes))]
                 for g in r.groups.split(";") if g]
        assert all(a == b for a, b in sides)
        assert b"".join(a for a, _ in sides) in ((" " + (texts[r.row.doc_id] or "")).encode(), b"")


def test_query_agrees_on_the_documents(spark):
    folder = f"{data_root()}/sf0.001"
    docs = Q.table(spark, folder, "documents").select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r[c] for c in NAMES) for r in Q.token_alignment(spark, folder).collect()}
    assert [got[d.doc_id] for d in docs] == plain_alignment([d.text for d in docs])
