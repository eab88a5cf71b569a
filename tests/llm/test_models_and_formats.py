import io
import os
import zipfile

import numpy as np
import pytest

from cnvloom.llm import html_text as H
from cnvloom.llm import queries as Q
from cnvloom.llm import web_archive as A
from cnvloom.llm.neighbours import nearest
from tests.conftest import data_root
from tests.llm.test_corpus_queries import auc


@pytest.fixture(scope="module")
def data():
    return os.path.join(data_root(), "sf0.01")


def test_toxicity_separates_held_out_labels(spark, data):
    larger = os.path.join(data_root(), "sf0.1")
    scores = Q.toxicity_scores(spark, larger)
    labelled = scores.filter("held_out").join(Q.table(spark, larger, "labels"), "doc_id")
    assert auc([tuple(r) for r in labelled.select("score", "toxic").collect()]) > 0.85


def test_neighbours_recall_and_scores(spark):
    rng = np.random.default_rng(0)
    rows = [(i, (rng.normal(size=12) * rng.uniform(0.5, 2)).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[20][1]) for i in range(60)]
    odd = [(None, [1.0] * 12), (4000, None), (4001, [0.0] * 12), (4002, [float("nan")] * 12), (4003, [None] * 12), (4020, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest(df, df.filter("vec_id % 20 = 0"), 20).collect()
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    hits = 0
    for q in ids[ids % 20 == 0]:
        score = np.einsum("nd,d->n", vectors, vectors[q])
        best = sorted((-s, i) for i, s in zip(ids.tolist(), score) if i != q)[:20]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        assert all(abs(r.score - score[r.vec_id]) < 1e-9 for r in own)
        hits += len({i for _, i in best} & {r.vec_id for r in own})
    assert hits / (20 * sum(ids % 20 == 0)) > 0.9
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert nearest(few, few, 20).count() == 6
    assert nearest(df.limit(0), df.limit(0), 20).collect() == []


def test_archives_round_trip(spark):
    rows = [(1, "http://a", "x" * 10), (2, None, "x" * 10), (3, "u\r\nv", "ünï\r\n\r\n"), (4, "http://b", None), (5, "", ""), (None, "n", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in A.archived(pages).collect()}
    assert len(got) == 6
    assert [(i, got[i].record_type, got[i].refers_to) for i in (1, 2, 3, 4, 5)] == [
        (1, "revisit", 2), (2, "response", None), (3, "response", None), (4, "revisit", 5), (5, "response", None)]
    assert got[3].html == "ünï\r\n\r\n" and got[3].url == "u v" and got[3].payload_bytes == 9
    assert got[5].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert A.archived(pages.limit(0)).collect() == []


def test_zip64_directories_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for k in range(5):
            archive.writestr(f"m{k}", str(k) * 150)
    for name, (start, size) in A.zip_members(packed).items():
        assert packed.getvalue()[start:start + size] == name[1:].encode() * 150


def test_page_layout():
    page = """<!DOCTYPE html><title>no</title><style>p{}</style><h1>Head &amp;
      line</h1><p>One <b>two</b>three<br>four<p hidden>gone</p><div style="display: none"><p>gone</div>
      <ul><li>a<li>b<ol><li>x<li>y</ol></ul><table><tr><th>Name<th>N<tr><td>long name<td>1</table>
      <script>if (a < b) document.write("<p>gone</p>")</script><pre>  a
    b</pre>end <!-- gone -->"""
    assert H.page_text(page) == """Head & line

One twothree
four

- a
- b

  1. x
  2. y

Name       N
long name  1

  a
    b

end"""
    assert H.page_text("") == "" and H.page_text("a < b") == "a < b"
    assert H.page_text("<i>" * 50_000 + "deep" + "<td>x</table>" * 10).startswith("deep")


def test_head_ends_where_its_tags_are_left_out():
    head = "<html><head>\n<title>t</title><meta charset=utf-8><script>x</script>\n"
    for rest in ("<p>text", "text", "<br>text", "</head><p>text", "<body>text"):
        assert H.page_text(head + rest).strip() == "text"


def test_cells_of_broken_tables_stay():
    assert H.page_text("<div><tr><td>a<td>b</tr>c</div>") == "a  b\nc"
    table = "<div><table><tr><td>a</div></td><td>b</td></tr><tr><td>c</td><td>d</td></tr></table>e</div>f"
    assert H.page_text(table) == "a  b\nc  d\n\ne\nf"


@pytest.mark.parametrize("page, text", [
    ("<p>say <textarea>\none\ntwo &amp; three</textarea>", "say one\ntwo & three"),
    ("<select><option>red<option selected>blue</select>", "red\nblue"),
    ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>", "yes"),
    ("a<div hidden/>not this</div>b", "ab"),
    ("<table><tr><td colspan=2>wide<td>c<tr><td>1<td>2<td>3<tr><td rowspan=2>x<td>y<td>z<tr><td>p<td>q</table>",
     "wide  c\n1  2  3\nx  y  z\n   p  q"),
    ("<ol start=3><li>c<li value=9>i<li>j</ol><ol start=0><li>zero</ol>", "3. c\n9. i\n10. j\n\n0. zero"),
])
def test_pages_show_what_browsers_show(page, text):
    assert H.page_text(page) == text
