"""Classifiers learn from every labelled text, however many shards those make."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cnvloom.llm.quality import quality_score, train_quality
from cnvloom.llm.toxicity import toxicity_score, train_toxicity


@pytest.mark.parametrize("train, score, label", [(train_quality, quality_score, "quality"), (train_toxicity, toxicity_score, "toxic")])
def test_each_shard_adds_what_it_has_seen(spark, train, score, label):
    # Made-up texts: whether label 1 holds is told by one of many marks, each in few texts.
    rng = np.random.default_rng(4)
    rows = [(i, f"{'good' if i % 2 else 'bad'}{i % 40} " + " ".join(f"w{k}" for k in rng.integers(0, 50, 8)), i % 2) for i in range(1600)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    extra = {"lang_col": None} if label == "toxic" else {}
    trained = train(docs.select("doc_id", "text"), docs.select("doc_id", label), shard_rows=400, **extra)
    model = trained[0] if label == "toxic" else trained
    marks = spark.createDataFrame([(f"{'good' if i % 2 else 'bad'}{i}", i % 2) for i in range(40)], "text string, told int")
    got = marks.select("told", score(F.col("text"), model).alias("score")).collect()
    assert min(r.score for r in got if r.told) > max(r.score for r in got if not r.told)


def test_no_labelled_text_is_left_out(spark):
    from cnvloom.llm.training import average_model, labelled_shards

    docs = spark.range(25_000).selectExpr("id as doc_id", "'x' as text")
    shards = labelled_shards(docs, docs.selectExpr("doc_id", "1 as label"), "label", F.lit(True))
    assert shards.count() == 25_000 and shards.select("shard").distinct().count() == 3
    rows = average_model(shards, lambda table: (np.array([table.num_rows]), np.array([1])))
    assert rows.tolist() == [pytest.approx(25_000 / 3)]


@pytest.mark.parametrize("others, moves", [(0, 1), (60_000, 2)])
def test_labelled_texts_move_once_to_their_shard(spark, others, moves):
    from cnvloom.llm.training import labelled_shards

    # Of many texts without a label only those with one move on.
    docs = spark.range(1000 + others).selectExpr("id as doc_id", "concat('text ', id) as text")
    shards = labelled_shards(docs, spark.range(1000).selectExpr("id as doc_id", "1 as label"), "label", F.lit(True), shard_rows=500)
    learned = shards.groupBy("shard").applyInArrow(lambda table: table.select(["id", "text"]), "id long, text string")
    plan = learned._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange" in x and "(shard" in x for x in plan.splitlines()) == moves
    assert {(r.id, r.text) for r in learned.collect()} == {(i, f"text {i}") for i in range(1000)}
