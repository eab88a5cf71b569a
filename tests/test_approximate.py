"""Approximate and learned queries checked against exact computations."""

from pyspark.sql import functions as F

from cnvloom.operators import model as M
from cnvloom.plans import queries as Q
from cnvloom.plans.cohort import Cohort


def test_call_support_model_beats_chance_on_held_out_samples(spark, sf001):
    co = Cohort(spark, sf001)
    scored = Q.call_support_model(spark, sf001)
    test_rows = M.support_features(co.cnv_db).filter(M.is_held_out())
    assert scored.count() == test_rows.count()
    assert scored.filter((F.col("p_support") < 0) | (F.col("p_support") > 1)).count() == 0
    assert scored.filter(~F.col("SampleID").rlike("[01]$")).count() == 0
    assert M.roc_auc(M.score_held_out(co.cnv_db)) >= 0.60
