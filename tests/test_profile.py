"""Most frequent values from a bounded summary, against plain counting."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cnvloom.operators import profile as PR
from cnvloom.plans import queries as Q


def expected(values, k):
    ranked = sorted(Counter(values).items(), key=lambda x: (-x[1], x[0] is not None, x[0] or ""))
    return [(i + 1, v, n) for i, (v, n) in enumerate(ranked[:k])]


@pytest.mark.parametrize("k", [3, 20])
def test_top_values_of_skewed_and_even_columns(spark, monkeypatch, k):
    monkeypatch.setattr(PR, "CANDIDATES", 24)
    n = 6000
    # Heavy: few values hold most rows. Even: no value stands out, so the summary proves nothing.
    heavy = [None if i % 5 == 0 else f"v{i % 7}" if i % 3 else f"id{i}" for i in range(n)]
    even = [f"e{i % 1500}" for i in range(n)]
    few = ["x" if i % 2 else "y" for i in range(n)]
    df = spark.createDataFrame(list(zip(heavy, even, few)), "heavy string, even string, few string").repartition(5)
    got = PR.top_values(df, "t", k, tracked=64).collect()
    for name, values in (("heavy", heavy), ("even", even), ("few", few)):
        own = sorted((r["rank"], r["value"], r["count"]) for r in got if r["column"] == name)
        assert own == expected(values, k)
    assert PR.top_values(df.limit(0), "t").collect() == []


def test_all_profiles_in_one_table(spark, tiny):
    got = Q.output_profiles(spark, tiny)
    for name in ("column_ranges", "numeric_histograms", "top_values"):
        alone = getattr(Q, name)(spark, tiny)
        part = got.filter(F.col("profile") == name).select(alone.columns)
        assert alone.count() > 0 and part.exceptAll(alone).count() == 0 and alone.exceptAll(part).count() == 0
