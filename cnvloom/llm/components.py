"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``id, label`` of every id in ``links(a, b)``; the label is the smallest id reachable.

    Every round each id takes the smallest label among its own and its neighbours', and
    then that label's own label, so long chains shorten quickly. Rounds go on until
    nothing changes; each is written to the shared folder.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near")))
        own = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
        step = labels.join(near, "id").join(own, "label")
        new = written(step.select("id", F.least("label", "near", "next").alias("label"),
                                  (F.least("near", "next") < F.col("label")).alias("moved")), "labels")
        labels = new.drop("moved")
        if new.filter("moved").isEmpty():
            return labels
