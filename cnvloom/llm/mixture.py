"""Mixing sources to target weights by capped water-filling.

Sources share a budget of words by weight, but none may be repeated more than
``max_epochs`` times: its target stops there and the excess goes to the others by their
weights, until nobody is above. This has a closed form: sources fill in the order of
capacity per weight, so one running sum over the sources finds where the level stays.
A source then takes all its documents a whole number of times, and once more a seeded
choice of them that fills up the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnvloom.llm.tables import whole_row

#: Steps in which a source's documents are counted off; only the last one is looked at by document.
STEPS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of runs of bytes other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources(source, size, weight)``: at most ``max_epochs * size``, in all the sum of sizes."""
    cap, before = F.col("size") * F.lit(float(max_epochs)), Window.orderBy(F.col("fill"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    ranked = (sources.withColumn("fill", cap / F.col("weight"))
              .withColumn("full", F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", (F.sum("size").over(every) - F.col("full")) / F.col("open")))
    # The first source that its cap does not stop has the level of all later ones.
    level = F.min(F.when(F.col("fill") > F.col("level"), F.struct("fill", "source", "level"))).over(every)["level"]
    return ranked.select("source", "size", "weight", F.coalesce(F.least(cap, level * F.col("weight")), cap).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``row`` (all columns of ``docs``), ``size, source_size, target, taken, repeats`` for each document.

    Sources in code point order, null last, get ``weights`` in turn. ``size`` counts words,
    ``repeats`` says how often the mix takes the document (0: not at all) and ``taken`` is
    their product. A source without words has the target 0. Reruns take the same
    documents; exact copies of a row with the same id are taken or left together.
    """
    rows = docs.select(F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"), whole_row(docs).alias("row"),
                       F.xxhash64(F.lit(seed), F.col(id_col), F.lit("order")).alias("draw"))
    rows = rows.withColumn("step", F.pmod("draw", F.lit(STEPS)))
    steps = rows.groupBy("source", "step").agg(F.sum("size").alias("words"))
    sizes = steps.groupBy("source").agg(F.sum("words").alias("size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn, F.lit(len(weights))))
    goal = water_fill(sizes.withColumn("weight", weight), max_epochs).withColumn(
        "whole", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size") + 1e-9)).otherwise(0)).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("size"), F.lit(0.0)))
    # Whole steps are taken while they fit; the step in which the rest ends is counted off by document.
    upto = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    s, g = steps.alias("s"), goal.alias("g")
    plan = s.join(g, F.col("s.source").eqNullSafe(F.col("g.source"))).select(
        "s.source", "s.step", "s.words", F.col("g.size").alias("source_size"), "g.target", "g.whole", "g.rest")
    plan = plan.withColumn("room", F.col("rest") - F.coalesce(F.sum("words").over(upto), F.lit(0)))
    last = plan.filter("room > 0 and room < words").select("source", "step", "room")
    r, l = rows.select("source", "step", "draw", "size").alias("r"), last.alias("l")
    same = (F.col("r.step") == F.col("l.step")) & F.col("r.source").eqNullSafe(F.col("l.source"))
    edge = (r.join(l, same).groupBy("r.source", "r.step", "r.draw").agg(F.sum("r.size").alias("words"), F.first("l.room").alias("room"))
            .withColumn("before", F.coalesce(F.sum("words").over(Window.partitionBy("source", "step").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .filter(F.col("before") + F.col("words") / 2 <= F.col("room"))
            .groupBy("source", "step").agg(F.max("draw").alias("last_draw")))
    p, e = plan.alias("p"), edge.alias("e")
    cuts = p.join(e, (F.col("p.step") == F.col("e.step")) & F.col("p.source").eqNullSafe(F.col("e.source")), "left").select(
        "p.*", F.when(F.col("room") >= F.col("words"), F.lit((1 << 63) - 1)).otherwise(F.col("e.last_draw")).alias("last_draw"))
    cuts = cuts.select("source", "step", "source_size", "target", "whole", "last_draw")
    r, c = rows.alias("r"), cuts.alias("c")
    repeats = F.col("c.whole") + F.coalesce(F.col("r.draw") <= F.col("c.last_draw"), F.lit(False)).cast("long")
    return r.join(c, (F.col("r.step") == F.col("c.step")) & F.col("r.source").eqNullSafe(F.col("c.source"))).select(
        "r.row", "r.size", "c.source_size", "c.target", (F.col("r.size") * repeats).alias("taken"), repeats.alias("repeats"))
