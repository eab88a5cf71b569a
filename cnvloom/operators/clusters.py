"""Clusters of variants linked by reciprocal overlap (connected components).

Variants so alike in start and end that all of them must link form a cell, and only cells
are compared, so neither a pile of near-identical variants nor a dense stretch of the
genome costs links in proportion to the square of its size. Two members of each cell settle
most pairs of cells. Pairs still open are split into smaller cells, but only if nothing else
connects them already.

Components are found by turning links into stars: in every round each node hands its
neighbours over to the least of them, and nodes with nothing left to hand over drop out.
Each round is checkpointed to the shared checkpoint folder, so a lost executor only repeats
the current round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnvloom.functions import genomic as G
from cnvloom.operators import intervals as I
from cnvloom.session import materialize

NODE = ["Chr", "Type", "Start", "End"]
CELL = ["Chr", "Type", "_class", "_s", "_e"]
MIN_RECIPROCAL = 0.5
# Cells whose comparison stays open are split into so many parts along start and end.
SPLIT = 8


def _summary() -> list[Column]:
    """First and last member of a cell, the bounds of its ends and its size."""
    first, last = F.min(F.struct("Start", "End")), F.max(F.struct("Start", "End"))
    return [first["Start"].alias("s_lo"), first["End"].alias("first_e"), last["Start"].alias("s_hi"), last["End"].alias("last_e"),
            F.min("End").alias("e_lo"), F.max("End").alias("e_hi"), F.count(F.lit(1)).alias("size")]


def _side(cells: DataFrame, side: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return cells.select(*[F.col(c) if c in keep else F.col(c).alias(f"{side}_{c}") for c in cells.columns])


def _judged(pairs: DataFrame, min_fraction: float) -> DataFrame:
    """Pairs of cells ``a_`` and ``b_`` that may link, with ``linked`` if two known members do.

    Pairs without ``linked`` are open: only members that the cells' summaries do not name could link.
    """
    def alike(shared: Column, longest: Column) -> Column:
        return shared >= F.lit(min_fraction) * (longest + 1)

    def link(a: tuple[str, str], b: tuple[str, str]) -> Column:
        (s, e), (t, u) = ([F.col(f"{side}_{c}") for c in own] for side, own in (("a", a), ("b", b)))
        return alike(I.closed_share(s, e, t, u), F.greatest(e - s, u - t))

    named = [("s_lo", "first_e"), ("s_hi", "last_e")]
    linked = link(named[0], named[0]) | link(named[0], named[1]) | link(named[1], named[0]) | link(named[1], named[1])
    possible = alike(I.closed_share(*[F.col(c) for c in ("a_s_lo", "a_e_hi", "b_s_lo", "b_e_hi")]),
                     F.greatest(F.col("a_e_lo") - F.col("a_s_hi"), F.col("b_e_lo") - F.col("b_s_hi")))
    return pairs.filter(possible).withColumn("linked", linked).filter("linked or a_size > 2 or b_size > 2")


def _followed(links: DataFrame, onward: DataFrame) -> DataFrame:
    """All ``onward`` links, and ``links`` handed on to where ``onward`` leads from their ``b``."""
    to = onward.select(F.col("a").alias("b"), F.col("b").alias("to"))
    return materialize(links.join(to, "b", "left").select("a", F.coalesce("to", "b").alias("b")).unionByName(onward))


def stars(links: DataFrame) -> DataFrame:
    """``a, b`` for every ``a`` of ``links(a, b)`` but the least of its component, which is ``b``."""
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    settled = []
    while not settled or not edges.isEmpty():
        # Larger neighbours move to the least neighbour, then smaller ones do.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        larger = materialize(edges.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("to").alias("b")).distinct())
        moved = larger.join(larger.groupBy("a").agg(F.min("b").alias("to")), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("to").alias("b"))
        edges = materialize(moved.filter("a <> b").distinct())
        # A node with a single link, to a lesser node, goes where that one goes.
        ends = edges.select("a", F.lit(1).alias("n")).union(edges.select("b", F.lit(2)))
        inner = ends.groupBy("a").agg(F.sum("n").alias("n")).filter("n > 1").select("a")
        settled.append(edges.join(inner, "a", "left_anti"))
        edges = materialize(edges.join(inner, "a", "left_semi"))
    found = settled.pop()
    while settled:
        found = _followed(settled.pop(), found)
    return found


def _cells(variants: DataFrame, min_fraction: float) -> tuple[DataFrame, DataFrame]:
    """Distinct variants with the columns of their cell, and the cells with an ``id``."""
    if not 0.5 <= min_fraction < 1:
        raise ValueError("the reciprocal fraction must be at least 0.5 and below 1")
    # The widest power of two at which all members of a cell link. As a power of two, a
    # cell never straddles the start cells of ``reciprocal_pairs``.
    depth = math.ceil(-math.log2((1 - min_fraction) / (2 * min_fraction)))
    width = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.col("_class") - depth))
    members = (variants.select(*NODE).distinct().withColumn("_class", I.length_class("Start", "End"))
               .withColumns({"_width": width.cast("bigint"), "_s": F.floor(F.col("Start") / width), "_e": F.floor(F.col("End") / width)}))
    cells = members.groupBy(*CELL).agg(*_summary()).withColumn("id", F.monotonically_increasing_id())
    return members, materialize(cells)


def _apart(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs whose ``a_top`` and ``b_top``, the least known of their components, differ after ``links``."""
    for top in ("a_top", "b_top"):
        to = links.select(F.col("a").alias(top), F.col("b").alias("to"))
        pairs = pairs.join(to, top, "left").withColumn(top, F.coalesce("to", top)).drop("to")
    return pairs.filter("a_top <> b_top")


def _cell_links(members: DataFrame, cells: DataFrame, min_fraction: float) -> DataFrame:
    """``a, b`` for the id of every cell that linked members connect to others, ``b`` being the least of them."""
    told = cells.drop("_class", "_s", "_e")
    pairs = I.reciprocal_pairs(_side(told, "a", ("Chr", "Type")), _side(told, "b", ("Chr", "Type")), ["Chr", "Type"],
                               ("a_s_lo", "a_first_e"), ("b_s_lo", "b_first_e")).filter("a_id < b_id")
    near = materialize(_judged(pairs, min_fraction).select(F.col("a_id").alias("a"), F.col("b_id").alias("b"), "linked"))
    links = stars(near.filter("linked").select("a", "b"))
    unsettled = _apart(near.filter("not linked").select("a", "b", F.col("a").alias("a_top"), F.col("b").alias("b_top")), links)
    for side in ("a", "b"):
        unsettled = unsettled.join(cells.select("id", "_s", "_e").toDF(side, f"{side}__s", f"{side}__e"), side)
    unsettled = materialize(unsettled)
    used = unsettled.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    inside = members.join(cells.join(used, "id").select("id", *CELL), CELL).select("id", "_s", "_e", "_width", "Start", "End")
    more = unsettled.select("a", "b").limit(0)
    while not unsettled.isEmpty():
        width = F.greatest(F.lit(1), F.floor(F.col("_width") / SPLIT))
        inside = materialize(inside.select("id", F.col("_s").alias("in_s"), F.col("_e").alias("in_e"), F.floor(F.col("Start") / width).alias("_s"),
                                           F.floor(F.col("End") / width).alias("_e"), width.alias("_width"), "Start", "End"))
        parts = materialize(inside.groupBy("id", "in_s", "in_e", "_s", "_e").agg(*_summary()))
        pairs = unsettled.withColumnsRenamed({f"{side}__{c}": f"{side}_in_{c}" for side in "ab" for c in "se"})
        for side in ("a", "b"):
            pairs = pairs.join(_side(parts, side).withColumnRenamed(f"{side}_id", side), [side, f"{side}_in_s", f"{side}_in_e"])
        judged = materialize(_judged(pairs, min_fraction).select(*unsettled.columns, "linked"))
        more = stars(more.unionByName(judged.filter("linked").select(F.col("a_top").alias("a"), F.col("b_top").alias("b"))))
        unsettled = materialize(_apart(judged.filter("not linked").drop("linked"), more).select(unsettled.columns))
    return _followed(links, more)


def reciprocal_links(variants: DataFrame, min_fraction: float = MIN_RECIPROCAL) -> DataFrame:
    """Links ``Chr, Type, Start, End, nStart, nEnd`` that connect what reciprocal overlap connects.

    Two variants of one Chr and Type belong together when their shared positions are at
    least ``min_fraction`` (0.5 to below 1) of each one's length. The links are not those
    pairs, but have the same connected components: a cell's members link to its first, and
    the first members of linked cells to each other.
    """
    members, cells = _cells(variants, min_fraction)
    first = cells.select("id", *CELL, F.col("s_lo").alias("nStart"), F.col("first_e").alias("nEnd"))
    inside = members.join(first, CELL).filter("Start <> nStart or End <> nEnd")
    between = (_cell_links(members, cells, min_fraction)
               .join(first.select(F.col("id").alias("a"), "Chr", "Type", F.col("nStart").alias("Start"), F.col("nEnd").alias("End")), "a")
               .join(first.select(F.col("id").alias("b"), "nStart", "nEnd"), "b"))
    return inside.select(*NODE, "nStart", "nEnd").unionByName(between.select(*NODE, "nStart", "nEnd"))


def variant_clusters(variants: DataFrame, min_fraction: float = MIN_RECIPROCAL) -> DataFrame:
    """Cluster of every unique variant: ID of its least member, size and span."""
    members, cells = _cells(variants, min_fraction)
    links = _cell_links(members, cells, min_fraction).select(F.col("a").alias("id"), "b")
    labelled = materialize(cells.join(links, "id", "left").withColumn("label", F.coalesce("b", "id")))
    clusters = labelled.groupBy("label").agg(
        F.min(F.struct("s_lo", "first_e")).alias("least"), F.sum("size").alias("cluster_size"),
        F.min("s_lo").alias("cluster_start"), F.max("e_hi").alias("cluster_end"))
    found = members.join(labelled.select(*CELL, "label").join(clusters, "label"), CELL)
    return found.select(G.variant_id().alias("CNV_ID"), G.variant_id("Chr", "least.s_lo", "least.first_e", "Type").alias("cluster_id"),
                        F.col("cluster_size").cast("bigint"), F.col("cluster_start").cast("bigint"), F.col("cluster_end").cast("bigint"))
