"""Interval algebra on DataFrames: merging, overlap joins and coverage.

Spark has no interval index, and a join on the chromosome plus two inequalities
is quadratic per chromosome. Overlap joins here are binned equi-joins: each
interval is exploded to the fixed-size bins it touches, the two sides are joined
on ``(keys, bin)``, the exact predicate is applied, and each pair is kept only in
the bin holding the start of the shared stretch, so no ``distinct`` is needed.

Coverage needs no pairs. A running sum of covered bases is kept per bin, and the bases an
interval has covered are the difference between its two ends.

Merging is a distributed prefix scan. A running ``max(End)`` per chromosome would
put a whole chromosome in one task; instead rows are split into coordinate
buckets, each bucket is scanned on its own, and the carry from earlier buckets
comes from a per-bucket summary whose size is bounded by genome length / bucket
size, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BIN = 100_000
DEFAULT_MERGE_BUCKET = 1_000_000


def _bins(lo, hi, bin_size: int):
    return F.explode(F.sequence(F.floor(lo / F.lit(bin_size)).cast("bigint"),
                                F.floor(hi / F.lit(bin_size)).cast("bigint")))


def overlap_pairs(left: DataFrame, right: DataFrame, keys: list[str],
                  left_iv: tuple[str, str], right_iv: tuple[str, str],
                  pad: int = 0, bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Inner join of rows whose closed intervals share at least one position.

    ``left_iv`` and ``right_iv`` name the (start, end) columns on each side; the
    left interval is widened by ``pad`` on both ends (a distance join). Column
    names other than ``keys`` must not clash between the sides. The result has
    every column of both sides, each qualifying pair exactly once. Callers apply
    their own stricter predicates (half-open shares, reciprocal fractions) on top.
    """
    ls, le = left_iv
    rs, re = right_iv
    lo_l = F.least(F.col(ls), F.col(le)) - F.lit(pad)
    hi_l = F.greatest(F.col(ls), F.col(le)) + F.lit(pad)
    lo_r = F.least(F.col(rs), F.col(re))
    hi_r = F.greatest(F.col(rs), F.col(re))
    lb = left.filter(F.col(ls).isNotNull() & F.col(le).isNotNull()).withColumn(
        "_bin", _bins(lo_l, hi_l, bin_size))
    rb = right.filter(F.col(rs).isNotNull() & F.col(re).isNotNull()).withColumn(
        "_bin", _bins(lo_r, hi_r, bin_size))
    joined = lb.join(rb, on=keys + ["_bin"], how="inner")
    lo = F.greatest(lo_l, lo_r)
    hit = (lo <= F.least(hi_l, hi_r)) & (F.floor(lo / F.lit(bin_size)) == F.col("_bin"))
    return joined.filter(hit).drop("_bin")


def _island_rows(df: DataFrame, keys: list[str], start: str, end: str,
                 bucket_size: int) -> DataFrame:
    """Distinct ``(keys, start)`` with the greatest end ``_e`` and their ``island_start``."""
    base = (df.filter(F.col(start).isNotNull() & F.col(end).isNotNull())
            .groupBy(*keys, start).agg(F.max(end).alias("_e"))
            .withColumn("_b", F.floor(F.col(start) / F.lit(bucket_size)).cast("bigint")))
    bucket_keys = keys + ["_b"]
    # Greatest end of every earlier bucket: a scan over the small bucket summary.
    summary = base.groupBy(*bucket_keys).agg(F.max("_e").alias("_bmax"))
    prior = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_bmax").over(prior)).drop("_bmax")
    rows = base.join(summary, on=bucket_keys, how="inner")
    w_prev = (Window.partitionBy(*bucket_keys).orderBy(start)
              .rowsBetween(Window.unboundedPreceding, -1))
    prev_max = F.greatest(F.max("_e").over(w_prev), F.col("_carry"))
    rows = rows.withColumn("_new", prev_max.isNull() | (F.col(start) > prev_max))
    w_upto = (Window.partitionBy(*bucket_keys).orderBy(start)
              .rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_local_start",
                           F.max(F.when(F.col("_new"), F.col(start))).over(w_upto))
    # Start of the last island opened in an earlier bucket, for rows that continue it.
    starts = (rows.groupBy(*bucket_keys)
              .agg(F.max(F.when(F.col("_new"), F.col(start))).alias("_bstart")))
    starts = starts.withColumn("_carry_start", F.max("_bstart").over(prior)).drop("_bstart")
    rows = rows.join(starts, on=bucket_keys, how="inner")
    return (rows.withColumn("island_start", F.coalesce("_local_start", "_carry_start"))
            .select(*keys, start, "island_start", "_e"))


def merge_intervals(df: DataFrame, keys: list[str], start: str = "Start", end: str = "End",
                    bucket_size: int = DEFAULT_MERGE_BUCKET) -> DataFrame:
    """Coalesce overlapping and touching intervals per ``keys``; one row per island.

    Intervals sorted by start join the current island when their start is at most
    the greatest end seen so far, so overlapping intervals and intervals sharing
    an end point merge. Repeated rows change nothing.
    """
    rows = _island_rows(df, keys, start, end, bucket_size)
    return (rows.groupBy(*keys, "island_start").agg(F.max("_e").alias(end))
            .select(*keys, F.col("island_start").alias(start), end))


def merge_labels(df: DataFrame, keys: list[str], start: str = "Start", end: str = "End",
                 bucket_size: int = DEFAULT_MERGE_BUCKET) -> DataFrame:
    """Island of each distinct ``(keys, start)``: ``keys, start, island_start, island_end``."""
    rows = _island_rows(df, keys, start, end, bucket_size)
    ends = rows.groupBy(*keys, "island_start").agg(F.max("_e").alias("island_end"))
    return rows.join(ends, on=keys + ["island_start"], how="inner").select(
        *keys, start, "island_start", "island_end")


def half_open_share(a_start, a_end, b_start, b_end):
    """``min(aE, bE) - max(aS, bS)``: shared bases when inclusive input is read as half-open."""
    return F.least(a_end, b_end) - F.greatest(a_start, b_start)


def closed_share(a_start, a_end, b_start, b_end):
    """``min(aE, bE) - max(aS, bS) + 1``: shared positions of two closed intervals."""
    return F.least(a_end, b_end) - F.greatest(a_start, b_start) + F.lit(1)


def closed_vs_bed_share(a_start, a_end, b_start, b_end):
    """Closed ``a`` against a BED-style ``b``: ``min(aE, bE) - max(aS - 1, bS)``."""
    return F.least(a_end, b_end) - F.greatest(a_start - F.lit(1), b_start)


SHARES = {"legacy": half_open_share, "closed": closed_share, "closed_vs_bed": closed_vs_bed_share}


def region_overlap_pairs(items: DataFrame, islands: DataFrame, item_keys: list[str],
                         chr_col: str = "Chr", start: str = "Start", end: str = "End",
                         convention: str = "legacy", bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Pairs of items and disjoint islands with a positive share under ``convention``.

    ``islands`` has ``Chr, region_start, region_end``. Output: ``item_keys`` plus
    ``region_start, region_end, shared``.
    """
    share = SHARES[convention]
    isl = islands.select(F.col("Chr").alias(chr_col), "region_start", "region_end")
    it = items.select(*dict.fromkeys(item_keys + [chr_col, start, end]))
    pairs = overlap_pairs(it, isl, [chr_col], (start, end), ("region_start", "region_end"),
                          pad=1, bin_size=bin_size)
    shared = share(F.col(start), F.col(end), F.col("region_start"), F.col("region_end"))
    return (pairs.withColumn("shared", shared.cast("bigint")).filter(F.col("shared") > 0)
            .select(*item_keys, "region_start", "region_end", "shared"))


def coverage_track(islands: DataFrame, keys: list[str], bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Running sum of covered length along the coordinates of ``keys``.

    ``islands`` are disjoint half-open ``region_start, region_end``. One row for each bin
    from the first to the last covered one and one beyond: ``before``, the length covered
    ahead of the bin, and ``pieces``, the islands inside it. The table is bounded by the
    genome's length and the number of islands, not by what is looked up in it.
    """
    size = F.lit(bin_size)
    spread = islands.filter(F.col("region_end") > F.col("region_start")).withColumn(
        "_bin", _bins(F.col("region_start"), F.col("region_end") - 1, bin_size))
    piece = F.struct(F.greatest(F.col("region_start"), F.col("_bin") * size).alias("s"),
                     F.least(F.col("region_end"), (F.col("_bin") + 1) * size).alias("e"))
    filled = (spread.select(*keys, "_bin", piece.alias("p")).groupBy(*keys, "_bin")
              .agg(F.collect_list("p").alias("pieces"), F.sum(F.col("p.e") - F.col("p.s")).alias("_sum")))
    bins = filled.groupBy(*keys).agg(F.min("_bin").alias("first"), F.max("_bin").alias("last"))
    bins = bins.select(*keys, F.explode(F.sequence(F.col("first"), F.col("last") + 1)).alias("_bin"))
    ahead = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    return bins.join(filled, [*keys, "_bin"], "left").select(
        *keys, "_bin", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("before"), "pieces")


def with_covered_length(items: DataFrame, islands: DataFrame, keys: list[str], out_col: str,
                        start: str = "Start", end: str = "End", convention: str = "legacy",
                        bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Length of each item that disjoint ``islands`` cover, from two lookups in their running sum.

    The covered length up to the item's end less that up to its start: the cost is the
    same however long the item is and however many islands it spans. Items that touch no
    island have 0.
    """
    closed = int(convention == "closed")
    track = coverage_track(islands.select(*keys, "region_start", (F.col("region_end") + closed).alias("region_end")), keys, bin_size)
    bounds = track.groupBy(*keys).agg(F.min("_bin").alias("_first"), F.max("_bin").alias("_last"))
    points = {"_from": F.col(start) - int(convention == "closed_vs_bed"), "_to": F.col(end) + closed}
    found = items.join(bounds, keys, "left")
    for name, at in points.items():
        nearest = F.least(F.greatest(F.floor(at / F.lit(bin_size)).cast("bigint"), F.col("_first")), F.col("_last"))
        inside = F.aggregate(F.coalesce("pieces", F.array().cast("array<struct<s:bigint,e:bigint>>")), F.lit(0).cast("bigint"),
                             lambda total, p: total + F.greatest(F.lit(0), F.least(p["e"], at) - p["s"]))
        found = (found.withColumn("_bin", nearest).join(track, [*keys, "_bin"], "left")
                 .withColumn(name, F.col("before") + inside).drop("_bin", "before", "pieces"))
    covered = F.greatest(F.lit(0), F.coalesce(F.col("_to") - F.col("_from"), F.lit(0)))
    return found.select(*items.columns, covered.cast("bigint").alias(out_col))


def coverage_fraction(items: DataFrame, islands: DataFrame, item_keys: list[str],
                      out_col: str, chr_col: str = "Chr", start: str = "Start",
                      end: str = "End", convention: str = "legacy",
                      bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Share of each item covered by disjoint ``islands``, 0 when nothing overlaps.

    Covered bases are counted as integers and divided once by ``End - Start + 1``.
    ``islands`` has ``Chr, region_start, region_end``; every item row is kept.
    """
    isl = islands.select(F.col("Chr").alias(chr_col), "region_start", "region_end")
    found = with_covered_length(items, isl, [chr_col], "_shared", start, end, convention, bin_size)
    length = F.col(end) - F.col(start) + F.lit(1)
    rest = [c for c in items.columns if c not in item_keys]
    return found.select(*item_keys, *rest, (F.col("_shared").cast("double") / length.cast("double")).alias(out_col))


def multi_coverage(items: DataFrame, islands: DataFrame, item_keys: list[str],
                   set_names: list[str], chr_col: str = "Chr", start: str = "Start",
                   end: str = "End", convention: str = "legacy",
                   bin_size: int = DEFAULT_BIN) -> DataFrame:
    """Coverage of each item by several named region sets, one ``<name>_Overlap`` column each.

    ``islands`` holds every set's disjoint islands as ``set, Chr, region_start,
    region_end``. All sets are looked up together, one row for each item and set, and
    turned into columns over the fixed ``set_names``; a set with no overlapping island
    gives 0.
    """
    isl = islands.select("set", F.col("Chr").alias(chr_col), "region_start", "region_end")
    each = items.select(*dict.fromkeys([*item_keys, chr_col, start, end]),
                        F.explode(F.array(*[F.lit(n) for n in set_names])).alias("set"))
    found = with_covered_length(each, isl, ["set", chr_col], "_s", start, end, convention, bin_size)
    sums = found.filter("_s > 0").groupBy(*item_keys).pivot("set", set_names).agg(F.sum("_s"))
    length = (F.col(end) - F.col(start) + F.lit(1)).cast("double")
    return items.join(sums, on=item_keys, how="left").select(
        *items.columns, *[(F.coalesce(F.col(n), F.lit(0)).cast("double") / length).alias(f"{n}_Overlap")
                          for n in set_names])


def length_class(start: str, end: str):
    """``floor(log2(length))`` of a closed interval, as an integer."""
    return F.floor(F.log2((F.col(end) - F.col(start) + F.lit(1)).cast("double"))).cast("int")


def reciprocal_pairs(left: DataFrame, right: DataFrame, keys: list[str],
                     left_iv: tuple[str, str], right_iv: tuple[str, str]) -> DataFrame:
    """Candidate pairs for a test that each closed interval shares half of the other.

    If two intervals each share at least half of the other's length, their lengths
    are within a factor of two, so their length classes differ by at most one, and
    their starts differ by at most half the longer length, which is below
    ``2 ** (c + 1)`` for the left side's class ``c``. The left side is keyed by its
    class and its start cell of that width; the right side is listed under each
    neighbouring class and, for each, under its start cell and both neighbouring
    cells. Every pair that can pass meets under exactly one key, and a long
    interval costs as many rows as a short one (no explode over the bins it spans).
    Rows without a positive length are dropped. Callers apply the exact test.
    """
    ls, le = left_iv
    rs, re = right_iv

    def cell(start: str):
        return F.floor(F.col(start) / F.pow(F.lit(2.0), F.col("_lc") + 1)).cast("bigint")

    lt = left.withColumn("_lc", length_class(ls, le)).withColumn("_cell", cell(ls))
    rt = (right.withColumn("_lc", F.explode(F.array(*[length_class(rs, re) + F.lit(d)
                                                      for d in (-1, 0, 1)])))
          .withColumn("_cell", F.explode(F.array(*[cell(rs) + F.lit(d) for d in (-1, 0, 1)]))))
    return (lt.filter(F.col("_lc").isNotNull()).join(rt.filter(F.col("_lc").isNotNull()),
                                                     on=keys + ["_lc", "_cell"], how="inner")
            .drop("_lc", "_cell"))
