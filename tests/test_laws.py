"""Laws the outputs must obey on the real tables, whatever the data."""

from pyspark.sql import functions as F

from cnvloom.operators import intervals as I
from cnvloom.operators import regions as RG
from cnvloom.plans import queries as Q
from cnvloom.plans.cohort import Cohort


def test_merging_is_idempotent_and_disjoint(spark, odd):
    m = RG.merged_problem_regions(Cohort(spark, odd).regions)
    again = I.merge_intervals(m, ["GenomeVersion", "Chr"])
    assert sorted(map(tuple, m.collect())) == sorted(map(tuple, again.select(*m.columns).collect()))
    rows = sorted((r["GenomeVersion"], r["Chr"], r["Start"], r["End"]) for r in m.collect())
    for a, b in zip(rows, rows[1:]):
        if a[:2] == b[:2]:
            assert b[2] > a[3]


def test_cnv_db_keeps_every_valid_call_and_bounds_coverage(spark, odd):
    co = Cohort(spark, odd)
    db = co.cnv_db
    assert db.count() == co.clean.count()
    bad = db.filter((F.col("problematic_regions_Overlap") < 0) | (F.col("problematic_regions_Overlap") >= 1))
    assert bad.count() == 0
    per_id = db.groupBy("CNV_ID").agg(F.countDistinct("problematic_regions_Overlap").alias("k"))
    assert per_id.filter(F.col("k") > 1).count() == 0


def test_clean_and_rejected_partition_the_input(spark, odd):
    co = Cohort(spark, odd)
    assert co.clean.count() + co.rejected.count() == co.raw_calls.count()


def test_result_ignores_partitioning(spark, sf001):
    co = Cohort(spark, sf001)
    a = Q.variant_region_coverage(spark, sf001)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = Q.variant_region_coverage(spark, sf001)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert co.variants.count() == a.count()


def test_flagging_keeps_rows_and_labels_depend_on_variant_only(spark, odd):
    co = Cohort(spark, odd)
    flagged = co.flagged
    assert flagged.count() == co.clean.count()
    k = flagged.groupBy("CNV_ID").agg(F.countDistinct(F.coalesce("rCNV_ID", F.lit(""))).alias("k"))
    assert k.filter(F.col("k") > 1).count() == 0


def test_recurrent_counts_cover_every_set_twice(spark, odd):
    counts = Q.recurrent_sample_counts(spark, odd)
    sets = Cohort(spark, odd).gene_sets.count()
    assert counts.count() == 2 * sets
    labels = [r["rCNV_ID"] for r in counts.collect()]
    assert labels == sorted(labels)


def test_clusters_ignore_input_order_and_sizes_add_up(spark, odd):
    from cnvloom.operators import clusters as CL
    v = Cohort(spark, odd).variants
    a = CL.variant_clusters(v)
    b = CL.variant_clusters(v.repartition(5, "End").orderBy(F.col("Start").desc()))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == v.select("Chr", "Type", "Start", "End").distinct().count()
    sizes = a.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.max("cluster_size").alias("s"))
    assert sizes.filter(F.col("n") != F.col("s")).count() == 0
