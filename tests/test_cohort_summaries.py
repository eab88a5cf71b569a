"""Carrier depth, frequency within the cohort, linear clusters and annotator agreement,
against nested loops over small made-up calls."""

import os
import random

import numpy as np
import pytest

from cnvloom.operators import clusters as CL
from cnvloom.operators import genes as GN

CALLS = "CNV_ID string, SampleID string, Chr string, Type string, Start long, End long"


def _calls(spark, rows):
    return spark.createDataFrame([(f"{t}_{s}_{e}", who, "chr1", t, s, e) for who, t, s, e in rows], CALLS)


def _random_calls(seed, n=200):
    rnd = random.Random(seed)
    starts = [(rnd.randint(1, 150), rnd.choice([1, 7, 10, 20, 40])) for _ in range(n)]
    return [(rnd.choice("abcde"), rnd.choice(["DEL", "DUP"]), s, s + length - 1) for s, length in starts]


def _written_bytes(spark):
    folders = os.walk(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in folders for f in files)


def test_piles_of_alike_variants_need_few_links(spark):
    rnd = random.Random(1)
    pile = {(10_000_000 + rnd.randint(0, 9000), 10_400_000 + rnd.randint(0, 9000)) for _ in range(20_000)}
    variants = spark.createDataFrame([("chr1", "DEL", s, e) for s, e in pile], "Chr string, Type string, Start long, End long")
    assert CL.reciprocal_links(variants).count() <= len(pile) + 10
    assert CL.variant_clusters(variants).select("cluster_id", "cluster_size").distinct().count() == 1


@pytest.mark.parametrize("fraction", [0.5, 0.8])
def test_dense_variants_need_fewer_links_than_variants(spark, fraction):
    rnd = random.Random(7)
    spots = [(rnd.randint(1, 60_000), rnd.choice([700, 1000, 1300, 2500])) for _ in range(60)]
    spread = [(s + rnd.randint(0, 150), s + n + rnd.randint(0, 150)) for s, n in spots for _ in range(25)]
    nodes = np.array(sorted(set(spread)))
    start, end = nodes.T
    shared = np.minimum(end[:, None], end) - np.maximum(start[:, None], start) + 1
    linked = shared >= fraction * (np.maximum(end[:, None] - start[:, None], end - start) + 1)
    label = np.arange(len(nodes))
    while (label != (least := np.where(linked, label, len(nodes)).min(1))).any():
        label = least
    variants = spark.createDataFrame([("chr1", "DEL", *map(int, n)) for n in nodes], "Chr string, Type string, Start long, End long")
    got = {r.CNV_ID: r.cluster_id for r in CL.variant_clusters(variants, fraction).collect()}
    name = [f"chr1_{s}_{e}_DEL" for s, e in nodes]
    assert got == {name[i]: name[k] for i, k in enumerate(label)} and len(set(label)) > 3
    assert CL.reciprocal_links(variants, fraction).count() == len(nodes) - len(set(label))


def test_annotator_agreement(spark):
    told = spark.createDataFrame(
        [("v1", "t1", "1/2", 0.5), ("v1", "t1", "1/2", 0.5), ("v1", "t2", "1/2", 0.5), ("v1", "t3", None, None),
         ("v2", None, None, None), ("v3", "t1", "1/1", 1.0), (None, "t1", None, None)],
        "CNV_ID string, Transcript_ID string, EXON string, Transcript_Overlap double")
    hits = spark.createDataFrame(
        [("v1", "t1", 50.01), ("v1", "t2", 50.02), ("v1", "t3", None), ("v2", None, None), ("v4", "t1", 2.0)],
        "CNV_ID string, Transcript_ID string, OverlapPC double")
    ranges = spark.createDataFrame([("v1", "t1", "1/2"), ("v1", "t2", "1/2")], "CNV_ID string, Transcript_ID string, EXON string")
    got = {(r.CNV_ID, r.Transcript_ID): r.status for r in GN.compare_annotations(told, hits, ranges).collect()}
    assert got == {("v1", "t1"): "same", ("v1", "t2"): "different", ("v1", "t3"): "same", ("v2", "-"): "same",
                   ("v3", "t1"): "annotator_only", ("v4", "t1"): "computed_only"}
