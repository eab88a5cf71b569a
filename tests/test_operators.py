"""Operator behaviour on small hand-made tables, and brute-force cross-checks."""

import random

import pytest
from pyspark.sql import functions as F
from cnvloom.operators import calls as C
from cnvloom.operators import clusters as CL
from cnvloom.operators import genes as GN
from cnvloom.operators import intervals as I
from cnvloom.operators import population as P
from cnvloom.operators import profile as PR
from cnvloom.operators import recurrent as R
from cnvloom.operators import transcripts as TX

IV = "k string, Start bigint, End bigint"


def py_merge(rows):
    out = {}
    for k in sorted({r[0] for r in rows}):
        cur = None
        for s, e in sorted((r[1], r[2]) for r in rows if r[0] == k):
            if cur and s <= cur[1]:
                cur[1] = max(cur[1], e)
            else:
                if cur:
                    out.setdefault(k, []).append(tuple(cur))
                cur = [s, e]
        out.setdefault(k, []).append(tuple(cur))
    return sorted((k, s, e) for k, v in out.items() for s, e in v)


def test_merge_touching_and_overlapping(spark):
    df = spark.createDataFrame([("c", 110, 130), ("c", 120, 140), ("c", 140, 150),
                                ("c", 151, 160), ("c", 151, 160)], IV)
    got = sorted(tuple(r) for r in I.merge_intervals(df, ["k"]).collect())
    assert got == [("c", 110, 150), ("c", 151, 160)]


@pytest.mark.parametrize("bucket", [7, 50, 1000])
def test_merge_matches_sequential_scan(spark, bucket):
    rnd = random.Random(bucket)
    rows = []
    for _ in range(400):
        k = rnd.choice("ab")
        s = rnd.randint(1, 2000)
        rows.append((k, s, s + rnd.choice([0, 1, 3, 10, 40, 200])))
    df = spark.createDataFrame(rows, IV)
    got = sorted(tuple(r) for r in I.merge_intervals(df, ["k"], bucket_size=bucket).collect())
    assert got == py_merge(rows)


@pytest.mark.parametrize("bin_size", [5, 64, 100_000])
def test_overlap_pairs_match_nested_loop(spark, bin_size):
    rnd = random.Random(bin_size)
    a = [(i, "c", s, s + rnd.randint(0, 60)) for i, s in enumerate(rnd.randint(1, 500) for _ in range(80))]
    b = [(j, "c", s, s + rnd.randint(0, 30)) for j, s in enumerate(rnd.randint(1, 500) for _ in range(80))]
    left = spark.createDataFrame(a, "i int, Chr string, Start bigint, End bigint")
    right = spark.createDataFrame(b, "j int, Chr string, rS bigint, rE bigint")
    got = I.overlap_pairs(left, right, ["Chr"], ("Start", "End"), ("rS", "rE"), pad=3,
                          bin_size=bin_size)
    want = {(x[0], y[0]) for x in a for y in b if x[2] - 3 <= y[3] and y[2] <= x[3] + 3}
    pairs = [(r["i"], r["j"]) for r in got.collect()]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == want


def islands(spark, rows):
    return spark.createDataFrame(rows, "Chr string, region_start bigint, region_end bigint")


def cov(spark, start, end, isl, convention="legacy"):
    items = spark.createDataFrame([("v", "chr1", start, end)], "id string, Chr string, Start bigint, End bigint")
    return I.coverage_fraction(items, islands(spark, isl), ["id"], "f", convention=convention).first()["f"]


def test_coverage_conventions(spark):
    assert cov(spark, 100, 199, [("chr1", 110, 150)]) == pytest.approx(0.40)
    assert cov(spark, 100, 199, [("chr1", 50, 300)]) == pytest.approx(0.99)
    assert cov(spark, 100, 199, [("chr1", 50, 300)], "closed_vs_bed") == pytest.approx(1.0)
    assert cov(spark, 100, 199, [("chr1", 199, 250)]) == 0.0
    assert cov(spark, 100, 199, [("chr2", 100, 199)]) == 0.0
    assert cov(spark, 150, 150, [("chr1", 100, 199)]) == 0.0


CALLS = ("SampleID string, Chr string, Start bigint, End bigint, Type string, "
         "Two_Algorithm_Overlap double")


def test_validation_and_normalization(spark):
    # Made-up call rows covering each validation rule.
    rows = [("007", " chr7 ", 10, 20, "del", 0.5), ("S1", "CHR7", 10, 20, "DEL", None),
            ("S2", "7", 10, 20, " Dup ", 0.1), ("S3", "chrM", 10, 20, "DEL", 0.1),
            ("S4", "chr1", None, 20, "DEL", 0.1), ("S5", "chr1", 30, 20, "DEL", 0.1),
            ("S6", "chr1", 0, 20, "DEL", 0.1), ("S7", "chr1", 10, 20, "CNV", 0.1),
            ("S8", "chr1", 10, 20, None, 0.1), ("S9", "chrx", 5, 5, "DUP", 0.1)]
    df = spark.createDataFrame(rows, CALLS)
    clean = {r["SampleID"]: (r["CNV_ID"], r["Chr"], r["Type"]) for r in C.clean_calls(df).collect()}
    assert clean["007"] == ("chr7_10_20_DEL", "chr7", "DEL")
    assert clean["S2"] == ("chr7_10_20_DUP", "chr7", "DUP")
    assert clean["S9"] == ("chrX_5_5_DUP", "chrX", "DUP")
    reasons = {r["SampleID"]: r["reason"] for r in C.rejected_calls(df).collect()}
    assert reasons == {"S3": "bad_contig", "S4": "missing_coordinate", "S5": "bad_coordinates",
                       "S6": "bad_coordinates", "S7": "bad_type", "S8": "bad_type"}
    assert len(clean) + len(reasons) == len(rows)


def test_unique_variants_counts(spark):
    rows = [("A", "chr1", 10, 20, "DEL", None)] * 3 + [("B", "chr1", 10, 20, "DEL", None),
                                                      ("B", "chr1", 10, 21, "DEL", None)]
    v = C.unique_variants(C.clean_calls(spark.createDataFrame(rows, CALLS)))
    got = {r["CNV_ID"]: (r["n_calls"], r["n_samples"], r["Strand"]) for r in v.collect()}
    assert got == {"chr1_10_20_DEL": (4, 2, "."), "chr1_10_21_DEL": (1, 1, ".")}


def test_reciprocal_match(spark):
    v = spark.createDataFrame([("v", "chr1", "DEL", 1, 100)],
                              "CNV_ID string, Chr string, Type string, Start bigint, End bigint")
    sites = spark.createDataFrame(
        [("a", "chr1", "DEL", 31, 130), ("b", "chr1", "DEL", 32, 131), ("c", "chr1", "DEL", 1, 200),
         ("d", "chr1", "DUP", 1, 100)], "ID string, Chr string, Type string, Start bigint, End bigint"
    ).withColumn("af", F.create_map(F.lit("AF_nfe"), F.lit(0.2)))
    got = [(r["ID"], r["shared"], r["max_af"]) for r in P.reciprocal_matches(v, sites).collect()]
    assert got == [("a", 70, 0.2)]


ANN = ("Location string, Allele string, Gene string, Feature string, Consequence string, "
       "BIOTYPE string, CANONICAL string, MANE string, EXON string, INTRON string, "
       "OverlapPC string, gnomad_AF_nfe string, gnomad_AF_afr string")


def test_annotation_formatting(spark):
    rows = [("chr1:100-199", "deletion", "G1", "T1", "a,b", "x", "YES", "-", "2-3/4", "-", "40.00", "0.1,0.3", "-"),
            ("chr1:100-199", "deletion", "G1", "T2", "a", "x", "-", "-", "3/4", "-", "-", "-", "0.2"),
            ("chr1:100-199", "deletion", "G1", "T3", "a", "x", "-", "-", "-", "-", "100.00", "-", "-"),
            ("chr1:100-199", "deletion", "G1", "T4", "a", "x", "-", "-", "-", "-", "40.00", "-", "-"),
            ("chr1:100-199", "deletion", "-", "-", "intergenic_variant", "-", "-", "-", "-", "-", "-", "-", "-")]
    out = GN.format_annotations(spark.createDataFrame(rows, ANN)).collect()
    by_tx = {r["Transcript_ID"]: r for r in out}
    assert by_tx["T1"]["CNV_ID"] == "chr1_100_199_DEL" and by_tx["T1"]["Allele"] == "DEL"
    assert by_tx["T1"]["Exon_Overlap"] == 0.5 and by_tx["T2"]["Exon_Overlap"] == 0.25
    assert by_tx["T3"]["Exon_Overlap"] == 1.0 and by_tx["T4"]["Exon_Overlap"] is None
    assert by_tx["T1"]["Gnomad_Max_AF"] == 0.3 and by_tx["T2"]["Gnomad_Max_AF"] == 0.2
    assert by_tx[None]["Gnomad_Max_AF"] == 0.0
    assert (by_tx["T1"]["CANONICAL"], by_tx["T2"]["CANONICAL"], by_tx[None]["CANONICAL"]) == (True, False, None)
    assert by_tx["T1"]["Consequence"] == ["a", "b"]
    assert by_tx["T1"]["Transcript_Overlap"] == pytest.approx(0.4)


def test_recurrent_largest_full_match(spark):
    sets = spark.createDataFrame([("A", None, "g1, g2"), ("B", None, "g1,g2,g3"), ("C", None, "g9")],
                                 "rCNV_ID string, geneset_GRCh37 string, geneset_GRCh38 string")
    hits = spark.createDataFrame(
        [("v1", g, "DEL") for g in ["g1", "g2", "g3", "g4"]] + [("v2", "g1", "DEL"), ("v2", "g2", "DEL")]
        + [("v3", "g1", "DUP")], "CNV_ID string, Gene_ID string, Type string")
    m = {r["CNV_ID"]: r for r in R.full_matches(hits, R.gene_set_members(sets)).collect()}
    assert set(m) == {"v1", "v2"}
    assert (m["v1"]["rCNV_ID"], m["v1"]["matched_genes"], m["v1"]["total_genes_per_CNV"]) == ("B", 3, 3)
    assert m["v2"]["rCNV_ID"] == "A"
    labels = {r["CNV_ID"]: r["rCNV_ID"] for r in R.recurrent_labels(R.full_matches(
        hits, R.gene_set_members(sets))).collect()}
    assert labels == {"v1": "B_del", "v2": "A_del"}
    flagged = spark.createDataFrame([("S1", "v1"), ("S2", "v1"), ("S2", "v2")],
                                    "SampleID string, CNV_ID string").join(
        R.recurrent_labels(R.full_matches(hits, R.gene_set_members(sets))), "CNV_ID", "left")
    counts = [tuple(r) for r in R.recurrent_sample_counts(flagged, sets).collect()]
    assert counts == [("A_del", 1), ("A_dup", 0), ("B_del", 2), ("B_dup", 0), ("C_del", 0), ("C_dup", 0)]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(101)], "x bigint, c double")
    h = {(r["column"], r["bin"]): r["count"] for r in PR.numeric_histograms(df, "t").collect()}
    assert h[("x", 50)] == 1 and sum(v for (c, _), v in h.items() if c == "x") == 101
    assert h == {**{k: v for k, v in h.items() if k[0] == "x"}, ("c", 0): 101}


def test_top_values_nulls_and_lists(spark):
    df = spark.createDataFrame([(None, ["a", "b"], True)] * 3 + [("x", ["b", "a"], None)] * 2,
                               "s string, l array<string>, b boolean")
    t = {(r["column"], r["rank"]): (r["value"], r["count"]) for r in PR.top_values(df, "t").collect()}
    assert t[("s", 1)] == (None, 3) and t[("l", 1)] == ("[a,b]", 3) and t[("l", 2)] == ("[b,a]", 2)
    assert t[("b", 1)] == ("true", 3)


FEATURES = ("build string, Chr string, feature string, start bigint, end bigint, strand string, "
            "transcript_id string")


def test_exon_intron_numbering_on_both_strands(spark):
    ex = [(s, s + 99) for s in (1000, 2000, 3000, 4000)]
    rows = [("GRCh38", "1", "exon", s, e, st, tid) for tid, st in (("P", "+"), ("M", "-")) for s, e in ex]
    feats = spark.createDataFrame(rows, FEATURES)
    hits = spark.createDataFrame([("v", t, 2050, 3050, 1, "DEL", 1000, 4099, st, "protein_coding") for t, st in (("P", "+"), ("M", "-"))], HITS)
    ranges = TX.exon_intron_ranges(TX.transcript_effects(hits, TX.transcript_layout(feats)))
    got = {r["Transcript_ID"]: (r["EXON"], r["INTRON"], r["n_exons"]) for r in ranges.collect()}
    assert got == {"P": ("2-3/4", "2/3", 4), "M": ("2-3/4", "2/3", 4)}


HITS = ("CNV_ID string, Transcript_ID string, Start bigint, End bigint, overlap_bp bigint, Type string, "
        "tStart bigint, tEnd bigint, Strand string, BIOTYPE string")


def plain_effects(parts, strand, start, end, whole):
    """Exon and intron ranges and terms of a deletion, from every part of the transcript."""
    exons = sorted(((s, e) for k, s, e in parts if k == "exon"), reverse=strand == "-")
    gaps = [(min(a[1], b[1]) + 1, max(a[0], b[0]) - 1) if strand == "+" else (b[1] + 1, a[0] - 1) for a, b in zip(exons, exons[1:])]
    touched = lambda spans: [i for i, (s, e) in enumerate(spans, 1) if s <= e and s <= end and e >= start]
    show = lambda at, n: (f"{at[0]}/{n}" if len(at) == 1 else f"{at[0]}-{at[-1]}/{n}") if at else None
    terms = {"feature_truncation"}
    for kind, term in (("CDS", "coding_sequence_variant"), ("five_prime_utr", "5_prime_UTR_variant"), ("three_prime_utr", "3_prime_UTR_variant")):
        if touched([(s, e) for k, s, e in parts if k == kind]):
            terms.add(term)
    if touched(exons):
        terms.add("non_coding_transcript_exon_variant")
    if touched(gaps):
        terms.add("intron_variant")
    return show(touched(exons), len(exons)), show(touched(gaps), len(exons) - 1), ["transcript_ablation"] if whole else sorted(terms)


def test_effects_match_a_scan_of_all_parts(spark):
    rnd = random.Random(8)
    parts, hits, want = [], [], {}
    for t in range(40):
        strand, at, own = rnd.choice("+-"), 100, []
        for _ in range(rnd.choice([1, 2, 5, 70])):
            size = rnd.randint(1, 30)
            own.append(("exon", at, at + size))
            at += size + rnd.choice([1, 2, 40])
            if t % 10 == 0 and rnd.random() < 0.3:
                own.append(("exon", at - rnd.randint(1, 60), at + rnd.randint(0, 5)))
        own += [(rnd.choice(["CDS", "five_prime_utr", "three_prime_utr"]), s, s + rnd.randint(0, 50)) for s in (rnd.randint(100, at) for _ in range(3))]
        own = [(k, s, max(s, e)) for k, s, e in dict.fromkeys(own)]
        low, high = min(s for _, s, _ in own), max(e for _, _, e in own)
        parts += [("GRCh38", "1", k, s, e, strand, f"t{t}") for k, s, e in own]
        for v in range(25):
            s = rnd.randint(low - 20, high)
            e = rnd.randint(max(s, low), high + 20)
            hits.append((f"v{v}", f"t{t}", s, e, 1, "DEL", low, high, strand, "lncRNA"))
            want[f"v{v}", f"t{t}"] = plain_effects(own, strand, s, e, s <= low and e >= high)
    out = TX.transcript_effects(spark.createDataFrame(hits, HITS), TX.transcript_layout(spark.createDataFrame(parts, FEATURES)))
    got = {(r.CNV_ID, r.Transcript_ID): (r.EXON, r.INTRON, r.Consequence) for r in out.collect()}
    assert got == want


@pytest.mark.parametrize("convention, bin_size", [("legacy", 7), ("closed", 10), ("closed_vs_bed", 10), ("legacy", 100_000)])
def test_covered_length_matches_nested_loop(spark, convention, bin_size):
    rnd = random.Random(bin_size)
    isl, at = [], 5
    for _ in range(40):
        at += rnd.randint(1, 40)
        isl.append((rnd.choice("ab"), at, at + rnd.choice([0, 1, 5, 90])))
        at = isl[-1][2]
    items = [(i, rnd.choice("abc"), s, s + rnd.choice([0, 1, 30, 2000])) for i, s in enumerate(rnd.randint(1, at + 50) for _ in range(200))]
    first, more = {"legacy": (0, 0), "closed": (0, 1), "closed_vs_bed": (-1, 0)}[convention]
    want = {i: sum(max(0, min(e, re) - max(s + first, rs) + more) for k, rs, re in isl if k == c) for i, c, s, e in items}
    got = I.with_covered_length(spark.createDataFrame(items, "id int, Chr string, Start bigint, End bigint"),
                                spark.createDataFrame(isl, "Chr string, region_start bigint, region_end bigint"),
                                ["Chr"], "n", convention=convention, bin_size=bin_size)
    assert {r.id: r.n for r in got.collect()} == want


def test_clusters_match_union_find(spark):
    rnd = random.Random(11)
    rows = {("chr1", "DEL", s, s + rnd.choice([20, 50, 100])) for s in (rnd.randint(1, 3000) for _ in range(150))}
    rows = sorted(rows)
    df = spark.createDataFrame(rows, "Chr string, Type string, Start bigint, End bigint")
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            shared = min(a[3], b[3]) - max(a[2], b[2]) + 1
            if i < j and shared >= 0.5 * (a[3] - a[2] + 1) and shared >= 0.5 * (b[3] - b[2] + 1):
                parent[find(i)] = find(j)
    want = {}
    for i, r in enumerate(rows):
        want.setdefault(find(i), []).append(r)
    expect = {}
    for members in want.values():
        head = min(members, key=lambda r: (r[2], r[3]))
        for r in members:
            expect[f"chr1_{r[2]}_{r[3]}_DEL"] = (f"chr1_{head[2]}_{head[3]}_DEL", len(members))
    got = {r["CNV_ID"]: (r["cluster_id"], r["cluster_size"])
           for r in CL.variant_clusters(df).collect()}
    assert got == expect


def test_reciprocal_pairs_find_every_half_share_pair_once(spark):
    rnd = random.Random(5)
    rows = [("chr1", rnd.randint(1, 40_000), rnd.choice([1, 2, 3, 7, 60, 500, 3000, 9000, 20_000]))
            for _ in range(300)]
    rows = [(c, s, s + n - 1) for c, s, n in rows]
    # Odd rows: a repeated interval, another contig, a null end and an inverted interval.
    rows += [rows[0], ("chr2", rows[1][1], rows[1][2]), ("chr1", 5, None), ("chr1", 900, 100)]
    left = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                 "i int, Chr string, Start bigint, End bigint")
    right = left.select(F.col("i").alias("j"), "Chr", F.col("Start").alias("rS"),
                        F.col("End").alias("rE"))
    pairs = I.reciprocal_pairs(left, right, ["Chr"], ("Start", "End"), ("rS", "rE"))
    shared = I.closed_share(F.col("Start"), F.col("End"), F.col("rS"), F.col("rE"))
    got = sorted((r["i"], r["j"]) for r in pairs.filter(
        (shared * 2 >= F.col("End") - F.col("Start") + 1)
        & (shared * 2 >= F.col("rE") - F.col("rS") + 1)).select("i", "j").collect())
    want = []
    for i, (ca, sa, ea) in enumerate(rows):
        for j, (cb, sb, eb) in enumerate(rows):
            if ca != cb or ea is None or eb is None or ea < sa or eb < sb:
                continue
            sh = min(ea, eb) - max(sa, sb) + 1
            if 2 * sh >= ea - sa + 1 and 2 * sh >= eb - sb + 1:
                want.append((i, j))
    assert got == sorted(want)
    assert len(set(want)) == len(want)


def test_member_carriers_keep_untouched_members(spark):
    members = spark.createDataFrame(
        [("r1", "G1", 2, "GRCh38"), ("r1", "G2", 2, "GRCh38"), ("r2", "G1", 1, "GRCh38"),
         ("r3", "G3", 1, "GRCh37")],
        "rCNV_ID string, Gene_ID string, set_size bigint, build string")
    hits = spark.createDataFrame([("s1", "G1"), ("s2", "G1"), ("s1", "G3"), ("s3", "G9")],
                                 "SampleID string, Gene_ID string")
    got = sorted(tuple(r) for r in R.member_carriers(members, hits).collect())
    assert got == [("r1", "G1", 2, 2), ("r1", "G2", 2, 0), ("r2", "G1", 1, 2)]


def test_native_gene_table_keeps_intergenic_term(spark, tiny):
    from cnvloom.plans.cohort import Cohort
    g = Cohort(spark, tiny).native_gene_db.filter(F.col("Transcript_ID").isNull())
    assert g.count() > 0
    assert g.filter(F.col("Consequence") != F.array(F.lit("intergenic_variant"))).count() == 0


@pytest.mark.parametrize("rows_per_salt", [1, 3, 1000])
def test_salted_join_equals_plain_join(spark, rows_per_salt):
    from cnvloom.operators import skew as SK
    big = spark.createDataFrame([("hot", i) for i in range(20)] + [("cold", 1), ("cold", 1), ("none", 2)],
                                "k string, v int")
    small = spark.createDataFrame([("hot", 10.0), ("cold", 20.0)], "k string, x double")
    counts = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    got = sorted(tuple(r) for r in SK.salted_join(big, small, ["k"], counts, "n", "left", rows_per_salt).collect())
    want = sorted(tuple(r) for r in big.join(small, "k", "left").collect())
    assert got == want


def test_most_severe_consequence_matches_brute_force(spark, sf001):
    from cnvloom.operators.consequences import SEVERITY_ORDER, most_severe_consequence
    from cnvloom.plans.cohort import Cohort
    g = Cohort(spark, sf001).gene_db
    rank = {t: i for i, t in enumerate(SEVERITY_ORDER)}
    want = {}
    for r in g.select("CNV_ID", "Consequence", "CANONICAL").collect():
        for t in r["Consequence"] or []:
            key = (rank.get(t, len(SEVERITY_ORDER)), t)
            a = want.setdefault(r["CNV_ID"], [None, None])
            a[0] = key if a[0] is None else min(a[0], key)
            if r["CANONICAL"]:
                a[1] = key if a[1] is None else min(a[1], key)
    got = {r["CNV_ID"]: (r["most_severe"], r["most_severe_canonical"])
           for r in most_severe_consequence(g).collect()}
    assert {k: (v[0][1] if v[0] else None, v[1][1] if v[1] else None) for k, v in want.items()} == \
        {k: v for k, v in got.items() if k in want}


def test_utc_day_ignores_session_time_zone(spark):
    import datetime as dt
    from cnvloom.streaming.calls_stream import utc_day
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.select(utc_day("t").alias("d")).first()["d"] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
