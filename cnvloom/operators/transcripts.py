"""Gene models as tables, and transcript-level annotation of variants.

Variant-to-transcript annotation is done natively with joins: transcripts within
reach of a variant (binned distance join), exon and intron numbering in
transcription order (windows per transcript), and positional consequence terms
(one join against the transcript's parts, aggregated to flags).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnvloom.functions import genomic as G
from cnvloom.operators import intervals as I

FLANK = 5_000
MAX_VARIANT_SIZE = 100_000_000
ATTRIBUTE_KEYS = ["gene_id", "gene_name", "gene_biotype", "transcript_id",
                  "transcript_biotype", "transcript_source"]


def gtf_features(gtf: DataFrame) -> DataFrame:
    """Typed feature table with parsed attributes and the canonical and MANE tags."""
    norm = F.col("_attr")
    attrs = [G.gtf_value(norm, k).alias(k) for k in ATTRIBUTE_KEYS]
    exon_number = G.gtf_value(norm, "exon_number")
    return gtf.withColumn("_attr", G.gtf_normalized("attribute")).select(
        "build", F.col("seqname").alias("Chr"), "feature", "start", "end", "strand", *attrs,
        F.when(exon_number != "", exon_number.try_cast("bigint")).alias("exon_number"),
        G.gtf_tag(norm, "Ensembl_canonical").alias("canonical"),
        G.gtf_tag(norm, "MANE_Select").alias("mane"))


def exon_counts(features: DataFrame) -> DataFrame:
    return (features.filter(F.col("feature") == "exon")
            .groupBy("build", "transcript_id").agg(F.count(F.lit(1)).alias("Exon_count")))


def transcript_catalog(features: DataFrame, islands: DataFrame | None, build: str) -> DataFrame:
    """Transcript rows of a build with gene, biotype, exon count and problematic fraction.

    ``islands`` are the build's merged problematic regions (``Chr`` with 'chr');
    the fraction uses the transcript convention (closed transcript against
    BED-style regions), so full cover gives 1.0.
    """
    f = features.filter(F.col("build") == build)
    tx = f.filter(F.col("feature") == "transcript")
    counts = exon_counts(f).drop("build")
    cat = (tx.join(counts, on="transcript_id", how="left")
           .select(F.col("Chr"), F.col("start").alias("Start"), F.col("end").alias("Stop"),
                   F.col("gene_id").alias("Gene_ID"), F.col("gene_name").alias("Gene_Name"),
                   F.col("transcript_id").alias("Transcript_ID"),
                   F.col("transcript_biotype").alias("Transcript_biotype"),
                   F.col("transcript_source").alias("Transcript_source"),
                   F.coalesce("Exon_count", F.lit(0)).cast("bigint").alias("Exon_count")))
    if islands is None:
        return cat.withColumn("Transcript_problematic_regions_Overlap", F.lit(0.0))
    # Coverage is a property of the interval, so it is computed once per distinct
    # interval and joined back many-to-one; repeated transcript IDs cannot fan out.
    keyed = cat.withColumn("_chr", G.add_chr("Chr"))
    items = keyed.select("_chr", "Start", "Stop").distinct()
    cov = I.coverage_fraction(items, islands, ["_chr", "Start", "Stop"],
                              "Transcript_problematic_regions_Overlap", chr_col="_chr",
                              start="Start", end="Stop", convention="closed_vs_bed")
    return keyed.join(cov, on=["_chr", "Start", "Stop"], how="left").select(
        *cat.columns, F.coalesce("Transcript_problematic_regions_Overlap", F.lit(0.0))
        .alias("Transcript_problematic_regions_Overlap"))


def transcripts_for_annotation(features: DataFrame, build: str = "GRCh38") -> DataFrame:
    """Transcript rows of a build keyed for joins with variants (``Chr`` with 'chr')."""
    tx = features.filter((F.col("build") == build) & (F.col("feature") == "transcript"))
    return tx.select(G.add_chr("Chr").alias("Chr"), F.col("start").alias("tStart"),
                     F.col("end").alias("tEnd"), F.col("transcript_id").alias("Transcript_ID"),
                     F.col("gene_id").alias("Gene_ID"), F.col("gene_name").alias("Gene_Name"),
                     F.col("transcript_biotype").alias("BIOTYPE"),
                     F.col("canonical").alias("CANONICAL"), F.col("mane").alias("MANE"),
                     F.col("strand").alias("Strand"))


TX_COLUMNS = ["Transcript_ID", "Gene_ID", "Gene_Name", "BIOTYPE", "CANONICAL", "MANE", "Strand"]


def transcript_hits(variants: DataFrame, transcripts: DataFrame, flank: int = FLANK,
                    max_size: int = MAX_VARIANT_SIZE, bin_size: int = I.DEFAULT_BIN) -> DataFrame:
    """Each variant with every transcript it overlaps or passes within ``flank`` of.

    Variants longer than ``max_size`` give no rows; a variant with no transcript
    in reach keeps one row with null transcript columns and ``overlap_bp`` 0.
    Output keeps the variant key, the transcript bounds ``tStart, tEnd``,
    ``overlap_bp`` and ``OverlapPC`` (percent of the transcript covered, two
    decimals, half away from zero, null for flank-only hits).
    """
    v = variants.select("CNV_ID", "Chr", "Start", "End", "Type").filter(
        G.interval_length() <= max_size)
    pairs = I.overlap_pairs(v, transcripts, ["Chr"], ("Start", "End"), ("tStart", "tEnd"),
                            pad=flank, bin_size=bin_size)
    overlap = F.greatest(F.lit(0), I.closed_share(F.col("Start"), F.col("End"),
                                                  F.col("tStart"), F.col("tEnd")))
    hits = pairs.withColumn("overlap_bp", overlap.cast("bigint"))
    tlen = (F.col("tEnd") - F.col("tStart") + 1).cast("decimal(20,0)")
    pct = F.round((F.col("overlap_bp") * 100).cast("decimal(22,0)") / tlen, 2).cast("double")
    hits = hits.withColumn("OverlapPC", F.when(F.col("overlap_bp") > 0, pct))
    tx_cols = ["CNV_ID", *TX_COLUMNS, "tStart", "tEnd", "overlap_bp", "OverlapPC"]
    # One left join restores variants without any transcript in reach.
    out = v.join(hits.select(*tx_cols), on="CNV_ID", how="left")
    return out.withColumn("overlap_bp", F.coalesce("overlap_bp", F.lit(0)).cast("bigint"))


def _spans(feature: str):
    """Start and end of a transcript's rows of one feature, in order."""
    return F.array_sort(F.collect_list(F.when(F.col("feature") == feature, F.struct("start", "end"))))


def _reach(ends):
    """The greatest end up to each place of an array."""
    return F.aggregate(ends, F.array().cast("array<bigint>"), lambda seen, end: F.concat(
        seen, F.array(F.greatest(end, F.get(seen, F.size(seen) - 1)))))


def transcript_layout(features: DataFrame, build: str = "GRCh38") -> DataFrame:
    """One row per transcript with its exons, introns, CDS and UTR rows as sorted arrays.

    Each kind of part has an array of starts and one of the greatest end so far, so the
    parts that a stretch touches are found by two binary searches (``steps`` holds their
    step widths). Introns are the gaps between neighbouring exons; ``intron_at`` is their
    place among the gaps, as exons that touch have none between them.
    """
    f = features.filter((F.col("build") == build)
                        & F.col("feature").isin("exon", "CDS", "five_prime_utr", "three_prime_utr"))
    t = f.groupBy(F.col("transcript_id").alias("Transcript_ID")).agg(
        F.coalesce(F.bool_or(F.when(F.col("feature") == "exon", F.col("strand") == "-")), F.lit(False)).alias("reverse"),
        *[_spans(k).alias(k) for k in ("exon", "CDS", "five_prime_utr", "three_prime_utr")])
    gaps = F.transform("exon", lambda e, i: F.struct(
        (e["end"] + 1).alias("start"), (F.get(F.col("exon"), i + 1)["start"] - 1).alias("end"), (i + 1).alias("at")))
    t = t.withColumn("intron", F.filter(gaps, lambda g: g["start"] <= g["end"]))
    kinds = ["exon", "intron", "CDS", "five_prime_utr", "three_prime_utr"]
    longest = F.greatest(F.lit(1), *[F.size(k) for k in kinds])
    steps = F.transform(F.sequence(F.floor(F.log2(longest)).cast("int"), F.lit(0), F.lit(-1)),
                        lambda k: F.pow(F.lit(2), k).cast("int"))
    return t.select("Transcript_ID", "reverse", F.size("exon").cast("bigint").alias("n_exons"), steps.alias("steps"),
                    F.col("exon.end").alias("exon_end"), F.col("intron.at").alias("intron_at"),
                    *[F.col(f"{k}.start").alias(f"{k}_start") for k in kinds],
                    *[_reach(F.col(f"{k}.end")).alias(f"{k}_reach") for k in kinds])


def _upto(values: str, limit):
    """How many values of a sorted array are at most ``limit``, by binary search."""
    return F.aggregate("steps", F.lit(0), lambda at, step: F.when(
        F.get(F.col(values), at + step - 1) <= limit, at + step).otherwise(at))


def _range_text(lo, hi, n):
    return F.when(lo.isNull(), F.lit(None).cast("string")).when(
        lo == hi, F.concat(lo.cast("string"), F.lit("/"), n.cast("string"))).otherwise(
        F.concat(lo.cast("string"), F.lit("-"), hi.cast("string"), F.lit("/"), n.cast("string")))


def _touched(kind: str):
    """First and last place of the parts of a kind that share a base with the variant.

    ``last`` counts parts that start before the variant's end; where parts overlap each
    other, those that end before the variant are stepped over one by one.
    """
    last = _upto(f"{kind}_start", F.col("End"))
    first = _upto(f"{kind}_reach", F.col("Start") - 1) + 1
    return F.when(first <= last, first), F.when(first <= last, last)


def transcript_effects(hits: DataFrame, layout: DataFrame) -> DataFrame:
    """What each variant does to each transcript in reach: ``EXON, INTRON, n_exons, Consequence``.

    Overlapping hits meet one layout row per transcript and look up the parts they touch;
    no hit is multiplied by parts, and a variant over the whole transcript searches
    nothing. Other hits need no layout. ``EXON`` and ``INTRON`` are ``a-b/n`` or ``a/n`` in
    transcription order, ``Consequence`` is a sorted list of positional terms.
    """
    h = hits.select("CNV_ID", "Transcript_ID", "Type", "Start", "End", "tStart", "tEnd", "Strand", "BIOTYPE", "overlap_bp")
    is_del = F.col("Type") == "DEL"
    over = h.filter(F.col("overlap_bp") > 0).join(layout, "Transcript_ID", "left")
    over = over.withColumn("whole", (F.col("Start") <= F.col("tStart")) & (F.col("End") >= F.col("tEnd")))
    places = {}
    for kind in ("exon", "intron"):
        first, last = _touched(kind)
        size = F.size(f"{kind}_start")
        inside = F.col("whole") & (F.get(f"{kind}_start", F.lit(0)) >= F.col("Start")) & (F.get(f"{kind}_reach", size - 1) <= F.col("End"))
        places |= {f"{kind}_first": F.when(inside, F.lit(1)).otherwise(first), f"{kind}_last": F.when(inside, size).otherwise(last)}
    over = over.withColumns(places)
    # Of exons that overlap each other, the last one to start may end before the variant.
    back = F.aggregate(F.sequence(F.lit(1), F.col("exon_last")), F.lit(0), lambda last, i: F.when(
        F.get("exon_end", i - 1) >= F.col("Start"), i).otherwise(last))
    over = over.withColumn("exon_last", F.when(F.get("exon_end", F.col("exon_last") - 1) >= F.col("Start"), F.col("exon_last"))
                           .when(F.col("exon_last").isNotNull(), back))
    n = F.coalesce("n_exons", F.lit(0)).cast("bigint")
    turned = lambda at, size: F.when(F.col("reverse"), size + 1 - at).otherwise(at).cast("bigint")
    exons = [turned(F.col(f"exon_{k}"), n) for k in ("first", "last")]
    introns = [turned(F.get("intron_at", F.col(f"intron_{k}") - 1), n - 1) for k in ("first", "last")]

    def touches(kind: str):
        return F.get(f"{kind}_reach", _upto(f"{kind}_start", F.col("End")) - 1) >= F.col("Start")

    partial = F.array_compact(F.array(
        F.when(is_del, F.lit("feature_truncation")).otherwise(F.lit("feature_elongation")),
        F.when(touches("CDS"), F.lit("coding_sequence_variant")),
        F.when(touches("five_prime_utr"), F.lit("5_prime_UTR_variant")),
        F.when(touches("three_prime_utr"), F.lit("3_prime_UTR_variant")),
        F.when(F.col("exon_first").isNotNull() & (F.coalesce("BIOTYPE", F.lit("")) != "protein_coding"),
               F.lit("non_coding_transcript_exon_variant")),
        F.when(F.col("intron_first").isNotNull(), F.lit("intron_variant"))))
    whole = F.array(F.when(is_del, F.lit("transcript_ablation")).otherwise(F.lit("transcript_amplification")))
    told = over.select("CNV_ID", "Transcript_ID", "overlap_bp",
                       _range_text(F.least(*exons), F.greatest(*exons), n).alias("EXON"),
                       F.when(n > 1, _range_text(F.least(*introns), F.greatest(*introns), n - 1)).alias("INTRON"),
                       n.alias("n_exons"),
                       F.when(F.col("whole"), whole).otherwise(F.array_sort(F.array_distinct(partial))).alias("Consequence"))
    upstream = F.when(F.col("Strand") == "-", F.col("Start") > F.col("tEnd")).otherwise(F.col("End") < F.col("tStart"))
    term = (F.when(F.col("Transcript_ID").isNull(), F.lit("intergenic_variant"))
            .when(upstream, F.lit("upstream_gene_variant")).otherwise(F.lit("downstream_gene_variant")))
    beside = h.filter(F.col("overlap_bp") == 0).select("CNV_ID", "Transcript_ID", "overlap_bp", F.array(term).alias("Consequence"))
    return told.unionByName(beside, allowMissingColumns=True)


def exon_intron_ranges(effects: DataFrame) -> DataFrame:
    """``EXON, INTRON, n_exons`` of each overlapping variant and transcript."""
    return effects.filter(F.col("overlap_bp") > 0).select("CNV_ID", "Transcript_ID", "EXON", "INTRON", "n_exons").distinct()


def consequence_terms(effects: DataFrame) -> DataFrame:
    """Positional consequence terms of each variant on each transcript in reach."""
    return effects.select("CNV_ID", "Transcript_ID", "Consequence")


def native_exonic_gene_hits(hits: DataFrame, ranges: DataFrame) -> DataFrame:
    """Genes whose canonical transcript has at least one exon touched, per variant."""
    j = (hits.filter(F.col("CANONICAL") & (F.col("overlap_bp") > 0))
         .select("CNV_ID", "Transcript_ID", "Gene_ID", "BIOTYPE")
         .join(ranges.filter(F.col("EXON").isNotNull()), on=["CNV_ID", "Transcript_ID"]))
    span = F.regexp_extract("EXON", r"^(\d+)(?:-(\d+))?/", 1).cast("bigint")
    span_hi = F.regexp_extract("EXON", r"^\d+-(\d+)/", 1)
    hi = F.when(span_hi != "", span_hi.cast("bigint")).otherwise(span)
    j = j.withColumn("n_exons_hit", hi - span + 1)
    best = j.groupBy("CNV_ID", "Gene_ID").agg(F.min(F.struct(
        "Transcript_ID", "BIOTYPE", "n_exons_hit", "n_exons")).alias("b"))
    return best.select("CNV_ID", "Gene_ID", F.col("b.BIOTYPE").alias("BIOTYPE"),
                       F.col("b.n_exons_hit").alias("n_exons_hit"),
                       (F.col("b.n_exons_hit") / F.col("b.n_exons")).alias("exon_fraction"))
