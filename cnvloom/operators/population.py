"""Population structural-variant sites and reciprocal-overlap frequency matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvloom.functions import genomic as G
from cnvloom.operators import intervals as I

# Population frequency keys of the INFO field, per build.
AF_KEYS = {
    "GRCh38": ["AF_nfe", "AF_afr", "AF_amr", "AF_fin", "AF_sas", "AF_eas", "AF_asj"],
    "GRCh37": ["AFR_AF", "AMR_AF", "EAS_AF", "EUR_AF"],
}

RECIPROCAL_CUTOFF_PCT = 70


def _af_map(keys: list[str]):
    pairs = []
    for k in keys:
        pairs += [F.lit(k), G.to_double(G.info_value("INFO", k))]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def sv_sites_parsed(sites: DataFrame) -> DataFrame:
    """DEL and DUP sites as typed intervals with a per-population frequency map."""
    svtype = G.info_value("INFO", "SVTYPE")
    af = F.when(F.col("build") == "GRCh38", _af_map(AF_KEYS["GRCh38"])).otherwise(
        F.when(F.col("build") == "GRCh37", _af_map(AF_KEYS["GRCh37"])).otherwise(
            F.create_map().cast("map<string,double>")))
    return (sites.withColumn("_t", svtype).filter(F.col("_t").isin("DEL", "DUP"))
            .select("ID", "build", G.add_chr("CHROM").alias("Chr"),
                    F.col("POS").cast("bigint").alias("Start"),
                    G.info_value("INFO", "END").try_cast("bigint").alias("End"),
                    F.col("_t").alias("Type"), "FILTER", af.alias("af")))


def reciprocal_matches(variants: DataFrame, sites: DataFrame,
                       cutoff_pct: int = RECIPROCAL_CUTOFF_PCT,
                       bin_size: int = I.DEFAULT_BIN) -> DataFrame:
    """Same-type site matches sharing at least ``cutoff_pct`` percent of both lengths.

    ``sites`` are parsed sites of one build. Output: ``CNV_ID, ID, shared, af, max_af``.
    """
    v = variants.select("CNV_ID", "Chr", "Type", "Start", "End")
    s = sites.select("Chr", "Type", "ID", F.col("Start").alias("sStart"),
                     F.col("End").alias("sEnd"), "af")
    if cutoff_pct >= 50:
        pairs = I.reciprocal_pairs(v, s, ["Chr", "Type"], ("Start", "End"), ("sStart", "sEnd"))
    else:
        pairs = I.overlap_pairs(v, s, ["Chr", "Type"], ("Start", "End"), ("sStart", "sEnd"),
                                bin_size=bin_size)
    shared = I.closed_share(F.col("Start"), F.col("End"), F.col("sStart"), F.col("sEnd"))
    longest = F.greatest(F.col("End") - F.col("Start") + 1, F.col("sEnd") - F.col("sStart") + 1)
    return (pairs.withColumn("shared", shared.cast("bigint"))
            .filter(F.col("shared") * 100 >= F.lit(cutoff_pct) * longest)
            .select("CNV_ID", "ID", "shared", "af",
                    F.array_max(F.map_values("af")).alias("max_af")))


def variant_max_af(variants: DataFrame, matches: DataFrame) -> DataFrame:
    """Highest matched population frequency per variant (0.0 without a value) and site count."""
    agg = matches.groupBy("CNV_ID").agg(F.max("max_af").alias("_m"),
                                        F.count(F.lit(1)).alias("n_sites"))
    return (variants.select("CNV_ID").join(agg, on="CNV_ID", how="left")
            .select("CNV_ID", F.coalesce("_m", F.lit(0.0)).alias("Gnomad_Max_AF"),
                    F.coalesce("n_sites", F.lit(0)).cast("bigint").alias("n_sites")))
