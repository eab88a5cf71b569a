"""Per-variant consequence summaries for triage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sequence Ontology consequence terms from most to least severe, in the order
# annotators publish for ranking a variant's effects.
SEVERITY_ORDER = [
    "transcript_ablation", "splice_acceptor_variant", "splice_donor_variant", "stop_gained",
    "frameshift_variant", "stop_lost", "start_lost", "transcript_amplification",
    "feature_elongation", "feature_truncation", "inframe_insertion", "inframe_deletion",
    "missense_variant", "protein_altering_variant", "splice_donor_5th_base_variant",
    "splice_region_variant", "splice_donor_region_variant", "splice_polypyrimidine_tract_variant",
    "incomplete_terminal_codon_variant", "start_retained_variant", "stop_retained_variant",
    "synonymous_variant", "coding_sequence_variant", "mature_miRNA_variant", "5_prime_UTR_variant",
    "3_prime_UTR_variant", "non_coding_transcript_exon_variant", "intron_variant",
    "NMD_transcript_variant", "non_coding_transcript_variant", "coding_transcript_variant",
    "upstream_gene_variant", "downstream_gene_variant", "TFBS_ablation", "TFBS_amplification",
    "TF_binding_site_variant", "regulatory_region_ablation", "regulatory_region_amplification",
    "regulatory_region_variant", "intergenic_variant", "sequence_variant",
]


def _rank(term):
    """Position of a term in the severity order; unknown terms rank after every known one."""
    ranks = F.create_map(*[x for i, t in enumerate(SEVERITY_ORDER) for x in (F.lit(t), F.lit(i))])
    return F.coalesce(ranks[term], F.lit(len(SEVERITY_ORDER)))


def most_severe_consequence(gene_db: DataFrame) -> DataFrame:
    """Per variant: most severe term over all transcripts and over canonical ones, with counts.

    Terms are exploded per gene-table row (a handful each) and reduced with a
    ``min(struct(rank, term))`` hash aggregate; ties between unknown terms go to
    the alphabetically first.
    """
    terms = gene_db.select("CNV_ID", "Transcript_ID", "Gene_ID", "CANONICAL",
                           F.explode_outer("Consequence").alias("term"))
    ranked = terms.withColumn("_k", F.when(F.col("term").isNotNull(),
                                           F.struct(_rank(F.col("term")).alias("r"), F.col("term").alias("t"))))
    agg = ranked.groupBy("CNV_ID").agg(
        F.min("_k").alias("_all"),
        F.min(F.when(F.coalesce(F.col("CANONICAL"), F.lit(False)), F.col("_k"))).alias("_canon"),
        F.countDistinct("Transcript_ID").alias("n_transcripts"),
        F.countDistinct("Gene_ID").alias("n_genes"))
    return agg.select("CNV_ID", F.col("_all.t").alias("most_severe"),
                      F.col("_canon.t").alias("most_severe_canonical"),
                      F.col("n_transcripts").cast("bigint"), F.col("n_genes").cast("bigint"))
