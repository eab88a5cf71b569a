"""Shared, lazily built intermediate tables of one cohort run.

A ``Cohort`` names the input folder and build; each property is a DataFrame
built from the operators, so a query pulls in only what it needs. Small tables
that many branches read (variants, gene features, merged islands) are written once to
the checkpoint folder; everything else stays lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvloom.operators import calls as C
from cnvloom.operators import genes as GN
from cnvloom.operators import population as P
from cnvloom.operators import recurrent as R
from cnvloom.operators import regions as RG
from cnvloom.operators import transcripts as TX
from cnvloom.session import materialize
from cnvloom.sources import tables


# Genome build of the annotator's output, unless a run says otherwise.
ANNOTATED_BUILD = "GRCh38"


class Cohort:
    """Tables of one run.

    ``gene_source`` says how the gene table is made: ``"annotations"`` from annotator
    output, which must be of the run's build (``annotated_build``), or ``"native"`` from
    gene models and population sites. By default the build that has annotator output uses
    it and the other is computed. ``files`` names inputs that are not in ``data_dir``;
    ``calls`` is a call table to use instead of the one there.
    """

    def __init__(self, spark: SparkSession, data_dir: str, build: str = "GRCh38",
                 gene_source: str | None = None, annotated_build: str = ANNOTATED_BUILD,
                 files: dict[str, str] | None = None, calls: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.build = C.check_build(build)
        self.files = files
        self.calls = calls
        self.gene_source = gene_source or ("annotations" if build == annotated_build else "native")
        if self.gene_source not in ("annotations", "native"):
            raise ValueError(f"unknown gene source: {gene_source}")
        if self.gene_source == "annotations" and build != annotated_build:
            raise ValueError(f"annotator output is of {annotated_build}, the run of {build}")
        self._islands: dict[tuple[str, str], DataFrame] = {}
        self.restricted = False

    def of_variants(self, variants: DataFrame) -> Cohort:
        """The same run for the given variants only: their hits, genes and matches."""
        part = Cohort(self.spark, self.data_dir, self.build, self.gene_source, self.build, self.files, self.calls)
        # What does not depend on variants is shared.
        part._islands, part.features, part.members = self._islands, self.features, self.members
        part.variants, part.restricted = variants, True
        return part

    def table(self, name: str) -> DataFrame:
        return tables.load(self.spark, self.data_dir, name, self.build, self.files)

    # calls
    @cached_property
    def raw_calls(self) -> DataFrame:
        return self.table("cnv_calls") if self.calls is None else self.calls

    @cached_property
    def clean(self) -> DataFrame:
        return C.clean_calls(self.raw_calls)

    @cached_property
    def rejected(self) -> DataFrame:
        return C.rejected_calls(self.raw_calls)

    @cached_property
    def variants(self) -> DataFrame:
        return materialize(C.unique_variants(self.clean))

    # regions
    @cached_property
    def regions(self) -> DataFrame:
        return self.table("genome_regions")

    def islands(self, build: str | None = None, label: str = "problematic_regions") -> DataFrame:
        """Merged islands of one build and label, written once and shared by every use."""
        key = (build or self.build, label)
        if key not in self._islands:
            self._islands[key] = materialize(RG.build_islands(self.regions, *key))
        return self._islands[key]

    @cached_property
    def cnv_db(self) -> DataFrame:
        return C.build_cnv_db(self.clean, self.islands())

    # gene models
    @cached_property
    def features(self) -> DataFrame:
        return materialize(TX.gtf_features(self.table("gene_models")))

    def catalog(self, build: str | None = None) -> DataFrame:
        b = build or self.build
        return TX.transcript_catalog(self.features, self.islands(b), b)

    @cached_property
    def transcripts(self) -> DataFrame:
        return TX.transcripts_for_annotation(self.features, self.build)

    @cached_property
    def hits(self) -> DataFrame:
        return materialize(TX.transcript_hits(self.variants, self.transcripts))

    @cached_property
    def effects(self) -> DataFrame:
        """Exon ranges and consequence terms of every hit, found in one pass."""
        return materialize(TX.transcript_effects(self.hits, TX.transcript_layout(self.features, self.build)))

    @cached_property
    def exon_ranges(self) -> DataFrame:
        return TX.exon_intron_ranges(self.effects)

    @cached_property
    def consequences(self) -> DataFrame:
        return TX.consequence_terms(self.effects)

    # population sites
    @cached_property
    def sites(self) -> DataFrame:
        return P.sv_sites_parsed(self.table("sv_sites"))

    @cached_property
    def matches(self) -> DataFrame:
        return P.reciprocal_matches(self.variants,
                                    self.sites.filter(F.col("build") == self.build))

    # gene table
    @cached_property
    def constraint(self) -> DataFrame:
        return self.table("constraint_metrics")

    @cached_property
    def annotations(self) -> DataFrame:
        told = GN.format_annotations(self.table("raw_annotations"))
        return told.join(self.variants, "CNV_ID", "left_semi") if self.restricted else told

    @cached_property
    def gene_db(self) -> DataFrame:
        return GN.gene_db(self.annotations, self.constraint, self.catalog())

    @cached_property
    def native_gene_db(self) -> DataFrame:
        ann = GN.native_annotations(self.hits, self.exon_ranges, self.consequences,
                                    P.variant_max_af(self.variants, self.matches))
        return GN.gene_db(ann, self.constraint, self.catalog())

    @cached_property
    def gene_table(self) -> DataFrame:
        """The gene table of the run's build, from the source chosen for it."""
        return self.gene_db if self.gene_source == "annotations" else self.native_gene_db

    # recurrent CNVs
    @cached_property
    def gene_sets(self) -> DataFrame:
        return self.table("gene_sets")

    @cached_property
    def members(self) -> DataFrame:
        return materialize(R.gene_set_members(self.gene_sets))

    @cached_property
    def exonic_hits(self) -> DataFrame:
        """Genes hit by each variant on an exon of a canonical transcript, from the run's source."""
        if self.gene_source == "annotations":
            return materialize(R.exonic_canonical_hits(self.gene_db))
        hits = TX.native_exonic_gene_hits(self.hits, self.exon_ranges).select("CNV_ID", "Gene_ID")
        return materialize(hits.join(self.variants.select("CNV_ID", "Type"), "CNV_ID"))

    @cached_property
    def full_matches(self) -> DataFrame:
        return R.full_matches(self.exonic_hits, self.members, self.build)

    @cached_property
    def flagged(self) -> DataFrame:
        return R.flag_recurrent(self.cnv_db, R.recurrent_labels(self.full_matches), self.variants)
