"""Named input tables of a cohort run: Parquet in one data folder, or text files named one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnvloom.sources import io

INPUT_TABLES = (
    "cnv_calls", "raw_annotations", "gene_models", "sv_sites", "constraint_metrics",
    "genome_regions", "region_tracks", "gene_sets", "rcnv_loci",
)
# Columns of text tables that are not text.
TYPED = {"Start": "bigint", "End": "bigint", "chromStart": "bigint", "chromEnd": "bigint",
         "canonical": "boolean", "mane_select": "boolean"}


def load(spark: SparkSession, data_dir: str, name: str, build: str,
         files: dict[str, str] | None = None) -> DataFrame:
    """Read one named table: ``files[name]`` if given, else ``<data_dir>/<name>.parquet``.

    A file may be Parquet or what users hold: headered tab or comma text, GTF for
    ``gene_models``, VCF for ``sv_sites`` and the annotator's tab output, each of them
    plain or gzipped. GTF and VCF files are of the run's ``build``. A missing table raises.
    """
    if name not in INPUT_TABLES:
        raise ValueError(f"unknown table: {name}")
    path = (files or {}).get(name) or f"{data_dir.rstrip('/')}/{name}.parquet"
    if name == "cnv_calls":
        return io.read_calls(spark, path)
    if name == "raw_annotations":
        return io.load_raw_annotations(spark, path)
    if name == "gene_models" and path.lower().endswith((".gtf", ".gtf.gz")):
        return io.read_gtf(spark, path, build)
    if name == "sv_sites" and path.lower().endswith((".vcf", ".vcf.gz")):
        return io.read_vcf_sites(spark, path, build)
    table = io.read_table(spark, path)
    return table.withColumns({c: F.col(c).cast(kind) for c, kind in TYPED.items()
                              if c in table.columns and dict(table.dtypes)[c] == "string"})
