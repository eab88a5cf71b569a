"""Readers and writers: exact round trips through each supported file format."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cnvloom.sources import io


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path, text, zipped=False):
    if zipped:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)
    return path


def test_read_calls_tsv_resolves_names_and_keeps_text_ids(spark, folder):
    # Made-up calls with differently cased headers and an extra column.
    text = "sampleid\tCHR\tstart\tEND\ttype\tbatch_note\n007\tchr1\t100\t199\tDEL\tx\n"
    df = io.read_calls(spark, _write(f"{folder}/calls.tsv.gz", text, zipped=True))
    row = df.first()
    assert df.columns[:5] == ["SampleID", "Chr", "Start", "End", "Type"]
    assert row["SampleID"] == "007" and row["Start"] == 100 and row["batch_note"] == "x"
    assert dict(df.dtypes)["End"] == "bigint"


def test_read_calls_parquet_ignores_case_and_keeps_extras(spark, folder):
    spark.createDataFrame([("0010", "chr2", 5, 9, "DUP", 1.5)],
                          "sampleID string, chr string, START int, end bigint, TYPE string, extra double"
                          ).write.parquet(f"{folder}/c.parquet")
    df = io.read_calls(spark, f"{folder}/c.parquet")
    r = df.first()
    assert (r["SampleID"], r["Chr"], r["Start"], r["End"], r["Type"], r["extra"]) == ("0010", "chr2", 5, 9, "DUP", 1.5)


def test_read_calls_missing_column(spark, folder):
    with pytest.raises(io.MissingColumnsError):
        io.read_calls(spark, _write(f"{folder}/bad.tsv", "SampleID\tChr\tStart\n1\tchr1\t3\n"))


def test_read_table_by_extension(spark, folder):
    tsv = io.read_table(spark, _write(f"{folder}/a.tsv", "x\ty\n1\t2\n"), required=["x"])
    csv = io.read_table(spark, _write(f"{folder}/a.csv", "x,y\n1,2\n"))
    assert tsv.collect()[0]["y"] == "2" and csv.collect()[0]["y"] == "2"
    with pytest.raises(io.MissingColumnsError):
        io.read_table(spark, f"{folder}/a.tsv", required=["z"])
    with pytest.raises(ValueError):
        io.read_table(spark, _write(f"{folder}/a.json", "{}"))


def test_read_parquet_dataset_nested(spark, folder):
    spark.createDataFrame([(1,)], "a int").write.parquet(f"{folder}/ds/part1/x")
    spark.createDataFrame([(2,)], "a int").write.parquet(f"{folder}/ds/part2")
    got = sorted(r["a"] for r in io.read_parquet_dataset(spark, f"{folder}/ds").collect())
    assert got == [1, 2]


def test_read_intervals_bed_gz(spark, folder):
    df = io.read_intervals(spark, _write(f"{folder}/r.bed.gz", "chr1\t10\t20\tname\nchr2\t5\t6\n", True))
    assert [tuple(r) for r in df.collect()] == [("chr1", 10, 20), ("chr2", 5, 6)]


def test_read_annotation_tab_skips_preamble(spark, folder):
    # Made-up annotator output: metadata lines, a '#' header, then rows.
    text = ("## tool version 1\n## columns follow\n"
            "#Uploaded_variation\tLocation\tAllele\tGene\n"
            "1_100_199_DEL\tchr1:100-199\tdeletion\t-\n")
    df = io.read_annotation_tab(spark, _write(f"{folder}/ann.txt", text))
    assert df.columns == ["Uploaded_variation", "Location", "Allele", "Gene"]
    assert [tuple(r) for r in df.collect()] == [("1_100_199_DEL", "chr1:100-199", "deletion", "-")]


def test_read_gtf_and_vcf(spark, folder):
    gtf = ('#!genome-build test\n1\tsrc\ttranscript\t100\t200\t.\t+\t.\t'
           'gene_id "G1"; transcript_id "T1"; tag "Ensembl_canonical";\n')
    g = io.read_gtf(spark, _write(f"{folder}/m.gtf.gz", gtf, True), build="GRCh38").first()
    assert (g["seqname"], g["start"], g["end"], g["build"]) == ("1", 100, 200, "GRCh38")
    assert g["attribute"].startswith('gene_id "G1"')
    vcf = "##fileformat=VCFv4.2\n#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\nchr1\t10\tsv1\tN\t<DEL>\t50\tPASS\tEND=99;SVTYPE=DEL\n"
    v = io.read_vcf_sites(spark, _write(f"{folder}/s.vcf", vcf), "GRCh38").first()
    assert (v["CHROM"], v["POS"], v["ID"], v["QUAL"], v["build"]) == ("chr1", 10, "sv1", 50.0, "GRCh38")


@pytest.mark.parametrize("codec", ["zstd", "lz4", "snappy"])
def test_write_parquet_round_trip(spark, folder, codec):
    df = spark.createDataFrame([("a", 1, ["x", "y"]), (None, None, None)], "s string, n bigint, l array<string>")
    path = io.write_parquet(df, f"{folder}/out_{codec}", codec=codec)
    assert sorted(spark.read.parquet(path).collect(), key=str) == sorted(df.collect(), key=str)


def test_write_tsv_with_and_without_header(spark, folder):
    df = spark.createDataFrame([("chr1", 1, ["a", "b"])], "Chr string, Start bigint, l array<string>")
    io.write_tsv(df, f"{folder}/h", header=True, gzip=True, single_file=True)
    io.write_tsv(df, f"{folder}/n", header=False)
    gz = [f for f in os.listdir(f"{folder}/h") if f.endswith(".gz")]
    with gzip.open(f"{folder}/h/{gz[0]}", "rt") as f:
        assert f.read().splitlines() == ["Chr\tStart\tl", "chr1\t1\ta,b"]
    plain = [f for f in os.listdir(f"{folder}/n") if f.startswith("part-") and os.path.getsize(f"{folder}/n/{f}")]
    with open(f"{folder}/n/{plain[0]}") as f:
        assert f.read().splitlines() == ["chr1\t1\ta,b"]


def test_ordered_output_lets_lookups_skip_files(spark, tmp_path):
    rows = spark.range(20_000).select(F.concat(F.lit("chr"), F.col("id") % 4).alias("Chr"), (F.col("id") * 7919 % 1_000_003).alias("Start"),
                                      F.col("id").cast("string").alias("SampleID"))
    common = spark.range(10_000).select(F.lit("chr2").alias("Chr"), F.lit(500).cast("long").alias("Start"), F.concat(F.lit("s"), "id").alias("SampleID"))
    df = rows.union(common)
    # So few rows would otherwise end in one file.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        path = io.write_parquet(df, str(tmp_path / "calls"), order_by=["Chr", "Start", "SampleID"])
    finally:
        spark.conf.set(setting, before)
    back = spark.read.parquet(path).withColumn("file", F.input_file_name())
    assert back.select("file").distinct().count() >= 6
    assert back.filter("Chr = 'chr1' and Start between 1000 and 50000").select("file").distinct().count() <= 2
    assert back.filter("Chr = 'chr2' and Start = 500").select("file").distinct().count() >= 2
    assert back.drop("file").exceptAll(df).count() == 0 and back.count() == 30_000
