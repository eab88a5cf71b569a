"""Whole runs: builds, inputs from text, repeated transcripts and report options."""

import gzip
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cnvloom import session
from cnvloom.operators import genes as GN
from cnvloom.plans import queries as Q
from cnvloom.plans.cohort import Cohort
from cnvloom.sources import io


def test_missing_table_fails_the_run(spark, tiny):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Cohort(spark, tiny, files={"raw_annotations": f"{tiny}/none.parquet"}).gene_db


def test_repeated_transcripts_add_no_gene_rows(spark, odd):
    co = Cohort(spark, odd)
    scores = F.count("*")
    per_row = co.annotations.join(co.constraint.groupBy(F.col("transcript").alias("Transcript_ID")).agg(scores.alias("n")), "Transcript_ID", "left")
    assert co.gene_db.count() == per_row.agg(F.sum(F.coalesce("n", F.lit(1)))).first()[0]
    catalog = spark.createDataFrame([("t", "g", 5, 9, 1, 0.5), ("t", "g", 1, 4, 1, 0.0)],
                                    "Transcript_ID string, Gene_Name string, Start long, Stop long, Exon_count long, Transcript_problematic_regions_Overlap double")
    genes = spark.createDataFrame([("t",), ("u",), (None,)], "Transcript_ID string")
    got = GN.attach_transcript_metadata(genes, catalog)
    assert sorted(map(str, got.select("Transcript_ID", "Transcript_Start").toPandas().values.tolist())) == ["['t', 1.0]", "['u', nan]", "[None, nan]"]


def test_text_inputs_give_the_same_gene_and_call_tables(spark, tiny, tmp_path):
    co, files = Cohort(spark, tiny), {}
    text = {"genome_regions": co.regions, "constraint_metrics": co.constraint, "cnv_calls": co.raw_calls.limit(500).drop("Flags")}
    for name, table in text.items():
        files[name] = str(tmp_path / f"{name}.tsv")
        io.write_tsv(table, files[name], header=True)
    models = co.table("gene_models").filter("build = 'GRCh38'").drop("build")
    files["gene_models"] = str(tmp_path / "models.gtf")
    models.write.option("sep", "\t").option("quote", "").csv(files["gene_models"])
    read = Cohort(spark, tiny, files=files)
    assert read.gene_db.exceptAll(co.gene_db).count() == 0 and read.gene_db.count() == co.gene_db.count()
    assert read.raw_calls.count() == 500


def test_whole_number_sample_ids_are_read_as_text(spark, tiny, tmp_path):
    calls = Cohort(spark, tiny).raw_calls.limit(5).withColumn("SampleID", F.lit(17))
    calls.write.parquet(str(tmp_path / "calls.parquet"))
    assert {r.SampleID for r in io.read_calls(spark, str(tmp_path / "calls.parquet")).collect()} == {"17"}


def test_clusters_need_a_shared_checkpoint_folder():
    away = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None),
                           sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(away)


def test_named_regions_cover_each_set(spark, tiny, tmp_path):
    """Sets from plain and gzipped interval files against a loop over all their positions."""
    variants = Cohort(spark, tiny).variants.select("CNV_ID", "Chr", "Start", "End").collect()
    rng, sets = random.Random(4), {}
    for name in ("few", "many", "elsewhere"):
        near = [rng.choice(variants) for _ in range({"few": 3, "many": 400}.get(name, 0))]
        sets[name] = [(v.Chr, max(0, v.Start + rng.randint(-5000, 5000)), v.End + rng.randint(-500, 5000)) for v in near] or [("chrM", 1, 9)]
        sets[name] = [(c, min(s, e), e) for c, s, e in sets[name]] * 2
        text = "".join(f"{c}\t{s}\t{e}\n" for c, s, e in sets[name]).encode()
        (tmp_path / f"{name}.bed.gz").write_bytes(gzip.compress(text)) if name == "many" else (tmp_path / f"{name}.bed").write_bytes(text)
    want = {}
    for name, spans in sets.items():
        merged = []
        for c, s, e in sorted(spans):
            if merged and merged[-1][0] == c and s <= merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], e)
            else:
                merged.append([c, s, e])
        for v in variants:
            shared = sum(max(0, min(v.End, e) - max(v.Start, s)) for c, s, e in merged if c == v.Chr)
            want[v.CNV_ID, name] = shared / (v.End - v.Start + 1)
    files = {name: str(next(tmp_path.glob(f"{name}.bed*"))) for name in sets}
    got = {(r.CNV_ID, r.region_set): r.Overlap for r in Q.named_region_coverage(spark, tiny, files).collect()}
    assert got == want and any(want.values())
