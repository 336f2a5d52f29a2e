"""The corpus pipeline: each stage keeps what it should, on whole and on odd tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from webfunnel.jobs import work_dir
from webfunnel.llm import decontamination, queries
from webfunnel.llm.components import stored


def stages(spark, documents, path):
    kept = [documents]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(stored(stage(spark, kept[-1], path), work_dir(spark, "test-pipeline")))
        if name != "packing":
            assert kept[-1].columns == documents.columns, name
    return kept


def test_whole_table(spark, sf001):
    documents = queries.table(spark, sf001, "documents")
    start, good, known, single, clean, packed = stages(spark, documents, sf001)
    labels = queries.table(spark, sf001, "labels")
    share = lambda rows, quality: rows.join(labels.where(F.col("quality") == quality), "doc_id").count() / start.join(labels.where(F.col("quality") == quality), "doc_id").count()
    assert share(good, 1) > 0.98 and share(good, 0) < 0.05
    assert known.count() > 0.98 * good.count()
    assert 0.5 * known.count() < single.count() < known.count()
    wanted = decontamination.phrases(queries.table(spark, sf001, "benchmark"))
    hits = lambda rows: rows.select(decontamination.contamination("text", wanted)["n_hit"].alias("n")).where("n > 0").count()
    assert hits(single) > 0 and hits(clean) == 0
    assert packed.select("doc_id").distinct().count() == clean.count()


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None, "x"), (2, "", "en", "s", 0, None), (3, "ab " * 9, None, "s", 27, "x"), (4, "ab " * 9, "en", "s", 27, "x")]])
def test_odd_tables(spark, sf001, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string")
    assert stages(spark, documents, sf001)[-1].count() <= len(rows)


def test_benchmarks_are_searched_once(spark, tmp_path, capsys):
    benchmark = spark.createDataFrame([("a", "one two three")], "item_id string, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["x one two three y", "one two three", "other", None]
    documents = spark.createDataFrame([(i, t, t and len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    clean = corpus_pipeline.cut_benchmarks(spark, documents, str(tmp_path))
    assert sorted(map(tuple, clean.collect())) == [(0, "x \n y", 5), (2, "other", 5), (3, None, None)]
    capsys.readouterr()
    clean.explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
