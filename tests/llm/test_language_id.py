"""Language identification on held-out documents and on odd rows."""

import numpy as np
from pyspark.sql import functions as F

from webfunnel.llm import language_id, queries


def test_held_out_documents(spark, sf001):
    rows = queries.language_id_job(spark, sf001).where("held_out")
    known = queries.table(spark, sf001, "documents").select("doc_id", "lang")
    right, score = rows.join(known, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double")), F.avg("score")).first()
    assert right > 0.97
    assert abs(score - right) < 0.05  # calibrated


def test_frequencies_cover_all_rows(spark):
    texts = spark.createDataFrame([("ab",), ("ab",), ("b",), (None,)], "text string").repartition(3)
    frequencies, rows = language_id.document_frequencies(texts)
    want = np.zeros(language_id.BUCKETS, int)
    for text in ("ab", "ab", "b"):
        want[language_id.ngram_counts(text)[0]] += 1
    assert rows == 3 and (frequencies == want).all()


def test_odd_rows(spark):
    learned = spark.createDataFrame([("the house and the garden", "en"), ("das haus und der garten", "de"), (None, "en"), ("x", None)] * 5, "text string, lang string")
    model = language_id.train(learned)
    odd = spark.createDataFrame([(None,), ("",), ("12 \n!",), ("und das haus " * 100_000,), ("the garden",)], "text string")
    found = [tuple(r.f) for r in odd.select(language_id.identify("text", model).alias("f")).collect()]
    assert found[:3] == [("und", 0.0)] * 3
    assert [f[0] for f in found[3:]] == ["de", "en"]
