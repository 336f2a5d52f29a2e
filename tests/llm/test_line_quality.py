"""The line model against enumeration of all labellings, and its accuracy on held-out documents."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from webfunnel.llm import line_quality, queries
from webfunnel.llm.batches import text_bytes


def test_marginals_match_enumeration():
    rng = np.random.default_rng(3)
    model = line_quality.LineModel(rng.normal(size=1), rng.normal(size=(2, 2)))
    scores, bounds = rng.normal(size=9), np.array([0, 4, 5, 9])
    forward, backward = model.messages(scores, bounds)
    for a, b in zip(bounds, bounds[1:]):
        total, good = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(np.dot(labels, scores[a:b]) + sum(model.pair[s, t] for s, t in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        np.testing.assert_allclose(1 / (1 + np.exp(-(forward + backward)[a:b])), good / total)


def test_lines_and_their_edges():
    features, length, bounds = line_quality.line_features(*text_bytes(pa.array(["ab\n\ncd e", "", None, "x\n"])))
    assert length.tolist() == [2, 0, 4, 0, 0, 1, 0]
    assert bounds.tolist() == [0, 3, 4, 5, 7]
    assert np.isfinite(features).all()


def test_scores_of_held_out_documents(spark, sf001):
    rows = queries.line_quality_job(spark, sf001)
    labels = queries.table(spark, sf001, "labels")
    right = rows.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.95
    assert rows.where("score is null or score < 0 or score > 1").count() == 0


def test_odd_rows(spark, sf001):
    documents = queries.table(spark, sf001, "documents")
    model = line_quality.train(documents, queries.table(spark, sf001, "labels"), max_documents=200)
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "\n" * 50), (3, "word " * 300_000), (None, "a\0b")], "doc_id long, text string")
    scores = [r.score for r in odd.select(line_quality.quality_score("text", model).alias("score")).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    assert odd.limit(0).select(line_quality.quality_score("text", model)).count() == 0
