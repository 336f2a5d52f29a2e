"""Fingerprints follow edits, order and repetition."""

import random

from pyspark.sql import functions as F

from webfunnel.llm.order_minhash import likeness, with_fingerprint


def near(spark, pairs):
    rows = spark.createDataFrame([(i, *p, 0) for i, p in enumerate(pairs)], "id int, a string, b string, words int").coalesce(1)
    rows = with_fingerprint(with_fingerprint(rows, "a", "fa"), "b", "fb")
    return [r.near for r in rows.orderBy("id").select(likeness("fa", "fb").alias("near")).collect()]


def test_edits_order_and_repetition(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(10_000)}" for _ in range(1200)]
    few = list(words)
    for i in rng.sample(range(1200), 24):
        few[i] = "x"
    many = list(words)
    for i in rng.sample(range(1200), 240):
        many[i] = "x"
    blocks = [words[i : i + 30] for i in range(0, 1200, 30)]
    text = " ".join(words)
    same, small, large, moved, twice, other = near(spark, [
        (text, "\n".join(words)), (text, " ".join(few)), (text, " ".join(many)),
        (text, " ".join(w for b in reversed(blocks) for w in b)), (text, f"{text} {text}"), (text, " ".join(f"y{w}" for w in words)),
    ])
    assert same == 1 and other == 0
    assert small > 0.75 and small > large + 0.3
    assert moved < 0.3 and twice < 0.7  # a plain set of pairs would hardly change


def test_odd_rows(spark):
    long = "a b " * 200_000
    assert near(spark, [(None, ""), (" \n", None), ("", "a"), ("a", "a"), ("a", "b"), (long, long), (None, None)]) == [1, 1, 0, 1, 0, 1, 1]
    empty = spark.createDataFrame([], "text string")
    assert with_fingerprint(empty, "text", "f").where(F.col("f").isNotNull()).count() == 0
