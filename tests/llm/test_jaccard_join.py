"""Components of similar documents against a comparison of all pairs."""

import random

import pytest

from tests.llm.test_near_duplicates import by_hand
from webfunnel.jobs import work_dir
from webfunnel.llm import jaccard_join, queries, shingle_sets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, sf001, folder):
    path = sf001.replace("sf0.01", folder)
    rows = [tuple(r) for r in queries.table(spark, path, "documents").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.jaccard_join_job(spark, path).collect()}
    assert got == by_hand(rows, 3, 90)


@pytest.mark.parametrize("many", [10, 1000])
def test_frequent_shingles_and_crowded_keys(spark, monkeypatch, many):
    """Made-up near copies of three texts around a passage that all share, so
    that most shingles are frequent, of sizes on both sides of a power of two."""
    monkeypatch.setattr(jaccard_join, "MANY", many)
    monkeypatch.setattr(jaccard_join, "FREQUENT", 4)
    monkeypatch.setattr(shingle_sets, "BLOCK_DOCUMENTS", 30)
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(40)]
    texts = [None, "", "one two", "One  two", "one", "lone words here now", "same " * 50_000]
    for size in (14, 27, 92):
        base = passage + [f"w{rng.randrange(300)}" for _ in range(size)]
        for _ in range(90):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy[: len(copy) - rng.randrange(5)]))
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, tokens string")
    got = jaccard_join.similar_documents(frame, work_dir(spark, "test"), width=3, threshold=0.9)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == by_hand(rows, 3, 90)
    assert jaccard_join.similar_documents(frame.limit(0), work_dir(spark, "test")).count() == 0
