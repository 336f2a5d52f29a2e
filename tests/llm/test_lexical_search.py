"""Ranked search against a score of every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from webfunnel.jobs import work_dir
from webfunnel.llm import lexical_search, queries


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def by_hand(documents, items, k=10):
    counted = [(d, Counter(words(t))) for d, t in documents]
    counted = [(d, c, c.total()) for d, c in counted if c]
    n, total = len(counted), sum(c[2] for c in counted)
    held = Counter(w for _, c, _ in counted for w in c)
    ranked = set()
    for item, text in items:
        asked = [(w, math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1)))) for w in words(text)]
        scores = []
        for d, c, size in counted:
            m = 100 - 75 + 75 * size * n // total
            score = sum(weight * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m)) for w, weight in asked if w in c)
            if score > 0:
                scores.append((-score, d))
        ranked |= {(item, rank, d, -score) for rank, (score, d) in enumerate(sorted(scores)[:k], 1)}
    return ranked


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_documents(spark, sf0001, folder):
    path = sf0001.replace("sf0.001", folder)
    documents, items = ([tuple(r) for r in queries.table(spark, path, name).select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = [tuple(r) for r in queries.lexical_search_job(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(documents, items)


def test_small_blocks_ties_and_odd_rows(spark, monkeypatch):
    """Few made-up words, so that scores tie and lists fall into many blocks."""
    monkeypatch.setattr(lexical_search, "BLOCK", 3)
    monkeypatch.setattr(lexical_search, "SEGMENT_CELLS", 700)
    rng = random.Random(5)
    texts = [None, "", "--", "solo", "A b C " * 9000] + [" ".join(rng.choices("abcdefghij", weights=range(1, 11), k=rng.randint(1, 9))) for _ in range(300)]
    documents = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    items = [("x", "a b b solo"), ("y", None), ("z", "J j i"), ("none", "zz"), (None, "c")]
    frame = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, size long")
    asked = spark.createDataFrame(items, "item_id string, text string")
    got = {tuple(r) for r in lexical_search.search(frame, asked, work_dir(spark, "test")).collect()}
    assert got == by_hand(documents, items)
    assert lexical_search.search(frame.limit(0), asked, work_dir(spark, "test")).count() == 0
    assert lexical_search.search(frame, asked.limit(0), work_dir(spark, "test")).count() == 0


def test_only_hopeless_blocks_are_skipped(monkeypatch):
    """Scores equal to a full comparison, with fewer documents looked at."""
    monkeypatch.setattr(lexical_search, "BLOCK", 10)
    rng = np.random.default_rng(2)
    topics = rng.random((8, 40)) ** 6
    values = np.array([rng.poisson(9 * topics[i % 8]) for i in range(400)], np.float32)
    blocks = lexical_search.build_blocks(values)
    for column, own in enumerate(blocks.lists):
        assert sorted(np.concatenate([blocks.members[b] for b in own])) == np.flatnonzero(values[:, column]).tolist()
    for topic in range(8):
        columns = np.argsort(-topics[topic])[:5]
        rows, scores = lexical_search.best_documents(blocks, values, columns, np.ones(5), 10, 1)
        everything = values[:, columns].sum(axis=1)
        want = np.lexsort((np.arange(400), -everything))[:10]
        assert rows.tolist() == want.tolist() and scores.tolist() == everything[want].tolist()
