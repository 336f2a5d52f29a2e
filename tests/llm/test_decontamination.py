"""The FM-index and the benchmark search against brute force."""

import re

import numpy as np
import pytest

from webfunnel.llm import decontamination, queries
from webfunnel.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(documents, benchmark, window=10):
    wanted = {}
    for item, text in benchmark:
        w = lower_words(text)
        for i in range(max(len(w) - window, 0) + 1 if w else 0):
            wanted.setdefault(tuple(w[i : i + window]), set()).add(item)
    lengths = {len(w) for w in wanted}
    for text in documents:
        w = lower_words(text)
        hit, items = set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i : i + n])) in wanted:
                    hit.update(range(i, i + n))
                    items |= {str(x) for x in wanted[key] if x is not None}
        yield len(w), len(hit), sorted(items)


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(5)
    for alphabet in (2, 3, 9):
        symbols = np.append(rng.integers(0, alphabet, 400), 0)
        index = FMIndex(symbols, alphabet)
        for n in (1, 2, 5):
            phrases = rng.integers(1, alphabet, (20, n))
            owner, position = index.locate(*index.search(phrases))
            want = {(p, i) for p, phrase in enumerate(phrases) for i in range(len(symbols) - n + 1) if (symbols[i : i + n] == phrase).all()}
            assert set(zip(owner.tolist(), position.tolist())) == want and len(owner) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, sf001, folder):
    path = sf001.replace("sf0.01", folder)
    wanted = decontamination.phrases(queries.table(spark, path, "benchmark"))
    rows = queries.table(spark, path, "documents").select("text", decontamination.contamination("text", wanted).alias("f")).collect()
    benchmark = [tuple(r) for r in queries.table(spark, path, "benchmark").select("item_id", "text").collect()]
    assert [tuple(r.f) for r in rows] == list(by_hand([r.text for r in rows], benchmark))
    assert any(r.f.n_hit for r in rows)


def test_clean_text_and_odd_rows(spark):
    benchmark = spark.createDataFrame([("a", "one two three"), ("b", "été 12"), ("c", None), (None, "lone"), ("a", "")], "item_id string, text string")
    wanted = decontamination.phrases(benchmark, window=2)
    texts = ["x One, TWO three y", None, "", "two", "three été-12 one", "one", "two lone", "one two " * 200_000]
    # Ids and an extra column with the name of a result.
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, items int").coalesce(1)
    got = [r.f for r in rows.select(decontamination.contamination("text", wanted, clean=True).alias("f")).collect()]
    assert [g.text for g in got[:7]] == ["x \n y", "", "", "two", "three \n one", "one", "two \n"]
    assert [(g.n_words, g.n_hit, g.items) for g in got[:3]] == [(5, 3, ["a"]), (0, 0, []), (0, 0, [])]
    assert got[7].n_hit == 400_000
    nothing = decontamination.phrases(benchmark.limit(0))
    assert [r.f.n_hit for r in rows.select(decontamination.contamination("text", nothing).alias("f")).collect()] == [0] * 8
