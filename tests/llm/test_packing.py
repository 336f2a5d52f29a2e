"""Packing: every token lies in exactly one piece, and cuts are the cheapest."""

import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from webfunnel.llm import packing, queries


@pytest.mark.parametrize("seed", range(5))
def test_cuts_are_the_cheapest(seed):
    rng = np.random.default_rng(seed)
    places = [0, *np.cumsum(rng.integers(1, 12, 14)).tolist()]
    prices = [0, *rng.integers(0, 5, 14).tolist()]

    @cache
    def best(j):
        return min((best(i) + 12 - (places[j] - places[i]) + prices[j] for i in range(j) if places[j] - places[i] <= 12), default=0)

    cost, origin = packing.choose_cuts(places, prices, 12)
    assert cost == [best(j) for j in range(15)]
    assert all(places[j] - places[i] <= 12 for j, i in enumerate(origin))


def check(pieces, texts, window, definition):
    tokenizer = Tokenizer.from_str(definition)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert set(documents) == set(texts)
    for document, parts in documents.items():
        ids = tokenizer.encode(texts[document] or "", add_special_tokens=False).ids + [2]
        parts.sort(key=lambda p: p.start)
        assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        for p in parts:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : p.start + p.length], "<u4").tobytes()) and p.doc_tokens == len(ids)
        assert sum(p.length for p in parts) == len(ids)
    padding = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        size = sum(p.length for p in parts)
        assert size <= window
        padding += 0 if size & (size - 1) == 0 else window - size
    return padding / sum(p.length for p in pieces)


def test_all_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in queries.table(spark, sf001, "documents").collect()}
    assert check(queries.packing_job(spark, sf001).collect(), texts, 4096, queries.default_tokenizer()) < 0.005


def test_odd_rows(spark):
    texts = {1: None, 2: "", 3: "word " * 50_000, 4: "İstanbul é <|endoftext|> ok", 5: "x" * 3000, 6: " a. b! C? 12", 7: " "}
    rows = spark.createDataFrame([(k, v, 0) for k, v in texts.items()], "doc_id long, text string, start int")
    definition = queries.default_tokenizer()
    pieces = packing.pack(rows, definition, 2, window=64).selectExpr("*", "crc32(ids) AS ids_crc32")
    check(pieces.collect(), texts, 64, definition)
    assert packing.pack(rows.limit(0), definition, 2).count() == 0
