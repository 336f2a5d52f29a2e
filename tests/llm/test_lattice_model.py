"""Lattice scores against enumeration, and word counts against a plain count."""

import math
import re
import zlib
from collections import Counter

import pytest

from webfunnel.llm import lattice_model, queries
from webfunnel.llm.lattice_model import Lattice

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_all_segmentations():
    pieces = {k: math.log(v) for k, v in {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.05, "▁a": 0.3, "aba": 0.01, "é": 0.02}.items()}
    model = Lattice(pieces, [math.log(0.001)] * 256, 3)

    def paths(text):
        if not text:
            return 1.0
        spelled = 0 if text[0] in pieces else 0.001 ** len(text[0].encode())
        return spelled * paths(text[1:]) + sum(math.exp(p) * paths(text[len(k) :]) for k, p in pieces.items() if text.startswith(k))

    for word in ("a", "abab", "zéa", "b" * 5):
        assert model.word(word) == pytest.approx(math.log(paths("▁" + word)))
    assert model.word("ab" * 5000) < -1000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, sf001, folder, monkeypatch):
    monkeypatch.setattr(lattice_model, "PART_BYTES", 300_000)
    path = sf001.replace("sf0.01", folder)
    rows = queries.table(spark, path, "documents").select("doc_id", "text").collect()
    tokens = {r.doc_id: WORD.findall("".join(c.lower() if c.isascii() else c for c in r.text or "")) + [None] for r in rows}
    learn = {d for d in tokens if zlib.crc32(str(d).encode()) % 10}
    counts = Counter(t for d in learn for t in tokens[d])
    total, distinct = sum(counts.values()), len(counts)
    got = queries.lattice_model_job(spark, path).collect()
    assert {r.doc_id for r in got} == set(tokens) and len(got) == len(rows)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id not in learn, len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own))
        assert r.score < 0
    held = [r for r in got if r.held_out]
    # The baseline spends nothing on spelling new words, so it may be a little ahead.
    assert sum(r.score for r in held) > 1.12 * sum(r.base_score for r in held)
