"""Groups of near duplicates against a comparison of all pairs."""

import random
import re
from collections import defaultdict

import pytest

from webfunnel.jobs import work_dir
from webfunnel.llm import near_duplicates, queries, shingle_sets
from webfunnel.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, width, percent):
    sets = {}
    for document, text in rows:
        w = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[document] = {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    holders = defaultdict(list)
    for d, s in sets.items():
        for gram in s:
            holders[gram].append(d)
    common = defaultdict(int)
    for group in holders.values():
        for i, a in enumerate(group):
            for b in group[i + 1 :]:
                common[a, b] += 1
    for (a, b), n in common.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n) and find(a) != find(b):
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {d: (len(s), find(d)) for d, s in sets.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, sf001, folder):
    path = sf001.replace("sf0.01", folder)
    rows = [tuple(r) for r in queries.table(spark, path, "documents").select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicates_job(spark, path).collect()}
    assert got == by_hand(rows, 3, 85)


def test_large_groups_in_blocks(spark, monkeypatch):
    """Chains of near copies, with so small limits that keys overflow and families are cut."""
    monkeypatch.setattr(near_duplicates, "MANY", 20)
    monkeypatch.setattr(shingle_sets, "BLOCK_DOCUMENTS", 40)
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = [None, "", "one two", "One  two", "one", "lone words here now"]
    for _ in range(300):
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(120)] = f"x{rng.randrange(500)}"
        texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    frame = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id long, text string, slots string")
    got = near_duplicates.near_duplicates(frame, work_dir(spark, "test"), width=3, threshold=0.85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == by_hand(rows, 3, 85)
    assert near_duplicates.near_duplicates(frame.limit(0), work_dir(spark, "test")).count() == 0


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 7), (200, 201), (300, 300), (203, 201)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), work_dir(spark, "test"))
    want = {**{i: 0 for i in range(41)}, 100: 0, 200: 200, 201: 200, 203: 200}
    assert {r.node: r.root for r in got.collect()} == want


def test_crowded_key_over_small_batches(spark, monkeypatch):
    """Equal signatures under one key, of which the last batch holds one alone."""
    monkeypatch.setattr(near_duplicates, "MANY", 3)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        for count in range(2, 13):
            filed = spark.createDataFrame([(1, i, bytearray(b"same")) for i in range(count)] + [(2, 50, bytearray(b"same"))], "key long, doc_id long, slots binary")
            links = near_duplicates._family_links(filed, 0).collect()
            assert {x for r in links for x in r} == set(range(count)), count
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_only_documents_that_meet_are_kept(spark):
    """Keys with one document go, wherever a batch ends."""
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    rows = [(key, 10 * key + i) for key in range(30) for i in range(1 + key % 4)]
    filed = spark.createDataFrame(rows, "key long, doc_id long")
    try:
        for most in (1, 2, 3, 10_000):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(most))
            assert sorted(map(tuple, near_duplicates._met(filed).collect())) == [r for r in rows if r[0] % 4]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_only_texts_of_families_are_compared(spark, monkeypatch):
    """Of 200 made-up texts, two are alike; the others are not sent to the comparison."""
    sent = []
    confirm = shingle_sets._confirmed_links

    def watched(members, width, threshold):
        plan = members._jdf.queryExecution().optimizedPlan().toString()
        sent.append("getbit" in plan)
        return confirm(members, width, threshold)

    monkeypatch.setattr(shingle_sets, "_confirmed_links", watched)
    texts = [" ".join(f"w{i}x{n}" for n in range(40)) for i in range(199)]
    rows = list(enumerate([*texts, texts[7] + " end"]))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), work_dir(spark, "test"), width=3, threshold=0.85)
    assert {r.doc_id: r.component_id for r in got.collect() if r.doc_id != r.component_id} == {199: 7}
    assert sent and all(sent)
