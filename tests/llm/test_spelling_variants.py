"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest

from webfunnel.jobs import work_dir
from webfunnel.llm.spelling_variants import LETTERS, LIKELY_LETTERS, lower_ascii, near_words, prefix_and_pivots, spelling_variants


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(texts):
    counts = Counter(lower_ascii(w) for t in texts for w in LETTERS.findall(t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        top = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = top if top and words[top] >= 2 * words[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def found(spark, texts):
    frame = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word long")
    return {tuple(r) for r in spelling_variants(frame, work_dir(spark, "test")).collect()}


def test_all_pairs_of_made_up_words(spark):
    """Words of few letters, so that many are near, grams repeat and counts tie."""
    rng = random.Random(3)
    texts = [None, "", "12 -- 34", "aaaaa aaaaaa AAAAA aaaaaaa " * 4, "École école École Écoles " * 3, "x" * 30_000 + " "]
    words = ["".join(rng.choice("abéz") for _ in range(rng.randint(4, 8))) for _ in range(700)]
    texts += [" ".join(rng.choices(words, weights=range(1, 701), k=400)) for _ in range(40)]
    texts += texts[-2:]
    assert found(spark, texts) == by_hand(texts)


def test_documents(spark, sf0001):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(40).collect()]
    assert found(spark, texts) == by_hand(texts)


def test_chains_and_empty_tables(spark):
    texts = ["abcde " * 3 + "abcdef " * 6 + "abcdefg " * 12 + "abcdefgh " * 24]
    assert {r[0]: r[2] for r in found(spark, texts)} == dict.fromkeys(["abcde", "abcdef", "abcdefg", "abcdefgh"], "abcdefgh")
    assert found(spark, []) == set()


def test_words_and_keys_are_never_broadcast(spark, capsys):
    """They grow with the texts, while a broadcast has to fit into the driver."""
    near_words(spark.createDataFrame([("abcde", 3), ("abcdf", 9)], "word string, n long")).explain()
    spelling_variants(spark.createDataFrame([("abcde abcdf " * 3,)], "text string"), work_dir(spark, "test")).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") >= 3 and "Broadcast" not in plans


@pytest.mark.parametrize("word", ["aaaaa", "abcde", "ababab", "abcabcdabcde"])
def test_pivots_do_not_overlap(word):
    grams = [word[i : i + 2] for i in range(len(word) - 1)]
    counts = {g: 10 + 7 * i % 11 for i, g in enumerate(sorted(set(grams)))}
    prefix, chosen = prefix_and_pivots(word, counts)

    def cost(i, j):
        return counts[grams[i]] / LIKELY_LETTERS**i + counts[grams[j]] / LIKELY_LETTERS ** (len(word) - 2 - j)

    pairs = [(i, j) for i in prefix for j in prefix if j >= i + 2]
    assert chosen in pairs and cost(*chosen) == min(cost(*p) for p in pairs)
