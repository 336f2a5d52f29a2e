"""Spelling variants: words of the texts that differ by one edit, each pointing
to a much more frequent spelling.

Two words are near if one inserted, deleted or replaced character turns one into
the other. They are found by their pairs of neighbouring letters, called grams:

1. The prefix of a word is its rarest grams. Dynamic programming chooses two of
   them that do not overlap, its pivots, so that as few words as possible are
   likely to share them.
2. One edit spoils at most one pivot. The other one stands in the near word too,
   in that word's own prefix or the other way round. If the edit comes before
   the second pivot, that pivot moves with the length of the word and keeps the
   letters after it; if it comes later, the first pivot keeps its place and the
   letters before it. So pivots are joined with prefixes on gram, place, length
   of word and those letters.
3. The edit distance of every such pair decides. It is only computed where the
   letters that occur an odd number of times differ by two at most, as one edit
   changes no more.

Letters are those of the Latin-1 alphabet; only A-Z is lower-cased. Null and
empty texts have no words, repeated rows count again, an empty table gives no
rows, and other columns are ignored. Among equally frequent near words the
smallest in code-point order wins.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfunnel.llm.batches import split_rows, text_bytes
from webfunnel.llm.components import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it hands them on.
_HELD_WORDS = 200_000
#: Grams in a word's prefix, three at least, and how many letters are about equally likely anywhere.
PREFIX, LIKELY_LETTERS = 5, 8
#: Change in length by an edit: deleted, replaced, inserted.
CHANGES = (-1, 0, 1)


def lower_ascii(word: str) -> str:
    return word.encode().lower().decode()


def word_counts(documents: DataFrame, shortest: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n`` in the whole column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for word, n in seen.items():
                if len(word) >= shortest:
                    words[lower_ascii(word)] += n
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            _, offsets = text_bytes(batch.column(0))
            for i, j in split_rows(offsets):
                for text in batch.column(0).slice(i, j - i).to_pylist():
                    seen.update(LETTERS.findall(text or ""))
                if len(seen) > _HELD_WORDS:
                    yield flush()
        yield flush()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def gram_counts(words: DataFrame) -> dict[str, int]:
    """How often the words hold each gram. There are at most as many grams as the
    alphabet has pairs of letters: 8100."""
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    return {r["gram"]: r["count"] for r in grams.groupBy("gram").count().collect()}


def prefix_and_pivots(word: str, counts: dict[str, int]) -> tuple[list[int], tuple[int, int]]:
    """Places of a word's rarest grams, and of the two pivots among them.

    Any three grams hold two that do not overlap. The prefix takes every place of
    its last gram, so that it is all grams up to that one in the order of rarity.
    """
    grams = [word[i : i + 2] for i in range(len(word) - 1)]
    order = {g: (counts[g], g) for g in grams}
    last = sorted(map(order.__getitem__, grams))[min(PREFIX, len(grams)) - 1]
    prefix = [i for i, g in enumerate(grams) if order[g] <= last]
    # The first pivot is looked up with the letters before it, the second with those after it.
    best, chosen, first, waiting = math.inf, (0, 0), (math.inf, 0), 0
    for second in prefix:
        while prefix[waiting] <= second - 2:
            place = prefix[waiting]
            first = min(first, (counts[grams[place]] / LIKELY_LETTERS**place, place))
            waiting += 1
        cost = first[0] + counts[grams[second]] / LIKELY_LETTERS ** (len(word) - 2 - second)
        if cost < best:
            best, chosen = cost, (first[1], second)
    return prefix, chosen


def _key(gram: str, place: int, size: int, spared: str, after: bool) -> int:
    text = f"{gram} {place} {size} {after} {spared}".encode()
    return int.from_bytes(blake2b(text, digest_size=8).digest(), signed=True)


def prefix_keys(word: str, prefix: list[int]) -> list[int]:
    """Keys under which other words' pivots find this word."""
    return [_key(word[i : i + 2], i, len(word), spared, after) for i in prefix for spared, after in ((word[:i], False), (word[i + 2 :], True))]


def pivot_keys(word: str, pivots: tuple[int, int]) -> list[int]:
    """Keys of all words with one of these pivots that are one edit away."""
    i, j = pivots
    keys = [_key(word[i : i + 2], i, len(word) + change, word[:i], False) for change in CHANGES]
    return keys + [_key(word[j : j + 2], j + change, len(word) + change, word[j + 2 :], True) for change in CHANGES]


def odd_letters(word: str) -> int:
    """A bit for each letter (modulo 63) that occurs an odd number of times."""
    bits = 0
    for letter in word:
        bits ^= 1 << ord(letter) % 63
    return bits


def near_words(words: DataFrame) -> DataFrame:
    """Every two words (``a`` < ``b``) of ``word`` and ``n`` that are one edit
    apart, with their counts ``a_n`` and ``b_n``. Words have five letters or more."""
    counts = words.sparkSession.sparkContext.broadcast(gram_counts(words))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                rows = []
                for word, n in zip(*(c.to_pylist() for c in batch.slice(start, 2000).columns)):
                    prefix, pivots = prefix_and_pivots(word, counts.value)
                    rows.append((word, n, odd_letters(word), pivot_keys(word, pivots), prefix_keys(word, prefix)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["word", "n", "odd", "pivots", "prefix"])

    filed = words.select("word", "n").mapInArrow(file, "word string, n long, odd long, pivots array<long>, prefix array<long>")
    pivots = filed.select(F.explode("pivots").alias("key"), F.struct("word", "n").alias("x"), F.col("odd").alias("x_odd"))
    prefixes = filed.select(F.explode("prefix").alias("key"), F.struct("word", "n").alias("y"), F.col("odd").alias("y_odd"))
    alike = F.bit_count(F.col("x_odd").bitwiseXOR(F.col("y_odd"))) <= 2
    # Stored words are far smaller than their keys, so a broadcast would be chosen by mistake.
    close = pivots.join(prefixes.hint("merge"), "key").where(F.when(alike, F.levenshtein("x.word", "y.word", 1) == 1))
    return close.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct().select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Last word that each ``word`` reaches from ``form`` to ``form``. Every
    round doubles the steps taken; frequencies double at each step, so a chain
    has fewer than 64 words and six rounds always do."""
    state = stored(forms.select("word", F.col("form").alias("root")), f"{folder}/0")
    for turn in range(1, 7):
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = state.join(further.hint("merge"), "root", "left")
        state = stored(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{folder}/{turn}")
        if state.where("moved").isEmpty():
            break
        state = state.select("word", "root")
    return state.select("word", "root")


def spelling_variants(documents: DataFrame, folder: str, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times or more.

    ``form`` is a word's most frequent near word if that is at least ``times``
    as frequent (``form_n``), ``root`` the word at the end of its chain of
    forms, ``n_near`` the number of near words. ``folder`` is a new folder in
    storage that the cluster shares.
    """
    if shortest < 5 or times < 2:
        raise ValueError("words need five letters or more, and forms twice the frequency")
    words = stored(word_counts(documents, shortest).where(F.col("n") >= least), f"{folder}/words")
    pairs = near_words(words)
    near = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p")).select("p.*")
    best = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    chosen = -F.col("top.less") >= times * F.col("n")
    best = stored(best.select("word", "n_near", F.when(chosen, F.col("top.near")).alias("form"), F.when(chosen, -F.col("top.less")).alias("form_n")), f"{folder}/near")
    roots = _roots(best.where("form is not null"), f"{folder}/roots")
    found = words.join(best.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
