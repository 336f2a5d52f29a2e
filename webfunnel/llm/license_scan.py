"""Find licence notices anywhere in a text by comparing windows with templates.

Text and templates are normalised to lower-case words, so line breaks, comment
signs and punctuation don't matter. A window holds as many consecutive words as
the template (or what is left of the text) and starts at a word pair that the
template also has. The two are compared by the Dice coefficient of their sets of
word pairs.

Sizes prune the templates: sets that reach the threshold share at least a known
part of the template's pairs. A text without any of the template's longest pairs
can't share so many, and a window is compared only if it is dense enough in the
template's pairs.

Of notices that overlap, read from left to right, that with the larger product of
shared pairs and similarity stays, at a tie the earlier, then the first by name.
Null and empty texts have no notices. Repeated rows are reported as often as
they occur, and other columns are ignored.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webfunnel.llm.license_texts import TEMPLATES

_NOTICE = "struct<word:int,license:string,words:int,similarity:double,weight:double>"


def template_pairs(text: str) -> list[str]:
    """Pairs of neighbouring words, with repeats, in their order."""
    words = re.findall("[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _word_pairs(text: Column) -> Column:
    words = F.split(F.lower(F.trim(F.regexp_replace(text, "[^A-Za-z0-9]+", " "))), " ")
    following = F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0)))
    pairs = F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.slice(pairs, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))


def _positions(located: str, pairs: list[str]) -> Column:
    """Where any of ``pairs`` stands."""
    return F.transform(F.filter(located, lambda known: known["pair"].isin(pairs)), lambda known: known["at"])


def _without_overlaps(notices: Column) -> Column:
    """The better of overlapping notices, which come sorted by their first word."""

    def step(state: Column, notice: Column) -> Column:
        last = state["last"]
        apart = last.isNull() | (notice["word"] >= last["word"] + last["words"])
        return (
            F.when(apart, F.struct(F.concat(state["kept"], F.array(last)).alias("kept"), notice.alias("last")))
            .when(notice["weight"] > last["weight"], F.struct(state["kept"].alias("kept"), notice.alias("last")))
            .otherwise(state)
        )

    start = F.struct(F.array().cast(f"array<{_NOTICE}>").alias("kept"), F.lit(None).cast(_NOTICE).alias("last"))
    return F.array_compact(F.aggregate(notices, start, step, lambda state: F.concat(state["kept"], F.array(state["last"]))))


def license_notices(documents: DataFrame, threshold: float = 0.8, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Notices in ``text``: number of the first word from 0, licence, similarity
    and original wording."""
    # Sets that reach the threshold share at least this part of either one.
    ratio = threshold / (2 - threshold)
    anchors, candidates = set(), []
    for name, text in templates:
        pairs = template_pairs(text)
        own = sorted(set(pairs))
        least = math.ceil(ratio * len(own) - 1e-9)
        anchors.update(sorted(own, key=len, reverse=True)[: len(own) - least + 1])
        candidates.append(
            F.struct(
                F.lit(name).alias("license"),
                F.lit(len(pairs)).alias("length"),
                F.lit(least).alias("least"),
                F.lit(own).alias("own"),
                _positions("known", own).alias("hits"),
            )
        )
    vocabulary = sorted({pair for _, text in templates for pair in template_pairs(text)})

    texts = documents.select("doc_id", "text", _word_pairs(F.col("text")).alias("pairs"))
    texts = texts.where(F.exists("pairs", lambda pair: pair.isin(sorted(anchors))))
    located = F.transform("pairs", lambda pair, at: F.struct(at.alias("at"), pair.alias("pair")))
    texts = texts.withColumn("known", F.filter(located, lambda k: k["pair"].isin(vocabulary)))
    texts = texts.withColumn("candidates", F.filter(F.array(*candidates), lambda c: F.size(c["hits"]) >= c["least"]))

    def compare(candidate: Column) -> Column:
        hits, length, own = candidate["hits"], candidate["length"], candidate["own"]
        dense = F.filter(hits, lambda at, i: F.get(hits, i + candidate["least"] - 1) < at + length)

        def window(at: Column) -> Column:
            pairs = F.slice("pairs", at + 1, length)
            shared = F.size(F.array_intersect(pairs, own))
            return F.struct(at.alias("at"), shared.alias("shared"), (2 * shared / (F.size(own) + F.size(F.array_distinct(pairs)))).alias("similarity"))

        return F.transform(
            F.filter(F.transform(dense, window), lambda w: w["similarity"] >= threshold),
            lambda w: F.struct(
                w["at"].alias("word"),
                candidate["license"].alias("license"),
                (length + 1).alias("words"),
                w["similarity"].alias("similarity"),
                (w["shared"] * w["similarity"]).alias("weight"),
            ),
        )

    notices = F.array_sort(F.flatten(F.transform("candidates", compare)))
    # Each part ends with a word, so that parts and words have the same numbers.
    parts = F.split("text", "(?<=[A-Za-z0-9])(?=[^A-Za-z0-9])")
    found = texts.select("doc_id", parts.alias("parts"), F.explode(_without_overlaps(notices)).alias("found"))
    wording = F.array_join(F.slice("parts", F.col("found.word") + 1, F.col("found.words")), "")
    return found.select("doc_id", "found.word", "found.license", "found.similarity", F.regexp_replace(wording, "^[^A-Za-z0-9]+", "").alias("notice"))
