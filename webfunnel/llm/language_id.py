"""Language identification by sparse logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed one- to three-letter sequences. A
multinomial logistic regression learns from them with
follow-the-regularised-leader steps under an elastic-net penalty, which leaves
most weights at zero, and a temperature fitted on documents set aside makes its
probabilities honest.

Texts that are null or hold no letter get the language ``und`` with score 0.
Rows without a text or a language are not learned from; repeated rows count as
often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of n-grams, and the longest n-gram.
BUCKETS, LONGEST = 1 << 15, 3
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Each code point if it is a letter, else that of a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], np.uint32)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams, ascending, and how often each occurs."""
    codes = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    grams, total = codes, np.zeros(BUCKETS, np.int64)
    for n in range(1, LONGEST + 1):
        if n > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
        total += np.bincount((grams * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the rows of ``text`` each bucket occurs, and the number
    of rows. Tasks count their own rows; only sums per bucket are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[ngram_counts(text)[0]] += 1
            rows += batch.num_rows
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(seen[found], rows))], ["bucket", "documents"])

    sums = texts.select("text").where("text is not null").mapInArrow(count, "bucket long, documents long")
    rows = sums.groupBy("bucket").agg(F.sum("documents").alias("documents")).toArrow()
    buckets, counts = rows["bucket"].to_numpy(), rows["documents"].to_numpy()
    frequencies = np.zeros(BUCKETS, np.int64)
    frequencies[buckets[buckets >= 0]] = counts[buckets >= 0]
    return frequencies, int(counts[buckets < 0].sum())


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found, counts = ngram_counts(text)
        values = (1 + np.log(counts)) * self.rarity[found]
        return found, values / np.sqrt(values @ values)

    def probabilities(self, text: str) -> np.ndarray:
        found, values = self.vector(text)
        return softmax(values @ self.weights[found] / self.temperature)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit(
    texts: list[str], languages: list[str], rarity: np.ndarray,
    passes: int = 3, rate: float = 1.0, lasso: float = 0.02, ridge: float = 0.01,
) -> LanguageModel:
    """Follow the regularised leader, one document at a time; every fifth
    document is set aside to fit the temperature."""
    names = sorted(set(languages))
    model = LanguageModel(names, rarity, np.zeros((BUCKETS, len(names))))
    vectors = [model.vector(t) for t in texts]
    target = np.eye(len(names))[[names.index(x) for x in languages]]
    aside = np.arange(len(texts)) % 5 == 4
    leader, squares = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(passes):
        for (found, values), want in ((vectors[i], target[i]) for i in np.flatnonzero(~aside)):
            weights, seen = model.weights[found], squares[found]
            slope = np.outer(values, softmax(values @ weights) - want)
            squares[found] = grown = seen + slope**2
            leader[found] += slope - (np.sqrt(grown) - np.sqrt(seen)) / rate * weights
            pull = leader[found]
            model.weights[found] = np.where(
                np.abs(pull) <= lasso, 0, (np.sign(pull) * lasso - pull) / ((1 + np.sqrt(grown)) / rate + ridge)
            )
    if not aside.any():
        return model
    scores = np.array([vectors[i][1] @ model.weights[vectors[i][0]] for i in np.flatnonzero(aside)])
    trials = np.geomspace(0.05, 5, 60)
    loss = [-np.log(np.maximum((softmax(scores / t) * target[aside]).sum(axis=1), 1e-300)).sum() for t in trials]
    return LanguageModel(names, rarity, model.weights, float(trials[int(np.argmin(loss))]))


def train(documents: DataFrame, max_documents: int = 4000) -> LanguageModel:
    """Learn from ``text`` and ``lang``. N-gram frequencies cover all rows; the
    regression takes at most ``max_documents`` of them, chosen by a hash of the
    text, so what reaches the driver is bounded. Without any, every text gets
    the language ``und``."""
    known = documents.select("text", "lang").where("text is not null and lang is not null")
    frequencies, rows = document_frequencies(known)
    if not rows:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)))
    chance = F.xxhash64("text", "lang").bitwiseAND((1 << 30) - 1) < int(min(1.0, 1.2 * max_documents / rows) * (1 << 30))
    sample = known.where(chance).orderBy(F.xxhash64("text"), "lang").limit(max_documents).toArrow()
    return fit(sample["text"].to_pylist(), sample["lang"].to_pylist(), np.log((rows + 1) / (frequencies + 1)) + 1)


def identify(text: Column | str, model: LanguageModel) -> Column:
    """Struct of the likeliest ``lang`` of a text and its probability ``score``."""
    names = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf("lang string, score double")
    def predict(column: pa.Array) -> pa.Array:
        best, score = np.full(len(column), len(model.languages)), np.zeros(len(column))
        for i, text in enumerate(column):
            text = text.as_py()
            if text and model.languages and any(map(str.isalpha, text)):
                chances = model.probabilities(text)
                best[i], score[i] = chances.argmax(), chances.max()
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(score)], ["lang", "score"])

    return predict(text)
