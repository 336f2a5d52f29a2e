"""Document quality from a conditional random field over lines.

Every line is good or bad. A linear-chain conditional random field scores the
lines of a document together: each line sees its own character statistics and
those of the lines before and after it, and neighbouring labels influence each
other. A document's quality is the mean probability of its lines being good,
weighted by their lengths.

Null and empty texts count as one empty line. Labels other than 0 and 1 are
ignored in training; repeated rows count as often as they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webfunnel.llm.batches import running_sums, split_rows, text_bytes

_UPPER, _LOWER, _DIGIT, _SPACE, _STOP, _SHOUT, _SYMBOL, _COMMA = range(8)


def _byte_classes() -> np.ndarray:
    table = np.full(256, _SYMBOL, np.uint8)
    table[ord("A") : ord("Z") + 1] = _UPPER
    table[ord("a") : ord("z") + 1] = _LOWER
    table[0xC0:] = _LOWER  # first byte of a letter outside ASCII, most often
    table[0x80:0xC0] = 255  # its further bytes
    table[ord("0") : ord("9") + 1] = _DIGIT
    table[[9, 11, 12, 13, 32]] = _SPACE
    table[[ord(c) for c in ".?:;"]] = _STOP
    table[ord("!")] = _SHOUT
    table[[ord(c) for c in ",'\"()-"]] = _COMMA
    return table


_CLASS = _byte_classes()
#: Random value of each byte; equal words and lines have equal sums of these.
_MIX = np.random.default_rng(0).integers(1 << 62, size=256, dtype=np.uint64)


def _repeats(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each line that repeat the word before them, and whether the
    line itself repeats the line before it."""
    sums = running_sums(_MIX[raw])
    blank = np.concatenate([[True], raw <= 32, [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    first, past = edges[::2], edges[1::2]
    words = sums[past] - sums[first]
    again = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
    lines = sums[ends] - sums[starts]
    same = np.concatenate([[False], (lines[1:] == lines[:-1]) & (lines[1:] > 0)])
    return again[np.searchsorted(first, ends)] - again[np.searchsorted(first, starts)], same


def line_features(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and where documents begin
    and end among the lines."""
    breaks = np.flatnonzero(raw == 10)
    # A line starts with each document and after each line break.
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.argsort(starts, kind="stable")
    document = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, document))
    starts, document = starts[order], document[order]
    bounds = np.searchsorted(document, np.arange(len(offsets)))
    ends = np.append(starts[1:] - 1, len(raw))
    ends[bounds[1:] - 1] = offsets[1:]
    length = ends - starts
    # Class counts per line are differences of running counts at its two ends.
    classes = _CLASS[raw]
    counts = []
    for k in range(8):
        running = np.concatenate([[0], np.cumsum(classes == k, dtype=np.int32)])
        counts.append(running[ends] - running[starts])
    counts = np.array(counts, np.float32).T
    size = np.maximum(counts.sum(axis=1), 1)
    letters = np.maximum(counts[:, _UPPER] + counts[:, _LOWER], 1)
    words = counts[:, _SPACE] + 1
    last = np.where(length > 0, classes[np.minimum(np.maximum(ends - 1, 0), max(len(raw) - 1, 0))], 255) if len(raw) else np.full(len(length), 255)
    again, same = _repeats(raw, starts, ends)
    own = np.column_stack(
        [
            again / words,
            same,
            counts[:, _UPPER] / letters,
            counts[:, _SYMBOL] / words,
            counts[:, _SHOUT] / words,
            counts[:, _DIGIT] / size,
            counts[:, _STOP] / words,
            counts[:, _COMMA] / words,
            np.minimum(letters / words, 30) / 10,
            np.log1p(size) / 8,
            last == _STOP,
            length == 0,
        ]
    ).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    edge = np.zeros((len(own), 2), np.float32)
    edge[bounds[:-1], 0] = 1
    edge[bounds[1:] - 1, 1] = 1
    return np.hstack([np.ones((len(own), 1), np.float32), own, before, after, edge]), length, bounds


@dataclass(frozen=True)
class LineModel:
    """``unary``: weight of each feature for the label good. ``pair[s][t]``:
    weight of label ``t`` following label ``s``."""

    unary: np.ndarray
    pair: np.ndarray

    def messages(self, unary_scores: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log odds of each line being good. With two
        labels a message is one number; all documents advance together."""
        (bb, bg), (gb, gg) = self.pair
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        first, last, sizes = bounds[:-1][order], bounds[1:][order] - 1, sizes[order]
        forward, backward = unary_scores.astype(np.float64), np.zeros(len(unary_scores))
        alive = np.searchsorted(-sizes, -np.arange(1, sizes[0] if len(sizes) else 1), side="left")
        for step, n in enumerate(alive, 1):
            at = first[:n] + step
            odds = forward[at - 1]
            forward[at] += np.logaddexp(bg, gg + odds) - np.logaddexp(bb, gb + odds)
            at = last[:n] - step
            odds = unary_scores[at + 1] + backward[at + 1]
            backward[at] = np.logaddexp(gb, gg + odds) - np.logaddexp(bb, bg + odds)
        return forward, backward

    def documents(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        features, length, bounds = line_features(raw, offsets)
        forward, backward = self.messages(features @ self.unary, bounds)
        good = 0.5 * (1 + np.tanh((forward + backward) / 2))
        weight = length + 1.0  # so that a document of empty lines has a weight
        return np.add.reduceat(good * weight, bounds[:-1]) / np.add.reduceat(weight, bounds[:-1])


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 200, penalty: float = 1e-4, rate: float = 0.1) -> LineModel:
    """Maximum likelihood with an L2 penalty, by gradient steps of adaptive
    size. All lines of a document carry the label of the document."""
    features, length, bounds = line_features(*text_bytes(texts))
    documents = len(bounds) - 1
    lines = np.repeat(labels.astype(np.float64), np.diff(bounds))
    # Each document weighs the same however many lines it has.
    weight = np.repeat(1.0 / np.diff(bounds), np.diff(bounds)) / documents
    inner = np.ones(len(lines), bool)
    inner[bounds[1:] - 1] = False
    left = np.flatnonzero(inner)
    width = features.shape[1]
    theta, first, second = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    for step in range(1, steps + 1):
        model = LineModel(theta[:width], theta[width:].reshape(2, 2))
        scores = features @ model.unary
        forward, backward = model.messages(scores, bounds)
        good = 0.5 * (1 + np.tanh((forward + backward) / 2))
        slope = np.empty_like(theta)
        slope[:width] = ((lines - good) * weight) @ features
        a, b = forward[left], (scores + backward)[left + 1]
        joint = np.stack([np.zeros_like(a) + model.pair[0, 0], b + model.pair[0, 1], a + model.pair[1, 0], a + b + model.pair[1, 1]])
        joint = np.exp(joint - joint.max(axis=0))
        joint /= joint.sum(axis=0)
        seen = np.stack([1 - lines[left], 0 * a, 0 * a, lines[left]])
        slope[width:] = (seen - joint) @ weight[left]
        slope -= penalty * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta = theta + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:width].astype(np.float32), theta[width:].reshape(2, 2))


def train(documents: DataFrame, labels: DataFrame, max_documents: int = 3000) -> LineModel:
    """Fit the field on labelled documents.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality``. Training takes at most ``max_documents`` labelled rows,
    chosen by a hash of their id, so what reaches the driver is bounded.
    Without any, every text gets the quality 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_documents)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    if not rows.num_rows:
        return LineModel(np.zeros(line_features(*text_bytes(pa.array([""])))[0].shape[1]), np.zeros((2, 2)))
    return fit(rows["text"].combine_chunks(), rows["quality"].to_numpy())


def quality_score(text: Column | str, model: LineModel) -> Column:
    """Quality of a text, from 0 to 1."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        raw, offsets = text_bytes(column)
        parts = [
            model.documents(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            for i, j in split_rows(offsets)
        ]
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(text)
