"""Ranked search for words, exact, over posting lists in blocks of similar documents.

A document's score sums, over the words of a query, the weight of the word times
a saturating count of it in the document, as in BM25 but in whole numbers, so
that equal scores are equal everywhere.

1. Texts become vectors of word counts, stored once. Word weights and the mean
   length come from all of them.
2. Each task indexes its documents in segments. The posting list of every word
   is cut into blocks of similar documents: each document goes to the one of a
   few documents of the list, spread over it, that it has most in common with.
   A block keeps the largest value of every coordinate among its documents.
3. A query visits its words' lists, heaviest word first. The block's summary
   gives an upper bound of its documents' scores. A block is skipped only if that
   bound is below the last of the best scores found so far; all others are scored
   in full.
4. The best of each task compete for the final ranks.

Only words that occur in a query need lists and coordinates. The queries reach
every task, so their number is limited (``MOST_WORDS``); the documents' is not.
Null texts and texts without words match nothing. Repeated rows are ranked each
on its own; equal scores are ranked by ascending id. Other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfunnel.llm.batches import split_rows, text_bytes
from webfunnel.llm.components import stored

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Words of all queries together, repeats included, that are sent to every task.
MOST_WORDS = 5_000_000
#: Different query words, added up over its documents, and cells of its matrix in a segment.
SEGMENT_WORDS, SEGMENT_CELLS = 200_000, 4_000_000
#: Documents in a block of a long posting list, on average.
BLOCK = 64


def terms(text: str | None) -> list[str]:
    """Words of a text; only A-Z is lower-cased."""
    return TERMS.findall((text or "").encode().lower().decode())


class Queries(NamedTuple):
    """Distinct query words with their column numbers, and each query as its id
    and the columns it names, with repeats counted."""

    columns: dict[str, int]
    items: list[tuple[str, np.ndarray, np.ndarray]]


def read_queries(queries: DataFrame) -> Queries:
    """Queries of ``item_id`` and ``text``, gathered within ``MOST_WORDS``."""
    texts: defaultdict[str | None, Counter[str]] = defaultdict(Counter)
    size = 0
    for row in queries.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = terms(row["text"])
        size += len(words)
        if size > MOST_WORDS:
            raise ValueError(f"queries hold over {MOST_WORDS} words; search for them in several parts")
        texts[row["item_id"]].update(words)
    columns = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(texts.values())))}
    items = [(item, np.array([columns[w] for w in words], np.int64), np.array(list(words.values()), np.int64)) for item, words in texts.items()]
    return Queries(columns, items)


def count_terms(documents: DataFrame, columns: dict[str, int]) -> DataFrame:
    """Length of every text in words, and how often it holds each query word."""
    known = documents.sparkSession.sparkContext.broadcast(columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = known.value.get
        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for i, j in split_rows(offsets):
                sizes, found, counts = [], [], []
                for text in batch.column(1).slice(i, j - i).to_pylist():
                    words = terms(text)
                    counted = Counter(map(find, words))
                    counted.pop(None, None)
                    sizes.append(len(words))
                    found.append(np.fromiter(counted.keys(), "<i4", len(counted)).tobytes())
                    counts.append(np.fromiter(counted.values(), "<i4", len(counted)).tobytes())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(counts, pa.binary())], ["doc_id", "size", "found", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, size long, found binary, counts binary")


def document_frequencies(vectors: DataFrame, columns: int) -> np.ndarray:
    """Documents that hold each query word."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(columns, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=columns)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    frequencies = np.zeros(columns, np.int64)
    for row in vectors.select("found").mapInArrow(add, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequencies[row["term"]] = row["n"]
    return frequencies


class Blocks(NamedTuple):
    """Posting lists of a segment. ``members`` are the documents of each block,
    ``summaries`` the largest value of each coordinate among them, and ``lists``
    the blocks of each word. Words of the same documents share a block."""

    members: list[np.ndarray]
    summaries: np.ndarray
    lists: list[np.ndarray]


def build_blocks(values: np.ndarray) -> Blocks:
    """Block the posting lists of ``values``: documents are rows, words columns.

    A list of n documents gets about n / ``BLOCK`` blocks. Likeness is the inner
    product of vectors scaled to length one.
    """
    scaled = values / np.maximum(np.linalg.norm(values, axis=1, keepdims=True), np.float32(1e-9))
    numbers: dict[bytes, int] = {}
    members, summaries, lists = [], [], []
    for column in values.T:
        held = np.flatnonzero(column)
        parts = [held]
        if len(held) > BLOCK:
            centres = held[np.arange(0, len(held), BLOCK)]
            nearest = (scaled[held] @ scaled[centres].T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            parts = np.split(held[order], np.flatnonzero(np.diff(nearest[order])) + 1)
        own = []
        for part in parts:
            number = numbers.setdefault(part.tobytes(), len(numbers))
            if number == len(members):
                members.append(part)
                summaries.append(values[part].max(axis=0))
            own.append(number)
        lists.append(np.array(own))
    return Blocks(members, np.array(summaries), lists)


def best_documents(blocks: Blocks, values: np.ndarray, columns: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a segment for one query and their scores, if
    these reach ``least``. Equal scores go to the first rows."""
    asked = np.unique(np.concatenate([blocks.lists[c] for c in columns]))
    bounds = blocks.summaries[np.ix_(asked, columns)] @ weights
    order = np.argsort(-bounds)
    rows, scores = np.empty(0, np.int64), np.empty(0)
    seen = np.zeros(len(values), bool)
    for start in range(0, len(order), 8):
        part = order[start : start + 8]
        part = part[bounds[part] >= least]
        if not len(part):
            break
        new = np.concatenate([blocks.members[b] for b in asked[part]])
        new = np.unique(new[~seen[new]])
        seen[new] = True
        rows = np.concatenate([rows, new])
        scores = np.concatenate([scores, values[np.ix_(new, columns)] @ weights])
        top = np.lexsort((rows, -scores))[:k]
        rows, scores = rows[top], scores[top]
        if len(rows) == k:
            least = max(least, scores[-1])
    keep = scores >= least
    return rows[keep], scores[keep]


def _segments(sizes: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Ranges of documents with few enough words, and few enough cells in their matrix."""
    ends = np.cumsum(sizes)
    start, most = 0, max(1, SEGMENT_CELLS // max(1, width))
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = min(max(start + 1, int(np.searchsorted(ends, before + SEGMENT_WORDS))), start + most)
        yield start, min(end, len(sizes))
        start = end


def search(documents: DataFrame, queries: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each query
    (``item_id``, ``text``): ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Documents with score 0 are left out. Rows of one query id count as one query
    with all their words. ``folder`` is a new folder in storage that the cluster
    shares.
    """
    asked = read_queries(queries)
    width = len(asked.columns)
    vectors = stored(count_terms(documents, asked.columns), f"{folder}/vectors")
    totals = vectors.agg(F.count_if(F.col("size") > 0).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    count, length = totals["documents"], max(1, totals["words"])
    weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) for df in document_frequencies(vectors, width).tolist()], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast([(item, columns, (repeats * weight[columns]).astype(float)) for item, columns, repeats in asked.items])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per query: ids and scores of the best documents so far.
        best = [(np.empty(0, np.int64), np.empty(0)) for _ in shared.value]
        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            found, counts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            held = np.array([len(f) // 4 for f in found])
            for i, j in _segments(held, width):
                by_id = i + np.argsort(ids[i:j], kind="stable")
                words, local = np.unique(np.frombuffer(b"".join(found[d] for d in by_id), "<i4"), return_inverse=True)
                if not len(words):
                    continue
                often = np.frombuffer(b"".join(counts[d] for d in by_id), "<i4").astype(np.int64)
                rows = np.repeat(np.arange(j - i), held[by_id])
                mean = 100 - 75 + 75 * sizes[by_id] * count // length
                # Values stay below a million and scores below 2**53, so floating point holds them exactly.
                values = np.zeros((j - i, len(words)), np.float32)
                values[rows, local] = 1_000_000_000 * often // (1000 * often + 8 * mean[rows])
                blocks = build_blocks(values)
                place = np.full(width, -1)
                place[words] = np.arange(len(words))
                for q, (_, columns, weights) in enumerate(shared.value):
                    here = (place[columns] >= 0) & (weights > 0)
                    if not here.any():
                        continue
                    top, scores = best[q]
                    rows, new = best_documents(blocks, values, place[columns[here]], weights[here], k, scores[-1] if len(top) == k else 1)
                    if len(rows):
                        top, scores = np.concatenate([top, ids[by_id[rows]]]), np.concatenate([scores, new])
                        first = np.lexsort((top, -scores))[:k]
                        best[q] = top[first], scores[first]
        filled = [(item, *top) for (item, _, _), top in zip(shared.value, best) if len(top[0])]
        if filled:
            items = np.repeat(np.array([f[0] for f in filled], object), [len(f[1]) for f in filled])
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(np.concatenate([f[1] for f in filled])), pa.array(np.concatenate([f[2] for f in filled]).astype(np.int64))], ["item_id", "doc_id", "score"])

    ranked = vectors.mapInArrow(find, "item_id string, doc_id long, score long")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").cast(queries.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")
