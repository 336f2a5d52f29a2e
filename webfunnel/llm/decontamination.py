"""Find and cut passages of benchmarks in training text.

Each task indexes the words of its documents, shard by shard, in an FM-index
and searches it for every window of consecutive benchmark words. Occurrences
merge into spans, which can be cut out of the text.

Words are runs of digits, letters a-z in either case, and characters outside
ASCII. A benchmark item shorter than a window is searched whole. Only words
that occur in the benchmark can be part of an occurrence, so all others become
separators in the index, a run of them one separator.

Null and empty texts have no words. Benchmark items without text are ignored,
and those without an id are searched but not listed. An empty benchmark hits
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webfunnel.llm.batches import split_rows, text_bytes, words
from webfunnel.llm.fm_index import FMIndex

_IN_WORD = np.zeros(256, bool)
_IN_WORD[ord("0") : ord("9") + 1] = _IN_WORD[ord("A") : ord("Z") + 1] = _IN_WORD[ord("a") : ord("z") + 1] = True
_IN_WORD[0x80:] = True


@dataclass(frozen=True)
class Phrases:
    """Benchmark windows by length, as rows of symbols; a word's symbol is one
    more than its place in ``vocabulary``. ``owners[k]``: items of window ``k``,
    counted through all lengths."""

    vocabulary: np.ndarray
    windows: list[np.ndarray]
    owners: list[list[str]]


def phrases(benchmark: DataFrame, window: int = 10, max_bytes: int = 256 << 20) -> Phrases:
    """Windows of the benchmark's ``item_id`` and ``text``. A benchmark is a
    small fixed set of questions; one of over ``max_bytes`` is refused."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; the most is {max_bytes}")
    rows = items.toArrow()
    _, _, hashes, bounds = words(*text_bytes(rows["text"].combine_chunks()), _IN_WORD)
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, start, end in zip(rows["item_id"].to_pylist(), bounds, bounds[1:]):
        text = tuple((symbols[start:end] + 1).tolist())
        for i in range(max(len(text) - window, 0) + 1 if text else 0):
            owners.setdefault(text[i : i + window], set()).update([] if item is None else [item])
    found = sorted(owners, key=lambda w: (len(w), w))
    lengths = sorted({len(w) for w in found})
    return Phrases(vocabulary, [np.array([w for w in found if len(w) == n]) for n in lengths], [sorted(owners[w]) for w in found])


def _shard(raw: np.ndarray, offsets: np.ndarray, wanted: Phrases) -> tuple[np.ndarray, np.ndarray, list[list[str]], list[tuple[int, int, int]]]:
    """Words and hit words per row, the items found there, and the spans hit:
    row, first byte, end."""
    rows = len(offsets) - 1
    starts, ends, hashes, bounds = words(raw, offsets, _IN_WORD)
    counts, items = np.diff(bounds), [[] for _ in range(rows)]
    if not wanted.windows or not len(starts):
        return counts, np.zeros(rows, int), items, []
    place = np.minimum(np.searchsorted(wanted.vocabulary, hashes), len(wanted.vocabulary) - 1)
    known = np.flatnonzero(wanted.vocabulary[place] == hashes)
    row = np.repeat(np.arange(rows), counts)
    # Known words in their order, with a separator wherever the text between is missing.
    gap = np.ones(len(known), np.int64)
    gap[:-1] = (np.diff(known) > 1) | (np.diff(row[known]) > 0)
    target = np.arange(len(known)) + np.cumsum(gap) - gap
    symbols = np.zeros(len(known) + int(gap.sum()), np.int64)
    symbols[target] = place[known] + 1
    word_at = np.zeros(len(symbols), np.int64)
    word_at[target] = known
    change = np.zeros(len(starts) + 1, np.int64)
    pairs: list[np.ndarray] = []
    if len(known):
        index, earlier = FMIndex(symbols, len(wanted.vocabulary) + 1), 0
        for windows in wanted.windows:
            window, position = index.locate(*index.search(windows))
            first = word_at[position]
            np.add.at(change, first, 1)
            np.add.at(change, first + windows.shape[1], -1)
            pairs.append(np.unique(row[first] * len(wanted.owners) + window + earlier))
            earlier += len(windows)
    for pair in np.concatenate(pairs).tolist() if pairs else []:
        items[pair // len(wanted.owners)].extend(wanted.owners[pair % len(wanted.owners)])
    hit = np.cumsum(change[:-1]) > 0
    flags = np.concatenate([[0], np.cumsum(hit)])
    follows = np.concatenate([[False], hit[:-1] & (row[1:] == row[:-1])])
    first = np.flatnonzero(hit & ~follows)
    last = np.flatnonzero(hit & ~np.append(follows[1:] & hit[1:], False))
    spans = list(zip(row[first].tolist(), starts[first].tolist(), ends[last].tolist()))
    return counts, flags[bounds[1:]] - flags[bounds[:-1]], [sorted(set(x)) for x in items], spans


def contamination(text: Column | str, wanted: Phrases, clean: bool = False) -> Column:
    """Struct of ``n_words``, ``n_hit`` and the sorted ``items`` found in a
    text; with ``clean`` also the ``text`` without the spans hit, each replaced
    by a line break.

    Each text is searched once, also where rows are then kept by the result.
    Filters on other columns save searches only if they come before."""
    kind = "n_words long, n_hit long, items array<string>" + ", text string" * clean

    @F.arrow_udf(kind)
    def find(column: pa.Array) -> pa.Array:
        raw, offsets = text_bytes(column)
        found, hits, items, texts = [], [], [], []
        for i, j in split_rows(offsets):
            base = offsets[i]
            part = raw[base : offsets[j]]
            a, b, c, spans = _shard(part, offsets[i : j + 1] - base, wanted)
            found, hits, items = found + a.tolist(), hits + b.tolist(), items + c
            if clean:
                own: dict[int, list[tuple[int, int]]] = {}
                for row, start, end in spans:
                    own.setdefault(row, []).append((start, end))
                for row in range(j - i):
                    start, past = offsets[i + row] - base, offsets[i + row + 1] - base
                    edges = [start, *(x for span in own.get(row, []) for x in span), past]
                    texts.append(b"\n".join(part[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode())
        arrays = [pa.array(found, pa.int64()), pa.array(hits, pa.int64()), pa.array(items, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(arrays + [pa.array(texts, pa.string())] * clean, ["n_words", "n_hit", "items"] + ["text"] * clean)

    # Spark would repeat a deterministic function for every filter on its result,
    # in a Python worker of its own.
    return find.asNondeterministic()(text)
