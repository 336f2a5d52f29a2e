"""Likelihood of texts under a lattice of subwords.

The pieces of an existing subword vocabulary are the arcs of a lattice over each
word. A unigram score per piece, estimated from all distinct words of the
training texts, weights every way to cut the word into pieces; a forward
recursion in log space sums over all of them. A word seen in training has one
more arc, which spans it whole and carries its own frequency; as in Witten-Bell
smoothing, the lattice of pieces gets the share of first occurrences. The
probability of a text is the product over its words and one end mark.

Words are counted by hash in two steps. Documents are dealt into parts of
bounded size; a part reports each of its distinct words once and later gets back
one count and one lattice score for each, so neither the number of documents nor
the frequency of a word decides how many rows meet.

Words lie between white space, A-Z taken as a-z. Null and empty texts hold only
the end mark. Repeated rows count as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfunnel.llm.batches import NOT_BLANK, split_rows, text_bytes, words
from webfunnel.llm.components import stored

#: Text in one part, in bytes.
PART_BYTES = 16 << 20
#: Added to the count of every word in the baseline, and of every piece.
SMOOTHING = 0.1
START = "▁"
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


@dataclass(frozen=True)
class Lattice:
    """Natural-log scores of the pieces and of single bytes."""

    pieces: dict[str, float]
    single: list[float]
    longest: int

    def word(self, text: str) -> float:
        """Log probability of a word, over all its segmentations."""
        text = START + text
        size = len(text)
        total = [-math.inf] * (size + 1)
        total[0] = 0.0
        for i in range(size):
            here = total[i]
            spelled = here + sum(self.single[b] for b in text[i].encode("utf-8", "replace"))
            for j in range(i + 1, min(i + self.longest, size) + 1):
                arc = self.pieces.get(text[i:j])
                if j == i + 1:
                    value = spelled if arc is None else here + arc
                elif arc is None:
                    continue
                else:
                    value = here + arc
                old = total[j]
                if old == -math.inf:
                    total[j] = value
                else:
                    high, low = (old, value) if old > value else (value, old)
                    total[j] = high + math.log1p(math.exp(low - high))
        return total[size]


def _vocabulary(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _piece_counts(counted: DataFrame, model: bytes) -> np.ndarray:
    """How often each piece occurs when every distinct training word is cut by
    the vocabulary's own rule. One row per piece and task is shuffled."""
    shared = counted.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        totals = np.zeros(vocabulary.vocab_size())
        for batch in batches:
            encoded = vocabulary.encode(batch.column(0).to_pylist(), num_threads=1)
            totals += np.bincount(np.fromiter(chain.from_iterable(encoded), int), minlength=len(totals))
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["piece", "n"])

    rows = counted.where("n > 0").select("word").mapInArrow(count, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(_vocabulary(model).vocab_size())
    totals[rows["piece"].to_numpy()] = rows["n"].to_numpy()
    return totals


def lattice(counts: np.ndarray, model: bytes) -> Lattice:
    """Unigram scores of all pieces from their counts."""
    vocabulary = _vocabulary(model)
    scores = np.log(counts + SMOOTHING) - math.log(counts.sum() + SMOOTHING * len(counts))
    single = [float(scores[vocabulary.piece_to_id(f"<0x{b:02X}>")]) for b in range(256)]
    usable = [i for i in range(len(counts)) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
    pieces = {vocabulary.id_to_piece(i): float(scores[i]) for i in usable}
    return Lattice(pieces, single, max(map(len, pieces)))


def _distinct_words(parts: DataFrame) -> DataFrame:
    """Each distinct word of every part, with its count in the training texts."""

    def count(table: pa.Table) -> pa.Table:
        texts, learn = table["text"].combine_chunks(), table["learn"].to_numpy()
        found: dict[str, list] = {"key": [], "n": [], "word": []}
        raw, offsets = text_bytes(texts)
        for i, j in split_rows(offsets, PART_BYTES):
            own = raw[offsets[i] : offsets[j]]
            starts, ends, hashes, bounds = words(own, offsets[i : j + 1] - offsets[i], NOT_BLANK)
            keys, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            found["key"].append(keys)
            found["n"].append(np.bincount(inverse, np.repeat(learn[i:j], np.diff(bounds)), len(keys)).astype(np.int64))
            data = own.tobytes()
            found["word"] += [data[a:b].lower().decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        keys = np.concatenate(found["key"]).view(np.int64)
        return pa.table({"part": np.full(len(keys), table["part"][0].as_py(), np.int32), "key": keys, "n": np.concatenate(found["n"]), "word": pa.array(found["word"], pa.string())})

    return parts.groupBy("part").applyInArrow(count, "part int, key long, n long, word string")


def score_documents(documents: DataFrame, model: bytes, folder: str) -> DataFrame:
    """Score ``doc_id`` and ``text``, learning from the rows where ``learn`` is true.

    ``model`` holds the bytes of a subword vocabulary file, ``folder`` is a new
    folder in storage that the cluster shares. Besides the lattice's ``score``,
    ``base_score`` gives that of a smoothed word-count model; both are log10.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    size, ends = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.when(F.col("learn"), 1))).first()
    parts = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(size // PART_BYTES + 1)).cast("int"))

    counted = _distinct_words(parts).groupBy("key").agg(F.sum("n").alias("n"), F.first("word").alias("word"), F.collect_list("part").alias("parts"))
    counted = stored(counted, f"{folder}/words")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    shared = documents.sparkSession.sparkContext.broadcast(lattice(_piece_counts(counted, model), model))

    # Of all words read in training, the first occurrences were new ones.
    mass = total + max(distinct, 1)
    new, end = math.log(max(distinct, 1) / mass), math.log(max(ends, SMOOTHING) / mass)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = np.array([shared.value.word(w) for w in batch.column(2).to_pylist()], float) + new
            with np.errstate(divide="ignore"):
                scores = np.logaddexp(spelled, np.log(batch.column(1).to_numpy() / mass))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores), batch.column(3)], ["key", "n", "score", "parts"])

    weighed = counted.select("key", "n", "word", "parts").mapInArrow(weigh, "key long, n long, score double, parts array<int>")
    answers = weighed.select(F.explode("parts").alias("part"), "key", "n", "score")
    floor = math.log10(total + SMOOTHING * (distinct + 1))

    def score(texts: pa.Table, answer: pa.Table) -> pa.Table:
        order = np.argsort(answer["key"].to_numpy().view(np.uint64))
        keys = answer["key"].to_numpy().view(np.uint64)[order]
        n, weight = answer["n"].to_numpy()[order], answer["score"].to_numpy()[order]
        base = np.log10(n + SMOOTHING)
        raw, offsets = text_bytes(texts["text"].combine_chunks())
        out = []
        for i, j in split_rows(offsets):
            _, _, hashes, bounds = words(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], NOT_BLANK)
            at = np.searchsorted(keys, hashes)
            sums = [np.concatenate([[0], np.cumsum(values[at])]) for values in (n > 0, base, weight)]
            out.append(np.array([np.diff(bounds), *(s[bounds[1:]] - s[bounds[:-1]] for s in sums)]))
        size, known, plain, whole = np.concatenate(out, axis=1)
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": pa.array(~texts["learn"].to_numpy()),
                "n_tokens": size.astype(np.int64) + 1,
                "n_known": known.astype(np.int64) + (ends > 0),
                "train_tokens": np.full(len(size), total, np.int64),
                "base_score": plain + math.log10(ends + SMOOTHING) - (size + 1) * floor,
                "score": (whole + end) / math.log(10),
            }
        )

    return parts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, SCORES)
