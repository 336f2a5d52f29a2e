"""Pack tokenised documents into fixed windows, in order.

Documents follow one another in one stream of tokens per task, each ended by a
separator. Dynamic programming chooses where to cut the stream into windows: at
the end of a document, at the end of a sentence for a small price, or inside a very
long sentence for a larger one. It minimises padding plus those prices; a
monotone queue gives the best earlier cut in constant time. What remains at the
end of a task's stream is cut into windows whose sizes are powers of two, which
need no padding.

Null and empty texts consist of the separator alone. Repeated rows are packed
as often as they occur. Memory is bounded by a block of windows and the longest
document.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfunnel.llm.batches import split_rows, text_bytes

#: Prices, in tokens of padding, of a cut inside a document and inside a sentence.
SENTENCE_PRICE, TOKEN_PRICE = 4, 32
#: Sentences of more tokens may be cut inside, every so many tokens.
LONG_SENTENCE, STRIDE = 64, 16
#: Windows that one run of the dynamic programme covers.
BLOCK_WINDOWS = 256
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

_PLAIN = re.compile("[\t\n\r\x20-\x7e\xc0-\xff]*")
#: Words of letters alone that are tokenised as one text.
_JOINED = 1000
#: A word up to its last letter or digit, and the marks after that.
_STEM_MARKS = re.compile(r"(.*[^\W_])?(.*)")


class WordTokenizer:
    """Token ids of whole texts by a tokenizer that never joins characters
    across white space, nor letters or digits with the punctuation after them,
    so each distinct word is tokenised once.

    Texts with characters whose treatment depends on their surroundings, or
    with what could be a special token, go to the tokenizer whole. Beyond
    ``known_words`` it keeps those met again since it last forgot some.
    """

    def __init__(self, definition: str, known_words: int = 300_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.known_words = known_words
        self.words: dict[str, bytes] = {"": b""}
        self.met_again: set[str] = set()
        size = self.tokenizer.get_vocab_size()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.word_end = np.array([t.endswith("</w>") for t in tokens])
        self.sentence_end = np.array([t.removesuffix("</w>")[-1:] in (".", "!", "?") and t.endswith("</w>") for t in tokens])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [pack_ids(f"<{len(ids)}I", *ids) if len(ids := e.ids) < 32 else np.array(ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters alone, many tokenised as one text and parted
        where a token ends a word."""
        groups = [words[i : i + _JOINED] for i in range(0, len(words), _JOINED)]
        found: list[bytes] = []
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            ends = (4 * np.flatnonzero(self.word_end[ids]) + 4).tolist()
            raw = ids.tobytes()
            # A tokenizer that parts such words differently gets them one by one.
            found += map(raw.__getitem__, map(slice, [0, *ends], ends)) if len(ends) == len(group) else self._encode(group)
        return found

    def _learn(self, new: set[str]) -> None:
        bare = set(filter(str.isalnum, new))
        parts = [_STEM_MARKS.fullmatch(w).groups("") for w in new.difference(bare)]
        unknown = bare.union(chain.from_iterable(parts)).difference(self.words)
        letters = list(filter(str.isalpha, unknown))
        others = list(unknown.difference(letters))
        self.words.update(zip(letters, self._encode_letters(letters)))
        self.words.update(zip(others, self._encode(others)))
        self.words.update({stem + marks: self.words[stem] + self.words[marks] for stem, marks in parts})

    def __call__(self, texts: list[str]) -> list[bytes]:
        plain = [t.lower().split() if "<|" not in t and _PLAIN.fullmatch(t) else None for t in texts]
        present = set(chain.from_iterable(w for w in plain if w))
        new = present.difference(self.words)
        self.met_again.update(present.difference(new))
        if len(self.words) > self.known_words:
            self.words = {"": b""} | {w: self.words[w] for w in self.met_again}
            self.met_again.clear()
        self._learn(new)
        whole = iter(self._encode([t for t, w in zip(texts, plain) if w is None]))
        find = self.words.__getitem__
        return [next(whole) if w is None else b"".join(map(find, w)) for w in plain]


@cache
def _tokenizer(definition: str, known_words: int) -> WordTokenizer:
    """Kept by each Python worker, with the words it knows, from task to task."""
    return WordTokenizer(definition, known_words)


def choose_cuts(places: list[int], prices: list[int], window: int) -> tuple[list[int], list[int]]:
    """Cheapest way to reach each candidate cut.

    ``places`` ascend from 0 in steps of at most ``window``. Returns the total
    cost at each place, and the place that the window ending there starts from.
    """
    cost, origin = [0], [0]
    # cost + place never decides wrongly: both padding and place shift by the same amount.
    queue = deque([(0, 0, 0)])
    for j in range(1, len(places)):
        place = places[j]
        while queue[0][1] < place - window:
            queue.popleft()
        best, _, i = queue[0]
        total = best + window - place + prices[j]
        cost.append(total)
        origin.append(i)
        key = total + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, place, j))
    return cost, origin


def _candidates(ids: np.ndarray, document_ends: np.ndarray, sentence_end: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and the price of each."""
    price = np.zeros(len(ids) + 1, np.int64)
    price[1:][sentence_end[np.minimum(ids, len(sentence_end) - 1)]] = SENTENCE_PRICE
    free = np.zeros(len(ids) + 1, bool)
    free[0] = free[document_ends] = True
    places = np.flatnonzero(free | (price > 0))
    long = np.flatnonzero(np.diff(places) > min(LONG_SENTENCE, window))
    places = np.sort(np.concatenate([places, *(np.arange(places[i] + STRIDE, places[i + 1], STRIDE) for i in long)]))
    price = np.where(free[places], 0, np.where(price[places] > 0, SENTENCE_PRICE, TOKEN_PRICE))
    price[0] = 0
    return places, price


def pack(documents: DataFrame, definition: str, separator: int, window: int = 4096, known_words: int = 300_000) -> DataFrame:
    """Pack ``doc_id`` and ``text``. ``definition`` is the JSON text of a
    tokenizer that lower-cases texts, drops white space and splits words from the
    punctuation after them. Each Python worker remembers ``known_words`` words, of
    some 200 bytes each: more save time and cost memory.

    One row per piece of a document in a window: ``start`` is the number of
    the document's tokens before it, ``ids`` its tokens as little-endian 32-bit
    numbers, ``offset`` its place in the window ``sequence_id``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    end = np.array([separator], "<u4").tobytes()

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value, known_words)
        number = TaskContext.get().partitionId() << 36
        # Documents waiting to be packed: id, tokens packed before, tokens in all, the rest of them.
        waiting: list[tuple[int, int, int, bytes]] = []
        size = 0

        def write(last: bool) -> pa.RecordBatch:
            nonlocal number, waiting, size
            raw = b"".join(w[3] for w in waiting)
            ids = np.frombuffer(raw, "<u4")
            ends = np.cumsum([len(w[3]) // 4 for w in waiting])
            places, prices = _candidates(ids, ends, tokenizer.sentence_end, window)
            cost, origin = choose_cuts(places.tolist(), prices.tolist(), window)
            # The cheapest cut near the end; what follows it waits, or is cut without padding.
            low = int(np.searchsorted(places, len(ids) - window, side="right"))
            at = low + int(np.argmin(cost[low:])) if low < len(places) else len(places) - 1
            cuts = [int(places[at])]
            while at:
                at = origin[at]
                cuts.append(int(places[at]))
            cuts.reverse()
            while last and cuts[-1] < len(ids):
                cuts.append(cuts[-1] + (1 << (len(ids) - cuts[-1]).bit_length() - 1))
            packed = cuts[-1]
            starts = np.concatenate([[0], ends[:-1]])
            edges = np.unique(np.concatenate([cuts, starts[starts < packed], ends[ends < packed]]))
            first, past = edges[:-1], edges[1:]
            document, sequence = np.searchsorted(ends, first, side="right"), np.searchsorted(cuts, first, side="right") - 1
            columns = [
                [waiting[d][0] for d in document],
                [waiting[d][1] + a - int(starts[d]) for d, a in zip(document, first.tolist())],
                past - first,
                [raw[4 * a : 4 * b] for a, b in zip(first.tolist(), past.tolist())],
                [waiting[d][2] for d in document],
                number + sequence,
                first - np.array(cuts)[sequence],
            ]
            number += len(cuts) - 1
            rest = int(np.searchsorted(ends, packed, side="right"))
            kept = waiting[rest:]
            if kept and (cut := packed - int(starts[rest])) > 0:
                kept[0] = (kept[0][0], kept[0][1] + cut, kept[0][2], kept[0][3][4 * cut :])
            waiting, size = kept, len(ids) - packed
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)

        for batch in batches:
            _, offsets = text_bytes(batch.column(1))
            for i, j in split_rows(offsets, 1 << 20):
                texts = [t or "" for t in batch.column(1).slice(i, j - i).to_pylist()]
                for document, ids in zip(batch.column(0).slice(i, j - i).to_pylist(), tokenizer(texts)):
                    ids += end
                    waiting.append((document, 0, len(ids) // 4, ids))
                    size += len(ids) // 4
                if size >= BLOCK_WINDOWS * window:
                    yield write(False)
        if waiting:
            yield write(True)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(emit, PIECES)


def tokenizer_definition(path: str) -> str:
    """Text of a tokenizer file, read once where the job is planned."""
    return Path(path).read_text(encoding="utf-8")
