"""Arrow helpers shared by the text operators: batches of bounded size and
numpy views of their UTF-8 bytes."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that one step inside a task works on at a time.
SLICE_BYTES = 2 << 20


#: Hands the C library's free memory back to the system, where it can.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows, and the offsets where rows begin and end. A
    null row is empty.

    Called once a batch, so here the worker also gives back the memory of
    earlier batches and earlier jobs, which Arrow and the C library would keep.
    """
    pa.default_memory_pool().release_unused()
    _trim(0)
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def split_rows(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``most`` bytes each; a longer row stands alone."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield start, end
        start = end


_PRIME = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(1).integers(1 << 63, size=256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... unsigned values, modulo 2**64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes, equal for equal bytes. Running sums
    of bytes times powers of an odd number serve spans of any length."""
    forward = _powers(_PRIME, len(raw))
    sums = running_sums(_BYTE_VALUES[raw] * forward[:-1])
    backward = _powers(pow(_PRIME, -1, 1 << 64), len(raw))
    return (sums[ends] - sums[starts]) * backward[starts]


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true values starts and ends."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return edges[::2], edges[1::2]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def words(raw: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, A-Z taken as a-z, and where rows begin
    and end among the words. ``in_word`` tells for each byte if words hold it."""
    inside = in_word[raw]
    starts, ends = runs(inside)
    # A word that runs on into the next row is cut there.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(raw))])
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return starts, ends, span_hashes(_LOWER[raw], starts, ends), np.searchsorted(starts, offsets)


#: Bytes of words between white space.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
