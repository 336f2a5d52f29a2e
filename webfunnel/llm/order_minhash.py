"""Document fingerprints that reflect edit distance, by Order MinHash.

A text is a sequence of word pairs. Equal pairs are numbered by occurrence, so
that repeating a passage changes the fingerprint. A hash of pair and number
sends each to one of 64 sketches; a sketch takes the two with the smallest
hashes, puts them back in text order and hashes the result. Two fingerprints
agree on a sketch if the same pairs were chosen and stand in the same order.

Everything is a built-in function on arrays within a row: nothing is shuffled.
Texts without words, null ones included, have an empty fingerprint; two of
those are alike, one of those and another text are not. The last word of a text
also counts as a pair with nothing, so single words have a fingerprint too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A number holds a 39-bit hash above a 24-bit position; the first bits of the
#: hash name the sketch.
POSITION_BITS, HASH_BITS, SKETCH_BITS = 24, 39, 6
#: Hexadecimal digits of one sketch in the fingerprint.
DIGITS = 8


def _hash(*parts: Column) -> Column:
    return F.xxhash64(*parts).bitwiseAND((1 << HASH_BITS) - 1)


def _pack(value: Column, position: Column) -> Column:
    return F.shiftleft(value, POSITION_BITS).bitwiseOR(position)


def _upper(x: Column, bits: int = POSITION_BITS) -> Column:
    return F.shiftright(x, bits)


def _position(x: Column) -> Column:
    return x.bitwiseAND((1 << POSITION_BITS) - 1)


def _occurrence(pairs: str, x: Column, i: Column) -> Column:
    """How many equal pairs stand before place ``i`` of a sorted array, found
    by halving steps."""
    same = lambda back: (i >= back) & (_upper(F.get(pairs, i - back)) == _upper(x))
    steps = F.array(*(F.lit(1 << n) for n in reversed(range(POSITION_BITS))))
    count = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n))
    return F.when(same(F.lit(1)), count).otherwise(0)


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint of column ``text`` in a new column ``name``."""
    kept = [F.col(f"`{c}`") for c in rows.columns]
    words, pairs, chosen = f"{name}.words", f"{name}.pairs", f"{name}.chosen"
    split = F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5), " ")
    rows = rows.select(*kept, F.array_remove(split, "").alias(words))
    hashes = F.zip_with(f"`{words}`", F.slice(f"`{words}`", F.lit(2), F.greatest(F.size(f"`{words}`"), F.lit(1))), lambda a, b: _hash(a, b))
    place = lambda x, i: _pack(x, F.least(i, F.lit((1 << POSITION_BITS) - 1)).cast("long"))
    rows = rows.select(*kept, F.sort_array(F.transform(hashes, place)).alias(pairs))
    numbered = F.transform(f"`{pairs}`", lambda x, i: _pack(_hash(_upper(x), _occurrence(f"`{pairs}`", x, i)), _position(x)))
    rows = rows.select(*kept, F.sort_array(numbered).alias(chosen))
    sketch = lambda x: _upper(x, POSITION_BITS + HASH_BITS - SKETCH_BITS)

    def starts(x: Column, i: Column) -> Column:
        """The smallest hash of its sketch."""
        return (i == 0) | (sketch(F.get(f"`{chosen}`", i - 1)) != sketch(x))

    def digits(x: Column, i: Column) -> Column:
        following = F.get(f"`{chosen}`", i + 1)
        second = F.when(sketch(following) == sketch(x), following)
        ordered = F.when(_position(x) <= _position(second), F.xxhash64(_upper(x), _upper(second))).otherwise(F.xxhash64(_upper(second), _upper(x)))
        value = F.shiftleft(sketch(x), 4 * DIGITS - SKETCH_BITS).bitwiseOR(ordered.bitwiseAND((1 << 4 * DIGITS - SKETCH_BITS) - 1))
        return F.when(starts(x, i), F.lpad(F.lower(F.hex(value)), DIGITS, "0"))

    sketches = F.transform(f"`{chosen}`", digits)
    return rows.select(*kept, F.array_join(sketches, "").alias(name))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of sketches, from 0 to 1, on which two fingerprints agree."""

    def sketches(fingerprint: Column | str) -> Column:
        return F.regexp_extract_all(fingerprint, F.lit(f"(.{{{DIGITS}}})"), F.lit(1))

    names = lambda x: F.transform(sketches(x), lambda s: F.shiftright(F.conv(s, 16, 10).cast("long"), 4 * DIGITS - SKETCH_BITS))
    both = F.size(F.array_union(names(a), names(b)))
    return F.when(both == 0, 1.0).otherwise(F.size(F.array_intersect(sketches(a), sketches(b))) / both)
