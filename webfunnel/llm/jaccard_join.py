"""Similarity join of documents on their sets of word shingles, exact, by prefixes
of token combinations.

Two documents are linked when the Jaccard similarity of their sets reaches a
threshold; a component is what links connect.

1. Documents with the same set become one.
2. All sets are put in one order: first the quarter of the shingles with the
   smallest hashes, rare ones before frequent ones, then the others. If two sets
   of similarity t or more lose their common part from a prefix of one of them,
   more than (1 - t) of that set is gone. So a prefix just longer than that
   always keeps a common shingle.
3. A rare shingle of the prefix is indexed alone. Frequent ones are dealt to
   classes, and every two of a class are indexed together, which few documents
   share by chance. As a class can lose all but one of its shingles before its
   pairs are gone, the prefix is extended by one shingle a class. The number of
   classes follows the size of the set, so that each keeps few shingles; where a
   similar set may have fewer classes, a set is indexed for these as well.
4. Documents that meet in the index form families, unless their sizes or the
   parities of their shingles, as bits, already prove them too different. Within
   a family whole sets are compared (see ``shingle_sets``).

A shingle that only one document has is never indexed, so most documents, whose
prefix consists of such, end there. No step gathers a group in one task or writes
down all of its pairs.

Null texts and texts without words have an empty set and link with nothing.
Texts with fewer words than a shingle count as one shingle. Rows should have
different ids; repeated rows fall into one component. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfunnel.llm.components import connected_components, stored
from webfunnel.llm.shingle_sets import MIX, confirmed_groups, shingle_sets, spanning_links

#: Documents that hold a shingle from which on it counts as frequent.
FREQUENT = 32
#: Shingles with hashes below this are ordered by frequency and come first.
COUNTED = 1 << 62
#: Bits that hold the parities of a set's shingles.
PARITIES = 1024
#: Documents under one key up to which each is compared with others; beyond that
#: all join one family, which only adds comparisons.
MANY = 1000


def _smallest(size: int, threshold: Fraction) -> int:
    """Shingles that a set shares at least with any set similar enough to it."""
    return -(-size * threshold.numerator // threshold.denominator)


def _classes(level: int) -> int:
    """Classes of frequent shingles in sets of under 2**level shingles. Small
    sets have none: all their shingles are indexed alone."""
    return 1 << level - 5 if level > 6 else 0


def _sets(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Size, identity and parities of every document's set, how many of its
    shingles are ordered by frequency (``counted``), and all that its prefix may need."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, identities, parities, counted, tokens = [], [], [], [], []
            for grams in shingle_sets(batch.column(1), width):
                size = len(grams)
                mixed = grams * MIX[10]
                mixed ^= mixed >> np.uint64(31)
                odd = np.bincount((mixed >> np.uint64(7)).astype(np.int64) % PARITIES, minlength=PARITIES) & 1
                # Hashes ascend, so those ordered by frequency come first.
                first = int(np.searchsorted(grams, np.uint64(COUNTED)))
                longest = size - _smallest(size, threshold) + 1 + _classes(size.bit_length())
                sizes.append(size)
                identities.append(np.array([mixed.sum(), (mixed * MIX[11]).sum()], np.uint64).tobytes())
                parities.append(np.packbits(odd.astype(bool)).tobytes())
                counted.append(first)
                tokens.append(grams[: max(first, longest)].view(np.int64))
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, tokens)], dtype=np.int32), np.concatenate([*tokens, np.empty(0, np.int64)]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(identities, pa.binary()), pa.array(parities, pa.binary()), pa.array(counted, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "identity", "parities", "counted", "tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "doc_id long, n_shingles long, identity binary, parities binary, counted long, tokens array<long>")


def _hash(*parts: int) -> int:
    """Signed 64-bit number for an index key."""
    return int.from_bytes(blake2b(repr(parts).encode(), digest_size=8).digest(), signed=True)


def prefix_combinations(size: int, counted: int, tokens: dict[int, int], threshold: Fraction) -> set[int]:
    """Index keys of a set of ``size`` shingles. ``tokens`` has, for each shingle
    that may stand in its prefix, the number of documents that hold it; those of
    the ``counted`` ones that no other document holds are left out."""
    ordered = sorted((0, n, t) if 0 <= t < COUNTED else (1, t % (1 << 64), t) for t, n in tokens.items())
    alone = counted - sum(o[0] == 0 for o in ordered)
    keys = set()
    for level in {size.bit_length(), _smallest(size, threshold).bit_length()}:
        need = size - _smallest(size, threshold) + 1 - alone
        classes: dict[int, list[int]] = {}
        for *_, token in ordered:
            if need <= 0:
                break
            if tokens[token] < FREQUENT or not _classes(level):
                keys.add(_hash(level, token))
                need -= 1
            else:
                group = classes.setdefault(token % _classes(level), [])
                need -= bool(group)
                group.append(token)
        for group in classes.values():
            keys.update(_hash(level, *pair) for pair in combinations(sorted(group), 2))
    return keys


def _indexed(sets: DataFrame, folder: str, threshold: Fraction) -> DataFrame:
    """Each document of ``sets`` under all its index keys."""
    held = sets.select("doc_id", F.explode("tokens").alias("token"))
    shared = stored(held.groupBy("token").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/shared")
    # Both sides grow with the documents, so neither is broadcast. A shingle beyond the
    # counted ones keeps its place in the order even if nobody else indexes it.
    known = held.join(shared.hint("merge"), "token", "left").where(F.col("n").isNotNull() | ~F.col("token").between(0, COUNTED - 1))
    tokens = known.groupBy("doc_id").agg(F.collect_list(F.struct("token", F.coalesce("n", F.lit(1)).alias("n"))).alias("tokens"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                keys = [list(prefix_combinations(size, counted, {t["token"]: t["n"] for t in found}, threshold)) for size, counted, found in zip(*(part.column(i).to_pylist() for i in (1, 2, 3)))]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "keys"])

    keys = sets.select("doc_id", "n_shingles", "counted").join(tokens, "doc_id").select("doc_id", "n_shingles", "counted", "tokens").mapInArrow(index, "doc_id long, keys array<long>")
    return keys.select("doc_id", F.explode("keys").alias("key"))


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by their first column, cut only where it changes."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            keys = batch.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield batch.slice(0, cut)
            rest = batch.slice(cut)
    if rest is not None:
        yield rest


def _possible_links(met: DataFrame, threshold: Fraction) -> DataFrame:
    """Links that connect documents of one ``key``, leaving out pairs that their
    sizes or parities prove too different."""
    near, far = threshold.numerator, threshold.denominator

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            keys, ids, sizes = (batch.column(i).to_numpy() for i in range(3))
            bits = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(len(keys), -1)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            found = []
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):

                def alike(i: int, rest: np.ndarray) -> np.ndarray:
                    size, others = sizes[start + i], sizes[start + rest]
                    different = np.bitwise_count(bits[start + rest] ^ bits[start + i]).sum(axis=1, dtype=np.int64)
                    return (different * (far + near) <= (far - near) * (size + others)) & (np.minimum(size, others) * far >= np.maximum(size, others) * near)

                found += [(start + a, start + b) for a, b in spanning_links(end - start, alike)]
            pairs = ids[np.array(found, np.int64).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return met.repartition("key").sortWithinPartitions("key").select("key", "doc_id", "n_shingles", "parities").mapInArrow(link, "a long, b long")


def similar_documents(documents: DataFrame, folder: str, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Component of every document in ``doc_id`` and ``text``.

    Returns ``doc_id``, the size of its set ``n_shingles``, and
    ``component_id``, the smallest id that links reach from it. ``folder`` is a
    new folder in storage that the cluster shares. ``threshold`` is 0.5 at least.
    """
    exact = Fraction(threshold).limit_denominator(1000)
    if not 0.5 <= exact <= 1:
        raise ValueError("the threshold lies between 0.5 and 1")
    sets = stored(_sets(documents, width, exact), f"{folder}/sets")
    classes = stored(sets.where("n_shingles > 0").groupBy("identity").agg(F.min("doc_id").alias("doc_id")), f"{folder}/classes")
    first = stored(sets.drop("identity").join(classes.select("doc_id").hint("merge"), "doc_id", "left_semi"), f"{folder}/first")

    index = stored(_indexed(first, folder, exact), f"{folder}/index")
    counted = index.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    met = stored(index.join(stored(counted, f"{folder}/keys"), "key"), f"{folder}/met")
    crowded = met.where(F.col("n") > MANY).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    few = met.where(F.col("n") <= MANY).join(first.select("doc_id", "n_shingles", "parities"), "doc_id")
    families = connected_components(_possible_links(few, exact).union(crowded), f"{folder}/families")
    groups = confirmed_groups(documents, families, first, width, exact, folder)

    found = classes.select("identity", F.col("doc_id").alias("node")).join(groups, "node", "left").select("identity", F.coalesce("root", "node").alias("component"))
    return sets.select("doc_id", "n_shingles", "identity").join(found, "identity", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
