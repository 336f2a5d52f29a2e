"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is what links connect.

1. Every document gets a signature of 16-bit MinHash slots. Documents with the
   same set become one.
2. The signature is split into chunks of five slots. By the pigeonhole
   principle, two signatures that differ in fewer slots than twice the number
   of chunks have a chunk with at most one difference, and so agree on the
   other four slots. Each document is filed under every chunk without each of
   its slots in turn, which finds all such pairs.
3. Keys with one document are dropped. Documents filed together whose
   signatures are that close form families. Within a family whole sets are
   compared (see ``shingle_sets``).

At similarity 0.85, ten chunks miss a link with probability 2e-5, at 0.8 with
9e-4, and closer pairs far less. No step gathers a group in one task or writes
down all of its pairs.

Null texts and texts without words have an empty set and link with nothing.
Texts with fewer words than a shingle count as one shingle. Rows should have
different ids; repeated rows fall into one group. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfunnel.llm.components import connected_components, stored
from webfunnel.llm.shingle_sets import MIX, confirmed_groups, shingle_sets, spanning_links

CHUNK = 5
#: Members filed under one key up to which their signatures are compared; more
#: than that all join the family of the first, which only adds comparisons.
MANY = 2000


def _signatures(documents: DataFrame, width: int, slots: int) -> DataFrame:
    """Set size, identity of the set, and MinHash slots of every document: first
    the low bytes of all slots, then the high ones."""
    factors = np.random.default_rng(11).integers(1 << 31, size=(2, slots), dtype=np.uint32)
    factors[0] |= 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, identities, signatures = [], [], []
            for grams in shingle_sets(batch.column(1), width):
                sizes.append(len(grams))
                mixed = grams * MIX[10]
                identities.append(np.array([mixed.sum(), ((mixed ^ (mixed >> np.uint64(31))) * MIX[11]).sum()], np.uint64).tobytes())
                short = (grams >> np.uint64(32)).astype(np.uint32)
                lowest = np.full(slots, 0xFFFFFFFF, np.uint32)
                for part in range(0, len(short), 4096):
                    lowest = np.minimum(lowest, (short[part : part + 4096, None] * factors[0] + factors[1]).min(axis=0))
                signatures.append((lowest & 0xFFFF).astype(np.uint16).view(np.uint8).reshape(-1, 2).T.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(identities, pa.binary()), pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "identity", "slots"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, identity binary, slots binary")


def _filed(classes: DataFrame, chunks: int) -> DataFrame:
    """Each document under every chunk without each of its slots."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            low_high = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(batch.num_rows, 2, chunks, CHUNK).astype(np.uint64)
            terms = (low_high[:, 0] + (low_high[:, 1] << np.uint64(8))) * MIX[:CHUNK] + MIX[20 : 20 + CHUNK]
            # A slot's term is taken out of the sum of its chunk; the place of the gap is part of the key.
            keys = terms.sum(axis=2, dtype=np.uint64)[:, :, None] - terms
            keys = (keys ^ (keys >> np.uint64(30))) * MIX[30] + np.arange(chunks * CHUNK, dtype=np.uint64).reshape(chunks, CHUNK) * MIX[31]
            each = np.repeat(np.arange(batch.num_rows), chunks * CHUNK)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), batch.column(0).take(pa.array(each))], ["key", "doc_id"])

    return classes.select("doc_id", "slots").mapInArrow(file, "key long, doc_id long")


def _met(filed: DataFrame) -> DataFrame:
    """The rows whose key another row has too."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, met = None, False  # the last row so far, and whether the one before it has its key
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if last is not None:
                keys, ids = np.concatenate([last[0], keys]), np.concatenate([last[1], ids])
            same = np.concatenate([[met], keys[1:] == keys[:-1]])
            found = np.flatnonzero(same[:-1] | same[1:])
            yield pa.RecordBatch.from_arrays([pa.array(keys[found]), pa.array(ids[found])], ["key", "doc_id"])
            last, met = (keys[-1:].copy(), ids[-1:].copy()), bool(same[-1])
        if met:
            yield pa.RecordBatch.from_arrays([pa.array(last[0]), pa.array(last[1])], ["key", "doc_id"])

    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "key long, doc_id long")


def _family_links(filed: DataFrame, most_different: int) -> DataFrame:
    """Links among documents under the same key with close signatures."""
    many = MANY

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, ids, slots, crowded = None, np.empty(0, np.int64), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            members = batch.column(1).to_numpy()
            matrix = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(keys), -1)
            if open_key is not None:  # the last key of the batch before may go on
                keys, members, matrix = np.concatenate([np.full(len(ids), open_key), keys]), np.concatenate([ids, members]), np.concatenate([slots, matrix])
            edges = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            sizes = np.diff(edges)
            out: list[np.ndarray] = []
            pair = edges[:-1][(sizes == 2) & (edges[1:] < len(keys))]
            pair = pair[keys[pair] != crowded] if crowded is not None else pair
            pair = pair[(matrix[pair] != matrix[pair + 1]).sum(axis=1) <= most_different]
            out.append(np.column_stack([members[pair], members[pair + 1]]))
            rest = (sizes > 2) | ((sizes == 2) & (keys[edges[:-1]] == crowded)) if crowded is not None else sizes > 2
            for start, size in zip(edges[:-1][rest].tolist(), sizes[rest].tolist()):
                end = start + size
                last = end == len(keys)
                if size > many or keys[start] == crowded:
                    out.append(np.column_stack([np.full(size - 1, members[start]), members[start + 1 : end]]))
                    if last:
                        crowded = keys[start]
                elif not last:
                    part = matrix[start:end]
                    links = list(spanning_links(size, lambda i, rest: (part[rest] != part[i]).sum(axis=1) <= most_different))
                    out.append(members[start:end][np.array(links, int).reshape(-1, 2)])
            start = int(edges[-2])
            open_key = keys[start]
            if crowded is not None and open_key == crowded:
                ids, slots = members[start : start + 1], matrix[start : start + 1]
            else:
                ids, slots = members[start:], matrix[start:]
            found = np.concatenate(out)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
        if open_key is not None and len(ids) > 1:
            links = list(spanning_links(len(ids), lambda i, rest: (slots[rest] != slots[i]).sum(axis=1) <= most_different))
            found = ids[np.array(links, int).reshape(-1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, folder: str, width: int = 5, threshold: float = 0.8, chunks: int = 10) -> DataFrame:
    """Group of every document in ``doc_id`` and ``text``.

    Returns ``doc_id``, the size of its set ``n_shingles``, and
    ``component_id``, the smallest id that links reach from it. ``folder`` is a
    new folder in storage that the cluster shares.
    """
    exact = Fraction(threshold).limit_denominator(1000)
    signed = stored(_signatures(documents, width, chunks * CHUNK), f"{folder}/signatures")
    classes = signed.where("n_shingles > 0").groupBy("identity").agg(F.min("doc_id").alias("doc_id"), F.first("slots").alias("slots"), F.first("n_shingles").alias("n_shingles"))
    classes = stored(classes, f"{folder}/classes")
    # Most documents meet nobody, so slots, one byte of each, travel only with those that
    # do. They grow with the documents and are never broadcast.
    short = classes.select("doc_id", F.substring("slots", 1, chunks * CHUNK).alias("slots")).hint("merge")
    met = _met(_filed(classes, chunks)).join(short, "doc_id").select("key", "doc_id", "slots")
    families = connected_components(_family_links(met, 2 * chunks - 1), f"{folder}/families")

    groups = confirmed_groups(documents, families, classes, width, exact, folder)

    found = classes.select("identity", F.col("doc_id").alias("node")).join(groups, "node", "left").select("identity", F.coalesce("root", "node").alias("component"))
    return signed.join(found, "identity", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
