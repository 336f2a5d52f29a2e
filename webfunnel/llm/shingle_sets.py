"""Whole sets of word shingles, and the exact links between similar ones."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webfunnel.functions.key_bits import split_by_keys
from webfunnel.llm.batches import NOT_BLANK, split_rows, text_bytes, words
from webfunnel.llm.components import connected_components, stored

#: Shingles and documents in a block of a large family.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_000_000, 1500

_RANDOM = np.random.default_rng(7)
MIX = _RANDOM.integers(1 << 63, size=64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Distinct 64-bit shingle hashes of each text, ascending."""
    raw, offsets = text_bytes(texts)
    for i, j in split_rows(offsets):
        base = offsets[i]
        _, _, hashes, bounds = words(raw[base : offsets[j]], offsets[i : j + 1] - base, NOT_BLANK)
        grams = sum((hashes[n : len(hashes) - width + 1 + n] * MIX[n] for n in range(width)), np.uint64(0)) if len(hashes) >= width else hashes[:0]
        grams = grams ^ (grams >> np.uint64(29))
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= width:
                yield np.unique(grams[a : b - width + 1])
            elif b > a:  # all words as one shingle, told apart from longer ones
                yield np.array([(hashes[a:b] * MIX[: b - a]).sum() + np.uint64(b - a)], np.uint64)
            else:
                yield hashes[:0]


def spanning_links(count: int, near) -> Iterator[tuple[int, int]]:
    """Links that connect what ``near`` connects: ``near(i, others)`` tells
    which of ``others`` are close to ``i``. Whoever is linked is not looked at again."""
    rest = np.arange(count)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        root = reached[0]
        while reached and len(rest):
            close = near(reached.pop(), rest)
            found, rest = rest[close], rest[~close]
            reached.extend(found.tolist())
            yield from ((root, i) for i in found.tolist())


def _confirmed_links(members: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Links within each block pair ``part`` whose whole sets are similar enough."""

    def links(ids: list[int], sets: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(s) for s in sets])
        grams, dense = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        mark = np.zeros(len(grams), np.int32)
        view: dict = {"rest": np.arange(len(sets)), "grams": dense, "starts": starts}

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            if 2 * len(rest) < len(view["rest"]):  # look only at what is left
                view.update(rest=rest, grams=np.concatenate([dense[starts[r] : starts[r] + sizes[r]] for r in rest]), starts=np.cumsum(sizes[rest]) - sizes[rest])
            own = dense[starts[i] : starts[i] + sizes[i]]
            mark[own] = 1
            common = np.add.reduceat(mark[view["grams"]], view["starts"])[np.searchsorted(view["rest"], rest)]
            mark[own] = 0
            return common * threshold.denominator >= threshold.numerator * (sizes[i] + sizes[rest] - common)

        found = np.array(list(spanning_links(len(sets), near)), int).reshape(-1, 2)
        return np.array(ids, np.int64)[found]

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, sets = None, [], []
        for batch in batches:
            out = []
            for part, document, grams in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2), width)):
                if part != current:
                    if len(ids) > 1:
                        out.append(links(ids, sets))
                    current, ids, sets = part, [], []
                ids.append(document)
                sets.append(grams)
            if out:
                found = np.concatenate(out)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
        if len(ids) > 1:
            found = links(ids, sets)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    return members.repartition("part").sortWithinPartitions("part").select("part", "doc_id", "text").mapInArrow(confirm, "a long, b long")


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Number of blocks, called ``name``, that the ``rows`` of each family fill."""
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int")
    return rows.groupBy("family").agg(blocks.alias(name))


def _place(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def confirmed_groups(documents: DataFrame, families: DataFrame, sizes: DataFrame, width: int, threshold: Fraction, folder: str) -> DataFrame:
    """Smallest ``root`` that each ``node`` reaches by links of whole sets.

    ``families`` (``node``, ``root``) hold all candidates for a link, ``sizes``
    the ``n_shingles`` of each ``doc_id``. A large family is cut into blocks, and
    the family's first document joins every block, which mostly links all of
    them. Whoever is still apart from the family's largest group then meets every
    block. So nearly all texts are compared once, and no link is lost.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members = families.select(F.col("node").alias("doc_id"), F.col("root").alias("family")).join(sizes.select("doc_id", "n_shingles"), "doc_id")
    members = stored(members.join(_blocks(members, "blocks"), "family"), f"{folder}/members")
    # Only texts that may be in a family are shuffled.
    texts, _ = split_by_keys(texts, F.xxhash64("doc_id"), members, F.xxhash64("doc_id"))
    everywhere = (F.col("doc_id") == F.col("family")) & (F.col("blocks") > 1)
    own = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(_place("blocks")))
    first = members.select("doc_id", "family", F.explode(own).alias("block")).select("doc_id", F.concat_ws("-", "family", "block").alias("part"))
    links = stored(_confirmed_links(texts.join(first, "doc_id"), width, threshold), f"{folder}/links")
    groups = connected_components(links, f"{folder}/groups")

    cut = members.where("blocks > 1").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    cut = stored(cut, f"{folder}/cut")
    largest = cut.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    apart = cut.join(largest, "family").where("root <> largest").select("family", "doc_id", "n_shingles")
    if apart.isEmpty():
        return groups
    visits = _blocks(apart, "visits")
    guests = apart.join(visits, "family").join(cut.select("family", "blocks").distinct(), "family")
    guests = guests.select("doc_id", "family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), _place("visits").alias("visit"))
    hosts = cut.join(visits, "family").select("doc_id", "family", _place("blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("visits") - 1)).alias("visit"))
    second = guests.union(hosts).select("doc_id", F.concat_ws("-", "family", "block", "visit").alias("part")).distinct()
    more = _confirmed_links(texts.join(second, "doc_id"), width, threshold)
    return connected_components(links.union(more), f"{folder}/all-groups")
