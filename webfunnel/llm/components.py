"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path`` and read back: later jobs neither compute
    them again nor depend on the executors that did."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _nearest(edges: DataFrame) -> DataFrame:
    """Every ``a`` with the smallest node next to it, itself included."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest node ``root`` that each ``node`` of ``edges`` (``a``, ``b``)
    reaches.

    Alternates two steps until nothing changes: link every larger neighbour of
    a node to the smallest one, then every smaller neighbour. Both are grouped
    minima and joins, so no node's neighbours are gathered anywhere. Rounds grow
    with the logarithm of a component's size. ``folder`` must be new.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    state, turn = None, 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        small = large.join(_nearest(large), "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        turn += 1
        edges = stored(small.select("e.a", "e.b").where("a <> b").distinct(), f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
