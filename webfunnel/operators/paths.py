"""Navigation paths: page-to-page flow and frequent sequences.

Both start from the page views of each session-day in time order. Ordering
within a session-day is the one place that needs all of a session's views
together; it is done on narrow rows (key, time, page) with a window, after
which everything is aggregated with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.operators.quality import stripped_pages

DAY_KEYS = ["session_key", "event_date"]


def _ordered_views(events: DataFrame, cfg: FunnelConfig) -> DataFrame:
    views = stripped_pages(events, cfg).where(F.col("session_key").isNotNull())
    # Equal timestamps are ordered by page so the order is reproducible.
    w = Window.partitionBy(*DAY_KEYS).orderBy("event_timestamp", "page")
    return views.select(
        *DAY_KEYS,
        "page",
        F.lead("page", 1).over(w).alias("next_page"),
        F.lead("page", 2).over(w).alias("third_page"),
    )


def transition_edges(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Weighted edges ``(src, dst, weight)``: how often view ``dst`` directly
    follows view ``src`` within a session-day."""
    return (
        _ordered_views(events, cfg)
        .where(F.col("next_page").isNotNull())
        .groupBy(F.col("page").alias("src"), F.col("next_page").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def page_transition_rank(
    events: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 400,
    steps_per_check: int = 10,
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """PageRank of the page transition graph by power iteration on
    DataFrames; pages without out-edges spread their rank evenly.

    Rank leaving pages without out-edges is routed through a virtual sink
    node: those pages send all their rank to the sink, and the sink sends
    its rank, one step later and damped like any other flow, evenly to every
    page. The fixed point is the same, and each step becomes a single join
    of the ranks with a static edge list plus one aggregate, so steps chain
    lazily without the plan growing faster than linearly. The edge list is
    linear in pages and transitions (never pages squared). Every
    ``steps_per_check`` steps the ranks are written with a reliable
    ``checkpoint()`` in ``spark.checkpoint.dir``, which cuts the lineage,
    and the L1 change is tested with one scalar.
    """
    views = stripped_pages(events, cfg).where(F.col("session_key").isNotNull())
    nodes = views.select("page").distinct().withColumn("sink", F.lit(False)).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("rank"), F.lit(0).cast("long").alias("in_links"))
    edges = transition_edges(events, cfg).checkpoint()
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    page_edges = edges.join(out, "src").select(
        F.col("src").alias("page"),
        F.lit(False).alias("sink"),
        F.col("dst").alias("to_page"),
        F.lit(False).alias("to_sink"),
        (F.lit(damping) * F.col("weight") / F.col("out_weight")).alias("p"),
    )
    to_sink = nodes.join(out.select(F.col("src").alias("page")), "page", "left_anti").select(
        "page", "sink", F.lit("").alias("to_page"), F.lit(True).alias("to_sink"), F.lit(1.0).alias("p")
    )
    from_sink = nodes.select(
        F.lit("").alias("page"),
        F.lit(True).alias("sink"),
        F.col("page").alias("to_page"),
        F.lit(False).alias("to_sink"),
        F.lit(damping / n).alias("p"),
    )
    graph = page_edges.unionByName(to_sink).unionByName(from_sink).checkpoint()
    all_nodes = nodes.unionByName(
        nodes.limit(1).select(F.lit("").alias("page"), F.lit(True).alias("sink"))
    ).checkpoint()
    base = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        flow = (
            ranks.join(graph, ["page", "sink"])
            .groupBy(F.col("to_page").alias("page"), F.col("to_sink").alias("sink"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        )
        return all_nodes.join(flow, ["page", "sink"], "left").select(
            "page",
            "sink",
            (
                F.when(F.col("sink"), F.lit(0.0)).otherwise(F.lit(base))
                + F.coalesce(F.col("inflow"), F.lit(0.0))
            ).alias("rank"),
        )

    ranks = all_nodes.withColumn("rank", F.when(F.col("sink"), F.lit(0.0)).otherwise(F.lit(1.0 / n)))
    done = 0
    while done < max_iter:
        previous = ranks
        for _ in range(steps_per_check):
            ranks = step(ranks)
        done += steps_per_check
        ranks = ranks.checkpoint()
        delta = (
            ranks.join(previous.withColumnRenamed("rank", "old"), ["page", "sink"])
            .agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d"))
            .first()["d"]
        )
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"page ranks still change by {delta} after {done} steps; allow more steps or lower the damping")
    final = ranks.where(~F.col("sink"))
    in_links = edges.groupBy(F.col("dst").alias("page")).agg(F.count_distinct("src").alias("in_links"))
    return final.join(in_links, "page", "left").select(
        "page", "rank", F.coalesce(F.col("in_links"), F.lit(0)).cast("long").alias("in_links")
    )


def frequent_page_triples(events: DataFrame, min_support: int = 20, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Triples of consecutive page views and the number of session-days
    containing each at least once, keeping those with ``min_support`` or more.
    Repeats inside one session-day are removed per (session-day, triple)
    before counting, a distinct that Spark combines map-side."""
    triples = _ordered_views(events, cfg).where(F.col("third_page").isNotNull())
    return (
        triples.select(
            *DAY_KEYS,
            F.col("page").alias("page_1"),
            F.col("next_page").alias("page_2"),
            F.col("third_page").alias("page_3"),
        )
        .distinct()
        .groupBy("page_1", "page_2", "page_3")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_support)
    )
