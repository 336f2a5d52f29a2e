"""Approximate answers that stay cheap at scale.

Sketches are merged map-side and across partitions, so a hot entry page or
a hot date costs one sketch per task, not one task for all its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.operators.quality import stripped_pages
from webfunnel.operators.sessions import first_view_sessions


def approx_distinct_users_by_entry_page(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, lg_k: int = 14) -> DataFrame:
    """Sessions (exact) and distinct visitors (HyperLogLog estimate) per date
    and entry page of the tracked sessions. The HLL sketch keeps exact lists
    of hashed ids while they are few, so small counts come out exact; with
    ``lg_k`` = 14 the relative standard error of large counts is about 0.8%."""
    s = first_view_sessions(events, cfg).where(F.col("entry_page").isNotNull())
    # The session key is ``user-session_id``; the user is everything before
    # the last dash.
    user = F.regexp_extract(F.col("session_key"), r"^(.*)-[^-]*$", 1)
    return s.groupBy("event_date", "entry_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_k)).alias("users"),
    )


def approx_page_view_quantiles(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, accuracy: int = 10000) -> DataFrame:
    """Per date: sessions and the approximate 50th, 90th and 99th percentiles
    of page views per tracked session (Greenwald-Khanna summaries; rank error
    at most sessions / ``accuracy``; each result is a value that occurs)."""
    s = first_view_sessions(events, cfg).where(F.col("entry_page").isNotNull())
    q = F.percentile_approx("page_views", [0.5, 0.9, 0.99], accuracy)
    return s.groupBy("event_date").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "event_date",
        "sessions",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def approx_top_urls(events: DataFrame, share: float = 0.01, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Pages holding at least ``share`` of their date's page views.

    Each task keeps one frequent-items sketch per date, whose size depends on
    ``share`` alone, and only sketches are shuffled, never the distinct pages. A
    count is off by at most ``share`` / 20 of the date's views. Pages that much
    below the share may come out too; no page that reaches it is missed.
    """
    # The sketch errs by at most 3.5 / tracked of all views.
    tracked = 2 ** math.ceil(math.log2(20 * 3.5 / share))
    top = F.expr(f"approx_top_k(page, {math.ceil(2 / share)}, {tracked})")
    days = stripped_pages(events, cfg).groupBy("event_date").agg(F.count(F.lit(1)).alias("total_views"), top.alias("top"))
    return (
        days.select("event_date", "total_views", F.explode("top").alias("top"))
        .where(F.col("top.count") >= F.lit(0.95 * share) * F.col("total_views"))
        .select("event_date", F.col("top.item").alias("page"), F.col("top.count").alias("views"), "total_views")
    )
