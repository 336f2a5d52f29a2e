"""Stored summaries of single days, put together for any period.

A summary table is partitioned by ``shard``. Adding a day reads only that day's
events; adding it again replaces its partition, so nothing counts twice and the
order of the days doesn't matter. Reports then read the summaries alone.

* Page audiences: one theta sketch of the visitors per page and day. Sketches can
  be united over days and intersected between pages, which counts cannot.
* Visitor days: one row per visitor, session and order. Distinct sessions and
  orders are counted from rows, never gathered in a list, so that a cookie shared
  by many people is as safe as any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.functions.columns import strip_query
from webfunnel.operators.hits import exclude_user_prefix, flatten_hits, is_qualifying_purchase, is_tracking_hit, keep_events
from webfunnel.plans.daily import days_with_shards
from webfunnel.sources.partitions import create_table, finish_change, replace_partitions
from webfunnel.sources.shards import shard_for

#: Sketches hold up to 2^15 hashes: counts below are exact, above within about 2 %.
SKETCH_SIZE = 15


def add_days(
    events: DataFrame,
    summarise: Callable[[DataFrame, FunnelConfig], DataFrame],
    table: str,
    folder: str,
    first: dt.date,
    last: dt.date,
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> None:
    """Store ``summarise`` of every day in ``[first, last]`` that has a daily shard
    in the catalog table ``table``, created if missing. ``folder`` is new for each run."""
    spark = events.sparkSession
    shards = [shard_for(day) for day in days_with_shards(events, first, last)]
    rows = summarise(events.where(F.col("shard").isin(shards)), cfg)
    if not spark.catalog.tableExists(table):
        create_table(rows.limit(0), table, "shard", f"{folder}/table")
    finish_change(spark, table)
    replace_partitions(rows, table, "shard", shards, f"{folder}/rows")


def page_audiences(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sketch of the visitors who viewed each page, per shard and date. Views
    without a URL or a visitor are left out."""
    views = flatten_hits(keep_events(events, [cfg.page_view_event]), cfg, {"visitor": F.col("user_pseudo_id")})
    views = views.where(F.col("page_location").isNotNull() & F.col("visitor").isNotNull())
    return views.groupBy("shard", "event_date", strip_query("page_location").alias("page")).agg(
        F.theta_sketch_agg("visitor", SKETCH_SIZE).alias("visitors")
    )


def page_audience_overlap(audiences: DataFrame, period: Column, share: float = 0.01) -> DataFrame:
    """Estimated visitors that two pages have in common, per ``period`` of the
    stored days: for every pair of pages that each reach ``share`` of all visitors.

    Pages up to 5 % below the share are let in, so that an estimate never hides a
    page that reaches it. Only these few pages are paired.
    """
    days = audiences.withColumn("period", period)
    united = F.theta_union_agg("visitors", SKETCH_SIZE)
    pages = days.groupBy("period", "page").agg(united.alias("visitors"))
    everyone = days.groupBy("period").agg(F.theta_sketch_estimate(united).alias("everyone"))
    reached = F.theta_sketch_estimate("visitors")
    pages = pages.join(everyone, "period").where(reached >= 0.95 * share * F.col("everyone")).drop("everyone")
    a, b = pages.alias("a"), pages.alias("b")
    return a.join(b, (F.col("a.period") == F.col("b.period")) & (F.col("a.page") < F.col("b.page"))).select(
        F.col("a.period").alias("period"),
        F.col("a.page").alias("page_a"),
        F.col("b.page").alias("page_b"),
        F.theta_sketch_estimate("a.visitors").alias("visitors_a"),
        F.theta_sketch_estimate("b.visitors").alias("visitors_b"),
        F.theta_sketch_estimate(F.theta_intersection("a.visitors", "b.visitors")).alias("common_visitors"),
    )


def _latest(value: str, when: Column) -> Column:
    """Value of the latest row that meets ``when``, with its time; the greatest at a tie."""
    return F.max(F.when(when & F.col(value).isNotNull(), F.struct("event_timestamp", F.col(value).alias("value"))))


def visitor_days(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each visitor did per shard, session and order. Hits other than
    qualifying purchases have no order. Internal testers are left out."""
    raw = {"user_pseudo_id": F.col("user_pseudo_id"), "user_id": F.col("user_id"), "revenue": F.col("ecommerce.purchase_revenue")}
    hits = flatten_hits(exclude_user_prefix(events, cfg), cfg, raw)
    hits = hits.withColumn("order_id", F.when(is_qualifying_purchase(cfg), F.col("transaction_id")))
    return hits.groupBy("shard", "user_pseudo_id", "session_key", "order_id").agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        _latest("user_id", F.lit(True)).alias("signed_in"),
        _latest("id_tracking", is_tracking_hit(cfg)).alias("tracked"),
        F.max("revenue").alias("revenue"),
    )


def visitor_profiles(days: DataFrame) -> DataFrame:
    """One row per visitor over all stored ``visitor_days``. An order counts once,
    with its greatest revenue, however often and on whichever day it was sent."""
    orders = days.where(F.col("order_id").isNotNull()).groupBy("user_pseudo_id", "order_id").agg(F.max("revenue").alias("revenue"))
    bought = orders.groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    seen = days.groupBy("user_pseudo_id").agg(
        F.max("signed_in").alias("signed_in"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("session_key").alias("sessions"),
        F.max("tracked").alias("tracked"),
    )
    return seen.join(bought, "user_pseudo_id", "left").select(
        "user_pseudo_id",
        F.col("signed_in.value").alias("user_id"),
        "first_seen",
        "last_seen",
        "sessions",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.col("tracked.value").alias("last_id_tracking"),
    )
