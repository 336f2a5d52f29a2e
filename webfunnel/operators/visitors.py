"""Visitors over several sessions and pages within them: retention, campaign
credit for orders, and how pages hold their visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.functions.columns import half_up, local_date, strip_query
from webfunnel.operators.hits import flatten_hits, is_qualifying_purchase, is_tracking_hit, keep_events
from webfunnel.operators.sessions import DAY_KEYS, keyed_hits

DAY_MICROS = 86_400_000_000


def visitor_retention(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """For the visitors who first came on a day, how many have a hit on each
    later day up to the newest of the export, days without any included.

    Days are local ones, so hits filed late count where they belong. A visitor
    is reduced to the days of its visits before those are put together.
    """
    day = local_date("event_timestamp", cfg.local_time_zone)
    last = events.agg(F.max(day)).first()[0]
    days = events.where(F.col("user_pseudo_id").isNotNull()).groupBy("user_pseudo_id", day.alias("day")).agg(
        F.bool_or(F.col("event_name") == "first_visit").alias("first")
    )
    visitors = days.groupBy("user_pseudo_id").agg(
        F.min(F.when(F.col("first"), F.col("day"))).alias("cohort_date"), F.collect_set("day").alias("days")
    )
    number = F.date_diff("day", "cohort_date").cast("int")
    seen = (
        visitors.where(F.col("cohort_date").isNotNull())
        .select("cohort_date", F.explode("days").alias("day"))
        .groupBy("cohort_date", number.alias("day_number"))
        .agg(F.count(F.lit(1)).alias("returned"))
    )
    cohorts = seen.where("day_number = 0").select("cohort_date", F.col("returned").alias("visitors"))
    numbers = F.sequence(F.lit(0), F.date_diff(F.lit(last).cast("date"), "cohort_date"))
    grid = cohorts.select("*", F.explode(numbers).alias("day_number"))
    returned = F.coalesce("returned", F.lit(0))
    return grid.join(seen, ["cohort_date", "day_number"], "left").select(
        "cohort_date",
        "day_number",
        "visitors",
        returned.alias("returned"),
        half_up(F.lit(100) * returned, F.col("visitors"), 2).alias("retention"),
    )


def order_campaign_attribution(
    orders: DataFrame, events: DataFrame, lookback_days: int = 7, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """First and last campaign that touched each order's visitor in the
    ``lookback_days`` before it, in any session.

    ``orders`` is the export restricted to the days of the orders, ``events``
    to those of the touches. Instead of pairing orders with touches, running
    counts over a visitor's touches are read at both ends of each order's
    period. A visitor's time is cut into periods, with every touch in the two
    that may look back to it, so a shared cookie is spread over tasks.
    """
    span = lookback_days * DAY_MICROS
    period = F.floor(F.col("event_timestamp") / F.lit(max(span, DAY_MICROS)))
    user = {"user_pseudo_id": F.col("user_pseudo_id")}
    touches = (
        flatten_hits(keep_events(events, [cfg.tracking_event]), cfg, user)
        .where(is_tracking_hit(cfg) & F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", "event_timestamp", "id_tracking")
        .distinct()
    )
    bought = (
        flatten_hits(keep_events(orders, [cfg.purchase_event]), cfg, user | {"revenue": F.col("ecommerce.purchase_revenue")})
        .where(is_qualifying_purchase(cfg) & F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id", "transaction_id")
        .agg(F.min("event_timestamp").alias("event_timestamp"), F.max("revenue").alias("revenue"))
    )
    touch_rows = touches.select(
        "user_pseudo_id",
        F.explode(F.array(period, period + 1)).alias("period"),
        F.col("event_timestamp").alias("at"),
        F.struct("event_timestamp", "id_tracking").alias("touch"),
    )
    # The lower end lies just before the period looked back on.
    ends = F.array(F.col("event_timestamp") - F.lit(span + 1), F.col("event_timestamp"))
    order_rows = bought.select("user_pseudo_id", period.alias("period"), F.struct("transaction_id", "event_timestamp", "revenue").alias("order"), F.explode(ends).alias("at"))
    place = Window.partitionBy("user_pseudo_id", "period")
    until = place.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    after = place.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    read = (
        touch_rows.unionByName(order_rows, allowMissingColumns=True)
        .select("*", F.count("touch").over(until).alias("count"), F.max("touch").over(until).alias("last"), F.min("touch").over(after).alias("next"))
        .where(F.col("order").isNotNull())
    )
    upper = F.col("at") == F.col("order.event_timestamp")
    found = read.groupBy("user_pseudo_id", "order").agg(
        F.sum(F.when(upper, F.col("count")).otherwise(-F.col("count"))).alias("touches"),
        F.max(F.when(~upper, F.col("next.id_tracking"))).alias("first"),
        F.max(F.when(upper, F.col("last.id_tracking"))).alias("last"),
    )
    return found.select(
        "user_pseudo_id",
        "order.transaction_id",
        F.col("order.event_timestamp").alias("order_time"),
        "order.revenue",
        "touches",
        F.when(F.col("touches") > 0, F.col("first")).alias("first_id_tracking"),
        F.when(F.col("touches") > 0, F.col("last")).alias("last_id_tracking"),
    )


def page_performance(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Views, sessions, entrances, exits and seconds on page, per date and page
    without its query string. Views at the same time are taken in page order."""
    views = (
        keyed_hits(events, cfg, [cfg.page_view_event])
        .where(F.col("page_location").isNotNull())
        .select(*DAY_KEYS, "event_timestamp", strip_query("page_location").alias("page"))
    )
    in_order = Window.partitionBy(*DAY_KEYS).orderBy("event_timestamp", "page")
    steps = views.select(
        "*",
        (F.lead("event_timestamp").over(in_order) - F.col("event_timestamp")).alias("stay"),
        (F.row_number().over(in_order) == 1).alias("entrance"),
    )
    # Grouped by session first, on the exchange that the window used.
    per_session = steps.groupBy(*DAY_KEYS, "page").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_if("entrance").alias("entrances"),
        F.count_if(F.col("stay").isNull()).alias("exits"),
        F.sum("stay").alias("stay"),
        F.count("stay").alias("stays"),
    )
    sessions, exits = F.count(F.lit(1)), F.sum("exits")
    return per_session.groupBy("event_date", "page").agg(
        F.sum("views").alias("views"),
        sessions.alias("sessions"),
        F.sum("entrances").alias("entrances"),
        exits.alias("exits"),
        half_up(F.lit(100) * exits, sessions, 2).alias("exit_rate"),
        (F.sum("stay") / F.nullif(F.sum("stays"), F.lit(0)) / F.lit(1e6)).alias("average_seconds"),
    )
