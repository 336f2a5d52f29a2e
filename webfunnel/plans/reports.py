"""The two daily reports, end to end.

Landing-page report: sessions by key, entered through ``session_start``;
groups by entry page, date, line, sub-line and tracking id; converted counts
pooled over all dates read (so reading one shard per run is what keeps the
rates per day); only groups that converted and exceed the threshold remain.
The report is therefore biased towards converting groups, as designed.

First-view report: tracked session-days grouped by their first in-scope page,
line, sub-line, page type, tracking id, tracking page and intent.

Each plan is one scan of the shards given, one session-level aggregate and
one group-level aggregate; nothing is cached or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.operators.rollups import (
    FIRST_VIEW_DIMS,
    LANDING_CONVERSION_DIMS,
    LANDING_DIMS,
    funnel_rollup,
    min_support,
    order_report,
    rate,
)
from webfunnel.operators.sessions import first_view_sessions, landing_sessions
from webfunnel.schema import FIRST_VIEW_ONLY_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA
from webfunnel.functions.columns import half_up


def landing_report_from_sessions(sessions: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Landing report rows from a landing session table.

    Traffic and conversion come from one aggregate per (entry page, date,
    line, sub-line, tracking id) that also carries the converted sessions'
    partial statistics; the dateless conversion figures are then pooled over
    dates with a window on the four other dimensions. That window runs over
    report groups (a small table), so the sessions are folded and shuffled
    once instead of once per rollup, and the join of the two rollups becomes
    a filter: a group needs a conversion somewhere in its dateless group.
    """
    known = sessions.where(F.col("entry_page").isNotNull() & F.col("id_tracking").isNotNull())
    conv = F.col("is_converted")
    conv_pv = F.when(conv, F.col("page_views"))
    groups = known.groupBy(*LANDING_DIMS).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if("is_user_logged").alias("logged_sessions"),
        F.count_if("is_progressed").alias("progressed_sessions"),
        F.sum("page_views").alias("pv_sum"),
        F.count("page_views").alias("pv_n"),
        F.count_if(conv).alias("conv_n"),
        F.count_if(conv & F.col("is_user_logged")).alias("conv_logged"),
        F.min(conv_pv).alias("conv_min"),
        F.max(conv_pv).alias("conv_max"),
        F.sum(conv_pv).alias("conv_sum"),
        F.count(conv_pv).alias("conv_pv_n"),
    )
    w = Window.partitionBy(*LANDING_CONVERSION_DIMS)
    pooled = groups.select(
        "*",
        F.sum("conv_n").over(w).alias("converted_sessions"),
        F.sum("conv_logged").over(w).alias("logged_converted_sessions"),
        F.min("conv_min").over(w).alias("min_pages_to_conversion"),
        F.max("conv_max").over(w).alias("max_pages_to_conversion"),
        F.sum("conv_sum").over(w).alias("pooled_sum"),
        F.sum("conv_pv_n").over(w).alias("pooled_n"),
    )
    digits = cfg.landing_rate_digits
    out = pooled.where(F.col("converted_sessions") > 0).select(
        *LANDING_DIMS,
        "total_sessions",
        "logged_sessions",
        "progressed_sessions",
        F.col("converted_sessions").cast("long").alias("converted_sessions"),
        F.col("logged_converted_sessions").cast("long").alias("logged_converted_sessions"),
        half_up(F.col("pv_sum"), F.col("pv_n"), cfg.mean_digits).alias("average_pages_per_session"),
        "min_pages_to_conversion",
        "max_pages_to_conversion",
        half_up(F.col("pooled_sum"), F.col("pooled_n"), cfg.mean_digits).alias("avg_pages_to_conversion"),
        half_up(F.lit(100) * F.col("progressed_sessions"), F.col("total_sessions"), digits).alias("progression_rate"),
        half_up(F.lit(100) * F.col("converted_sessions"), F.col("total_sessions"), digits).alias("conversion_rate"),
    )
    return min_support(out, cfg.landing_min_sessions)


def landing_page_report(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Landing-page report over the shards in ``events`` (normally one day).
    Over several shards at once the conversion side pools every date read,
    so a rate may pass 100; run one day at a time to avoid that."""
    return landing_report_from_sessions(landing_sessions(events, cfg), cfg)


def first_view_report_from_sessions(
    sessions: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, ordered: bool = True, dims: list[str] = FIRST_VIEW_DIMS
) -> DataFrame:
    """First-view report rows from a session table, one per group of ``dims``:
    any columns of the table, ``event_date`` among them."""
    report = funnel_rollup(
        sessions.where(F.col("entry_page").isNotNull()),
        dims,
        mean_digits=cfg.mean_digits,
        rate_digits=cfg.first_view_rate_digits,
    )
    report = min_support(report, cfg.first_view_min_sessions)
    own = [c for c in dims if c not in REPORT_COLUMNS]
    return (order_report(report) if ordered else report).select(*own, *(c for c in REPORT_COLUMNS if c in report.columns))


def first_view_report(
    events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, ordered: bool = True, dims: list[str] = FIRST_VIEW_DIMS
) -> DataFrame:
    """First-view report over the shards in ``events``. Sessions are
    session-days, so over several days the result is the union of the
    per-day reports. Rows come by date, then sessions descending; pass
    ``ordered=False`` when writing to a table, which keeps no order, to skip
    the global sort. ``dims`` sets the columns to group by."""
    return first_view_report_from_sessions(first_view_sessions(events, cfg), cfg, ordered, dims)


def as_report_rows(report: DataFrame) -> DataFrame:
    """The twenty report-table columns, by name, typed; columns the report
    does not produce (the first-view-only ones of a landing report) are NULL."""
    have = set(report.columns)
    return report.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in REPORT_SCHEMA.fields
        ]
    )


__all__ = [
    "FIRST_VIEW_ONLY_COLUMNS",
    "as_report_rows",
    "first_view_report",
    "first_view_report_from_sessions",
    "landing_page_report",
    "landing_report_from_sessions",
    "rate",
]
