"""From sessions to report groups.

The inputs are session tables (one row per session), so counts are plain
``count``/``count_if`` with no DISTINCT, and every aggregate is algebraic:
Spark combines them map-side and a hot group costs one partial row per task.
Means and rates are rounded half away from zero with exact integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webfunnel.functions.columns import half_up

LANDING_DIMS = ["entry_page", "event_date", "univers_affichage", "sous_univers", "id_tracking"]
LANDING_CONVERSION_DIMS = ["entry_page", "univers_affichage", "sous_univers", "id_tracking"]
FIRST_VIEW_DIMS = [
    "entry_page",
    "event_date",
    "univers_affichage",
    "sous_univers",
    "type_page",
    "id_tracking",
    "id_tracking_page",
    "demande_intention",
]


def mean(values: Column, digits: int = 2) -> Column:
    """Rounded mean of the non-NULL values of a non-negative integer column;
    NULL when there are none. A pair of aggregates (sum, count) — no sort."""
    return half_up(F.sum(values), F.count(values), digits)


def rate(part: Column, total: Column, digits: int) -> Column:
    """``100 × part / total`` rounded half away from zero."""
    return half_up(F.lit(100) * part, total, digits)


def traffic_rollup(sessions: DataFrame, mean_digits: int = 2) -> DataFrame:
    """Landing traffic per entry page, date, line, sub-line and tracking id,
    with NULL dimensions forming their own groups and no threshold."""
    return sessions.groupBy(*LANDING_DIMS).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_if(F.col("is_user_logged")).alias("logged_sessions"),
        F.count_if(~F.col("is_user_logged")).alias("unlogged_sessions"),
        F.count_if(F.col("is_progressed")).alias("progressed_sessions"),
        mean(F.col("page_views"), mean_digits).alias("average_pages_per_session"),
    )


def conversion_rollup(sessions: DataFrame, mean_digits: int = 2) -> DataFrame:
    """Landing conversions per entry page, line, sub-line and tracking id,
    without date: converted sessions of every date read pool together. Page
    statistics use all page views of the session, also after the purchase."""
    pv = F.col("page_views")
    return (
        sessions.where(F.col("is_converted"))
        .groupBy(*LANDING_CONVERSION_DIMS)
        .agg(
            F.count(F.lit(1)).alias("converted_sessions"),
            F.count_if(F.col("is_user_logged")).alias("logged_converted_sessions"),
            F.count_if(~F.col("is_user_logged")).alias("unlogged_converted_sessions"),
            F.min(pv).alias("min_pages_to_conversion"),
            F.max(pv).alias("max_pages_to_conversion"),
            mean(pv, mean_digits).alias("avg_pages_to_conversion"),
        )
    )


def funnel_figures(mean_digits: int = 2, rate_digits: int = 2) -> list[Column]:
    """Aggregates of the first-view funnel over sessions: session counts, page
    means and rates, and the spread of pages before purchase over converted
    sessions. Conversion does not require progression."""
    conv = F.col("is_converted")
    before = F.when(conv, F.col("pages_before_purchase"))
    total = F.count(F.lit(1))
    return [
        total.alias("total_sessions"),
        F.count_if(F.col("is_user_logged")).alias("logged_sessions"),
        F.count_if(F.col("is_progressed")).alias("progressed_sessions"),
        F.count_if(conv).alias("converted_sessions"),
        F.count_if(F.col("is_user_logged") & conv).alias("logged_converted_sessions"),
        mean(F.col("page_views"), mean_digits).alias("average_pages_per_session"),
        mean(F.col("unique_page_views"), mean_digits).alias("average_unique_pages_per_session"),
        F.min(before).alias("min_pages_to_conversion"),
        F.max(before).alias("max_pages_to_conversion"),
        mean(before, mean_digits).alias("avg_pages_to_conversion"),
        rate(F.count_if(F.col("is_progressed")), total, rate_digits).alias("progression_rate"),
        rate(F.count_if(conv), total, rate_digits).alias("conversion_rate"),
    ]


def funnel_rollup(
    sessions: DataFrame,
    dims: list[str] = FIRST_VIEW_DIMS,
    mean_digits: int = 2,
    rate_digits: int = 2,
) -> DataFrame:
    """First-view funnel per group of ``dims``."""
    return sessions.groupBy(*dims).agg(*funnel_figures(mean_digits, rate_digits))


def min_support(report: DataFrame, n: int) -> DataFrame:
    """Hide groups of fewer than ``n`` sessions."""
    return report.where(F.col("total_sessions") >= n)


def order_report(report: DataFrame) -> DataFrame:
    """Date ascending, then sessions descending."""
    return report.orderBy(F.col("event_date").asc(), F.col("total_sessions").desc())
