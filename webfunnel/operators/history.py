"""Audits and rollups of the stored report table.

The report table is small (one row per group and day), but every operator
is still a distributed aggregate or window over it, never a driver loop.
A row is a first-view row when ``average_unique_pages_per_session`` is set,
else a landing row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfunnel.functions.columns import half_up
from webfunnel.schema import REPORT_COLUMNS

GROUP_DIMS = [
    "entry_page",
    "univers_affichage",
    "sous_univers",
    "type_page",
    "id_tracking",
    "id_tracking_page",
    "demande_intention",
]


def report_kind():
    return F.when(F.col("average_unique_pages_per_session").isNotNull(), F.lit("first_view")).otherwise(
        F.lit("landing")
    )


def dedupe_report_history(report: DataFrame) -> DataFrame:
    """Each distinct report row once (all twenty columns, NULL equal to NULL)."""
    return report.select(*REPORT_COLUMNS).distinct()


def report_gap_audit(report: DataFrame) -> DataFrame:
    """Per kind, every calendar date between the table's first and last
    report date (over both kinds) on which that kind has no row.

    The calendar is generated by ``sequence`` from the two bounds, so it has
    one row per day, and the present dates come from a distinct on
    (kind, date); an anti join leaves the gaps.
    """
    bounds = report.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    kinds = F.array(F.lit("landing"), F.lit("first_view"))
    calendar = (
        bounds.where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi")).alias("missing_date"))
        .select(F.explode(kinds).alias("kind"), "missing_date")
    )
    present = report.select(report_kind().alias("kind"), F.col("event_date").alias("missing_date")).distinct()
    return calendar.join(present, ["kind", "missing_date"], "left_anti")


def audit_report_invariants(report: DataFrame) -> DataFrame:
    """One row per stored row and broken rule: ``counts`` (a sub-count above
    its whole), ``rates`` (a rate that is not the rounded ratio of its
    counts), ``spread`` (min, avg, max of pages to conversion out of order)
    and ``threshold`` (a group under the report's minimum)."""
    first_view = F.col("average_unique_pages_per_session").isNotNull()
    total = F.col("total_sessions")
    counts = (
        (F.col("logged_sessions") > total)
        | (F.col("progressed_sessions") > total)
        | (F.col("converted_sessions") > total)
        | (F.col("logged_converted_sessions") > F.col("logged_sessions"))
        | (F.col("logged_converted_sessions") > F.col("converted_sessions"))
    )

    def expected(c):
        return F.when(
            first_view, half_up(F.lit(100) * F.col(c), total, 2)
        ).otherwise(half_up(F.lit(100) * F.col(c), total, 1))

    rates = ~F.col("progression_rate").eqNullSafe(expected("progressed_sessions")) | ~F.col(
        "conversion_rate"
    ).eqNullSafe(expected("converted_sessions"))
    mn, av, mx = (F.col(c) for c in ("min_pages_to_conversion", "avg_pages_to_conversion", "max_pages_to_conversion"))
    spread = mn.isNotNull() & av.isNotNull() & mx.isNotNull() & ~((mn <= av) & (av <= mx))
    threshold = F.when(first_view, total < 10).otherwise(total <= 20)
    rules = F.array(
        F.when(F.coalesce(counts, F.lit(False)), F.lit("counts")),
        F.when(F.coalesce(rates, F.lit(False)), F.lit("rates")),
        F.when(F.coalesce(spread, F.lit(False)), F.lit("spread")),
        F.when(F.coalesce(threshold, F.lit(False)), F.lit("threshold")),
    )
    return report.select(*REPORT_COLUMNS, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def _first_view_rows(report: DataFrame) -> DataFrame:
    return report.where(F.col("average_unique_pages_per_session").isNotNull()).select(*REPORT_COLUMNS).distinct()


def weekly_report_rollup(report: DataFrame) -> DataFrame:
    """Distinct first-view rows summed per Monday-started week, entry page,
    line and sub-line."""
    rows = _first_view_rows(report).withColumn("week_start", F.date_trunc("week", "event_date").cast("date"))
    conv = F.sum("converted_sessions")
    tot = F.sum("total_sessions")
    return rows.groupBy("week_start", "entry_page", "univers_affichage", "sous_univers").agg(
        F.count_distinct("event_date").alias("days"),
        tot.cast("long").alias("total_sessions"),
        F.sum("progressed_sessions").cast("long").alias("progressed_sessions"),
        conv.cast("long").alias("converted_sessions"),
        half_up(F.lit(100) * conv, tot, 2).alias("conversion_rate"),
    )


def conversion_rate_change(report: DataFrame) -> DataFrame:
    """Per first-view group and date, the conversion rate and its change
    against the group's previous reported date. Groups compare NULL equal to
    NULL: the window partitions on the raw dimension values, where NULLs
    fall together."""
    daily = _first_view_rows(report).groupBy(*GROUP_DIMS, "event_date").agg(
        F.sum("total_sessions").cast("long").alias("total_sessions"),
        F.sum("converted_sessions").cast("long").alias("converted_sessions"),
    )
    daily = daily.withColumn(
        "conversion_rate", half_up(F.lit(100) * F.col("converted_sessions"), F.col("total_sessions"), 2)
    )
    w = Window.partitionBy(*GROUP_DIMS).orderBy("event_date")
    return daily.select(
        "entry_page",
        "event_date",
        *[c for c in GROUP_DIMS if c != "entry_page"],
        "total_sessions",
        "conversion_rate",
        F.lag("event_date").over(w).alias("previous_date"),
        F.lag("conversion_rate").over(w).alias("previous_conversion_rate"),
    ).withColumn("change", F.col("conversion_rate") - F.col("previous_conversion_rate"))


def current_report(versions: DataFrame) -> DataFrame:
    """The rows that the latest run of each report kind and date wrote, repeats
    of a retried write once, with the number of ``runs`` there were. Groups
    that only earlier runs list are stale and go."""
    group = Window.partitionBy("report_kind", "event_date")
    rows = versions.distinct().select(
        "*", F.size(F.collect_set("run_at").over(group)).cast("long").alias("runs"), F.max("run_at").over(group).alias("latest")
    )
    return rows.where(F.col("run_at").eqNullSafe(F.col("latest"))).drop("latest")
