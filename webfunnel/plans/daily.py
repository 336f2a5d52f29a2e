"""Batch jobs around the reports: the scheduled daily run, restartable
backfills, an idempotent re-run of one day, and the materialised session
table.

A run computes a report from exactly one daily shard (partition-pruned) and
appends it. Backfills loop over days on the driver because each day must be
committed before the next; the loop is over dates only (one small query per
day to find what is missing, one report job per day), never over data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.operators.hits import strict_bag_check
from webfunnel.operators.sessions import first_view_sessions
from webfunnel.plans.reports import as_report_rows, first_view_report, landing_page_report
from webfunnel.sources.partitions import create_table, finish_change, replace_partitions
from webfunnel.sources.report_table import (
    FIRST_VIEW,
    LANDING,
    append_report,
    read_report_table,
    reported_days,
)
from webfunnel.sources.shards import daily_shards, is_daily_shard, scan_previous_day, shard_for


def _first_view_unordered(events, cfg):
    return first_view_report(events, cfg, ordered=False)


# Reports as written to the table: no global sort, since a table keeps none.
REPORTS = {LANDING: landing_page_report, FIRST_VIEW: _first_view_unordered}


def report_for_day(events: DataFrame, kind: str, day, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``kind`` report computed from the daily shard of ``day`` alone."""
    return REPORTS[kind](daily_shards(events, day), cfg)


def run_daily(
    events: DataFrame,
    table_path: str,
    kind: str,
    as_of: dt.date | None = None,
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> None:
    """Compute yesterday's report (relative to ``as_of``, default today in
    UTC) from its daily shard and append it to the report table. A missing
    shard appends nothing. Under ``cfg.strict`` a bag with a repeated
    single-value key fails the run before anything is written."""
    shard = scan_previous_day(events, as_of)
    if cfg.strict:
        offence = strict_bag_check(shard, cfg).first()
        if offence:
            raise ValueError(f"a hit repeats a single-value parameter: {offence.asDict()}")
    append_report(REPORTS[kind](shard, cfg), table_path)


def days_with_shards(events: DataFrame, first: dt.date, last: dt.date) -> list[dt.date]:
    """Days in ``[first, last]`` that have a daily shard (partition values
    only: one row per day)."""
    rows = (
        events.select("shard")
        .where(is_daily_shard() & F.col("shard").between(shard_for(first), shard_for(last)))
        .distinct()
        .collect()
    )
    return sorted(dt.datetime.strptime(r["shard"], "%Y%m%d").date() for r in rows)


def resume_backfill(
    spark: SparkSession,
    events: DataFrame,
    table_path: str,
    kind: str,
    first: dt.date,
    last: dt.date,
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> list[dt.date]:
    """Append the ``kind`` report of every day in ``[first, last]`` that has a
    daily shard and no ``kind`` rows in the table yet, one committed append
    per day. Stopping and starting again resumes where it stopped; a
    complete re-run appends nothing. Returns the days computed."""
    done: list[dt.date] = []
    for day in days_with_shards(events, first, last):
        table = read_report_table(spark, table_path)
        present = reported_days(table, kind).where(F.col("event_date") == F.lit(day)).limit(1).count()
        if present:
            continue
        append_report(report_for_day(events, kind, day, cfg), table_path)
        done.append(day)
    return done


def materialize_first_view_sessions(
    events: DataFrame, table: str, folder: str, first: dt.date, last: dt.date, cfg: FunnelConfig = DEFAULT_CONFIG
) -> None:
    """Store the tracked session-days of every day in ``[first, last]`` that has a
    daily shard in the catalog table ``table``, partitioned by ``event_date`` and
    created if missing. A re-run replaces the dates computed, also those left
    without sessions, and no other. ``folder`` is new for each run."""
    spark = events.sparkSession
    days = days_with_shards(events, first, last)
    sessions = first_view_sessions(events.where(F.col("shard").isin([shard_for(d) for d in days])), cfg)
    if not spark.catalog.tableExists(table):
        create_table(sessions.limit(0), table, "event_date", f"{folder}/table")
    finish_change(spark, table)
    replace_partitions(sessions, table, "event_date", [d.isoformat() for d in days], f"{folder}/rows")


def run_between_tables(spark: SparkSession, source: str, target: str, day, cfg: FunnelConfig = DEFAULT_CONFIG) -> None:
    """Append both reports of ``day`` to the catalog table ``target``, read from
    the catalog table ``source``. Columns are bound by name whatever their order
    in the target. Both reports go in with one insert; an unknown table fails
    before anything is written, and a missing shard adds nothing."""
    columns = spark.table(target).columns
    events = daily_shards(spark.table(source), day)
    rows = as_report_rows(landing_page_report(events, cfg)).unionByName(as_report_rows(first_view_report(events, cfg, ordered=False)))
    rows.select(*columns).write.insertInto(target)
