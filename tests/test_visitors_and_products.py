"""Retention, page performance, re-filing, path lengths and free dimensions:
laws on the tables, and small hand-worked exports made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from webfunnel import jobs
from webfunnel.config import FunnelConfig
from webfunnel.operators.visitors import order_campaign_attribution, page_performance, visitor_retention
from webfunnel.plans.daily import run_between_tables
from webfunnel.plans.reports import as_report_rows, first_view_report, landing_page_report
from webfunnel.schema import EVENT_SCHEMA, REPORT_COLUMNS
from webfunnel.sources.shards import daily_shards, refile_late_events


def micros(day: int, hour: int = 12, second: int = 0) -> int:
    return int(dt.datetime(2025, 4, day, hour, 0, second, tzinfo=dt.timezone.utc).timestamp()) * 10**6


def export(spark, hits):
    """Hits made up for the test: (time, event, user, parameters, shard)."""
    rows = []
    for at, event, user, params, shard in hits:
        bag = [{"key": "ga_session_id", "value": {"int_value": 1}}]
        bag += [{"key": k, "value": {"string_value": v}} for k, v in params.items() if k != "order"]
        row = dict.fromkeys(EVENT_SCHEMA.names) | {"event_date": shard, "event_timestamp": at, "event_name": event, "user_pseudo_id": user}
        rows.append(row | {"event_params": bag, "shard": shard, "ecommerce": {"transaction_id": params.get("order")}})
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_retention_counts_local_days(spark):
    hits = [
        (micros(1), "first_visit", "a", {}, "20250401"),
        (micros(1), "first_visit", "a", {}, "20250401"),
        (micros(1, 23), "page_view", "a", {}, "20250401"),  # already 2 April in Paris
        (micros(1), "first_visit", "b", {}, "20250401"),
        (micros(4), "page_view", None, {}, "20250404"),
    ]
    rows = visitor_retention(export(spark, hits)).orderBy("day_number").collect()
    assert [(r.day_number, r.visitors, r.returned, r.retention) for r in rows] == [(0, 2, 2, 100.0), (1, 2, 1, 50.0), (2, 2, 0, 0.0), (3, 2, 0, 0.0)]


def test_page_performance_of_one_session(spark):
    pages = [(0, "/a?x=1"), (10, "/b"), (40, "/a")]
    rows = page_performance(export(spark, [(micros(1, 12, s), "page_view", "a", {"page_location": p}, "20250401") for s, p in pages])).collect()
    found = {r.page: (r.views, r.sessions, r.entrances, r.exits, r.exit_rate, r.average_seconds) for r in rows}
    assert found == {"/a": (2, 1, 1, 1, 100.0, 10.0), "/b": (1, 1, 0, 0, 0.0, 30.0)}


def test_each_session_enters_and_leaves_once(spark, sf001):
    rows = jobs.page_performance_job(spark, sf001).groupBy("event_date").agg(F.sum("entrances").alias("a"), F.sum("exits").alias("b"), F.sum("views").alias("n")).collect()
    assert rows and all(r.a == r.b > 0 for r in rows)


def test_lookback_includes_both_ends(spark):
    touch = {"is_id_tracking": "true"}
    order = {"univers_affichage": "mobile", "sous_univers": "fibre", "order": "t1"}
    week = 7 * 86_400_000_000
    hits = [
        (micros(10) - week - 1, "debug", "a", touch | {"id_tracking": "early"}, "20250403"),
        (micros(10) - week, "debug", "a", touch | {"id_tracking": "first"}, "20250403"),
        (micros(10), "debug", "a", touch | {"id_tracking": "last"}, "20250410"),
        (micros(10) + 1, "debug", "a", touch | {"id_tracking": "late"}, "20250410"),
        (micros(10), "purchase", "a", order, "20250410"),
        (micros(10), "purchase", "b", order, "20250410"),
    ]
    events = export(spark, hits)
    found = {r.user_pseudo_id: (r.touches, r.first_id_tracking, r.last_id_tracking) for r in order_campaign_attribution(events, events).collect()}
    assert found == {"a": (2, "first", "last"), "b": (0, None, None)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_refiling_moves_rows_without_loss(spark, folder, request):
    events = jobs.events_table(spark, request.getfixturevalue(folder))
    once = refile_late_events(events)
    digest = lambda rows, *but: Counter(r[0] for r in rows.select(F.xxhash64(*[c for c in rows.columns if c not in but])).collect())
    assert digest(once, "shard", "event_date") == digest(events, "shard", "event_date")
    assert digest(refile_late_events(once)) == digest(once)
    assert {r[0] for r in once.select("shard").distinct().collect()} <= {r[0] for r in events.select("shard").distinct().collect()}


def test_refiling_needs_a_shard_of_that_day(spark):
    hits = [(micros(1), "x", "a", {}, "20250401"), (micros(1), "late", "a", {}, "20250403"), (micros(2), "orphan", "a", {}, "20250403"), (micros(1), "provisional", "a", {}, "intraday_20250403")]
    found = {r.event_name: r.shard for r in refile_late_events(export(spark, hits)).collect()}
    assert found == {"x": "20250401", "late": "20250401", "orphan": "20250403", "provisional": "intraday_20250403"}


def test_path_lengths_add_up(spark, sf001):
    rows = jobs.session_path_lengths_job(spark, sf001).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r.page_views_before):
        last[r.entry_page] = r.cumulative_share
    assert last and set(last.values()) == {100.0}


def test_dimensions_do_not_change_the_number_of_sessions(spark, sf001):
    choices = [["device.category"], ["user_properties.client_type", "event_params.page_title"]]
    totals = [
        {r[0]: r[1] for r in jobs.custom_dimension_report_job(spark, sf001, min_sessions=1, dimensions=c).groupBy("event_date").agg(F.sum("total_sessions")).collect()}
        for c in choices
    ]
    assert totals[0] and totals[0] == totals[1]


def test_device_cut_counts_every_landing_session(spark, sf001):
    day = jobs.default_day(jobs.events_table(spark, sf001))
    sessions = jobs.landing_sessions_job(spark, sf001, day).where("entry_page is not null and id_tracking is not null").count()
    cut = jobs.landing_sessions_by_device_job(spark, sf001, day, day)
    assert cut.agg(F.sum("total_sessions")).first()[0] == sessions > 0


def test_reports_go_from_table_to_table_by_name(spark, sf001, tmp_path):
    events = jobs.events_table(spark, sf001)
    events.createOrReplaceTempView("named_export")
    before = jobs.report_table(spark, sf001).select(*reversed(REPORT_COLUMNS))
    before.write.option("path", str(tmp_path / "reports")).saveAsTable("named_reports")
    earlier = before.count()
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        run_between_tables(spark, "no_such_export", "named_reports", "2025-04-05")
    run_between_tables(spark, "named_export", "named_reports", "1999-01-01")
    assert spark.table("named_reports").count() == earlier
    every_group = FunnelConfig(landing_min_sessions=1, first_view_min_sessions=1)
    day = jobs.default_day(events)
    run_between_tables(spark, "named_export", "named_reports", day, every_group)
    new = spark.table("named_reports").select(*REPORT_COLUMNS).exceptAll(before.select(*REPORT_COLUMNS))
    reports = [as_report_rows(r(daily_shards(events, day), every_group)) for r in (landing_page_report, first_view_report)]
    wanted = reports[0].unionByName(reports[1])
    assert all(r.count() > 0 for r in reports)
    assert new.exceptAll(wanted).count() == wanted.exceptAll(new).count() == 0
    spark.sql("DROP TABLE named_reports")
