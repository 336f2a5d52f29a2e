"""Changes of stored tables: only the named partitions move, and runs that fail
leave the table whole."""

import datetime as dt
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from webfunnel import jobs
from webfunnel.config import FunnelConfig
from webfunnel.plans.daily import materialize_first_view_sessions, report_for_day
from webfunnel.operators.sessions import first_view_sessions
from webfunnel.sources import partitions
from webfunnel.sources.report_table import kind_of_row, replace_report_day, replace_stored_day
from webfunnel.sources.shards import promote_daily_shard, promote_stored_shards, refile_late_events, refile_stored_events

LOW = FunnelConfig(landing_min_sessions=1, first_view_min_sessions=1)


def store(rows, column, folder):
    name = f"t_{uuid.uuid4().hex}"
    partitions.create_table(rows, name, column, f"{folder}/table")
    return name


def bag(rows, columns=None):
    return Counter(map(repr, rows.select(*(columns or rows.columns)).collect()))


def files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet") if p.is_file()}


def test_promote_drops_superseded_shards_alone(spark, sf0001, tmp_path):
    events = jobs.events_table(spark, sf0001)
    table = store(events, "shard", tmp_path)
    before = files(tmp_path)
    assert promote_stored_shards(spark, table) == ["intraday_20250405"]
    assert bag(spark.table(table), events.columns) == bag(promote_daily_shard(events))
    assert promote_stored_shards(spark, table) == []
    assert files(tmp_path) == before


def test_refile_writes_changed_shards_alone(spark, sf0001, tmp_path):
    events = jobs.events_table(spark, sf0001).where("shard >= '20250329'")
    table = store(events, "shard", tmp_path)
    want = bag(refile_late_events(events))
    changed = refile_stored_events(spark, table, f"{tmp_path}/1")
    assert changed and not any(c.startswith("intraday") for c in changed)
    assert bag(spark.table(table), events.columns) == want != bag(events)
    assert refile_stored_events(spark, table, f"{tmp_path}/2") == []


def test_refile_broken_off_while_partitions_move(spark, sf0001, tmp_path, monkeypatch):
    """Some shards already gained rows that others have not lost yet."""
    events = jobs.events_table(spark, sf0001).where("shard >= '20250329'")
    table = store(events, "shard", tmp_path)
    moved, run = [], type(spark).sql

    def fail(self, text, *args, **kwargs):
        if "SET LOCATION" in text:
            moved.append(text)
            if len(moved) == 3:
                raise RuntimeError("lost")
        return run(self, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", fail)
    with pytest.raises(RuntimeError, match="lost"):
        refile_stored_events(spark, table, f"{tmp_path}/1")
    monkeypatch.undo()
    assert refile_stored_events(spark, table, f"{tmp_path}/2") == []
    assert bag(spark.table(table), events.columns) == bag(refile_late_events(events))


def test_replace_report_day(spark, sf001, tmp_path):
    day = dt.date(2025, 3, 25)
    reports = jobs.report_table(spark, sf001)
    report = report_for_day(jobs.events_table(spark, sf001), "first_view", day, LOW)
    table = store(reports, "event_date", tmp_path)
    broken = report.withColumn("entry_page", F.raise_error(F.lit("lost")).cast("string"))
    with pytest.raises(Exception, match="lost"):
        replace_stored_day(broken, table, "first_view", day, f"{tmp_path}/0")
    assert bag(spark.table(table), reports.columns) == bag(reports)
    for turn in (1, 2):
        replace_stored_day(report, table, "first_view", day, f"{tmp_path}/{turn}")
        stored = spark.table(table).select(*reports.columns)
        assert bag(stored) == bag(replace_report_day(reports, report, "first_view", day))
        new = stored.where((F.col("event_date") == F.lit(day)) & (kind_of_row() == "first_view"))
        assert new.count() == report.count() > 0


def test_session_table_clears_days_left_without_sessions(spark, sf0001, tmp_path):
    events = jobs.events_table(spark, sf0001)
    first, last = dt.date(2025, 4, 1), dt.date(2025, 4, 3)
    table = f"t_{uuid.uuid4().hex}"
    materialize_first_view_sessions(events, table, f"{tmp_path}/1", first, last)
    want = first_view_sessions(events.where("shard between '20250401' and '20250403'"))
    assert bag(spark.table(table), want.columns) == bag(want)
    # The second day now has hits but no tracked sessions.
    untracked = events.where("shard <> '20250402' or event_name = 'scroll'")
    materialize_first_view_sessions(untracked, table, f"{tmp_path}/2", dt.date(2025, 4, 2), dt.date(2025, 4, 2))
    assert bag(spark.table(table), want.columns) == bag(want.where("event_date <> '2025-04-02'"))


def test_stray_rows_and_odd_names_are_refused(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    table = store(rows, "part", tmp_path)
    with pytest.raises(ValueError, match="other partitions"):
        partitions.replace_partitions(rows, table, "part", ["a"], f"{tmp_path}/1")
    with pytest.raises(ValueError, match="letters"):
        partitions.drop_partitions(spark, table, "part", ["a' or '"])
    assert bag(spark.table(table), rows.columns) == bag(rows)
