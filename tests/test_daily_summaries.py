"""Stored day summaries: estimates against exact counts, and days added in any
order or twice."""

from __future__ import annotations

import datetime as dt
import uuid
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, rows_of_spark
from webfunnel import jobs
from webfunnel.config import DEFAULT_CONFIG
from webfunnel.functions.columns import strip_query
from webfunnel.operators.hits import flatten_hits, keep_events
from webfunnel.plans.daily_summaries import add_days, page_audience_overlap, page_audiences, visitor_days, visitor_profiles


def weekly_visitors(spark, data_dir):
    """Exact sets of visitors per week and page."""
    hits = flatten_hits(keep_events(jobs.day_range(spark, data_dir), ["page_view"]), DEFAULT_CONFIG, {"visitor": F.col("user_pseudo_id")})
    pages = hits.where("page_location IS NOT NULL AND visitor IS NOT NULL").select("event_date", strip_query("page_location").alias("page"), "visitor")
    weeks = {}
    for day, page, visitor in pages.distinct().collect():
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), {}).setdefault(page, set()).add(visitor)
    return weeks


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audience_overlap_within_error(spark, folder):
    data_dir = str(data_root() / folder)
    got = {(r.week_start, r.page_a, r.page_b): r for r in jobs.page_audience_overlap_job(spark, data_dir).collect()}
    weeks = weekly_visitors(spark, data_dir)
    assert got
    for week, pages in weeks.items():
        everyone = len(set().union(*pages.values()))
        large = sorted(page for page, visitors in pages.items() if len(visitors) >= 0.01 * everyone)
        assert all((week, *pair) in got for pair in combinations(large, 2))
        for (_, a, b), r in ((key, row) for key, row in got.items() if key[0] == week):
            assert a < b and min(len(pages[a]), len(pages[b])) >= 0.009 * everyone
            assert abs(r.visitors_a - len(pages[a])) <= 0.05 * len(pages[a])
            assert abs(r.visitors_b - len(pages[b])) <= 0.05 * len(pages[b])
            assert abs(r.common_visitors - len(pages[a] & pages[b])) <= 0.05 * len(pages[a] | pages[b])


def test_days_added_backwards_and_twice(spark, sf001):
    events = jobs.events_table(spark, sf001)
    first, last = jobs.default_range(events)
    middle = first + (last - first) // 2
    table = f"visitor_days_{uuid.uuid4().hex}"
    for start, end in [(middle, last), (first, middle), (middle, middle)]:
        add_days(events, visitor_days, table, jobs.work_dir(spark, "test"), start, end)
    profiles = visitor_profiles(spark.table(table))
    want = jobs.visitor_profiles_job(spark, sf001)
    assert sorted(map(repr, rows_of_spark(profiles, want.columns))) == sorted(map(repr, rows_of_spark(want, want.columns)))


def test_any_period_without_events(spark, sf001):
    """The whole range as one period has at least the visitors of each day."""
    audiences = page_audiences(jobs.day_range(spark, sf001)).cache()
    days = page_audience_overlap(audiences, F.col("event_date"), 0.05).groupBy("page_a", "page_b").agg(F.max("common_visitors").alias("day"))
    total = page_audience_overlap(audiences, F.lit("all"), 0.05)
    both = days.join(total, ["page_a", "page_b"]).collect()
    assert both and all(r.common_visitors >= r.day for r in both)
    audiences.unpersist()
