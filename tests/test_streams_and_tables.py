"""Streams must end where the batch queries are; report-table runs must keep
their laws (append keeps earlier rows, backfill resumes); approximate queries must stay within their stated error."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of_spark
from tests.test_golden import event
from webfunnel import jobs
from webfunnel.config import FunnelConfig
from webfunnel.plans.reports import as_report_rows
from webfunnel.schema import EVENT_SCHEMA, HIT_COLUMNS, REPORT_COLUMNS
from webfunnel.sources.report_table import reported_days
from webfunnel.sources.shards import scan_previous_day

#: Reports that hide no group, so that small tables give rows.
EVERY_GROUP = FunnelConfig(landing_min_sessions=1, first_view_min_sessions=1)


def test_stream_flatten_hits_equals_batch(spark, sf001):
    got = rows_of_spark(jobs.stream_flatten_hits_job(spark, sf001), HIT_COLUMNS)
    want = rows_of_spark(jobs.flatten_hits_job(spark, sf001), HIT_COLUMNS)
    assert_same_rows(got, want, "stream_flatten_hits")


def test_stream_entry_page_sessions_equals_batch(spark, sf001):
    from webfunnel.operators.sessions import first_view_sessions

    cols = ["event_date", "entry_page", "sessions", "converted_sessions"]
    got = rows_of_spark(jobs.stream_entry_page_sessions_job(spark, sf001), cols)
    s = first_view_sessions(jobs.day_range(spark, sf001)).where(F.col("entry_page").isNotNull())
    want = s.groupBy("event_date", "entry_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("is_converted").alias("converted_sessions")
    )
    assert_same_rows(got, rows_of_spark(want, cols), "stream_entry_page_sessions")
    assert got


def test_stream_first_view_report_equals_multi_day(spark, sf001):
    got = rows_of_spark(jobs.stream_first_view_report_job(spark, sf001, EVERY_GROUP), REPORT_COLUMNS)
    want = rows_of_spark(jobs.multi_day_first_view_report_job(spark, sf001, cfg=EVERY_GROUP), REPORT_COLUMNS)
    assert_same_rows(got, want, "stream_first_view_report")
    assert got


def test_stream_unique_purchases_brute_force(spark, sf001):
    from webfunnel.operators.hits import qualifying_purchases

    got = {r["transaction_id"]: r for r in jobs.stream_unique_purchases_job(spark, sf001).collect()}
    cands = qualifying_purchases(jobs.events_table(spark, sf001)).collect()
    first = {}
    for r in cands:
        t = r["transaction_id"]
        if t not in first or r["event_timestamp"] < first[t]:
            first[t] = r["event_timestamp"]
    assert set(got) == set(first)
    for t, ts in first.items():
        assert got[t]["event_timestamp"] == ts


def test_stream_active_sessions_brute_force(spark, sf001):
    hits = jobs.flatten_hits_job(spark, sf001).where(F.col("session_key").isNotNull()).collect()
    windows = {}
    step = 15 * 60 * 1_000_000
    for h in hits:
        windows.setdefault(h["event_timestamp"] // step, set()).add(h["session_key"])
    got = jobs.stream_active_sessions_by_window_job(spark, sf001).collect()
    assert len(got) == len(windows)
    for r in got:
        start = int(r["window_start"].timestamp() * 1_000_000) // step
        assert r["active_sessions"] == len(windows[start])
        assert (r["window_end"] - r["window_start"]).total_seconds() == 900


@pytest.mark.parametrize("kind", ["first_view", "landing"])
def test_daily_run_appends_yesterdays_report(spark, sf001, kind):
    run, report = {
        "first_view": (jobs.daily_first_view_run_job, jobs.first_view_report_job),
        "landing": (jobs.daily_landing_page_run_job, jobs.landing_page_report_job),
    }[kind]
    after = run(spark, sf001, dt.date(2025, 4, 4), EVERY_GROUP)
    new = report(spark, sf001, dt.date(2025, 4, 3), EVERY_GROUP)
    assert new.count() > 0
    want = jobs.report_table(spark, sf001).select(*REPORT_COLUMNS).unionByName(as_report_rows(new))
    assert_same_rows(rows_of_spark(after, REPORT_COLUMNS), rows_of_spark(want, REPORT_COLUMNS), kind)
    only_first_view = ["type_page", "id_tracking_page", "demande_intention", "average_unique_pages_per_session"]
    added = after.where("event_date = '2025-04-03'").select(*only_first_view).collect()
    assert kind == "first_view" or {v for r in added for v in r} == {None}


def test_previous_day(spark, sf001):
    events = jobs.events_table(spark, sf001)
    got = scan_previous_day(events, dt.date(2025, 4, 2))
    assert {r[0] for r in got.select("shard").distinct().collect()} == {"20250401"}
    assert got.count() == events.where("shard = '20250401'").count()


def test_first_view_report_is_ordered(spark, sf001):
    rows = [(r["event_date"], -r["total_sessions"]) for r in jobs.multi_day_first_view_report_job(spark, sf001, cfg=EVERY_GROUP).collect()]
    assert rows == sorted(rows) and len({d for d, _ in rows}) > 1


def test_backfill_resumes_without_duplicates(spark, sf001):
    from webfunnel.plans.daily import resume_backfill
    from webfunnel.sources.report_table import read_report_table, write_report_table

    events = jobs.events_table(spark, sf001)
    first, last = dt.date(2025, 3, 24), dt.date(2025, 3, 29)

    def fresh():
        path = f"{jobs.work_dir(spark, 'test-backfill')}/report"
        write_report_table(jobs.report_table(spark, sf001), path)
        return path

    def rows(path):
        return sorted(map(tuple, read_report_table(spark, path).collect()), key=repr)

    # Stopped after part of the range, then started again over all of it.
    interrupted = fresh()
    resume_backfill(spark, events, interrupted, "landing", first, dt.date(2025, 3, 26), EVERY_GROUP)
    resume_backfill(spark, events, interrupted, "landing", first, last, EVERY_GROUP)
    # One uninterrupted run.
    straight = fresh()
    resume_backfill(spark, events, straight, "landing", first, last, EVERY_GROUP)
    assert rows(interrupted) == rows(straight)
    # A further complete run changes nothing.
    before = rows(straight)
    resume_backfill(spark, events, straight, "landing", first, last, EVERY_GROUP)
    assert rows(straight) == before
    days = reported_days(read_report_table(spark, straight), "landing")
    assert days.where("event_date between '2025-03-26' and '2025-03-29'").count() > 0


def test_ingest_round_trip(spark, sf001):
    loaded = jobs.ingest_event_shards_job(spark, sf001)
    raw = jobs.events_table(spark, sf001)
    assert loaded.count() == raw.count()
    assert raw.exceptAll(loaded.select(*raw.columns)).count() == 0


def test_page_rank_solves_the_linear_system(spark, sf001):
    from webfunnel.operators.paths import transition_edges

    ranks = {r["page"]: r["rank"] for r in jobs.page_transition_rank_job(spark, sf001).collect()}
    edges = transition_edges(jobs.day_range(spark, sf001)).collect()
    pages = sorted(ranks)
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for e in edges:
        w[idx[e["src"]], idx[e["dst"]]] += e["weight"]
    out = w.sum(1)
    m = np.array([w[i] / out[i] if out[i] > 0 else np.full(n, 1.0 / n) for i in range(n)])
    exact = np.linalg.solve(np.eye(n) - 0.85 * m.T, np.full(n, 0.15 / n))
    got = np.array([ranks[p] for p in pages])
    assert np.abs(got - exact).max() < 1e-8
    assert math.isclose(got.sum(), 1.0, abs_tol=1e-7)


def test_approx_distinct_users_within_error(spark, sf001):
    from webfunnel.operators.sessions import first_view_sessions

    got = jobs.approx_distinct_users_by_entry_page_job(spark, sf001).collect()
    s = first_view_sessions(jobs.day_range(spark, sf001)).where(F.col("entry_page").isNotNull())
    exact = {
        (r["event_date"], r["entry_page"]): r["u"]
        for r in s.groupBy("event_date", "entry_page")
        .agg(F.count_distinct(F.regexp_extract("session_key", r"^(.*)-[^-]*$", 1)).alias("u"))
        .collect()
    }
    for r in got:
        want = exact[(r["event_date"], r["entry_page"])]
        if want < 10:
            assert r["users"] == want
        else:
            assert abs(r["users"] - want) <= 0.1 * want


def test_approx_quantiles_rank_error(spark, sf001):
    from webfunnel.operators.sessions import first_view_sessions

    got = jobs.approx_page_view_quantiles_job(spark, sf001).collect()
    s = first_view_sessions(jobs.day_range(spark, sf001)).where(F.col("entry_page").isNotNull())
    per_day = {}
    for r in s.select("event_date", "page_views").collect():
        per_day.setdefault(r["event_date"], []).append(r["page_views"])
    for r in got:
        values = sorted(per_day[r["event_date"]])
        n = len(values)
        assert r["sessions"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
        assert r["p50"] <= r["p90"] <= r["p99"]


def test_top_urls_threshold(spark, sf001):
    from webfunnel.operators.quality import stripped_pages

    got = {(r["event_date"], r["page"]): r for r in jobs.approx_top_urls_job(spark, sf001).collect()}
    views = stripped_pages(jobs.events_table(spark, sf001))
    counts = {(r["event_date"], r["page"]): r["n"] for r in views.groupBy("event_date", "page").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = {}
    for (d, _), n in counts.items():
        totals[d] = totals.get(d, 0) + n
    for (d, p), n in counts.items():
        if n >= 0.01 * totals[d]:
            assert (d, p) in got
        if (d, p) in got:
            assert n >= 0.009 * totals[d]
            assert abs(got[(d, p)]["views"] - n) <= 0.001 * totals[d]


def test_propensity_quality(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from tests.conftest import data_root
    from webfunnel.operators.sessions import first_view_sessions
    from webfunnel.sources.shards import daily_shards, is_daily_shard

    data_dir = str(data_root() / "sf0.1")
    events = jobs.events_table(spark, data_dir)
    day = jobs.default_day(events)
    scores = jobs.conversion_propensity_job(spark, data_dir)
    labels = first_view_sessions(daily_shards(events, day)).select(
        "session_key", "event_date", F.col("is_converted").cast("double").alias("label")
    )
    joined = scores.join(labels, ["session_key", "event_date"])
    assert joined.count() == labels.count() == scores.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.75
    share = first_view_sessions(
        events.where(is_daily_shard() & (F.col("shard") < day.strftime("%Y%m%d")))
    ).agg(F.avg(F.col("is_converted").cast("double"))).first()[0]
    mean = joined.agg(F.avg("score")).first()[0]
    assert abs(mean - share) <= 0.05


def test_late_hits_are_dropped_and_every_session_closes(spark, tmp_path):
    from webfunnel.schema import EVENT_SCHEMA
    from webfunnel.streaming.jobs import closing_hit, event_stream, stream_late_hit_drop

    def hits(*rows):  # made-up hits: cookie, session id, minute
        def event(cookie, session, minute):
            known = {"user_pseudo_id": cookie, "event_timestamp": minute * 60_000_000, "event_name": "page_view"}
            return tuple(known.get(f.name) for f in EVENT_SCHEMA), session

        made = spark.createDataFrame([event(*r)[0] for r in rows], EVENT_SCHEMA)
        ids = F.create_map(*(F.lit(x) for r in rows for x in (r[2] * 60_000_000, r[1])))
        entry = EVENT_SCHEMA["event_params"].dataType
        params = F.from_json(F.concat(F.lit('[{"key": "ga_session_id", "value": {"int_value": '), ids[F.col("event_timestamp")], F.lit("}}]")), entry)
        return made.withColumn("event_params", params)

    # The shared cookie never pauses for 30 minutes, its two sessions do.
    first = hits(("shared", 1, 1000), ("shared", 2, 1020), ("shared", 1, 1010), ("a", 3, 1300))
    second = hits(("late", 4, 1001), ("on time", 5, 1290), ("a", 3, 1310))
    folder, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    for delivery in (first, second, closing_hit(first.unionByName(second))):
        delivery.write.mode("append").parquet(folder)
        stream_late_hit_drop(event_stream(spark, folder, "*.parquet"), out, checkpoint)
    got = sorted((r["session_key"], r["hits"]) for r in spark.read.parquet(out).collect())
    assert got == [("a-3", 2), ("on time-5", 1), ("shared-1", 2), ("shared-2", 1)]


def test_late_hit_job_emits_the_last_sessions(spark, sf0001):
    from webfunnel.sources.shards import promote_daily_shard

    events = promote_daily_shard(jobs.events_table(spark, sf0001)).where("user_pseudo_id IS NOT NULL")
    last = events.agg(F.max("event_timestamp")).first()[0]
    ends = jobs.stream_late_hit_drop_job(spark, sf0001).agg(F.max(F.unix_micros("session_end"))).first()[0]
    assert ends == last + 30 * 60_000_000


def test_streams_read_an_export_of_part_files(spark, tmp_path):
    """Made-up purchases, in a folder of three files."""
    made = [event(f"u{n}", n, "purchase", "/pay", transaction=f"T{n}") for n in range(1, 6)]
    spark.createDataFrame(made, EVENT_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/web_events.parquet")
    assert jobs.stream_flatten_hits_job(spark, str(tmp_path)).count() == 5
    assert jobs.stream_unique_purchases_job(spark, str(tmp_path)).count() == 5
    assert jobs.stream_active_sessions_by_window_job(spark, str(tmp_path)).first()["active_sessions"] == 5
    assert jobs.stream_first_view_report_job(spark, str(tmp_path)).count() == 0
    assert jobs.stream_entry_page_sessions_job(spark, str(tmp_path)).count() == 0
