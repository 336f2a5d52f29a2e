"""How the first-view fold runs, and the rules of the models built on it."""

import datetime as dt
import re

import pytest

from webfunnel import jobs
from webfunnel.config import FunnelConfig
from webfunnel.operators.paths import page_transition_rank
from webfunnel.plans.daily import run_daily
from webfunnel.plans.reports import first_view_report
from webfunnel.schema import EVENT_SCHEMA
from webfunnel.sources.shards import ingest_event_shards


def hit(name, ts, session=1, **params):
    bag = [{"key": "ga_session_id", "value": {"int_value": session}}]
    bag += [{"key": k, "value": {"string_value": v}} for k, v in params.items()]
    transaction = {"transaction_id": "t"} if name == "purchase" else None
    return {"event_date": "20250401", "event_timestamp": ts, "event_name": name, "event_params": bag, "user_pseudo_id": "1.1", "platform": "WEB", "stream_id": "1", "shard": "20250401", "ecommerce": transaction}


SCOPE = {"univers_affichage": "mobile", "sous_univers": "terminal", "page_location": "https://a/x"}


def test_one_scan_and_one_exchange(spark, sf001):
    plan = jobs.first_view_sessions_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan", plan)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_ranks_that_do_not_settle_are_refused(spark):
    rows = [hit("page_view", i, page_location=f"https://a/{p}") for i, p in enumerate("xyzxzy")]
    with pytest.raises(RuntimeError, match="still change"):
        page_transition_rank(spark.createDataFrame(rows, EVENT_SCHEMA), max_iter=1, steps_per_check=1)


def test_strict_run_checks_the_whole_shard(spark):
    """A repeated key on a hit that the report never reads fails the run too."""
    rows = [hit("scroll", 1, page_location="https://a")]
    rows[0]["event_params"].append(rows[0]["event_params"][0])
    with pytest.raises(ValueError, match="repeats a single-value parameter"):
        run_daily(spark.createDataFrame(rows, EVENT_SCHEMA), jobs.work_dir(spark, "strict"), "first_view", dt.date(2025, 4, 2), FunnelConfig(strict=True))


def test_report_by_other_dimensions(spark):
    rows = [h for n in range(3) for h in (hit("debug", 1, n, is_id_tracking="true", id_tracking=f"c{n}"), hit("page_view", 2, n, **SCOPE))]
    report = first_view_report(spark.createDataFrame(rows, EVENT_SCHEMA), FunnelConfig(first_view_min_sessions=1), dims=["event_date", "entry_page"])
    [row] = report.collect()
    assert (row.entry_page, row.total_sessions) == ("https://a/x", 3) and "id_tracking" not in report.columns


def test_shard_delivered_again_replaces_both_parts(spark):
    """Rows are refused, then come mended, then refused again; another shard stays."""
    path = f"{jobs.work_dir(spark, 'redelivery')}/events"
    good = [hit("scroll", 1), hit("scroll", 2)]
    bad = [h | {"event_name": None} for h in good]
    other = hit("scroll", 3) | {"event_date": "20250402", "shard": "20250402"}

    def deliver(rows):
        return tuple(part.count() for part in ingest_event_shards(spark.createDataFrame(rows, EVENT_SCHEMA), path))

    assert [deliver([*bad, other]), deliver(good), deliver(bad)] == [(1, 2), (3, 0), (1, 2)]
