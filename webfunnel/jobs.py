"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds
``web_events.parquet`` (the export), ``report_history.parquet`` (the report
table) and ``tracking_campaigns.parquet``. One-day jobs default to the newest
day that has a daily shard; range jobs to every day that has one. Jobs that
write (report appends, materialised tables, streams) work in a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.sources.shards import (
    daily_shard_bounds,
    daily_shards,
    read_events,
    read_table,
    scan_event_shards,
)


def events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, f"{data_dir.rstrip('/')}/web_events.parquet")


def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_history")


def campaigns_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracking_campaigns")


def items_table(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Products of shop hits in the daily shards from ``start`` to ``end`` (default: all)."""
    return scan_event_shards(read_table(spark, data_dir, "event_items"), start or "00000000", end or "99999999")


def default_day(events: DataFrame) -> dt.date:
    """Newest day with a daily shard."""
    bounds = daily_shard_bounds(events)
    if bounds is None:
        raise ValueError("the export has no daily shard")
    return bounds[1]


def default_range(events: DataFrame) -> tuple[dt.date, dt.date]:
    bounds = daily_shard_bounds(events)
    if bounds is None:
        raise ValueError("the export has no daily shard")
    return bounds


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run under ``spark.checkpoint.dir``, the storage
    shared by the cluster. Never a machine-local temporary folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/webfunnel/{name}-{uuid.uuid4().hex}"


def one_day(spark: SparkSession, data_dir: str, day=None) -> tuple[DataFrame, dt.date]:
    events = events_table(spark, data_dir)
    day = day or default_day(events)
    return daily_shards(events, day), day


def day_range(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    events = events_table(spark, data_dir)
    if start is None or end is None:
        lo, hi = default_range(events)
        start, end = start or lo, end or hi
    return scan_event_shards(events, start, end)


# ---------------------------------------------------------------------------
# Hits and sessions


def flatten_hits_job(spark: SparkSession, data_dir: str, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flat hits of every export row, all shards."""
    from webfunnel.operators.hits import flatten_hits

    return flatten_hits(events_table(spark, data_dir), cfg)


def first_view_sessions_job(spark, data_dir, day=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Tracked session-days of one day."""
    from webfunnel.operators.sessions import first_view_sessions

    events, _ = one_day(spark, data_dir, day)
    return first_view_sessions(events, cfg)


def landing_sessions_job(spark, data_dir, day=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Landing-page sessions of one day."""
    from webfunnel.operators.sessions import landing_sessions

    events, _ = one_day(spark, data_dir, day)
    return landing_sessions(events, cfg)


def first_view_report_job(spark, data_dir, day=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """First-view report of one day."""
    from webfunnel.plans.reports import first_view_report

    events, _ = one_day(spark, data_dir, day)
    return first_view_report(events, cfg)


def landing_page_report_job(spark, data_dir, day=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Landing-page report of one day."""
    from webfunnel.plans.reports import landing_page_report

    events, _ = one_day(spark, data_dir, day)
    return landing_page_report(events, cfg)


def multi_day_first_view_report_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """First-view report over a range of daily shards (default: all)."""
    from webfunnel.plans.reports import first_view_report

    return first_view_report(day_range(spark, data_dir, start, end), cfg)


def multi_day_landing_report_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Landing-page report over a range of daily shards read at once
    (default: all), converted counts pooled across the dates read."""
    from webfunnel.plans.reports import landing_page_report

    return landing_page_report(day_range(spark, data_dir, start, end), cfg)


def traffic_rollup_job(spark, data_dir, day=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Landing traffic counts of one day, unlogged counts included."""
    from webfunnel.operators.rollups import traffic_rollup
    from webfunnel.operators.sessions import landing_sessions

    events, _ = one_day(spark, data_dir, day)
    return traffic_rollup(landing_sessions(events, cfg), cfg.mean_digits)


def conversion_rollup_job(spark, data_dir, day=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Landing conversion counts of one day, without date."""
    from webfunnel.operators.rollups import conversion_rollup
    from webfunnel.operators.sessions import landing_sessions

    events, _ = one_day(spark, data_dir, day)
    return conversion_rollup(landing_sessions(events, cfg), cfg.mean_digits)


def first_touch_tracking_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.sessions import first_touch_tracking

    return first_touch_tracking(day_range(spark, data_dir, start, end), cfg)


def session_entry_pages_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.sessions import session_entry_pages

    return session_entry_pages(day_range(spark, data_dir, start, end), cfg)


def first_intent_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.sessions import first_intent

    return first_intent(day_range(spark, data_dir, start, end), cfg)


def pages_before_purchase_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.sessions import pages_before_purchase

    return pages_before_purchase(day_range(spark, data_dir, start, end), cfg)


def qualifying_purchases_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.hits import qualifying_purchases

    return qualifying_purchases(day_range(spark, data_dir, start, end), cfg)


def strict_bag_check_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Rows of all shards whose bags repeat a single-value key."""
    from webfunnel.operators.hits import strict_bag_check

    return strict_bag_check(events_table(spark, data_dir), cfg)


# ---------------------------------------------------------------------------
# Sources


def scan_event_shards_job(spark, data_dir, start=None, end=None):
    """Daily shards of an inclusive range (default: all), intraday excluded."""
    return day_range(spark, data_dir, start, end)


def scan_previous_day_job(spark, data_dir, as_of=None):
    """Daily shard of the day before ``as_of`` (default: today in UTC)."""
    from webfunnel.sources.shards import scan_previous_day

    return scan_previous_day(events_table(spark, data_dir), as_of)


def dedupe_events_job(spark, data_dir):
    from webfunnel.sources.shards import dedupe_events

    return dedupe_events(events_table(spark, data_dir))


def ingest_event_shards_job(spark, data_dir):
    """Load the export into a shard-partitioned table with a quarantine, in a
    fresh folder; returns the valid rows."""
    from webfunnel.sources.shards import ingest_event_shards

    valid, _ = ingest_event_shards(events_table(spark, data_dir), f"{work_dir(spark, 'ingest')}/events")
    return valid


# ---------------------------------------------------------------------------
# Data quality


def event_quality_summary_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.quality import event_quality_summary

    return event_quality_summary(events_table(spark, data_dir), cfg)


def late_events_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.quality import late_events

    return late_events(events_table(spark, data_dir), cfg)


def duplicate_transactions_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.quality import duplicate_transactions

    return duplicate_transactions(events_table(spark, data_dir), cfg)


def intraday_overlap_job(spark, data_dir):
    from webfunnel.operators.quality import intraday_overlap

    return intraday_overlap(events_table(spark, data_dir))


def param_key_profile_job(spark, data_dir):
    from webfunnel.operators.quality import param_key_profile

    return param_key_profile(events_table(spark, data_dir))


def unknown_tracking_ids_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.quality import unknown_tracking_ids

    return unknown_tracking_ids(events_table(spark, data_dir), campaigns_table(spark, data_dir), cfg)


def cross_day_sessions_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.quality import cross_day_sessions

    return cross_day_sessions(events_table(spark, data_dir), cfg)


def text_variant_audit_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.quality import text_variant_audit

    return text_variant_audit(events_table(spark, data_dir), cfg)


def entry_page_variants_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.quality import entry_page_variants

    return entry_page_variants(events_table(spark, data_dir), cfg)


# ---------------------------------------------------------------------------
# Report table audits


def dedupe_report_history_job(spark, data_dir):
    from webfunnel.operators.history import dedupe_report_history

    return dedupe_report_history(report_table(spark, data_dir))


def report_gap_audit_job(spark, data_dir):
    from webfunnel.operators.history import report_gap_audit

    return report_gap_audit(report_table(spark, data_dir))


def audit_report_invariants_job(spark, data_dir):
    from webfunnel.operators.history import audit_report_invariants

    return audit_report_invariants(report_table(spark, data_dir))


def weekly_report_rollup_job(spark, data_dir):
    from webfunnel.operators.history import weekly_report_rollup

    return weekly_report_rollup(report_table(spark, data_dir))


def conversion_rate_change_job(spark, data_dir):
    from webfunnel.operators.history import conversion_rate_change

    return conversion_rate_change(report_table(spark, data_dir))


# ---------------------------------------------------------------------------
# Segments of the tracked sessions (default: every daily shard)


def first_view_report_by_channel_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import first_view_report_by_channel

    return first_view_report_by_channel(day_range(spark, data_dir, start, end), campaigns_table(spark, data_dir), cfg)


def first_view_report_by_device_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import first_view_report_by_device

    return first_view_report_by_device(day_range(spark, data_dir, start, end), cfg)


def top_entry_pages_job(spark, data_dir, start=None, end=None, k: int = 10, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import top_entry_pages

    return top_entry_pages(day_range(spark, data_dir, start, end), k, cfg)


def funnel_stage_counts_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import funnel_stage_counts

    return funnel_stage_counts(day_range(spark, data_dir, start, end), cfg)


def intent_mix_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import intent_mix

    return intent_mix(day_range(spark, data_dir, start, end), cfg)


def campaign_performance_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import campaign_performance

    return campaign_performance(day_range(spark, data_dir, start, end), campaigns_table(spark, data_dir), cfg)


def tracking_coverage_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import tracking_coverage

    return tracking_coverage(day_range(spark, data_dir, start, end), cfg)


def logged_conversion_split_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import logged_conversion_split

    return logged_conversion_split(day_range(spark, data_dir, start, end), cfg)


def bounce_rate_by_entry_page_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import bounce_rate_by_entry_page

    return bounce_rate_by_entry_page(day_range(spark, data_dir, start, end), cfg)


def time_to_purchase_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import time_to_purchase

    return time_to_purchase(day_range(spark, data_dir, start, end), cfg)


def revenue_by_entry_page_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import revenue_by_entry_page

    return revenue_by_entry_page(day_range(spark, data_dir, start, end), cfg)


def new_vs_returning_conversion_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import new_vs_returning_conversion

    return new_vs_returning_conversion(day_range(spark, data_dir, start, end), cfg)


def hourly_entry_profile_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import hourly_entry_profile

    return hourly_entry_profile(day_range(spark, data_dir, start, end), cfg)


def report_session_reconciliation_job(spark, data_dir, day=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.segments import report_session_reconciliation

    events, day = one_day(spark, data_dir, day)
    return report_session_reconciliation(events, day, cfg)


# ---------------------------------------------------------------------------
# Report table runs. Each copies the given report table into a fresh folder,
# runs, and returns the table read back.


def _fresh_report_table(spark, data_dir, name):
    from webfunnel.sources.report_table import write_report_table

    path = f"{work_dir(spark, name)}/report"
    write_report_table(report_table(spark, data_dir), path)
    return path


def _daily_run(spark, data_dir, kind, as_of, cfg):
    from webfunnel.plans.daily import run_daily
    from webfunnel.sources.report_table import read_report_table

    events = events_table(spark, data_dir)
    path = _fresh_report_table(spark, data_dir, f"daily-{kind}")
    run_daily(events, path, kind, as_of, cfg)
    return read_report_table(spark, path)


def daily_first_view_run_job(spark, data_dir, as_of=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Append yesterday's first-view report (default ``as_of``: today in
    UTC) to a copy of the report table."""
    return _daily_run(spark, data_dir, "first_view", as_of, cfg)


def daily_landing_page_run_job(spark, data_dir, as_of=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Append yesterday's landing-page report to a copy of the report table."""
    return _daily_run(spark, data_dir, "landing", as_of, cfg)


def _backfill(spark, data_dir, kind, first, last, cfg):
    from webfunnel.plans.daily import resume_backfill
    from webfunnel.sources.report_table import read_report_table

    events = events_table(spark, data_dir)
    lo, hi = default_range(events)
    path = _fresh_report_table(spark, data_dir, f"backfill-{kind}")
    resume_backfill(spark, events, path, kind, first or lo, last or hi, cfg)
    return read_report_table(spark, path)


def resume_first_view_backfill_job(spark, data_dir, first=None, last=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    return _backfill(spark, data_dir, "first_view", first, last, cfg)


def resume_landing_page_backfill_job(spark, data_dir, first=None, last=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    return _backfill(spark, data_dir, "landing", first, last, cfg)


def materialize_first_view_sessions_job(spark, data_dir, first=None, last=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Store the tracked session-days of a range in a new catalog table."""
    from webfunnel.operators.sessions import FIRST_VIEW_SESSION_COLUMNS
    from webfunnel.plans.daily import materialize_first_view_sessions

    events = events_table(spark, data_dir)
    lo, hi = default_range(events)
    table = f"first_view_sessions_{uuid.uuid4().hex}"
    materialize_first_view_sessions(events, table, work_dir(spark, "sessions"), first or lo, last or hi, cfg)
    return spark.table(table).select(*FIRST_VIEW_SESSION_COLUMNS)


# ---------------------------------------------------------------------------
# Approximate answers and navigation paths


def approx_distinct_users_by_entry_page_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.approx import approx_distinct_users_by_entry_page

    return approx_distinct_users_by_entry_page(day_range(spark, data_dir, start, end), cfg)


def approx_page_view_quantiles_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.approx import approx_page_view_quantiles

    return approx_page_view_quantiles(day_range(spark, data_dir, start, end), cfg)


def approx_top_urls_job(spark, data_dir, start=None, end=None, share: float = 0.01, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.approx import approx_top_urls

    return approx_top_urls(day_range(spark, data_dir, start, end), share, cfg)


def page_transition_rank_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.paths import page_transition_rank

    return page_transition_rank(day_range(spark, data_dir, start, end), cfg=cfg)


def frequent_page_triples_job(spark, data_dir, start=None, end=None, min_support: int = 20, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.paths import frequent_page_triples

    return frequent_page_triples(day_range(spark, data_dir, start, end), min_support, cfg)


# ---------------------------------------------------------------------------
# Models and attribution


def conversion_propensity_job(spark, data_dir, day=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Scores of the newest daily shard's session-days, trained on earlier days."""
    from webfunnel.operators.models import conversion_propensity

    events = events_table(spark, data_dir)
    return conversion_propensity(events, day or default_day(events), cfg)


def session_clusters_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.models import session_clusters

    return session_clusters(day_range(spark, data_dir, start, end), cfg=cfg)


def bot_session_detection_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.models import bot_session_detection

    return bot_session_detection(day_range(spark, data_dir, start, end), cfg=cfg)


def daily_sessions_forecast_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.models import daily_sessions_forecast

    return daily_sessions_forecast(day_range(spark, data_dir, start, end), cfg=cfg)


def markov_channel_attribution_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.operators.models import markov_channel_attribution

    return markov_channel_attribution(day_range(spark, data_dir, start, end), campaigns_table(spark, data_dir), cfg)


# ---------------------------------------------------------------------------
# Streams. Each reads the export files of ``data_dir`` as a stream until no
# new file is left (``availableNow``), with its checkpoint and output in a
# fresh folder, and returns the output table.


def _stream_dirs(spark, name):
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint", f"{base}/hits"


def stream_flatten_hits_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.schema import HIT_COLUMNS
    from webfunnel.streaming.jobs import event_stream, stream_flatten_hits

    out, ckpt, _ = _stream_dirs(spark, "stream-hits")
    stream_flatten_hits(event_stream(spark, data_dir), out, ckpt, cfg)
    return spark.read.parquet(out).select(*HIT_COLUMNS)


def stream_unique_purchases_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.streaming.jobs import event_stream, stream_unique_purchases

    out, ckpt, _ = _stream_dirs(spark, "stream-orders")
    stream_unique_purchases(event_stream(spark, data_dir), out, ckpt, cfg)
    return spark.read.parquet(out).drop("batch_id")


def stream_active_sessions_by_window_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.streaming.jobs import active_sessions_result, event_stream, stream_active_sessions_by_window

    out, ckpt, _ = _stream_dirs(spark, "stream-active")
    stream_active_sessions_by_window(event_stream(spark, data_dir), out, ckpt, cfg)
    return active_sessions_result(spark, out)


def stream_first_view_report_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.schema import REPORT_COLUMNS
    from webfunnel.streaming.jobs import event_stream, stream_first_view_report, touched_dates_result

    out, ckpt, hits = _stream_dirs(spark, "stream-report")
    stream_first_view_report(event_stream(spark, data_dir), hits, out, ckpt, cfg)
    return touched_dates_result(spark, out).select(*REPORT_COLUMNS)


def stream_entry_page_sessions_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    from webfunnel.streaming.jobs import event_stream, stream_entry_page_sessions, touched_dates_result

    out, ckpt, hits = _stream_dirs(spark, "stream-entry")
    stream_entry_page_sessions(event_stream(spark, data_dir), hits, out, ckpt, cfg)
    return touched_dates_result(spark, out).select("event_date", "entry_page", "sessions", "converted_sessions")


def stream_late_hit_drop_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Deliver the export shard by shard, as it arrived, each as one batch; then
    close the sessions still open. Superseded intraday copies are left out."""
    from webfunnel.sources.shards import promote_daily_shard
    from webfunnel.streaming.jobs import closing_hit, event_stream, stream_late_hit_drop

    out, ckpt, arrived = _stream_dirs(spark, "stream-late")
    events = promote_daily_shard(events_table(spark, data_dir))
    shards = [r["shard"] for r in events.select("shard").distinct().collect()]
    deliveries = [events.where(F.col("shard").eqNullSafe(s)) for s in sorted(shards, key=lambda s: (s or "")[-8:])]
    for delivery in [*deliveries, closing_hit(events)]:
        delivery.write.mode("append").parquet(arrived)
        stream_late_hit_drop(event_stream(spark, arrived, "*.parquet"), out, ckpt, cfg=cfg)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Products, visitors, pages and corrections


def product_funnel_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Funnel, units and revenue of each product."""
    from webfunnel.operators.shop import product_funnel

    return product_funnel(items_table(spark, data_dir, start, end), cfg)


def abandoned_carts_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Customers to remind of their cart."""
    from webfunnel.operators.shop import abandoned_carts

    return abandoned_carts(day_range(spark, data_dir), items_table(spark, data_dir), cfg)


def visitor_retention_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Visitors who come back, per first day and days since."""
    from webfunnel.operators.visitors import visitor_retention

    return visitor_retention(day_range(spark, data_dir), cfg)


def order_campaign_attribution_job(spark, data_dir, start=None, end=None, lookback_days: int = 7, cfg: FunnelConfig = DEFAULT_CONFIG):
    """First and last campaign before each order."""
    from webfunnel.operators.visitors import order_campaign_attribution

    return order_campaign_attribution(day_range(spark, data_dir, start, end), day_range(spark, data_dir), lookback_days, cfg)


def page_performance_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Entrances, exits and time on page."""
    from webfunnel.operators.visitors import page_performance

    return page_performance(day_range(spark, data_dir, start, end), cfg)


def session_path_lengths_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Page views before conversion, per entry page."""
    from webfunnel.operators.segments import session_path_lengths

    return session_path_lengths(day_range(spark, data_dir, start, end), cfg)


def landing_sessions_by_device_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Landing sessions per device category."""
    from webfunnel.operators.segments import landing_sessions_by_device

    return landing_sessions_by_device(day_range(spark, data_dir, start, end), cfg)


def custom_dimension_report_job(
    spark, data_dir, start=None, end=None, min_sessions: int = 10,
    dimensions=("user_properties.client_type", "device.category", "event_params.page_title"), cfg: FunnelConfig = DEFAULT_CONFIG,
):
    """First-view funnel by fields that the caller names."""
    from webfunnel.operators.segments import custom_dimension_report

    return custom_dimension_report(day_range(spark, data_dir, start, end), list(dimensions), min_sessions, cfg)


def current_report_job(spark, data_dir):
    """Reports as their latest runs wrote them."""
    from webfunnel.operators.history import current_report

    return current_report(read_table(spark, data_dir, "report_versions"))


def custom_dimension_landing_report_job(
    spark, data_dir, start=None, end=None, min_sessions: int = 21,
    dimensions=("univers_affichage", "device.category", "traffic_source.medium"), cfg: FunnelConfig = DEFAULT_CONFIG,
):
    """Landing-page funnel by dimensions that the caller names."""
    from webfunnel.operators.segments import custom_dimension_landing_report

    return custom_dimension_landing_report(day_range(spark, data_dir, start, end), list(dimensions), min_sessions, cfg)


def report_with_subtotals_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """First-view figures per page, product line, day and in total."""
    from webfunnel.operators.segments import report_with_subtotals

    return report_with_subtotals(day_range(spark, data_dir, start, end), cfg)


def ordered_funnel_job(spark, data_dir, start=None, end=None, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Steps of tracked sessions in order, with drop-off and time between them."""
    from webfunnel.operators.segments import ordered_funnel

    return ordered_funnel(day_range(spark, data_dir, start, end), cfg)


def product_recommendations_job(spark, data_dir, start=None, end=None, k: int = 5, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Products that the viewers of each product most often choose."""
    from webfunnel.operators.shop import product_recommendations

    return product_recommendations(items_table(spark, data_dir, start, end), k, cfg)


# ---------------------------------------------------------------------------
# Reports from stored summaries of single days


def _stored_days(spark, data_dir, summarise, name, cfg):
    """Summaries of every day of the export, stored in a new catalog table."""
    from webfunnel.plans.daily_summaries import add_days

    events = events_table(spark, data_dir)
    table = f"{name}_{uuid.uuid4().hex}"
    add_days(events, summarise, table, work_dir(spark, name), *default_range(events), cfg)
    return spark.table(table)


def page_audience_overlap_job(spark, data_dir, share: float = 0.01, cfg: FunnelConfig = DEFAULT_CONFIG):
    """Visitors that two pages have in common, per week from Monday."""
    from webfunnel.plans.daily_summaries import page_audience_overlap, page_audiences

    audiences = _stored_days(spark, data_dir, page_audiences, "page_audiences", cfg)
    week = F.date_trunc("week", "event_date").cast("date")
    return page_audience_overlap(audiences, week, share).withColumnRenamed("period", "week_start")


def visitor_profiles_job(spark, data_dir, cfg: FunnelConfig = DEFAULT_CONFIG):
    """One profile per visitor, written to a new table and read back."""
    from webfunnel.plans.daily_summaries import visitor_days, visitor_profiles

    folder = work_dir(spark, "visitor_profiles")
    visitor_profiles(_stored_days(spark, data_dir, visitor_days, "visitor_days", cfg)).write.parquet(folder)
    return spark.read.parquet(folder)
