"""Streaming versions of the hit table, the live report and the live
counters.

The source is the export folder read as a file stream with the declared
schema; every job runs with a checkpoint location so a restart resumes
after the last committed batch without losing or doubling rows. Jobs whose
result depends on whole sessions keep the flattened hits of each batch in a
hit table partitioned by date and recompute only the dates a batch touched,
so per-batch work is bounded by a day, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.operators.hits import flatten_hits, is_qualifying_purchase
from webfunnel.schema import EVENT_SCHEMA, HIT_COLUMNS
from webfunnel.sources.shards import is_daily_shard
from webfunnel.streaming.sinks import latest_per_key, read_log, write_batch


def event_stream(spark: SparkSession, folder: str, glob: str = "web_events*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Export files appearing in ``folder`` as a stream of raw rows. What
    ``glob`` matches may be files, folders of part files or partitioned by shard."""
    folder = folder.rstrip("/")
    reader = spark.readStream.schema(EVENT_SCHEMA).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{glob}")


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_flatten_hits(stream: DataFrame, out_path: str, checkpoint: str, cfg: FunnelConfig = DEFAULT_CONFIG) -> None:
    """Append the flattened hits of every arriving row to a Parquet table.
    The file sink commits each batch through the checkpoint's log, so
    restarts neither lose nor double rows."""
    _run(flatten_hits(stream, cfg).writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)


def stream_unique_purchases(stream: DataFrame, out_path: str, checkpoint: str, cfg: FunnelConfig = DEFAULT_CONFIG) -> None:
    """Emit each qualifying order once: per batch, the earliest candidate of
    each transaction id not emitted by an earlier batch. Emitted ids are the
    sink itself, read back (narrow: ids only) for the anti join."""
    candidates = flatten_hits(stream, cfg, {"purchase_revenue": F.col("ecommerce.purchase_revenue")}).where(
        is_qualifying_purchase(cfg)
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.groupBy("transaction_id").agg(
            F.min(F.struct("event_timestamp", "session_key", "event_date", "purchase_revenue")).alias("c")
        ).select(
            "transaction_id",
            F.col("c.session_key").alias("session_key"),
            F.col("c.event_date").alias("event_date"),
            F.col("c.event_timestamp").alias("event_timestamp"),
            F.col("c.purchase_revenue").alias("purchase_revenue"),
        )
        if batch_id > 0:
            # Every earlier batch wrote the sink folder, possibly with no rows.
            seen = (
                read_log(spark, out_path, first.schema.add("batch_id", "long"))
                .where(F.col("batch_id") < batch_id)
                .select("transaction_id")
            )
            first = first.join(seen, "transaction_id", "left_anti")
        write_batch(first, out_path, batch_id)

    _run(candidates.writeStream.foreachBatch(emit), checkpoint)


def stream_active_sessions_by_window(stream: DataFrame, out_path: str, checkpoint: str, cfg: FunnelConfig = DEFAULT_CONFIG) -> None:
    """Distinct active session keys per 15-minute UTC window. Each (window,
    session) pair is kept once in the deduplication state, then counted per
    window; updated counts are logged per batch and the newest count of a
    window wins. No watermark: late rows still count."""
    hits = flatten_hits(stream, cfg).where(F.col("session_key").isNotNull())
    micros = 15 * 60 * 1_000_000
    start = F.timestamp_micros(F.col("event_timestamp") - F.pmod(F.col("event_timestamp"), F.lit(micros)))
    pairs = hits.select(start.alias("window_start"), "session_key").dropDuplicates(["window_start", "session_key"])
    counts = pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("active_sessions"))
    _run(
        counts.writeStream.outputMode("update").foreachBatch(
            lambda df, bid: write_batch(df, out_path, bid)
        ),
        checkpoint,
    )


def active_sessions_result(spark: SparkSession, out_path: str) -> DataFrame:
    latest = latest_per_key(read_log(spark, out_path), ["window_start"])
    return latest.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 15 MINUTES")).alias("window_end"),
        F.col("active_sessions").cast("long").alias("active_sessions"),
    )


def _touched_dates_job(
    stream: DataFrame, hits_path: str, out_path: str, checkpoint: str, compute, cfg: FunnelConfig
) -> None:
    """Keep daily-shard hits in ``hits_path`` (partitioned by date) and, per
    batch, recompute ``compute(hits_of_touched_dates)`` for the dates the
    batch touched, logging one result set per (batch, date). A marker row
    per date lets a date whose result became empty replace its older rows."""
    hits = flatten_hits(stream.where(is_daily_shard()), cfg)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, hits_path, batch_id, ["event_date"])
        dates = [r["event_date"] for r in batch.select("event_date").distinct().collect()]
        if not dates:
            return
        stored = spark.read.parquet(hits_path).where(F.col("event_date").isin(dates))
        result = compute(stored)
        markers = spark.createDataFrame([(d,) for d in dates], "event_date date")
        rows = result.withColumn("is_row", F.lit(True)).unionByName(
            markers.withColumn("is_row", F.lit(False)), allowMissingColumns=True
        )
        write_batch(rows, out_path, batch_id)

    _run(hits.writeStream.foreachBatch(process), checkpoint)


def touched_dates_result(spark: SparkSession, out_path: str) -> DataFrame:
    """Rows of the newest batch that recomputed each date."""
    log = spark.read.parquet(out_path)
    newest = log.groupBy("event_date").agg(F.max("batch_id").alias("newest"))
    current = log.join(newest, "event_date").where(F.col("batch_id") == F.col("newest"))
    return current.where("is_row").drop("batch_id", "newest", "is_row")


def stream_first_view_report(stream, hits_path, out_path, checkpoint, cfg: FunnelConfig = DEFAULT_CONFIG) -> None:
    """Keep the first-view report of every date current: each batch
    recomputes the report of the dates it touched from the stored hits."""
    from webfunnel.plans.reports import first_view_report_from_sessions

    def compute(stored: DataFrame) -> DataFrame:
        return first_view_report_from_sessions(sessions_from_hits(stored, cfg), cfg, ordered=False)

    _touched_dates_job(stream, hits_path, out_path, checkpoint, compute, cfg)


def stream_entry_page_sessions(stream, hits_path, out_path, checkpoint, cfg: FunnelConfig = DEFAULT_CONFIG) -> None:
    """Live tracked sessions and conversions per date and entry page."""

    def compute(stored: DataFrame) -> DataFrame:
        s = sessions_from_hits(stored, cfg).where(F.col("entry_page").isNotNull())
        return s.groupBy("event_date", "entry_page").agg(
            F.count(F.lit(1)).alias("sessions"), F.count_if("is_converted").alias("converted_sessions")
        )

    _touched_dates_job(stream, hits_path, out_path, checkpoint, compute, cfg)


def sessions_from_hits(stored: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-view session-days from stored flat hits (same rules as
    ``first_view_sessions``, which starts from raw rows)."""
    from webfunnel.operators.sessions import (
        FIRST_VIEW_SESSION_COLUMNS,
        first_view_session_fold,
        page_count_aggs,
        with_first_purchase,
    )

    hits = stored.where(
        F.col("event_name").isin(list(cfg.first_view_events)) & F.col("session_key").isNotNull()
    ).select(*HIT_COLUMNS)
    return first_view_session_fold(with_first_purchase(hits, cfg), cfg, page_count_aggs(cfg)).select(*FIRST_VIEW_SESSION_COLUMNS)


def stream_late_hit_drop(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    gap: str = "30 minutes",
    lateness: str = "2 hours",
    cfg: FunnelConfig = DEFAULT_CONFIG,
) -> None:
    """Sessionise hits by inactivity gap within each session key, with an
    event-time watermark: state for a session is dropped once the watermark
    passes its end, and hits older than the watermark are dropped. A cookie
    shared by many visitors never pauses, its session keys do. Hits without a
    session id stay together per cookie. Emits each closed session once (append
    mode): cookie, key, window, hits, page views and purchases."""
    hits = flatten_hits(stream, cfg, {"user_pseudo_id": F.col("user_pseudo_id")}).where(
        F.col("user_pseudo_id").isNotNull()
    )
    timed = hits.withColumn("event_time", F.timestamp_micros("event_timestamp")).withWatermark("event_time", lateness)
    sessions = timed.groupBy("user_pseudo_id", "session_key", F.session_window("event_time", gap).alias("session")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("event_name") == cfg.page_view_event).alias("page_views"),
        F.count_if(F.col("event_name") == cfg.purchase_event).alias("purchases"),
    )
    out = sessions.select(
        "user_pseudo_id",
        "session_key",
        F.col("session.start").alias("session_start"),
        F.col("session.end").alias("session_end"),
        "hits",
        "page_views",
        "purchases",
    )
    _run(out.writeStream.format("parquet").option("path", out_path).outputMode("append"), checkpoint)


def closing_hit(events: DataFrame, gap: str = "30 minutes", lateness: str = "2 hours") -> DataFrame:
    """A hit so long after all of ``events`` that the watermark closes their
    sessions. Its own session stays open and is never emitted. Only for input
    that is complete: hits that arrive after it are too late."""
    last = F.timestamp_micros(F.max("event_timestamp")) + F.expr(f"INTERVAL {gap}") + F.expr(f"INTERVAL {lateness}")
    known = {"event_timestamp": F.unix_micros("last") + 1_000_000, "user_pseudo_id": F.lit("end of input")}
    return events.agg(last.alias("last")).where("last IS NOT NULL").select(
        *(known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA)
    )
