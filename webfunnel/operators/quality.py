"""Data-quality audits of the raw export.

All of them are single-pass projections and aggregates. Counts per shard or
per key are algebraic, so a hot cookie or a hot transaction id is combined
map-side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.functions.columns import (
    bag_first,
    local_date,
    session_key,
    strip_query,
    yyyymmdd_to_date,
)
from webfunnel.functions.key_bits import split_by_keys
from webfunnel.operators.hits import flatten_hits, is_tracking_hit, keep_events
from webfunnel.schema import EVENT_COLUMNS
from webfunnel.sources.shards import dedupe_events, is_daily_shard


def _has_repeated_key(bag: str):
    keys = F.transform(F.col(bag), lambda p: p["key"])
    return F.coalesce(F.size(keys) > F.size(F.array_distinct(keys)), F.lit(False))


def event_quality_summary(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per shard: rows, rows left after removing exact repeats, rows without
    a user, without a usable session id, with an empty bag, with a repeated
    key, and filed later than their local date.

    Distinct rows are those that ``dedupe_events`` leaves.
    """
    session_id = F.filter(
        F.col("event_params"),
        lambda p: (p["key"] == F.lit(cfg.session_id_key)) & p["value"]["int_value"].isNotNull(),
    )
    flags = events.select(
        "shard",
        F.col("user_pseudo_id").isNull().alias("null_user"),
        F.coalesce(F.size(session_id) == 0, F.lit(True)).alias("no_session_id"),
        F.coalesce(F.size("event_params") == 0, F.lit(True)).alias("empty_bag"),
        _has_repeated_key("event_params").alias("repeated_key"),
        F.coalesce(
            yyyymmdd_to_date_safe("event_date") > local_date("event_timestamp", cfg.local_time_zone),
            F.lit(False),
        ).alias("late"),
    )
    counts = flags.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("null_user").alias("null_user"),
        F.count_if("no_session_id").alias("no_session_id"),
        F.count_if("empty_bag").alias("empty_bag"),
        F.count_if("repeated_key").alias("repeated_key"),
        F.count_if("late").alias("late_rows"),
    )
    distinct_rows = dedupe_events(events).groupBy("shard").agg(F.count(F.lit(1)).alias("distinct_rows"))
    return counts.join(distinct_rows, "shard", "left").select(
        "shard",
        "rows",
        F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows"),
        "null_user",
        "no_session_id",
        "empty_bag",
        "repeated_key",
        "late_rows",
    )


def yyyymmdd_to_date_safe(c: str):
    """Parse ``yyyyMMdd``, NULL when malformed (audits must not fail on the
    very rows they report)."""
    return F.try_to_date(F.col(c), "yyyyMMdd")


def late_events(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hits filed under a later date than the local date of their timestamp."""
    ld = local_date("event_timestamp", cfg.local_time_zone)
    filed = yyyymmdd_to_date("event_date")
    return (
        events.select(
            session_key(F.col("user_pseudo_id"), bag_first("event_params", cfg.session_id_key, "int_value")).alias(
                "session_key"
            ),
            "event_name",
            "event_timestamp",
            filed.alias("event_date"),
            ld.alias("local_date"),
            "shard",
        )
        .where(F.col("event_date") > F.col("local_date"))
        .select(
            "session_key",
            "event_name",
            "event_timestamp",
            "event_date",
            "local_date",
            F.datediff("event_date", "local_date").cast("int").alias("lag_days"),
            "shard",
        )
    )


def duplicate_transactions(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Transaction ids sent on more than one purchase hit of the daily shards.

    The distinct counts (sessions, revenues) are exact; Spark plans them as a
    pre-aggregation on (id, value) before the per-id count, so a hot id is
    still split across tasks.
    """
    hits = flatten_hits(
        keep_events(events.where(is_daily_shard()), [cfg.purchase_event]),
        cfg,
        {"purchase_revenue": F.col("ecommerce.purchase_revenue")},
    ).where(F.col("transaction_id").isNotNull())
    return (
        hits.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            F.count_distinct("session_key").alias("sessions"),
            F.min("event_timestamp").alias("first_time"),
            F.max("event_timestamp").alias("last_time"),
            F.count_distinct("purchase_revenue").alias("revenues"),
        )
        .where(F.col("hits") > 1)
    )


def intraday_overlap(events: DataFrame) -> DataFrame:
    """For each intraday shard: whether its daily shard exists, and how many
    of its rows have an equal row (all columns but ``shard``) in that daily
    shard.

    Daily rows that no intraday row of the date can equal are left out before
    anything is shuffled. The others are deduplicated, then joined on the date and a 64-bit
    fingerprint of the other sixteen columns, which spreads the join evenly
    (a hot repeated row is one entry after the distinct); the full rows are
    then compared null-safely, so a fingerprint collision cannot create a
    false match.
    """
    cols = [c for c in EVENT_COLUMNS if c != "shard"]
    body = F.struct(*cols)
    fp = F.xxhash64(*cols)
    intraday = events.where(F.col("shard").startswith("intraday_")).select(
        F.substring("shard", 10, 8).alias("day"), fp.alias("fp"), body.alias("row")
    )
    alike, _ = split_by_keys(events.where(is_daily_shard()), F.xxhash64("shard", fp), intraday, F.xxhash64("day", "fp"))
    daily = (
        alike.select(F.col("shard").alias("d_day"), fp.alias("d_fp"), body.alias("d_row"))
        .distinct()
        .withColumn("in_daily", F.lit(True))
    )
    daily_days = events.where(is_daily_shard()).select(F.col("shard").alias("day")).distinct().withColumn(
        "has_daily", F.lit(True)
    )
    matched = intraday.join(
        daily,
        (intraday["day"] == daily["d_day"]) & (intraday["fp"] == daily["d_fp"]) & intraday["row"].eqNullSafe(daily["d_row"]),
        "left",
    )
    per_day = matched.groupBy("day").agg(
        F.count(F.lit(1)).alias("intraday_rows"),
        F.count_if(F.coalesce(F.col("in_daily"), F.lit(False))).alias("in_daily"),
    )
    return per_day.join(daily_days, "day", "left").select(
        F.to_date("day", "yyyyMMdd").alias("date"),
        F.coalesce(F.col("has_daily"), F.lit(False)).alias("has_daily"),
        "intraday_rows",
        "in_daily",
        (F.col("intraday_rows") - F.col("in_daily")).alias("intraday_only"),
    )


def param_key_profile(events: DataFrame) -> DataFrame:
    """Per event name and parameter key: rows holding the key, rows holding it
    more than once, entries, and entries with a string or an integer value.

    Each row's bag is reduced in place to one struct per distinct key (with
    array functions), then exploded, so the shuffle carries one small row per
    (event, key) occurrence and is combined map-side.
    """
    bag = F.col("event_params")

    def with_key(k, extra=None):
        def pred(p):
            same = p["key"].eqNullSafe(k)
            return same if extra is None else same & extra(p)

        return F.size(F.filter(bag, pred))

    per_key = F.transform(
        F.array_distinct(F.transform(bag, lambda p: p["key"])),
        lambda k: F.struct(
            k.alias("key"),
            with_key(k).alias("entries"),
            with_key(k, lambda p: p["value"]["string_value"].isNotNull()).alias("string_values"),
            with_key(k, lambda p: p["value"]["int_value"].isNotNull()).alias("int_values"),
        ),
    )
    per_row = events.select("event_name", F.explode(per_key).alias("k"))
    return per_row.groupBy("event_name", F.col("k.key").alias("key")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("k.entries") > 1).alias("repeated"),
        F.sum("k.entries").cast("long").alias("entries"),
        F.sum("k.string_values").cast("long").alias("string_values"),
        F.sum("k.int_values").cast("long").alias("int_values"),
    )


def unknown_tracking_ids(events: DataFrame, campaigns: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracking codes on valid tracking hits of the daily shards that the
    campaign table does not know exactly, with a hint whether trimming and
    lower-casing would match a known code.

    The campaign table is a fixed-size dimension; it is joined after the hits
    are aggregated to one row per code, so both join sides are small and the
    optimizer's size check decides on a broadcast.
    """
    hits = flatten_hits(keep_events(events.where(is_daily_shard()), [cfg.tracking_event]), cfg).where(
        is_tracking_hit(cfg)
    )
    per_code = hits.groupBy("id_tracking").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("session_key").alias("sessions")
    )
    known = campaigns.select(F.col("id_tracking").alias("code")).distinct()
    unknown = per_code.join(known, per_code["id_tracking"] == known["code"], "left_anti")
    normalised = campaigns.select(F.col("id_tracking").alias("norm")).distinct().withColumn("hit", F.lit(True))
    return (
        unknown.join(normalised, F.lower(F.trim(unknown["id_tracking"])) == normalised["norm"], "left")
        .groupBy("id_tracking", "hits", "sessions")
        .agg(F.coalesce(F.max("hit"), F.lit(False)).alias("normalised_match"))
    )


def cross_day_sessions(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Session keys whose hits in the daily shards carry two or more dates."""
    hits = flatten_hits(events.where(is_daily_shard()), cfg).where(F.col("session_key").isNotNull())
    return (
        hits.groupBy("session_key")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.count_distinct("event_date").alias("dates"),
            F.count(F.lit(1)).alias("hits"),
        )
        .where(F.col("dates") >= 2)
    )


def stripped_pages(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Page views of the daily shards with a URL, as ``page`` (query string
    removed), with date and session key."""
    hits = flatten_hits(keep_events(events.where(is_daily_shard()), [cfg.page_view_event]), cfg)
    return hits.where(F.col("page_location").isNotNull()).select(
        "session_key", "event_date", "event_timestamp", strip_query("page_location").alias("page")
    )


AUDITED_KEYS = ("univers_affichage", "sous_univers", "type_page", "demande_intention", "id_tracking")


def _shared_fold(values: DataFrame, group: list[str]) -> DataFrame:
    """Keep the rows whose ``group`` holds more than one distinct value. The
    input has one row per distinct value, so each group is small."""
    sizes = values.groupBy(*group).agg(F.count(F.lit(1)).alias("variants"))
    return values.join(sizes, group, "inner").where(F.col("variants") > 1).drop("variants")


def text_variant_audit(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parameter values that exact matching splits apart: per audited key,
    distinct values whose trimmed, NFC, lower-cased form equals that of
    another distinct value of the same key, with the hits carrying each."""
    from webfunnel.functions.text import fold_text

    hits = flatten_hits(events, cfg)
    stacked = hits.select(
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).alias("value")) for k in AUDITED_KEYS])
        ).alias("kv")
    ).select("kv.key", "kv.value")
    values = (
        stacked.where(F.col("value").isNotNull())
        .groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("hits"))
        .withColumn("folded", fold_text(F.col("value")))
    )
    return _shared_fold(values, ["key", "folded"]).select("key", "value", "folded", "hits")


def entry_page_variants(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct pages (URL before ``?``) of daily-shard page views whose
    normal form is shared with another distinct page, with their views."""
    from webfunnel.functions.text import normalise_url

    pages = (
        stripped_pages(events, cfg)
        .groupBy("page")
        .agg(F.count(F.lit(1)).alias("views"))
        .withColumn("normal_form", normalise_url(F.col("page")))
    )
    return _shared_fold(pages, ["normal_form"]).select("page", "normal_form", "views")
