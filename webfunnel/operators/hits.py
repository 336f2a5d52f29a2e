"""From nested export rows to flat hits.

``flatten_hits`` is a pure projection: one output row per input row, no
shuffle. Each parameter is looked up with array lambdas directly on the bag,
which avoids exploding the bag into one row per entry and grouping it back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.functions.columns import (
    bag_first,
    bag_greatest,
    bag_key_count,
    in_scope,
    session_key,
    yyyymmdd_to_date,
)


def check_single_keys(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Under ``cfg.strict``, make the query fail at run time when a bag repeats
    a key that is read as a single value (the session id or the login
    property). Otherwise a pass-through."""
    if not cfg.strict:
        return events
    repeated = (bag_key_count("event_params", cfg.session_id_key) > 1) | (
        bag_key_count("user_properties", cfg.logged_key) > 1
    )
    guard = F.when(repeated, F.raise_error(F.lit("repeated single-value key in a parameter bag")))
    return events.where(guard.isNull())


PARAM_COLUMNS = (
    "page_location",
    "type_page",
    "demande_intention",
    "is_id_tracking",
    "id_tracking",
    "univers_affichage",
    "sous_univers",
)


def flatten_hits(
    events: DataFrame,
    cfg: FunnelConfig = DEFAULT_CONFIG,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Session key, shard, time, date, name, the seven string parameters, the
    login property and the transaction id of every export row.

    The session id is the ``int_value`` of the first session-id entry; each
    string parameter is the greatest value among the entries with its key.
    No trimming or case folding: values compare exactly downstream.
    ``extra`` adds columns computed from the raw row (for example the device
    category) for operators that need more than the hit table.
    """
    events = check_single_keys(events, cfg)
    extra = extra or {}
    return events.select(
        session_key(
            F.col("user_pseudo_id"), bag_first("event_params", cfg.session_id_key, "int_value")
        ).alias("session_key"),
        F.col("shard"),
        F.col("event_timestamp"),
        yyyymmdd_to_date(F.col("event_date")).alias("event_date"),
        F.col("event_name"),
        *[
            bag_greatest("event_params", key).alias(name)
            for name, key in zip(PARAM_COLUMNS, cfg.string_param_keys)
        ],
        bag_first("user_properties", cfg.logged_key).alias("user_logged"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        *[c.alias(n) for n, c in extra.items()],
    )


def is_tracking_hit(cfg: FunnelConfig = DEFAULT_CONFIG):
    """A valid tracking hit: the tracking event, flag exactly ``'true'`` and a
    tracking id; scope is not required."""
    return (
        (F.col("event_name") == cfg.tracking_event)
        & (F.col("is_id_tracking") == cfg.tracking_flag_value)
        & F.col("id_tracking").isNotNull()
    )


def is_in_scope(cfg: FunnelConfig = DEFAULT_CONFIG):
    """In scope as a never-NULL boolean."""
    return F.coalesce(in_scope("univers_affichage", "sous_univers", cfg), F.lit(False))


def is_qualifying_purchase(cfg: FunnelConfig = DEFAULT_CONFIG):
    """An in-scope purchase hit carrying a transaction id (any text, even
    ``(not set)``)."""
    return (
        (F.col("event_name") == cfg.purchase_event)
        & F.col("transaction_id").isNotNull()
        & is_in_scope(cfg)
    )


def exclude_user_prefix(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop internal testers (ids with the excluded prefix) and NULL users."""
    return events.where(~F.col("user_pseudo_id").startswith(cfg.excluded_user_prefix))


def keep_events(events: DataFrame, names) -> DataFrame:
    """Event-name allow-list, applied before flattening so the filter reaches
    the Parquet scan."""
    return events.where(F.col("event_name").isin(list(names)))


def qualifying_purchases(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Purchase hits that count as conversions, not deduplicated: repeated rows
    and resent transaction ids each give a row."""
    purchases = keep_events(events, [cfg.purchase_event])
    hits = flatten_hits(purchases, cfg, {"purchase_revenue": F.col("ecommerce.purchase_revenue")})
    return hits.where(is_qualifying_purchase(cfg)).select(
        "session_key",
        "event_date",
        "event_timestamp",
        "transaction_id",
        "purchase_revenue",
        "univers_affichage",
        "sous_univers",
    )


def strict_bag_check(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows whose bags repeat a key read as a single value: the session id in
    ``event_params`` or the login property in ``user_properties``. One output
    row per offending row and key. A projection and filter, no shuffle."""
    checks = F.array(
        F.struct(
            F.lit(cfg.session_id_key).alias("key"),
            bag_key_count("event_params", cfg.session_id_key).cast("long").alias("entries"),
        ),
        F.struct(
            F.lit(cfg.logged_key).alias("key"),
            bag_key_count("user_properties", cfg.logged_key).cast("long").alias("entries"),
        ),
    )
    return (
        events.select(
            "shard",
            "event_date",
            "event_timestamp",
            "event_name",
            "user_pseudo_id",
            F.explode(F.filter(checks, lambda c: c["entries"] > 1)).alias("c"),
        )
        .select(
            "shard",
            "event_date",
            "event_timestamp",
            "event_name",
            "user_pseudo_id",
            F.col("c.key").alias("key"),
            F.col("c.entries").alias("entries"),
        )
    )
