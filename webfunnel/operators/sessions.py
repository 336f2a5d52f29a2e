"""From hits to sessions.

Every session metric is a conditional aggregate, and all the metrics of a
session table are computed in one ``groupBy``. The lookups a SQL version would join
(tracking, intent, entry page, scope) become predicates on that aggregate,
which keeps the whole fold to a single scan and a single session-level
exchange. "First" values use ``earliest`` (a ``min`` over a struct led by the
timestamp), whose state is one struct per group. Landing sessions are combined
before the shuffle; the first-view fold also needs the time of each session-day's
first purchase, a window, and so shuffles single hits.

Two session grains exist: the landing report keys a session by
``session_key`` alone (across dates); the first-view report by
``(session_key, event_date)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.functions.columns import earliest, is_progress_page, strip_query
from webfunnel.operators.hits import (
    exclude_user_prefix,
    flatten_hits,
    is_in_scope,
    is_qualifying_purchase,
    is_tracking_hit,
    keep_events,
)

DAY_KEYS = ["session_key", "event_date"]


def keyed_hits(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, names=None, extra=None) -> DataFrame:
    """Flat hits with a session key, optionally restricted to event names.
    Hits without a key can never join a session, and would otherwise all hash
    to the same task, so they are dropped before any exchange."""
    if names is not None:
        events = keep_events(events, names)
    return flatten_hits(events, cfg, extra).where(F.col("session_key").isNotNull())


# ---------------------------------------------------------------------------
# Stand-alone session operators


def first_touch_tracking(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Earliest valid tracking hit of each session-day: its tracking id, its
    query-stripped URL and its time."""
    hits = keyed_hits(events, cfg, [cfg.tracking_event])
    first = earliest(
        is_tracking_hit(cfg),
        F.col("event_timestamp"),
        id_tracking=F.col("id_tracking"),
        id_tracking_page=strip_query("page_location"),
    )
    return (
        hits.where(is_tracking_hit(cfg))
        .groupBy(*DAY_KEYS)
        .agg(first.alias("t"))
        .select(
            *DAY_KEYS,
            F.col("t.id_tracking").alias("id_tracking"),
            F.col("t.id_tracking_page").alias("id_tracking_page"),
            F.col("t.ts").alias("first_tracking_time"),
        )
    )


def session_entry_pages(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Entry page of every session (key only, over all dates read): the
    query-stripped URL of its earliest ``session_start`` hit, NULL when that
    hit has no URL even if a later one has."""
    hits = keyed_hits(events, cfg, [cfg.session_start_event])
    first = earliest(
        F.lit(True),
        F.col("event_timestamp"),
        event_date=F.col("event_date"),
        entry_page=strip_query("page_location"),
    )
    return (
        hits.groupBy("session_key")
        .agg(first.alias("e"))
        .select(
            "session_key",
            F.col("e.ts").alias("entry_time"),
            F.col("e.event_date").alias("event_date"),
            F.col("e.entry_page").alias("entry_page"),
        )
    )


def _intent_columns(cfg: FunnelConfig):
    intent = F.col("demande_intention")
    real = earliest(
        intent.isNotNull() & (intent != cfg.intent_placeholder),
        F.col("event_timestamp"),
        v=intent,
    )
    placeholder = earliest(intent == cfg.intent_placeholder, F.col("event_timestamp"))
    return real, placeholder


def first_intent(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Declared intent of each session-day: the earliest value other than the
    placeholder, else the placeholder, with the time of the chosen hit."""
    hits = keyed_hits(events, cfg, cfg.first_view_events).where(
        F.col("demande_intention").isNotNull()
    )
    real, placeholder = _intent_columns(cfg)
    return (
        hits.groupBy(*DAY_KEYS)
        .agg(real.alias("r"), placeholder.alias("p"))
        .select(
            *DAY_KEYS,
            F.when(F.col("r").isNotNull(), F.col("r.v"))
            .otherwise(F.lit(cfg.intent_placeholder))
            .alias("demande_intention"),
            F.coalesce(F.col("r.ts"), F.col("p.ts")).alias("first_intent_time"),
        )
    )


def _first_purchase_times(hits: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """Earliest qualifying purchase time per session-day, only for session-days
    that have one. A plain ``min`` on a long: hash-aggregated map-side."""
    return (
        hits.where(is_qualifying_purchase(cfg))
        .groupBy(*DAY_KEYS)
        .agg(
            F.min("event_timestamp").alias("first_purchase_time"),
            F.count(F.lit(1)).alias("purchase_hits"),
        )
    )


def _page_views_before(views: DataFrame, purchase_times: DataFrame) -> DataFrame:
    """Count the views at or before each session-day's first purchase.

    A join of the views with the (far smaller) table of purchase times rather
    than a window over each session: the window would need every hit of a
    session in one task, while the join lets adaptive execution split a hot
    session across tasks, and the count after it is combined map-side.
    """
    return (
        views.join(purchase_times.select(*DAY_KEYS, "first_purchase_time"), DAY_KEYS, "inner")
        .where(F.col("event_timestamp") <= F.col("first_purchase_time"))
        .groupBy(*DAY_KEYS)
        .agg(F.count(F.lit(1)).alias("pages_before_purchase"))
    )


def pages_before_purchase(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each session-day with a qualifying purchase: the time of the first
    one, the in-scope page views at or before it (same microsecond included),
    and the number of qualifying purchase hits."""
    hits = keyed_hits(events, cfg, [cfg.page_view_event, cfg.purchase_event]).where(
        is_in_scope(cfg)
    )
    purchases = _first_purchase_times(hits, cfg)
    views = hits.where(F.col("event_name") == cfg.page_view_event).select(*DAY_KEYS, "event_timestamp")
    before = _page_views_before(views, purchases)
    return purchases.join(before, DAY_KEYS, "left").select(
        *DAY_KEYS,
        "first_purchase_time",
        F.coalesce(F.col("pages_before_purchase"), F.lit(0)).cast("long").alias("pages_before_purchase"),
        F.col("purchase_hits").cast("long").alias("purchase_hits"),
    )


# ---------------------------------------------------------------------------
# Session tables of the two reports


LANDING_SESSION_COLUMNS = [
    "session_key",
    "entry_time",
    "event_date",
    "entry_page",
    "id_tracking",
    "univers_affichage",
    "sous_univers",
    "is_user_logged",
    "is_progressed",
    "page_views",
    "is_converted",
]


def landing_sessions(
    events: DataFrame,
    cfg: FunnelConfig = DEFAULT_CONFIG,
    extra: dict | None = None,
    extra_aggs: dict | None = None,
    each_shard: bool = False,
) -> DataFrame:
    """Landing-page sessions: one row per session key that has a
    ``session_start`` hit and an in-scope hit, over all the shards given.

    Entry time, date and page come from the earliest ``session_start``; the
    tracking id from the earliest tracking hit; line and sub-line from the
    earliest in-scope hit of any name (possibly another hit than the entry).
    Login, progression and page views are taken over all hits; page views
    count ``page_view`` hits that have a URL and are NULL without any
    ``page_view``. Internal testers and cookieless users are excluded.
    ``each_shard`` folds every shard on its own, as separate daily runs would.
    """
    extra_aggs = extra_aggs or {}
    hits = keyed_hits(exclude_user_prefix(events, cfg), cfg, extra=extra)
    ts = F.col("event_timestamp")
    pv = F.col("event_name") == cfg.page_view_event
    folded = hits.groupBy("session_key", *["shard"] * each_shard).agg(
        earliest(
            F.col("event_name") == cfg.session_start_event,
            ts,
            event_date=F.col("event_date"),
            entry_page=strip_query("page_location"),
        ).alias("entry"),
        earliest(is_tracking_hit(cfg), ts, id_tracking=F.col("id_tracking")).alias("trk"),
        earliest(
            is_in_scope(cfg),
            ts,
            univers_affichage=F.col("univers_affichage"),
            sous_univers=F.col("sous_univers"),
        ).alias("scope"),
        F.bool_or(F.coalesce(F.col("user_logged") == cfg.logged_value, F.lit(False))).alias(
            "is_user_logged"
        ),
        F.bool_or(F.coalesce(is_progress_page("type_page", cfg), F.lit(False))).alias("is_progressed"),
        F.count_if(pv).alias("pv_hits"),
        F.count(F.when(pv, F.col("page_location"))).alias("pv_with_url"),
        F.bool_or(is_qualifying_purchase(cfg)).alias("is_converted"),
        *[c.alias(n) for n, c in extra_aggs.items()],
    )
    return folded.where(F.col("entry").isNotNull() & F.col("scope").isNotNull()).select(
        "session_key",
        F.col("entry.ts").alias("entry_time"),
        F.col("entry.event_date").alias("event_date"),
        F.col("entry.entry_page").alias("entry_page"),
        F.col("trk.id_tracking").alias("id_tracking"),
        F.col("scope.univers_affichage").alias("univers_affichage"),
        F.col("scope.sous_univers").alias("sous_univers"),
        "is_user_logged",
        "is_progressed",
        F.when(F.col("pv_hits") > 0, F.col("pv_with_url")).cast("long").alias("page_views"),
        "is_converted",
        *extra_aggs,
    )


FIRST_VIEW_SESSION_COLUMNS = [
    "session_key",
    "event_date",
    "entry_page",
    "univers_affichage",
    "sous_univers",
    "type_page",
    "id_tracking",
    "id_tracking_page",
    "demande_intention",
    "is_user_logged",
    "is_progressed",
    "is_converted",
    "page_views",
    "unique_page_views",
    "pages_before_purchase",
]


def first_view_session_fold(hits: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG, extra_aggs=None) -> DataFrame:
    """One row per session-day of ``hits`` (already keyed and restricted to
    the first-view event names) having a tracking hit and an in-scope hit,
    with every metric except the page counts. ``extra_aggs`` adds aggregate
    columns over the same groups (for custom dimensions).

    Scope is a condition inside each aggregate, never a leading filter:
    tracking and intent may come from out-of-scope hits.
    """
    ts = F.col("event_timestamp")
    scoped = is_in_scope(cfg)
    real, placeholder = _intent_columns(cfg)
    aggs = [
        earliest(
            is_tracking_hit(cfg),
            ts,
            id_tracking=F.col("id_tracking"),
            id_tracking_page=strip_query("page_location"),
        ).alias("trk"),
        real.alias("intent_real"),
        placeholder.alias("intent_placeholder"),
        earliest(
            scoped,
            ts,
            entry_page=strip_query("page_location"),
            univers_affichage=F.col("univers_affichage"),
            sous_univers=F.col("sous_univers"),
            type_page=F.col("type_page"),
        ).alias("entry"),
        F.bool_or(scoped & F.coalesce(F.col("user_logged") == cfg.logged_value, F.lit(False))).alias(
            "is_user_logged"
        ),
        F.bool_or(scoped & F.coalesce(is_progress_page("type_page", cfg), F.lit(False))).alias(
            "is_progressed"
        ),
        F.bool_or(is_qualifying_purchase(cfg)).alias("is_converted"),
        F.min(F.when(is_qualifying_purchase(cfg), ts)).alias("first_purchase_time"),
    ]
    extra_aggs = extra_aggs or {}
    aggs += [c.alias(n) for n, c in extra_aggs.items()]
    folded = hits.groupBy(*DAY_KEYS).agg(*aggs)
    return folded.where(F.col("trk").isNotNull() & F.col("entry").isNotNull()).select(
        *DAY_KEYS,
        F.col("entry.entry_page").alias("entry_page"),
        F.col("entry.univers_affichage").alias("univers_affichage"),
        F.col("entry.sous_univers").alias("sous_univers"),
        F.col("entry.type_page").alias("type_page"),
        F.col("entry.ts").alias("entry_time"),
        F.col("trk.id_tracking").alias("id_tracking"),
        F.col("trk.id_tracking_page").alias("id_tracking_page"),
        F.when(F.col("intent_real").isNotNull(), F.col("intent_real.v"))
        .when(F.col("intent_placeholder").isNotNull(), F.lit(cfg.intent_placeholder))
        .alias("demande_intention"),
        "is_user_logged",
        "is_progressed",
        "is_converted",
        "first_purchase_time",
        *extra_aggs.keys(),
    )


def with_first_purchase(hits: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """Every hit with the time of its session-day's first qualifying purchase.
    The window shares its exchange with the grouping of the same session-days
    that follows."""
    purchase = F.when(is_qualifying_purchase(cfg), F.col("event_timestamp"))
    return hits.withColumn("first_purchase_time", F.min(purchase).over(Window.partitionBy(*DAY_KEYS)))


def page_count_aggs(cfg: FunnelConfig) -> dict:
    """Aggregates over hits from ``with_first_purchase``: in-scope page views,
    distinct non-NULL raw URLs among them, and views up to the first purchase."""
    view = is_in_scope(cfg) & (F.col("event_name") == cfg.page_view_event)
    return {
        "page_views": F.count_if(view),
        "unique_page_views": F.count_distinct(F.when(view, F.col("page_location"))),
        "pages_before_purchase": F.count_if(view & (F.col("event_timestamp") <= F.col("first_purchase_time"))),
    }


def first_view_sessions(
    events: DataFrame,
    cfg: FunnelConfig = DEFAULT_CONFIG,
    extra: dict | None = None,
    extra_aggs: dict | None = None,
    keep_internal: bool = False,
) -> DataFrame:
    """Tracked session-days of the first-view report.

    Hits are the ``debug``, ``page_view`` and ``purchase`` rows with a session
    key. A session-day is kept when it has a valid tracking hit (any scope)
    and an in-scope hit. Entry page, line, sub-line and page type come from
    its earliest in-scope hit; tracking id and page from its earliest tracking
    hit; intent from its earliest real intent, else the placeholder. Login,
    progression and page counts are over in-scope hits only.
    ``keep_internal`` also returns ``entry_time`` and ``first_purchase_time``.
    """
    hits = with_first_purchase(keyed_hits(events, cfg, cfg.first_view_events, extra), cfg)
    sessions = first_view_session_fold(hits, cfg, {**page_count_aggs(cfg), **(extra_aggs or {})})
    return sessions.select(
        *FIRST_VIEW_SESSION_COLUMNS,
        *(["entry_time", "first_purchase_time"] if keep_internal else []),
        *(extra_aggs or {}).keys(),
    )
