"""Cuts of the tracked session-days (the first-view sessions) by other
dimensions: channel, device, intent, login, visitor type, hour, and funnel
stage, plus revenue and timing of conversions.

Every function takes the export restricted to the shards of interest,
folds it into session-days with ``first_view_sessions`` (one scan and one
session-level exchange), keeps sessions with a known entry page, and
aggregates to a small result. Extra per-session values are added as further
aggregates of the same fold, never as another pass over the hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webfunnel.config import DEFAULT_CONFIG, FunnelConfig
from webfunnel.functions.columns import bag_first, bag_greatest, earliest, half_up, local_hour
from webfunnel.operators.hits import is_in_scope, is_qualifying_purchase, qualifying_purchases
from webfunnel.operators.rollups import funnel_figures, funnel_rollup, mean, min_support, order_report
from webfunnel.operators.sessions import DAY_KEYS, first_view_session_fold, first_view_sessions, keyed_hits, landing_sessions


def _sessions(events, cfg, extra=None, extra_aggs=None, keep_internal=False) -> DataFrame:
    s = first_view_sessions(events, cfg, extra=extra, extra_aggs=extra_aggs, keep_internal=keep_internal)
    return s.where(F.col("entry_page").isNotNull())


def _rate(part, whole, digits=2):
    return half_up(F.lit(100) * part, whole, digits)


def first_view_report_by_channel(events: DataFrame, campaigns: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel per date, marketing channel, line and sub-line. The channel is
    that of the campaign whose code equals the session's tracking id exactly;
    ``unknown`` when none does. The campaign table is a fixed-size dimension
    (one row per code), joined to the session table."""
    channels = campaigns.select(F.col("id_tracking").alias("code"), "channel").withColumn("known", F.lit(True))
    s = _sessions(events, cfg)
    joined = s.join(channels, s["id_tracking"] == channels["code"], "left")
    channel = F.when(F.col("known").isNull(), F.lit("unknown")).otherwise(F.col("channel"))
    total = F.count(F.lit(1))
    conv = F.count_if("is_converted")
    return joined.groupBy("event_date", channel.alias("channel"), "univers_affichage", "sous_univers").agg(
        total.alias("total_sessions"),
        F.count_if("is_progressed").alias("progressed_sessions"),
        conv.alias("converted_sessions"),
        _rate(conv, total).alias("conversion_rate"),
    )


def first_view_report_by_device(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel per date, device category of the earliest in-scope hit, line and
    sub-line."""
    device = earliest(is_in_scope(cfg), F.col("event_timestamp"), device=F.col("device_category"))
    s = _sessions(
        events,
        cfg,
        extra={"device_category": F.col("device.category")},
        extra_aggs={"device_pick": device},
    )
    total = F.count(F.lit(1))
    conv = F.count_if("is_converted")
    return s.groupBy(
        "event_date", F.col("device_pick.device").alias("device_category"), "univers_affichage", "sous_univers"
    ).agg(
        total.alias("total_sessions"),
        F.count_if("is_user_logged").alias("logged_sessions"),
        conv.alias("converted_sessions"),
        half_up(F.sum("page_views"), total, 2).alias("average_pages_per_session"),
        _rate(conv, total).alias("conversion_rate"),
    )


def top_entry_pages(events: DataFrame, k: int = 10, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ``k`` most visited entry pages of each date, ties kept (rank is 1
    plus the number of pages with more sessions). The window runs over the
    per-page counts of one date, a small input."""
    per_page = _sessions(events, cfg).groupBy("event_date", "entry_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("is_converted").alias("converted_sessions")
    )
    w = Window.partitionBy("event_date").orderBy(F.col("sessions").desc())
    return per_page.withColumn("rank", F.rank().over(w).cast("long")).where(F.col("rank") <= k)


def funnel_stage_counts(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions reaching the configurator, the checkout tunnel and a purchase,
    per date, line and sub-line of the entry hit; stages counted
    independently, markers matched case-sensitively."""
    scoped = is_in_scope(cfg)
    tp = F.col("type_page")
    s = _sessions(
        events,
        cfg,
        extra_aggs={
            "configurator": F.bool_or(scoped & F.coalesce(tp.contains("configurateur"), F.lit(False))),
            "cart": F.bool_or(scoped & F.coalesce(tp.contains("tunnel"), F.lit(False))),
        },
    )
    return s.groupBy("event_date", "univers_affichage", "sous_univers").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("configurator").alias("configurator_sessions"),
        F.count_if("cart").alias("cart_sessions"),
        F.count_if("is_converted").alias("converted_sessions"),
    )


def intent_mix(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions per date and declared intent (exact text), their conversion
    rate and their share of the date's sessions."""
    per_intent = _sessions(events, cfg).groupBy("event_date", "demande_intention").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("is_converted").alias("converted_sessions")
    )
    day_total = F.sum("sessions").over(Window.partitionBy("event_date"))
    return per_intent.select(
        "event_date",
        "demande_intention",
        "sessions",
        "converted_sessions",
        _rate(F.col("converted_sessions"), F.col("sessions")).alias("conversion_rate"),
        _rate(F.col("sessions"), day_total).alias("share"),
    )


def _session_orders(events: DataFrame, sessions: DataFrame, cfg: FunnelConfig) -> DataFrame:
    """Distinct (session-day, transaction id) pairs of the qualifying
    purchases of ``sessions``, each id with its greatest revenue."""
    purchases = qualifying_purchases(events, cfg).where(F.col("session_key").isNotNull())
    orders = purchases.groupBy(*DAY_KEYS, "transaction_id").agg(F.max("purchase_revenue").alias("revenue"))
    return orders.join(sessions.select(*DAY_KEYS), DAY_KEYS, "left_semi")


def campaign_performance(events: DataFrame, campaigns: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions, conversions and order revenue per tracking code, with the
    campaign's name and channel when the code is known exactly. Revenue sums
    each distinct transaction id of the code's sessions once, at its greatest
    non-NULL revenue."""
    s = _sessions(events, cfg)
    per_code = s.groupBy("id_tracking").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("is_converted").alias("converted_sessions")
    )
    orders = _session_orders(events, s, cfg).join(s.select(*DAY_KEYS, "id_tracking"), DAY_KEYS, "inner")
    revenue = (
        orders.groupBy("id_tracking", "transaction_id")
        .agg(F.max("revenue").alias("revenue"))
        .groupBy("id_tracking")
        .agg(F.sum("revenue").alias("revenue"))
    )
    info = campaigns.select(F.col("id_tracking").alias("code"), "campaign_name", "channel").withColumn("known", F.lit(True))
    out = per_code.join(revenue, "id_tracking", "left")
    out = out.join(info, out["id_tracking"] == info["code"], "left")
    return out.select(
        "id_tracking",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "campaign_name",
        "channel",
        "sessions",
        "converted_sessions",
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )


def revenue_by_entry_page(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per date and entry page with a converted session: converted sessions,
    distinct transaction ids of their qualifying purchases, revenue (each id
    once, at its greatest non-NULL revenue; none adds 0) and mean order value."""
    s = _sessions(events, cfg)
    converted = s.where("is_converted")
    per_page = converted.groupBy("event_date", "entry_page").agg(
        F.count(F.lit(1)).alias("converted_sessions")
    )
    orders = _session_orders(events, converted, cfg).join(
        converted.select(*DAY_KEYS, "entry_page"), DAY_KEYS, "inner"
    )
    per_id = orders.groupBy("event_date", "entry_page", "transaction_id").agg(F.max("revenue").alias("revenue"))
    money = per_id.groupBy("event_date", "entry_page").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    out = per_page.join(money, ["event_date", "entry_page"], "left").select(
        "event_date",
        "entry_page",
        "converted_sessions",
        F.coalesce(F.col("transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
    )
    return out.withColumn(
        "average_order_value",
        F.when(F.col("transactions") > 0, F.round(F.col("revenue") / F.col("transactions"), 2)),
    )


def tracking_coverage(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per date: session-days with an in-scope hit, those with a valid
    tracking hit, those whose earliest in-scope hit has a URL, and the tracked
    share in percent."""
    from webfunnel.operators.hits import is_tracking_hit

    hits = keyed_hits(events, cfg, cfg.first_view_events)
    per_session = hits.groupBy(*DAY_KEYS).agg(
        F.bool_or(is_in_scope(cfg)).alias("scoped"),
        F.bool_or(is_tracking_hit(cfg)).alias("tracked"),
        earliest(is_in_scope(cfg), F.col("event_timestamp"), url=F.col("page_location")).alias("entry"),
    )
    scoped = per_session.where("scoped")
    tracked = F.count_if("tracked")
    return scoped.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("scoped_sessions"),
        tracked.alias("tracked_sessions"),
        F.count_if(F.col("tracked") & F.col("entry.url").isNotNull()).alias("tracked_with_entry_page"),
        _rate(tracked, F.count(F.lit(1))).alias("coverage"),
    )


def logged_conversion_split(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Signed-in versus anonymous tracked sessions per date."""
    conv = F.count_if("is_converted")
    total = F.count(F.lit(1))
    return _sessions(events, cfg).groupBy("event_date", "is_user_logged").agg(
        total.alias("sessions"),
        F.count_if("is_progressed").alias("progressed_sessions"),
        conv.alias("converted_sessions"),
        _rate(conv, total).alias("conversion_rate"),
    )


def bounce_rate_by_entry_page(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of sessions per date and entry page with at most one in-scope
    page view."""
    single = F.count_if(F.col("page_views") <= 1)
    total = F.count(F.lit(1))
    return _sessions(events, cfg).groupBy("event_date", "entry_page").agg(
        total.alias("sessions"), single.alias("single_page_sessions"), _rate(single, total).alias("bounce_rate")
    )


def time_to_purchase(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Seconds from a converted session-day's earliest in-scope hit to its
    first qualifying purchase."""
    s = _sessions(events, cfg, keep_internal=True).where("is_converted")
    return s.select(
        *DAY_KEYS,
        "entry_page",
        ((F.col("first_purchase_time") - F.col("entry_time")) / F.lit(1_000_000.0)).alias("seconds_to_purchase"),
    )


def new_vs_returning_conversion(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Conversion of first-time (session number 1) versus returning visitors;
    NULL when no hit of the session-day carries a session number."""
    s = _sessions(
        events,
        cfg,
        extra={"session_number": bag_first("event_params", cfg.session_number_key, "int_value")},
        extra_aggs={"session_number": F.min("session_number")},
    )
    returning = F.when(F.col("session_number").isNotNull(), F.col("session_number") > 1)
    conv = F.count_if("is_converted")
    total = F.count(F.lit(1))
    return s.groupBy("event_date", returning.alias("returning")).agg(
        total.alias("sessions"), conv.alias("converted_sessions"), _rate(conv, total).alias("conversion_rate")
    )


def hourly_entry_profile(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sessions and conversions by local hour (site time zone) of the
    earliest in-scope hit, per session date."""
    s = _sessions(events, cfg, keep_internal=True)
    return s.groupBy("event_date", local_hour("entry_time", cfg.local_time_zone).alias("local_hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("is_converted").alias("converted_sessions")
    )


def report_session_reconciliation(events: DataFrame, day, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many sessions of one day each report counts and how many both
    count, before any report filter. A full outer join of the two key sets,
    then one aggregate row."""
    a = landing_sessions(events, cfg).select("session_key").withColumn("in_a", F.lit(True))
    b = first_view_sessions(events, cfg).select("session_key").distinct().withColumn("in_b", F.lit(True))
    both = a.join(b, "session_key", "full_outer")
    ina = F.coalesce(F.col("in_a"), F.lit(False))
    inb = F.coalesce(F.col("in_b"), F.lit(False))
    counts = both.agg(
        F.count_if(ina).alias("landing_sessions"),
        F.count_if(inb).alias("first_view_sessions"),
        F.count_if(ina & inb).alias("in_both"),
        F.count_if(ina & ~inb).alias("landing_only"),
        F.count_if(~ina & inb).alias("first_view_only"),
    )
    return counts.select(F.lit(day).cast("date").alias("event_date"), "*")


def session_path_lengths(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """How many in-scope page views converted sessions of each entry page took
    up to their purchase, with shares and running shares."""
    lengths = (
        _sessions(events, cfg)
        .where("is_converted")
        .groupBy("entry_page", F.col("pages_before_purchase").alias("page_views_before"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    page = Window.partitionBy("entry_page")
    total = F.sum("sessions").over(page)
    return lengths.select(
        "*",
        _rate(F.col("sessions"), total).alias("share"),
        _rate(F.sum("sessions").over(page.orderBy("page_views_before")), total).alias("cumulative_share"),
    )


def landing_sessions_by_device(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Landing sessions with a known entry page and tracking id, per date,
    device category of the earliest ``session_start``, line and sub-line. A
    session that runs over midnight counts in each of its daily shards."""
    start = earliest(F.col("event_name") == cfg.session_start_event, F.col("event_timestamp"), device=F.col("device_category"))
    sessions = landing_sessions(
        events, cfg, extra={"device_category": F.col("device.category")}, extra_aggs={"start": start}, each_shard=True
    )
    total = F.count(F.lit(1))
    return (
        sessions.where(F.col("entry_page").isNotNull() & F.col("id_tracking").isNotNull())
        .groupBy("event_date", F.col("start.device").alias("device_category"), "univers_affichage", "sous_univers")
        .agg(
            total.alias("total_sessions"),
            F.count_if("is_user_logged").alias("logged_sessions"),
            F.count_if("is_progressed").alias("progressed_sessions"),
            F.count_if("is_converted").alias("converted_sessions"),
            half_up(F.sum("page_views"), F.count("page_views"), cfg.mean_digits).alias("average_pages_per_session"),
            _rate(F.count_if("is_progressed"), total, cfg.landing_rate_digits).alias("progression_rate"),
            _rate(F.count_if("is_converted"), total, cfg.landing_rate_digits).alias("conversion_rate"),
        )
    )


def export_fields(dimensions: list[str]) -> dict[str, Column]:
    """Values of ``event_params.K`` or ``user_properties.K`` for the parameter
    ``K``, or of fields such as ``device.category``, by the name after the dot."""
    values = {}
    for dimension in dimensions:
        group, name = dimension.split(".", 1)
        read = {"event_params": bag_greatest, "user_properties": bag_first}.get(group)
        values[name] = read(group, name) if read else F.col(group)[name]
    return values


def custom_dimension_report(
    events: DataFrame, dimensions: list[str], min_sessions: int | None = None, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """First-view funnel per date and any fields of the export.

    Dimensions are written as for ``export_fields``. Like the entry page, they
    come from the session's earliest in-scope hit. Groups of fewer than
    ``min_sessions`` are hidden.
    """
    values = export_fields(dimensions)
    raw = {f"dimension {name}": value for name, value in values.items()}
    picked = earliest(is_in_scope(cfg), F.col("event_timestamp"), **{name: F.col(f"dimension {name}") for name in values})
    sessions = _sessions(events, cfg, extra=raw, extra_aggs={"picked": picked})
    metrics = ["is_user_logged", "is_progressed", "is_converted", "page_views", "unique_page_views", "pages_before_purchase"]
    sessions = sessions.select("event_date", *[F.col("picked")[name].alias(name) for name in values], *metrics)
    report = funnel_rollup(sessions, ["event_date", *values], cfg.mean_digits, cfg.first_view_rate_digits)
    return order_report(min_support(report, cfg.first_view_min_sessions if min_sessions is None else min_sessions))


def custom_dimension_landing_report(
    events: DataFrame, dimensions: list[str], min_sessions: int | None = None, cfg: FunnelConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Landing-page funnel per date and any dimensions, each daily shard on its own.

    A dimension is the entry page, line, sub-line or tracking id of
    ``landing_sessions``, or written as for ``export_fields`` and read from the
    session's earliest ``session_start``. Sessions without a value in one of them
    are left out. Groups need ``min_sessions`` and a converted session.
    """
    values = export_fields([d for d in dimensions if "." in d])
    start = earliest(F.col("event_name") == cfg.session_start_event, F.col("event_timestamp"), **{name: F.col(f"dimension {name}") for name in values})
    sessions = landing_sessions(
        events, cfg, extra={f"dimension {name}": v for name, v in values.items()}, extra_aggs={"start": start} if values else None, each_shard=True
    )
    names = [d.split(".", 1)[-1] for d in dimensions]
    columns = [F.col("start")[n].alias(n) if n in values else F.col(n) for n in names]
    known = sessions.select("event_date", *columns, "is_user_logged", "is_progressed", "is_converted", "page_views").dropna(subset=names)
    total, converted = F.count(F.lit(1)), F.count_if("is_converted")
    views = F.when(F.col("is_converted"), F.col("page_views"))
    report = known.groupBy("event_date", *names).agg(
        total.alias("total_sessions"),
        F.count_if("is_user_logged").alias("logged_sessions"),
        F.count_if("is_progressed").alias("progressed_sessions"),
        converted.alias("converted_sessions"),
        F.count_if(F.col("is_converted") & F.col("is_user_logged")).alias("logged_converted_sessions"),
        mean(F.col("page_views"), cfg.mean_digits).alias("average_pages_per_session"),
        F.min(views).alias("min_pages_to_conversion"),
        F.max(views).alias("max_pages_to_conversion"),
        mean(views, cfg.mean_digits).alias("avg_pages_to_conversion"),
        _rate(F.count_if("is_progressed"), total, cfg.landing_rate_digits).alias("progression_rate"),
        _rate(converted, total, cfg.landing_rate_digits).alias("conversion_rate"),
    )
    return min_support(report.where("converted_sessions > 0"), cfg.landing_min_sessions if min_sessions is None else min_sessions)


#: Levels of ``report_with_subtotals`` by the number of columns grouped by.
_LEVELS = {4: "page", 3: "line", 1: "day", 0: "period"}


def report_with_subtotals(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """First-view figures per page, product line, day and in total (``level``),
    all from one fold of the sessions.

    Grouping sets compute every level from the sessions themselves, so means,
    rates and distinct visitors are right where sums of the level below are not.
    No group is hidden. Columns that a level does not group by are NULL.
    """
    visitor = {"user_pseudo_id": F.col("user_pseudo_id")}
    sessions = _sessions(events, cfg, extra=visitor, extra_aggs={"visitor": F.min("user_pseudo_id")})
    dims = ["event_date", "univers_affichage", "sous_univers", "entry_page"]
    # grouping_id has a bit for each column that a level leaves out.
    level = F.element_at(F.create_map(*[F.lit(x) for n, name in _LEVELS.items() for x in ((1 << 4 - n) - 1, name)]), F.grouping_id().cast("int"))
    grouped = sessions.groupingSets([[F.col(d) for d in dims[:n]] for n in _LEVELS], *dims)
    figures = grouped.agg(level.alias("level"), F.count_distinct("visitor").alias("visitors"), *funnel_figures(cfg.mean_digits, cfg.first_view_rate_digits))
    return figures.select("level", *dims, *(c for c in figures.columns if c not in ("level", *dims)))


def ordered_funnel(events: DataFrame, cfg: FunnelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tracked sessions that go through entry, configurator, checkout and
    purchase in this order, per date, line and sub-line.

    Each step is the earliest fitting in-scope hit at or after the step before,
    so a purchase without a checkout before it does not count. ``drop_off`` is
    the share of the previous step's sessions that stop there. The windows share
    the exchange of the session fold.
    """
    session = Window.partitionBy(*DAY_KEYS)
    configurator, checkout = cfg.progress_markers
    time, scoped, page = F.col("event_timestamp"), is_in_scope(cfg), F.col("type_page")
    steps = {
        "configurator": scoped & page.contains(configurator),
        "checkout": scoped & page.contains(checkout) & (time >= F.col("configurator")),
        "purchase": is_qualifying_purchase(cfg) & (time >= F.col("checkout")),
    }
    hits = keyed_hits(events, cfg, cfg.first_view_events)
    for name, reached in steps.items():
        hits = hits.withColumn(name, F.min(F.when(reached, time)).over(session))
    sessions = first_view_session_fold(hits, cfg, {name: F.min(name) for name in steps}).where("entry_page is not null")

    names = ["entry", *steps]
    times = [F.col("entry_time"), *map(F.col, steps)]
    each = [
        F.struct(F.lit(i + 1).alias("step_number"), F.lit(name).alias("step"), times[i].alias("time"), (times[i - 1] if i else F.lit(None).cast("long")).alias("previous"))
        for i, name in enumerate(names)
    ]
    dims = ["event_date", "univers_affichage", "sous_univers"]
    reached = sessions.select(*dims, F.explode(F.array(*each)).alias("s")).select(*dims, "s.*")
    return reached.groupBy(*dims, "step_number", "step").agg(
        F.count("time").alias("sessions"),
        F.median((F.col("time") - F.col("previous")) / 1_000_000).alias("median_seconds"),
        _rate(F.count("previous") - F.count(F.when(F.col("previous").isNotNull(), F.col("time"))), F.count("previous")).alias("drop_off"),
    )
