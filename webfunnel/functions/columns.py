"""Scalar and aggregate Column builders.

The export stores parameters as arrays of ``(key, value)`` structs whose keys
may repeat, so lookups are written with higher-order array functions instead
of ``map_from_entries`` (which throws on repeated keys) or ``explode`` (which
multiplies rows and needs a regroup).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bag_first(bag: str | Column, key: str, slot: str = "string_value") -> Column:
    """Value slot of the first bag entry with ``key``; NULL when there is none,
    or when the bag is NULL or empty. Use ``get`` rather than ``[0]`` so an
    empty match gives NULL under ANSI mode."""
    matches = F.filter(_col(bag), lambda p: p["key"] == F.lit(key))
    return F.get(matches, 0)["value"][slot]


def bag_greatest(bag: str | Column, key: str, slot: str = "string_value") -> Column:
    """Greatest non-NULL value among the entries with ``key`` (binary order,
    which is code-point order for UTF-8). Resolves a repeated key the way the
    report pivot does."""
    values = F.transform(
        F.filter(_col(bag), lambda p: p["key"] == F.lit(key)), lambda p: p["value"][slot]
    )
    return F.array_max(values)


def bag_key_count(bag: str | Column, key: str) -> Column:
    """Number of entries with ``key``; 0 for a NULL or empty bag."""
    return F.coalesce(
        F.size(F.filter(_col(bag), lambda p: p["key"] == F.lit(key))), F.lit(0)
    )


def session_key(user: str | Column, session_id: str | Column) -> Column:
    """``user-session_id``. ``concat`` is NULL when either part is NULL, so
    cookieless hits and hits without a session id get no key."""
    return F.concat(_col(user), F.lit("-"), _col(session_id).cast("string"))


def strip_query(url: str | Column) -> Column:
    """URL up to, not including, its first ``?``. A fragment before the ``?``
    stays, a leading ``?`` gives an empty string, and nothing else changes."""
    return F.substring_index(_col(url), "?", 1)


def yyyymmdd_to_date(c: str | Column) -> Column:
    """Parse a ``yyyyMMdd`` string. Under ANSI mode a malformed value fails the
    query instead of silently becoming NULL."""
    return F.to_date(_col(c), "yyyyMMdd")


def half_up(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits``
    decimals, computed exactly on integers; NULL when the denominator is 0 or
    NULL. Both inputs must be non-negative integral counts or sums."""
    scale = 10**digits
    n = numerator.cast("long")
    d = denominator.cast("long")
    q = F.call_function("div", F.lit(2 * scale) * n + d, F.lit(2) * d)
    return F.when(d != 0, (q / F.lit(scale)).cast("double"))


def in_scope(line: str | Column, subline: str | Column, cfg) -> Column:
    """Product line and sub-line both in the configured lists, exact text.
    NULL when either is NULL; wrap in ``coalesce`` where a boolean is needed."""
    return _col(line).isin(list(cfg.scope_lines)) & _col(subline).isin(list(cfg.scope_sublines))


def is_progress_page(type_page: str | Column, cfg) -> Column:
    """Page type contains one of the progress markers, case-sensitively."""
    cond = None
    for m in cfg.progress_markers:
        c = _col(type_page).contains(m)
        cond = c if cond is None else (cond | c)
    return cond


def earliest(cond: Column, ts: Column, **payload: Column) -> Column:
    """Struct ``(ts, payload...)`` of the earliest row where ``cond`` holds.

    ``min`` over a struct compares field by field, so ties on the timestamp are
    broken by the payload in the order given, NULLs first. NULL payload values
    are kept: the first row without a URL gives a NULL URL rather than the URL
    of a later row. The state is one struct per group, so partial aggregation
    applies and a hot group never has to sit in one task.
    """
    fields = [ts.alias("ts")] + [c.alias(name) for name, c in payload.items()]
    return F.min(F.when(cond, F.struct(*fields)))


def local_wall_clock(ts_micros: str | Column, tz: str) -> Column:
    """Epoch microseconds as a ``timestamp_ntz`` wall clock in time zone ``tz``,
    daylight saving applied. Working on ``timestamp_ntz`` keeps the result
    independent of the session time zone."""
    utc = F.timestamp_add("MICROSECOND", _col(ts_micros), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(ts_micros: str | Column, tz: str) -> Column:
    """Calendar date of an epoch-microsecond timestamp in time zone ``tz``."""
    return F.to_date(local_wall_clock(ts_micros, tz))


def local_hour(ts_micros: str | Column, tz: str) -> Column:
    """Hour 0-23 of an epoch-microsecond timestamp in time zone ``tz``."""
    return F.hour(local_wall_clock(ts_micros, tz))
