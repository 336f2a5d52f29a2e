"""Column expressions shared by the operators: bag lookups, first-row picks,
exact rounding and URL handling. All are Spark built-ins, so they stay inside
whole-stage code generation."""

from webfunnel.functions.columns import (
    bag_first,
    bag_greatest,
    bag_key_count,
    earliest,
    half_up,
    in_scope,
    is_progress_page,
    local_date,
    local_hour,
    local_wall_clock,
    strip_query,
    session_key,
    yyyymmdd_to_date,
)

__all__ = [
    "bag_first",
    "bag_greatest",
    "bag_key_count",
    "earliest",
    "half_up",
    "in_scope",
    "is_progress_page",
    "local_date",
    "local_hour",
    "local_wall_clock",
    "strip_query",
    "session_key",
    "yyyymmdd_to_date",
]
