"""Reading and maintaining the date-sharded event export."""

from webfunnel.sources.shards import (
    daily_shard_bounds,
    daily_shards,
    dedupe_events,
    ingest_event_shards,
    is_daily_shard,
    latest_daily_shard,
    promote_daily_shard,
    read_events,
    read_table,
    scan_event_shards,
    scan_previous_day,
    shard_for,
)

__all__ = [
    "daily_shard_bounds",
    "daily_shards",
    "dedupe_events",
    "ingest_event_shards",
    "is_daily_shard",
    "latest_daily_shard",
    "promote_daily_shard",
    "read_events",
    "read_table",
    "scan_event_shards",
    "scan_previous_day",
    "shard_for",
]
