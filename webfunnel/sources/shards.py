"""The event export: one shard per day, named ``yyyyMMdd``, plus provisional
``intraday_yyyyMMdd`` shards that the exporter replaces later.

In storage the table is partitioned by ``shard`` so every filter below on that
column becomes a partition filter and prunes whole directories. All functions
return lazy DataFrames; the only driver round trips are the single-value
lookups of the newest or oldest shard name.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from webfunnel.functions.columns import local_date
from webfunnel.functions.key_bits import split_by_keys
from webfunnel.schema import EVENT_COLUMNS, EVENT_SCHEMA
from webfunnel.sources.partitions import drop_partitions, finish_change, partitions, replace_partitions, unsorted_writes

DAILY_SHARD_PATTERN = r"^[0-9]{8}$"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``{data_dir}/{name}.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw export read with its declared nested schema (``shard`` as a
    string, never inferred as a number)."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def is_daily_shard(shard: str | Column = "shard") -> Column:
    c = F.col(shard) if isinstance(shard, str) else shard
    return c.rlike(DAILY_SHARD_PATTERN)


def shard_for(day: dt.date | str) -> str:
    """``yyyyMMdd`` name of the daily shard of ``day``."""
    if isinstance(day, str):
        return day.replace("-", "") if len(day) == 10 else day
    return day.strftime("%Y%m%d")


def as_date(day: dt.date | str) -> dt.date:
    if isinstance(day, dt.date):
        return day
    s = shard_for(day)
    return dt.date(int(s[:4]), int(s[4:6]), int(s[6:8]))


def scan_event_shards(events: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily shards whose name lies in ``[start, end]`` (string order, which is
    date order for ``yyyyMMdd``). Intraday shards never match."""
    a, b = shard_for(start), shard_for(end)
    return events.where(is_daily_shard() & F.col("shard").between(a, b))


def daily_shards(events: DataFrame, day: dt.date | str) -> DataFrame:
    """The daily shard of one day."""
    return events.where(F.col("shard") == F.lit(shard_for(day)))


def scan_previous_day(events: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The daily shard of the day before ``as_of`` (default: today in UTC)."""
    as_of_date = as_date(as_of) if as_of is not None else dt.datetime.now(dt.timezone.utc).date()
    return daily_shards(events, as_of_date - dt.timedelta(days=1))


def daily_shard_bounds(events: DataFrame) -> tuple[dt.date, dt.date] | None:
    """Oldest and newest day that has a daily shard, or None. Reads only the
    ``shard`` column (partition metadata when the table is partitioned)."""
    row = (
        events.select("shard")
        .where(is_daily_shard())
        .agg(F.min("shard").alias("lo"), F.max("shard").alias("hi"))
        .first()
    )
    if row is None or row["lo"] is None:
        return None
    return as_date(row["lo"]), as_date(row["hi"])


def latest_daily_shard(events: DataFrame) -> dt.date | None:
    bounds = daily_shard_bounds(events)
    return None if bounds is None else bounds[1]


def dedupe_events(events: DataFrame) -> DataFrame:
    """Each distinct export row once, comparing all seventeen columns with
    nested bags entry by entry. Copies in an intraday and a daily shard differ
    in ``shard`` and both stay. Only hashes of all rows are shuffled, and whole
    rows where a hash comes more than once."""
    rows, whole = events.select(*EVENT_COLUMNS), F.xxhash64(*EVENT_COLUMNS)
    repeated = rows.groupBy(whole.alias("row_hash")).count().where("count > 1")
    maybe, once = split_by_keys(rows, whole, repeated, F.col("row_hash"))
    return once.union(maybe.distinct())


def promote_daily_shard(events: DataFrame) -> DataFrame:
    """Drop intraday shards whose daily shard has arrived; keep the others.

    The set of daily shard names is tiny (one per day), so it is collected as
    a distinct list of partition values and applied as a partition filter,
    which prunes the superseded intraday directories without a join.
    """
    daily = [
        r["shard"]
        for r in events.select("shard").where(is_daily_shard()).distinct().collect()
    ]
    superseded = [f"intraday_{d}" for d in daily]
    if not superseded:
        return events
    return events.where(~F.col("shard").isin(superseded))


def promote_stored_shards(spark: SparkSession, table: str) -> list[str]:
    """Remove superseded intraday shards from the stored event table (see
    ``partitions``). Reads no rows, only the names of shards. Returns those removed."""
    finish_change(spark, table)
    stored = set(partitions(spark, table))
    superseded = sorted(s for s in stored if s.startswith("intraday_") and s.removeprefix("intraday_") in stored)
    drop_partitions(spark, table, "shard", superseded)
    return superseded


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid row, else the first broken rule.

    Valid: ``event_date`` a real calendar date written ``yyyyMMdd``; timestamp
    and name present; ``shard`` equal to ``event_date`` or to ``intraday_``
    followed by it. ``try_to_date`` keeps a bad date from failing the load.
    """
    parsed = F.try_to_date(F.col("event_date"), "yyyyMMdd")
    real_date = (
        F.col("event_date").rlike(DAILY_SHARD_PATTERN)
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyyMMdd") == F.col("event_date"))
    )
    shard_ok = (F.col("shard") == F.col("event_date")) | (
        F.col("shard") == F.concat(F.lit("intraday_"), F.col("event_date"))
    )
    reason = (
        F.when(~F.coalesce(real_date, F.lit(False)), F.lit("bad_event_date"))
        .when(F.col("event_timestamp").isNull(), F.lit("missing_timestamp"))
        .when(F.col("event_name").isNull(), F.lit("missing_event_name"))
        .when(~F.coalesce(shard_ok, F.lit(False)), F.lit("shard_mismatch"))
    )
    return events.withColumn("reason", reason)


def ingest_event_shards(raw: DataFrame, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Load export rows into the table at ``table_path``, partitioned by
    ``shard``. Returns its valid rows and its quarantine, as
    :func:`read_ingested` does.

    Every row lands in exactly one of the two. Both parts of a shard lie in one
    partition, told apart by ``reason``, so a shard delivered again replaces
    both at once, even where all its rows were mended or all are now broken.
    Other shards stay as they are.
    """
    checked = validate_events(raw.select(*EVENT_COLUMNS))
    with unsorted_writes(raw.sparkSession):
        checked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shard").parquet(table_path)
    return read_ingested(raw.sparkSession, table_path)


def read_ingested(spark: SparkSession, table_path: str) -> tuple[DataFrame, DataFrame]:
    """Valid rows of a loaded table, and its quarantined rows with the
    ``reason`` each was refused for."""
    table = spark.read.schema(StructType([*EVENT_SCHEMA.fields, StructField("reason", StringType())])).parquet(table_path)
    valid = table.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    return valid, table.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason")


def _own_day_if_late(days: list[str], time_zone: str) -> Column:
    """Daily shard that a late row belongs to, if it is among ``days``; else NULL."""
    own = F.date_format(local_date("event_timestamp", time_zone), "yyyyMMdd")
    return F.when(is_daily_shard() & (F.col("event_date") > own) & own.isin(days), own)


def refile_late_events(events: DataFrame, time_zone: str = "Europe/Paris", days: list[str] | None = None) -> DataFrame:
    """Rows of daily shards that are filed under a later day than they happened
    on, moved to their own day's shard where that exists (``days``, by default
    the daily shards of ``events``). A shard made of late rows alone would pass
    for a whole day, so none is created. Applying it twice changes nothing more.
    Only the names of shards reach the driver."""
    if days is None:
        days = [r["shard"] for r in events.select("shard").where(is_daily_shard()).distinct().collect()]
    own = _own_day_if_late(days, time_zone)
    return events.withColumns({name: F.coalesce(own, name) for name in ("event_date", "shard")})


def refile_stored_events(spark: SparkSession, table: str, folder: str, time_zone: str = "Europe/Paris") -> list[str]:
    """Re-file late rows inside the stored event table. Only shards that gain or
    lose rows are written again, to the new ``folder``. Returns their names."""
    finish_change(spark, table)
    days = [s for s in partitions(spark, table) if re.fullmatch(DAILY_SHARD_PATTERN, s)]
    moves = spark.table(table).select("shard", _own_day_if_late(days, time_zone).alias("own")).where("own is not null").distinct().collect()
    changed = sorted({name for move in moves for name in move})
    if changed:
        rows = refile_late_events(spark.table(table).where(F.col("shard").isin(changed)), time_zone, days)
        replace_partitions(rows, table, "shard", changed, folder)
    return changed
