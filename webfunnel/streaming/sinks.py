"""Idempotent micro-batch sinks.

``foreachBatch`` may replay a batch after a failure. Every sink here writes
a batch's rows under its ``batch_id`` partition with dynamic partition
overwrite, so a replay replaces what the first attempt wrote instead of
adding to it; together with the stream's checkpoint this gives exactly-once
results. "Latest row per key" tables are kept as such logs and resolved at
read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows to ``path`` under ``batch_id``,
    replacing any rows an earlier attempt of the same batch wrote."""
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("batch_id", *(partition_by or [])).parquet(path)


def read_log(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """For each key, the row of the newest batch that wrote it (an aggregate
    with ``max_by``, combined map-side)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
