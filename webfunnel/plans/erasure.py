"""Erasing customers from the stored event tables on their request.

A customer's hits are those with their ``user_id``, and those from before they
signed in: without a ``user_id``, from a browser that only erased customers ever
signed in with. A browser shared with anyone else keeps its anonymous hits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webfunnel.functions.key_bits import split_by_keys
from webfunnel.sources.partitions import finish_change, replace_partitions

#: What a shop hit has in common with its row in the export.
HIT_KEY = ["event_date", "event_timestamp", "event_name", "user_pseudo_id", "shard"]


def mark_erased_events(events: DataFrame, customers: DataFrame) -> DataFrame:
    """``events`` with a column ``erased``, never NULL. ``customers`` has a column
    ``user_id``; repeats and NULLs in it don't matter."""
    listed = customers.where("user_id IS NOT NULL").select(F.col("user_id").alias("listed")).distinct()
    signed_in = events.where("user_id IS NOT NULL AND user_pseudo_id IS NOT NULL").select("user_id", "user_pseudo_id")
    browsers = (
        signed_in.join(listed, F.col("user_id") == F.col("listed"), "left")
        .groupBy("user_pseudo_id")
        .agg(F.bool_and(F.col("listed").isNotNull()).alias("theirs"))
        .where("theirs")
    )
    # Who a hit belongs to: its customer, or without one its browser.
    gone = listed.select(F.lit(True).alias("known"), F.col("listed").alias("who")).union(browsers.select(F.lit(False), "user_pseudo_id"))
    known, who = F.col("user_id").isNotNull(), F.coalesce("user_id", "user_pseudo_id")
    maybe, others = split_by_keys(events, F.xxhash64(known, who), gone, F.xxhash64("known", "who"))
    checked = maybe.join(gone, (known == F.col("known")) & (who == F.col("who")), "left").withColumn("erased", F.col("who").isNotNull())
    return checked.drop("known", "who").union(others.withColumn("erased", F.lit(False)))


def mark_erased_items(items: DataFrame, marked_events: DataFrame) -> DataFrame:
    """``items`` with a column ``erased``: whether the hit's row in the export goes."""
    hits = marked_events.where("erased").select(*[F.col(c).alias(f"hit_{c}") for c in HIT_KEY]).distinct()
    same: Column = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"hit_{c}")) for c in HIT_KEY))
    return items.join(hits, same, "left").withColumn("erased", F.col("hit_shard").isNotNull()).drop(*hits.columns)


def erase_customers(spark: SparkSession, events_table: str, items_table: str, customers: DataFrame, folder: str) -> DataFrame:
    """Remove the customers' rows from both catalog tables, partitioned by
    ``shard``. Returns the record of it, stored in ``folder``/record: rows before
    and rows erased per table and shard.

    Only shards that lose rows are written again, to the new ``folder``. Shop hits
    go first, as they are found through the events: a run that fails can simply be
    repeated. The files that held the erased rows are no longer part of the tables;
    remove them once nobody reads them.
    """
    for table in (events_table, items_table):
        finish_change(spark, table)
    events = mark_erased_events(spark.table(events_table), customers)
    marked = {items_table: mark_erased_items(spark.table(items_table), events), events_table: events}
    counts = [
        rows.groupBy(F.lit(table).alias("table_name"), "shard").agg(
            F.count(F.lit(1)).alias("rows_before"), F.count_if("erased").alias("rows_erased")
        )
        for table, rows in marked.items()
    ]
    counts[0].unionByName(counts[1]).write.parquet(f"{folder}/record")
    record = spark.read.parquet(f"{folder}/record")
    changed = record.where("rows_erased > 0").select("table_name", "shard").collect()
    for table, rows in marked.items():
        shards = sorted(r.shard for r in changed if r.table_name == table)
        if shards:
            kept = rows.where(F.col("shard").isin(shards) & ~F.col("erased")).drop("erased")
            replace_partitions(kept, table, "shard", shards, f"{folder}/{table}")
    return record
