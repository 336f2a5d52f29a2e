"""Exports grow: rows that no comparison needs are not shuffled, and rows are not
sorted to be stored by shard. All hits are made up."""

import uuid

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.test_golden import event
from webfunnel.functions.key_bits import split_by_keys
from webfunnel.operators.quality import event_quality_summary, intraday_overlap
from webfunnel.plans.erasure import mark_erased_events
from webfunnel.schema import EVENT_SCHEMA
from webfunnel.sources.partitions import create_table, replace_partitions
from webfunnel.sources.shards import dedupe_events, ingest_event_shards


@pytest.fixture
def shuffling(spark):
    """Joins as they are planned for large tables."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in changed}
    for settings in (changed, before):
        for k, v in settings.items():
            spark.conf.set(k, v)
        if settings is changed:
            yield


def partitions_of(rows):
    return rows.groupBy(F.spark_partition_id()).count().count()


def test_keys_split_rows(spark):
    rows, keys = spark.range(-5000, 5000), spark.range(0, 9000, 100)
    maybe, none = split_by_keys(rows, F.xxhash64("id"), keys, F.xxhash64("id"))
    found, others = {r.id for r in maybe.collect()}, {r.id for r in none.collect()}
    assert found >= set(range(0, 5000, 100)) and len(found) < 100
    assert not found & others and found | others == set(range(-5000, 5000))


def test_rows_that_come_once_stay_in_place(spark, shuffling):
    once = [event(f"u{n}", n, "page_view", "/a") for n in range(40)]
    again = [event(None, 7, "page_view", None, session_id=None)] * 3
    rows = spark.createDataFrame(once + again, EVENT_SCHEMA).repartition(3)
    left = dedupe_events(rows)
    assert sorted(map(repr, left.collect())) == sorted(map(repr, rows.distinct().collect())) and left.count() == 41
    assert partitions_of(left.where("user_pseudo_id IS NOT NULL")) <= 3


def exchanged(frame, capsys):
    frame.explain()
    return capsys.readouterr().out


def test_repeats_per_shard_are_found_by_hashes(spark, capsys):
    rows = spark.createDataFrame([event("a", 1, "page_view")] * 2 + [event("b", 1, "page_view")], EVENT_SCHEMA)
    summary = event_quality_summary(rows)
    assert (summary.first()["rows"], summary.first()["distinct_rows"]) == (3, 2)
    assert "getbit" in exchanged(summary, capsys)


def test_overlap_compares_only_rows_that_may_be_equal(spark, capsys):
    daily = [event(f"u{n}", n, "page_view") for n in range(5)]
    provisional = [(*r[:-1], "intraday_20240101") for r in [*daily[:2], daily[0], event("x", 9, "page_view")]]
    overlap = intraday_overlap(spark.createDataFrame(daily + provisional, EVENT_SCHEMA))
    assert [tuple(r)[1:] for r in overlap.collect()] == [(True, 4, 3, 1)]
    assert "getbit" in exchanged(overlap, capsys)


def test_anonymous_hits_do_not_meet_in_one_task(spark, shuffling):
    rows = [(None, f"b{n}") for n in range(300)] + [("u7", "a"), (None, "a")]
    events = spark.createDataFrame(rows, "user_id string, user_pseudo_id string").repartition(4)
    marked = mark_erased_events(events, spark.createDataFrame([("u7",)], "user_id string"))
    assert marked.where("erased").count() == 2 and marked.count() == 302
    assert partitions_of(marked.where("user_id IS NULL AND NOT erased")) == 4


@pytest.mark.parametrize("store", ["ingest", "create", "replace"])
def test_rows_are_stored_without_sorting(spark, tmp_path, store):
    """Tasks note how many files they may keep open; with none they sort."""
    open_files = F.udf(lambda _: TaskContext.get().getLocalProperty("spark.sql.maxConcurrentOutputFileWriters"))
    hits = spark.createDataFrame([event("a", 1, "page_view")], EVENT_SCHEMA)
    rows = hits.withColumn("stream_id", open_files("stream_id"))
    if store == "ingest":
        stored, _ = ingest_event_shards(rows, f"{tmp_path}/table")
    else:
        table = f"t_{uuid.uuid4().hex}"
        create_table(rows if store == "create" else hits, table, "shard", f"{tmp_path}/table")
        if store == "replace":
            replace_partitions(rows, table, "shard", ["20240101"], f"{tmp_path}/change")
        stored = spark.table(table)
    assert int(stored.first()["stream_id"]) > 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
