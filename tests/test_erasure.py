"""Erasing customers: everyone else's rows stay, a broken run can be repeated,
and a second run finds nothing."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from webfunnel import jobs
from webfunnel.plans import erasure
from webfunnel.sources.partitions import create_table


def bag(rows):
    return Counter(map(repr, rows.select(*sorted(rows.columns)).collect()))


def store(rows, folder):
    name = f"t_{uuid.uuid4().hex}"
    create_table(rows, name, "shard", f"{folder}/{name}")
    return name


def test_browsers_shared_with_others_keep_anonymous_hits(spark):
    """Made-up hits: browser a belongs to u7 alone, b is shared, c never signed in."""
    rows = [("a", None), ("a", "u7"), ("a", None), ("b", "u7"), ("b", "u8"), ("b", None), ("c", None), (None, None), (None, "u7")]
    customers = spark.createDataFrame([("u7",), ("u7",), (None,)], "user_id string")
    marked = erasure.mark_erased_events(spark.createDataFrame(rows, "user_pseudo_id string, user_id string"), customers)
    gone = Counter((r.user_pseudo_id, r.user_id) for r in marked.where("erased").collect())
    assert gone == {("a", None): 2, ("a", "u7"): 1, ("b", "u7"): 1, (None, "u7"): 1} and marked.count() == len(rows)


def test_broken_run_is_repeated(spark, sf0001, tmp_path, monkeypatch):
    events, items = jobs.events_table(spark, sf0001), jobs.read_table(spark, sf0001, "event_items")
    customers = events.select("user_id").where(F.col("user_id").endswith("7"))
    marked = erasure.mark_erased_events(events, customers)
    want = bag(marked.where("NOT erased").drop("erased")), bag(erasure.mark_erased_items(items, marked).where("NOT erased").drop("erased"))
    tables = store(events, tmp_path), store(items, tmp_path)

    real = erasure.replace_partitions

    def fail_on_events(rows, table, *rest):
        if table == tables[0]:
            raise RuntimeError("stopped")
        real(rows, table, *rest)

    monkeypatch.setattr(erasure, "replace_partitions", fail_on_events)
    with pytest.raises(RuntimeError, match="stopped"):
        erasure.erase_customers(spark, *tables, customers, f"{tmp_path}/first")
    monkeypatch.undo()
    assert bag(spark.table(tables[0])) == bag(events)
    erasure.erase_customers(spark, *tables, customers, f"{tmp_path}/second")
    assert (bag(spark.table(tables[0])), bag(spark.table(tables[1]))) == want
    again = erasure.erase_customers(spark, *tables, customers, f"{tmp_path}/third")
    assert again.where("rows_erased > 0").count() == 0 and again.count() > 0
