"""Changing stored tables a partition at a time.

The tables are external tables of the catalog, partitioned by one column. A change
writes new files to a new folder, notes in the table's properties which partitions
will point there, and then moves them. Nothing that was stored is overwritten or
deleted: partitions that are dropped or moved leave their files where they are.

A run that fails while writing leaves the table as it was. One that fails while
partitions move is completed by the next change, from the note, before anything
else is read. So rows that go from one partition to another are neither lost nor
doubled. Only one change of a table may run at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_PENDING = "webfunnel.moving_partitions"
_PLAIN = re.compile(r"[\w-]+")


#: Partitions whose files one task keeps open at a time.
_OPEN_FILES = 64


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Inside, tasks that write partitions keep a file open for each instead of
    sorting their rows by partition first, which spills rows many times the size
    of the files. A task with more partitions than that sorts the rest."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def create_table(rows: DataFrame, table: str, column: str, folder: str) -> None:
    """Store ``rows`` as a new external table in ``folder``, partitioned by ``column``."""
    with unsorted_writes(rows.sparkSession):
        rows.write.option("path", folder).partitionBy(column).format("parquet").saveAsTable(table)


def partitions(spark: SparkSession, table: str) -> list[str]:
    """Values of the partition column, from the catalog alone."""
    return sorted(r["partition"].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect())


def _property(spark: SparkSession, table: str) -> str | None:
    return next((r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r["key"] == _PENDING), None)


def finish_change(spark: SparkSession, table: str) -> None:
    """Complete a change that an earlier run noted but did not finish."""
    noted = _property(spark, table)
    if noted is None:
        return
    change = json.loads(noted)
    for value, place in change["places"].items():
        partition = f"PARTITION ({change['column']} = '{value}')"
        if place is None:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partition}")
        else:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{place}'")
            spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{place}'")
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{_PENDING}')")
    spark.catalog.refreshTable(table)


def _change(spark: SparkSession, table: str, column: str, places: dict[str, str | None]) -> None:
    if odd := [v for v in places if not _PLAIN.fullmatch(v)]:
        raise ValueError(f"partition values must be letters, digits, - and _: {odd}")
    if places:
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_PENDING}' = '{json.dumps({'column': column, 'places': places})}')")
        finish_change(spark, table)


def drop_partitions(spark: SparkSession, table: str, column: str, values: Iterable[str]) -> None:
    """Remove whole partitions from the table; their files stay."""
    _change(spark, table, column, dict.fromkeys(values))


def replace_partitions(rows: DataFrame, table: str, column: str, values: Iterable[str], folder: str) -> None:
    """Let the partitions ``values`` hold exactly ``rows``, written to the new
    ``folder``. A partition without rows is dropped; all others stay as they are."""
    spark = rows.sparkSession
    with unsorted_writes(spark):
        rows.select(*spark.table(table).columns).write.partitionBy(column).parquet(folder)
    written = spark.read.schema(rows.schema).parquet(folder).select(column).distinct().collect()
    filled = {str(r[column]) for r in written}
    if stray := filled.difference(values):
        raise ValueError(f"rows of other partitions: {sorted(stray)}")
    _change(spark, table, column, {v: f"{folder}/{column}={v}" if v in filled else None for v in values})
