"""The report table: daily report rows of both kinds, twenty columns.

Storage is Parquet partitioned by ``event_date``. Appends add files and
never rewrite earlier ones. Replacing a report day of a stored table writes
that date alone and then points its partition there, so a failed run leaves the
table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webfunnel.plans.reports import as_report_rows
from webfunnel.schema import REPORT_COLUMNS, REPORT_SCHEMA
from webfunnel.sources.partitions import finish_change, replace_partitions
from webfunnel.sources.shards import as_date

LANDING = "landing"
FIRST_VIEW = "first_view"


def kind_of_row():
    """``first_view`` when the first-view-only mean is set, else ``landing``."""
    return F.when(F.col("average_unique_pages_per_session").isNotNull(), F.lit(FIRST_VIEW)).otherwise(F.lit(LANDING))


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


def write_report_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write report rows (bound to the twenty columns by name) partitioned by
    date."""
    as_report_rows(rows).write.mode(mode).partitionBy("event_date").parquet(path)


def append_report(report: DataFrame, path: str) -> None:
    """Append a report's rows by column name; columns it lacks are NULL.
    Running twice appends twice, as a plain insert would."""
    write_report_table(report, path, mode="append")


def reported_days(table: DataFrame, kind: str) -> DataFrame:
    """Distinct dates holding at least one row of ``kind``."""
    return table.where(kind_of_row() == kind).select("event_date").distinct()


def replace_report_day(table: DataFrame, report: DataFrame, kind: str, day) -> DataFrame:
    """The table with every row of ``kind`` dated ``day`` removed (repeats
    included) and ``report`` added once. Rows of the other kind or other
    dates stay as they are. Idempotent for the same arguments."""
    keep = table.where(~((kind_of_row() == kind) & (F.col("event_date") == F.lit(day).cast("date"))))
    return keep.select(*REPORT_COLUMNS).unionByName(as_report_rows(report))


def replace_stored_day(report: DataFrame, table: str, kind: str, day, folder: str) -> None:
    """Replace the ``kind`` rows dated ``day`` of a stored report table by
    ``report`` (see ``partitions``). Only that date is read and written."""
    spark = report.sparkSession
    finish_change(spark, table)
    date = as_date(day)
    stored = spark.table(table).where(F.col("event_date") == F.lit(date))
    replace_partitions(replace_report_day(stored, report, kind, date), table, "event_date", [date.isoformat()], folder)
