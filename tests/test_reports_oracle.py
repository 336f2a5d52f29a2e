"""Every query that has cross-check SQL beside its code, against that SQL run
by DuckDB over the same tables. The SQL is written independently, with joins
and row_number where the library uses fused conditional aggregates."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.conftest import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from webfunnel import jobs

PKG = Path(jobs.__file__).parent
SQL_FILES = sorted(PKG.rglob("*.sql"))


def compare(spark, sql_path, folder):
    """Compare a job with its SQL; returns how many rows both have."""
    data_dir = str(data_root() / folder)
    job = getattr(jobs, f"{sql_path.stem}_job")
    con = duck(data_dir)
    sql = sql_path.read_text()
    columns = con.sql(sql).columns
    got = rows_of_spark(job(spark, data_dir), columns)
    want = rows_of_duck(con, sql, columns)
    assert_same_rows(got, want, sql_path.stem)
    return len(want)


@pytest.mark.parametrize("sql_path", SQL_FILES, ids=[p.stem for p in SQL_FILES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, sql_path, folder):
    compare(spark, sql_path, folder)
