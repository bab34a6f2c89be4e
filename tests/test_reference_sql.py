"""Each query with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import os

import duckdb
import pytest

from paddock.plans import queries
from paddock.plans.sql import statements
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark

TABLES = ("laps", "session_results", "weather", "calendar", "circuits", "grids", "entry_feed")


# The regular tables, and a small copy with nulls, repeated rows and repeated keys.
FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} is not in the test data folder")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(statements()))
def test_query_matches_reference_sql(name, spark, folder, duck):
    got_df = getattr(queries, name)(spark, folder)
    columns = got_df.columns
    got = rows_of_spark(got_df, columns)
    want = rows_of_duckdb(duck, statements()[name], columns)
    assert_same_rows(got, want)
