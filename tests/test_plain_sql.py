"""Compare each query with its plain SQL equivalent, run in DuckDB on the provided tables."""

import os

import duckdb
import pytest

from readflow.cli import QUERIES
from readflow.queries import plain_sql
from readflow.sources.tables import SCHEMAS
from tests.support import Result, assert_same_rows


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(plain_sql, name.upper())]
)
def test_query_matches_duckdb_sql(name, spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        expected = connection.sql(getattr(plain_sql, name.upper())).fetchall()
    assert expected
    assert_same_rows(Result.of(QUERIES[name](spark, data_dir)), expected)
