"""Shared assertion helpers and test data builders."""

from collections import Counter
from pathlib import Path

import duckdb

from orderloom.operators.skew import SLICE_ROWS_SETTING
from orderloom.session import create_local_df

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

# Force small inputs through large-data code paths: shuffle joins, many tasks and hot keys.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SLICE_ROWS_SETTING: "8",
}
# A time zone whose DST transition skips midnight, with ANSI mode disabled.
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.ansi.enabled": "false",
}


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, rounding doubles to 12 significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same column names, types and rows as a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = (
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        )
        assert df.dtypes == list(zip(result.columns, expected_types))
        actual = to_multiset(df)
        expected = to_multiset(result.fetchall())
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def make_raw_records(spark, table, *records):
    """Build raw records with `row_pos` starting at 1, filling omitted trailing fields with null."""
    num_fields = len(table.fields)
    rows = [
        (row_pos, *fields, *[None] * (num_fields - len(fields)))
        for row_pos, fields in enumerate(records, 1)
    ]
    return create_local_df(spark, rows, table.raw_schema)


def order(order_id, status="delivered", purchased="2018-01-02 10:00:00", customer="c1"):
    """Return the field values of a valid order record."""
    return order_id, customer, status, purchased, None, None, None, "2018-12-31"


def make_review(review_id, order_id, score="5", created="2018-01-10"):
    """Return the field values of a valid review record."""
    return review_id, order_id, score, None, None, created, None


def read_parquet_rows(data_dir, table_name) -> list[tuple]:
    """Read all rows of a table in `data_dir` without using Spark."""
    with connect_duckdb(data_dir) as connection:
        return connection.table(table_name).fetchall()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
