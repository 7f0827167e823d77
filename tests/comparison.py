"""Helpers for comparing Spark results with each other, expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb

from farelake.sources.tables import TABLE_SCHEMAS

# Averages of values that are not exact multiples of 0.01, where ties may round either way.
ROUNDING_SENSITIVE_COLUMNS = {"avg_duration_mins", "avg_duration", "avg_speed_mph"}

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    return connection


def select(data_dir, sql):
    """Run a DuckDB query against the source tables and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def values(df, col_name):
    """Collect one column of a DataFrame into a list, preserving row order."""
    return [row[col_name] for row in df.collect()]


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left, right, slack):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=slack)
    return left == right


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows, in any order, within float tolerance."""
    tolerances = [
        0.0101 if name in ROUNDING_SENSITIVE_COLUMNS else 1e-9 for name in df.columns
    ]
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        rows_match = len(left) == len(right) and all(
            map(_values_match, left, right, tolerances)
        )
        assert rows_match, f"{left} != {right}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        sql_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        expected_dtypes = [
            (name, SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in sql_schema
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_rows(df, connection.sql(sql).fetchall())
