"""Test helpers for reading tables without Spark and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def read_table_rows(data_dir, name):
    """Read a Parquet table as a list of dicts, replacing NaN column values with None."""
    rows = pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()
    return [
        {column: None if value != value else value for column, value in row.items()}
        for row in rows
    ]


def sql_rows(data_dir, query):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            source = file / "*.parquet" if file.is_dir() else file
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(query)).to_pylist(maps_as_pydicts="strict")


def collect_rows(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df, *keys):
    """Collect rows into a dict indexed by the key columns, asserting that each key is unique."""
    rows = collect_rows(df)
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), "a key occurs twice"
    return rows_by_key


def is_close(actual, expected, tolerance=1e-9):
    if isinstance(expected, dict) and isinstance(actual, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[k], expected[k], tolerance) for k in actual
        )
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(
            is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(df, expected, tolerance=1e-9):
    """Assert that `df` matches the expected rows in any order, comparing floats within a tolerance."""
    sort_columns = [
        column.name
        for column in df.schema
        if "double" not in column.dataType.simpleString()
    ]

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [repr(row[column]) for column in sort_columns]
        )

    actual = collect_rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert (
            not mismatches
        ), f"(actual, expected) {mismatches} in {[actual_row[column] for column in sort_columns]}"
