"""Test helpers for order-insensitive table comparison and querying a data folder with DuckDB."""

import math
from operator import itemgetter
from pathlib import Path

import duckdb

from lendgauge.functions.reshape import create_literal_df
from tests.tables import TABLE_TYPES


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against a data folder and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for name in TABLE_TYPES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` over a column ``x`` containing ``values``."""
    df = create_literal_df(spark, ({"x": value} for value in values), f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def rows(df):
    """Collect a DataFrame as a list of dictionaries."""
    return [row.asDict() for row in df.collect()]


def collect_by_key(df, *key_columns):
    """Collect rows into a dictionary indexed by ``key_columns``, asserting that keys are unique."""
    collected = df.collect()
    by_key = {itemgetter(*key_columns)(row): row for row in collected}
    assert len(by_key) == len(collected), f"{key_columns} is not unique"
    return by_key


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            column: expected_row[column]
            for column in expected_row
            if not _values_equal(actual_row[column], expected_row[column])
        }
        assert not mismatches, f"{actual_row} should have {mismatches}"


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def _row_sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        round(value, 7) for value in row.values() if isinstance(value, float)
    ]
