"""Generator expressions that reshape wide rows and literal values into long format."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.functions.text import list_sql, quoted


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Generate one output row per mapping of column names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def explode_literal_rows(rows: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Generate rows with the given ``schema`` from literals embedded in the query plan."""
    return F.inline(
        F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    )


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame with one row and no columns."""
    return spark.range(0, 1, 1, numPartitions=1).drop("id")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small literal DataFrame that, unlike ``createDataFrame``, needs no Python worker."""
    return create_single_row_df(spark).select(explode_literal_rows(rows, schema))


def unpivot_columns(
    columns: Sequence[str], position_col: str, value_col: str, value_type: str
) -> Column:
    """Generate one row per column, containing the column's position and value.

    Grouping by position is cheaper than grouping by name; :func:`column_name_at` restores the name.
    """
    values_sql = ", ".join(f"CAST({quoted(name)} AS {value_type})" for name in columns)
    return F.posexplode(F.expr(f"array({values_sql})")).alias(position_col, value_col)


def column_name_at(columns: Sequence[str], position_col: str) -> Column:
    """Return the column name for a position produced by :func:`unpivot_columns`."""
    return F.expr(f"elt({position_col} + 1, {list_sql(columns)})")


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown of later filters on them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do so through a generator.
    """
    return df.select("*", explode_rows([columns]))
