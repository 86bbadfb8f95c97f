"""Star schema for the loan book: one fact table and four dimensions with stable surrogate keys."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable, join_null_safe
from lendgauge.distributed.ordering import add_row_numbers
from lendgauge.distributed.staging import run_concurrently

DIMENSIONS = {
    "borrower": (
        "member_id",
        "emp_title",
        "emp_length",
        "home_ownership",
        "annual_income",
    ),
    "geography": ("address_state",),
    "product": ("grade", "sub_grade", "term", "purpose"),
    "date": ("issue_date",),
}
KEYS = {name: f"{name}_key" for name in DIMENSIONS}


def dimension_table(
    book: DataFrame, name: str, previous: DataFrame | None = None
) -> DataFrame:
    """Build a dimension with one row per natural key in ``book``, using null-safe equality.

    Rows found in ``previous`` keep their surrogate keys; new rows are numbered after its maximum.
    Keys are sequential rather than hashed, so they cannot collide at any scale.
    """
    columns, key = DIMENSIONS[name], KEYS[name]
    current = book.select(*columns).distinct()
    if previous is None:
        return add_row_numbers(current, columns).selectExpr(
            f"row_no AS {key}", *columns
        )
    max_key = previous.agg(F.max(key)).first()[0] or 0
    new_df = add_row_numbers(
        join_null_safe(current, previous, columns, "anti"), columns
    )
    retained_df = join_null_safe(previous, current, columns, "semi")
    return retained_df.unionByName(
        new_df.selectExpr(f"row_no + {max_key} AS {key}", *columns)
    )


def fact_table(book: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build the loan fact table by replacing dimension columns with surrogate keys."""
    lookup_tasks = [
        partial(LookupTable, table, *DIMENSIONS[name], nulls_match=True)
        for name, table in dimensions.items()
    ]
    for lookup in run_concurrently(book.sparkSession, lookup_tasks):
        book = lookup.attach_to(book, "left").drop(*lookup.keys)
    return book


def validate_referential_integrity(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise ``RuntimeError`` unless every foreign key matches exactly one dimension row."""
    pairs = ", ".join(f"'{name}', {KEYS[name]}" for name in dimensions)
    fact_keys = fact.selectExpr(
        f"stack({len(dimensions)}, {pairs}) AS (name, key)", "0 AS rows"
    )
    dim_keys = (
        table.selectExpr(f"'{name}'", KEYS[name], "1")
        for name, table in dimensions.items()
    )
    grouped_keys = reduce(DataFrame.union, dim_keys, fact_keys).groupBy("name", "key")
    if violation := grouped_keys.agg(F.sum("rows").alias("n")).filter("n != 1").first():
        raise RuntimeError(
            f"the {violation.name} key {violation.key} names {violation.n} rows"
        )


def denormalize(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to each dimension on its surrogate key."""
    lookup_tasks = [
        partial(LookupTable, table, KEYS[name]) for name, table in dimensions.items()
    ]
    for lookup in run_concurrently(fact.sparkSession, lookup_tasks):
        fact = lookup.attach_to(fact)
    return fact
