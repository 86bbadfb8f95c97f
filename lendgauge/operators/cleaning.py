"""Transform raw rows into the cleaned rows that every report reads. No row is dropped or repaired."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendgauge.functions.dates import month_name_sql
from lendgauge.functions.text import clean_column_sql, list_sql, quoted
from lendgauge.schema import (
    APPLICATION_TYPES,
    BAD_STATUSES,
    EMP_LENGTHS,
    GOOD_STATUSES,
    LOAN_TYPES,
    UPDATE_TYPES,
    find_missing_columns,
    require_columns,
)

GOOD_LOAN = "Good Loan"
BAD_LOAN = "Bad Loan"
UNKNOWN_EMP_LENGTH_ORDER = 99

# Unknown statuses are left unclassified so they stay visible and skew neither good nor bad totals.
LOAN_QUALITY_SQL = (
    f"CASE WHEN loan_status IN ({list_sql(GOOD_STATUSES)}) THEN '{GOOD_LOAN}'"
    f" WHEN loan_status IN ({list_sql(BAD_STATUSES)}) THEN '{BAD_LOAN}' ELSE 'Unclassified' END"
)
_EMP_LENGTH_RANKS = " ".join(
    f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(EMP_LENGTHS)
)


def emp_length_order_sql(column: str) -> str:
    """Return SQL for the employment length sort key; unknown values sort last."""
    return f"CASE {column} {_EMP_LENGTH_RANKS} ELSE {UNKNOWN_EMP_LENGTH_ORDER} END"


DERIVED_SQL = {
    "issue_year": "year(issue_date)",
    "issue_month": "month(issue_date)",
    "issue_month_name": month_name_sql("month(issue_date)"),
    "issue_month_short": month_name_sql("month(issue_date)", short=True),
    "loan_quality": LOAN_QUALITY_SQL,
    "emp_length_order": emp_length_order_sql("emp_length"),
}


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns given as SQL expressions."""
    columns = {name: quoted(name) for name in df.columns} | dict(expressions)
    return df.selectExpr(*(f"{sql} AS {quoted(name)}" for name, sql in columns.items()))


def cleaning_sql(df: DataFrame, types: Mapping[str, str]) -> dict[str, str]:
    """Return the cleaning SQL for each column in ``types``. Raise if a column is missing."""
    require_columns(df, types)
    source_types = dict(df.dtypes)
    return {
        name: clean_column_sql(name, source_types[name], target_type)
        for name, target_type in types.items()
    }


def clean_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Clean the columns in ``types`` and leave the others unchanged. This is idempotent."""
    return with_sql_columns(df, cleaning_sql(df, types))


def clean_book(raw: DataFrame) -> DataFrame:
    """Parse dates, trim strings, and add month labels, loan quality and employment length order."""
    return with_sql_columns(clean_columns(raw, LOAN_TYPES), DERIVED_SQL)


def add_missing_derived_columns(book: DataFrame) -> DataFrame:
    """Add any missing :func:`clean_book` derived columns to loans that were stored already cleaned.

    Existing columns pass through unchanged, preserving predicate pushdown and partition pruning.
    """
    require_columns(book, LOAN_TYPES)
    missing = find_missing_columns(book, DERIVED_SQL)
    return with_sql_columns(book, {name: DERIVED_SQL[name] for name in missing})


def clean_book_with_raw(raw: DataFrame) -> DataFrame:
    """Apply :func:`clean_book`, keeping the original row in the ``_raw`` struct."""
    return clean_book(raw.selectExpr("*", "struct(*) AS _raw"))


def clean_updates(raw: DataFrame) -> DataFrame:
    """Select the servicing feed's schema columns and trim their strings."""
    return clean_columns(raw, UPDATE_TYPES).select(*UPDATE_TYPES)


def clean_applications(raw: DataFrame) -> DataFrame:
    """Trim strings and replace NaN with null in loan applications."""
    return clean_columns(raw, APPLICATION_TYPES)
