"""The details grid, with one row per loan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import (
    add_row_numbers_from_positions,
    sort_with_positions,
)
from lendgauge.distributed.staging import stage

DETAIL_SQL = {
    "id": "id",
    "purpose": "purpose",
    "home_ownership": "home_ownership",
    "grade": "grade",
    "sub_grade": "sub_grade",
    "issue_date": "issue_date",
    "loan_status": "loan_status",
    "term": "term",
    "emp_length": "emp_length",
    "address_state": "address_state",
    "verification_status": "verification_status",
    "annual_income": "annual_income",
    "dti_pct": "100 * dti",
    "interest_rate_pct": "100 * int_rate",
    "installment": "installment",
    "funded_amount": "loan_amount",
    "amount_received": "total_payment",
}
# Ids can be duplicated, so sort by every column to keep pagination deterministic.
_GRID_ORDER = ("issue_date", "id", *sorted(DETAIL_SQL.keys() - {"issue_date", "id"}))


def detail_columns(book: DataFrame, *leading_columns: str) -> DataFrame:
    """Select any ``leading_columns`` followed by the 17 grid columns, with rates as percentages."""
    return book.selectExpr(
        *leading_columns, *(f"{sql} AS {name}" for name, sql in DETAIL_SQL.items())
    )


def details_grid(book: DataFrame) -> DataFrame:
    """Return every loan with a consecutive ``row_no`` in issue date order, for pagination."""
    # Sorting reads its input twice, so stage the rows first to avoid cleaning them twice.
    details = stage(detail_columns(book))
    numbered = add_row_numbers_from_positions(
        stage(sort_with_positions(details, list(map(F.asc_nulls_last, _GRID_ORDER))))
    )
    return numbered.select("row_no", *DETAIL_SQL)


def earliest_loans(book: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` rows of the grid without a global sort."""
    return (
        detail_columns(book).orderBy(*map(F.asc_nulls_last, _GRID_ORDER)).limit(limit)
    )
