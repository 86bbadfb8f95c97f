"""Additive aggregates of the loan book, shared by nearly every report.

Counts and sums are partially aggregated on the map side, so each task shuffles only a few rows
regardless of data size or skew. Rates and averages are derived afterwards. Catalyst prunes the
measures that a report does not use, along with their input columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lendgauge.distributed.staging import materialize_with_size
from lendgauge.functions.reshape import column_name_at, unpivot_columns
from lendgauge.operators.flags import (
    IS_CHARGED_OFF_SQL,
    NET_MARGIN_SQL,
    with_dimensions,
)

# Default dimensions for segmenting the loan book.
RISK_DIMENSIONS = (
    "grade",
    "sub_grade",
    "term",
    "purpose",
    "home_ownership",
    "verification_status",
    "emp_length",
    "address_state",
)
# Categorical columns whose cardinality does not grow with the number of loans.
CODED_DIMENSIONS = frozenset(
    (*RISK_DIMENSIONS, "loan_status", "dti_band", "loan_size_band", "income_quintile")
)
MAX_SINGLE_TASK_BYTES = 16 * 1024 * 1024

ADDITIVE_SQL = {
    "loans": "count(*)",
    "charged_off_loans": f"count_if({IS_CHARGED_OFF_SQL})",
    "funded_amount": "coalesce(sum(loan_amount), 0)",
    "amount_received": "coalesce(sum(total_payment), 0)",
    "amount_count": "count(loan_amount)",
    "rate_sum": "coalesce(sum(int_rate), 0)",
    "rate_count": "count(int_rate)",
    "dti_sum": "coalesce(sum(dti), 0)",
    "dti_count": "count(dti)",
    "margin_sum": f"coalesce(sum({NET_MARGIN_SQL}), 0)",
    "margin_count": f"count({NET_MARGIN_SQL})",
}
_DERIVED_SQL = (
    "amount_received - funded_amount AS net_margin",
    "try_divide(100D * charged_off_loans, loans) AS default_rate_pct",
    "try_divide(100D * amount_received, funded_amount) AS recovery_rate_pct",
    "100 * try_divide(rate_sum, rate_count) AS avg_interest_rate",
    "100 * try_divide(dti_sum, dti_count) AS avg_dti",
    "try_divide(funded_amount, amount_count) AS avg_loan_amount",
)
_BOOK_TOTAL_COLUMNS = {
    "book_loans": "loans",
    "book_charged_off": "charged_off_loans",
    "book_funded": "funded_amount",
}


class Rollup:
    """Materialized loan totals for several grouping sets, computed in one scan.

    Serves queries on any subset of a grouping set's columns. Other queries rescan the loans.
    """

    def __init__(self, loans: DataFrame, groupings: Sequence[Sequence[str]]):
        columns = list(
            dict.fromkeys(name for grouping in groupings for name in grouping)
        )
        self.loans = with_dimensions(loans, columns)
        self._ids = {
            frozenset(grouping): int(
                "".join("01"[name not in grouping] for name in columns), 2
            )
            for grouping in groupings
        }
        grouping_sets = [sorted(grouping) for grouping in self._ids]
        grouped = self.loans.groupingSets(grouping_sets, *columns)
        totals, size_bytes = materialize_with_size(
            _aggregate_measures(grouped, F.grouping_id().alias("_grouping"))
        )
        # Coalesce small results to one partition so that downstream reports avoid a shuffle.
        self._cells = (
            totals.coalesce(1) if size_bytes <= MAX_SINGLE_TASK_BYTES else totals
        )

    @staticmethod
    def of(book: "Book", groupings: Sequence[Sequence[str]]) -> "Rollup":
        """Return ``book`` if it is a rollup covering ``groupings``, otherwise build a new one."""
        if isinstance(book, Rollup) and all(map(book.covers, groupings)):
            return book
        return Rollup(get_loan_rows(book), groupings)

    def covers(self, keys: Sequence[str]) -> bool:
        """Return whether totals by ``keys`` can be computed without rescanning the loans."""
        return any(grouping.issuperset(keys) for grouping in self._ids)

    def cells(self, keys: Sequence[str]) -> DataFrame:
        """Return all pre-aggregated rows of the first grouping set that contains ``keys``."""
        return self._cells.filter(f"_grouping = {self._id(keys)}")

    def stacked_cells(
        self, dimensions: Sequence[str], keys: Sequence[str]
    ) -> DataFrame:
        """Return :meth:`cells` for each dimension, with its values unpivoted into ``segment``."""
        grouping_ids = ", ".join(
            str(self._id([dimension, *keys])) for dimension in dimensions
        )
        return _unpivot_dimensions(self._cells, dimensions).filter(
            f"_grouping = array({grouping_ids})[_position]"
        )

    def _id(self, keys: Sequence[str]) -> int:
        return next(
            grouping_id
            for grouping, grouping_id in self._ids.items()
            if grouping.issuperset(keys)
        )


Book = DataFrame | Rollup


def get_loan_rows(book: Book) -> DataFrame:
    """Return the loan-level DataFrame underlying ``book``."""
    return book.loans if isinstance(book, Rollup) else book


def totals_by(book: Book, *keys: str) -> DataFrame:
    """Compute counts, sums, rates and averages grouped by ``keys``, including null keys."""
    if isinstance(book, Rollup) and book.covers(keys):
        return regroup(book.cells(keys), *keys)
    return _with_rates(
        _aggregate_measures(with_dimensions(get_loan_rows(book), keys).groupBy(*keys))
    )


def regroup(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Re-aggregate existing totals to the coarser grain given by ``keys``."""
    sum_exprs = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in ADDITIVE_SQL)
    return _with_rates(totals.groupBy(*keys).agg(*sum_exprs))


def totals_by_dimension(book: Book, dimensions: Sequence[str], *keys: str) -> DataFrame:
    """Compute totals by ``dimension``, ``segment`` and ``keys`` for several dimensions in one scan.

    Null segments are kept, so each dimension's rows sum to the portfolio totals.
    """
    if isinstance(book, Rollup) and all(
        book.covers([name, *keys]) for name in dimensions
    ):
        totals = regroup(
            book.stacked_cells(dimensions, keys), "_position", "segment", *keys
        )
    else:
        loans = with_dimensions(get_loan_rows(book), [*dimensions, *keys])
        totals = totals_by(
            _unpivot_dimensions(loans, dimensions), "_position", "segment", *keys
        )
    return totals.select(
        column_name_at(dimensions, "_position").alias("dimension"), "*"
    ).drop("_position")


def segment_totals(book: Book, dimensions: Sequence[str], *keys: str) -> DataFrame:
    """Return :func:`totals_by_dimension` with portfolio totals added and null groups dropped.

    The added columns are ``book_loans``, ``book_charged_off`` and ``book_funded``. Low-cardinality
    dimensions use a window sum over their segments. A free-text dimension can have too many
    segments for one task, so in that case the portfolio totals come from a separate scan.
    """
    totals = totals_by_dimension(book, dimensions, *keys)
    if CODED_DIMENSIONS.issuperset([*dimensions, *keys]):
        window = Window.partitionBy("dimension")
        total_columns = {
            name: F.sum(source).over(window)
            for name, source in _BOOK_TOTAL_COLUMNS.items()
        }
    else:
        grand_totals = totals_by(book)
        total_columns = {
            name: grand_totals.select(source).scalar()
            for name, source in _BOOK_TOTAL_COLUMNS.items()
        }
    return drop_null_keys(totals.withColumns(total_columns), "segment", *keys)


def drop_null_keys(totals: DataFrame, *keys: str) -> DataFrame:
    """Drop groups where any of ``keys`` is null.

    Referencing ``loans`` prevents predicate pushdown below the aggregation, where Catalyst would
    evaluate each key's cleaning expression twice per loan: once to filter and once to group.
    """
    not_null_sql = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return totals.filter(f"{not_null_sql} OR loans < 0")


def _unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    return df.select("*", unpivot_columns(dimensions, "_position", "segment", "string"))


def _aggregate_measures(grouped: GroupedData, *extra_aggs: Column) -> DataFrame:
    return grouped.agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in ADDITIVE_SQL.items()), *extra_aggs
    )


def _with_rates(totals: DataFrame) -> DataFrame:
    return totals.selectExpr("*", *_DERIVED_SQL)
