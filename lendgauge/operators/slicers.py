"""Apply dashboard filters to a loan book, or evaluate a table of saved selections in bulk.

To avoid joining saved selections to the loans, each loan gets a bitmask of the selections it
matches. Loans are aggregated by bitmask, and only those totals are exploded per selection.
"""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lendgauge.distributed.staging import collect_small
from lendgauge.functions.labels import format_card_currency
from lendgauge.functions.text import text_sql
from lendgauge.operators.kpis import MEASURE_TITLES, cards_from_totals
from lendgauge.operators.totals import regroup, totals_by, drop_null_keys

SLICER_COLUMNS = (
    "grade",
    "sub_grade",
    "purpose",
    "term",
    "home_ownership",
    "verification_status",
    "address_state",
)
PAGE_ROWS = 100
SELECTIONS_PER_SCAN = 63


@dataclass(frozen=True)
class Selection:
    """The selected values of each filtered column, and inclusive bounds on the issue date."""

    ticked: Mapping[str, frozenset[str]] = field(default_factory=dict)
    issued_from: date | None = None
    issued_to: date | None = None
    selection_id: int = 0

    @staticmethod
    def from_row(row: Row) -> "Selection":
        """Parse a saved selection row, where ``x_in`` holds the selected values of column ``x``."""
        slicers = _get_active_slicers(
            {name: row[f"{name}_in"] for name in SLICER_COLUMNS}
        )
        return Selection(slicers, row.issued_from, row.issued_to, row.selection_id)

    def period_sql(self) -> str:
        """Return the SQL predicate for the issue date range."""
        bounds = ((">=", self.issued_from), ("<=", self.issued_to))
        predicates = [
            f"issue_date {op} DATE '{bound}'" for op, bound in bounds if bound
        ]
        return " AND ".join(predicates) or "true"


def filter_loans(
    book: DataFrame,
    issued_from: date | None = None,
    issued_to: date | None = None,
    **slicers: str | Iterable[str] | None,
) -> DataFrame:
    """Filter loans by issue date and slicers, for example ``grade=["A", "B"], term="36 months"``.

    A slicer with no selected values is ignored.
    """
    selection = Selection(_get_active_slicers(slicers), issued_from, issued_to)
    predicates = (
        F.col(name).isin(sorted(values)) for name, values in selection.ticked.items()
    )
    return book.filter(
        reduce(operator.and_, predicates, F.expr(selection.period_sql()))
    )


def kpi_cards_by_selection(book: DataFrame, saved: DataFrame) -> DataFrame:
    """Compute all KPI cards for each saved selection, including selections that match no loans."""
    totals = _totals_by_selection(
        book, _collect_selections(saved), "issue_period", "loan_status"
    )
    selection_totals = saved.select("selection_id").join(totals, "selection_id", "left")
    return cards_from_totals(selection_totals, "selection_id")


def selected_measure(
    book: DataFrame, saved: DataFrame, dimension: str = "purpose"
) -> DataFrame:
    """Aggregate each saved selection's chosen measure by ``dimension`` for charting.

    An unknown measure falls back to the number of applications.
    """
    totals = drop_null_keys(
        _totals_by_selection(book, _collect_selections(saved), dimension), dimension
    )
    measure_name = F.col("measure_name")
    amount = F.when(
        measure_name == MEASURE_TITLES["funded"], F.col("funded_amount")
    ).when(measure_name == MEASURE_TITLES["received"], F.col("amount_received"))
    title = F.when(amount.isNotNull(), measure_name).otherwise(
        MEASURE_TITLES["applications"]
    )
    return totals.join(
        saved.select("selection_id", "measure_name"), "selection_id"
    ).select(
        "selection_id",
        dimension,
        title.alias("measure_name"),
        F.coalesce(amount, "loans").alias("measure_value"),
        format_card_currency(amount).alias("short_label"),
    )


def first_page_by_selection(
    book: DataFrame, saved: DataFrame, page_size: int = PAGE_ROWS
) -> DataFrame:
    """Return the earliest ``page_size`` loans for each saved selection, numbered from 1.

    Cumulative daily counts give each page a cutoff date, so later loans are pruned before sorting.
    """
    selections = _collect_selections(saved)
    date_window = Window.partitionBy("selection_id").orderBy(
        F.asc_nulls_last("issue_date")
    )
    cutoffs = dict(
        _totals_by_selection(book, selections, "issue_date")
        .withColumn("so_far", F.sum("loans").over(date_window))
        .filter(F.col("so_far") >= page_size)
        .groupBy("selection_id")
        .agg(F.min("issue_date"))
        .take(len(selections))
    )
    bounded_selections = [
        replace(
            selection,
            issued_to=cutoffs.get(selection.selection_id) or selection.issued_to,
        )
        for selection in selections
    ]
    sort_columns = ("issue_date", "id", "total_payment", "loan_amount", "loan_status")
    page_window = Window.partitionBy("selection_id").orderBy(
        *map(F.asc_nulls_last, sort_columns)
    )
    return (
        _apply_per_selection(book, bounded_selections, lambda df: df)
        .withColumn("row_no", F.row_number().over(page_window))
        .filter(F.col("row_no") <= page_size)
        .selectExpr(
            "selection_id",
            "row_no",
            "id",
            "issue_date",
            "loan_status",
            "loan_amount AS funded_amount",
            "total_payment AS amount_received",
        )
    )


def _get_active_slicers(
    slicers: Mapping[str, str | Iterable[str] | None],
) -> dict[str, frozenset[str]]:
    """Return the non-empty slicers. A null list entry activates its slicer but matches no loans."""
    return {
        name: frozenset([values] if isinstance(values, str) else values) - {None}
        for name, values in slicers.items()
        if values
    }


def _collect_selections(saved: DataFrame) -> list[Selection]:
    return [Selection.from_row(row) for row in collect_small(saved, "saved selections")]


def _totals_by_selection(
    book: DataFrame, selections: Sequence[Selection], *keys: str
) -> DataFrame:
    totals = _apply_per_selection(
        book, selections, lambda df: totals_by(df, "_mask", *keys)
    )
    return regroup(totals, "selection_id", *keys)


def _apply_per_selection(
    book: DataFrame,
    selections: Sequence[Selection],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add the bitmask, apply ``transform``, and explode each row by its matching selections."""
    batch_dfs = []
    for start in range(0, max(len(selections), 1), SELECTIONS_PER_SCAN):
        batch = selections[start : start + SELECTIONS_PER_SCAN]
        ids = f"CAST(array({', '.join(str(sel.selection_id) for sel in batch)}) AS ARRAY<BIGINT>)"
        matching_ids = (
            f"if(_mask = 0, NULL, filter({ids}, (id, bit) -> bit_get(_mask, bit) = 1))"
        )
        df = transform(book.withColumn("_mask", _selection_bitmask(batch)))
        batch_dfs.append(df.selectExpr("*", f"explode({matching_ids}) AS selection_id"))
    return reduce(DataFrame.unionByName, batch_dfs)


def _selection_bitmask(selections: Sequence[Selection]) -> Column:
    """Build a bitmask with bit ``i`` set if the loan matches selection ``i``.

    The result is the bitwise AND of a date range mask and one map lookup per slicer.
    """
    bits = [(1 << i, selection) for i, selection in enumerate(selections)]
    period_masks = (
        f"if({selection.period_sql()}, {bit}L, 0L)" for bit, selection in bits
    )
    masks = [f"({' | '.join(period_masks) or '0L'})"]
    for name in SLICER_COLUMNS:
        unfiltered_mask = sum(
            bit for bit, selection in bits if name not in selection.ticked
        )
        value_masks: dict[str, int] = {}
        for bit, selection in bits:
            for val in selection.ticked.get(name, ()):
                value_masks[val] = value_masks.get(val, unfiltered_mask) | bit
        entries = ", ".join(
            f"{text_sql(val)}, {value_masks[val]}L" for val in sorted(value_masks)
        )
        lookup_sql = (
            f"try_element_at(map({entries}), {name})" if value_masks else "NULL"
        )
        masks.append(f"coalesce({lookup_sql}, {unfiltered_mask}L)")
    return F.expr(" & ".join(masks))
