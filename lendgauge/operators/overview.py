"""Overview dashboard aggregates: loan counts and amounts by dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.dates import month_name_sql
from lendgauge.operators.cleaning import emp_length_order_sql
from lendgauge.operators.totals import (
    ADDITIVE_SQL,
    Book,
    totals_by,
    totals_by_dimension,
    drop_null_keys,
)

OVERVIEW_DIMENSIONS = (
    "issue_month",
    "address_state",
    "term",
    "emp_length",
    "purpose",
    "home_ownership",
)
CUBE_DIMENSIONS = ("address_state", "grade", "purpose", "term")

_DESCENDING_DIMENSIONS = ("purpose", "home_ownership")
_VOLUME_SQL = (
    "loans AS total_loan_applications",
    "funded_amount AS total_funded_amount",
    "amount_received AS total_amount_received",
)


def breakdown(book: Book, dimension: str) -> DataFrame:
    """Return applications, funded amount and amount received by ``dimension``, in chart order.

    ``issue_month`` is aggregated across years and includes the full and short month names.
    """
    label_exprs = []
    if dimension == "issue_month":
        label_exprs.append(f"{month_name_sql(dimension)} AS issue_month_name")
        label_exprs.append(
            f"{month_name_sql(dimension, short=True)} AS issue_month_short"
        )
    return (
        drop_null_keys(totals_by(book, dimension), dimension)
        .orderBy(_chart_sort_key(dimension, dimension), dimension)
        .selectExpr(dimension, *label_exprs, *_VOLUME_SQL)
    )


def breakdowns(
    book: Book, dimensions: Sequence[str] = OVERVIEW_DIMENSIONS
) -> DataFrame:
    """Return several breakdowns in long format; ``sort_order`` orders rows within each chart."""
    dimension = F.col("dimension")
    sort_key = F.coalesce(
        *(
            F.when(dimension == name, _chart_sort_key(name, "segment"))
            for name in dimensions
        )
    )
    chart_window = Window.partitionBy(dimension).orderBy(sort_key, "segment")
    month_name = month_name_sql("int(segment)")
    return (
        drop_null_keys(totals_by_dimension(book, dimensions), "segment")
        .withColumn("sort_order", F.row_number().over(chart_window))
        .selectExpr(
            "dimension",
            f"if(dimension = 'issue_month', {month_name}, segment) AS segment",
            "sort_order",
            *_VOLUME_SQL,
        )
    )


def slicer_cube(book: Book, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Aggregate the dashboard measures over every subset of ``dimensions`` for pivot tables.

    ``grouped_by`` names the grouping set, which distinguishes subtotals from null values. The cube
    runs on pre-aggregated totals because it expands each input row (16x for four dimensions).
    """
    grouping_labels = (F.when(F.grouping(name) == 0, name) for name in dimensions)
    return (
        totals_by(book, *dimensions)
        .cube(*dimensions)
        .agg(
            F.concat_ws(",", *grouping_labels).alias("subset"),
            *(F.expr(f"sum({name}) AS {name}") for name in ADDITIVE_SQL),
        )
        .selectExpr(
            "if(subset = '', 'total', subset) AS grouped_by",
            *dimensions,
            "loans AS applications",
            "charged_off_loans",
            "funded_amount",
            "amount_received",
            "100 * try_divide(rate_sum, rate_count) AS avg_interest_rate",
            "100 * try_divide(dti_sum, dti_count) AS avg_dti",
        )
    )


def _chart_sort_key(dimension: str, value_col: str) -> Column:
    """Return a chart's primary sort key, or a null literal if it sorts by value alone."""
    if dimension == "issue_month":
        return F.col(value_col).try_cast("int")
    if dimension == "emp_length":
        return F.expr(emp_length_order_sql(value_col))
    return (
        -F.col("loans")
        if dimension in _DESCENDING_DIMENSIONS
        else F.lit(None).cast("int")
    )
