"""Summary dashboard metrics: headline KPIs, good vs. bad loans, and the loan status grid.

Month to date (``mtd``) is the calendar month of the latest issue date, and ``pmtd`` is the full
previous calendar month. Both are derived from monthly totals, so the loans are scanned only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.dates import month_start, months_apart
from lendgauge.functions.labels import trend_arrow
from lendgauge.functions.numbers import null_to_zero
from lendgauge.functions.reshape import explode_rows
from lendgauge.functions.text import list_sql
from lendgauge.operators.cleaning import BAD_LOAN, GOOD_LOAN
from lendgauge.operators.totals import Book, totals_by
from lendgauge.schema import BAD_STATUSES, GOOD_STATUSES

# The five dashboard measures and their titles.
MEASURE_TITLES = {
    "applications": "Total Loan Applications",
    "funded": "Total Funded Amount",
    "received": "Total Amount Received",
    "avg_rate": "Average Interest Rate",
    "avg_dti": "Average DTI",
}
VOLUME_MEASURES = ("applications", "funded", "received")

_MEASURE_SQL_TEMPLATES = {
    "applications": "sum(loans) {scope}",
    "funded": "sum(funded_amount) {scope}",
    "received": "sum(amount_received) {scope}",
    "avg_rate": "100 * try_divide(sum(rate_sum) {scope}, sum(rate_count) {scope})",
    "avg_dti": "100 * try_divide(sum(dti_sum) {scope}, sum(dti_count) {scope})",
}
_PERIOD_FILTERS = {"": "true", "mtd_": "months_back = 0", "pmtd_": "months_back = 1"}
_LOAN_QUALITY_GROUPS = {
    "good_": (GOOD_LOAN, GOOD_STATUSES),
    "bad_": (BAD_LOAN, BAD_STATUSES),
}


def summary_kpis(book: Book) -> DataFrame:
    """Compute overall, MTD and PMTD values and the month-over-month change for each measure."""
    cards = _aggregate_cards(
        _with_months_back(totals_by(book, "issue_period")), (), _period_cards_sql()
    )
    rows = (
        {
            "kpi": title,
            "total": F.expr(f"double({name})"),
            "mtd": F.expr(f"double(mtd_{name})"),
            "pmtd": F.expr(f"double(pmtd_{name})"),
            "mom_pct": F.expr(f"mom_{name}"),
        }
        for name, title in MEASURE_TITLES.items()
    )
    return cards.select(explode_rows(rows)).withColumn("arrow", trend_arrow("mom_pct"))


def good_bad_loan_kpis(book: Book) -> DataFrame:
    """Compute share, count and amounts for good and bad loans. Unknown statuses count as neither."""
    cards = _aggregate_cards(totals_by(book, "loan_status"), (), _quality_cards_sql())
    rows = (
        {
            "category": category,
            "loan_status_included": ", ".join(statuses),
            "application_pct": null_to_zero(f"{prefix}pct"),
            "applications": F.col(f"{prefix}applications"),
            "funded_amount": F.col(f"{prefix}funded"),
            "amount_received": F.col(f"{prefix}received"),
        }
        for prefix, (category, statuses) in _LOAN_QUALITY_GROUPS.items()
    )
    return cards.select(explode_rows(rows))


def loan_status_grid(book: Book) -> DataFrame:
    """Compute the five measures per status, plus amounts for the portfolio's latest month."""
    mtd_filter = _PERIOD_FILTERS["mtd_"]
    agg_exprs = {
        "total_loan_applications": _measure_sql("applications"),
        "total_funded_amount": _measure_sql("funded"),
        "total_amount_received": _measure_sql("received"),
        "avg_interest_rate": _MEASURE_SQL_TEMPLATES["avg_rate"].format(scope=""),
        "avg_dti": _MEASURE_SQL_TEMPLATES["avg_dti"].format(scope=""),
        "mtd_funded_amount": _measure_sql("funded", mtd_filter),
        "mtd_amount_received": _measure_sql("received", mtd_filter),
    }
    monthly_totals = _with_months_back(totals_by(book, "loan_status", "issue_period"))
    grid = _aggregate_cards(monthly_totals, ("loan_status",), agg_exprs)
    return grid.filter("loan_status IS NOT NULL").orderBy("loan_status")


def kpi_cards(book: Book) -> DataFrame:
    """Return all dashboard KPI cards in a single row."""
    return cards_from_totals(totals_by(book, "issue_period", "loan_status"))


def cards_from_totals(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute all KPI cards per group from totals by ``issue_period`` and ``loan_status``.

    The latest month is determined separately for each group.
    """
    return _aggregate_cards(
        _with_months_back(totals, *group_cols),
        group_cols,
        _period_cards_sql() | _quality_cards_sql(),
    )


def reporting_periods(book: Book) -> DataFrame:
    """Return one row with the loan count and the MTD and PMTD start dates."""
    return totals_by(book, "issue_period").selectExpr(
        "coalesce(sum(loans), 0) AS row_count",
        "max(issue_period) AS mtd_month",
        "add_months(max(issue_period), -1) AS pmtd_month",
    )


def with_period_label(book: DataFrame) -> DataFrame:
    """Add a ``period`` column (``MTD``, ``PMTD`` or null) for KPI drill-down."""
    return book.withColumn("period", _period_label(*_period_starts(book)))


def reporting_month_loans(book: DataFrame) -> DataFrame:
    """Return MTD and PMTD loans with their ``period``, using a range filter for data skipping."""
    mtd_start, pmtd_start = _period_starts(book)
    return book.filter(F.col("issue_date") >= pmtd_start).withColumn(
        "period", _period_label(mtd_start, pmtd_start)
    )


def _period_starts(book: DataFrame) -> tuple[Column, Column]:
    latest_date = F.lit(book.agg(F.max("issue_date")).first()[0]).cast("date")
    return month_start(latest_date), F.add_months(month_start(latest_date), -1)


def _period_label(mtd_start: Column, pmtd_start: Column) -> Column:
    return F.when(F.col("issue_date") >= mtd_start, "MTD").when(
        F.col("issue_date") >= pmtd_start, "PMTD"
    )


def _with_months_back(totals: DataFrame, *group_cols: str) -> DataFrame:
    latest_month = F.max("issue_period").over(Window.partitionBy(*group_cols))
    return totals.withColumn("months_back", months_apart(latest_month, "issue_period"))


def _aggregate_cards(
    totals: DataFrame, group_cols: tuple[str, ...], card_exprs: dict[str, str]
) -> DataFrame:
    return totals.groupBy(*group_cols).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in card_exprs.items())
    )


def _measure_sql(name: str, predicate: str = "true") -> str:
    return f"coalesce({_MEASURE_SQL_TEMPLATES[name].format(scope=f'FILTER (WHERE {predicate})')}, 0)"


def _period_cards_sql() -> dict[str, str]:
    card_exprs = {
        prefix + name: _measure_sql(name, predicate)
        for prefix, predicate in _PERIOD_FILTERS.items()
        for name in MEASURE_TITLES
    }
    for name in MEASURE_TITLES:
        current = card_exprs[f"mtd_{name}"]
        previous = card_exprs[f"pmtd_{name}"]
        card_exprs[f"mom_{name}"] = (
            f"try_divide(100D * ({current} - {previous}), {previous})"
        )
    return card_exprs


def _quality_cards_sql() -> dict[str, str]:
    card_exprs = {}
    for prefix, (_, statuses) in _LOAN_QUALITY_GROUPS.items():
        predicate = f"loan_status IN ({list_sql(statuses)})"
        card_exprs |= {
            prefix + name: _measure_sql(name, predicate) for name in VOLUME_MEASURES
        }
        card_exprs[f"{prefix}pct"] = (
            f"try_divide(100D * {card_exprs[f'{prefix}applications']}, sum(loans))"
        )
    return card_exprs
