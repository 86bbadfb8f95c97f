"""Datasets for the report's ten charts. Rendering is left to the dashboard tool."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.numbers import pct
from lendgauge.operators.overview import breakdown
from lendgauge.operators.totals import Book, segment_totals, totals_by, drop_null_keys

PANEL_DIMENSIONS = (
    "term",
    "home_ownership",
    "emp_length",
    "dti_band",
    "loan_size_band",
    "income_quintile",
)
CHART_GROUPINGS = (
    ("grade", "sub_grade", "term"),
    ("address_state", "issue_month"),
    ("purpose", "home_ownership", "emp_length"),
    ("dti_band", "loan_size_band", "income_quintile"),
)
CHARTED_STATES = 15
# To appear in a panel, a segment needs at least 65 per 10,000 loans and no fewer than five loans.
PANEL_MIN_LOANS_PER_10K = 65
PANEL_MIN_LOANS = 5


def overview_charts(book: Book) -> dict[str, DataFrame]:
    """Return the datasets for the six volume charts, keyed by chart name."""
    by_state = breakdown(book, "address_state")
    sorted_states = by_state.orderBy(F.desc("total_funded_amount"), "address_state")
    return {
        "monthly_trend": breakdown(book, "issue_month"),
        "top_states": sorted_states.limit(CHARTED_STATES),
        "term_shares": application_shares(book, "term"),
        "volume_by_emp_length": breakdown(book, "emp_length"),
        "volume_by_purpose": breakdown(book, "purpose"),
        "home_ownership_shares": application_shares(book, "home_ownership"),
    }


def risk_charts(book: Book) -> dict[str, DataFrame]:
    """Return the datasets for the four risk charts, keyed by chart name."""

    def summarize_by(column: str, min_loans: int, *metrics: str) -> DataFrame:
        segments = drop_null_keys(totals_by(book, column), column).filter(
            f"loans >= {min_loans}"
        )
        return segments.select(column, "loans", *metrics).orderBy(column)

    recovery = summarize_by("purpose", 50, "recovery_rate_pct").orderBy(
        "recovery_rate_pct", "purpose"
    )
    is_below_break_even = F.col("recovery_rate_pct") < 100
    return {
        "default_rate_by_grade": summarize_by(
            "grade", 1, "default_rate_pct", "avg_interest_rate"
        ),
        "recovery_by_purpose": recovery.withColumn(
            "is_below_break_even", is_below_break_even
        ),
        "default_rate_panels": default_rate_panels(book),
        "pricing_by_sub_grade": summarize_by(
            "sub_grade", 20, "avg_interest_rate", "default_rate_pct"
        ),
    }


def application_shares(book: Book, dimension: str) -> DataFrame:
    """Return a breakdown with each segment's percentage of the applications in that breakdown."""
    grand_total = F.sum("total_loan_applications").over(Window.partitionBy())
    return breakdown(book, dimension).withColumn(
        "share_pct", pct("total_loan_applications", grand_total)
    )


def default_rate_panels(book: Book) -> DataFrame:
    """Compute default rates by six borrower attributes.

    The minimum segment size scales with the total loan count.
    """
    threshold = F.bround(F.col("book_loans") * PANEL_MIN_LOANS_PER_10K / 10_000).cast(
        "long"
    )
    return (
        segment_totals(book, PANEL_DIMENSIONS)
        .select(
            "dimension",
            "segment",
            "loans",
            F.greatest(threshold, F.lit(PANEL_MIN_LOANS)).alias("min_loans"),
            "default_rate_pct",
            pct("book_charged_off", "book_loans").alias("portfolio_default_pct"),
        )
        .filter("loans >= min_loans")
        .orderBy("dimension", F.desc("default_rate_pct"), "segment")
    )
