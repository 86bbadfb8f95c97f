"""Monitoring jobs for origination drift, anomalies and source freshness."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators import alerts, calendar, drift
from lendgauge.plans.inputs import load_book
from lendgauge.sources.tables import Data, has_table, read_table

# Arrival timestamp column for each source other than the loan book.
ARRIVAL_COLUMNS = {
    "loan_updates": "received_at",
    "loan_applications": "submitted_at",
    "extract_files": "received_at",
}


def portfolio_drift(
    spark: SparkSession, data: Data, split_month: int = drift.SPLIT_MONTH
) -> DataFrame:
    """Measure drift in volume, credit quality, pricing and mix between the halves of the year."""
    return drift.portfolio_drift(load_book(spark, data), split_month)


def missingness_drift(
    spark: SparkSession, data: Data, split_month: int = drift.SPLIT_MONTH
) -> DataFrame:
    """Measure drift in each column's missing-value rate between the halves of the year."""
    return drift.missingness_drift(load_book(spark, data), split_month)


def monthly_feature_psi(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the monthly PSI of six borrower attributes, with the first half-year as baseline."""
    return drift.monthly_feature_psi(load_book(spark, data))


def daily_volume_alerts(spark: SparkSession, data: Data) -> DataFrame:
    """Compare daily originations with recent history to detect a stalled or anomalous source."""
    return calendar.daily_volume_alerts(load_book(spark, data))


def kpi_control_chart(
    spark: SparkSession,
    data: Data,
    weeks: int = alerts.CONTROL_WEEKS,
    sigmas: float = alerts.CONTROL_SIGMAS,
) -> DataFrame:
    """Compare weekly volume, funding, default rate and pricing with rolling control limits."""
    return alerts.kpi_control_chart(load_book(spark, data), weeks, sigmas)


def source_freshness(
    spark: SparkSession,
    data: Data,
    as_of: str | None = None,
    max_age_days: int = alerts.MAX_AGE_DAYS,
) -> DataFrame:
    """Report the freshness of the loan book and each feed on ``as_of`` (default: today in UTC)."""
    timestamps_by_source = {"loans": load_book(spark, data).select("issue_date")}
    for name, column in ARRIVAL_COLUMNS.items():
        if has_table(spark, data, name):
            timestamps_by_source[name] = read_table(spark, data, name).select(column)
    as_of_date = date.fromisoformat(as_of) if as_of else datetime.now(UTC).date()
    return alerts.source_freshness(timestamps_by_source, as_of_date, max_age_days)
