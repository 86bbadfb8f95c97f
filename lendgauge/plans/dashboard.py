"""Jobs that build the tables for the summary, overview and details dashboards."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators import calendar, cohorts, details, kpis, overview, slicers
from lendgauge.plans.inputs import load_book
from lendgauge.sources.tables import Data, read_table


def summary_kpis(spark: SparkSession, data: Data) -> DataFrame:
    """Return the five headline KPIs overall, for the latest month and for the previous month."""
    return kpis.summary_kpis(load_book(spark, data))


def good_bad_loan_kpis(spark: SparkSession, data: Data) -> DataFrame:
    """Return the share, count and amounts of good and bad loans."""
    return kpis.good_bad_loan_kpis(load_book(spark, data))


def loan_status_grid(spark: SparkSession, data: Data) -> DataFrame:
    """Return loan count, amounts, average interest rate and average DTI by loan status."""
    return kpis.loan_status_grid(load_book(spark, data))


def loan_details(spark: SparkSession, data: Data) -> DataFrame:
    """Return the full details grid, with rows numbered in issue order."""
    return details.details_grid(load_book(spark, data))


def earliest_loans(
    spark: SparkSession, data: Data, count: int = slicers.PAGE_ROWS
) -> DataFrame:
    """Return the details grid rows for the ``count`` earliest loans."""
    return details.earliest_loans(load_book(spark, data), count)


def reporting_month_loans(spark: SparkSession, data: Data) -> DataFrame:
    """Return the loans included in the month-to-date and previous-month KPI cards."""
    return details.detail_columns(
        kpis.reporting_month_loans(load_book(spark, data)), "period"
    )


def volume_breakdown(
    spark: SparkSession, data: Data, by: str = "address_state"
) -> DataFrame:
    """Return applications and funded and received amounts by any column or band, for one chart."""
    return overview.breakdown(load_book(spark, data), by)


def kpi_cards(spark: SparkSession, data: Data) -> DataFrame:
    """Return all dashboard KPI card values in a single row."""
    return kpis.kpi_cards(load_book(spark, data))


def kpi_cards_by_selection(spark: SparkSession, data: Data) -> DataFrame:
    """Return all KPI card values for each saved filter selection."""
    return slicers.kpi_cards_by_selection(
        load_book(spark, data), _load_selections(spark, data)
    )


def selected_measure_by_purpose(spark: SparkSession, data: Data) -> DataFrame:
    """Return each saved selection's chosen measure by loan purpose."""
    return slicers.selected_measure(
        load_book(spark, data), _load_selections(spark, data), "purpose"
    )


def details_page_by_selection(spark: SparkSession, data: Data) -> DataFrame:
    """Return the first page of the details grid for each saved selection."""
    return slicers.first_page_by_selection(
        load_book(spark, data), _load_selections(spark, data)
    )


def slicer_cube(spark: SparkSession, data: Data) -> DataFrame:
    """Return the dashboard measures for every combination of four slicers, with all subtotals."""
    return overview.slicer_cube(load_book(spark, data))


def daily_month_to_date(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each day's month-to-date metrics with the same period of the previous month."""
    return calendar.daily_month_to_date(load_book(spark, data))


def month_spine(spark: SparkSession, data: Data) -> DataFrame:
    """Return originations by year and month, including months with no loans."""
    return calendar.monthly_spine(load_book(spark, data))


def state_month_spine(spark: SparkSession, data: Data) -> DataFrame:
    """Return monthly originations by state, including months with no loans."""
    return calendar.monthly_spine(load_book(spark, data), "address_state")


def year_over_year(spark: SparkSession, data: Data) -> DataFrame:
    """Compare monthly and year-to-date originations with the same period of the previous year."""
    return calendar.year_over_year(load_book(spark, data))


def monthly_cohorts(spark: SparkSession, data: Data) -> DataFrame:
    """Return origination cohorts with default rate, running totals, growth and a moving average."""
    return cohorts.monthly_cohorts(load_book(spark, data))


def monthly_risk_trend(spark: SparkSession, data: Data) -> DataFrame:
    """Return volume, pricing and default rate by month of the year."""
    return cohorts.monthly_risk_trend(load_book(spark, data))


def weighted_yield(spark: SparkSession, data: Data) -> DataFrame:
    """Return exposure-weighted and simple averages of interest rate and DTI by year and grade."""
    return cohorts.weighted_yield(load_book(spark, data))


def _load_selections(spark: SparkSession, data: Data) -> DataFrame:
    return read_table(spark, data, "slicer_selections")
