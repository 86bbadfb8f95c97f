"""Volume, pricing and default trends by origination cohort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.dates import month_name_sql
from lendgauge.functions.numbers import round_to_decimal, growth_pct, pct
from lendgauge.operators.totals import Book, totals_by, drop_null_keys


def monthly_cohorts(book: Book) -> DataFrame:
    """Compute default rate, running totals, growth and a three-row moving average per month.

    Months without loans are omitted.
    """
    month_window = Window.orderBy("issue_period")

    def compute_growth(name: str) -> Column:
        return round_to_decimal(growth_pct(name, F.lag(name).over(month_window)))

    return drop_null_keys(totals_by(book, "issue_period"), "issue_period").select(
        F.col("issue_period").alias("issue_month"),
        F.col("loans").alias("applications"),
        F.col("funded_amount").alias("funded"),
        F.col("amount_received").alias("received"),
        round_to_decimal("default_rate_pct").alias("cohort_default_rate_pct"),
        F.col("avg_interest_rate").alias("avg_int_rate_pct"),
        F.sum("loans").over(month_window).alias("running_applications"),
        F.sum("funded_amount").over(month_window).alias("running_funded"),
        compute_growth("loans").alias("applications_mom_pct"),
        compute_growth("funded_amount").alias("funded_mom_pct"),
        round_to_decimal(F.avg("loans").over(month_window.rowsBetween(-2, 0)), 1).alias(
            "applications_3mo_avg"
        ),
    )


def monthly_risk_trend(book: Book) -> DataFrame:
    """Compute seasonal volume, pricing and default rate by calendar month across all years."""
    month_window = Window.orderBy("issue_month")
    return drop_null_keys(totals_by(book, "issue_month"), "issue_month").select(
        "issue_month",
        F.expr(month_name_sql("issue_month", short=True)).alias("issue_month_short"),
        "loans",
        "charged_off_loans",
        "funded_amount",
        "default_rate_pct",
        "avg_interest_rate",
        "avg_dti",
        growth_pct("loans", F.lag("loans").over(month_window)).alias("loans_mom_pct"),
        growth_pct("funded_amount", F.lag("funded_amount").over(month_window)).alias(
            "funded_mom_pct"
        ),
    )


def weighted_yield(book: DataFrame) -> DataFrame:
    """Compute simple and amount-weighted average interest rate and DTI by issue year and grade."""

    def weighted_avg_pct(name: str) -> Column:
        exposure = F.when(F.col(name).isNotNull(), F.col("loan_amount"))
        return pct(F.sum(F.col(name) * F.col("loan_amount")), F.sum(exposure))

    yields = (
        book.filter("loan_amount > 0")
        .groupBy("issue_year", "grade")
        .agg(
            F.count("*").alias("loans"),
            F.sum("loan_amount").alias("funded_amount"),
            (100 * F.avg("int_rate")).alias("avg_rate_pct"),
            weighted_avg_pct("int_rate").alias("weighted_rate_pct"),
            (100 * F.avg("dti")).alias("avg_dti_pct"),
            weighted_avg_pct("dti").alias("weighted_dti_pct"),
        )
    )
    return drop_null_keys(yields, "issue_year", "grade").orderBy("issue_year", "grade")
