"""Detect drift in loan volume, credit quality, pricing, mix and completeness over time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.labels import format_template
from lendgauge.functions.numbers import (
    as_column,
    round_to_decimal,
    null_to_zero,
    pct,
    total,
)
from lendgauge.functions.reshape import explode_rows
from lendgauge.functions.text import quoted, text_sql
from lendgauge.operators.totals import (
    Book,
    Rollup,
    totals_by,
    totals_by_dimension,
    drop_null_keys,
)
from lendgauge.schema import LOAN_COLUMNS, LONG_TERM

SPLIT_MONTH = 7
BASELINE_MONTHS = 6
PSI_FEATURES = (
    "grade",
    "term",
    "purpose",
    "home_ownership",
    "verification_status",
    "address_state",
)
DRIFT_GROUPING = ("issue_month", "grade", "term")

# Smoothing constant for the population stability index (PSI), followed by the drift thresholds.
PSI_SMOOTHING = 0.0001
PSI_WARNING, PSI_ALERT = 0.10, 0.25
DEFAULT_RATE_WARNING_PP = 1.5
DEFAULT_RATE_ALERT_PP = 3.0
VOLUME_TOLERANCE_PCT = 25.0
INTEREST_RATE_TOLERANCE_PP = 1.0
DTI_TOLERANCE_PP = 1.5
LONG_TERM_TOLERANCE_PP = 5.0


def severity(shift: Column | str, warning: float, alert: float) -> Column:
    """Classify a shift as ``ALERT``, ``WARNING`` or ``STABLE``. Thresholds are inclusive."""
    shift = as_column(shift)
    return (
        F.when(shift >= alert, "ALERT")
        .when(shift >= warning, "WARNING")
        .otherwise("STABLE")
    )


def stability_index(
    counts: DataFrame, cohort_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the population stability index (PSI) of each cohort against a baseline.

    ``counts`` has ``loans`` per ``by``, ``cohort_col`` and non-null ``segment``; a null cohort
    marks the baseline. Returns ``loans``, ``psi`` and ``severity`` per ``by`` and other cohort.

    To avoid joining cohorts to the baseline segments, each cohort starts from the PSI it would
    have if every segment were absent. That value is then adjusted for each segment present.
    """
    is_baseline = F.col(cohort_col).isNull()
    share = F.col("_share")
    baseline_share = F.col("_usual")
    group_window = Window.partitionBy(*by)
    cohort_window = Window.partitionBy(*by, cohort_col)
    segment_window = Window.partitionBy(*by, "segment")

    def psi_term(current: Column | float, baseline: Column) -> Column:
        return (current - baseline) * F.log(
            (current + PSI_SMOOTHING) / (baseline + PSI_SMOOTHING)
        )

    baseline_stats = {
        "_usual": null_to_zero(F.max(F.when(is_baseline, share)).over(segment_window)),
        "_all_absent": F.sum(F.when(is_baseline, psi_term(0.0, share))).over(
            group_window
        ),
        "_known": F.count_if(is_baseline).over(group_window),
    }
    psi_sum = F.max("_all_absent") + F.sum(
        psi_term(share, baseline_share) - psi_term(0.0, baseline_share)
    )
    segment_count = F.max("_known") + F.count_if(baseline_share == 0)
    return (
        counts.withColumn("_share", F.col("loans") / F.sum("loans").over(cohort_window))
        .withColumns(baseline_stats)
        .filter(~is_baseline & (F.col("_known") > 0))
        .groupBy(cohort_col, *by)
        .agg(
            F.sum("loans").alias("loans"),
            F.round(psi_sum / (1 + segment_count * PSI_SMOOTHING), 4).alias("psi"),
        )
        .withColumn("severity", severity("psi", PSI_WARNING, PSI_ALERT))
    )


def monthly_feature_psi(
    book: Book,
    features: Sequence[str] = PSI_FEATURES,
    baseline_months: int = BASELINE_MONTHS,
) -> DataFrame:
    """Compute PSI per feature for each later month against the first ``baseline_months``."""
    month = F.col("issue_period")
    first_month = F.min(month).over(Window.partitionBy("dimension"))
    monthly_totals = totals_by_dimension(book, features, "issue_period").withColumn(
        "issue_month",
        F.when(month >= F.add_months(first_month, baseline_months), month),
    )
    counts = (
        drop_null_keys(monthly_totals, "segment", "issue_period")
        .groupBy(F.col("dimension").alias("feature"), "issue_month", "segment")
        .agg(F.sum("loans").alias("loans"))
    )
    return stability_index(counts, "issue_month", by=["feature"])


def portfolio_drift(book: Book, split_month: int = SPLIT_MONTH) -> DataFrame:
    """Classify drift in seven metrics between the months before ``split_month`` and the rest.

    Months are pooled across years. The result is empty unless both periods have loans.
    """
    totals = drop_null_keys(
        totals_by(Rollup.of(book, [DRIFT_GROUPING]), *DRIFT_GROUPING), "issue_month"
    ).withColumn("is_current", F.col("issue_month") >= split_month)
    grade_counts = (
        drop_null_keys(totals, "grade")
        .groupBy(
            F.expr("nullif(is_current, false) AS cohort"), F.expr("grade AS segment")
        )
        .agg(F.sum("loans").alias("loans"))
    )
    grade_psi = stability_index(grade_counts, "cohort").agg(F.max("psi")).scalar()

    metrics_df = totals.agg(
        explode_rows(_drift_measures()), _has_both_periods().alias("is_comparable")
    )
    is_psi = F.col("metric") == "grade_distribution_psi"
    decimal_places = {
        "baseline_value": 2,
        "current_value": 2,
        "abs_change": 2,
        "rel_change_pct": 2,
    }
    drift_df = (
        metrics_df.filter("is_comparable")
        .withColumn(
            "current_value", F.when(is_psi, grade_psi).otherwise(F.col("current_value"))
        )
        # Round so that floating-point error cannot push a change just below a threshold it equals.
        .withColumn("abs_change", F.expr("round(current_value - baseline_value, 10)"))
        .withColumn("rel_change_pct", null_to_zero(pct("abs_change", "baseline_value")))
        .withColumn("severity", _drift_severity())
    )
    return drift_df.select(
        "metric",
        *(
            F.when(is_psi, F.col(name)).otherwise(F.round(name, scale)).alias(name)
            for name, scale in decimal_places.items()
        ),
        "severity",
        F.when(
            is_psi,
            format_template(
                "{} is {}.", "subject", round_to_decimal("current_value", 4)
            ),
        )
        .otherwise(
            format_template(
                "{} went from {} to {}.",
                "subject",
                round_to_decimal("baseline_value"),
                round_to_decimal("current_value"),
            )
        )
        .alias("interpretation"),
    )


def missingness_drift(
    book: DataFrame,
    split_month: int = SPLIT_MONTH,
    columns: Sequence[str] = LOAN_COLUMNS,
) -> DataFrame:
    """Compare each column's null rate before and from ``split_month``, pooled across years."""
    period_counts = book.groupBy(
        (F.col("issue_month") >= split_month).alias("is_current")
    ).agg(
        F.count("*").alias("loans"),
        *(
            F.expr(f"count_if({quoted(name)} IS NULL) AS {quoted(name)}")
            for name in columns
        ),
    )
    stack_args = ", ".join(f"{text_sql(name)}, {quoted(name)}" for name in columns)
    is_current = F.col("is_current")
    period_filters = {"baseline": ~is_current, "current": is_current}
    return (
        period_counts.selectExpr(
            "*", f"stack({len(columns)}, {stack_args}) AS (column_name, missing)"
        )
        .groupBy("column_name")
        .agg(
            *(
                total("missing", in_period).alias(f"{period}_missing")
                for period, in_period in period_filters.items()
            ),
            *(
                pct(total("missing", in_period), total("loans", in_period)).alias(
                    f"{period}_pct"
                )
                for period, in_period in period_filters.items()
            ),
        )
        .withColumn("change_pp", F.expr("current_pct - baseline_pct"))
        .filter("change_pp IS NOT NULL")
    )


def _has_both_periods() -> Column:
    return F.max("is_current") & ~F.min("is_current")


def _drift_measures() -> list[dict[str, object]]:
    """Build aggregate expressions for each metric's baseline and current values."""

    def build_period_aggs(in_period: Column) -> list[Column]:
        loan_count = total("loans", in_period)
        return [
            loan_count.cast("double"),
            total("funded_amount", in_period).cast("double"),
            pct(total("charged_off_loans", in_period), loan_count),
            pct(total("rate_sum", in_period), total("rate_count", in_period)),
            pct(total("dti_sum", in_period), total("dti_count", in_period)),
            F.lit(0.0),
            pct(total("loans", in_period & (F.col("term") == LONG_TERM)), loan_count),
        ]

    descriptions = {
        "origination_volume": "Volume: the number of loans",
        "funded_capital_usd": "Funding: the amount lent in dollars",
        "default_rate_pct": "Credit quality: the default rate in percent",
        "avg_interest_rate_pct": "Pricing: the mean interest rate in percent",
        "avg_dti_pct": "Borrower debt: the mean debt-to-income ratio in percent",
        "grade_distribution_psi": "Grade mix: the stability index",
        "sixty_month_term_share_pct": "Term mix: the percentage of 60-month loans",
    }
    is_current = F.col("is_current")
    return [
        {
            "metric": metric,
            "subject": description,
            "baseline_value": baseline,
            "current_value": current,
        }
        for (metric, description), baseline, current in zip(
            descriptions.items(),
            build_period_aggs(~is_current),
            build_period_aggs(is_current),
            strict=True,
        )
    ]


def _drift_severity() -> Column:
    metric = F.col("metric")
    shift = F.abs("abs_change")
    exceeds_tolerance = (
        F.when(metric == "avg_interest_rate_pct", shift > INTEREST_RATE_TOLERANCE_PP)
        .when(metric == "avg_dti_pct", shift > DTI_TOLERANCE_PP)
        .when(metric == "sixty_month_term_share_pct", shift > LONG_TERM_TOLERANCE_PP)
        .otherwise(F.abs("rel_change_pct") > VOLUME_TOLERANCE_PCT)
    )
    return (
        F.when(
            metric == "grade_distribution_psi", severity(shift, PSI_WARNING, PSI_ALERT)
        )
        .when(
            metric == "default_rate_pct",
            severity(shift, DEFAULT_RATE_WARNING_PP, DEFAULT_RATE_ALERT_PP),
        )
        .when(exceeds_tolerance, "WARNING")
        .otherwise("STABLE")
    )
