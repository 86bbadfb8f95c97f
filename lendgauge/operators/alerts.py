"""Alerts for scheduled runs: stale sources, KPIs outside control limits, newly failing checks."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.numbers import pct
from lendgauge.functions.reshape import explode_rows
from lendgauge.operators.calendar import aggregate_by_calendar_date
from lendgauge.operators.totals import Book

MAX_AGE_DAYS = 7
CONTROL_WEEKS = 12
CONTROL_SIGMAS = 3

# Relative tolerance so that floating-point error in a constant series does not trigger an alert.
_EPSILON = 1e-9


def source_freshness(
    sources: Mapping[str, DataFrame], as_of: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Check the freshness of each source, given as a DataFrame with one date or timestamp column.

    Rows dated after ``as_of`` are counted separately, so a mistyped year cannot make a stale
    source look fresh.
    """

    def summarise(name: str, df: DataFrame) -> DataFrame:
        event_date = F.col(df.columns[0]).cast("date")
        return df.agg(
            F.lit(name).alias("source"),
            F.count("*").alias("row_count"),
            F.count_if(event_date > as_of).alias("future_rows"),
            F.max(F.when(event_date <= as_of, event_date)).alias("newest_day"),
        )

    return (
        reduce(
            DataFrame.unionByName, (summarise(*source) for source in sources.items())
        )
        .withColumn("age_days", F.datediff(F.lit(as_of), "newest_day"))
        .withColumn(
            "status",
            F.when(F.col("age_days") <= max_age_days, "FRESH").otherwise("STALE"),
        )
        .withColumn("as_of", F.lit(as_of))
    )


def kpi_control_chart(
    book: Book, weeks: int = CONTROL_WEEKS, sigmas: float = CONTROL_SIGMAS
) -> DataFrame:
    """Compare four KPIs per issue week with their rolling mean and standard deviation.

    The window covers the preceding ``weeks`` weeks. Volumes are daily averages, so the partial
    weeks at both ends are comparable. A week without loans has zero volume and null rates.
    """
    sum_cols = ("loans", "funded_amount", "charged_off_loans", "rate_sum", "rate_count")
    metrics = {
        "loans_per_day": F.avg("loans"),
        "funded_per_day": F.avg("funded_amount"),
        "default_rate_pct": pct(F.sum("charged_off_loans"), F.sum("loans")),
        "avg_interest_rate": pct(F.sum("rate_sum"), F.sum("rate_count")),
    }
    window = Window.partitionBy("metric").orderBy("week_start").rowsBetween(-weeks, -1)
    observed = F.col("observed")
    centre = F.col("centre")
    rolling_stats = {
        "centre": F.when(
            F.count("*").over(window) == weeks, F.avg(observed).over(window)
        ),
        "tolerance": sigmas * F.stddev_samp(observed).over(window),
    }
    excess = F.abs(observed - centre) - F.col("tolerance")
    signal = (
        F.when(excess.isNull(), "NOT JUDGED")
        .when(excess <= _EPSILON * F.abs(centre), "IN CONTROL")
        .when(observed > centre, "HIGH")
        .otherwise("LOW")
    )
    return (
        aggregate_by_calendar_date(book, *sum_cols)
        .groupBy(F.trunc("calendar_date", "week").alias("week_start"))
        .agg(
            explode_rows(
                {"metric": name, "observed": expr} for name, expr in metrics.items()
            )
        )
        .withColumns(rolling_stats)
        .select(
            "week_start",
            "metric",
            observed,
            centre,
            (centre - F.col("tolerance")).alias("lower_limit"),
            (centre + F.col("tolerance")).alias("upper_limit"),
            signal.alias("signal"),
        )
    )


def check_trends(audit_history: DataFrame) -> DataFrame:
    """Summarise each check's latest result and history from audit rows with increasing ``run_no``.

    ``trend`` is ``NEW`` or ``ONGOING`` for failing checks and ``RESOLVED`` or ``OK`` otherwise.
    """
    newest_first = Window.partitionBy("check_name").orderBy(F.desc("run_no"))
    is_latest = F.col("runs_ago") == 0
    is_previous = F.col("runs_ago") == 1
    has_passed = F.col("status") == "PASS"
    consecutive_failures = F.col("failing_runs")
    trend = (
        F.when(consecutive_failures > 1, "ONGOING")
        .when(consecutive_failures == 1, "NEW")
        .when(F.col("had_failed"), "RESOLVED")
        .otherwise("OK")
    )
    return (
        audit_history.withColumn("runs_ago", F.row_number().over(newest_first) - 1)
        .groupBy("check_name", "severity")
        .agg(
            F.max(F.when(is_latest, F.col("status"))).alias("status"),
            F.max(F.when(is_latest, F.col("observed"))).alias("observed"),
            F.max(F.when(is_previous, F.col("observed"))).alias("previous_observed"),
            F.count("*").alias("runs"),
            F.coalesce(
                F.min(F.when(has_passed, F.col("runs_ago"))), F.count("*")
            ).alias("failing_runs"),
            F.max(is_previous & ~has_passed).alias("had_failed"),
        )
        .withColumn("trend", trend)
        .drop("had_failed")
    )
