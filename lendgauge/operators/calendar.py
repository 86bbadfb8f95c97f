"""Gap-filled daily and monthly time series, with zeros for periods without loans.

Window functions run on daily or monthly aggregates, so the date range bounds their partition size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.functions.dates import WEEKDAY_NAMES, month_name_sql, months_apart
from lendgauge.functions.numbers import growth_pct, null_to_zero, pct
from lendgauge.functions.text import list_sql
from lendgauge.operators.totals import Book, totals_by, drop_null_keys

HISTORY_LAGS = (7, 14, 21, 28)
VOLUME_TOLERANCE = 0.25

_VOLUME_SQL = ("loans AS applications", "funded_amount", "amount_received")
_VOLUMES = ("applications", "funded_amount", "amount_received")
_STEPS = {"day": (F.datediff, F.date_add), "month": (months_apart, F.add_months)}


def fill_gaps(
    series: DataFrame, period: str, step: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's missing days or months between the table's first and last period.

    ``series`` has one row per group and period; its other columns are zero in the added rows.
    Each row is exploded into the periods up to the next row, which avoids a calendar table join.
    """
    period_diff, add_periods = _STEPS[step]
    global_window = Window.partitionBy()
    group_window = Window.partitionBy(*by).orderBy(period)
    first_offset = F.when(
        F.lag(period).over(group_window).isNull(),
        period_diff(F.min(period).over(global_window), period),
    ).otherwise(0)
    last_offset = F.coalesce(
        period_diff(F.lead(period).over(group_window), period) - 1,
        period_diff(F.max(period).over(global_window), period),
    )
    measures = [name for name in series.columns if name not in (*by, period)]
    return (
        series.withColumns({"_first": first_offset, "_last": last_offset})
        .withColumn("_offset", F.explode(F.sequence("_first", "_last")))
        .select(
            *by,
            add_periods(period, F.col("_offset")).alias(period),
            *(F.expr(f"if(_offset = 0, {name}, 0) AS {name}") for name in measures),
        )
    )


def calendar_table(dates: DataFrame, column: str = "issue_date") -> DataFrame:
    """Build a date dimension covering every day of the years that ``column`` spans."""
    days = dates.selectExpr(
        f"trunc(min({column}), 'year') AS first_day",
        f"make_date(year(max({column})), 12, 31) AS last_day",
    ).selectExpr("explode(sequence(first_day, last_day)) AS calendar_date")
    return days.selectExpr(
        "calendar_date",
        "year(calendar_date) AS calendar_year",
        "concat('Q', quarter(calendar_date)) AS quarter_name",
        "month(calendar_date) AS month_number",
        f"{month_name_sql('month(calendar_date)')} AS month_name",
        f"{month_name_sql('month(calendar_date)', short=True)} AS month_short",
        "left(string(calendar_date), 7) AS year_month",
        "day(calendar_date) AS day_of_month",
        "weekday(calendar_date) + 1 AS weekday_number",
        f"elt(weekday(calendar_date) + 1, {list_sql(WEEKDAY_NAMES)}) AS weekday_name",
        "weekday(calendar_date) >= 5 AS is_weekend",
        "trunc(calendar_date, 'month') AS start_of_month",
        "last_day(calendar_date) AS end_of_month",
    )


def daily_volume(book: Book) -> DataFrame:
    """Aggregate applications, funding and payments by issue date, including null dates."""
    return totals_by(book, "issue_date").selectExpr("issue_date", *_VOLUME_SQL)


def calendar_with_volume(calendar: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join the calendar to :func:`daily_volume`, filling missing volumes with zero."""
    volume_by_date = daily.withColumnRenamed("issue_date", "calendar_date")
    return calendar.join(volume_by_date, "calendar_date", "left").fillna(
        0, list(_VOLUMES)
    )


def monthly_spine(book: Book, *by: str) -> DataFrame:
    """Return gap-filled monthly volume and month-over-month funding growth, overall or by group."""
    monthly = drop_null_keys(
        totals_by(book, *by, "issue_period"), *by, "issue_period"
    ).selectExpr(*by, "issue_period AS issue_month", *_VOLUME_SQL)
    previous_funded = F.lag("funded_amount").over(
        Window.partitionBy(*by).orderBy("issue_month")
    )
    return fill_gaps(monthly, "issue_month", "month", by).withColumn(
        "funded_mom_pct", growth_pct("funded_amount", previous_funded)
    )


def year_over_year(book: Book) -> DataFrame:
    """Compare monthly and year-to-date volume with the same period of the previous year."""
    month = F.col("issue_month")
    ytd_window = Window.partitionBy(F.year(month)).orderBy(month)
    metrics = ("applications", "funded_amount", "ytd_applications", "ytd_funded_amount")
    yoy_columns = (
        growth_pct(name, F.lag(name, 12).over(Window.orderBy(month))).alias(
            f"{name}_yoy_pct"
        )
        for name in metrics
    )
    return (
        monthly_spine(book)
        .withColumns(
            {f"ytd_{name}": F.sum(name).over(ytd_window) for name in metrics[:2]}
        )
        .select(month, *metrics, *yoy_columns)
    )


def daily_month_to_date(book: Book) -> DataFrame:
    """Compare each day's month-to-date metrics with the same period of the previous month."""
    daily = aggregate_by_calendar_date(
        book, "loans", "funded_amount", "amount_received", "rate_sum", "rate_count"
    )
    day = F.col("calendar_date")
    mtd_window = Window.partitionBy(F.trunc(day, "month")).orderBy(day)
    metrics = {
        "applications": F.sum("loans").over(mtd_window),
        "funded": F.sum("funded_amount").over(mtd_window),
        "received": F.sum("amount_received").over(mtd_window),
        "avg_rate": pct(
            F.sum("rate_sum").over(mtd_window), F.sum("rate_count").over(mtd_window)
        ),
    }
    # The series has no gaps, so the matching day of the previous month is 28 to 31 rows back.
    lag_offset = F.datediff(day, F.add_months(day, -1))
    previous_mtd = F.coalesce(
        *(
            F.when(lag_offset == n, F.lag("mtd", n).over(Window.orderBy(day)))
            for n in range(28, 32)
        )
    )
    additive_metrics = ("applications", "funded", "received")
    return (
        daily.withColumn(
            "mtd", F.struct(*(value.alias(name) for name, value in metrics.items()))
        )
        .withColumn("pmtd", previous_mtd)
        .select(
            day,
            *(F.col(f"mtd.{name}").alias(f"mtd_{name}") for name in metrics),
            *(
                null_to_zero(f"pmtd.{name}").alias(f"pmtd_{name}")
                for name in additive_metrics
            ),
            F.col("pmtd.avg_rate").alias("pmtd_avg_rate"),
            growth_pct("mtd.applications", "pmtd.applications").alias(
                "mom_applications_pct"
            ),
            growth_pct("mtd.funded", "pmtd.funded").alias("mom_funded_pct"),
        )
    )


def daily_volume_alerts(book: Book) -> DataFrame:
    """Compare each day's loan count with the same-weekday average of the previous four weeks."""
    day = F.col("calendar_date")
    loans = F.col("loans")
    expected = F.col("expected_loans")
    date_window = Window.orderBy(day)
    baseline = sum(F.lag(loans, lag).over(date_window) for lag in HISTORY_LAGS) / len(
        HISTORY_LAGS
    )
    last_loan_date = F.max(F.when(loans > 0, day)).over(date_window)
    severity = (
        F.when(expected.isNull(), "NO HISTORY")
        .when((loans == 0) & (expected != 0), "ALERT")
        .when(F.abs(loans - expected) > VOLUME_TOLERANCE * expected, "WARNING")
        .otherwise("STABLE")
    )
    return (
        aggregate_by_calendar_date(book, "loans")
        .withColumn("days_since_last_loan", F.datediff(day, last_loan_date))
        .withColumn("expected_loans", baseline)
        .withColumns({"change_pct": growth_pct(loans, expected), "severity": severity})
    )


def aggregate_by_calendar_date(book: Book, *measures: str) -> DataFrame:
    """Sum additive ``measures`` per ``calendar_date``, from the first issue date to the last."""
    daily = drop_null_keys(totals_by(book, "issue_date"), "issue_date")
    series = daily.selectExpr("issue_date AS calendar_date", *measures)
    return fill_gaps(series, "calendar_date", "day")
