"""Risk and profitability metrics by loan segment, including rankings and cross-tabulations.

``min_loans`` filters out segments with too small a sample; they still count towards portfolio
totals.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.quantiles import exact_quantiles
from lendgauge.distributed.staging import stage_with_metrics
from lendgauge.functions.numbers import round_to_decimal, pct, rate_ratio, total
from lendgauge.operators.flags import income_quintile_bands
from lendgauge.operators.totals import (
    ADDITIVE_SQL,
    RISK_DIMENSIONS,
    Book,
    get_loan_rows,
    regroup,
    segment_totals,
    totals_by,
    totals_by_dimension,
    drop_null_keys,
)
from lendgauge.schema import CLOSED_STATUSES

CATEGORY_DIMENSIONS = ("grade", "sub_grade", "term", "purpose", "address_state")
BAND_DIMENSIONS = ("dti_band", "loan_size_band")

_QUINTILE = "income_quintile"
_VOLUMES = (
    "loans",
    "charged_off_loans",
    "funded_amount",
    "amount_received",
    "net_margin",
)


def default_rate_lift() -> Column:
    """Return the ratio of segment to portfolio default rate, for ``segment_totals`` output."""
    return rate_ratio("charged_off_loans", "loans", "book_charged_off", "book_loans")


def select_dimension(segments: DataFrame, dimension: str) -> DataFrame:
    """Filter a long-format table to one dimension and rename ``segment`` to that dimension."""
    filtered_df = segments.filter(F.col("dimension") == dimension)
    return filtered_df.drop("dimension").withColumnRenamed("segment", dimension)


def segment_risk(
    book: Book, dimensions: Sequence[str] = CATEGORY_DIMENSIONS, min_loans: int = 1
) -> DataFrame:
    """Compute default rate, pricing, exact median income and margin per segment, riskiest first.

    Any column or band can be a dimension; an unknown one raises ``MissingColumnsError``. The book
    is scanned once and pre-aggregated by segment and income; all metrics derive from those totals.
    """
    totals, loan_count = _stage_income_totals(get_loan_rows(book), dimensions)
    quantiles = {"median_annual_income": Fraction(1, 2)}
    medians = exact_quantiles(
        totals, "annual_income", quantiles, ["dimension", "segment"], "loans"
    )
    return (
        regroup(totals, "dimension", "segment")
        .filter(F.col("loans") >= min_loans)
        .join(medians, ["dimension", "segment"], "left")
        .select(
            "dimension",
            "segment",
            *_VOLUMES,
            "default_rate_pct",
            "recovery_rate_pct",
            pct("loans", F.lit(loan_count)).alias("share_of_loans_pct"),
            "avg_interest_rate",
            "avg_dti",
            "avg_loan_amount",
            "median_annual_income",
        )
        .orderBy("dimension", F.desc("default_rate_pct"), "segment")
    )


def _stage_income_totals(
    loans: DataFrame, dimensions: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return staged totals by dimension, non-null segment and income, and the total loan count."""
    needs_quintiles = _QUINTILE in dimensions and _QUINTILE not in loans.columns
    if needs_quintiles:
        loans = loans.withColumn(_QUINTILE, F.lit(None))
    totals = totals_by_dimension(loans, dimensions, "annual_income")
    df, metrics = stage_with_metrics(
        totals.select("dimension", "segment", "annual_income", *ADDITIVE_SQL),
        loans=total("loans"),
    )
    if needs_quintiles:
        is_quintile = F.col("dimension") == _QUINTILE
        quintile = income_quintile_bands(df.filter(is_quintile), "loans").of(
            F.col("annual_income")
        )
        df = df.withColumn(
            "segment", F.when(is_quintile, quintile).otherwise(df.segment)
        )
    return df.filter("segment IS NOT NULL"), metrics["loans"] // len(dimensions)


def risk_ranking(
    book: Book, dimensions: Sequence[str] = RISK_DIMENSIONS, min_loans: int = 300
) -> DataFrame:
    """Rank segments with at least ``min_loans`` loans by default rate, across all dimensions."""
    risk_window = Window.orderBy(F.desc("default_rate_pct"), "dimension", "segment")
    return (
        segment_totals(book, dimensions)
        .filter(F.col("loans") >= min_loans)
        .select(
            "dimension",
            F.col("segment").alias("segment_value"),
            F.row_number().over(risk_window).alias("risk_rank"),
            "loans",
            "default_rate_pct",
            "avg_interest_rate",
            "recovery_rate_pct",
            "net_margin",
        )
    )


def unprofitable_segments(
    book: Book, dimensions: Sequence[str] = RISK_DIMENSIONS, min_loans: int = 50
) -> DataFrame:
    """Return segments with a negative net margin, ranked by loss within each dimension."""
    loss_window = Window.partitionBy("dimension").orderBy("net_margin", "segment")
    return (
        segment_totals(book, dimensions)
        .filter((F.col("loans") >= min_loans) & (F.col("net_margin") < 0))
        .select(
            "dimension",
            "segment",
            F.row_number().over(loss_window).alias("loss_rank"),
            "loans",
            "funded_amount",
            "amount_received",
            "net_margin",
            "default_rate_pct",
            "recovery_rate_pct",
        )
    )


def cross_segment_risk(
    book: Book, column: str, dimensions: Sequence[str], min_loans: int = 50
) -> DataFrame:
    """Cross-tabulate risk by ``column`` and each dimension, with lift over the portfolio."""
    return (
        segment_totals(book, dimensions, column)
        .filter(F.col("loans") >= min_loans)
        .select(
            "dimension",
            column,
            "segment",
            *_VOLUMES,
            "default_rate_pct",
            F.coalesce(default_rate_lift(), F.lit(1.0)).alias("risk_multiple"),
            "recovery_rate_pct",
            "avg_interest_rate",
            "avg_dti",
        )
        .orderBy("dimension", F.desc("default_rate_pct"), column, "segment")
    )


def risk_matrix(book: Book, col1: str, col2: str, min_loans: int = 50) -> DataFrame:
    """Compute :func:`cross_segment_risk` for one pair of columns, keeping both column names."""
    return select_dimension(cross_segment_risk(book, col1, [col2], min_loans), col2)


def term_grade_benchmark(book: Book, min_loans: int = 100) -> DataFrame:
    """Compare default rates per term and grade with the portfolio's, both on closed loans only."""
    totals = totals_by(book, "term", "grade", "loan_status")
    closed = regroup(
        totals.filter(F.col("loan_status").isin(*CLOSED_STATUSES)), "term", "grade"
    )
    window = Window.partitionBy()
    rate = F.col("default_rate_pct")
    benchmark = pct(
        F.sum("charged_off_loans").over(window), F.sum("loans").over(window)
    )
    return (
        drop_null_keys(
            closed.withColumn("portfolio_default_pct", benchmark), "term", "grade"
        )
        .filter(F.col("loans") >= min_loans)
        .select(
            "term",
            "grade",
            "loans",
            "funded_amount",
            rate.alias("segment_default_pct"),
            "portfolio_default_pct",
            (rate - F.col("portfolio_default_pct")).alias("excess_default_pp"),
            F.try_divide(rate, "portfolio_default_pct").alias("risk_multiple"),
            F.rank().over(Window.orderBy(rate.desc())).alias("risk_rank"),
            F.row_number()
            .over(Window.orderBy(rate.desc(), "term", "grade"))
            .alias("sort_order"),
        )
    )


def grade_gradient(book: Book) -> DataFrame:
    """Compute grade-to-grade changes in default and interest rates, and cumulative funding share.

    Risk ranks and default rate changes use the reported two-decimal rates, so they can be
    reproduced from the output.
    """
    window = Window.orderBy(F.asc_nulls_last("grade"))
    rate = F.col("published_rate")
    interest_rate = F.col("avg_interest_rate")
    funded = F.sum("funded_amount")
    cumulative_funded_pct = pct(funded.over(window), funded.over(Window.partitionBy()))
    return (
        totals_by(book, "grade")
        .withColumn("published_rate", round_to_decimal("default_rate_pct"))
        .select(
            "grade",
            "loans",
            rate.alias("default_rate_pct"),
            interest_rate.alias("avg_int_rate_pct"),
            round_to_decimal("recovery_rate_pct").alias("recovery_pct"),
            F.col("net_margin").alias("net_cash"),
            F.rank().over(Window.orderBy(rate.desc())).alias("risk_rank"),
            round_to_decimal(rate - F.lag(rate).over(window)).alias(
                "default_rate_step"
            ),
            (interest_rate - F.lag(interest_rate).over(window)).alias("int_rate_step"),
            round_to_decimal(cumulative_funded_pct).alias("cumulative_pct_of_funded"),
        )
        .orderBy(F.asc_nulls_last("grade"))
    )


def sub_grade_ranking(book: Book, top_n: int = 10, min_loans: int = 20) -> DataFrame:
    """Return the ``top_n`` riskiest sub-grades with their within-grade rank and risk quartile."""
    order = (
        F.desc("default_rate_pct"),
        F.asc_nulls_last("sub_grade"),
        F.asc_nulls_last("grade"),
    )
    window = Window.orderBy(*order)
    grade_window = Window.partitionBy("grade").orderBy(*order)
    return (
        totals_by(book, "grade", "sub_grade")
        .filter(F.col("loans") >= min_loans)
        .select(
            F.row_number().over(window).alias("overall_risk_rank"),
            "grade",
            "sub_grade",
            "loans",
            round_to_decimal("default_rate_pct").alias("default_rate_pct"),
            F.col("avg_interest_rate").alias("avg_int_rate_pct"),
            F.col("net_margin").alias("net_cash"),
            F.row_number().over(grade_window).alias("risk_rank_in_grade"),
            F.ntile(4).over(window).alias("risk_quartile"),
        )
        .filter(F.col("overall_risk_rank") <= top_n)
        .orderBy("overall_risk_rank")
    )


def purpose_profitability(book: Book, min_loans: int = 50) -> DataFrame:
    """Rank purposes by recovery rate, lowest first. Shares cover only the returned purposes."""
    total_funded = F.sum("funded_amount").over(Window.partitionBy())
    recovery_window = Window.orderBy(F.asc_nulls_first("recovery_rate_pct"))
    return (
        totals_by(book, "purpose")
        .filter(F.col("loans") >= min_loans)
        .select(
            "purpose",
            "loans",
            F.col("funded_amount").alias("funded"),
            F.col("amount_received").alias("received"),
            F.col("net_margin").alias("net_cash"),
            round_to_decimal("default_rate_pct").alias("default_rate_pct"),
            round_to_decimal("recovery_rate_pct").alias("recovery_pct"),
            round_to_decimal(pct("funded_amount", total_funded)).alias("pct_of_funded"),
            F.dense_rank().over(recovery_window).alias("worst_recovery_rank"),
            F.when(F.col("net_margin") < 0, "LOSS-MAKING")
            .otherwise("profitable")
            .alias("verdict"),
        )
        .orderBy("worst_recovery_rank", "purpose")
    )
