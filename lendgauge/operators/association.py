"""Tests of association between loan attributes and default, both crude and confounder-adjusted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.operators.segments import BAND_DIMENSIONS, default_rate_lift
from lendgauge.operators.signals import Z_95
from lendgauge.operators.totals import RISK_DIMENSIONS, Book, segment_totals

SCREENED_DIMENSIONS = (*RISK_DIMENSIONS, *BAND_DIMENSIONS)
ADJUSTED_DIMENSIONS = (
    "term",
    "purpose",
    "home_ownership",
    "verification_status",
    *BAND_DIMENSIONS,
)

# Conventional information value bands, each with its exclusive upper bound.
INFORMATION_VALUE_THRESHOLDS = {"None": 0.02, "Weak": 0.1, "Medium": 0.3}
ONE_SIDED_Z_95 = 1.645


def default_association(
    book: Book, dimensions: Sequence[str] = SCREENED_DIMENSIONS
) -> DataFrame:
    """Run a chi-squared test of independence between each dimension and default.

    In a large book nearly everything is significant, so Cramér's V and the information value are
    reported as effect sizes. The information value uses additive smoothing (0.5 per count) to stay
    finite. Results are sorted by descending information value.
    """
    window = Window.partitionBy("dimension")
    bad = F.col("charged_off_loans")
    good = F.col("loans") - F.col("charged_off_loans")
    total_bad = F.sum(bad).over(window)
    total_good = F.sum(good).over(window)
    default_rate = total_bad / (total_bad + total_good)
    expected = F.col("loans") * default_rate
    bad_share = F.try_divide(bad + 0.5, total_bad)
    good_share = F.try_divide(good + 0.5, total_good)
    terms = {
        "chi_square": F.try_divide(
            (bad - expected) ** 2, expected * (1 - default_rate)
        ),
        "information": (bad_share - good_share) * F.ln(bad_share / good_share),
    }

    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    variance = F.try_divide(F.lit(2 / 9), "degrees_of_freedom")
    critical = (
        F.col("degrees_of_freedom")
        * (1 - variance + ONE_SIDED_Z_95 * F.sqrt(variance)) ** 3
    )
    iv = F.col("information_value")
    iv_bands = [
        F.when(iv < limit, band) for band, limit in INFORMATION_VALUE_THRESHOLDS.items()
    ]
    return (
        segment_totals(book, dimensions)
        .withColumns(terms)
        .groupBy("dimension")
        .agg(
            F.sum("loans").alias("loans"),
            (F.count("*") - 1).alias("degrees_of_freedom"),
            F.sum("chi_square").alias("chi_square"),
            F.sqrt(F.sum("chi_square") / F.sum("loans")).alias("cramers_v"),
            F.sum("information").alias("information_value"),
        )
        .withColumn(
            "is_significant", F.coalesce(F.col("chi_square") > critical, F.lit(False))
        )
        .withColumn(
            "predictive_power", F.coalesce(*iv_bands, F.when(iv.isNotNull(), "Strong"))
        )
        .orderBy(iv.desc(), "dimension")
    )


def adjusted_risk(
    book: Book,
    control_col: str = "grade",
    dimensions: Sequence[str] = ADJUSTED_DIMENSIONS,
) -> DataFrame:
    """Compare each segment's observed defaults with those expected from its ``control_col`` mix.

    A segment can look risky only because it holds weak grades, as verified loans do when lenders
    verify riskier applicants. Its ``crude_multiple`` is then high but its ``adjusted_multiple``
    is near 1. ``z_score`` is the Cochran-Mantel-Haenszel statistic against the other segments.
    """
    stratum_window = Window.partitionBy("dimension", control_col)
    loans = F.col("loans")
    stratum_loans = F.sum("loans").over(stratum_window)
    rate = F.sum("charged_off_loans").over(stratum_window) / stratum_loans
    variance = (
        loans
        * rate
        * (1 - rate)
        * F.try_divide(stratum_loans - loans, stratum_loans - 1)
    )
    z_score = F.try_divide(
        F.col("charged_off_loans") - F.col("expected"), F.sqrt("variance")
    )
    sum_cols = ("loans", "charged_off_loans", "expected", "variance")
    return (
        segment_totals(book, dimensions, control_col)
        .withColumns({"expected": loans * rate, "variance": variance})
        .groupBy("dimension", "segment", "book_loans", "book_charged_off")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "dimension",
            "segment",
            "loans",
            "charged_off_loans",
            F.col("expected").alias("expected_charged_off"),
            default_rate_lift().alias("crude_multiple"),
            F.try_divide("charged_off_loans", "expected").alias("adjusted_multiple"),
            z_score.alias("z_score"),
            F.coalesce(F.abs(z_score) > Z_95, F.lit(False)).alias("is_significant"),
        )
        .orderBy("dimension", F.desc("adjusted_multiple"), "segment")
    )
