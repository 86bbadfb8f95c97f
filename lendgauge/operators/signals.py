"""Statistical indicators of default risk: lift, significance, monotonicity and correlation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import add_running_sums
from lendgauge.distributed.staging import collect_small
from lendgauge.functions.bands import DTI_BANDS, LOAN_SIZE_BANDS, QUINTILE_LABELS
from lendgauge.functions.labels import format_template
from lendgauge.functions.numbers import average_rank, correlation, null_to_zero, pct
from lendgauge.functions.reshape import (
    create_literal_df,
    column_name_at,
    unpivot_columns,
)
from lendgauge.operators.flags import IS_CHARGED_OFF_SQL
from lendgauge.operators.segments import default_rate_lift
from lendgauge.operators.totals import (
    RISK_DIMENSIONS,
    Book,
    segment_totals,
    totals_by,
    drop_null_keys,
)
from lendgauge.schema import EMP_LENGTHS, GRADES, LONG_TERM, SMALL_BUSINESS, TERMS

LIFT_DIMENSIONS = ("term", "grade", "purpose", "address_state")
PRICING_DIMENSIONS = ("sub_grade", "grade", "purpose")
CORRELATED_FEATURES = (
    "loan_amount",
    "int_rate",
    "annual_income",
    "dti",
    "installment",
    "total_acc",
)
ORDERED_TIERS = {
    "grade": GRADES,
    "term": TERMS,
    "dti_band": DTI_BANDS.labels,
    "income_quintile": QUINTILE_LABELS,
}
_BUSINESS_SORT_ORDERS = {
    **ORDERED_TIERS,
    "loan_size_band": LOAN_SIZE_BANDS.labels,
    "emp_length": EMP_LENGTHS,
}
MODERATE_SAMPLE = 100
ROBUST_SAMPLE = 300
Z_95 = 1.96

# Watchlist segments, each with a caveat for interpreting its results.
WATCHED_SEGMENTS = (
    {
        "dimension": "term",
        "segment": LONG_TERM,
        "title": LONG_TERM,
        "min_loans": 100,
        "caveat": "Longer loans have more time to fail and go to weaker grades more often.",
    },
    {
        "dimension": "grade",
        "segment": "G",
        "title": "Grade G",
        "min_loans": 50,
        "caveat": "Few loans get the lowest grade, so its rate moves a lot between books.",
    },
    {
        "dimension": "purpose",
        "segment": SMALL_BUSINESS,
        "title": SMALL_BUSINESS,
        "min_loans": 100,
        "caveat": "The purpose is the borrower's own statement and is not verified.",
    },
)


def segment_lift(
    book: Book, dimensions: Sequence[str] = LIFT_DIMENSIONS, min_loans: int = 50
) -> DataFrame:
    """Compute each segment's default rate lift over the portfolio, with a sample size label."""
    confidence = (
        F.when(F.col("loans") < MODERATE_SAMPLE, "LOW SAMPLE (Directional only)")
        .when(F.col("loans") < ROBUST_SAMPLE, "MODERATE SAMPLE")
        .otherwise("ROBUST SAMPLE")
    )
    return (
        segment_totals(book, dimensions)
        .filter(F.col("loans") >= min_loans)
        .select(
            "dimension",
            "segment",
            "loans",
            F.col("charged_off_loans").alias("charged_off"),
            "funded_amount",
            F.col("avg_interest_rate").alias("avg_int_rate"),
            "default_rate_pct",
            F.round(pct("book_charged_off", "book_loans"), 2).alias(
                "portfolio_default_pct"
            ),
            F.round(default_rate_lift(), 2).alias("lift_ratio"),
            confidence.alias("confidence"),
        )
        .orderBy("dimension", F.desc("default_rate_pct"), "segment")
    )


def risk_findings(book: Book) -> DataFrame:
    """Report default rate and lift for each watchlist segment meeting its minimum sample size."""
    lifts = segment_lift(
        book, [segment["dimension"] for segment in WATCHED_SEGMENTS], min_loans=1
    )
    watchlist = create_literal_df(
        lifts.sparkSession,
        WATCHED_SEGMENTS,
        "dimension string, segment string, title string, min_loans int, caveat string",
    )
    observed_rate = F.round("default_rate_pct", 2)
    interpretation = format_template(
        "Loans with {} {} default at {}%, {} times the book's {}%.",
        "dimension",
        "segment",
        observed_rate,
        "lift_ratio",
        "portfolio_default_pct",
    )
    return (
        lifts.join(watchlist, ["dimension", "segment"])
        .filter("loans >= min_loans")
        .select(
            "dimension",
            F.col("title").alias("segment"),
            F.lit("default_rate_pct").alias("metric"),
            F.col("loans").alias("sample_size"),
            F.col("portfolio_default_pct").alias("baseline_value"),
            observed_rate.alias("observed_value"),
            F.col("lift_ratio").alias("effect_size"),
            interpretation.alias("interpretation"),
            "caveat",
        )
    )


def segment_significance(
    book: Book, dimensions: Sequence[str] = RISK_DIMENSIONS, z: float = Z_95
) -> DataFrame:
    """Compute a Wilson interval for each segment's default rate and a z-test against the rest."""
    loans = F.col("loans").cast("double")
    defaults = F.col("charged_off_loans").cast("double")
    centre = defaults + z**2 / 2
    margin = z * F.sqrt(defaults * (loans - defaults) / loans + z**2 / 4)
    lower_bound = F.when(defaults == 0, 0.0).otherwise(
        pct(centre - margin, loans + z**2)
    )
    upper_bound = F.when(defaults == loans, 100.0).otherwise(
        pct(centre + margin, loans + z**2)
    )

    other_loans = F.col("book_loans") - loans
    pooled_rate = F.col("book_charged_off") / F.col("book_loans")
    rate_diff = defaults / loans - F.try_divide(
        F.col("book_charged_off") - defaults, other_loans
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * F.try_divide("book_loans", loans * other_loans)
    )
    return (
        segment_totals(book, dimensions)
        .select(
            "dimension",
            "segment",
            "loans",
            F.col("charged_off_loans").alias("charged_off"),
            "default_rate_pct",
            lower_bound.alias("low_pct"),
            upper_bound.alias("high_pct"),
            F.try_divide(rate_diff, F.sqrt(variance)).alias("z_score"),
        )
        .withColumn("is_significant", null_to_zero(F.abs("z_score")) > z)
    )


def pricing_power(
    book: Book, dimensions: Sequence[str] = PRICING_DIMENSIONS, min_loans: int = 20
) -> DataFrame:
    """Correlate average interest rate with default rate, using one observation per segment."""
    # Round so that means differing only by floating-point error rank as ties.
    price = F.round("avg_interest_rate", 10)
    observations = (
        segment_totals(book, dimensions)
        .filter(F.col("loans") >= min_loans)
        .withColumns(
            {
                "price": price,
                "risk": F.when(price.isNotNull(), F.col("default_rate_pct")),
            }
        )
        .withColumn("price_rank", average_rank("price", "dimension"))
        .withColumn("risk_rank", average_rank("risk", "dimension"))
    )
    return (
        _fill_missing_keys(observations, "dimension", dimensions)
        .groupBy("dimension")
        .agg(
            F.count("segment").alias("segments_compared"),
            F.lit(min_loans).alias("min_loans_per_segment"),
            correlation("price", "risk").alias("pearson_r"),
            correlation("price_rank", "risk_rank").alias("spearman_rho"),
        )
    )


def get_ordered_tiers(book: Book, dimension: str) -> Sequence[str]:
    """Return the values of ``dimension`` in business order if defined, otherwise ascending."""
    if dimension in _BUSINESS_SORT_ORDERS:
        return _BUSINESS_SORT_ORDERS[dimension]
    values = drop_null_keys(totals_by(book, dimension), dimension).orderBy(dimension)
    labels = values.select(F.col(dimension).cast("string"))
    return [label for (label,) in collect_small(labels, f"values of {dimension}")]


def default_monotonicity(
    book: Book, tiers: Mapping[str, Sequence[str]] = ORDERED_TIERS
) -> DataFrame:
    """Check that default rates are non-decreasing over each dimension's tiers; flag violations.

    An empty tier has rate 0. With fewer than three tiers, the rank correlation is 1 if the rates
    are non-decreasing and -1 otherwise.
    """
    totals = segment_totals(book, list(tiers)).withColumnRenamed("segment", "tier")
    tiers_df = create_literal_df(
        totals.sparkSession,
        (
            {"dimension": dimension, "tier": tier, "tier_no": tier_no}
            for dimension, labels in tiers.items()
            for tier_no, tier in enumerate(labels, 1)
        ),
        "dimension string, tier string, tier_no int",
    )
    window = Window.partitionBy("dimension")
    rate = F.col("default_rate_pct")
    next_rate = F.lead(rate).over(window.orderBy("tier_no"))
    is_monotonic = ~F.max("is_violation").over(window)
    stddev_product = F.stddev_pop("tier_no").over(window) * F.stddev_pop(
        "rate_rank"
    ).over(window)
    rho = F.try_divide(F.covar_pop("tier_no", "rate_rank").over(window), stddev_product)
    spearman = (
        F.when(F.max("tier_no").over(window) >= 3, F.round(rho, 4))
        .when(is_monotonic, 1.0)
        .otherwise(-1.0)
    )
    return (
        tiers_df.join(totals, ["dimension", "tier"], "left")
        .select("dimension", "tier", "tier_no", "loans", "default_rate_pct")
        .fillna(0)
        .withColumn("is_violation", F.coalesce(rate > next_rate, F.lit(False)))
        .withColumn("rate_rank", average_rank(rate, "dimension"))
        .withColumns({"is_monotonic": is_monotonic, "spearman_rho": spearman})
        .drop("rate_rank")
        .orderBy("dimension", "tier_no")
    )


def feature_correlations(
    book: DataFrame, features: Sequence[str] = CORRELATED_FEATURES
) -> DataFrame:
    """Compute Pearson and exact Spearman correlations between numeric features and default.

    To avoid ranking individual loans, average ranks are derived from cumulative counts over a
    histogram of distinct values. The outcome is binary, so ranking it would not change the
    correlation.
    """
    histogram = (
        book.select(
            "loan_status", unpivot_columns(features, "position", "value", "double")
        )
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"count_if({IS_CHARGED_OFF_SQL}) AS hits"),
        )
        .withColumn("mass", F.expr("value * rows"))
    )
    cumulative = add_running_sums(
        histogram, ["value"], ["rows", "hits", "mass"], by=["position"]
    )
    n, defaults = F.sum("rows"), F.sum("hits")
    excess_defaults = F.expr("hits - rows * (total_hits / total_rows)")

    def correlate_with_default(deviation: Column) -> Column:
        denom_squared = (
            F.sum(F.col("rows") * deviation * deviation) * defaults * (1 - defaults / n)
        )
        coefficient = F.try_divide(
            F.sum(deviation * excess_defaults), F.sqrt(denom_squared)
        )
        return F.when(F.count("*") > 1, coefficient)

    correlations = cumulative.groupBy(
        column_name_at(features, "position").alias("feature")
    ).agg(
        n.alias("pairs"),
        correlate_with_default(F.expr("value - total_mass / total_rows")).alias(
            "linear"
        ),
        correlate_with_default(F.expr("running_rows - (rows + total_rows) / 2")).alias(
            "ranked"
        ),
    )
    return _fill_missing_keys(correlations, "feature", features).selectExpr(
        "feature",
        "coalesce(pairs, 0) AS pairs",
        "round(linear, 4) AS pearson_r",
        "round(ranked, 4) AS spearman_rho",
        "if(linear > 0, 'Positive Risk', 'Negative Risk') AS signal_direction",
        "if(abs(linear) > 0.1, 'Moderate', 'Weak') AS correlation_strength",
    )


def _fill_missing_keys(df: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` for each key in ``values``, null-filled where a key is missing."""
    keys_df = create_literal_df(
        df.sparkSession, ({key: val} for val in values), f"{key} string"
    )
    return keys_df.join(df, key, "left")
