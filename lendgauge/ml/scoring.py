"""Scores, risk tiers and human-readable explanations for new applications."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.labels import format_template
from lendgauge.ml.features import STANDARD_FEATURES, FeatureSpec
from lendgauge.ml.models import with_default_probability
from lendgauge.operators.cleaning import clean_columns
from lendgauge.schema import APPLICATION_TYPES

# Exclusive upper bound on the default probability for each tier.
RISK_TIERS = {
    "Prime / Low Risk": 0.10,
    "Near-Prime / Moderate Risk": 0.20,
    "Sub-Prime / Elevated Risk": 0.35,
}
HIGHEST_TIER = "High Risk / Distressed"

# SQL predicates for risk and mitigating factors, with fallback messages for when none match.
RISK_FACTORS = {
    "high_rate": "int_rate > 0.15D",
    "high_dti": "dti > 0.20D",
    "long_term": "contains(term, '60')",
    "subprime_grade": "grade IN ('D', 'E', 'F', 'G', 'd', 'e', 'f', 'g')",
    "small_business": "purpose RLIKE '(?i)small[ _]business'",
}
MITIGATING_FACTORS = {
    "low_rate": "int_rate < 0.09D",
    "low_dti": "dti < 0.10D",
    "short_term": "contains(term, '36') AND NOT contains(term, '60')",
    "prime_grade": "grade IN ('A', 'B', 'a', 'b')",
}
NO_RISK_FACTORS = "No severe risk anomalies detected"
NO_MITIGATING_FACTORS = "Standard underwriting baseline"
# Message template for each factor, with the SQL expression that fills its placeholder.
_RATE, _DTI = (f"format_number(100 * {name}, 1)" for name in ("int_rate", "dti"))
FACTOR_TEMPLATES = {
    "high_rate": ("a high interest rate of {}%", _RATE),
    "high_dti": ("debt payments of {}% of income", _DTI),
    "long_term": ("a long term of {}", "term"),
    "subprime_grade": ("the weak grade {}", "grade"),
    "small_business": ("the risky purpose {}", "purpose"),
    "low_rate": ("a low interest rate of {}%", _RATE),
    "low_dti": ("debt payments of only {}% of income", _DTI),
    "short_term": ("a short term of {}", "term"),
    "prime_grade": ("the strong grade {}", "grade"),
}
DISCLAIMER = (
    "This is a statistical estimate to support an analyst, not a credit decision."
)

_EXPLANATION_COLUMNS = ("application_id", "int_rate", "dti", "term", "grade", "purpose")


def risk_tier(probability: Column) -> Column:
    """Map a default probability to its risk tier."""
    tiers = (
        F.when(probability < threshold, tier) for tier, threshold in RISK_TIERS.items()
    )
    return F.coalesce(*tiers, F.lit(HIGHEST_TIER))


def with_scores(
    pipeline: PipelineModel,
    applications: DataFrame,
    features: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Add ``probability`` and ``risk_tier`` to raw applications; fails if a feature is missing."""
    scored = with_default_probability(pipeline, features.clean(applications))
    return scored.withColumn("risk_tier", risk_tier(F.col("probability")))


def deduplicate_scores(scored: DataFrame) -> DataFrame:
    """Deduplicate by ``application_id``, keeping the highest probability.

    Deduplication is deferred until after scoring, when rows are narrowest.
    """
    deduplicated = scored.groupBy("application_id").agg(
        F.max("probability").alias("probability")
    )
    return deduplicated.withColumn("risk_tier", risk_tier(F.col("probability")))


def with_explanation(scored: DataFrame) -> DataFrame:
    """Add a text ``explanation`` citing the borrower's values to :func:`with_scores` output."""

    def format_factors(factors: Mapping[str, str]) -> Column:
        phrases = (
            F.when(F.expr(factors[name]), format_template(*_get_factor_template(name)))
            for name in factors
        )
        return F.coalesce(
            F.nullif(F.concat_ws(", ", *phrases), F.lit("")), F.lit("nothing notable")
        )

    explanation = format_template(
        "Estimated default risk: {}%. Against the application: {}. In its favour: {}. "
        + DISCLAIMER,
        F.format_number(100 * F.col("probability"), 1),
        format_factors(RISK_FACTORS),
        format_factors(MITIGATING_FACTORS),
    )
    return scored.withColumn("explanation", explanation)


def explain_applications(applications: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per application with its rule-based risk factors and mitigating factors.

    ``passthrough_cols``, such as a score, are included in the output.
    """
    column_types = {name: APPLICATION_TYPES[name] for name in _EXPLANATION_COLUMNS}
    factors = RISK_FACTORS | MITIGATING_FACTORS
    flags = (f"coalesce({sql}, false) AS {name}" for name, sql in factors.items())
    return (
        clean_columns(applications, column_types)
        .selectExpr("application_id", *passthrough_cols, *flags)
        .dropDuplicates(["application_id"])
        .selectExpr(
            "application_id",
            *passthrough_cols,
            f"{_factor_list_sql(RISK_FACTORS, NO_RISK_FACTORS)} AS risk_drivers",
            f"{_factor_list_sql(MITIGATING_FACTORS, NO_MITIGATING_FACTORS)} AS mitigating_factors",
            f"{_factor_count_sql(RISK_FACTORS)} AS driver_count",
            f"{_factor_count_sql(MITIGATING_FACTORS)} AS mitigant_count",
        )
    )


def _get_factor_template(factor: str) -> tuple[str, Column]:
    template, value_sql = FACTOR_TEMPLATES[factor]
    return template, F.expr(value_sql)


def _factor_list_sql(factors: Mapping[str, str], fallback: str) -> str:
    names = ", ".join(f"if({name}, '{name}', NULL)" for name in factors)
    return f"if({' OR '.join(factors)}, concat_ws(',', {names}), '{fallback}')"


def _factor_count_sql(factors: Mapping[str, str]) -> str:
    return " + ".join(f"int({name})" for name in factors)
