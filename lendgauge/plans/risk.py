"""Credit risk jobs: profitability, concentration, stress testing and policy recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendgauge.operators import (
    association,
    concentration,
    economics,
    flags,
    outlook,
    policy,
    scenarios,
    segments,
    signals,
)
from lendgauge.plans.inputs import load_book
from lendgauge.sources.tables import Data, read_table


def loan_risk_flags(spark: SparkSession, data: Data) -> DataFrame:
    """Return each loan's outcome flags, cash margin, and debt-to-income, size and income bands."""
    return flags.add_risk_flags(load_book(spark, data)).select(
        "id", *flags.OUTCOME_SQL, "dti_band", "loan_size_band", "income_quintile"
    )


def portfolio_economics(spark: SparkSession, data: Data) -> DataFrame:
    """Compare the amount funded with the amount received, overall and by loan status."""
    return economics.portfolio_economics(load_book(spark, data))


def risk_by_category(
    spark: SparkSession,
    data: Data,
    columns: Sequence[str] = segments.CATEGORY_DIMENSIONS,
    min_loans: int = 1,
) -> DataFrame:
    """Compute default rate, pricing, median income and margin for each value of ``columns``."""
    return segments.segment_risk(load_book(spark, data), columns, min_loans)


def risk_by_band(spark: SparkSession, data: Data) -> DataFrame:
    """Compute default rate, pricing, median income and margin by DTI and loan-size band."""
    return segments.segment_risk(load_book(spark, data), segments.BAND_DIMENSIONS)


def risk_by_income_quintile(spark: SparkSession, data: Data) -> DataFrame:
    """Compute default rate, pricing, median income and margin by exact income quintile."""
    quintiles_df = segments.segment_risk(load_book(spark, data), ["income_quintile"])
    return segments.select_dimension(quintiles_df, "income_quintile")


def risk_ranking(spark: SparkSession, data: Data) -> DataFrame:
    """Rank segments that meet the minimum size by default rate, across eight dimensions."""
    return segments.risk_ranking(load_book(spark, data))


def unprofitable_segments(spark: SparkSession, data: Data) -> DataFrame:
    """Return the segments where the amount received is less than the amount funded."""
    return segments.unprofitable_segments(load_book(spark, data))


def term_grade_benchmark(spark: SparkSession, data: Data) -> DataFrame:
    """Benchmark the default rate of closed loans by term and grade against all closed loans."""
    return segments.term_grade_benchmark(load_book(spark, data))


def cross_grade_risk(spark: SparkSession, data: Data) -> DataFrame:
    """Build the risk matrices of grade by purpose and grade by term."""
    return segments.cross_segment_risk(
        load_book(spark, data), "grade", ["purpose", "term"]
    )


def cross_income_dti(spark: SparkSession, data: Data) -> DataFrame:
    """Build the risk matrix of income quintile by debt-to-income band."""
    return segments.risk_matrix(load_book(spark, data), "income_quintile", "dti_band")


def grade_gradient(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the change in default rate and pricing between consecutive grades."""
    return segments.grade_gradient(load_book(spark, data))


def sub_grade_ranking(spark: SparkSession, data: Data) -> DataFrame:
    """Return the ten riskiest sub-grades."""
    return segments.sub_grade_ranking(load_book(spark, data))


def purpose_profitability(spark: SparkSession, data: Data) -> DataFrame:
    """Rank loan purposes by cash recovery, lowest first."""
    return segments.purpose_profitability(load_book(spark, data))


def state_concentration(spark: SparkSession, data: Data) -> DataFrame:
    """Build the Pareto table of funding by state."""
    return concentration.state_concentration(load_book(spark, data))


def top_n_concentration(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the share of funding in the top N states, purposes and grades."""
    return concentration.top_n_concentration(load_book(spark, data))


def employer_exposure_curve(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the Lorenz curve of funding across all employers."""
    return concentration.exposure_curve(load_book(spark, data), "emp_title")


def repeat_borrowers(spark: SparkSession, data: Data) -> DataFrame:
    """Count single-loan and repeat borrowers, with their funding and defaults."""
    return concentration.repeat_borrowers(load_book(spark, data))


def pricing_power(spark: SparkSession, data: Data) -> DataFrame:
    """Measure how closely interest rates track realised default rates."""
    return signals.pricing_power(load_book(spark, data))


def default_monotonicity(
    spark: SparkSession,
    data: Data,
    columns: Sequence[str] = tuple(signals.ORDERED_TIERS),
) -> DataFrame:
    """Check whether default rates rise monotonically across the ordered tiers of ``columns``."""
    book = load_book(spark, data)
    tiers = {name: signals.get_ordered_tiers(book, name) for name in columns}
    return signals.default_monotonicity(book, tiers)


def segment_lift(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each segment's lift: its default rate divided by the portfolio default rate."""
    return signals.segment_lift(load_book(spark, data))


def segment_significance(spark: SparkSession, data: Data) -> DataFrame:
    """Compute a confidence interval and significance test for each segment's default rate."""
    return signals.segment_significance(load_book(spark, data))


def default_association(spark: SparkSession, data: Data) -> DataFrame:
    """Rank ten attributes by their association with default, with a chi-squared test for each."""
    return association.default_association(load_book(spark, data))


def grade_adjusted_risk(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each segment's excess risk after controlling for grade mix."""
    return association.adjusted_risk(load_book(spark, data), "grade")


def risk_findings(spark: SparkSession, data: Data) -> DataFrame:
    """Return the standard risk findings, each with its sample size, effect size and caveat."""
    return signals.risk_findings(load_book(spark, data))


def feature_correlations(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the linear and rank correlation of six borrower features with default."""
    return signals.feature_correlations(load_book(spark, data))


def stress_test(
    spark: SparkSession,
    data: Data,
    shock_pct: float = scenarios.DEFAULT_SHOCK_PCT,
    haircut_pct: float = scenarios.RECOVERY_HAIRCUT_PCT,
    excluded_grades: Sequence[str] = scenarios.EXCLUDED_GRADES,
) -> DataFrame:
    """Compute the impact of the four standard stress scenarios on cash, margin and default rate."""
    return scenarios.stress_test(
        load_book(spark, data), shock_pct, haircut_pct, excluded_grades
    )


def scenario_grid_by_state(spark: SparkSession, data: Data) -> DataFrame:
    """Apply every scenario in the ``stress_scenarios`` table to each state."""
    stress_scenarios = scenarios.read_scenarios(
        read_table(spark, data, "stress_scenarios")
    )
    return scenarios.scenario_grid(
        load_book(spark, data), stress_scenarios, "address_state"
    )


def expected_loss(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the expected loss provision for open loans by term and grade."""
    return outlook.expected_loss(load_book(spark, data))


def instalment_schedule(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the contractual instalments due in each month."""
    return outlook.instalment_schedule(load_book(spark, data))


def approval_cutoffs(spark: SparkSession, data: Data) -> DataFrame:
    """Compute volume, default rate and margin with each sub-grade as the approval cutoff."""
    return outlook.approval_cutoffs(load_book(spark, data))


def policy_recommendations(spark: SparkSession, data: Data) -> DataFrame:
    """Return the actions triggered by the credit policy rules."""
    return policy.policy_recommendations(load_book(spark, data))
