"""Boundary tests for risk analyses, using portfolios that fall exactly on the thresholds."""

import math

import pytest

from lendgauge.functions.reshape import create_literal_df
from lendgauge.operators import (
    concentration,
    drift,
    policy,
    scenarios,
    segments,
    signals,
)
from lendgauge.plans.inputs import load_book
from lendgauge.schema import MissingColumnsError
from tests.comparing import collect_by_key
from tests.tables import make_clean_loans_df, make_cohort, make_loan


def test_any_column_can_be_a_dimension(spark):
    loans_with_title = make_cohort(4, 1, emp_title="a") + make_cohort(1, emp_title="b")
    loans_df = make_clean_loans_df(
        spark, loans_with_title + make_cohort(5, emp_title=None)
    )
    (row,) = segments.segment_risk(loans_df, ["emp_title"], min_loans=2).collect()
    assert (row.segment, row.default_rate_pct, row.share_of_loans_pct) == ("a", 25, 40)
    with pytest.raises(MissingColumnsError, match="colour"):
        segments.segment_risk(loans_df, ["colour"])


def test_benchmark_excludes_open_loans_and_ranks_ties_equally(spark):
    loans = (
        make_cohort(4, 1, grade="A")
        + make_cohort(8, 2, grade="B")
        + make_cohort(4, 0, grade="C")
    )
    loans_df = make_clean_loans_df(
        spark, loans + make_cohort(50, loan_status="Current")
    )
    ranked = segments.term_grade_benchmark(loans_df, min_loans=1).collect()
    assert [(row.grade, row.risk_rank, row.sort_order) for row in ranked] == [
        ("A", 1, 1),
        ("B", 1, 2),
        ("C", 3, 3),
    ]
    assert ranked[0].portfolio_default_pct == 18.75


def test_hhi_is_moderate_for_four_states_with_equal_exposure(spark):
    loans_df = make_clean_loans_df(
        spark, [make_loan(address_state=state) for state in ("TX", "CA", "NY", "OH")]
    )
    state_hhi = collect_by_key(concentration.hhi_concentration(loans_df), "dimension")[
        "Geographic (State)"
    ]
    assert tuple(state_hhi)[1:] == (
        4,
        2500,
        "Moderate Concentration (1500-2500)",
        "CA",
        25,
    )


def test_non_monotonic_grade_default_rate_is_flagged(spark):
    loans = (
        make_cohort(10, 1, grade="A")
        + make_cohort(10, 3, grade="B")
        + make_cohort(10, 2, grade="C")
    )
    loans_df = make_clean_loans_df(spark, loans)
    grade_rows = signals.default_monotonicity(loans_df, {"grade": "ABC"}).collect()
    assert [row.is_violation for row in grade_rows] == [False, True, False]
    assert {(row.is_monotonic, row.spearman_rho) for row in grade_rows} == {
        (False, 0.5)
    }


def test_tiers_without_a_business_order_are_sorted_by_value(spark):
    loans_df = make_clean_loans_df(
        spark, [make_loan(total_acc=accounts) for accounts in (10, 9, None, 9)]
    )
    assert signals.get_ordered_tiers(loans_df, "total_acc") == ["9", "10"]
    assert signals.get_ordered_tiers(loans_df, "emp_length")[-1] == "10+ years"


def test_correlation_is_null_for_constant_interest_rate(spark):
    loans = (
        make_cohort(21, 1, grade="A")
        + make_cohort(37, 9, grade="B")
        + make_cohort(53, 30, grade="C")
    )
    loans_df = make_clean_loans_df(spark, loans)
    (grade_stats,) = signals.pricing_power(loans_df, ["grade"]).collect()
    assert (
        grade_stats.segments_compared,
        grade_stats.pearson_r,
        grade_stats.spearman_rho,
    ) == (3, None, None)
    assert {
        row.pearson_r for row in signals.feature_correlations(loans_df).collect()
    } == {None}


def test_stress_parameters_determine_scenario_names_and_losses(spark):
    loans_df = make_clean_loans_df(
        spark, make_cohort(10, 7, grade="E") + make_cohort(10, grade=None)
    )
    outcomes = collect_by_key(
        scenarios.stress_test(loans_df, 50, 12.5, ["E"]), "scenario_name"
    )
    impacts = {name: row.margin_impact_usd for name, row in outcomes.items()}
    assert impacts == {
        "default_rate_shock_50pct": -3 * 600,
        "recovery_haircut_12.5pct": -7 * 50,
        "exclude_grades_e": 7 * 600 - 3 * 200,
        "severe_macro_crisis": -2 * 600 - 7 * 100,
    }
    assert outcomes["exclude_grades_e"].scenario_funded == 10_000


@pytest.mark.parametrize(
    ("action", "on_the_limit", "just_short"),
    [
        ("TIGHTEN", make_cohort(100, 25), make_cohort(100, 24)),
        ("TIGHTEN", make_cohort(100, 25), make_cohort(99, 99)),
        (
            "REVIEW",
            make_cohort(100, 20, term="60 months"),
            make_cohort(100, 19, term="60 months"),
        ),
        ("MAINTAIN", make_cohort(100, 7, grade="A"), make_cohort(100, 8, grade="A")),
        ("REPRICE", make_cohort(52, 14), make_cohort(52, 13)),
        (
            "INVESTIGATE",
            make_cohort(100, 24, dti=0.3) + make_cohort(100, 16),
            make_cohort(100, 23, dti=0.3) + make_cohort(100, 17),
        ),
        (
            "MONITOR",
            make_cohort(15) + make_cohort(85, address_state=None),
            make_cohort(14) + make_cohort(86, address_state=None),
        ),
    ],
)
def test_policy_thresholds(spark, action, on_the_limit, just_short):
    def triggers_action(loans):
        recommendations = policy.policy_recommendations(
            make_clean_loans_df(spark, loans)
        ).collect()
        return action in {row.action for row in recommendations}

    assert triggers_action(on_the_limit)
    assert not triggers_action(just_short)


def test_rationale_includes_baseline_comparison(spark):
    loans = make_cohort(100, 50, grade="G", term="60 months") + make_cohort(300, 30)
    recommendations = collect_by_key(
        policy.policy_recommendations(make_clean_loans_df(spark, loans)), "action"
    )
    assert "50.00%, 2.50 times the book's rate" in recommendations["TIGHTEN"].rationale
    assert (
        "50.00%, against 10.00% over 36 months" in recommendations["REVIEW"].rationale
    )


def test_psi_includes_segments_missing_from_baseline_or_cohort(spark):
    distributions = {
        None: {"a": 6, "b": 4},
        "same": {"a": 3, "b": 2},
        "moved": {"b": 1, "c": 3},
    }
    records = (
        {"cohort": cohort, "segment": segment, "loans": loan_count}
        for cohort, distribution in distributions.items()
        for segment, loan_count in distribution.items()
    )
    counts_df = create_literal_df(
        spark, records, "cohort string, segment string, loans bigint"
    )
    psi_by_cohort = collect_by_key(drift.stability_index(counts_df, "cohort"), "cohort")
    raw_shares = ((0.6, 0), (0.4, 0.25), (0, 0.75))
    smoothed_shares = [
        [(share + 1e-4) / 1.0003 for share in pair] for pair in raw_shares
    ]
    expected = sum(
        (current - baseline) * math.log(current / baseline)
        for baseline, current in smoothed_shares
    )
    assert (psi_by_cohort["moved"].psi, psi_by_cohort["moved"].severity) == (
        round(expected, 4),
        "ALERT",
    )
    assert (psi_by_cohort["same"].psi, psi_by_cohort["same"].severity) == (0, "STABLE")


def test_drift_periods_depend_on_split_month(spark):
    march_loans = make_cohort(300, 1, issue_date="01-03-2021", int_rate=0.11)
    june_loans = make_cohort(300, 10, issue_date="01-06-2021", int_rate=0.12)
    loans_df = make_clean_loans_df(spark, march_loans + june_loans)
    assert drift.portfolio_drift(loans_df).count() == 0
    assert drift.missingness_drift(loans_df).count() == 0
    drift_by_metric = collect_by_key(
        drift.portfolio_drift(loans_df, split_month=6), "metric"
    )
    default_rate_drift = drift_by_metric["default_rate_pct"]
    assert (default_rate_drift.abs_change, default_rate_drift.severity) == (3, "ALERT")
    assert drift_by_metric["avg_interest_rate_pct"].severity == "STABLE"


def test_exposure_curve_supports_any_column(spark, small_data):
    curve = concentration.exposure_curve(load_book(spark, small_data), "id").collect()
    last_row = max(curve, key=lambda row: row.exposure_rank)
    assert (
        last_row.exposure_rank,
        last_row.cum_funded_pct,
        last_row.cum_segment_pct,
    ) == (len(curve), 100, 100)
