"""Tests for expected loss, schedules, cutoffs and adjusted risk against hand-computed values."""

from datetime import date

import pytest

from lendgauge.operators import association, outlook
from tests.comparing import collect_by_key
from tests.tables import make_clean_loans_df, make_cohort, make_loan


def test_expected_loss_falls_back_to_portfolio_rates_for_small_groups(spark):
    large_cohort = make_cohort(8, 2, grade="A") + make_cohort(
        3, grade="A", loan_status="Current"
    )
    small_cohort = make_cohort(2, 2, grade="G") + make_cohort(
        1, grade="G", loan_status=None
    )
    losses = collect_by_key(
        outlook.expected_loss(
            make_clean_loans_df(spark, large_cohort + small_cohort), ["grade"], 5
        ),
        "grade",
    )
    assert tuple(losses["A"])[1:] == (3, 3000, 8, "own", 25, 60, 450)
    assert tuple(losses["G"])[1:] == (1, 1000, 2, "book", 40, 60, 240)


def test_instalments_start_month_after_issue_and_span_loan_term(spark):
    loans = [
        make_loan(issue_date="31-12-2020", term=" 2 months", installment=10.0),
        make_loan(
            issue_date="01-01-2021",
            term="2 months",
            installment=1.0,
            loan_status="Charged Off",
        ),
        *(make_loan(term=term) for term in ("0 months", "long", None)),
        make_loan(issue_date=None),
    ]
    assert list(
        map(
            tuple,
            outlook.instalment_schedule(make_clean_loans_df(spark, loans)).collect(),
        )
    ) == [
        (date(2021, 1, 1), 1, 10, 0),
        (date(2021, 2, 1), 2, 11, 1),
        (date(2021, 3, 1), 1, 1, 1),
    ]


def test_best_cutoff_excludes_unprofitable_grade(spark):
    loans = (
        make_cohort(2, grade="A")
        + make_cohort(5, 1, grade="B")
        + make_cohort(2, 2, grade="C")
    )
    loans_df = make_clean_loans_df(spark, loans + make_cohort(1, grade=None))
    cutoffs = outlook.approval_cutoffs(loans_df, "grade", "ABC").collect()
    assert [(row.approval_rate_pct, row.margin, row.is_best) for row in cutoffs] == [
        (30, 600, False),
        (80, 800, True),
        (100, -400, False),
    ]


def test_confounded_segment_is_not_significant_after_adjusting_for_grade(spark):
    grade_counts_by_status = {"Verified": (100, 400), "Not Verified": (400, 100)}
    loans = []
    for status, (grade_a_count, grade_e_count) in grade_counts_by_status.items():
        loans += make_cohort(
            grade_a_count, grade_a_count // 20, grade="A", verification_status=status
        )
        loans += make_cohort(
            grade_e_count, grade_e_count // 4, grade="E", verification_status=status
        )
    loans_df = make_clean_loans_df(spark, loans)

    (unadjusted,) = association.default_association(
        loans_df, ["verification_status"]
    ).collect()
    assert unadjusted.is_significant
    cross_product = 105 * 455 - 395 * 45
    assert unadjusted.chi_square == pytest.approx(
        1000 * cross_product**2 / (500 * 500 * 150 * 850)
    )
    adjusted_df = association.adjusted_risk(loans_df, "grade", ["verification_status"])
    verified = collect_by_key(adjusted_df, "segment")["Verified"]
    assert (verified.crude_multiple, verified.adjusted_multiple) == pytest.approx(
        (1.4, 1)
    )
    assert not verified.is_significant
