"""Tests that job output matches hand-calculated results for three small loan portfolios."""

import math
from datetime import date
from decimal import Decimal

import pytest

from lendgauge.jobs import JOBS
from tests.tables import make_cohort, make_loan, update, write_tables

PAID = "Fully Paid"
LOST = "Charged Off"
OPEN = "Current"
SHORT = "36 months"
LONG = "60 months"
BUSINESS = "small business"
DEC_2020, JAN, FEB, MAR, DEC = date(2020, 12, 1), *(
    date(2021, n, 1) for n in (1, 2, 3, 12)
)
K = 1000


def make_segment(
    size,
    num_defaults,
    sub_grade,
    purpose,
    term,
    state,
    rate,
    dti,
    income,
    issue_date,
    **overrides,
):
    categorical_fields = {
        "grade": sub_grade[0],
        "sub_grade": sub_grade,
        "purpose": purpose,
        "term": term,
    }
    origination_fields = {
        "int_rate": rate,
        "dti": dti,
        "annual_income": income,
        "issue_date": issue_date,
    }
    return make_cohort(
        size,
        num_defaults,
        address_state=state,
        **categorical_fields,
        **origination_fields,
        **overrides,
    )


# Per segment, funded amounts are 400K, 300K, 200K and 300K; payments are 464K, 312K, 160K and 60K.
_RECENT_LOAN_FIELDS = {
    "loan_status": OPEN,
    "loan_amount": 3000,
    "total_payment": 600,
    "emp_title": None,
}
_SEGMENT_LOANS = [
    *make_segment(400, 20, "A1", "car", SHORT, "NY", 0.06, 0.05, 90e3, "15-12-2020"),
    *make_segment(300, 60, "B2", "car", SHORT, "CA", 0.12, 0.12, 60e3, "15-01-2021"),
    *make_segment(200, 100, "G1", BUSINESS, LONG, "NY", 0.20, 0.22, 30e3, "15-03-2021"),
    *make_segment(
        100,
        0,
        "B3",
        "house",
        LONG,
        "TX",
        0.10,
        0.12,
        120e3,
        "15-12-2021",
        **_RECENT_LOAN_FIELDS,
    ),
]
THOUSAND_LOANS = {
    "loans": [row | {"id": 1000 - index} for index, row in enumerate(_SEGMENT_LOANS)],
    "slicer_selections": [
        {
            "selection_id": 1,
            "measure_name": "Total Funded Amount",
            "grade_in": ["B", "B", None],
        },
        {"selection_id": 2, "issued_from": date(2021, 3, 15)},
        {"selection_id": 3, "grade_in": ["A"], "term_in": [LONG]},
    ],
    "stress_scenarios": [
        {
            "scenario_id": 1,
            "default_shock_pct": 25,
            "recovery_haircut_pct": 50,
            "excluded_grades": ["G"],
        }
    ],
    "column_rules": [
        {"column_name": "grade", "is_required": False, "allowed_values": ["A", "B"]}
    ],
}
# Expected row count per job, followed by some or all of its rows. Rows may omit trailing columns.
THOUSAND_LOANS_EXPECTED = {
    "loan_status_grid": (
        3,
        (LOST, 180, 180 * K, 72 * K, 2840 / 180, 3020 / 180, 0, 0),
        (OPEN, 100, 300 * K, 60 * K, 10, 12, 300 * K, 60 * K),
        (PAID, 720, 720 * K, 864 * K, 7160 / 720, 6980 / 720, 0, 0),
    ),
    "portfolio_economics": (
        4,
        ("Total portfolio", True, 1000, 1200 * K, 996 * K, -204 * K, 83, 100, 100, -17),
        (LOST, False, 180, 180 * K, 72 * K, -108 * K, 40, 18, 15, -9),
        (OPEN, False, 100, 300 * K, 60 * K, -240 * K, 20, 10, 25, -20),
        (PAID, False, 720, 720 * K, 864 * K, 144 * K, 120, 72, 60, 12),
    ),
    "insights_report": (
        11,
        ("Loans in book", 1000, "count"),
        ("Total funded", 1200 * K, "usd"),
        ("Total received", 996 * K, "usd"),
        ("Net margin", -204 * K, "usd"),
        ("Net cash lost to charge-offs", 108 * K, "usd"),
        ("Portfolio recovery rate", 83, "pct"),
        ("Default rate (all loans)", 18, "pct"),
        ("Default rate (closed loans only)", 20, "pct"),
        ("Open book still amortising", 10, "pct"),
        ("Recovery on charged-off loans", 40, "pct"),
        ("Charge-off loss as share of funded", 9, "pct"),
    ),
    "risk_ranking": (
        12,
        ("term", LONG, 1, 300, 100 / 3, 50 / 3, 44, -280 * K),
        ("address_state", "CA", 2, 300, 20, 12, 104, 12 * K),
        ("address_state", "NY", 3, 600, 20, 64 / 6, 104, 24 * K),
        ("sub_grade", "B2", 4),
        ("emp_length", "3 years", 5, 1000, 18),
        ("grade", "B", 8, 400, 15, 11.5, 62, -228 * K),
        ("sub_grade", "A1", 12, 400, 5),
    ),
    "unprofitable_segments": (
        11,
        ("grade", "B", 1, 400, 600 * K, 372 * K, -228 * K, 15, 62),
        ("grade", "G", 2, 200, 200 * K, 160 * K, -40 * K, 50, 80),
        ("address_state", "TX", 1, 100, 300 * K, 60 * K, -240 * K, 0, 20),
    ),
    "cross_grade_risk": (
        8,
        (
            "purpose",
            "A",
            "car",
            400,
            20,
            400 * K,
            464 * K,
            64 * K,
            5,
            5 / 18,
            116,
            6,
            5,
        ),
        ("purpose", "B", "house", 100, 0, 300 * K, 60 * K, -240 * K, 0, 0, 20, 10, 12),
        (
            "term",
            "G",
            LONG,
            200,
            100,
            200 * K,
            160 * K,
            -40 * K,
            50,
            50 / 18,
            80,
            20,
            22,
        ),
    ),
    # Quintile upper bounds are 54K, 60K, 90K and 90K; the duplicate bound leaves the fourth empty.
    "cross_income_dti": (
        4,
        (
            "Q1 (lowest)",
            "20-25%",
            200,
            100,
            200 * K,
            160 * K,
            -40 * K,
            50,
            50 / 18,
            80,
            20,
            22,
        ),
        ("Q2", "10-15%", 300, 60),
        ("Q3", "0-10%", 400, 20),
        ("Q5 (highest)", "10-15%", 100, 0),
    ),
    "grade_gradient": (
        3,
        ("A", 400, 5, 6, 116, 64 * K, 3, None, None, 33.33),
        ("B", 400, 15, 11.5, 62, -228 * K, 2, 10, 5.5, 83.33),
        ("G", 200, 50, 20, 80, -40 * K, 1, 35, 8.5, 100),
    ),
    "sub_grade_ranking": (
        4,
        (1, "G", "G1", 200, 50, 20, -40 * K, 1, 1),
        (2, "B", "B2", 300, 20, 12, 12 * K, 1, 2),
        (3, "A", "A1", 400, 5, 6, 64 * K, 1, 3),
        (4, "B", "B3", 100, 0, 10, -240 * K, 2, 4),
    ),
    "purpose_profitability": (
        3,
        ("car", 700, 700 * K, 776 * K, 76 * K, 11.43, 110.86, 58.33, 3, "profitable"),
        (BUSINESS, 200, 200 * K, 160 * K, -40 * K, 50, 80, 16.67, 2, "LOSS-MAKING"),
        ("house", 100, 300 * K, 60 * K, -240 * K, 0, 20, 25, 1, "LOSS-MAKING"),
    ),
    "state_concentration": (
        3,
        (1, "NY", 600, 600 * K, 20, 50, 50),
        (2, "CA", 300, 300 * K, 20, 25, 75),
        (3, "TX", 100, 300 * K, 0, 25, 100),
    ),
    "top_n_concentration": (
        9,
        ("States", 1, "NY", 50),
        ("States", 10, "NY, CA, TX", 100),
        ("Purposes", 1, "car", 700 / 12),
        ("Grades", 1, "B", 50),
        ("Grades", 3, "B, A, G", 100),
    ),
    "segment_lift": (
        11,
        ("term", SHORT, 700, 80, 700 * K, 60 / 7, 80 / 7, 18, 0.63, "ROBUST SAMPLE"),
        ("term", LONG, 300, 100, 500 * K, 50 / 3, 100 / 3, 18, 1.85, "ROBUST SAMPLE"),
        ("address_state", "TX", 100, 0, 300 * K, 10, 0, 18, 0, "MODERATE SAMPLE"),
    ),
    "risk_findings": (
        3,
        ("term", LONG, "default_rate_pct", 300, 18, 33.33, 1.85),
        ("grade", "Grade G", "default_rate_pct", 200, 18, 50, 2.78),
        ("purpose", BUSINESS, "default_rate_pct", 200, 18, 50, 2.78),
    ),
    "segment_significance": (
        18,
        ("grade", "G", 200, 100, 50, 43.1360, 56.8640, 13.1697, True),
        ("address_state", "TX", 100, 0, 0, 0, 3.6995, -4.9386, True),
        ("address_state", "CA", 300, 60, 20, 15.8656, 24.8930, 1.0777, False),
    ),
    "pricing_power": (
        3,
        ("grade", 3, 20, 327.5 / math.sqrt(99.5 * 3350 / 3), 1),
        ("sub_grade", 4, 20, 370 / math.sqrt(104 * 1518.75), 0.8),
        ("purpose", 3, 20, 15_100 / math.sqrt(3800 * 201_800 / 3), 0.5),
    ),
    "monthly_cohorts": (
        4,
        (DEC_2020, 400, 400 * K, 464 * K, 5, 6, 400, 400 * K, None, None, 400),
        (JAN, 300, 300 * K, 312 * K, 20, 12, 700, 700 * K, -25, -25, 350),
        (MAR, 200, 200 * K, 160 * K, 50, 20, 900, 900 * K, -33.33, -33.33, 300),
        (DEC, 100, 300 * K, 60 * K, 0, 10, 1000, 1200 * K, -50, 50, 200),
    ),
    "monthly_risk_trend": (
        3,
        (1, "Jan", 300, 60, 300 * K, 20, 12, 12, None, None),
        (3, "Mar", 200, 100, 200 * K, 50, 20, 22, -100 / 3, -100 / 3),
        (12, "Dec", 500, 20, 700 * K, 4, 6.8, 6.4, 150, 250),
    ),
    "weighted_yield": (
        3,
        (2020, "A", 400, 400 * K, 6, 6, 5, 5),
        (2021, "B", 400, 600 * K, 11.5, 11, 12, 12),
    ),
    "month_spine": (
        13,
        (JAN, 300, 300 * K, 312 * K, -25),
        (FEB, 0, 0, 0, -100),
        (MAR, 200, 200 * K, 160 * K, None),
    ),
    "state_month_spine": (
        39,
        ("NY", JAN, 0, 0, 0, -100),
        ("NY", MAR, 200, 200 * K, 160 * K, None),
        ("CA", DEC_2020, 0, 0, 0, None),
    ),
    "year_over_year": (
        13,
        (MAR, 200, 200 * K, 500, 500 * K, None, None, None, None),
        (DEC, 100, 300 * K, 600, 800 * K, -75, -25, 50, 100),
    ),
    "slicer_cube": (
        55,
        ("total", None, None, None, None, 1000, 180, 1200 * K, 996 * K, 11, 11.2),
        (
            "address_state",
            "NY",
            None,
            None,
            None,
            600,
            120,
            600 * K,
            624 * K,
            64 / 6,
            64 / 6,
        ),
        ("grade,term", None, "B", None, LONG, 100, 0, 300 * K, 60 * K, 10, 12),
    ),
    "selected_measure_by_purpose": (
        4,
        (1, "car", "Total Funded Amount", 300 * K, "$300.00K"),
        (1, "house", "Total Funded Amount", 300 * K, "$300.00K"),
        (2, BUSINESS, "Total Loan Applications", 200, None),
        (2, "house", "Total Loan Applications", 100, None),
    ),
    "details_page_by_selection": (
        200,
        (1, 1, 301, date(2021, 1, 15), PAID, 1000, 1200),
        (1, 100, 400),
        (2, 1, 101, date(2021, 3, 15)),
        (2, 100, 200),
    ),
    "scenario_grid_by_state": (
        3,
        (1, "NY", 24 * K, 400, 400 * K, 5 * 600 + 4000, 457 * K, 57 * K, 33 * K, 6.25),
        (
            1,
            "CA",
            12 * K,
            300,
            300 * K,
            15 * 600 + 12_000,
            291 * K,
            -9 * K,
            -21 * K,
            25,
        ),
        (1, "TX", -240 * K, 100, 300 * K, 0, 60 * K, -240 * K, 0, 0),
    ),
    "slicer_value_counts": (
        10,
        ("grade", "B", 400, True),
        ("grade", "G", 200, False),
        ("loan_status", LOST, 180, None),
    ),
    "missingness_drift": (
        24,
        ("emp_title", 0, 100, 0, 20, 20),
        ("next_payment_date", 500, 500, 100, 100, 0),
    ),
    "numeric_ranges": (
        7,
        ("loan_amount", 1000, 1200, math.sqrt(360e6 / 999), 1000, 3000),
    ),
}

_JANUARY = {"issue_date": "15-01-2021"}
FOUR_LOANS = {
    "loans": [
        make_loan(1, **_JANUARY, int_rate=0.05, last_payment_date="10-01-2021"),
        make_loan(
            2,
            **_JANUARY,
            loan_status=LOST,
            total_payment=300,
            last_payment_date="15-01-2022",
        ),
        make_loan(3, **_JANUARY, total_payment=900, last_payment_date="25-01-2021"),
        make_loan(
            4,
            issue_date="15-02-2021",
            loan_status=LOST,
            term=LONG,
            int_rate=0.35,
            dti=1.2,
        )
        | {
            "grade": None,
            "loan_amount": 2000,
            "total_payment": 100,
            "last_payment_date": None,
        },
    ],
    "loan_updates": [
        update(1, 1, "2021-01-20", loan_status=OPEN, total_payment=100),
        update(2, 1, "2021-03-31T23:00", loan_status=PAID, total_payment=1200),
        update(3, 2, "2021-01-05", total_payment=50),
        update(5, 2, "2021-02-10", loan_status=OPEN),
        update(4, 2, "2021-02-10", "2021-06-01", loan_status="Late"),
        *[update(6, 2, "2021-03-05", loan_status=LOST, grade="C", total_payment=350)]
        * 2,
        update(7, 9, "2021-04-02", loan_status=OPEN, total_payment=10),
        update(8, 4, "2021-01-30", loan_status=LOST),
        update(9, 4, "2021-03-01", loan_status=OPEN),
    ],
}
FOUR_LOANS_EXPECTED = {
    "month_end_book": (
        10,
        (date(2021, 1, 31), OPEN, 1, 100),
        (date(2021, 1, 31), LOST, 1, 0),
        (date(2021, 2, 28), OPEN, 2, 150),
        (date(2021, 2, 28), LOST, 1, 0),
        (date(2021, 3, 31), OPEN, 1, 0),
        (date(2021, 3, 31), LOST, 1, 350),
        (date(2021, 3, 31), PAID, 1, 1200),
        (date(2021, 4, 30), OPEN, 2, 10),
        (date(2021, 4, 30), LOST, 1, 350),
        (date(2021, 4, 30), PAID, 1, 1200),
    ),
    "status_roll_rates": (
        6,
        (OPEN, OPEN, 2, 50),
        (OPEN, PAID, 1, 25),
        (OPEN, LOST, 1, 25),
        (LOST, LOST, 2, 200 / 3),
        (LOST, OPEN, 1, 100 / 3),
        (PAID, PAID, 1, 100),
    ),
    "vintage_default_curves": (
        7,
        *((JAN, age, 2, 0, 0) for age in (0, 1)),
        *((JAN, age, 2, 1, 50) for age in (2, 3)),
        *((FEB, age, 1, 1, 100) for age in (0, 1, 2)),
    ),
    "feed_reconciliation": (
        5,
        ("both", PAID, PAID, 1, 0, 0, 0),
        ("both", LOST, LOST, 1, 1, 1, 50),
        ("both", LOST, OPEN, 1, 0, 0, 0),
        ("book", PAID, None, 1, 0, 0, 0),
        ("feed", None, OPEN, 1, 0, 0, 0),
    ),
    "rate_benchmark_metrics": (
        3,
        ("all", 4, 3.5 / 4, 5 / 6, 1.245 / 4, 2, 0, 1, 1, 1, 0.5, 2 / 3),
        (f"term: {SHORT}", 3, 0.75, 0.5, 0.8225 / 3, 2, 0, 1, 0, 0, 0, 0),
        (f"term: {LONG}", 1, None, 1, 0.4225, 0, 0, 0, 1, 1, 1, 1),
    ),
    "feature_correlations": (
        6,
        (
            "int_rate",
            4,
            15 / math.sqrt(550),
            1.5 / math.sqrt(4.5),
            "Positive Risk",
            "Moderate",
        ),
        ("loan_amount", 4, 0.5774, 0.5774, "Positive Risk", "Moderate"),
        ("annual_income", 4, None, None, "Negative Risk", "Weak"),
    ),
    "payment_gap_stats": (
        3,
        (PAID, SHORT, 2, 2, -5, 2.5, 10, 1, 2, 1),
        (LOST, SHORT, 1, 1, 365, 365, 365, 0, 0, 1),
        (LOST, LONG, 1, 0, None, None, None, 0, 0, 1),
    ),
    "breakdown_coverage": (
        10,
        ("grade", 3, 1, 3000, 2000, 75),
        ("dti_band", 3, 1, 3000, 2000, 75),
        ("term", 4, 0, 5000, 0, 100),
    ),
}

DUPLICATE_LOANS = {
    "loans": [
        *[make_loan(1, member_id=1, loan_amount=10_000)] * 3,
        make_loan(
            2, member_id=2, loan_status=OPEN, loan_amount=2000, total_payment=100
        ),
        make_loan(
            2, member_id=2, loan_status=LOST, loan_amount=2500, total_payment=700
        ),
        make_loan(3, member_id=2),
        make_loan(4, member_id=3, loan_status=LOST, total_payment=50),
        make_loan(4, member_id=3),
        make_loan(5, member_id=None),
    ]
}
DUPLICATE_LOANS_EXPECTED = {
    "duplicate_loan_ids": (
        3,
        (1, 3, 1, 20_000, 2400),
        (2, 2, 2, 2000, 100),
        (4, 2, 2, 1000, 50),
    ),
    "repeat_borrowers": (2, (1, 2, 11_000, 10_000, 0), (2, 1, 3500, 3500, 100)),
}

EXAMPLES = {
    name: (tables, *expected)
    for tables, expected_by_job in (
        (THOUSAND_LOANS, THOUSAND_LOANS_EXPECTED),
        (FOUR_LOANS, FOUR_LOANS_EXPECTED),
        (DUPLICATE_LOANS, DUPLICATE_LOANS_EXPECTED),
    )
    for name, expected in expected_by_job.items()
}


def agrees(found, wanted):
    if isinstance(found, float | Decimal) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=0, abs_tol=1e-4)
    return found == wanted


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_calculated_results(spark, tmp_path, name):
    tables, expected_count, *expected_rows = EXAMPLES[name]
    actual_rows = [
        tuple(row)
        for row in JOBS[name](spark, write_tables(tmp_path, **tables)).collect()
    ]
    assert len(actual_rows) == expected_count
    for expected in expected_rows:
        assert len(expected) <= len(actual_rows[0])
        assert any(
            all(map(agrees, row, expected)) for row in actual_rows
        ), f"{expected} is not in {actual_rows}"
