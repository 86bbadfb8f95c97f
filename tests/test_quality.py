"""Tests that each data quality check passes on valid data and fails on the defect it targets."""

import json

import numpy as np
import pytest

from lendgauge.operators import audit, profile, rules
from lendgauge.plans import quality
from lendgauge.plans.inputs import load_book
from lendgauge.schema import KNOWN_STATUSES, LOAN_COLUMNS
from lendgauge.sources.output import Output
from tests.comparing import collect_by_key
from tests.tables import make_clean_loans_df, make_df, make_loan, write_tables

VALID_LOANS = [
    make_loan(1, next_payment_date="01-05-2023"),
    make_loan(2, loan_status="Current", next_payment_date="01-06-2023"),
    {
        **{
            name: value * 2
            for name, value in make_loan().items()
            if isinstance(value, int | float)
        },
        **dict.fromkeys(("last_credit_pull_date", "last_payment_date"), "09-09-2021"),
        "id": 3,
        "address_state": "CA",
        "application_type": "JOINT",
        "emp_length": "1 year",
        "emp_title": "Orlop Freight",
        "grade": "C",
        "home_ownership": "OWN",
        "issue_date": "02-02-2021",
        "loan_status": "Charged Off",
        "purpose": "house",
        "sub_grade": "C1",
        "term": "60 months",
        "verification_status": "Not Verified",
        "total_payment": 300,
    },
]


def collect_non_passing_checks(checks_df):
    return {row.check_name: row for row in checks_df.collect() if row.status != "PASS"}


@pytest.mark.parametrize(
    "suite", [audit.quality_audit, audit.validation_suite, audit.load_assertions]
)
def test_valid_loans_pass_all_checks(spark, suite):
    assert collect_non_passing_checks(suite(make_df(spark, "loans", VALID_LOANS))) == {}


@pytest.mark.parametrize(
    ("defect", "check", "mention", "gate"),
    [
        ({"id": 1}, "unique_loan_ids", "1 rows", "FAILED"),
        (
            {"loan_amount": None},
            "kpi_columns_completeness",
            "1 in loan_amount",
            "FAILED",
        ),
        ({"loan_status": "Default"}, "loan_status_domain", "Default", "FAILED"),
        ({"grade": "H"}, "categorical_domains", '1 in grade ("H"', "FAILED"),
        ({"int_rate": 13.5}, "rate_fractional_units", "13.5", "FAILED"),
        ({"installment": -1.0}, "non_negative_amounts", "installment", "FAILED"),
        (
            {"loan_status": "Charged Off", "total_payment": 2700},
            "charged_off_partial_recovery",
            "100%",
            "FAILED",
        ),
        (
            {"loan_status": "Current", "last_payment_date": "14-03-2021"},
            "payment_date_chronology",
            "last_payment_date",
            "PASSED",
        ),
        (
            {"last_payment_date": "14-03-2022"},
            "repayment_duration_plausibility",
            "50%",
            "PASSED",
        ),
        ({"emp_title": None}, "emp_title_missingness", "emp_title", "PASSED"),
    ],
)
def test_defect_fails_only_the_matching_check(spark, defect, check, mention, gate):
    checks_df = audit.quality_audit(
        make_df(spark, "loans", [*VALID_LOANS, make_loan(4) | defect])
    )
    failed = collect_non_passing_checks(checks_df)
    assert list(failed) == [check]
    assert mention in failed[check].message.partition(" Expected: ")[0]
    assert audit.audit_summary(checks_df).first().gate_status == gate


def test_column_is_constant_only_if_all_values_match(spark):
    uniform_loans = [make_loan(loan_id) for loan_id in range(1000)]
    loans_df = make_df(
        spark, "loans", [*uniform_loans, make_loan(1000, purpose="house")]
    )
    constant_check = collect_non_passing_checks(audit.quality_audit(loans_df))[
        "constant_columns_profiling"
    ]
    assert constant_check.observed == len(LOAN_COLUMNS) - 2
    assert "purpose" not in constant_check.message


def test_missing_column_is_reported_as_blocking_failure(spark):
    checks_df = audit.quality_audit(
        make_df(spark, "loans", VALID_LOANS).drop("total_acc")
    )
    (blocker,) = audit.blocking_failures(checks_df).collect()
    assert (blocker.check_name, blocker.observed) == ("schema_columns_present", 1)
    assert "total_acc" in blocker.message


def test_mixed_issue_years_and_untrimmed_term_fail_load_assertions(spark):
    raw_df = make_df(
        spark,
        "loans",
        [*VALID_LOANS, make_loan(4, issue_date="01-05-2020", term=" 36 months")],
    )
    failed = collect_non_passing_checks(audit.load_assertions(raw_df, expected_rows=3))
    assert sorted(failed) == ["expected_row_count", "single_issue_year", "term_trimmed"]
    assert list(collect_non_passing_checks(audit.validation_suite(raw_df))) == [
        "single_issue_year",
        "term_trimmed",
    ]


def test_every_validation_suite_check_can_fail(spark):
    additional_loans = [
        make_loan(1),
        make_loan(4, loan_amount=None),
        make_loan(5, loan_status="Default"),
        make_loan(6, int_rate=13.5),
        make_loan(7, issue_date="01-05-2020"),
        make_loan(8, term="36 months\t"),
        make_loan(9, installment=-1.0),
        make_loan(10, loan_status="Charged Off", total_payment=2700),
        make_loan(11, last_payment_date="14-03-2021"),
        make_loan(12, emp_title=None),
        make_loan(13),
    ]
    raw_df = make_df(spark, "loans", [*VALID_LOANS, *additional_loans]).drop(
        "total_acc"
    )
    failed = collect_non_passing_checks(audit.validation_suite(raw_df))
    assert {
        name: row.status for name, row in failed.items()
    } == audit.VALIDATION_SEVERITIES
    assert {
        name: row.observed for name, row in failed.items() if row.observed != 1
    } == {
        "single_issue_year": 2,
        "charged_off_partial_recovery": 100,
        "repayment_duration_plausibility": 10,
    }


def test_failure_message_lists_invalid_and_expected_values(spark):
    statuses = ["current", "Late", "In Review", "Late "] + ["Current"] * 30
    loans = [
        make_loan(n, loan_status=status, grade=f"Z{n}")
        for n, status in enumerate(statuses)
    ]
    failed = collect_non_passing_checks(
        audit.quality_audit(make_df(spark, "loans", loans))
    )
    observed, expected = failed["loan_status_domain"].message.split(" Expected: ")
    assert observed.endswith('4 in loan_status ("Late", "In Review", "current").')
    assert all(f'"{status}"' in expected for status in KNOWN_STATUSES)
    assert (
        failed["categorical_domains"].message.count('"Z') == audit.MAX_REPORTED_VALUES
    )
    assert "and more" in failed["categorical_domains"].message


def test_invalid_values_are_listed_with_row_counts(spark, tmp_path):
    loans = [
        *[make_loan(7, loan_status=" Late", dti=2.5)] * 2,
        make_loan(3, loan_status="Late", issue_date=" soon ", int_rate=float("nan")),
        make_loan(4, issue_date=None, grade="", loan_amount=-5, int_rate=1.5),
        make_loan(5),
    ]
    data_dir = write_tables(tmp_path / "data", loans=loans)
    output_dir = tmp_path / "out"
    violations = quality.audit_invalid_values(spark, data_dir, output_dir).collect()
    assert {row[:-1] for row in violations} == {
        ("unique_loan_ids", "BLOCKER", "id", "7", None, 2, 7),
        ("loan_status_domain", "BLOCKER", "loan_status", "Late", None, 3, 3),
        ("kpi_columns_completeness", "BLOCKER", "issue_date", "soon", None, 1, 3),
        ("kpi_columns_completeness", "BLOCKER", "issue_date", None, None, 1, 4),
        ("kpi_columns_completeness", "BLOCKER", "int_rate", None, None, 1, 3),
        ("categorical_domains", "ERROR", "grade", "", None, 1, 4),
        ("rate_fractional_units", "ERROR", "dti", None, 2.5, 2, 7),
        ("non_negative_amounts", "ERROR", "loan_amount", None, -5, 1, 4),
    }
    expectations = collect_by_key(
        Output(spark, output_dir).read("audit_expectations"), "check_name"
    )
    assert list(expectations) == list(audit.AUDIT_SEVERITIES)
    assert all(
        row.expected == expectations[row.check_name].expected for row in violations
    )
    assert "1.5" in expectations["rate_fractional_units"].expected


def test_audit_writes_single_json_report(spark, tmp_path):
    quality.quality_audit(
        spark, write_tables(tmp_path / "data", loans=VALID_LOANS), tmp_path / "out"
    )
    report = json.loads(
        (tmp_path / "out" / "data_quality_report.json").read_text("utf-8")
    )
    assert (report["summary"]["passed"], report["summary"]["gate_status"]) == (
        13,
        "PASSED",
    )
    assert [check["check_name"] for check in report["checks"]] == list(
        audit.AUDIT_SEVERITIES
    )


def test_rules_apply_only_to_matching_column_types(spark):
    rule_definitions = [
        {
            "column_name": "grade",
            "is_required": False,
            "min_value": 1.0,
            "allowed_values": [],
        },
        {
            "column_name": "term",
            "is_required": False,
            "allowed_values": [None, "36 months"],
        },
        {
            "column_name": "dti",
            "is_required": False,
            "max_value": 0.12,
            "allowed_values": ["x"],
        },
        {"column_name": "issue_date", "is_required": False, "allowed_values": ["x"]},
        {"column_name": "colour", "is_required": True},
    ]
    loans_df = make_clean_loans_df(spark, [*VALID_LOANS, make_loan(4, grade=None)])
    column_rules = rules.read_rules(make_df(spark, "column_rules", rule_definitions))
    scorecard_df = rules.rule_violations(loans_df, column_rules)
    violations = {
        (row.column_name, row.rule): row.violations for row in scorecard_df.collect()
    }
    assert violations == {
        ("grade", "domain"): 3,
        ("term", "domain"): 1,
        ("dti", "range"): 1,
    }
    assert rules.rule_violations(loans_df, []).count() == 0


def test_summary_statistics_match_full_profile(spark, messy_data):
    loans_df = load_book(spark, messy_data)
    full_profile = collect_by_key(profile.profile_columns(loans_df), "column_name")
    for name, row in collect_by_key(
        profile.null_counts(loans_df), "column_name"
    ).items():
        assert row.null_count == full_profile[name].null_count
    summary = profile.post_load_summary(loans_df).first()
    assert summary.distinct_statuses == full_profile["loan_status"].distinct_count
    assert summary.first_issue_date == full_profile["issue_date"].min_date


@pytest.fixture(scope="module", params=["medium_data", "messy_data", "empty_data"])
def data_and_loans(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, load_book(spark, data_dir).toPandas()


def is_near_quantile(values, estimate, probability, relative_error):
    rank_tolerance = relative_error * len(values) + 1
    rank = probability * len(values)
    return (values < estimate).sum() <= rank + rank_tolerance and (
        values <= estimate
    ).sum() >= rank - rank_tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, data_and_loans):
    data_dir, loans_pdf = data_and_loans
    scopes = {"all": loans_pdf} | {
        f"{year:.0f}": group for year, group in loans_pdf.groupby("issue_year")
    }
    estimates = collect_by_key(
        quality.approx_distinct_profile(spark, data_dir), "scope", "column_name"
    )
    assert len(estimates) == len(scopes) * len(LOAN_COLUMNS)
    for (scope, name), row in estimates.items():
        values = scopes[scope][name]
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05)


def test_approx_quintiles_have_edges_within_tolerance_and_exact_counts(
    spark, data_and_loans
):
    data_dir, loans_pdf = data_and_loans
    loans_pdf = loans_pdf.dropna(subset="annual_income")
    quintiles = quality.approx_income_quintiles(spark, data_dir).collect()
    assert len(quintiles) == (5 if len(loans_pdf) else 0)
    assigned_quintiles = (
        np.searchsorted([row.upper_edge for row in quintiles], loans_pdf.annual_income)
        + 1
    )
    for row in quintiles:
        assert is_near_quantile(
            loans_pdf.annual_income, row.upper_edge, row.quintile / 5, 0.001
        )
        statuses = loans_pdf.loan_status[assigned_quintiles == row.quintile]
        assert (row.loans, row.charged_off_loans) == (
            len(statuses),
            sum(statuses == "Charged Off"),
        )


def test_approx_state_quartiles_are_within_tolerance(spark, data_and_loans):
    data_dir, loans_pdf = data_and_loans
    estimates = collect_by_key(
        quality.approx_state_quartiles(spark, data_dir), "address_state", "measure"
    )
    measures = ["annual_income", "loan_amount", "installment", "dti"]
    assert (
        len(estimates)
        == (loans_pdf.groupby("address_state")[measures].count() > 0).sum().sum()
    )
    for (state, measure), row in estimates.items():
        values = loans_pdf[measure][loans_pdf.address_state == state].dropna()
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        for probability, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert is_near_quantile(values, estimate, probability, 0.005)
