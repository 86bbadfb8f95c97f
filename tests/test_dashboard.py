"""Tests for KPIs, breakdowns and filters on datasets small enough to verify by hand."""

from datetime import date

import pytest

from lendgauge.operators import calendar, details, kpis, overview, slicers
from lendgauge.plans.inputs import load_book
from tests.comparing import assert_same_rows, collect_by_key, rows
from tests.tables import make_clean_loans_df, make_df, make_loan


@pytest.fixture(scope="module")
def turn_of_year(spark):
    return make_clean_loans_df(
        spark,
        [
            make_loan(
                1, issue_date="31-12-2020", loan_amount=400, int_rate=0.10, grade="A"
            ),
            make_loan(
                2, issue_date="01-01-2021", loan_amount=100, int_rate=0.10, grade="A"
            ),
            make_loan(
                3,
                issue_date="05-01-2021",
                loan_amount=200,
                int_rate=0.20,
                loan_status="Late",
            ),
            make_loan(
                4, issue_date="05-01-2020", loan_amount=None, loan_status="Charged Off"
            ),
            make_loan(5, issue_date=None, loan_amount=50, int_rate=None, grade=None),
        ],
    )


def test_month_over_month_handles_year_boundary(turn_of_year):
    cards = collect_by_key(kpis.summary_kpis(turn_of_year), "kpi")
    assert tuple(cards["Total Funded Amount"])[1:] == (750, 300, 400, -25, "▼")
    assert tuple(cards["Average Interest Rate"])[1:5] == pytest.approx(
        (12.5, 15, 10, 50)
    )
    periods = kpis.reporting_periods(turn_of_year).first()
    assert tuple(periods) == (5, date(2021, 1, 1), date(2020, 12, 1))


def test_loans_are_labeled_with_reporting_period(turn_of_year):
    labels = {
        row.id: row.period for row in kpis.with_period_label(turn_of_year).collect()
    }
    assert labels == {1: "PMTD", 2: "MTD", 3: "MTD", 4: None, 5: None}


def test_month_over_month_is_null_when_previous_month_is_empty(spark):
    loans_df = make_clean_loans_df(
        spark,
        [make_loan(1, issue_date="01-01-2021"), make_loan(2, issue_date="01-03-2021")],
    )
    applications = collect_by_key(kpis.summary_kpis(loans_df), "kpi")[
        "Total Loan Applications"
    ]
    assert (applications.pmtd, applications.mom_pct, applications.arrow) == (
        0,
        None,
        None,
    )


def test_unknown_statuses_are_neither_good_nor_bad(turn_of_year):
    percentages = [
        row.application_pct for row in kpis.good_bad_loan_kpis(turn_of_year).collect()
    ]
    assert percentages == [60, 20]


def test_amount_sums_do_not_overflow_int32(spark):
    loans_df = make_clean_loans_df(
        spark, [make_loan(id, loan_amount=2**31 - 1) for id in range(3)]
    )
    assert kpis.kpi_cards(loans_df).first().funded == 3 * (2**31 - 1)


@pytest.mark.parametrize(
    ("ticked", "ids"),
    [
        ({}, [1, 2, 3, 4, 5]),
        ({"grade": "A"}, [1, 2]),
        ({"grade": [], "term": None}, [1, 2, 3, 4, 5]),
        ({"grade": [None]}, []),
        ({"grade": ["A", "B", "B"], "issued_from": date(2021, 1, 1)}, [2, 3]),
        ({"issued_to": date(2020, 12, 31)}, [1, 4]),
    ],
)
def test_filter_loans_returns_matching_rows(turn_of_year, ticked, ids):
    assert (
        sorted(collect_by_key(slicers.filter_loans(turn_of_year, **ticked), "id"))
        == ids
    )


def test_saved_selection_matches_equivalent_filter(spark, turn_of_year):
    selections_df = make_df(
        spark, "slicer_selections", [{"selection_id": 2**40, "grade_in": ["A"]}]
    )
    actual_df = slicers.kpi_cards_by_selection(turn_of_year, selections_df).drop(
        "selection_id"
    )
    expected_df = kpis.kpi_cards(slicers.filter_loans(turn_of_year, grade="A"))
    assert_same_rows(rows(actual_df), rows(expected_df))


def test_empty_selections_table_returns_no_rows(spark, turn_of_year):
    empty_df = make_df(spark, "slicer_selections", [])
    assert slicers.kpi_cards_by_selection(turn_of_year, empty_df).count() == 0
    assert slicers.first_page_by_selection(turn_of_year, empty_df).count() == 0


def test_breakdowns_are_sorted_in_chart_order(spark):
    emp_lengths = ["n/a", "10+ years", "2 years", "< 1 year", "2 years", None]
    loans_df = make_clean_loans_df(
        spark,
        [
            make_loan(
                id,
                emp_length=length,
                purpose=length,
                issue_date=f"01-{12 - 2 * id}-202{id}",
            )
            for id, length in enumerate(emp_lengths)
        ],
    )

    def collect_labels(dimension, column=0):
        return [
            row[column] for row in overview.breakdown(loans_df, dimension).collect()
        ]

    assert collect_labels("emp_length") == ["< 1 year", "2 years", "10+ years", "n/a"]
    assert collect_labels("purpose") == ["2 years", "10+ years", "< 1 year", "n/a"]
    assert collect_labels("issue_month", "issue_month_short") == [
        "Feb",
        "Apr",
        "Jun",
        "Aug",
        "Oct",
        "Dec",
    ]


def test_pmtd_clamps_to_end_of_shorter_previous_month(spark):
    days = ("27-02-2021", "28-02-2021", "31-03-2021")
    loans_df = make_clean_loans_df(
        spark, [make_loan(id, issue_date=day) for id, day in enumerate(days)]
    )
    by_day = collect_by_key(calendar.daily_month_to_date(loans_df), "calendar_date")
    pmtd_counts = [
        by_day[date(2021, 3, day)].pmtd_applications for day in (26, 27, 28, 31)
    ]
    assert pmtd_counts == [0, 1, 2, 2]


def test_earliest_loans_match_first_rows_of_details_grid(spark, messy_data):
    loans_df = load_book(spark, messy_data)
    expected_df = (
        details.details_grid(loans_df)
        .filter("row_no <= 100")
        .orderBy("row_no")
        .drop("row_no")
    )
    assert details.earliest_loans(loans_df).collect() == expected_df.collect()
