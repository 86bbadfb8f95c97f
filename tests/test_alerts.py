"""Tests that alerts fire on the condition they monitor, and only on that condition."""

from datetime import date, timedelta

from lendgauge.operators import alerts
from lendgauge.plans import monitoring, quality
from tests.comparing import collect_by_key
from tests.tables import make_clean_loans_df, make_loan, update, write_tables


def test_future_date_does_not_mask_stale_source(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        loans=[
            make_loan(issue_date=day) for day in ("02-03-2021", "02-03-2201", "soon")
        ],
        loan_updates=[update(1, 1, "2020-01-01", "2021-03-03T23:59:59")],
        loan_applications=[],
    )
    sources = collect_by_key(
        monitoring.source_freshness(spark, data_dir, as_of="2021-03-10"), "source"
    )
    assert {row.as_of for row in sources.values()} == {date(2021, 3, 10)}
    assert {name: tuple(row)[1:-1] for name, row in sources.items()} == {
        "loans": (3, 1, date(2021, 3, 2), 8, "STALE"),
        "loan_updates": (1, 0, date(2021, 3, 3), 7, "FRESH"),
        "loan_applications": (0, 0, None, None, "STALE"),
    }


def test_control_chart_flags_only_shifted_kpis(spark):
    monday = date(2021, 3, 1)
    days = [str(monday + timedelta(days=offset)) for offset in range(2, 31)]
    baseline_loans = [
        make_loan(issue_date=day, loan_amount=100) for day in days[:-3] * 2
    ]
    shifted_loans = [
        make_loan(issue_date=day, loan_amount=200, int_rate=0.2) for day in days[-3:]
    ]
    chart = alerts.kpi_control_chart(
        make_clean_loans_df(spark, baseline_loans + shifted_loans), weeks=3
    ).collect()

    def get_signals(week):
        start = monday + timedelta(weeks=week)
        return {row.metric: row.signal for row in chart if row.week_start == start}

    assert set(get_signals(2).values()) == {"NOT JUDGED"}
    assert set(get_signals(3).values()) == {"IN CONTROL"}
    assert get_signals(4) == {
        "loans_per_day": "LOW",
        "funded_per_day": "IN CONTROL",
        "default_rate_pct": "IN CONTROL",
        "avg_interest_rate": "HIGH",
    }


def test_audit_history_tracks_failure_from_new_to_resolved(spark, tmp_path):
    history = []
    for run, copies in enumerate((1, 2, 3, 1)):
        data_dir = write_tables(tmp_path / f"data{run}", loans=[make_loan()] * copies)
        checks = collect_by_key(
            quality.audit_history(spark, data_dir, tmp_path / "out"), "check_name"
        )
        id_check = checks["unique_loan_ids"]
        history.append(
            (id_check.trend, id_check.failing_runs, id_check.previous_observed)
        )
    assert history == [
        ("OK", 0, None),
        ("NEW", 1, 0),
        ("ONGOING", 2, 1),
        ("RESOLVED", 0, 2),
    ]
    assert checks["constant_columns_profiling"].failing_runs == 4


def test_audit_history_backfills_from_month_ends_without_prior_runs(spark, tmp_path):
    loans = [
        make_loan(1, issue_date="31-01-2021"),
        make_loan(2, issue_date="28-02-2021", grade="H"),
        make_loan(3, issue_date="01-03-2021", dti=18.5),
    ]
    checks = collect_by_key(
        quality.audit_history(spark, write_tables(tmp_path, loans=loans)), "check_name"
    )
    trends = {
        name: (row.trend, row.runs, row.failing_runs) for name, row in checks.items()
    }
    assert trends["categorical_domains"] == ("ONGOING", 3, 2)
    assert trends["rate_fractional_units"] == ("NEW", 3, 1)
    assert trends["unique_loan_ids"] == ("OK", 3, 0)
