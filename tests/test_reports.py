"""Tests that reports and exports match the standalone jobs and use the expected output names."""

import csv
import json
from collections import Counter
from statistics import fmean

import pytest

from lendgauge.operators import sampling
from lendgauge.operators.totals import Rollup
from lendgauge.plans import dashboard, exports, monitoring, reports, risk
from lendgauge.plans.inputs import load_book
from lendgauge.schema import LOAN_COLUMNS
from lendgauge.sources import versions
from lendgauge.sources.csv import count_records, read_loans_csv
from lendgauge.sources.output import Output, resolve_table
from lendgauge.sources.tables import DataFolder, read_loans
from tests.comparing import assert_same_rows, collect_by_key, rows
from tests.tables import make_df, make_loan


def delivered(output_dir):
    return {path.name for path in output_dir.iterdir() if path.name[0] not in "._"}


def read_csv(path):
    """Return the header and data rows of an exported CSV file."""
    with path.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    return header, records


@pytest.mark.parametrize(
    "report",
    [
        reports.dashboard_tables,
        reports.insights_tables,
        reports.concentration_tables,
        reports.steering_tables,
    ],
)
def test_rollup_reports_match_loan_level_reports(spark, messy_data, report):
    loans_df = load_book(spark, messy_data)
    loan_level_tables = report(loans_df)
    rollup_tables = report(Rollup(loans_df, reports.ALL_GROUPINGS))
    for name, table in loan_level_tables.items():
        assert_same_rows(
            rows(resolve_table(rollup_tables[name])), rows(resolve_table(table))
        )


def test_dashboard_includes_row_count_and_reporting_periods(
    spark, small_data, tmp_path
):
    reports.dashboard_report(spark, small_data, tmp_path)
    assert delivered(tmp_path) == {
        *(
            "reporting_periods",
            "summary_kpis",
            "good_bad_loan_kpis",
            "loan_status_grid",
            "overview",
        )
    }
    periods = Output(spark, tmp_path).read("reporting_periods").first()
    assert periods.row_count == read_loans(spark, small_data).count()
    assert 28 <= (periods.mtd_month - periods.pmtd_month).days <= 31


def test_chart_tables_writes_all_or_risk_only_tables(spark, small_data, tmp_path):
    reports.chart_tables(spark, small_data, tmp_path, risk_only=True)
    assert len(delivered(tmp_path)) == 4
    reports.chart_tables(spark, small_data, tmp_path)
    assert len(delivered(tmp_path)) == 10

    def read_chart_table(name):
        return Output(spark, tmp_path).read(name).toPandas()

    states_df = risk.state_concentration(spark, small_data).where(
        "address_state IS NOT NULL"
    )
    assert list(read_chart_table("top_states").address_state) == [
        row.address_state for row in states_df.take(15)
    ]
    assert read_chart_table("term_shares").share_pct.sum() == pytest.approx(100)
    recovery_pdf = read_chart_table("recovery_by_purpose")
    assert recovery_pdf.loans.min() >= 50
    assert list(recovery_pdf.is_below_break_even) == list(
        recovery_pdf.recovery_rate_pct < 100
    )


def test_csv_exports_match_job_output_and_are_overwritten(
    spark, medium_data, empty_data, tmp_path
):
    row_counts = dict(exports.export_csv_tables(spark, medium_data, tmp_path).collect())
    assert len(row_counts) == 27
    assert row_counts == {
        path.stem: len(read_csv(path)[1]) for path in tmp_path.glob("[!.]*")
    }
    jobs_by_export = {
        "summary_kpis": dashboard.summary_kpis,
        "risk_ranking": risk.risk_ranking,
        "risk_by_income_quintile": risk.risk_by_income_quintile,
        "cross_income_dti": risk.cross_income_dti,
        "risk_by_term_and_grade": risk.term_grade_benchmark,
        "monthly_risk_trend": dashboard.monthly_risk_trend,
        "concentration": risk.top_n_concentration,
    }
    for name, job in jobs_by_export.items():
        expected_df = job(spark, medium_data)
        reader = spark.read.options(header=True, escape='"').schema(expected_df.schema)
        exported_df = reader.csv(str(tmp_path / f"{name}.csv"))
        assert_same_rows(rows(exported_df), rows(expected_df))

    row_counts = dict(exports.export_csv_tables(spark, empty_data, tmp_path).collect())
    assert {name: count for name, count in row_counts.items() if count} == {
        "summary_kpis": 5,
        "good_bad_loan_kpis": 2,
        "portfolio_economics": 1,
        "headline_risk_metrics": 11,
        "concentration": 9,
        "scenarios": 4,
    }
    header = risk.risk_ranking(spark, empty_data).columns
    assert read_csv(tmp_path / "risk_ranking.csv") == (header, [])


def test_csv_round_trip_preserves_quotes_newlines_and_whitespace(spark, tmp_path):
    titles = ['a "b", c', "two\nlines", " padded ", "", None, "back\\slash", "#1"]
    loans_df = make_df(
        spark,
        "loans",
        [make_loan(loan_id, emp_title=title) for loan_id, title in enumerate(titles)],
    )
    path = Output(spark, tmp_path).csv("loans", loans_df)
    assert_same_rows(rows(read_loans_csv(spark, path, multi_line=True)), rows(loans_df))
    assert dict(count_records(spark, [path]).collect()) == {"loans.csv": len(titles)}


def test_json_exports_match_job_output(spark, small_data, empty_data, tmp_path):
    def read_json_report(name):
        return json.loads((tmp_path / f"{name}.json").read_text("utf-8"))

    row_counts = dict(
        exports.export_json_reports(spark, small_data, tmp_path).collect()
    )
    jobs_by_export = {
        "recommendations": risk.policy_recommendations,
        "scenarios": risk.stress_test,
        "drift_monitoring": monitoring.portfolio_drift,
        "risk_findings": risk.risk_findings,
    }
    for name, job in jobs_by_export.items():
        assert_same_rows(read_json_report(name), rows(job(spark, small_data)))
    written_counts = {name: len(read_json_report(name)) for name in jobs_by_export}
    assert row_counts == written_counts | {
        "data_quality_report": 13,
        "model_evaluation": 2,
    }
    linear, boosted = read_json_report("model_evaluation")
    assert linear["evaluation"]["roc_auc"] > 0.6 and linear["coefficients"]
    assert boosted["evaluation"]["roc_auc"] > 0.6 and boosted["importances"]

    row_counts = dict(
        exports.export_json_reports(spark, empty_data, tmp_path, False).collect()
    )
    assert "model_evaluation" not in row_counts
    assert (row_counts["recommendations"], read_json_report("recommendations")) == (
        0,
        [],
    )


def test_failed_quality_gate_does_not_block_outputs(spark, small_data, tmp_path):
    assert (
        reports.full_portfolio_run(spark, small_data, tmp_path).first().gate_status
        == "FAILED"
    )
    assert delivered(tmp_path) >= {
        *(
            "summary_kpis",
            "headline_risk_metrics",
            "hhi_concentration",
            "model_evaluation",
        ),
        *(
            "drift_monitoring",
            "scenarios",
            "recommendations",
            "data_quality_report.json",
        ),
    }
    briefing = collect_by_key(Output(spark, tmp_path).read("briefing"), "position")
    total_funded = read_loans(spark, small_data).groupBy().sum("loan_amount").first()[0]
    assert briefing[1].text == f"- Funded: ${total_funded / 1e6:.2f}M"


def test_executive_report_has_five_sections(spark, small_data, tmp_path):
    lines = reports.executive_report_document(spark, small_data, tmp_path).collect()
    text = (tmp_path / "executive_report.md").read_text("utf-8")
    assert [line for line in text.splitlines() if line.startswith("## ")] == [
        "## 1. Headline figures",
        "## 2. Data quality",
        "## 3. Recommendations",
        "## 4. Stress scenarios",
        "## 5. Model benchmark",
    ]
    assert all(line.text in text for line in lines)
    line_counts = Counter(line.section for line in lines)
    assert (
        line_counts["Recommendations"]
        == 2 + risk.policy_recommendations(spark, small_data).count()
    )
    assert (line_counts["Stress scenarios"], line_counts["Model benchmark"]) == (
        2 + 4,
        2 + 2,
    )


def test_table_overwrite_is_atomic_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("keep")
    output = Output(spark, tmp_path)
    first_version_df = output.table("notes", spark.range(1))
    with pytest.raises(Exception, match="power cut"):
        output.table(
            "notes", spark.range(9).where("id < 8 OR raise_error('power cut')")
        )
    assert output.read("notes").count() == 1

    output.table("notes", spark.range(2))
    assert (output.read("notes").count(), first_version_df.count()) == (2, 1)
    assert len(versions.list_superseded_versions(spark, output.path("notes"))) == 1
    assert (tmp_path / "notes" / "mine.txt").read_text() == "keep"


@pytest.mark.parametrize("source", ["medium_data", "messy_data"])
def test_stratified_sample_is_proportional_unbiased_and_deterministic(
    request, spark, tmp_path, source
):
    data_dir = request.getfixturevalue(source)
    sample = exports.stratified_loan_sample(spark, data_dir, tmp_path).collect()
    population = (
        load_book(spark, data_dir)
        .select("id", "loan_status", "grade", "loan_amount")
        .collect()
    )
    assert len(sample) == 600
    assert not Counter(row[:4] for row in sample) - Counter(map(tuple, population))
    stratum_sizes, sample_sizes = (
        Counter(row.loan_status for row in records) for records in (population, sample)
    )
    assert all(
        abs(sample_sizes[status] - 600 * size / len(population)) < 1
        for status, size in stratum_sizes.items()
    )
    assert all(row.stratum_rows == stratum_sizes[row.loan_status] for row in sample)
    for id_cutoff in sorted(row.id for row in population)[:: len(population) // 4]:
        sample_cdf, population_cdf = (
            fmean(row.id <= id_cutoff for row in records)
            for records in (sample, population)
        )
        assert sample_cdf == pytest.approx(population_cdf, abs=0.07)

    written_df = read_loans(spark, DataFolder(str(tmp_path), use_sample=True))
    resampled_df = sampling.stratified_sample(
        read_loans(spark, data_dir).repartition(7)
    ).select(*LOAN_COLUMNS)
    assert sorted(map(repr, written_df.collect())) == sorted(
        map(repr, resampled_df.collect())
    )


@pytest.mark.parametrize(("size", "expected"), [(7, 7), (600, 40)])
def test_duplicate_rows_are_sampled_as_separate_records(spark, size, expected):
    duplicates_df = make_df(spark, "loans", [make_loan()] * 40)
    assert sampling.stratified_sample(duplicates_df, size).count() == expected
