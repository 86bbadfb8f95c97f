"""Tests for the CLI: input and output path resolution, options and exit codes."""

import pytest

from lendgauge.cli import ExitStatus, main
from lendgauge.sources.tables import DataFolder
from tests.tables import HEADER, csv_line, make_loan, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def run_cli(*args):
    return main([str(arg) for arg in args])


def test_book_path_prefers_explicit_path_then_full_table_then_sample(spark, tmp_path):
    folder = DataFolder(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.book_path(spark)
    (tmp_path / "sample" / "loans_sample.csv").mkdir(parents=True)
    assert folder.book_path(spark) == folder.sample_path and folder.reads_sample(spark)
    write_tables(tmp_path, loans=[make_loan()])
    assert folder.book_path(spark) == folder.table_path("loans")
    assert DataFolder(str(tmp_path), use_sample=True).reads_sample(spark)
    assert DataFolder("elsewhere", str(tmp_path), use_sample=True).book_path(
        spark
    ) == str(tmp_path)
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        DataFolder(str(tmp_path), "gone.csv").book_path(spark)


def test_sample_runs_write_to_separate_output_dir(tmp_path, capsys):
    write_tables(tmp_path, loans=[make_loan(id) for id in range(50)])
    assert run_cli("sample", "--data", tmp_path, "--size", 12) == ExitStatus.OK
    assert run_cli("report", "--data", tmp_path, "--sample") == ExitStatus.OK
    assert [path.name for path in (tmp_path / "reports").iterdir()] == ["sample"]
    assert "|Total Loan Applications|12.0" in capsys.readouterr().out


def test_job_parameters_are_exposed_as_cli_options(tmp_path, capsys):
    (tmp_path / "book.csv").write_text(f"{HEADER}\n{csv_line(make_loan())}\n")
    options = ("--shock-pct", 10, "--excluded-grades", "D", "E")
    run_cli("scenario", "--loans", tmp_path / "book.csv", *options)
    stdout = capsys.readouterr().out
    assert "default_rate_shock_10pct" in stdout and "exclude_grades_d_e" in stdout


def test_where_option_filters_batch_jobs_without_overwriting_full_results(
    tmp_path, capsys
):
    write_tables(tmp_path, loans=[make_loan(1, grade=" A"), make_loan(2), make_loan(2)])
    filter_args = ("--data", tmp_path, "--where", "grade = 'A' AND issue_year = 2021")
    assert run_cli("validate", *filter_args) == ExitStatus.OK
    assert run_cli("summary_kpis", *filter_args) == ExitStatus.OK
    assert "|Total Loan Applications|1.0" in capsys.readouterr().out
    assert [path.name for path in (tmp_path / "reports").iterdir()] == ["filtered"]
    assert run_cli("stream_monthly_kpis", *filter_args) == ExitStatus.BAD_REQUEST


def test_streaming_job_resumes_from_default_dir(tmp_path, capsys):
    for _ in range(2):
        write_tables(tmp_path, loans=[make_loan()])
        run_cli("stream_monthly_kpis", "--data", tmp_path, "--files-per-batch", 1)
    assert "|2021-03-01 |Good Loan   |2 " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("ids", "status"), [((1, 2), ExitStatus.OK), ((1, 1), ExitStatus.CHECK_FAILED)]
)
def test_validate_fails_only_on_blocking_checks(tmp_path, ids, status):
    write_tables(tmp_path, loans=[make_loan(id, emp_title=None) for id in ids])
    assert run_cli("validate", "--data", tmp_path) == status
    assert (
        tmp_path / "reports" / "quality_audit" / "data_quality_report.json"
    ).exists()


def test_errors_are_reported_without_a_traceback(tmp_path, capsys):
    assert run_cli("report", "--data", tmp_path) == ExitStatus.INPUT_MISSING
    write_tables(tmp_path, loans=[make_loan()])
    data_args = ("--data", tmp_path)
    assert (
        run_cli("book_fingerprint", *data_args, "--expected-rows", 2)
        == ExitStatus.INPUT_MISMATCH
    )
    assert (
        run_cli("risk_by_category", *data_args, "--columns", "colour")
        == ExitStatus.BAD_REQUEST
    )
    assert "missing columns: colour" in capsys.readouterr().err


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        run_cli("--help")
    assert "vintage_default_curves" in capsys.readouterr().out
