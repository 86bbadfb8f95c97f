"""Run any job from the command line and print its output tables."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession

from lendgauge.distributed.staging import materialize
from lendgauge.jobs import JOBS
from lendgauge.operators.audit import IS_BLOCKING_SQL
from lendgauge.plans.ingest import import_loans_from_database
from lendgauge.session import get_session
from lendgauge.sources import files
from lendgauge.sources.output import Output
from lendgauge.sources.tables import SAMPLE_FOLDER, DataFolder
from lendgauge.streaming.runner import DEFAULT_TRIGGER, TriggerConfig


class ExitStatus(IntEnum):
    """Process exit codes that report a job's outcome to a scheduler."""

    OK = 0
    CHECK_FAILED = 1
    BAD_REQUEST = 2
    INPUT_MISSING = 3
    INPUT_MISMATCH = 4


IMPORT_JOB = "import_loans_from_database"
JOB_ALIASES = {
    "dashboard_report": "report",
    "profile_columns": "profile",
    "quality_audit": "validate",
    "insights_report": "insights",
    "concentration_report": "risk",
    "train_default_models": "model",
    "portfolio_drift": "monitor",
    "stress_test": "scenario",
    "policy_recommendations": "recommendations",
    "chart_tables": "charts",
    "export_csv_tables": "export",
    "stratified_loan_sample": "sample",
    "full_portfolio_run": "all",
}
# Predicates on each validation job's result rows. The first match determines the exit status.
EXIT_STATUS_RULES = {
    "quality_audit": {IS_BLOCKING_SQL: ExitStatus.CHECK_FAILED},
    "audit_summary": {"gate_status = 'FAILED'": ExitStatus.CHECK_FAILED},
    "full_portfolio_run": {"gate_status = 'FAILED'": ExitStatus.CHECK_FAILED},
    "validation_suite": {"status = 'FAIL'": ExitStatus.CHECK_FAILED},
    "load_assertions": {"status = 'FAIL'": ExitStatus.CHECK_FAILED},
    "source_freshness": {"status = 'STALE'": ExitStatus.CHECK_FAILED},
    "book_fingerprint": {"NOT is_verified": ExitStatus.INPUT_MISMATCH},
    "extract_fingerprint": {
        "verdict = 'missing'": ExitStatus.INPUT_MISSING,
        "verdict != 'verified'": ExitStatus.INPUT_MISMATCH,
    },
}

# Maps a job parameter's type annotation to its argparse options.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job named in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    spark = get_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        return _run_job(spark, args)
    except FileNotFoundError as error:
        print(f"error: {error}", file=sys.stderr)
        return ExitStatus.INPUT_MISSING
    except ValueError as error:
        print(f"error: {error}", file=sys.stderr)
        return ExitStatus.BAD_REQUEST


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", default="data", help="the data folder (default: data)"
    )
    common.add_argument(
        "--loans", help="a CSV or Parquet book in place of the data folder's"
    )
    common.add_argument(
        "--is-clean", action="store_true", help="a loading job stored the book"
    )
    common.add_argument("--sample", action="store_true", help="run on the trial sample")
    common.add_argument(
        "--where", help="keep only these loans, for example \"grade = 'A'\""
    )
    common.add_argument(
        "--out", help="where to write (default: <data>/reports[/sample]/<job>)"
    )
    common.add_argument(
        "--rows", type=int, default=40, help="rows to print of each table"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument("--log-level", default="ERROR", help="Spark's log level")

    parser = argparse.ArgumentParser(prog="lendgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in {**JOBS, IMPORT_JOB: import_loans_from_database}.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            aliases=[JOB_ALIASES[name]] if name in JOB_ALIASES else [],
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=name)
        for option in _get_job_options(job):
            flag = "--" + option.name.replace("_", "-")
            kwargs = _ARGPARSE_KWARGS_BY_TYPE[option.annotation]
            subparser.add_argument(
                flag, default=option.default, help="default: %(default)s", **kwargs
            )
        if "pace" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, default=DEFAULT_TRIGGER.files_per_batch
            )
            subparser.add_argument(
                "--poll-interval", help='keep running, for example "1 minute"'
            )
    return parser


def _get_job_options(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
    ]


def _run_job(spark: SparkSession, args: argparse.Namespace) -> ExitStatus:
    job_name = args.job
    data = DataFolder(args.data, args.loans, args.sample, args.where, args.is_clean)
    output = Output(
        spark, args.out or _resolve_default_output_dir(spark, job_name, data)
    )
    if job_name == IMPORT_JOB:
        result = import_loans_from_database(spark, out=output)
    else:
        job = JOBS[job_name]
        options = {
            option.name: getattr(args, option.name) for option in _get_job_options(job)
        }
        if "out" in inspect.signature(job).parameters:
            options["out"] = output
        if "poll_interval" in args:
            options["pace"] = TriggerConfig(args.files_per_batch, args.poll_interval)
        result = job(spark, data, **options)

    tables = {
        title: table for title, table in output.delivered.items() if table is not result
    }
    if job_name in EXIT_STATUS_RULES:
        result = materialize(result)
    for title, table in [*sorted(tables.items()), (job_name, result)]:
        print(title)
        table.show(args.rows, truncate=False)
    rules = EXIT_STATUS_RULES.get(job_name, {})
    statuses = (
        status for condition, status in rules.items() if result.filter(condition).head()
    )
    return next(statuses, ExitStatus.OK)


def _resolve_default_output_dir(
    spark: SparkSession, job_name: str, data: DataFolder
) -> str:
    """Return the job's default output directory.

    The sampling job writes to the data folder. Sampled and filtered runs use separate
    subdirectories so that they never overwrite full results.
    """
    if job_name == "stratified_loan_sample":
        return data.root
    subdirs = (
        [SAMPLE_FOLDER]
        if data.reads_sample(spark)
        else ["filtered"] if data.where else []
    )
    return files.join_path(data.root, "reports", *subdirs, job_name)
