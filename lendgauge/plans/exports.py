"""Jobs that export CSV tables, JSON reports and a sample dataset for use outside Spark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendgauge.distributed.staging import materialize, run_concurrently
from lendgauge.ml.evaluation import BenchmarkResult, benchmark_models
from lendgauge.operators import (
    audit,
    cohorts,
    concentration,
    documents,
    economics,
    kpis,
    overview,
    sampling,
    segments,
    signals,
)
from lendgauge.operators.cleaning import clean_book
from lendgauge.operators.totals import Rollup
from lendgauge.plans.inputs import load_book, load_raw_book, load_rules
from lendgauge.plans.quality import QUALITY_DOCUMENT
from lendgauge.plans.reports import ALL_GROUPINGS, steering_tables
from lendgauge.schema import LOAN_COLUMNS
from lendgauge.sources.csv import count_records
from lendgauge.sources.output import Destination, Output, Tables, resolve_table
from lendgauge.sources.tables import SAMPLE_FOLDER, SAMPLE_NAME, Data

# Map each exported breakdown and risk table to its grouping column.
BREAKDOWN_EXPORTS = {
    "by_month": "issue_month",
    "by_state": "address_state",
    "by_term": "term",
    "by_emp_length": "emp_length",
    "by_purpose": "purpose",
    "by_home_ownership": "home_ownership",
}
RISK_EXPORTS = {
    "risk_by_grade": "grade",
    "risk_by_term": "term",
    "risk_by_purpose": "purpose",
    "risk_by_dti_band": "dti_band",
    "risk_by_income_quintile": "income_quintile",
    "risk_by_loan_size": "loan_size_band",
}
EXPORT_GROUPINGS = (*ALL_GROUPINGS, ("dti_band", "loan_size_band", "income_quintile"))


def exported_tables(rollup: Rollup) -> Tables:
    """Return the 27 report tables. The six with medians share the scans that compute them."""
    risk_df = materialize(segments.segment_risk(rollup, list(RISK_EXPORTS.values())))
    return {
        "summary_kpis": lambda: kpis.summary_kpis(rollup),
        "good_bad_loan_kpis": lambda: kpis.good_bad_loan_kpis(rollup),
        "loan_status_grid": lambda: kpis.loan_status_grid(rollup),
        **{
            name: partial(overview.breakdown, rollup, column)
            for name, column in BREAKDOWN_EXPORTS.items()
        },
        "portfolio_economics": lambda: economics.portfolio_economics(rollup),
        "headline_risk_metrics": lambda: economics.headline_risk_metrics(rollup),
        "risk_ranking": lambda: segments.risk_ranking(rollup),
        "concentration": lambda: concentration.top_n_concentration(rollup),
        "monthly_risk_trend": lambda: cohorts.monthly_risk_trend(rollup),
        "risk_by_term_and_grade": lambda: segments.term_grade_benchmark(rollup),
        **{
            name: segments.select_dimension(risk_df, column)
            for name, column in RISK_EXPORTS.items()
        },
        "hhi_concentration": lambda: concentration.hhi_concentration(rollup),
        "cross_grade_purpose": lambda: segments.risk_matrix(rollup, "grade", "purpose"),
        "cross_income_dti": lambda: segments.risk_matrix(
            rollup, "income_quintile", "dti_band"
        ),
        **steering_tables(rollup),
    }


def export_csv_tables(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Write the 27 report tables as CSV and return the row count read back from each file."""
    output = Output.of(spark, out)
    tables = exported_tables(Rollup(load_book(spark, data), EXPORT_GROUPINGS))

    def export_table(name: str) -> str:
        return output.csv(name, resolve_table(tables[name]))

    paths = run_concurrently(spark, [partial(export_table, name) for name in tables])
    return count_records(spark, paths).selectExpr(
        "substring_index(file_name, '.', 1) AS table_name", "row_count"
    )


def export_json_reports(
    spark: SparkSession, data: Data, out: Destination = None, with_models: bool = True
) -> DataFrame:
    """Write the JSON reports and return the record count read back from each file."""
    output = Output.of(spark, out)
    raw_loans = load_raw_book(spark, data)

    def export_quality() -> list[str]:
        checks = materialize(audit.quality_audit(raw_loans, load_rules(spark, data)))
        return [output.json(QUALITY_DOCUMENT, documents.quality_document(checks))]

    def export_analyses() -> list[str]:
        rollup = Rollup(clean_book(raw_loans), ALL_GROUPINGS[:3])
        tables = {
            **steering_tables(rollup),
            "risk_findings": signals.risk_findings(rollup),
        }
        return [
            output.json(name, documents.to_records(resolve_table(table)))
            for name, table in tables.items()
        ]

    def export_evaluation() -> list[str]:
        return [
            output.json(
                "model_evaluation", _model_document(benchmark_models(raw_loans))
            )
        ]

    path_lists = run_concurrently(
        spark,
        [
            export_quality,
            export_analyses,
            *([export_evaluation] if with_models else []),
        ],
    )
    reports_df = spark.read.text(
        [path for paths in path_lists for path in paths], wholetext=True
    )
    return reports_df.selectExpr(
        "substring_index(_metadata.file_name, '.', 1) AS document_name",
        "bigint(json_array_length(coalesce(get_json_object(value, '$.checks'), value)))"
        " AS record_count",
    )


def stratified_loan_sample(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    size: int = sampling.SAMPLE_ROWS,
) -> DataFrame:
    """Write a stratified sample of raw loans as CSV to the ``sample`` subfolder of ``out``.

    Pass the data folder as ``out`` to write to the location that sample runs read from.
    """
    sample_df = materialize(
        sampling.stratified_sample(load_raw_book(spark, data), size)
    )
    sample_output = Output(spark, Output.of(spark, out).path(SAMPLE_FOLDER))
    sample_output.csv(SAMPLE_NAME, sample_df.select(*LOAN_COLUMNS))
    return clean_book(sample_df).select(
        "id", "loan_status", "grade", "loan_amount", "stratum_rows"
    )


def _model_document(benchmark: BenchmarkResult) -> list[dict]:
    metrics_by_model = {
        record["model_name"]: record
        for record in documents.to_records(benchmark.metrics)
    }
    return [
        {
            "model_name": name,
            "evaluation": metrics_by_model[name],
            "coefficients": model.coefficients,
            "importances": model.importances,
        }
        for name, model in benchmark.models.items()
    ]
