"""Multi-table reports. Each scans the loan book once and derives its tables from a rollup."""

from pyspark.sql import DataFrame, SparkSession

from lendgauge.distributed.staging import materialize, run_concurrently
from lendgauge.ml.evaluation import benchmark_models
from lendgauge.operators import (
    audit,
    charts,
    concentration,
    documents,
    drift,
    economics,
    kpis,
    overview,
    policy,
    scenarios,
    segments,
    signals,
)
from lendgauge.operators.totals import Book, Rollup
from lendgauge.plans.inputs import load_book, load_raw_book, load_rules
from lendgauge.plans.modeling import train_default_models
from lendgauge.plans.quality import quality_audit
from lendgauge.schema import GRADES
from lendgauge.sources.output import Destination, Output, Tables
from lendgauge.sources.tables import Data

RISKIEST_PAIRS = 8

# Grouping sets are chosen to keep the cardinality of each to a few thousand rows.
DASHBOARD_GROUPINGS = (
    ("issue_period", "issue_month", "loan_status", "grade", "term"),
    ("address_state", "emp_length"),
    ("purpose", "home_ownership"),
)
RISK_GROUPINGS = (
    ("loan_status", "grade", "sub_grade", "term"),
    ("address_state", "purpose"),
)
ALL_GROUPINGS = (
    ("issue_period", "issue_month", "loan_status", "grade", "term"),
    ("loan_status", "grade", "term", "purpose", "dti_band"),
    ("address_state", "emp_length"),
    ("sub_grade", "home_ownership", "verification_status"),
)


def dashboard_tables(book: Book) -> Tables:
    """Return the table builders for the summary and overview dashboards."""
    return {
        "reporting_periods": lambda: kpis.reporting_periods(book),
        "summary_kpis": lambda: kpis.summary_kpis(book),
        "good_bad_loan_kpis": lambda: kpis.good_bad_loan_kpis(book),
        "loan_status_grid": lambda: kpis.loan_status_grid(book),
        "overview": lambda: overview.breakdowns(book),
    }


def insights_tables(book: Book) -> Tables:
    """Return the table builders for the risk and profitability analysis."""
    return {
        "headline_risk_metrics": lambda: economics.headline_risk_metrics(book),
        "portfolio_economics": lambda: economics.portfolio_economics(book),
        "risk_by_grade": lambda: segments.segment_risk(book, ["grade"]),
        "pricing_power": lambda: signals.pricing_power(book, ["sub_grade"]),
        "loss_making_purposes": lambda: segments.unprofitable_segments(
            book, ["purpose"]
        ),
        "top_n_concentration": lambda: concentration.top_n_concentration(book),
    }


def concentration_tables(book: Book) -> Tables:
    """Return the table builders for the concentration and cross-segment analysis."""
    return {
        "hhi_concentration": lambda: concentration.hhi_concentration(book),
        "riskiest_grade_terms": lambda: (
            segments.risk_matrix(book, "grade", "term").limit(RISKIEST_PAIRS)
        ),
        "grade_monotonicity": lambda: signals.default_monotonicity(
            book, {"grade": GRADES}
        ),
    }


def steering_tables(book: Book) -> Tables:
    """Return the table builders for policy recommendations, stress scenarios and drift."""
    return {
        "recommendations": lambda: policy.policy_recommendations(book),
        "scenarios": lambda: scenarios.stress_test(book),
        "drift_monitoring": lambda: drift.portfolio_drift(book),
    }


def dashboard_report(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Write the summary and overview dashboards, and return the six overview breakdowns."""
    book = Rollup(load_book(spark, data), DASHBOARD_GROUPINGS)
    return Output.of(spark, out).tables(dashboard_tables(book))["overview"]


def insights_report(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Write the risk and profitability analysis, and return its headline metrics."""
    book = Rollup(load_book(spark, data), RISK_GROUPINGS)
    return Output.of(spark, out).tables(insights_tables(book))["headline_risk_metrics"]


def concentration_report(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Write the concentration analysis, and return the Herfindahl-Hirschman indices."""
    book = Rollup(load_book(spark, data), RISK_GROUPINGS)
    return Output.of(spark, out).tables(concentration_tables(book))["hhi_concentration"]


def chart_tables(
    spark: SparkSession, data: Data, out: Destination = None, risk_only: bool = False
) -> DataFrame:
    """Write data for all ten charts, or the four risk charts; return the default-rate panels."""
    book = Rollup(load_book(spark, data), charts.CHART_GROUPINGS)
    tables = charts.risk_charts(book) | (
        {} if risk_only else charts.overview_charts(book)
    )
    return Output.of(spark, out).tables(tables)["default_rate_panels"]


def full_portfolio_run(
    spark: SparkSession, data: Data, out: Destination = None, with_models: bool = True
) -> DataFrame:
    """Write every analysis, and return the executive summary with the quality gate status.

    A failed quality gate is reported but does not block any output.
    """
    output = Output.of(spark, out)

    def write_analyses() -> DataFrame:
        book = Rollup(load_book(spark, data), ALL_GROUPINGS)
        tables = {"executive_summary": lambda: economics.executive_summary(book)}
        for report in (
            dashboard_tables,
            insights_tables,
            concentration_tables,
            steering_tables,
        ):
            tables |= report(book)
        summary_df = output.tables(tables)["executive_summary"]
        output.table("briefing", documents.render_summary_lines(summary_df))
        return summary_df

    jobs = [
        write_analyses,
        lambda: output.table("quality_audit", quality_audit(spark, data, output)),
    ]
    if with_models:
        jobs.append(lambda: train_default_models(spark, data, output))
    summary_df, checks_df, *_ = run_concurrently(spark, jobs)
    gate_status = audit.audit_summary(checks_df).select("gate_status").scalar()
    return summary_df.select("*", gate_status.alias("gate_status"))


def executive_report_document(
    spark: SparkSession, data: Data, out: Destination = None, with_models: bool = True
) -> DataFrame:
    """Write ``executive_report.md`` and return its lines."""
    output = Output.of(spark, out)
    raw_df = load_raw_book(spark, data)
    book, checks_df, model_metrics_df = run_concurrently(
        spark,
        [
            lambda: Rollup(load_book(spark, data), ALL_GROUPINGS[1:3]),
            lambda: materialize(audit.quality_audit(raw_df, load_rules(spark, data))),
            lambda: benchmark_models(raw_df).metrics if with_models else None,
        ],
    )
    report_df = documents.executive_report(
        economics.executive_summary(book),
        checks_df,
        policy.policy_recommendations(book),
        scenarios.stress_test(book),
        model_metrics_df,
    )
    lines_df = materialize(report_df.orderBy("section_no", "position", "text"))
    output.text("executive_report.md", documents.render_markdown(lines_df))
    return lines_df
