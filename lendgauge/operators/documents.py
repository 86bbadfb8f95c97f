"""Render report tables as JSON records and as the Markdown executive report."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.staging import collect_small
from lendgauge.functions.labels import format_template, format_compact_currency
from lendgauge.functions.numbers import ColumnOrName, as_column, round_to_decimal
from lendgauge.functions.reshape import create_literal_df
from lendgauge.operators.audit import audit_summary

REPORT_TITLE = "Loan portfolio report"


def to_records(df: DataFrame) -> list[dict]:
    """Collect a report table as JSON-serializable dictionaries, preserving null fields."""
    json_df = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return [
        json.loads(text) for (text,) in collect_small(json_df, "records in a document")
    ]


def quality_document(checks: DataFrame) -> dict:
    """Return the quality gate summary and the individual check results."""
    return {
        "summary": to_records(audit_summary(checks))[0],
        "checks": to_records(checks),
    }


def render_summary_lines(summary: DataFrame) -> DataFrame:
    """Render the executive summary as a Markdown list with compact currency amounts."""
    return _explode_lines(
        summary,
        format_template("- Loans: {}", F.format_number("total_loans", 0)),
        format_template("- Funded: {}", format_compact_currency("funded_amount")),
        format_template("- Received: {}", format_compact_currency("amount_received")),
        format_template(
            "- Net margin: {} or {}%",
            format_compact_currency("net_margin"),
            round_to_decimal("return_pct"),
        ),
        format_template(
            "- Charged off: {} loans or {}%, at a loss of {}",
            F.format_number("charged_off_loans", 0),
            round_to_decimal("default_rate_pct"),
            format_compact_currency("charge_off_loss"),
        ),
        format_template(
            "- Grade A defaults at {}% and grade G at {}%",
            round_to_decimal("grade_a_default_pct"),
            round_to_decimal("grade_g_default_pct"),
        ),
        format_template(
            "- Long loans default {} times as often as short",
            round_to_decimal("term_risk_multiple"),
        ),
        format_template(
            "- Margin of small business loans: {}",
            format_compact_currency("small_business_margin"),
        ),
        format_template(
            "- The five largest states hold {}% of funding",
            round_to_decimal("top5_state_share_pct"),
        ),
    )


def executive_report(
    summary: DataFrame,
    checks: DataFrame,
    recommendations: DataFrame,
    scenarios: DataFrame,
    models: DataFrame | None = None,
) -> DataFrame:
    """Build one row per Markdown line, with columns ``section_no, section, position, text``."""
    gate_line = format_template(
        "Gate {}: {} of {} checks pass.", "gate_status", "passed", "total_checks"
    )
    findings = _render_markdown_table(
        checks.filter("status = 'FAIL'"),
        {"Severity": "severity", "Failed check": "check_name", "Finding": "message"},
        start=2,
    )
    sections = {
        "Headline figures": render_summary_lines(summary),
        "Data quality": _explode_lines(
            audit_summary(checks), gate_line, F.lit("")
        ).unionByName(findings),
        "Recommendations": _render_markdown_table(
            recommendations,
            {
                "Action": "action",
                "Segment": "affected_segment",
                "Reason": "rationale",
                "Confidence": "confidence",
            },
        ),
        "Stress scenarios": _render_markdown_table(
            scenarios,
            {
                "Scenario": "scenario_name",
                "Assumption": "description",
                "Effect on margin": format_compact_currency("margin_impact_usd"),
                "Default rate (%)": round_to_decimal("scenario_default_pct"),
                "Sensitivity": "sensitivity_tier",
            },
        ),
    }
    if models is not None:
        cv_auc_text = format_template(
            "{} ± {}",
            round_to_decimal("cv_roc_auc_mean", 4),
            round_to_decimal("cv_roc_auc_std", 4),
        )
        sections["Model benchmark"] = _render_markdown_table(
            models,
            {
                "Model": "model_name",
                "ROC area": round_to_decimal("roc_auc", 4),
                "Average precision": round_to_decimal("pr_auc", 4),
                "Brier score": round_to_decimal("brier_score", 4),
                "ROC area over folds": cv_auc_text,
            },
        )
    numbered_sections = (
        lines.select(
            F.lit(section_no).alias("section_no"), F.lit(title).alias("section"), "*"
        )
        for section_no, (title, lines) in enumerate(sections.items(), 1)
    )
    return reduce(DataFrame.unionByName, numbered_sections)


def render_markdown(report: DataFrame) -> str:
    """Collect and sort the output of :func:`executive_report` into a Markdown document."""
    lines, current_section = [f"# {REPORT_TITLE}"], None
    for row in sorted(collect_small(report, "lines in a report")):
        if row.section_no != current_section:
            lines += ["", f"## {row.section_no}. {row.section}", ""]
            current_section = row.section_no
        lines.append(row.text)
    return "\n".join(lines) + "\n"


def _explode_lines(single_row_df: DataFrame, *line_exprs: Column) -> DataFrame:
    return single_row_df.select(
        F.posexplode(F.array(*line_exprs)).alias("position", "text")
    )


def _render_markdown_table(
    df: DataFrame, columns: dict[str, ColumnOrName], start: int = 0
) -> DataFrame:
    """Render a Markdown table. Body rows share one ``position``, so they sort by text."""

    def format_row(cells: Sequence[str]) -> str:
        return f"| {' | '.join(cells)} |"

    header_lines = (format_row(list(columns)), format_row(["---"] * len(columns)))
    header_df = create_literal_df(
        df.sparkSession,
        (
            {"position": position, "text": text}
            for position, text in enumerate(header_lines, start)
        ),
        "position int, text string",
    )
    string_cols = (as_column(column).cast("string") for column in columns.values())
    cells = (F.translate(column, "|\r\n", "/  ") for column in string_cols)
    body = format_template(format_row(["{}"] * len(columns)), *cells)
    return header_df.union(df.select(F.lit(start + len(header_lines)), body))
