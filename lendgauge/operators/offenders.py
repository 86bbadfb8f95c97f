"""Report the invalid values that caused the data quality gate to fail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.functions.text import trim_sql
from lendgauge.operators.audit import audit_expectations, violation_predicates
from lendgauge.operators.cleaning import clean_book
from lendgauge.operators.rules import DEFAULT_RULES, ColumnRule
from lendgauge.schema import NUMERIC_COLUMNS


def find_invalid_values(
    raw_df: DataFrame, rules: Sequence[ColumnRule] = DEFAULT_RULES
) -> DataFrame:
    """Return duplicate ids and the distinct values that fail a blocking value-level check.

    Each result includes the row count, the lowest loan id and the check's expectation.
    Unparseable dates are reported as their raw strings.
    """
    cleaned_df = clean_book(
        raw_df.withColumn("_written_date", F.col("issue_date").cast("string"))
    )
    column_checks = [
        (check, *item)
        for check, predicates in violation_predicates(rules).items()
        for item in predicates.items()
    ]
    violation_structs = ", ".join(
        f"if({predicate}, named_struct('check_name', '{check}', 'column_name', '{column}',"
        f" {_display_value_sql(column)}), NULL)"
        for check, column, predicate in column_checks
    )
    # Nearly all loans are valid, so only build the array for rows with a violation.
    has_violation = " OR ".join(predicate for *_, predicate in column_checks)
    violations = (
        cleaned_df.selectExpr(
            "id", f"inline(if({has_violation}, array({violation_structs}), NULL))"
        )
        .filter("check_name IS NOT NULL")
        .groupBy("check_name", "column_name", "text_value", "number_value")
        .agg(F.count("*").alias("row_count"), F.min("id").alias("first_id"))
    )
    duplicate_ids = cleaned_df.groupBy("id").count().filter("count > 1")
    id_violations = duplicate_ids.selectExpr(
        "'unique_loan_ids'", "'id'", "string(id)", "NULL", "count", "id"
    )
    # Small enough to broadcast: one row for each of the thirteen audit checks.
    expectations = F.broadcast(audit_expectations(raw_df.sparkSession, rules))
    return (
        violations.union(id_violations)
        .join(expectations, "check_name")
        .select("check_name", "severity", *violations.columns[1:], "expected")
    )


def _display_value_sql(column: str) -> str:
    if column in NUMERIC_COLUMNS:
        return f"'text_value', string(NULL), 'number_value', double({column})"
    text_expr = trim_sql("_written_date") if column == "issue_date" else column
    return f"'text_value', {text_expr}, 'number_value', double(NULL)"
