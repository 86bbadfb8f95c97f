"""Declarative data quality rules for loan columns, reported in aggregate or enforced per row."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge import schema
from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.staging import collect_small, stage
from lendgauge.functions.numbers import null_to_zero, pct
from lendgauge.functions.reshape import create_literal_df
from lendgauge.functions.text import list_sql, quoted
from lendgauge.operators.cleaning import clean_book_with_raw
from lendgauge.operators.totals import Book, totals_by_dimension

VALUE_LIST_COLUMNS = (
    "loan_status",
    "term",
    "grade",
    "home_ownership",
    "verification_status",
)


@dataclass(frozen=True)
class ColumnRule:
    """Constraints on the cleaned values of one column. Bounds are inclusive."""

    column_name: str
    is_required: bool = False
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: Sequence[str | None] | None = None

    def breaches_sql(self) -> dict[str, str]:
        """Map each configured check (``required``, ``range``, ``domain``) to its violation SQL."""
        name, predicates = self.column_name, {}
        if self.is_required:
            predicates["required"] = f"{name} IS NULL"
        bounds = (("<", self.min_value), (">", self.max_value))
        out_of_range = [
            f"{name} {op} double('{bound}')"
            for op, bound in bounds
            if bound is not None
        ]
        if out_of_range and name in schema.NUMERIC_COLUMNS:
            predicates["range"] = f"({' OR '.join(out_of_range)})"
        if self.allowed_values is not None and name in schema.TEXT_COLUMNS:
            predicates["domain"] = self.outside_domain_sql(name)
        return predicates

    def outside_domain_sql(self, expr: str) -> str:
        """Return a SQL predicate that is true when ``expr`` is not an allowed value.

        It evaluates to null if ``expr`` is null or ``allowed_values`` is not set.
        """
        if self.allowed_values is None:
            return "boolean(NULL)"
        allowed = [value for value in self.allowed_values if value is not None]
        return (
            f"({expr} NOT IN ({list_sql(allowed)}))"
            if allowed
            else f"({expr} = {expr})"
        )


# Used when the data directory has no rules table.
DEFAULT_RULES = (
    ColumnRule("id", is_required=True),
    ColumnRule("application_type", allowed_values=schema.APPLICATION_KINDS),
    ColumnRule("emp_length", allowed_values=schema.EMP_LENGTHS),
    ColumnRule("grade", allowed_values=schema.GRADES),
    ColumnRule("home_ownership", allowed_values=schema.HOME_OWNERSHIPS),
    ColumnRule("issue_date", is_required=True),
    ColumnRule("loan_status", is_required=True, allowed_values=schema.KNOWN_STATUSES),
    ColumnRule("sub_grade", allowed_values=schema.SUB_GRADES),
    ColumnRule("term", is_required=True, allowed_values=schema.TERMS),
    ColumnRule("verification_status", allowed_values=schema.VERIFICATION_STATUSES),
    ColumnRule("annual_income", min_value=0, max_value=10_000_000),
    ColumnRule("dti", is_required=True, min_value=0, max_value=1.5),
    ColumnRule("installment", min_value=0, max_value=5_000),
    ColumnRule("int_rate", is_required=True, min_value=0.001, max_value=1),
    ColumnRule("loan_amount", is_required=True, min_value=500, max_value=100_000),
    ColumnRule("total_acc", min_value=1, max_value=200),
    ColumnRule("total_payment", is_required=True, min_value=0, max_value=200_000),
)


def read_rules(rules_df: DataFrame) -> list[ColumnRule]:
    """Load column rules from a table, ignoring rows that do not name a loan column."""
    known_df = rules_df.filter(F.col("column_name").isin(*schema.LOAN_COLUMNS))
    rows = collect_small(
        known_df.select(*(field.name for field in fields(ColumnRule))), "rules"
    )
    return [ColumnRule(*row) for row in rows]


def rule_for(rules: Sequence[ColumnRule], column: str) -> ColumnRule:
    """Return the rule for ``column``, or an unconstrained rule if there is none."""
    return next(
        (rule for rule in rules if rule.column_name == column), ColumnRule(column)
    )


def rule_violations(
    book: DataFrame, rules: Sequence[ColumnRule] = DEFAULT_RULES
) -> DataFrame:
    """Return a data quality scorecard with one row per configured check, passing or failing."""
    predicates = _rule_violation_predicates(rules)
    structs = [
        f"if({sql}, named_struct('rule_no', {rule_no}, 'value', string({column})), NULL)"
        for rule_no, ((column, _), sql) in enumerate(predicates.items())
    ]
    # Nearly all loans are valid, so only build the array for rows with a violation.
    violations_sql = (
        f"CAST(if({' OR '.join(['false', *predicates.values()])}, array({', '.join(structs)}), NULL)"
        " AS ARRAY<STRUCT<rule_no INT, value STRING>>)"
    )
    violation_counts_df = (
        book.selectExpr("id", f"inline({violations_sql})")
        .filter("rule_no IS NOT NULL")
        .groupBy("rule_no")
        .agg(
            F.count("*").alias("violations"),
            F.count_distinct("value").alias("distinct_values"),
            F.min("id").alias("first_id"),
        )
    )
    rules_df = create_literal_df(
        book.sparkSession,
        (
            {"rule_no": rule_no, "column_name": column, "rule": check}
            for rule_no, (column, check) in enumerate(predicates)
        ),
        "rule_no int, column_name string, rule string",
    )
    return rules_df.join(violation_counts_df, "rule_no", "left").select(
        "column_name",
        "rule",
        null_to_zero("violations").alias("violations"),
        null_to_zero(pct("violations", book.agg(F.count("*")).scalar())).alias(
            "violation_pct"
        ),
        null_to_zero("distinct_values").alias("distinct_values"),
        "first_id",
        F.when(F.col("violations") > 0, "FAIL").otherwise("PASS").alias("status"),
    )


def find_duplicate_ids(loans_df: DataFrame) -> LookupTable:
    """Return a lookup table of duplicate ids and their ``row_count``. Only ids are shuffled."""
    counts_df = loans_df.groupBy("id").agg(F.count("*").alias("row_count"))
    return LookupTable(counts_df.filter("row_count > 1"), "id")


def split_by_rules(
    raw_df: DataFrame, rules: Sequence[ColumnRule] = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Split loans into cleaned accepted rows and raw rejected rows with all rejection reasons.

    All rows with a duplicate id are rejected, because there is no way to tell which is correct.
    """
    predicates = _rule_violation_predicates(rules) | {
        ("id", "duplicate"): "row_count > 1"
    }
    checks = sorted(
        (f"{column}:{check}", sql) for (column, check), sql in predicates.items()
    )
    reasons_sql = ", ".join(f"if({sql}, '{label}', NULL)" for label, sql in checks)
    book = clean_book_with_raw(raw_df)
    results_df = (
        find_duplicate_ids(raw_df)
        .attach_to(book, "left")
        .withColumn("reasons", F.expr(f"concat_ws(',', {reasons_sql})"))
    )
    accepted_df, rejected_df = split_accepted_rejected(
        stage_validation_results(results_df.drop("row_count"))
    )
    rule_count = F.size(F.split("reasons", ",")).alias("rule_count")
    return accepted_df, rejected_df.select(
        *map(quoted, raw_df.columns), rule_count, "reasons"
    )


def stage_validation_results(results_df: DataFrame) -> DataFrame:
    """Stage validation results so the accepted and rejected outputs share one cleaning pass.

    ``_raw`` is retained only for rows with rejection ``reasons``.
    """
    return stage(results_df.withColumn("_raw", F.expr("if(reasons = '', NULL, _raw)")))


def split_accepted_rejected(results_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validation results into cleaned accepted rows and raw rejected rows with reasons."""
    return (
        results_df.filter("reasons = ''").drop("_raw", "reasons"),
        results_df.filter("reasons != ''").select("_raw.*", "reasons"),
    )


def value_counts(
    book: Book,
    rules: Sequence[ColumnRule] = DEFAULT_RULES,
    columns: Sequence[str] = VALUE_LIST_COLUMNS,
) -> DataFrame:
    """Count loans per distinct value of each column and flag whether the value is allowed."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN NOT {rule_for(rules, name).outside_domain_sql('segment')}"
        for name in columns
    )
    return (
        totals_by_dimension(book, columns)
        .orderBy("dimension", "segment")
        .selectExpr(
            "dimension AS column_name",
            "segment AS column_value",
            "loans AS row_count",
            f"CASE dimension {when_clauses} END AS is_allowed",
        )
    )


def _rule_violation_predicates(
    rules: Sequence[ColumnRule],
) -> dict[tuple[str, str], str]:
    return {
        (rule.column_name, check): sql
        for rule in rules
        for check, sql in rule.breaches_sql().items()
    }
