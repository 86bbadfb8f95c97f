"""Data quality checks on the loan book, and the quality gate that controls publication.

Each check is a pair of aggregate expressions, so a suite runs as a single aggregation. Only the
distinct id count and the list of unknown values need a shuffle, and both scan few columns.
Constant column detection is the only check that needs every column, so it uses a separate scan.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendgauge.functions.reshape import (
    create_literal_df,
    column_name_at,
    unpivot_columns,
)
from lendgauge.functions.text import text_sql
from lendgauge.operators.cleaning import (
    clean_book,
    clean_columns,
    clean_book_with_raw,
    with_sql_columns,
)
from lendgauge.operators.flags import IS_CHARGED_OFF_SQL
from lendgauge.operators.rules import DEFAULT_RULES, ColumnRule, rule_for
from lendgauge.schema import (
    FULLY_PAID,
    LOAN_COLUMNS,
    LOAN_TYPES,
    SHORT_TERM,
    find_missing_columns,
)

# Columns required by the KPIs, columns stored as fractions, and monetary columns.
KPI_COLUMNS = tuple(
    "id loan_amount total_payment int_rate dti issue_date loan_status term".split()
)
FRACTION_COLUMNS = ("int_rate", "dti")
MONEY_COLUMNS = ("loan_amount", "total_payment", "installment", "annual_income")
MAX_FRACTION = 1.5
MAX_EARLY_PAYOFF_PCT = 5
# Maximum unknown values per column in a message; ``find_invalid_values`` returns the full list.
MAX_REPORTED_VALUES = 20

# The checks of each suite, in reporting order, with their severities.
AUDIT_SEVERITIES = {
    "schema_columns_present": "BLOCKER",
    "unique_loan_ids": "BLOCKER",
    "kpi_columns_completeness": "BLOCKER",
    "loan_status_domain": "BLOCKER",
    "categorical_domains": "ERROR",
    "rate_fractional_units": "ERROR",
    "non_negative_amounts": "ERROR",
    "charged_off_partial_recovery": "ERROR",
    "payment_date_chronology": "WARNING",
    "repayment_duration_plausibility": "WARNING",
    "constant_columns_profiling": "INFO",
    "emp_title_missingness": "INFO",
    "issue_date_freshness": "INFO",
}
VALIDATION_SEVERITIES = {
    "schema_columns_present": "FAIL",
    "unique_loan_ids": "FAIL",
    "kpi_columns_completeness": "FAIL",
    "loan_status_domain": "FAIL",
    "rate_fractional_units": "FAIL",
    "single_issue_year": "FAIL",
    "term_trimmed": "FAIL",
    "non_negative_amounts": "FAIL",
    "charged_off_partial_recovery": "FAIL",
    "payment_date_chronology": "WARN",
    "repayment_duration_plausibility": "WARN",
    "constant_columns_profiling": "INFO",
    "emp_title_missingness": "INFO",
}

IS_BLOCKING_SQL = "status != 'PASS' AND severity IN ('BLOCKER', 'ERROR', 'FAIL')"
PAYMENT_GAP_SQL = "datediff(last_payment_date, issue_date)"
_IS_PAID_OFF = f"loan_status = '{FULLY_PAID}'"
_IS_PAID_OFF_EARLY = f"{_IS_PAID_OFF} AND {PAYMENT_GAP_SQL} < 365"
_DOMAIN_CHECKS = {
    "loan_status_domain": ("loan_status",),
    "categorical_domains": ("term", "grade", "home_ownership"),
}
_DOMAIN_COLUMNS = tuple(name for columns in _DOMAIN_CHECKS.values() for name in columns)


@dataclass(frozen=True)
class Check:
    """A data quality check defined by SQL expressions.

    ``observed`` and ``detail`` are aggregate expressions, and ``passes`` is a predicate on their
    results. ``message`` may contain ``{observed}`` and ``{detail}`` placeholders. ``expected``
    describes the pass condition.
    """

    observed: str
    message: str
    expected: str
    detail: str = "''"
    passes: str = "observed = 0"


def quality_audit(
    raw: DataFrame, rules: Sequence[ColumnRule] = DEFAULT_RULES
) -> DataFrame:
    """Run the 13 audit checks and return ``check_name, severity, status, observed, message``.

    The input is cleaned here so that missing columns fail a check instead of raising an error.
    """
    return _run_suite(raw, rules, AUDIT_SEVERITIES)


def validation_suite(raw: DataFrame) -> DataFrame:
    """Validate the single-year dashboard's assumptions; ``status`` is ``PASS`` or the severity."""
    results = _run_suite(raw, DEFAULT_RULES, VALIDATION_SEVERITIES)
    return results.withColumn("status", F.expr("if(status = 'PASS', status, severity)"))


def blocking_failures(results: DataFrame) -> DataFrame:
    """Filter the results of either suite to failures that would invalidate published metrics."""
    return results.filter(IS_BLOCKING_SQL)


def audit_summary(results: DataFrame) -> DataFrame:
    """Return one row with pass and fail counts, failures per severity, and ``gate_status``."""
    failure_counts = (
        f"count_if(status = 'FAIL' AND severity = '{severity}') AS {severity.lower()}s"
        for severity in dict.fromkeys(AUDIT_SEVERITIES.values())
    )
    return results.selectExpr(
        "count(*) AS total_checks",
        "count_if(status = 'PASS') AS passed",
        "count_if(status = 'FAIL') AS failed",
        *failure_counts,
    ).selectExpr("*", "if(blockers + errors = 0, 'PASSED', 'FAILED') AS gate_status")


def audit_expectations(
    spark: SparkSession, rules: Sequence[ColumnRule] = DEFAULT_RULES
) -> DataFrame:
    """Return the pass condition of each audit check as ``check_name, severity, expected``."""
    checks = _build_checks(rules)
    rows = (
        {"check_name": name, "severity": severity, "expected": checks[name].expected}
        for name, severity in AUDIT_SEVERITIES.items()
    )
    return create_literal_df(
        spark, rows, "check_name string, severity string, expected string"
    )


def failed_gates(book: DataFrame, by: str, rules: Sequence[ColumnRule]) -> DataFrame:
    """Return each group of cleaned loans that fails the quality gate, with ``failed_checks``."""
    checks = {
        name: check
        for name, check in _build_checks(rules).items()
        if AUDIT_SEVERITIES.get(name) in ("BLOCKER", "ERROR")
    }
    duplicate_count_sql = "count(*) - count(DISTINCT id)"
    checks["unique_loan_ids"] = replace(
        checks["unique_loan_ids"], observed=duplicate_count_sql
    )
    check_names = F.array_join(F.sort_array(F.collect_list("check_name")), ",")
    return (
        book.groupBy(by)
        .agg(_stack_check_metrics(checks))
        .filter(f"NOT {_passes_sql(checks)}")
        .groupBy(by)
        .agg(check_names.alias("failed_checks"))
    )


def get_monthly_snapshots(raw: DataFrame, num_months: int) -> list[DataFrame]:
    """Return the raw loans issued by each of the ``num_months`` month ends before the latest month."""
    book = clean_book_with_raw(raw)
    latest_date = F.lit(book.agg(F.max("issue_date")).first()[0]).cast("date")
    cutoffs = (
        F.last_day(F.add_months(latest_date, -n)) for n in range(num_months, 0, -1)
    )
    return [
        book.filter(F.col("issue_date") <= cutoff).select("_raw.*")
        for cutoff in cutoffs
    ]


def violation_predicates(rules: Sequence[ColumnRule]) -> dict[str, dict[str, str]]:
    """Return SQL predicates that match invalid values, keyed by value-level check and column."""
    domain_predicates = {
        check_name: {
            name: rule_for(rules, name).outside_domain_sql(name) for name in columns
        }
        for check_name, columns in _DOMAIN_CHECKS.items()
    }
    return {
        "kpi_columns_completeness": {name: f"{name} IS NULL" for name in KPI_COLUMNS},
        **domain_predicates,
        "rate_fractional_units": {
            name: f"{name} > {MAX_FRACTION}" for name in FRACTION_COLUMNS
        },
        "non_negative_amounts": {name: f"{name} < 0" for name in MONEY_COLUMNS},
    }


def load_assertions(raw: DataFrame, expected_rows: int | None = None) -> DataFrame:
    """Run strict post-load checks on one year of loans; return ``check_name, status, observed``.

    Multiple issue years indicate misparsed dates. ``expected_rows`` adds a row count check.
    """
    book = clean_book(raw.withColumn("_raw_term", F.col("term")))
    group_metrics = book.groupBy("loan_status", "issue_year", "term", "_raw_term").agg(
        F.count("*").alias("loans"),
        F.max("int_rate").alias("int_rate"),
        F.max("dti").alias("dti"),
        F.min(F.least("loan_amount", "total_payment")).alias("amount"),
        F.expr(f"count_if({PAYMENT_GAP_SQL} < 0) AS paid_before_issue"),
        F.expr(
            f"count_if({_IS_PAID_OFF_EARLY} AND term = '{SHORT_TERM}') AS paid_off_early"
        ),
    )
    assertions = [
        ("id_is_unique", "_distinct_ids", "= row_count", "FAIL"),
        ("three_statuses", "statuses", "= 3", "FAIL"),
        ("int_rate_is_fraction", "int_rate", "< 1", "FAIL"),
        ("dti_is_fraction", "dti", "< 1", "FAIL"),
        ("no_negative_amounts", "amount", ">= 0", "FAIL"),
        ("single_issue_year", "years", "= 1", "FAIL"),
        ("term_trimmed", "padded_terms", "= 0", "FAIL"),
        ("payment_after_issue", "paid_before_issue", "= 0", "WARN"),
        ("short_term_lasts_a_year", "paid_off_early", "= 0", "WARN"),
    ]
    if expected_rows is not None:
        assertions.append(
            ("expected_row_count", "row_count", f"= {expected_rows:d}", "FAIL")
        )
    stack_args = ", ".join(
        f"'{name}', if({metric} {condition}, 'PASS', '{severity}'), double({metric})"
        for name, metric, condition, severity in assertions
    )
    metrics = group_metrics.selectExpr(
        "coalesce(sum(loans), 0) AS row_count",
        "count(DISTINCT loan_status) AS statuses",
        "max(int_rate) AS int_rate",
        "max(dti) AS dti",
        "min(amount) AS amount",
        "count(DISTINCT issue_year) AS years",
        "count(DISTINCT nullif(_raw_term, term)) AS padded_terms",
        "coalesce(sum(paid_before_issue), 0) AS paid_before_issue",
        "coalesce(sum(paid_off_early), 0) AS paid_off_early",
    )
    return _with_distinct_id_count(metrics, book).selectExpr(
        f"stack({len(assertions)}, {stack_args}) AS (check_name, status, observed)"
    )


def _with_distinct_id_count(metrics: DataFrame, book: DataFrame) -> DataFrame:
    distinct_id_count = book.select("id").distinct().agg(F.count("*")).scalar()
    return metrics.select("*", distinct_id_count.alias("_distinct_ids"))


def _run_suite(
    raw: DataFrame, rules: Sequence[ColumnRule], severities: Mapping[str, str]
) -> DataFrame:
    missing = find_missing_columns(raw, LOAN_COLUMNS)
    aligned = with_sql_columns(
        raw, {name: f"CAST(NULL AS {LOAN_TYPES[name]})" for name in missing}
    )
    book = clean_book(aligned.withColumn("_raw_term", F.col("term")))
    all_checks = _build_checks(rules, missing)
    checks = {name: all_checks[name] for name in severities}

    def build_case_sql(texts: Mapping[str, str]) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN {text_sql(text)}" for name, text in texts.items()
        )
        return f"CASE check_name {cases} END"

    templates = {
        name: f"{check.message} Expected: {check.expected}."
        for name, check in checks.items()
    }
    substitutions = {
        "observed": "coalesce(format_number(observed, '#,##0.##'), 'no')",
        "detail": "coalesce(nullif(detail, ''), 'none')",
        **{name: f"coalesce(_unknown.{name}, '')" for name in _DOMAIN_COLUMNS},
    }
    message_sql = build_case_sql(templates)
    for placeholder, sql in substitutions.items():
        message_sql = f"replace({message_sql}, '{{{placeholder}}}', {sql})"
    observed_sql = "observed - if(check_name = 'unique_loan_ids', _distinct_ids, 0)"
    is_constant_check = "check_name = 'constant_columns_profiling'"
    metric_overrides = {
        "observed": F.expr(f"if({is_constant_check}, size(_constant), {observed_sql})"),
        "detail": F.expr(
            f"if({is_constant_check}, array_join(_constant, ', '), detail)"
        ),
    }
    return (
        _with_distinct_id_count(book.agg(_stack_check_metrics(checks)), book)
        .withColumn("_unknown", _unknown_values(book, rules))
        .withColumn("_constant", _constant_columns(aligned))
        .withColumns(metric_overrides)
        .selectExpr(
            "check_name",
            f"{build_case_sql(severities)} AS severity",
            f"if({_passes_sql(checks)}, 'PASS', 'FAIL') AS status",
            "observed",
            f"{message_sql} AS message",
        )
    )


def _stack_check_metrics(checks: Mapping[str, Check]) -> Column:
    stack_args = ", ".join(
        f"'{name}', double({check.observed}), string({check.detail})"
        for name, check in checks.items()
    )
    return F.expr(
        f"stack({len(checks)}, {stack_args}) AS (check_name, observed, detail)"
    )


def _passes_sql(checks: Mapping[str, Check]) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {check.passes}" for name, check in checks.items()
    )
    return f"CASE check_name {cases} END"


def _constant_columns(raw: DataFrame) -> Column:
    """Build a scalar subquery listing source columns with fewer than two distinct cleaned values.

    Strings and dates are cleaned once per distinct raw string. Cleaning all columns row by row
    makes Spark generate a method too large for the JVM to compile, which runs many times slower.
    """
    source_types = dict(raw.dtypes)
    columns_by_type = defaultdict(list)
    for name in LOAN_COLUMNS:
        columns_by_type[source_types[name], LOAN_TYPES[name]].append(name)

    def find_non_constant(source_type: str, target_type: str) -> DataFrame:
        names = columns_by_type[source_type, target_type]
        values = raw.select(unpivot_columns(names, "position", "value", source_type))
        values = values.distinct() if source_type == "string" else values
        # Without the count, Catalyst would optimize away the distinct as redundant for min and max.
        return (
            clean_columns(values, {"value": target_type})
            .groupBy("position")
            .agg(F.expr("count(value) > 1 AND min(value) != max(value) AS varies"))
            .filter("varies")
            .select(column_name_at(names, "position").alias("name"))
        )

    non_constant = reduce(
        DataFrame.unionByName, (find_non_constant(*types) for types in columns_by_type)
    )
    return non_constant.agg(
        F.array_except(F.lit(list(LOAN_COLUMNS)), F.collect_list("name"))
    ).scalar()


def _unknown_values(book: DataFrame, rules: Sequence[ColumnRule]) -> Column:
    """Build a scalar subquery listing the out-of-domain values per column, most frequent first."""
    stack_args = ", ".join(
        f"'{name}', if({rule_for(rules, name).outside_domain_sql(name)}, {name}, NULL)"
        for name in _DOMAIN_COLUMNS
    )
    frequency_window = Window.partitionBy("name").orderBy(F.desc("count"), "value")
    label_sql = (
        f"""if(place > {MAX_REPORTED_VALUES}, 'and more', concat('"', value, '"'))"""
    )
    listagg_exprs = (
        f"listagg(if(name = '{name}', {label_sql}, NULL), ', ') WITHIN GROUP (ORDER BY place) {name}"
        for name in _DOMAIN_COLUMNS
    )
    return (
        book.selectExpr(f"stack({len(_DOMAIN_COLUMNS)}, {stack_args}) AS (name, value)")
        .filter("value IS NOT NULL")
        .groupBy("name", "value")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= MAX_REPORTED_VALUES + 1)
        .agg(F.struct(*map(F.expr, listagg_exprs)))
        .scalar()
    )


def _build_checks(
    rules: Sequence[ColumnRule], missing: Sequence[str] = ()
) -> dict[str, Check]:
    predicates = violation_predicates(rules)

    def build_domain_check(check_name: str) -> Check:
        expected = "; ".join(
            _describe_domain(rule_for(rules, name)) for name in predicates[check_name]
        )
        return _build_invalid_value_check(
            predicates[check_name], "are outside their domain", expected, "' ({{{0}}})'"
        )

    funded_sql, received_sql = (
        f"coalesce(sum({name}) FILTER (WHERE {IS_CHARGED_OFF_SQL}), 0)"
        for name in ("loan_amount", "total_payment")
    )
    issue_range_sql = "concat(min(issue_date), ' to ', max(issue_date))"
    return {
        "schema_columns_present": Check(
            str(len(missing)),
            "Missing source columns: {detail}.",
            f"all {len(LOAN_COLUMNS)} source columns",
            text_sql(", ".join(missing)),
        ),
        "unique_loan_ids": Check(
            "count(*)",
            "{observed} rows repeat the id of another row.",
            "each id on 1 row only",
        ),
        "kpi_columns_completeness": _build_invalid_value_check(
            predicates["kpi_columns_completeness"],
            "that feed KPIs are null",
            f"0 null or unreadable cells in {', '.join(KPI_COLUMNS)}",
        ),
        **{check_name: build_domain_check(check_name) for check_name in _DOMAIN_CHECKS},
        "rate_fractional_units": _build_invalid_value_check(
            predicates["rate_fractional_units"],
            "look like percentages instead of fractions",
            f"{' and '.join(FRACTION_COLUMNS)} of at most {MAX_FRACTION}",
            "' (up to ', max({0}), ')'",
        ),
        "non_negative_amounts": _build_invalid_value_check(
            predicates["non_negative_amounts"],
            "hold a negative amount",
            f"{', '.join(MONEY_COLUMNS)} of at least 0",
        ),
        "charged_off_partial_recovery": Check(
            f"if({funded_sql} > 0, try_divide(100D * {received_sql}, {funded_sql}), 0)",
            "total_payment is {observed}% of loan_amount on {detail} charged-off loans.",
            "charged-off loans, if any, to return more than 0% and less than 100% of their funding",
            f"count_if({IS_CHARGED_OFF_SQL})",
            "observed > 0 AND observed < 100 OR detail = '0'",
        ),
        "payment_date_chronology": Check(
            f"count_if({PAYMENT_GAP_SQL} < 0)",
            "{observed} loans have a last_payment_date before their issue_date.",
            "0 payments before the day of issue",
        ),
        "repayment_duration_plausibility": Check(
            f"100D * count_if({_IS_PAID_OFF_EARLY}) / greatest(count_if({_IS_PAID_OFF}), 1)",
            "{observed}% of paid-off loans have a last_payment_date within a year of issue_date.",
            f"under {MAX_EARLY_PAYOFF_PCT}% of paid-off loans to end within 365 days",
            passes=f"observed < {MAX_EARLY_PAYOFF_PCT}",
        ),
        "constant_columns_profiling": Check(
            "0",
            "Columns without two different values: {detail}.",
            "at least 2 different values in every source column",
        ),
        "emp_title_missingness": Check(
            "count_if(emp_title IS NULL)",
            "{observed} loans have no emp_title.",
            "0 loans without an employer",
        ),
        "issue_date_freshness": Check(
            "datediff(max(issue_date), min(issue_date))",
            "issue_date spans {observed} days: {detail}.",
            "at least 1 readable issue_date",
            issue_range_sql,
            "observed IS NOT NULL",
        ),
        "single_issue_year": Check(
            "year(max(issue_date)) - year(min(issue_date)) + 1",
            "issue_date spans {observed} calendar years: {detail}.",
            "exactly 1 issue year",
            issue_range_sql,
            "observed = 1",
        ),
        "term_trimmed": _build_invalid_value_check(
            {"term": "_raw_term != term"},
            "came padded",
            "no white space around any term",
        ),
    }


def _describe_domain(rule: ColumnRule) -> str:
    if rule.allowed_values is None:
        return f"any {rule.column_name}"
    allowed = ", ".join(
        f'"{value}"' for value in rule.allowed_values if value is not None
    )
    return (
        f"{rule.column_name} among {allowed}" if allowed else f"no {rule.column_name}"
    )


def _build_invalid_value_check(
    predicates: Mapping[str, str], reason: str, expected: str, suffix_sql: str = "''"
) -> Check:
    """Build a check that counts the values matching their column's violation predicate.

    ``suffix_sql`` is a SQL template appended to each column's detail; ``{0}`` is the column name.
    """
    detail_exprs = [
        f"concat(nullif(count_if({predicate}), 0), ' in {name}', {suffix_sql.format(name)})"
        for name, predicate in predicates.items()
    ]
    observed = " + ".join(f"count_if({predicate})" for predicate in predicates.values())
    return Check(
        observed,
        f"{{observed}} cells {reason}: {{detail}}.",
        expected,
        _concat_sql(detail_exprs),
    )


def _concat_sql(expressions: Sequence[str]) -> str:
    return f"concat_ws(', ', {', '.join(expressions)})"
