"""Data quality and profiling jobs to run on the loan book before publishing."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.distributed.staging import materialize, run_concurrently
from lendgauge.operators import (
    alerts,
    audit,
    documents,
    estimates,
    profile,
    reconciliation,
    rules,
)
from lendgauge.operators.offenders import find_invalid_values
from lendgauge.plans.inputs import load_book, load_raw_book, load_rules, load_updates
from lendgauge.sources.incremental import BatchLog, get_schema_ddl
from lendgauge.sources.output import Destination, Output
from lendgauge.sources.tables import Data

QUALITY_DOCUMENT = "data_quality_report"
BACKFILL_MONTHS = 2


def quality_audit(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Run the thirteen quality checks and write the results and quality gate status as JSON."""
    checks = materialize(
        audit.quality_audit(load_raw_book(spark, data), load_rules(spark, data))
    )
    Output.of(spark, out).json(QUALITY_DOCUMENT, documents.quality_document(checks))
    return checks


def audit_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Return one row with failure counts by severity and the quality gate status."""
    checks = audit.quality_audit(load_raw_book(spark, data), load_rules(spark, data))
    return audit.audit_summary(checks)


def audit_invalid_values(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Return values that fail blocking checks; write check criteria to ``audit_expectations``."""
    column_rules = load_rules(spark, data)
    Output.of(spark, out).table(
        "audit_expectations", audit.audit_expectations(spark, column_rules)
    )
    return find_invalid_values(load_raw_book(spark, data), column_rules)


def audit_history(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    backfill_months: int | None = None,
) -> DataFrame:
    """Append this run's check results to ``audit_runs`` and classify failures as new or ongoing.

    First audits ``backfill_months`` earlier month-end snapshots, each holding the loans issued by
    that date. The default is 0, or 2 without ``out``, as there are then no prior runs to compare.
    """
    raw_loans = load_raw_book(spark, data)
    column_rules = load_rules(spark, data)
    if backfill_months is None:
        backfill_months = 0 if out else BACKFILL_MONTHS

    def run_audit(book: DataFrame) -> DataFrame:
        checks = audit.quality_audit(book, column_rules)
        return materialize(checks.withColumn("checked_at", F.current_timestamp()))

    snapshots = (
        audit.get_monthly_snapshots(raw_loans, backfill_months)
        if backfill_months
        else []
    )
    audit_results = run_concurrently(
        spark, [partial(run_audit, book) for book in (*snapshots, raw_loans)]
    )
    audit_log = BatchLog(
        spark,
        Output.of(spark, out).path("audit_runs"),
        get_schema_ddl(audit_results[0]),
    )
    for checks in audit_results:
        audit_log.append(audit_log.last_batch + 1, checks)
    history_df = audit_log.read_numbered(audit_log.folders).withColumnRenamed(
        "batch", "run_no"
    )
    return alerts.check_trends(history_df)


def validation_suite(spark: SparkSession, data: Data) -> DataFrame:
    """Validate a single-year dashboard's assumptions, marking each PASS, FAIL, WARN or INFO."""
    return audit.validation_suite(load_raw_book(spark, data))


def load_assertions(
    spark: SparkSession, data: Data, expected_rows: int | None = None
) -> DataFrame:
    """Evaluate the strict post-load assertions, including checks for misparsed dates."""
    return audit.load_assertions(load_raw_book(spark, data), expected_rows)


def book_fingerprint(
    spark: SparkSession,
    data: Data,
    expected_rows: int | None = None,
    expected_funded: int | None = None,
    expected_received: int | None = None,
) -> DataFrame:
    """Return the counts and control totals that identify this copy of the loan book."""
    raw_loans = load_raw_book(spark, data)
    return profile.book_fingerprint(
        raw_loans, expected_rows, expected_funded, expected_received
    )


def schema_rule_violations(spark: SparkSession, data: Data) -> DataFrame:
    """Count violations of each configured null, range and allowed-value rule."""
    return rules.rule_violations(load_book(spark, data), load_rules(spark, data))


def slicer_value_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Return value counts for the slicer columns, flagging values outside the allowed set."""
    return rules.value_counts(load_book(spark, data), load_rules(spark, data))


def duplicate_loan_ids(spark: SparkSession, data: Data) -> DataFrame:
    """Return duplicate loan IDs and the amounts double-counted as a result."""
    return profile.duplicate_loan_ids(load_raw_book(spark, data))


def post_load_sanity_check(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize the row count, statuses and issue date range after a load."""
    return profile.post_load_summary(load_book(spark, data))


def null_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count the nulls in each source column."""
    return profile.null_counts(load_book(spark, data))


def numeric_ranges(spark: SparkSession, data: Data) -> DataFrame:
    """Compute count, mean, standard deviation, min and max of the numeric measures in one scan."""
    return profile.numeric_ranges(load_book(spark, data))


def breakdown_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile each chart with the headline totals, reporting the loans and amounts it omits."""
    return reconciliation.breakdown_coverage(load_book(spark, data))


def feed_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile the loan book with the servicing feed, reporting mismatches and unmatched loans."""
    return reconciliation.feed_reconciliation(
        load_book(spark, data), load_updates(spark, data)
    )


def profile_columns(spark: SparkSession, data: Data) -> DataFrame:
    """Return the type, null count, exact distinct count and range of each cleaned loan column."""
    return profile.profile_columns(load_book(spark, data))


def describe_numeric(spark: SparkSession, data: Data) -> DataFrame:
    """Return count, mean, standard deviation, range and exact quartiles of the numeric measures."""
    return profile.describe_numeric(load_book(spark, data))


def payment_gap_stats(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize underpaid loans and days from issue to last payment by status and term."""
    return profile.payment_gap_stats(load_book(spark, data))


def approx_distinct_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Return exact null counts and approximate distinct counts by issue year and overall."""
    return estimates.approx_distinct_profile(load_book(spark, data))


def approx_income_quintiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return the default rate by income quintile, using approximate quintile boundaries."""
    return estimates.approx_income_quintiles(load_book(spark, data))


def approx_state_quartiles(spark: SparkSession, data: Data) -> DataFrame:
    """Return approximate quartiles of income, loan amount, installment and DTI by state."""
    return estimates.approx_quartiles(load_book(spark, data), "address_state")
