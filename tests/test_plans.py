"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest
from pyspark.sql import functions as F

from lendgauge.distributed import quantiles
from lendgauge.distributed.ordering import add_running_sums
from lendgauge.jobs import JOBS
from lendgauge.plans import inputs
from lendgauge.sources.tables import read_loans, read_table
from tests.comparing import rows

_AMOUNT_COLUMNS = {"loan_amount", "total_payment"}
# Jobs that must scan the loans table once, mapped to the columns expected after pruning.
SINGLE_SCAN_COLUMNS = {
    "summary_kpis": {*_AMOUNT_COLUMNS, "issue_date", "int_rate", "dti"},
    "good_bad_loan_kpis": {*_AMOUNT_COLUMNS, "loan_status"},
    "state_concentration": {"address_state", "loan_status", "loan_amount"},
    "term_grade_benchmark": {"term", "grade", "loan_status", "loan_amount"},
    "top_n_concentration": {"address_state", "purpose", "grade", "loan_amount"},
    "stress_test": {*_AMOUNT_COLUMNS, "grade", "loan_status"},
    "daily_volume_alerts": {"issue_date"},
    "expected_loss": {*_AMOUNT_COLUMNS, "term", "grade", "loan_status"},
}
# Multi-step jobs in which only the first step may scan the loans table.
MATERIALIZED_ONCE_QUERIES = (
    "risk_by_category",
    "risk_by_band",
    "risk_by_income_quintile",
    "loan_details",
    "score_applications",
)


@pytest.mark.parametrize("name", SINGLE_SCAN_COLUMNS)
def test_single_pruned_scan_is_aggregated_before_shuffle(
    spark, small_data, capsys, name
):
    JOBS[name](spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {
        column.partition(":")[0] for column in read_schema.split(",")
    } == SINGLE_SCAN_COLUMNS[name]

    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    after_scan = operators[operators.index("Scan") :]
    assert after_scan.index("HashAggregate") < after_scan.index("Exchange")
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators
    )


def track_rows_read(df):
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("name", MATERIALIZED_ONCE_QUERIES)
def test_loans_are_scanned_once_even_when_all_incomes_are_distinct(
    spark, small_data, monkeypatch, name
):
    loans_df = read_loans(spark, small_data).withColumn(
        "annual_income", 50_000 + F.rand(1)
    )
    tracked_df, rows_read = track_rows_read(loans_df)
    monkeypatch.setattr(inputs, "read_loans", lambda *_: tracked_df)
    monkeypatch.setattr(quantiles, "MAX_LISTED_VALUES", 10)
    assert JOBS[name](spark, small_data).collect()
    assert rows_read.value == loans_df.count()


@pytest.mark.usefixtures("as_if_huge")
def test_running_sums_use_one_partition_per_range(spark, capsys):
    add_running_sums(spark.range(100), ["id"], ["id"]).explain()
    plan = capsys.readouterr().out
    streamed_side_plan = plan[: plan.index("BroadcastExchange")]
    assert (
        "Window" in streamed_side_plan
        and "direct_shuffle_partition_id(_range" in streamed_side_plan
    )
    assert "hashpartitioning" not in streamed_side_plan


@pytest.mark.usefixtures("as_if_huge")
def test_feed_reconciliation_uses_single_join_without_aggregating_by_id(
    spark, small_data, capsys
):
    JOBS["feed_reconciliation"](spark, small_data).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"\w+Join ", plan)) == 1
    assert "HashAggregate(keys=[id#" not in plan
