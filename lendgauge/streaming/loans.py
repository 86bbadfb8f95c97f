"""Streaming jobs for raw loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.distributed.staging import run_concurrently
from lendgauge.functions.text import list_sql
from lendgauge.operators.audit import (
    FRACTION_COLUMNS,
    KPI_COLUMNS,
    MAX_FRACTION,
    MONEY_COLUMNS,
)
from lendgauge.operators.cleaning import clean_book, clean_columns, clean_book_with_raw
from lendgauge.operators.rules import split_accepted_rejected, stage_validation_results
from lendgauge.operators.totals import totals_by
from lendgauge.schema import KNOWN_STATUSES, RAW_LOAN_TYPES
from lendgauge.sources.incremental import BatchLog, SnapshotTable, get_schema_ddl
from lendgauge.sources.output import Destination, Output
from lendgauge.sources.tables import Data, DataFolder
from lendgauge.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_stream,
    materialize_state,
    run_stream,
)

# The row-level subset of the audit's blocking checks.
ROW_CHECKS = {
    "incomplete": " OR ".join(f"{column} IS NULL" for column in KPI_COLUMNS),
    "unknown_status": f"loan_status NOT IN ({list_sql(KNOWN_STATUSES)})",
    "wrong_unit": " OR ".join(
        f"{column} > {MAX_FRACTION}" for column in FRACTION_COLUMNS
    ),
    "negative": " OR ".join(f"{column} < 0" for column in MONEY_COLUMNS),
}

_COUNT_COLUMNS = ("loans", *(f"{check}_rows" for check in ROW_CHECKS), "rejected_rows")
_HISTORY_SCHEMA = ", ".join(
    [
        "issue_date date",
        *(f"{column} bigint" for column in _COUNT_COLUMNS),
        "gate_status string",
    ]
)


def stream_monthly_kpis(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``monthly_kpis``, the KPIs aggregated by issue month and loan quality."""
    output = Output.of(spark, out)
    book = clean_book(_read_raw_loan_stream(spark, data, pace))
    monthly_kpis = totals_by(book, "issue_period", "loan_quality").selectExpr(
        "issue_period AS issue_month",
        "loan_quality",
        "loans AS applications",
        "funded_amount",
        "amount_received",
        "avg_interest_rate",
        "avg_dti",
    )
    table = SnapshotTable(
        spark, output.path("monthly_kpis"), get_schema_ddl(monthly_kpis)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch:
            materialize_state(batch_df)
        table.append(batch_id, batch_df)

    run_stream(
        monthly_kpis,
        output.path("monthly_kpis_checkpoint"),
        process_batch,
        pace,
        "complete",
    )
    return table.current()


def stream_quality_gate(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Route loans to ``gate_accepted`` or ``gate_rejected``; update the daily ``gate_history``."""
    output = Output.of(spark, out)
    stream = _read_raw_loan_stream(spark, data, pace)
    accepted_log, rejected_log = (
        BatchLog(spark, output.path(name), get_schema_ddl(df))
        for name, df in zip(
            ("gate_accepted", "gate_rejected"),
            split_accepted_rejected(apply_row_checks(stream)),
            strict=True,
        )
    )
    history_table = SnapshotTable(spark, output.path("gate_history"), _HISTORY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted, rejected = split_accepted_rejected(
            stage_validation_results(apply_row_checks(batch_df))
        )
        run_concurrently(
            spark,
            [
                lambda: accepted_log.append(batch_id, accepted),
                lambda: rejected_log.append(batch_id, rejected),
            ],
        )
        updated_history = _update_gate_history(
            history_table.current(),
            accepted_log.read([batch_id]),
            rejected_log.read([batch_id]),
        )
        history_table.append(batch_id, updated_history)

    run_stream(stream, output.path("gate_checkpoint"), process_batch, pace)
    return history_table.current()


def apply_row_checks(raw_loans: DataFrame) -> DataFrame:
    """Return cleaned loans with the original row in ``_raw`` and failed checks in ``reasons``."""
    failure_exprs = ", ".join(
        f"if({condition}, '{check}', NULL)" for check, condition in ROW_CHECKS.items()
    )
    return clean_book_with_raw(raw_loans).withColumn(
        "reasons", F.expr(f"concat_ws(',', {failure_exprs})")
    )


def _read_raw_loan_stream(
    spark: SparkSession, data: Data, pace: TriggerConfig
) -> DataFrame:
    folder = DataFolder.of(data)
    if folder != DataFolder(folder.root):
        raise ValueError("a stream follows the whole loans table of its data folder")
    return read_stream(spark, folder, "loans", RAW_LOAN_TYPES, pace)


def _update_gate_history(
    history: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Merge one batch into the history, counting the rows that were actually written."""
    accepted_counts = accepted.selectExpr("issue_date", "1L AS loans")
    rejected_counts = clean_columns(rejected, {"issue_date": "date"}).selectExpr(
        "issue_date",
        "1L AS loans",
        "1L AS rejected_rows",
        *(
            f"bigint(find_in_set('{check}', reasons) > 0) AS {check}_rows"
            for check in ROW_CHECKS
        ),
    )
    return (
        history.unionByName(accepted_counts, allowMissingColumns=True)
        .unionByName(rejected_counts, allowMissingColumns=True)
        .groupBy("issue_date")
        .agg(
            *(
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in _COUNT_COLUMNS
            )
        )
        .withColumn("gate_status", F.expr("if(rejected_rows = 0, 'PASSED', 'FAILED')"))
    )
