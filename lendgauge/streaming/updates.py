"""Streaming jobs for loan servicing updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.operators.cleaning import clean_updates
from lendgauge.operators.servicing import latest_loan_state
from lendgauge.schema import UPDATE_TYPES
from lendgauge.sources.incremental import (
    DeduplicatedLog,
    UpsertTable,
    SnapshotTable,
    get_schema_ddl,
)
from lendgauge.sources.output import Destination, Output
from lendgauge.sources.tables import Data
from lendgauge.streaming.runner import (
    DEFAULT_TRIGGER,
    ROCKSDB_STATE_CONF,
    TriggerConfig,
    read_stream,
    materialize_state,
    run_stream,
)

LATE_AFTER_HOURS = 24

_COUNTS_SCHEMA = (
    "effective_date date, loan_status string,"
    " updates bigint, late_updates bigint, max_delay_seconds bigint"
)


def stream_latest_loan_state(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``loan_state``, with one row holding the latest state of each serviced loan.

    State size is constant per loan, and each batch upserts only the loans it updated.
    """
    output = Output.of(spark, out)
    state = latest_loan_state(_read_update_stream(spark, data, pace))
    table = UpsertTable(
        spark, output.path("loan_state"), get_schema_ddl(state), "loan_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.last_batch:
            materialize_state(batch_df)
        table.upsert(batch_id, batch_df)

    run_stream(
        state,
        output.path("loan_state_checkpoint"),
        process_batch,
        pace,
        "update",
        ROCKSDB_STATE_CONF,
    )
    return table.read()


def stream_daily_status_counts(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``daily_status_counts``: total and late updates per effective date and status.

    Redelivered updates are deduplicated against the ``status_postings`` table rather than in
    streaming state, which would either have to evict old updates or grow without bound.
    """
    output = Output.of(spark, out)
    delay_expr = "received_at - effective_at"
    status_updates = (
        _read_update_stream(spark, data, pace)
        .filter("loan_status IS NOT NULL")
        .selectExpr(
            "update_id",
            "to_date(effective_at) AS effective_date",
            "loan_status",
            f"{delay_expr} > INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late",
            f"bigint(floor(CAST({delay_expr} AS DECIMAL(24, 6)))) AS delay_seconds",
        )
    )
    dedup_log = DeduplicatedLog(
        spark,
        output.path("status_postings"),
        get_schema_ddl(status_updates),
        "update_id",
    )
    counts = SnapshotTable(spark, output.path("daily_status_counts"), _COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dedup_log.append_unseen(batch_id, batch_df)
        counts.append(
            batch_id, _merge_status_counts(counts.current(), dedup_log.read([batch_id]))
        )

    run_stream(
        status_updates, output.path("daily_status_checkpoint"), process_batch, pace
    )
    return counts.current()


def _read_update_stream(
    spark: SparkSession, data: Data, pace: TriggerConfig
) -> DataFrame:
    return clean_updates(read_stream(spark, data, "loan_updates", UPDATE_TYPES, pace))


def _merge_status_counts(counts: DataFrame, status_updates: DataFrame) -> DataFrame:
    new_counts = status_updates.selectExpr(
        "effective_date",
        "loan_status",
        "1L AS updates",
        "bigint(is_late) AS late_updates",
        "delay_seconds AS max_delay_seconds",
    )
    return (
        counts.unionByName(new_counts)
        .groupBy("effective_date", "loan_status")
        .agg(
            F.sum("updates").alias("updates"),
            F.sum("late_updates").alias("late_updates"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
        )
    )
