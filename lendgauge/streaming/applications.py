"""Streaming jobs for new loan applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.distributed.staging import materialize
from lendgauge.ml.models import train_default_model
from lendgauge.ml.scoring import with_scores
from lendgauge.operators.cleaning import clean_applications
from lendgauge.operators.drift import stability_index
from lendgauge.operators.totals import totals_by, drop_null_keys
from lendgauge.plans.inputs import load_book, load_raw_book
from lendgauge.schema import APPLICATION_TYPES, to_ddl
from lendgauge.sources.incremental import DeduplicatedLog, SnapshotTable, get_schema_ddl
from lendgauge.sources.output import Destination, Output
from lendgauge.sources.tables import Data
from lendgauge.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    read_stream,
    run_stream,
)

_DEDUP_KEY = "application_id"
_GRADE_MIX_SCHEMA = "week_start date, segment string, loans bigint"
_DRIFT_SCHEMA = "week_start date, applications bigint, psi double, severity string"
_SCORE_TYPES = {
    "application_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "probability": "double",
    "risk_tier": "string",
}


def stream_application_drift(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``weekly_drift``, the drift of each week's grade distribution from the loan book's.

    ``graded_applications`` deduplicates applications across batches, and ``weekly_grades`` holds
    the running counts, so a late-arriving application updates the week it was submitted in.
    """
    output = Output.of(spark, out)
    grade_totals = drop_null_keys(totals_by(load_book(spark, data), "grade"), "grade")
    baseline = materialize(
        grade_totals.selectExpr("date(NULL) AS week_start", "grade AS segment", "loans")
    )
    graded_applications = (
        clean_applications(
            read_stream(spark, data, "loan_applications", APPLICATION_TYPES, pace)
        )
        .filter("grade IS NOT NULL")
        .selectExpr(
            "application_id", "trunc(date(submitted_at), 'week') AS week_start", "grade"
        )
    )
    dedup_log = DeduplicatedLog(
        spark,
        output.path("graded_applications"),
        get_schema_ddl(graded_applications),
        _DEDUP_KEY,
    )
    grade_mix_table = SnapshotTable(
        spark, output.path("weekly_grades"), _GRADE_MIX_SCHEMA
    )
    drift_table = SnapshotTable(spark, output.path("weekly_drift"), _DRIFT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dedup_log.append_unseen(batch_id, batch_df)
        new_counts = dedup_log.read([batch_id]).selectExpr(
            "week_start", "grade AS segment", "1L AS loans"
        )
        grouped = (
            grade_mix_table.current()
            .unionByName(new_counts)
            .groupBy("week_start", "segment")
        )
        grade_mix_table.append(batch_id, grouped.agg(F.sum("loans").alias("loans")))
        drift = stability_index(
            grade_mix_table.current().unionByName(baseline), "week_start"
        )
        drift_table.append(batch_id, drift.withColumnRenamed("loans", "applications"))

    run_stream(
        graded_applications, output.path("weekly_drift_checkpoint"), process_batch, pace
    )
    return drift_table.current()


def stream_score_applications(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each application's score to ``application_scores``, exactly once.

    The first run trains ``scoring_model`` on the loan book; later runs load it, so scores stay
    comparable. Scoring is skipped until the book contains both outcome classes.
    """
    output = Output.of(spark, out)
    score_log = DeduplicatedLog(
        spark, output.path("application_scores"), to_ddl(_SCORE_TYPES), _DEDUP_KEY
    )
    pipeline = output.load_model("scoring_model")
    if pipeline is None:
        model = train_default_model(load_raw_book(spark, data))
        if model is None:
            return score_log.read()
        pipeline = model.pipeline
        output.model("scoring_model", pipeline)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        score_log.append_unseen(
            batch_id, with_scores(pipeline, batch_df).select(*_SCORE_TYPES)
        )

    stream = read_stream(spark, data, "loan_applications", APPLICATION_TYPES, pace)
    run_stream(stream, output.path("scoring_checkpoint"), process_batch, pace)
    return score_log.read()
