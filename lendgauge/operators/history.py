"""Loan status history as a Type 2 slowly changing dimension (SCD2)."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.joins import find_hot_keys, is_among
from lendgauge.distributed.ordering import add_row_numbers

HISTORY_SCHEMA = (
    "loan_id bigint, version_no bigint, loan_status string,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


def status_history(updates: DataFrame) -> DataFrame:
    """Build one version per loan status change; ``valid_to`` is exclusive and null if current.

    Ties on ``effective_at`` are resolved by the highest ``update_id``. Most loans use window
    functions. Hot keys, with too many updates for one task, use a join-based path that spreads
    them across partitions to avoid skew.
    """
    status_updates = updates.filter("loan_status IS NOT NULL").select(
        "loan_id", "effective_at", "update_id", "loan_status"
    )
    if hot_keys := list(find_hot_keys(updates, "loan_id")):
        is_hot_key = is_among("loan_id", hot_keys)
        non_skewed_versions = _versions_by_window(status_updates.filter(~is_hot_key))
        versions = non_skewed_versions.unionByName(
            _versions_by_join(status_updates.filter(is_hot_key))
        )
    else:
        versions = _versions_by_window(status_updates)
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def status_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each loan that was valid at ``as_of``."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_unexpired = F.col("is_current") | (F.col("valid_to") > as_of_ts)
    return history.filter((F.col("valid_from") <= as_of_ts) & is_unexpired)


def _versions_by_window(updates: DataFrame) -> DataFrame:
    loan_window = Window.partitionBy("loan_id").orderBy("effective_at", "update_id")
    return (
        updates.withColumn("next_at", F.lead("effective_at").over(loan_window))
        .filter("next_at IS DISTINCT FROM effective_at")
        .withColumn("old_status", F.lag("loan_status").over(loan_window))
        .filter("old_status IS DISTINCT FROM loan_status")
        .select(
            "loan_id",
            F.row_number().over(loan_window).cast("long").alias("version_no"),
            "loan_status",
            F.col("effective_at").alias("valid_from"),
            F.lead("effective_at").over(loan_window).alias("valid_to"),
        )
    )


def _versions_by_join(updates: DataFrame) -> DataFrame:
    """Build versions using distributed row numbers and self-joins in place of lag and lead."""
    deduplicated_df = updates.groupBy("loan_id", "effective_at").agg(
        F.max_by("loan_status", "update_id").alias("loan_status")
    )
    numbered_df = add_row_numbers(deduplicated_df, ["effective_at"], by=["loan_id"])
    predecessors = numbered_df.selectExpr(
        "loan_id", "row_no + 1 AS row_no", "loan_status"
    )
    changes = numbered_df.join(predecessors, predecessors.columns, "anti").select(
        *deduplicated_df.columns
    )
    versions = add_row_numbers(changes, ["effective_at"], by=["loan_id"])
    successors = versions.selectExpr(
        "loan_id", "row_no - 1 AS row_no", "effective_at AS valid_to"
    )
    return versions.join(successors, ["loan_id", "row_no"], "left").selectExpr(
        "loan_id",
        "row_no AS version_no",
        "loan_status",
        "effective_at AS valid_from",
        "valid_to",
    )
