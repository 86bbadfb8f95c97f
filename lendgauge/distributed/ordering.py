"""Row numbers and running sums over groups of any size.

A window function processes an entire group in one task. This module range-partitions the rows
instead, processes each range independently, and offsets it by the totals of the preceding ranges.
When ordering by a hash or a score, predefined buckets can serve as the ranges. That avoids
sampling the rows and materializing them in sorted order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.joins import join_null_safe
from lendgauge.distributed.staging import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    materialize_with_metrics,
    size_in_bytes,
    choose_partition_count,
)
from lendgauge.functions.numbers import ColumnOrName, null_to_zero

CELL_BITS = 12
MAX_CELL_ROWS = 250_000
MAX_SORTED_ROWS = 500_000


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``row_no``, ordered by ``order_by`` within ``by``, and ``group_rows``."""
    return add_row_numbers_from_positions(
        materialize(sort_with_positions(df, [*by, *order_by])), by
    )


def add_presorted_row_numbers(
    df: DataFrame, run_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number presorted rows like :func:`add_row_numbers`, without shuffling them.

    Rows with the same ``by`` and ``run_col`` values must be contiguous within one partition, and
    ``run_col`` must define the order of those runs. The ``run_col`` column is dropped.
    """
    positioned_df = df.withColumn("_place", F.monotonically_increasing_id())
    return add_row_numbers_from_positions(materialize(positioned_df), by, run_col)


def sort_with_positions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows and add the position columns used by :func:`add_row_numbers_from_positions`."""
    sorted_df = _range_partition(df, order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )


def add_row_numbers_from_positions(
    df: DataFrame, by: Sequence[str] = (), run_col: str = "_range"
) -> DataFrame:
    """Derive row numbers from the materialized output of :func:`sort_with_positions`."""
    group_window = Window.partitionBy(*by)
    offsets = (
        df.groupBy(*by, run_col)
        .agg(F.count("*").alias("rows"), F.max("_place").alias("last_place"))
        .select(
            *by,
            run_col,
            (
                F.sum("rows").over(group_window.orderBy(run_col)) - F.col("last_place")
            ).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    return (
        _join_run_offsets(df, offsets, by, run_col)
        .withColumn("row_no", F.col("_place") + F.col("_shift"))
        .drop(run_col, "_place", "_shift")
    )


def add_running_sums(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum ``running_<value>`` and ``total_<value>`` within ``by``.

    ``order_by`` should uniquely identify a row within its group, and values must not be null.
    """
    ranges_df, metrics = materialize_with_metrics(
        _range_partition(df, [*by, *order_by]).withColumn(
            "_range", F.spark_partition_id()
        ),
        last_range=null_to_zero(F.max("_range")),
    )
    offsets = _compute_range_offsets(ranges_df, F.asc("_range"), value_cols, by).drop(
        "_rows"
    )
    # Checkpointing loses the partitioning, and hashing would put several ranges in one task.
    repartitioned_df = ranges_df.repartitionById(metrics["last_range"] + 1, "_range")
    local_sums = _add_local_running_sums(
        repartitioned_df, [*by, "_range"], order_by, value_cols
    )
    return _apply_range_offsets(
        _join_run_offsets(local_sums, offsets, by, "_range"), value_cols
    )


def add_bucketed_running_sums(
    df: DataFrame,
    cell: Column,
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute :func:`add_running_sums` in one shuffle. ``df`` must be deterministic across reads.

    ``cell`` is a bucket expression with a few thousand distinct values. It must be non-decreasing
    along ``order_by``, or non-increasing if ``descending``. Falls back to range partitioning if a
    bucket is too large for one task.
    """
    bucketed_df = df.withColumn("_range", cell)
    bucket_offsets = _compute_range_offsets(
        bucketed_df, F.desc("_range") if descending else F.asc("_range"), value_cols, by
    )
    offsets, metrics = materialize_with_metrics(
        bucket_offsets,
        rows=null_to_zero(F.sum("_rows")),
        fullest=null_to_zero(F.max("_rows")),
        size=size_in_bytes(bucket_offsets),
    )
    if metrics["fullest"] > MAX_CELL_ROWS or not fits_broadcast(metrics["size"]):
        return add_running_sums(df, order_by, value_cols, by)
    num_partitions = choose_partition_count(
        df.sparkSession, metrics["rows"], MAX_SORTED_ROWS
    )
    keys = ["_range", *by]
    local_sums = _add_local_running_sums(
        bucketed_df.repartition(num_partitions, *keys), keys, order_by, value_cols
    )
    return _apply_range_offsets(
        join_null_safe(local_sums, F.broadcast(offsets.drop("_rows")), keys), value_cols
    )


def _compute_range_offsets(
    df: DataFrame, range_order: Column, value_cols: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the row count, sums of preceding ranges and group totals per group and range."""
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(range_order)
    return (
        df.groupBy(*by, "_range")
        .agg(
            F.count("*").alias("_rows"),
            *(F.sum(name).alias(name) for name in value_cols),
        )
        .select(
            *by,
            "_range",
            "_rows",
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ),
            *(
                (F.sum(name).over(running_window) - F.col(name)).alias(
                    f"_before_{name}"
                )
                for name in value_cols
            ),
        )
    )


def _add_local_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value_cols: Sequence[str],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {f"running_{name}": F.sum(name).over(window) for name in value_cols}
    )


def _apply_range_offsets(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    running_sums = {
        f"running_{name}": F.expr(f"_before_{name} + running_{name}")
        for name in value_cols
    }
    return df.withColumns(running_sums).drop(
        "_range", *(f"_before_{name}" for name in value_cols)
    )


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition by ``order_by``, breaking ties by input partition ID to split hot keys."""
    salted_df = df.withColumn("_source", F.spark_partition_id())
    return salted_df.repartitionByRange(*order_by, "_source").drop("_source")


def _join_run_offsets(
    rows: DataFrame, offsets: DataFrame, by: Sequence[str], run_col: str
) -> DataFrame:
    """Join each run's offsets to its rows.

    Ungrouped offsets have one row per partition and are always broadcast. Grouped offsets can be
    large, so their size is checked first.
    """
    offsets = broadcast_if_small(offsets) if by else F.broadcast(offsets)
    return join_null_safe(rows, offsets, [*by, run_col])
