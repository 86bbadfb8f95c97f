"""Exact quantiles without sorting the values or collecting them in one task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. This module finds each
target rank by iterative histogram refinement instead: count the values per bucket, select the
bucket containing the rank, and split it until its minimum equals its maximum. Only bucket counts
are shuffled. A few million values take two scans, and a trillion take three or four.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.joins import join_null_safe
from lendgauge.distributed.staging import (
    fits_broadcast,
    materialize_with_metrics,
    size_in_bytes,
)
from lendgauge.functions.numbers import null_to_zero
from lendgauge.functions.reshape import explode_literal_rows

BUCKETS_PER_LOG_UNIT = 24
BUCKETS_PER_SPLIT = 4096
MAX_LISTED_VALUES = 250_000

_TARGET_COLUMNS = ("_quantile", "_side", "_weight", "_rank")
# Log-scale buckets about 4% wide; roughly 70,000 of them cover all doubles. Adding 750 makes the
# logarithm of even the smallest double positive.
_LOG_BUCKET_SQL = f"coalesce(signum(_value) * rint((ln(abs(_value)) + 750) * {BUCKETS_PER_LOG_UNIT}), 0)"


def exact_quantiles(
    df: DataFrame,
    value: str,
    quantiles: Mapping[str, Fraction],
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Return one row per group with a column for each named quantile of ``value``.

    For ``n`` sorted values, quantile ``q`` is at zero-based position ``q * (n - 1)``, with linear
    interpolation. Null and NaN are ignored, and groups without values are omitted.
    ``frequency`` names an optional column of frequency weights.
    """
    values_df = (
        df.select(
            *by,
            F.col(value).cast("double").alias("_value"),
            (F.col(frequency) if frequency else F.lit(1)).alias("_times"),
        )
        .filter("_value IS NOT NULL AND NOT isnan(_value)")
        .withColumn("_zone", F.expr(_LOG_BUCKET_SQL))
    )
    is_resolved = F.col("_low") == F.col("_high")
    max_unresolved_count = null_to_zero(F.max(F.when(~is_resolved, F.col("_count"))))
    resolved_dfs = []
    targets = _build_initial_targets(values_df, quantiles, by)
    while True:
        buckets, metrics = materialize_with_metrics(
            targets, size=size_in_bytes(targets), largest_open=max_unresolved_count
        )
        resolved_dfs.append(buckets.filter(is_resolved))
        if metrics["largest_open"] == 0:
            break
        unresolved_df = buckets.filter(~is_resolved)
        can_broadcast = fits_broadcast(metrics["size"])
        targets = _refine_targets(
            values_df,
            F.broadcast(unresolved_df) if can_broadcast else unresolved_df,
            by,
        )
        if metrics["largest_open"] <= MAX_LISTED_VALUES:
            resolved_dfs.append(targets)
            break
    return _interpolate(reduce(DataFrame.unionByName, resolved_dfs), quantiles, by)


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], cell: Column
) -> DataFrame:
    """Compute each bucket's count, min and max, and the count of lower values within ``keys``."""
    buckets = values_df.groupBy(*keys, cell).agg(
        F.sum("_times").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_count = F.sum("_count").over(Window.partitionBy(*keys).orderBy("_low"))
    return buckets.withColumn("_below", cumulative_count - F.col("_count"))


def _select_target_buckets(buckets: DataFrame) -> DataFrame:
    """Select the bucket containing each target rank and make the rank relative to that bucket."""
    return (
        buckets.withColumn("_rank", F.expr("_rank - _below"))
        .filter("_rank >= 0 AND _rank < _count")
        .drop("_below")
    )


def _build_initial_targets(
    values_df: DataFrame, quantiles: Mapping[str, Fraction], by: Sequence[str]
) -> DataFrame:
    """Find the log buckets of the two ranks bracketing each quantile, using integer arithmetic."""
    quantile_bounds = explode_literal_rows(
        (
            {
                "_quantile": name,
                "_side": side,
                "_over": q.numerator,
                "_under": q.denominator,
            }
            for name, q in quantiles.items()
            for side in (0, 1)
        ),
        "_quantile string, _side int, _over bigint, _under bigint",
    )
    last_position = F.sum("_count").over(Window.partitionBy(*by)) - 1
    return _select_target_buckets(
        _build_histogram(values_df, by, F.col("_zone"))
        .withColumn("_last", last_position)
        .select("*", quantile_bounds)
        .selectExpr(
            "*",
            "(_last * _over + _side * (_under - 1)) DIV _under AS _rank",
            "_last * _over % _under / _under AS _weight",
        )
        .drop("_last", "_over", "_under")
    )


def _refine_targets(
    values_df: DataFrame, targets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Split each target bucket into equal-width buckets, or distinct values if small enough."""
    candidates = join_null_safe(values_df, targets, [*by, "_zone"]).filter(
        "_value BETWEEN _low AND _high"
    )
    bucket_expr = F.expr(
        f"if(_count <= {MAX_LISTED_VALUES}, _value,"
        f" rint((_value - _low) / (_high - _low) * {BUCKETS_PER_SPLIT}))"
    )
    buckets = _build_histogram(
        candidates, [*by, "_zone", *_TARGET_COLUMNS], bucket_expr.alias("_cell")
    )
    return _select_target_buckets(buckets).drop("_cell")


def _interpolate(
    targets: DataFrame, quantiles: Mapping[str, Fraction], by: Sequence[str]
) -> DataFrame:
    def build_quantile_expr(name: str) -> Column:
        is_target = F.col("_quantile") == name
        lower = F.min(F.when(is_target, F.col("_low")))
        upper = F.max(F.when(is_target, F.col("_low")))
        weight = F.max(F.when(is_target, F.col("_weight")))
        return (
            F.when(lower == upper, lower)
            .otherwise(lower + (upper - lower) * weight)
            .alias(name)
        )

    return targets.groupBy(*by).agg(*map(build_quantile_expr, quantiles))
