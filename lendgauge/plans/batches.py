"""Split a backlog into batches by arrival time."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3


def arrival_batches(df: DataFrame, count: int = DEFAULT_BATCHES) -> list[Column]:
    """Return ``received_at`` predicates for up to ``count`` non-empty batches, earliest first.

    Batch sizes are only approximately equal, but every row belongs to exactly one batch.
    """
    if count < 1:
        raise ValueError("the number of batches must be at least 1")
    received_at = F.col("received_at")
    quantiles = F.percentile_approx(
        received_at, [i / count for i in range(count)], 1000
    )
    start_times = df.agg(quantiles.cast("array<string>")).first()[0]
    if not start_times:
        return []
    boundaries = [
        F.lit(start).cast("timestamp_ntz") for start in dict.fromkeys(start_times)
    ][1:]
    start_conditions = [
        F.lit(True),
        *(received_at >= bound for bound in boundaries),
        F.lit(False),
    ]
    return [
        condition & ~next_condition
        for condition, next_condition in pairwise(start_conditions)
    ]
