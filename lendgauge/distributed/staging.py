"""Checkpointing, staging and size checks for intermediate results in shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from lendgauge.functions.text import quoted

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_COLLECTED_ROWS = 100_000
MAX_CONCURRENT_JOBS = 12
MIN_TASK_ROWS = 125_000

Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lendgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/lendgauge-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` so that an executor failure cannot lose or change its rows."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``frame`` as compressed Parquet and read it back.

    Unlike :func:`materialize`, this allows column pruning and partition pruning on ``by``. Row
    order is not preserved.
    """
    spark = frame.sparkSession
    staging_dir = new_run_dir(spark)
    frame.write.parquet(staging_dir, partitionBy=by, compression="zstd")
    return spark.read.schema(frame.schema).parquet(staging_dir)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files when each query ends instead of waiting for garbage collection."""
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute the aggregate ``metrics`` in the same Spark job."""
    return _persist_with_metrics(materialize, frame, metrics)


def stage_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`stage` and compute the aggregate ``metrics`` in the same Spark job."""
    return _persist_with_metrics(stage, frame, metrics)


def _persist_with_metrics(
    keep: Callable[[DataFrame], DataFrame], frame: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return keep(frame.observe(observation, *metric_exprs)), observation.get


def materialize_with_size(frame: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and return the result with its estimated size in bytes."""
    materialized_df, metrics = materialize_with_metrics(
        frame, size=size_in_bytes(frame)
    )
    return materialized_df, metrics["size"]


def size_in_bytes(frame: DataFrame) -> Column:
    """Return an aggregate estimating the in-memory size of ``frame``; 0 only if it is empty."""
    size_exprs = [f"{8 * (len(frame.columns) + 1)}L"]
    for name, dtype in frame.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({quoted(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(
                f"coalesce(2 * octet_length(CAST({quoted(name)} AS STRING)), 0)"
            )
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def fits_broadcast(size: int) -> bool:
    """Return whether a table of ``size`` bytes is within the broadcast threshold."""
    return size <= MAX_BROADCAST_BYTES


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough."""
    materialized_df, size = materialize_with_size(frame)
    return F.broadcast(materialized_df) if fits_broadcast(size) else materialized_df


def choose_partition_count(spark: SparkSession, rows: int, max_task_rows: int) -> int:
    """Choose a low partition count that avoids tiny or oversized tasks and loads cores evenly."""
    cores = spark.sparkContext.defaultParallelism
    tasks_per_core = rows // (cores * max_task_rows) + 1
    return min(rows // MIN_TASK_ROWS + 1, cores * tasks_per_core)


def collect_small(
    frame: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small config or report table; raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that short ones share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
