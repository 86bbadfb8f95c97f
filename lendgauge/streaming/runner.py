"""Helpers for reading a table as a stream and running it through a ``foreachBatch`` handler."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendgauge.schema import to_ddl
from lendgauge.sources import files
from lendgauge.sources.tables import Data, DataFolder

# Store state on disk instead of the JVM heap, and checkpoint only each batch's changelog.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger. By default, the job stops after processing available files.

    With ``poll_interval``, such as ``"1 minute"``, the job runs until its query is stopped.
    """

    files_per_batch: int = 1000
    poll_interval: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def read_stream(
    spark: SparkSession,
    data: Data,
    table_name: str,
    column_types: Mapping[str, str],
    trigger: TriggerConfig,
) -> DataFrame:
    """Read an input table as a file stream with the given schema."""
    folder, _, name = files.require_path(
        spark, DataFolder.of(data).table_path(table_name)
    ).rpartition("/")
    # The file source rejects a plain path to one file, but accepts a glob for a file or directory.
    pattern = files.join_path(folder, f"{{{name}}}")
    reader = spark.readStream.schema(to_ddl(column_types)).option(
        "maxFilesPerTrigger", trigger.files_per_batch
    )
    # The default maxFileAge would skip files more than a week older than the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def run_stream(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: TriggerConfig,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run the query to termination. A restart may replay the last batch to ``process_batch``."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch)
    )
    if trigger.poll_interval:
        writer = writer.trigger(processingTime=trigger.poll_interval)
    else:
        writer = writer.trigger(availableNow=True)
    with _temporary_conf_defaults(stream.sparkSession, settings or {}):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def materialize_state(batch_df: DataFrame) -> None:
    """Evaluate a stateful batch whose output is already written, so its state is committed too."""
    batch_df.write.format("noop").mode("append").save()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query copies them on start."""
    defaults = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in defaults:
            spark.conf.unset(key)
