"""Crash-safe Parquet tables that are written incrementally in batches.

Data is never overwritten. Each batch attempt writes to a new directory and is committed only once
Spark writes its ``_SUCCESS`` marker, so partial batches are invisible to readers and replayed
batches are skipped. Each table supports a single writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.functions.reshape import create_literal_df
from lendgauge.sources import files
from lendgauge.sources.versions import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS

COMPACT_AFTER_BATCHES = 16
# Number of batches in the smallest sorted run of keys. Existing tables depend on this value.
KEY_RUN_BATCHES = 8
MAX_KEY_RANGES = 200

_COMMITTED_BATCH_PATTERN = re.compile(rf"(.*/batch=(\d+)/attempt=\w+)/{SUCCESS_MARKER}")


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


class BatchLog:
    """An append-only table made of numbered batches."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        """Open the log at ``path``. ``schema`` is optional once a batch has been committed."""
        self.spark, self.path = spark, path
        markers = files.glob_paths(
            spark, files.join_path(path, "batch=*", "attempt=*", SUCCESS_MARKER)
        )
        self.folders = {
            int(match[2]): match[1]
            for match in map(_COMMITTED_BATCH_PATTERN.fullmatch, markers)
        }
        if not (schema or self.folders):
            raise FileNotFoundError(f"no complete batch at {path}")
        self.schema = schema or get_schema_ddl(
            spark.read.parquet(self.folders[self.last_batch])
        )

    @property
    def last_batch(self) -> int:
        """The highest committed batch ID, or -1 if there is none."""
        return max(self.folders, default=-1)

    def batches_after(self, batch_id: int) -> list[int]:
        """Return the committed batch IDs greater than ``batch_id``, in ascending order."""
        return sorted(
            committed_id for committed_id in self.folders if committed_id > batch_id
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if batch_id not in self.folders:
            path = files.join_path(
                self.path, f"batch={batch_id}", f"attempt=a{uuid.uuid4().hex[:12]}"
            )
            rows.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
            self.folders[batch_id] = path

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self.read_numbered(
            self.folders if batch_ids is None else batch_ids
        ).drop("batch")

    def read_numbered(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        paths = [self.folders[batch_id] for batch_id in batch_ids]
        if not paths:
            return create_literal_df(self.spark, [], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).drop("attempt")


class DeduplicatedLog(BatchLog):
    """A batch log that deduplicates rows by integer key against its entire history.

    Keys from older batches are also indexed as sorted runs under ``<path>_keys``. Runs are merged
    LSM-style on a binary-counter schedule, so a lookup opens a few recent batches and O(log n)
    runs. Predicate pushdown limits the scan to row groups that overlap the incoming key ranges.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        super().__init__(spark, path, schema)
        self._key = key
        self._runs = BatchLog(spark, f"{path}_keys", f"{key} bigint")

    def append_unseen(self, batch_id: int, rows: DataFrame) -> None:
        """Write the :meth:`unseen` rows as a batch, unless it is already committed."""
        if batch_id not in self.folders:
            self.append(batch_id, self.unseen(rows))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key and drop those whose key is already in the log."""
        deduped_df = rows.dropDuplicates([self._key])
        if not self.folders:
            return deduped_df
        return deduped_df.join(
            self._seen_keys().filter(self._near_sql(rows)), self._key, "anti"
        )

    def obsolete_folders(self) -> list[str]:
        """Return the paths of key runs merged into larger runs; a retention job may delete them."""
        active_runs = _get_covering_runs(max(self._runs.last_batch, 0))
        return [
            path
            for run_id, path in self._runs.folders.items()
            if run_id not in active_runs
        ]

    def _seen_keys(self) -> DataFrame:
        batch_ids = sorted(self.folders)
        last_run_id = len(batch_ids) // KEY_RUN_BATCHES
        for run_id in range(max(self._runs.last_batch, 0) + 1, last_run_id + 1):
            runs_to_merge = set(_get_covering_runs(run_id - 1)) - set(
                _get_covering_runs(run_id)
            )
            new_batch_ids = batch_ids[
                (run_id - 1) * KEY_RUN_BATCHES : run_id * KEY_RUN_BATCHES
            ]
            self._runs.append(
                run_id, self._keys(runs_to_merge, new_batch_ids).orderBy(self._key)
            )
        return self._keys(
            _get_covering_runs(last_run_id), batch_ids[last_run_id * KEY_RUN_BATCHES :]
        )

    def _keys(self, run_ids: Iterable[int], batch_ids: Iterable[int]) -> DataFrame:
        return self._runs.read(run_ids).union(self.read(batch_ids).select(self._key))

    def _near_sql(self, rows: DataFrame) -> str:
        """Build a predicate of at most ``MAX_KEY_RANGES`` ranges covering all keys in ``rows``."""
        key = self._key
        for shift_bits in range(16, 64, 8):
            buckets = rows.filter(F.isnotnull(key)).groupBy(
                F.shiftright(key, shift_bits)
            )
            ranges = buckets.agg(F.min(key), F.max(key)).take(MAX_KEY_RANGES + 1)
            if len(ranges) <= MAX_KEY_RANGES:
                predicates = (
                    f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in ranges
                )
                return " OR ".join(predicates) or "false"
        return "true"


def _get_covering_runs(run_id: int) -> list[int]:
    """Return the IDs of the runs that cover all keys through ``run_id``, one per set bit."""
    return [
        run_id >> bit << bit for bit in range(run_id.bit_length()) if run_id >> bit & 1
    ]


class SnapshotTable(BatchLog):
    """A table in which every batch is a full snapshot."""

    def current(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.read([self.last_batch] if self.folders else [])

    def obsolete_folders(self) -> list[str]:
        """Return the paths of superseded snapshots; a retention job may delete them."""
        return [
            path
            for batch_id, path in self.folders.items()
            if batch_id < self.last_batch
        ]


class MergeOnReadTable:
    """A large table stored as a base snapshot plus a log of subsequent changes.

    Each batch writes only its changes, which ``overlay`` merges into the snapshot at read time. The
    table is compacted into a new snapshot every ``COMPACT_AFTER_BATCHES`` batches for cheap reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        change_schema: str,
        overlay: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        """``overlay`` takes the snapshot and all later changes, which have a ``batch`` column."""
        self._copies = SnapshotTable(spark, files.join_path(path, "full"), schema)
        self._changes = BatchLog(spark, files.join_path(path, "changes"), change_schema)
        self._overlay = overlay

    @property
    def last_batch(self) -> int:
        """The ID of the last applied batch, or -1 if there is none."""
        return max(self._copies.last_batch, self._changes.last_batch)

    def create(self, batch_id: int, rows: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if self.last_batch < 0:
            self._copies.append(batch_id, rows)

    def merge(self, batch_id: int, changes_df: DataFrame) -> None:
        """Apply a batch of changes, unless it has already been applied."""
        if batch_id > self.last_batch:
            self._changes.append(batch_id, changes_df)
            if (
                len(self._changes.batches_after(self._copies.last_batch))
                >= COMPACT_AFTER_BATCHES
            ):
                self.compact()

    def last_copy(self) -> DataFrame:
        """Read the latest snapshot without later changes; sufficient for immutable columns."""
        return self._copies.current()

    def read(self) -> DataFrame:
        """Read the latest snapshot with all later changes applied."""
        if pending_batches := self._changes.batches_after(self._copies.last_batch):
            return self._overlay(
                self.last_copy(), self._changes.read_numbered(pending_batches)
            )
        return self.last_copy()

    def compact(self) -> None:
        """Write the current table state as a new Parquet snapshot under ``full``."""
        if self.last_batch > self._copies.last_batch:
            self._copies.append(self.last_batch, self.read())

    def obsolete_folders(self) -> list[str]:
        """Return the paths superseded by the latest snapshot; a retention job may delete them."""
        snapshot_id = self._copies.last_batch
        compacted_paths = [
            path
            for batch_id, path in self._changes.folders.items()
            if batch_id <= snapshot_id
        ]
        return self._copies.obsolete_folders() + compacted_paths


class UpsertTable(MergeOnReadTable):
    """A merge-on-read table in which each batch replaces all rows for the keys it contains."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: str, unique: bool = True
    ):
        """``unique=False`` allows multiple rows per key and guards against key skew."""
        super().__init__(spark, path, schema, schema, self._replace)
        self._key, self._unique = key, unique

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert ``rows`` by key, unless this batch has already been applied."""
        self.create(batch_id, rows)
        self.merge(batch_id, rows)

    def _replace(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_batch_df = changes_df.groupBy(self._key).agg(
            F.max("batch").alias("_newest")
        )
        combined_df = snapshot_df.unionByName(changes_df, allowMissingColumns=True)
        if self._unique:
            combined_df = combined_df.join(latest_batch_df, self._key, "left")
        else:
            combined_df = LookupTable(latest_batch_df, self._key).attach_to(
                combined_df, "left"
            )
        return combined_df.filter("batch <=> _newest").select(*snapshot_df.columns)
