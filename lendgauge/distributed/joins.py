"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.staging import fits_broadcast, materialize_with_size

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on null-safe equality (null matches null), keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def find_hot_keys(rows: DataFrame, key: str) -> dict[int, int]:
    """Return row counts for the most frequent integer keys that are too large for one task.

    An omitted key has either few rows or less than ``1 / MAX_HOT_KEYS`` of all rows. Hot keys
    only affect how work is distributed, never which rows appear in a result.
    """
    hot_key_counts = (
        rows.groupBy(key)
        .count()
        .filter((F.col("count") > HOT_KEY_ROWS) & F.col(key).isNotNull())
        .orderBy(F.desc("count"), key)
    )
    return dict(hot_key_counts.take(MAX_HOT_KEYS))


def is_among(key: str, values: Sequence[int]) -> Column:
    """Return whether an integer key is in ``values``; false for null."""
    values_sql = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"coalesce({key} IN ({values_sql}), false)")


class LookupTable:
    """A lookup table with one row per join key, for many-to-one joins.

    The table is materialized once and its size is measured. A small table is broadcast. A large
    one uses a shuffle join, salting the other side's hot keys to spread them across tasks. Null
    keys match only if ``nulls_match`` is set.
    """

    def __init__(self, table: DataFrame, *keys: str, nulls_match: bool = False):
        self.table, size = materialize_with_size(table)
        self.keys = list(keys)
        self.is_empty = size == 0
        self._is_small = fits_broadcast(size)
        self._nulls_match = nulls_match

    def attach_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to this table; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``."""
        if self._is_small:
            return self._join(rows, F.broadcast(self.table), self.keys, how)
        hash_sql, hot_counts = self._hot_hashes(rows)
        if not hot_counts:
            return self._join(rows, self.table, self.keys, how)
        salt_factor = min(MAX_SALTS, max(hot_counts.values()) // HOT_KEY_ROWS + 1)
        num_salts = F.when(is_among(hash_sql, list(hot_counts)), salt_factor).otherwise(
            1
        )
        # Salt by input partition ID: it separates even identical rows and is stable across retries.
        salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return self._join(salted_df, replicated_df, [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def pair_with(self, rows: DataFrame) -> DataFrame:
        """Full outer join ``rows`` to this table. Null keys never match.

        Salting would emit replicated lookup rows as unmatched. Instead, the few lookup rows with
        hot keys are broadcast, so the matching input rows need no shuffle.
        """
        hash_sql, hot_counts = self._hot_hashes(rows)
        if not hot_counts:
            return rows.join(self.table, self.keys, "full")
        is_hot = is_among(hash_sql, list(hot_counts))
        hot_rows = rows.filter(is_hot)
        hot_lookup = self.table.filter(is_hot)
        hot_joined = hot_rows.join(F.broadcast(hot_lookup), self.keys, "left")
        unmatched_lookup = hot_lookup.join(
            hot_rows.select(self.keys).distinct(), self.keys, "anti"
        )
        remaining_lookup = self.table.filter(~is_hot).unionByName(unmatched_lookup)
        return (
            rows.filter(~is_hot)
            .join(remaining_lookup, self.keys, "full")
            .unionByName(hot_joined)
        )

    def _hot_hashes(self, rows: DataFrame) -> tuple[str, dict[int, int]]:
        """Return the SQL for the join key hash and its :func:`find_hot_keys` counts in ``rows``."""
        dtypes = dict(self.table.dtypes)
        typed_keys = ", ".join(f"CAST({key} AS {dtypes[key]})" for key in self.keys)
        hash_sql = f"xxhash64({typed_keys})"
        return hash_sql, find_hot_keys(
            rows.selectExpr(f"{hash_sql} AS hashed"), "hashed"
        )

    def _join(
        self, rows: DataFrame, table: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self._nulls_match:
            return join_null_safe(rows, table, keys, how)
        return rows.join(table, keys, how)
