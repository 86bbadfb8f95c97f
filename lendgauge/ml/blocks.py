"""Pack training rows into array blocks so multiple models can share one pass over the data.

Rows are materialized once, as blocks distributed across the cluster. In each pass, tasks stream
their blocks one at a time and Spark sums the partial results. Nothing is cached, and only
model-sized aggregates are collected to the driver.
"""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.staging import MIN_TASK_ROWS, materialize
from lendgauge.ml.features import Preprocessor, TrainingSet

BLOCK_ROWS = 100_000
MAX_TASK_ROWS = 4_000_000

Sums = dict[Hashable, np.ndarray]
Terms = Iterable[tuple[Hashable, np.ndarray]]


class Block(NamedTuple):
    """Loans that have the same ``label`` and belong to the same training ``sets``.

    ``numbers`` has shape (numeric features, loans). ``profiles`` has a row per categorical feature
    and a column per distinct combination of values; ``profile_of`` maps each loan to its column.
    In a binned block, ``numbers`` holds codes and ``bin_of`` maps (set, feature, code) to a bin.
    """

    sets: list[int]
    label: int
    numbers: np.ndarray
    profiles: np.ndarray
    profile_of: np.ndarray
    bin_of: np.ndarray | None = None


class CategoryEncoder:
    """Indexes categorical values across training sets and applies per-set preprocessing to blocks."""

    def __init__(self, sets: Sequence[TrainingSet]):
        self.sets = sets
        self.features = sets[0].preparation.features
        categories_by_set = [train_set.preparation.categories for train_set in sets]
        self.values = {
            name: list(
                dict.fromkeys(
                    value
                    for categories in categories_by_set
                    for value in categories.get(name, [])
                )
            )
            for name in self.features.text
        }
        self._indexes = [
            list(self._own_indexes(train_set.preparation)) for train_set in sets
        ]

    def prepared(self, block: Block, set_no: int) -> Block:
        """Return ``block`` imputed, standardised and category-indexed for the given training set."""
        preprocessor = self.sets[set_no].preparation
        scaled_values = map(
            preprocessor.standardised, self.features.numeric, block.numbers
        )
        return block._replace(
            sets=[set_no],
            numbers=np.array([*scaled_values]),
            profiles=self.profiles(block, set_no),
        )

    def profiles(self, block: Block, set_no: int) -> np.ndarray:
        """Map ``block.profiles`` to the category indices of the given training set."""
        return np.array([*map(np.take, self._indexes[set_no], block.profiles)])

    def blocks(self, rows: pa.Table) -> Iterator[Block]:
        """Group rows by label and training set membership. Missing categories get the last code."""
        codes = np.array(
            [
                pc.index_in(rows[name], pa.array(values, rows[name].type)).fill_null(
                    len(values)
                )
                for name, values in self.values.items()
            ]
        )
        numeric_values = np.array([rows[name] for name in self.features.numeric])
        keys = ["label", *(f"in_{set_no}" for set_no in range(len(self.sets)))]
        groups, group_ids = _find_unique_combinations(
            np.array([rows[name] for name in keys])
        )
        for group_id, (label, *membership) in enumerate(groups.T.tolist()):
            row_indices = np.flatnonzero(group_ids == group_id)
            profiles = _find_unique_combinations(codes.take(row_indices, axis=1))
            yield Block(
                np.flatnonzero(membership).tolist(),
                label,
                numeric_values.take(row_indices, axis=1),
                *profiles,
            )

    def _own_indexes(self, preprocessor: Preprocessor) -> Iterator[np.ndarray]:
        for name, values in self.values.items():
            index_by_value = {
                value: index
                for index, value in enumerate(preprocessor.categories.get(name, []))
            }
            yield np.array(
                [index_by_value.get(value, 0) for value in [*values, None]], np.int32
            )


def pack_blocks(
    examples: DataFrame,
    coding: CategoryEncoder,
    convert: Callable[[Block], Iterable[Block]] | None = None,
) -> DataFrame:
    """Materialize the examples in any training set as blocks, applying ``convert`` if given."""
    membership = {
        f"in_{set_no}": F.coalesce(F.expr(train_set.condition), F.lit(False))
        for set_no, train_set in enumerate(coding.sets)
    }
    numeric_columns = (F.col(name).cast("double") for name in coding.features.numeric)
    categorical_columns = (F.col(name).cast("string") for name in coding.features.text)
    blocks = (
        examples.withColumns(membership)
        .filter(" OR ".join(membership))
        .select("label", *membership, *numeric_columns, *categorical_columns)
        .mapInArrow(partial(_serialize_blocks, coding, convert), "block binary")
    )
    # Each pass pays task startup overhead, so use few partitions, spread evenly across cores.
    n_rows = max(sum(train_set.preparation.label_counts) for train_set in coding.sets)
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = n_rows // (n_cores * MAX_TASK_ROWS) + 1
    return materialize(
        blocks.repartition(min(n_rows // MIN_TASK_ROWS + 1, n_cores * tasks_per_core))
    )


def convert_blocks(
    blocks: DataFrame, convert: Callable[[Block], Iterable[Block]]
) -> DataFrame:
    """Apply ``convert`` to each packed block and materialize the result without repartitioning."""

    def convert_row(row: tuple[bytes]) -> Iterator[tuple[bytes]]:
        for block in convert(Block(*pickle.loads(row[0]))):
            yield (pickle.dumps(tuple(block)),)

    return materialize(blocks.rdd.flatMap(convert_row).toDF(blocks.schema))


def sum_over(blocks: DataFrame, measure: Callable[[Block], Terms]) -> Sums:
    """Apply ``measure`` to each packed block and sum the resulting arrays by key in one pass."""

    def sum_partition(rows: Iterable[tuple[bytes]]) -> list[Sums]:
        unpacked = (Block(*pickle.loads(packed)) for (packed,) in rows)
        return [_accumulate_terms({}, chain.from_iterable(map(measure, unpacked)))]

    return blocks.rdd.mapPartitions(sum_partition).treeReduce(
        lambda a, b: _accumulate_terms(a, b.items())
    )


def _accumulate_terms(sums: Sums, terms: Terms) -> Sums:
    for key, term in terms:
        sums[key] = sums.get(key, 0) + term
    return sums


def _serialize_blocks(
    coding: CategoryEncoder,
    convert: Callable[[Block], Iterable[Block]] | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in chain.from_iterable(map(coding.blocks, _coalesce_batches(batches))):
        for output_block in convert(block) if convert else [block]:
            yield pa.record_batch({"block": [pickle.dumps(tuple(output_block))]})


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _find_unique_combinations(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of ``codes`` and the inverse indices that reconstruct it."""
    inverse = np.zeros(codes.shape[1], np.int64)
    for row in codes:
        pairs = pa.array(inverse * (int(row.max()) + 1) + row)
        inverse = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(inverse.max() + 1, np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return codes.take(unique_indices, axis=1), inverse.astype(
        np.min_scalar_type(inverse.max())
    )
