"""Helpers for processing size-bounded Arrow batches as flat arrays with offsets."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 2 << 20

Columns = Mapping[str, Any]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    keep: Sequence[str] = (),
    sized_by: str | None = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows with about ``chunk_bytes`` in the ``sized_by`` column.

    Rows are never split. The output has the input columns listed in ``keep``, followed by the
    columns of ``schema``. The ``keep`` columns pass through unless ``func`` also returns them.
    """
    passthrough_fields = [StructField(name, df.schema[name].dataType) for name in keep]
    output_schema = StructType([*passthrough_fields, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, sized_by, chunk_bytes):
                columns = {name: chunk[name] for name in keep} | dict(func(chunk))
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = arrow_layout(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def arrow_layout(schema: str) -> pa.Schema:
    """Convert a DDL ``schema`` string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _split_batch(
    batch: pa.RecordBatch, column: str | None, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    split_indices = []
    if column:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        split_indices = find_run_starts(cumulative_bytes // chunk_bytes)[1:].tolist()
    for start, end in pairwise([0, *split_indices, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` on ASCII whitespace and return the words and their source row indices."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_word),
        pc.list_parent_indices(parts).filter(is_word).to_numpy(),
    )
