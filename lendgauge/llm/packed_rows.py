"""Compact binary serialization of sorted non-negative integer rows, used to reduce shuffle size.

A value is delta-encoded when its row matches the previous row in all preceding columns. The
resulting values are mostly small, and small values take one byte each before compression.
"""

from collections.abc import Iterator, Sequence
from io import BytesIO

import numpy as np
import zstandard

# A prefix byte below this limit is the value itself. Other prefixes identify a range of 256 values.
_DIRECT_VALUE_LIMIT = 128
_NUM_RANGES = 255 - _DIRECT_VALUE_LIMIT


def pack_rows(columns: Sequence[np.ndarray]) -> bytes:
    """Delta-encode and compress rows, which must be sorted lexicographically."""
    planes = list(_encode_byte_planes(np.array([len(columns), len(columns[0])])))
    same_prefix = np.ones(len(columns[0]), bool)
    for column in columns:
        deltas = np.diff(column, prepend=0)
        planes += _encode_byte_planes(np.where(same_prefix, deltas, column))
        same_prefix &= deltas == 0
    # Flush each plane as a separate block so that it gets its own entropy code.
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane) + compressor.flush(flush_mode) for plane in planes
    ]
    return b"".join(blocks) + compressor.flush()


def unpack_rows(packed: bytes) -> list[np.ndarray]:
    """Decode the output of :func:`pack_rows` into the original columns."""
    planes = BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(packed))
    num_columns, num_rows = _decode_byte_planes(planes, 2)
    columns = []
    same_prefix = np.ones(num_rows, bool)
    row_indices = np.arange(num_rows)
    for _ in range(num_columns):
        encoded = _decode_byte_planes(planes, num_rows)
        cumulative = np.cumsum(encoded)
        run_starts = np.maximum.accumulate(np.where(same_prefix, 0, row_indices))
        columns.append(cumulative - (cumulative - encoded)[run_starts])
        same_prefix &= encoded == 0
    return columns


def _encode_byte_planes(values: np.ndarray) -> Iterator[bytes]:
    """Yield prefix bytes and in-range offsets, repeating for values that overflow the last range."""
    while len(values):
        excess = values - _DIRECT_VALUE_LIMIT
        high = excess >> 8
        prefixes = np.where(
            excess < 0, values, _DIRECT_VALUE_LIMIT + np.minimum(high, _NUM_RANGES)
        )
        yield prefixes.astype(np.uint8).tobytes()
        yield excess[excess >= 0].astype(np.uint8).tobytes()
        values = high[high >= _NUM_RANGES] - _NUM_RANGES


def _decode_byte_planes(planes: BytesIO, count: int) -> np.ndarray:
    values = np.frombuffer(planes.read(count), np.uint8).astype(np.int64)
    multibyte_idx = np.flatnonzero(values >= _DIRECT_VALUE_LIMIT)
    if len(multibyte_idx):
        low = np.frombuffer(planes.read(len(multibyte_idx)), np.uint8)
        high = values[multibyte_idx] - _DIRECT_VALUE_LIMIT
        overflow_idx = np.flatnonzero(high == _NUM_RANGES)
        high[overflow_idx] += _decode_byte_planes(planes, len(overflow_idx))
        values[multibyte_idx] = _DIRECT_VALUE_LIMIT + (high << 8) + low
    return values
