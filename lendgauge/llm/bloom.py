"""Find candidate duplicate keys with a pair of Bloom filters: seen-once and seen-twice.

The filters are blocked: a key sets four bits of one 64-bit word, one in each quarter. Two filter
pairs merge exactly, since a bit was seen twice if either pair saw it twice or both saw it once.
Each task therefore builds a local pair. The pairs are merged slice by slice, so no executor has to
hold a whole filter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.llm.batches import (
    Columns,
    to_list_array,
    map_chunks,
    map_groups,
    find_run_starts,
)

MAX_WORDS_PER_SLICE = 1 << 19
_QUARTER_BIT_OFFSETS = (0, 16, 32, 48)
_FILTER_COLUMNS = ("word", "once", "twice")


def suspected_repeats(
    rows: DataFrame, key: str, count: int, bits_per_key: int = 24
) -> DataFrame:
    """Return all rows with a duplicate ``key``, plus a few false positives.

    ``count`` is the number of input rows. At the default filter size, the false positive rate is
    well under 1%.
    """
    num_words = max(1, count * bits_per_key // 64)
    bit_exprs = (
        f"shiftleft(1L, {offset} + int(shiftright(_bits, {offset}) & 15))"
        for offset in _QUARTER_BIT_OFFSETS
    )
    hashed_df = rows.withColumns(
        {
            "_word": F.pmod(F.xxhash64(key), F.lit(num_words)),
            "_bits": F.xxhash64(F.lit(1), key),
        }
    ).withColumn("_bits", F.expr(" | ".join(bit_exprs)))

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    filter_df = _build_duplicate_filter(
        hashed_df, max(parallelism, -(-num_words // MAX_WORDS_PER_SLICE))
    )
    joined_df = LookupTable(filter_df, "_word").attach_to(hashed_df)
    return joined_df.filter("_bits & _twice = _bits").select(*rows.columns)


def merge(
    word_ids: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge the seen-once and seen-twice bitmasks pairwise until each word id is unique."""
    order = np.argsort(word_ids, kind="stable")
    word_ids, once, twice = word_ids[order], once[order], twice[order]
    while len(run_starts := find_run_starts(word_ids)) < len(word_ids):
        rank = np.arange(len(word_ids)) - np.repeat(
            run_starts, np.diff(run_starts, append=len(word_ids))
        )
        odd_indices = np.flatnonzero(rank % 2)
        twice[odd_indices - 1] |= (
            twice[odd_indices] | once[odd_indices - 1] & once[odd_indices]
        )
        once[odd_indices - 1] |= once[odd_indices]
        word_ids, once, twice = (
            np.delete(values, odd_indices) for values in (word_ids, once, twice)
        )
    return word_ids, once, twice


def _build_duplicate_filter(hashed_df: DataFrame, num_slices: int) -> DataFrame:
    """Build the seen-twice filter, dropping words with an empty quarter, which no key can match."""

    def build_partial_filters(batch: pa.RecordBatch) -> Columns:
        bits = batch["_bits"].to_numpy()
        filters = merge(batch["_word"].to_numpy(), bits, np.zeros_like(bits))
        order = np.argsort(filters[0] % num_slices, kind="stable")
        slice_ids = filters[0][order] % num_slices
        offsets = np.append(find_run_starts(slice_ids), len(order))
        arrays = (to_list_array(values[order], offsets) for values in filters)
        return {
            "slice": slice_ids[offsets[:-1]],
            **dict(zip(_FILTER_COLUMNS, arrays, strict=True)),
        }

    def merge_partial_filters(partials: pa.Table) -> Columns:
        word_ids, _, twice = merge(
            *(
                partials[name].combine_chunks().flatten().to_numpy()
                for name in _FILTER_COLUMNS
            )
        )
        can_match = (
            twice.view(np.uint16).reshape(-1, len(_QUARTER_BIT_OFFSETS)).all(axis=1)
        )
        return {"_word": word_ids[can_match], "_twice": twice[can_match]}

    # Per-task filters are sparse, so only their nonzero words are shuffled.
    schema = "slice bigint, " + ", ".join(
        f"{name} array<bigint>" for name in _FILTER_COLUMNS
    )
    partials_df = map_chunks(
        hashed_df.select("_word", "_bits"), build_partial_filters, schema, sized_by=None
    )
    return map_groups(
        partials_df, ["slice"], merge_partial_filters, "_word bigint, _twice bigint"
    )
