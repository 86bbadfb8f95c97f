"""Encode word n-grams as columns of word ids and partition them into evenly sized shards.

The columns hold the context in reverse order, then the last word. The first column is thus the
second-to-last word, the *pivot*, and dropping trailing context columns gives the shorter suffixes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from lendgauge.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    split_words,
)
from lendgauge.llm.packed_rows import pack_rows

# No word has the id HASHED. In tables indexed by short id, it is the slot for all hashed words.
HASHED, BEGIN, END = 0, 1, 2
RESERVED_IDS = 3


def tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words, trimmed of ``.,;:``, and the index of each word's text."""
    words, text_indices = split_words(pc.utf8_lower(texts))
    return pc.ascii_trim(words, ".,;:"), text_indices


class NgramCoder:
    """Encodes texts as n-grams of a fixed ``order``, with a separate id for each word.

    The ``common_words`` get the ids below ``short_ids``, which pack into few bytes. The id of any
    other word is its 63-bit hash, so no task needs the whole vocabulary.
    """

    def __init__(self, common_words: Sequence[str], order: int):
        if order < 2:
            raise ValueError("the order must be at least 2")
        self.order = order
        self.short_ids = len(common_words) + RESERVED_IDS
        self._common = pa.array(common_words, pa.string())

    def ids_of(self, words: pa.Array) -> np.ndarray:
        """Return the id of each word."""
        vocab_indices = pc.index_in(words, self._common).fill_null(-1).to_numpy()
        ids = vocab_indices + np.int64(RESERVED_IDS)
        rare_indices = np.flatnonzero(vocab_indices < 0)
        word_bytes = (
            words.take(rare_indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(rare_indices)
        )
        ids[rare_indices] = (hashes % np.uint64(2**63 - self.short_ids)).astype(
            np.int64
        ) + self.short_ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each word and end token, and the n-gram count per text."""
        words, text_indices = tokenize_words(texts)
        n_words = np.bincount(text_indices, minlength=len(texts))
        ids = np.insert(self.ids_of(words), lengths_to_offsets(n_words)[1:], END)
        ngrams = np.tile(ids, (self.order, 1))
        position = concat_ranges(0, n_words + 1)
        for lag in range(1, self.order):
            ngrams[lag - 1] = np.where(position < lag, BEGIN, np.roll(ids, lag))
        return ngrams, n_words + 1

    def short(self, ids: np.ndarray) -> np.ndarray:
        """Replace hashed ids with ``HASHED``, leaving short ids unchanged."""
        return np.where(ids < self.short_ids, ids, HASHED)


class ShardMap:
    """Range-partitions n-grams into shards by their pivot.

    Each short id gets a key range as wide as its ``occurrences``, and the key space is split into
    shards of ``shard_size``. A frequent pivot thus spans many shards, and the preceding word acts as
    a salt to select one. Hashed words are all rare, so each maps to one key in a shared range.
    """

    _MIXER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, coder: NgramCoder, occurrences: np.ndarray, shard_size: int):
        self._coder = coder
        self._size = shard_size
        self._widths = np.maximum(occurrences, 1)
        offsets = lengths_to_offsets(self._widths)
        self._starts = offsets[:-1]
        self.first = offsets[:-1] // shard_size
        self.last = (offsets[1:] - 1) // shard_size

    def __len__(self) -> int:
        return int(self.last[-1]) + 1

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard that holds all counts needed for each n-gram."""
        pivot = self._coder.short(ngrams[0])
        salt = np.where(pivot == HASHED, ngrams[0], ngrams[1] if len(ngrams) > 2 else 0)
        fraction = (salt.astype(np.uint64) * self._MIXER >> np.uint64(32)) / 2**32
        return (
            self._starts[pivot] + (fraction * self._widths[pivot]).astype(np.int64)
        ) // self._size

    def is_split(self, pivots: np.ndarray) -> np.ndarray:
        """Return whether each pivot spans multiple shards."""
        short_ids = self._coder.short(pivots)
        return (self.first < self.last)[short_ids] & (short_ids != HASHED)


def compute_sort_keys(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return an integer key per row that sorts lexicographically; not comparable across calls."""
    keys = np.zeros(len(columns[0]), np.int64)
    cardinality = 1
    for column in columns:
        ranks, values = pd.factorize(column, sort=True)
        if cardinality * len(values) >= 2**63:
            keys, cardinality = pd.factorize(keys, sort=True)[0], len(keys)
        keys *= len(values)
        keys += ranks
        cardinality *= len(values)
    return keys


def pack_by_shard(
    shard_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[tuple[int, bytes]]:
    """Yield each shard id with its packed rows; input must be sorted by shard, then by columns."""
    for start, end in pairwise([*find_run_starts(shard_ids), len(shard_ids)]):
        yield int(shard_ids[start]), pack_rows(
            [column[start:end] for column in columns]
        )
