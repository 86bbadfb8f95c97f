"""Canonical length-limited Huffman codes, applied to a chunk of documents at a time."""

from typing import NamedTuple

import numpy as np

from lendgauge.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

# The decoder reads 32 bits from a byte boundary, of which up to 7 precede the code.
MAX_CODE_BITS = 25


class Bitstreams(NamedTuple):
    """One byte-padded bitstream per document, with checkpoints as bit offsets from its start."""

    content: np.ndarray
    content_offsets: np.ndarray
    checkpoints: np.ndarray


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return each id's length in an optimal prefix code limited to ``max_bits``, or 0 if unused.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must suffice for {len(used_ids)} ids and not exceed {MAX_CODE_BITS}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, weights = [], counts[:0]
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        weights = weights[order]

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given ``lengths``, ordered by length and then by token id.

    Bits are written most significant first. Each document is split into blocks of ``block_ids``
    tokens, and each block can be decoded independently from its checkpoint.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        if block_ids < 1:
            raise ValueError("block_ids must be positive")
        self.lengths, self.block_ids = lengths, block_ids
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids_by_code = used_ids[
            np.argsort(lengths[used_ids], kind="stable")
        ].astype("<u4")
        # Number of full-width bit patterns that have each code as a prefix.
        self._patterns = 1 << (
            self._width - lengths[self._ids_by_code].astype(np.int32)
        )

    def block_counts(self, n_tokens: np.ndarray) -> np.ndarray:
        """Return the number of blocks (one checkpoint each) for documents of length ``n_tokens``."""
        return -(-n_tokens // self.block_ids)

    def encode(self, token_ids: np.ndarray, offsets: np.ndarray) -> Bitstreams:
        """Encode the documents in ``token_ids``, delimited by ``offsets``."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids_by_code] = lengths_to_offsets(self._patterns)[:-1]
        n_tokens = np.diff(offsets)
        bit_offsets = lengths_to_offsets(self.lengths[token_ids])
        doc_start_bits = bit_offsets[offsets[:-1]]
        content_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * content_offsets[:-1] - doc_start_bits, n_tokens
        )

        # Codes that start in one 32-bit word always fit within that word and the next.
        shifted_codes = (codes << (64 - self._width))[token_ids] >> (
            bit_positions & 31
        ).view(np.uint64)
        run_starts = find_run_starts(bit_positions >> 5)
        word_pairs = np.bitwise_or.reduceat(shifted_codes, run_starts)
        word_indices = bit_positions[run_starts] >> 5
        words = np.zeros(content_offsets[-1] // 4 + 2, ">u4")
        words[word_indices] = word_pairs >> 32
        words[word_indices + 1] |= word_pairs.astype(np.uint32)

        num_blocks = self.block_counts(n_tokens)
        block_starts = (
            np.repeat(offsets[:-1], num_blocks)
            + concat_ranges(0, num_blocks) * self.block_ids
        )
        checkpoints = bit_offsets[block_starts] - np.repeat(doc_start_bits, num_blocks)
        return Bitstreams(
            words.view(np.uint8)[: content_offsets[-1]], content_offsets, checkpoints
        )

    def decode(self, streams: Bitstreams, n_tokens: np.ndarray) -> np.ndarray:
        """Decode all documents into one flat array of token ids.

        Decoding is vectorized across blocks, with one table lookup per token.
        """
        table_ids = np.resize(
            np.repeat(self._ids_by_code, self._patterns), 1 << self._width
        )
        table_lengths = self.lengths[table_ids]
        num_blocks = self.block_counts(n_tokens)
        remaining_tokens = (
            np.repeat(n_tokens, num_blocks)
            - concat_ranges(0, num_blocks) * self.block_ids
        )
        bit_positions = (
            np.repeat(8 * streams.content_offsets[:-1], num_blocks)
            + streams.checkpoints
        )
        num_steps = min(self.block_ids, int(n_tokens.max(initial=0)))

        padded = np.concatenate(
            [streams.content, np.zeros(4 * num_steps + 4, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        decoded = np.empty((num_steps, len(bit_positions)), "<u4")
        for step in range(num_steps):
            window = windows[bit_positions >> 3] >> (
                32 - self._width - (bit_positions & 7)
            )
            prefix = window & ((1 << self._width) - 1)
            decoded[step] = table_ids[prefix]
            bit_positions += table_lengths[prefix]
        return decoded.T[np.arange(num_steps) < remaining_tokens[:, None]]
