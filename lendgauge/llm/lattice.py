"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd

from lendgauge.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

UNKNOWN_PIECE = 0
# Short enough that a segment's probability does not underflow a double at one piece per character.
SEGMENT_CHARS = 28
_NUM_CODE_POINTS = 0x110000


class PieceTrie:
    """A trie of vocabulary ``pieces``. Piece ids start at 1; 0 is any unknown character."""

    def __init__(self, pieces: Sequence[str]):
        self.size = len(pieces) + 1
        self.longest = max(map(len, pieces), default=1)
        edges, piece_by_node = {}, {}
        for piece_id, piece in enumerate(pieces, 1):
            node = 0
            for character in piece:
                node = edges.setdefault(
                    node * _NUM_CODE_POINTS + ord(character), len(edges) + 1
                )
            piece_by_node[node] = piece_id
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self.piece_at = np.full(len(edges) + 1, UNKNOWN_PIECE, np.int32)
        self.piece_at[list(piece_by_node)] = list(piece_by_node.values())

    def step(self, nodes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return each node's child for its code point, or 0 (the root) if there is no such edge."""
        return self._edges.get_indexer(nodes * _NUM_CODE_POINTS + code_points) + 1


class Lattice:
    """A segmentation lattice over a batch of non-empty ``words``.

    There is a state before each character and after each word. An arc is a piece that connects two
    states. Long words are split into *segments*, which are processed in parallel. Arcs are grouped
    by start position within the segment and by length, in order of position, so each group can be
    handled by one vectorised operation.

    An arc may cross a segment boundary and end in one of the first states of the next segment. The
    probabilities of these boundary states are rescaled and carried over, which preserves every
    segmentation and avoids underflow.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[str]):
        lengths = np.array([len(word) for word in words], np.int64)
        segment_size = max(SEGMENT_CHARS, trie.longest)
        offsets = lengths_to_offsets(lengths)
        num_segments = -(-lengths // segment_size)
        self._word = np.repeat(np.arange(len(words)), num_segments)
        rank = concat_ranges(0, num_segments)
        segment_starts = offsets[self._word] + rank * segment_size
        suffix_lengths = offsets[self._word + 1] - segment_starts

        # Group continuation segments by rank: all second segments, then all third ones, and so on.
        by_rank = np.argsort(rank, kind="stable")
        self._continuing = np.split(by_rank, find_run_starts(rank[by_rank]))[2:]
        boundary_offsets = np.arange(trie.longest if self._continuing else 1)
        segment_lengths = np.minimum(suffix_lengths, segment_size)
        state_offsets = lengths_to_offsets(segment_lengths + len(boundary_offsets))
        self._points = state_offsets[-1]
        first_states = state_offsets[:-1]
        self._entries = first_states[:, None] + boundary_offsets
        self._exits = self._entries + segment_lengths[:, None]

        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        next_chars = code_points.take(
            concat_ranges(segment_starts, np.diff(state_offsets)), mode="clip"
        )
        self._bundles: list[tuple[np.ndarray, int, np.ndarray]] = []
        for pos in range(segment_lengths.max(initial=0)):
            starts = first_states[segment_lengths > pos] + pos
            remaining = suffix_lengths[segment_lengths > pos] - pos
            nodes = np.zeros(len(starts), np.int64)
            for length in count(1):
                nodes = trie.step(nodes, next_chars[starts + length - 1])
                pieces = trie.piece_at[nodes]
                is_arc = (pieces != UNKNOWN_PIECE) | (length == 1)
                self._bundles.append((starts[is_arc], length, pieces[is_arc]))
                active = np.flatnonzero((nodes > 0) & (remaining > length))
                if not len(active):
                    break
                starts = starts[active]
                remaining = remaining[active]
                nodes = nodes[active]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over its segmentations."""
        forward = self._forward(
            probabilities, self._arrivals(self._transfers(probabilities))
        )
        return np.bincount(self._word, np.log(forward[self._exits].sum(axis=1)))

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``."""
        transfers = self._transfers(probabilities)
        forward = self._forward(probabilities, self._arrivals(transfers))
        exit_probs = self._prospects(transfers)
        backward = np.zeros(self._points)
        weights = word_counts[self._word] / (forward[self._exits] * exit_probs).sum(
            axis=1
        )
        backward[self._exits] = exit_probs * weights[:, None]
        counts = np.zeros(len(probabilities))
        for starts, length, pieces in reversed(self._bundles):
            arc_backward = probabilities[pieces] * backward[starts + length]
            backward[starts] += arc_backward
            np.add.at(counts, pieces, forward[starts] * arc_backward)
        return counts

    def _forward(
        self, probabilities: np.ndarray, entry_probs: np.ndarray
    ) -> np.ndarray:
        forward = np.zeros(self._points)
        forward[self._entries] = entry_probs
        for starts, length, pieces in self._bundles:
            forward[length:][starts] += forward[starts] * probabilities[pieces]
        return forward

    def _transfers(self, probabilities: np.ndarray) -> np.ndarray | None:
        """Return each segment's entry-to-exit transfer matrix, or None if no word is split."""
        if not self._continuing:
            return None
        num_segments, num_entries = self._entries.shape
        transfers = np.empty((num_segments, num_entries, num_entries))
        for entry, one_hot in enumerate(np.eye(num_entries)):
            transfers[:, entry] = self._forward(probabilities, one_hot)[self._exits]
        return transfers

    def _arrivals(self, transfers: np.ndarray | None) -> np.ndarray:
        """Return the normalised forward probabilities of each segment's entry states."""
        entry_probs = self._on_first_landing()
        for segments in self._continuing:
            forward = np.einsum(
                "si,sij->sj", entry_probs[segments - 1], transfers[segments - 1]
            )
            entry_probs[segments] = forward / forward.sum(axis=1, keepdims=True)
        return entry_probs

    def _prospects(self, transfers: np.ndarray | None) -> np.ndarray:
        """Return the normalised backward probabilities of each segment's exit states."""
        exit_probs = self._on_first_landing()
        for segments in reversed(self._continuing):
            backward = np.einsum(
                "sij,sj->si", transfers[segments], exit_probs[segments]
            )
            exit_probs[segments - 1] = backward / backward.sum(axis=1, keepdims=True)
        return exit_probs

    def _on_first_landing(self) -> np.ndarray:
        boundary_probs = np.zeros(self._entries.shape)
        boundary_probs[:, 0] = 1
        return boundary_probs
