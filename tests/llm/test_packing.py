"""Tests that packing preserves all token IDs, respects capacity, and beats best-fit decreasing."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from lendgauge.llm import packing
from lendgauge.llm.genetic import Island
from lendgauge.llm.packing import (
    SearchConfig,
    assemble_sequences,
    pack_documents,
    pack_lengths,
)
from lendgauge.llm.queries import TOKENIZER_FILE
from lendgauge.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_sorted_tuples,
    make_doc,
    reference_token_ids,
    generate_text,
    table,
)


def generate_triplet_sizes(num_bins, seed=0):
    """Generate ``num_bins`` size triplets, each summing to 1,000 (hard for greedy packing)."""
    rng = np.random.default_rng(seed)
    large = rng.integers(380, 490, num_bins)
    small = rng.integers(250, (1000 - large) // 2)
    return np.concatenate([large, small, 1000 - large - small])


def group_by_sequence(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *starts, end = [0, *accumulate(piece.length for piece in pieces)]
        assert [piece.offset for piece in pieces] == starts and end <= capacity
    return sequences


def test_crossover_keeps_donor_bin_and_reinserts_displaced_items():
    island = Island(np.array([6, 4, 3, 5]), 10, (0,))
    receiver = np.array([0, 1, 0, 1])
    donor = np.array([0, 0, 1, 2])
    child = island.crossover(receiver, donor)
    assert child[0] == child[1] != child[2] == child[3]


def test_crossover_and_mutation_produce_valid_packings():
    sizes = np.random.default_rng(3).integers(1, 101, 200)
    island = Island(sizes, 100, (1,))
    first, second = island.founders(2)
    for _ in range(100):
        first, second = second, island.mutate(island.crossover(first, second))
        bin_loads = island.fills(second)
        assert (
            bin_loads.sum() == sizes.sum()
            and 0 < bin_loads.min() <= bin_loads.max() <= 100
        )


def test_best_packing_migrates_to_next_island():
    island_input = pa.table(
        {"lot": [0], "island": [2], "sizes": [generate_triplet_sizes(20)]}
    )
    population = packing._evolve_island(1000, SearchConfig(islands=3), 0, island_input)
    assert population["island"][0] == 0 and set(population["island"][1:]) == {2}
    assert population["bins"][0] == min(population["bins"])


def test_genetic_search_beats_best_fit_decreasing(spark):
    sizes = generate_triplet_sizes(80)
    island = Island(sizes, 1000, (0,))
    greedy_bin_count, _ = island.cost(island.founders(1)[0])
    items_df = spark.createDataFrame(
        pa.table({"item_id": range(len(sizes)), "length": sizes})
    )
    placements = pack_lengths(items_df, 1000).join(items_df, "item_id").collect()
    assert sorted(row.item_id for row in placements) == list(range(len(sizes)))
    assert len(group_by_sequence(placements, 1000)) <= 83 < greedy_bin_count - 5


@pytest.mark.usefixtures("as_if_huge")
def test_packing_splits_only_long_documents_and_fills_sequences(spark):
    rows = [
        *EDGE_CASE_DOCS,
        *(make_doc(n, generate_text(n, 1 + n % 90)) for n in range(300)),
    ]
    rows += [
        make_doc(300, " a" * 127),
        make_doc(301, " a" * 128),
        make_doc(302, " a" * 255),
    ]
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE)
    pieces_df = pack_documents(
        table(spark, rows), tokenizer_path, 2, 128, SearchConfig(lot_size=120)
    )
    actual, expected = pieces_df.collect(), []
    for row, ids in zip(
        rows, reference_token_ids([row["text"] for row in rows], 2), strict=True
    ):
        ends = range(len(ids) % 128 or 128, len(ids) + 1, 128)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (row["doc_id"], piece_index, start, end - start, ids[start:end])
            )
    assert to_sorted_tuples(
        (*row[:4], np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == to_sorted_tuples(expected)

    sequences = group_by_sequence(actual, 128)
    assert len(sequences) <= sum(row.length for row in actual) / 128 + 4
    for sequence in assemble_sequences(pieces_df).collect():
        pieces = sequences.pop(sequence.sequence_id)
        assert sequence.ids == b"".join(piece.ids for piece in pieces)
        assert sequence.doc_ids == [piece.doc_id for piece in pieces]
    assert not sequences


def test_tie_breaking_is_independent_of_input_partitioning(spark):
    def pack_with_partitions(num_partitions):
        ids_df = spark.range(200, numPartitions=num_partitions)
        items_df = ids_df.selectExpr("id AS item_id", "25 + id % 3 * 11 AS length")
        return to_sorted_tuples(
            pack_lengths(items_df, 100, SearchConfig(lot_size=70, epochs=2)).collect()
        )

    assert pack_with_partitions(1) == pack_with_partitions(5)


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_documents(
            table(spark, []), resolve_vocabulary_path(TOKENIZER_FILE), end_id=2
        ).collect()
        == []
    )
