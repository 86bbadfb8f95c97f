"""Tests for Huffman codes against exhaustive search and for lossless token file round trips."""

from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendgauge.llm.batches import lengths_to_offsets
from lendgauge.llm.huffman import Bitstreams, HuffmanCode, compute_code_lengths
from lendgauge.llm.queries import TOKENIZER_FILE
from lendgauge.llm.token_files import (
    read_huffman_code,
    read_token_files,
    read_token_range,
    write_token_files,
)
from lendgauge.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_sorted_tuples,
    make_doc,
    reference_token_ids,
    generate_text,
    table,
)

ROWS = [
    *EDGE_CASE_DOCS,
    *(make_doc(n * 7 % 40, generate_text(n, 5 + 9 * n)) for n in range(40)),
]


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 90], [3, 3, 3, 3, 3], [5, 1, 40, 2, 2, 13]]
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(0.5**n for n in candidate) <= 1
    )
    assert (lengths @ counts, (0.5**lengths).sum()) == (min_cost, 1)
    assert lengths.max() <= max_bits


def test_handles_degenerate_alphabets_and_rejects_insufficient_max_bits():
    assert compute_code_lengths(np.array([0, 9, 0]), 4).tolist() == [0, 1, 0]
    assert compute_code_lengths(np.array([0, 0]), 4).tolist() == [0, 0]
    with pytest.raises(ValueError, match="max_bits"):
        compute_code_lengths(np.ones(5, int), 2)


def test_encoding_uses_canonical_huffman_code():
    # The codewords for token IDs 0 to 3 are 110, 0, 10 and 111.
    code = HuffmanCode(np.array([3, 1, 2, 3], np.uint8), block_ids=2)
    streams = code.encode(np.array([0, 1, 2, 3, 1, 2]), lengths_to_offsets([5, 1]))
    assert streams.content.tolist() == [0b110_0_10_11, 0b1_0_000000, 0b10_000000]
    assert streams.checkpoints.tolist() == [0, 4, 9, 0]


@pytest.mark.parametrize("max_bits", [6, 25])
def test_blocks_decode_independently(max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits), block_ids=16)
    sizes = np.array([1000, 1, 16, 17, 333])
    ids = np.random.default_rng(2).integers(40, size=sizes.sum())
    streams = code.encode(ids, lengths_to_offsets(sizes))
    assert code.decode(streams, sizes).tolist() == ids.tolist()

    corrupted_content = streams.content.copy()
    corrupted_content[: streams.checkpoints[9] // 8] = 0xA5
    single_block = Bitstreams(
        corrupted_content, streams.content_offsets[:2], streams.checkpoints[9:10]
    )
    assert code.decode(single_block, np.array([16])).tolist() == ids[144:160].tolist()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens")
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE)
    write_token_files(
        table(spark, ROWS),
        str(output_dir),
        tokenizer_path,
        0,
        12,
        32,
        ids_per_file=9000,
    )
    return output_dir


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_edge_case_documents_round_trip_in_doc_id_order(spark, folder):
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    expected = reference_token_ids([row["text"] for row in ROWS], end_id=0)
    assert to_sorted_tuples(
        (row.doc_id, ids_of(row)) for row in actual
    ) == to_sorted_tuples(
        (row["doc_id"], ids) for row, ids in zip(ROWS, expected, strict=True)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    sorted_doc_ids = sorted(
        (row["doc_id"] for row in ROWS),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    files = [
        pq.read_table(file) for file in sorted((folder / "documents").glob("*.parquet"))
    ]
    assert [row.doc_id for row in actual] == sorted_doc_ids
    assert (
        len(files) > 3
        and [doc_id for file in files for doc_id in file["doc_id"].to_pylist()]
        == sorted_doc_ids
    )

    counts = np.bincount(np.concatenate(expected), minlength=50_257)
    assert (
        read_huffman_code(spark, str(folder)).lengths.tolist()
        == compute_code_lengths(counts, 12).tolist()
    )


@pytest.mark.parametrize(
    ("first", "end"), [(0, 1), (100, 3000), (20_001, 20_070), (50, 50)]
)
def test_range_read_matches_slice_of_full_read(spark, folder, first, end):
    def collect_token_ids(df):
        sorted_rows = sorted(df.collect(), key=lambda row: row.start)
        return [token_id for row in sorted_rows for token_id in ids_of(row)]

    all_ids = collect_token_ids(read_token_files(spark, str(folder)))
    assert (
        collect_token_ids(read_token_range(spark, str(folder), first, end))
        == all_ids[first:end]
    )


@pytest.mark.parametrize("rows", [[], [make_doc(1, None)] * 20])
def test_empty_and_null_text_corpora_round_trip(spark, tmp_path, rows):
    write_token_files(
        table(spark, rows),
        str(tmp_path),
        resolve_vocabulary_path(TOKENIZER_FILE),
        end_id=0,
    )
    actual = read_token_files(spark, str(tmp_path)).collect()
    assert sorted((row.start, ids_of(row)) for row in actual) == [
        (n, [0]) for n in range(len(rows))
    ]
