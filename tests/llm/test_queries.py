"""Tests for the jobs on a full data directory against brute-force reference implementations."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from lendgauge.llm import queries
from lendgauge.llm.__main__ import main
from lendgauge.llm.line_dedup import LineDedupConfig
from tests.comparing import collect_by_key
from tests.llm import test_decontamination, test_line_dedup
from tests.llm.corpora import to_sorted_tuples, reference_token_ids
from tests.llm.test_quality_rules import plain_statistics
from tests.llm.test_simhash import distance, reference_simhash


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows(small_data):
    return sorted(
        read_parquet_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    )


def test_cli_writes_compressed_token_files(spark, small_data, rows, tmp_path):
    main(["huffman_token_files", "--data", small_data, "--out", str(tmp_path)])
    ids_per_doc = reference_token_ids([row["text"] for row in rows], end_id=0)
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "result")).collect()
    ) == to_sorted_tuples(
        (
            row["doc_id"],
            end - len(token_ids),
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for row, token_ids, end in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc)), strict=True
        )
    )
    contents = pq.read_table(tmp_path / "files" / "documents")["content"].to_pylist()
    assert 8 * sum(map(len, contents)) < 10 * sum(map(len, ids_per_doc))


def test_quality_rules_match_labels(spark, small_data, rows):
    results_by_id = collect_by_key(
        queries.outlier_quality_rules(spark, small_data), "doc_id"
    )
    assert to_sorted_tuples(
        row[:6] for row in results_by_id.values()
    ) == to_sorted_tuples(map(plain_statistics, rows))
    labelled = [
        (results_by_id[row["doc_id"]], row["quality"])
        for row in read_parquet_rows(small_data, "labels")
    ]
    assert all(row.kept == quality for row, quality in labelled if not row.base_failed)


def test_line_dedup_digests_match_reference(spark, small_data, rows):
    expected = (
        (*row[:3], digest(row[3]))
        for row in test_line_dedup.brute_force(rows, LineDedupConfig())
    )
    assert to_sorted_tuples(
        queries.bloom_line_dedup(spark, small_data).collect()
    ) == to_sorted_tuples(expected)


def test_benchmark_overlap_digests_match_reference(spark, small_data, rows):
    benchmark_items = [
        (item["item_id"], item["text"])
        for item in read_parquet_rows(small_data, "benchmark")
    ]
    assert to_sorted_tuples(
        queries.benchmark_overlap(spark, small_data).collect()
    ) == to_sorted_tuples(
        (
            doc_id,
            n_words,
            len(overlap),
            len(matches),
            digest(",".join(matches)),
            bool(overlap),
        )
        for doc_id, n_words, overlap, matches in test_decontamination.brute_force(
            rows, benchmark_items
        )
    )


def test_fingerprints_are_hexadecimal_and_near_duplicates_share_component(
    spark, small_data, rows
):
    results_by_id = collect_by_key(
        queries.simhash_near_duplicates(spark, small_data), "doc_id"
    )
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    for doc_id, fingerprint in fingerprints.items():
        assert results_by_id[doc_id].fingerprint == f"{fingerprint:016x}"
        component_ids = {
            results_by_id[other_id].component_id
            for other_id, other in fingerprints.items()
            if distance(fingerprint, other) <= 2
        }
        assert component_ids == {results_by_id[doc_id].component_id}


def test_language_id_is_accurate_on_held_out_documents(spark, small_data, rows):
    results_by_id = collect_by_key(
        queries.unigram_language_id(spark, small_data), "doc_id"
    )
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1]
    assert {doc_id for doc_id, row in results_by_id.items() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [results_by_id[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.95
    )
