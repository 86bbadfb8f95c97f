"""End-to-end tests that each stage feeds the next, using synthetic documents and benchmark data."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from lendgauge.llm import queries
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_doc,
    reference_token_ids,
    generate_text,
    table,
)

FOOTER = generate_text("footer", 12)
BENCHMARK_PASSAGE = generate_text("benchmark", 25)


def write_data_folder(spark, data_dir, rows):
    table(spark, rows).write.parquet(str(data_dir / "documents.parquet"))
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_PASSAGE]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_injected_defect_is_removed_by_expected_stage(spark, tmp_path):
    rows = [
        *EDGE_CASE_DOCS,
        *(make_doc(n, generate_text(n, 120)) for n in range(40)),
        *(make_doc(n, f"{generate_text(n, 120)}\n{FOOTER}") for n in range(40, 46)),
        make_doc(50, generate_text(50, 120).replace(" ", "$$$ ") + f"\n{FOOTER}"),
        make_doc(51, generate_text(40, 120).replace("\n", " ")),
        make_doc(52, f"{generate_text(52)} {BENCHMARK_PASSAGE} {generate_text(53)}"),
    ]
    data_dir = write_data_folder(spark, tmp_path, rows)
    output_dir = tmp_path / "out"
    pieces = (
        corpus_pipeline.run_pipeline(spark, data_dir, str(output_dir))
        .orderBy("piece")
        .collect()
    )

    remaining_ids = Counter(row["doc_id"] for row in rows)
    dropped_by_stage = []
    for stage_name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(output_dir / stage_name))
        assert stage_df.dtypes == table(spark, []).dtypes
        stage_rows = stage_df.collect()
        previous_ids = remaining_ids
        remaining_ids = Counter(row.doc_id for row in stage_rows)
        dropped_by_stage.append(previous_ids - remaining_ids)
    rejected_ids = Counter([50, 900, 901, 902, 903, 904, 906, None])
    assert dropped_by_stage == [rejected_ids, {}, {51: 1, 908: 2}, {52: 1}]
    assert [row.doc_id for row in stage_rows if FOOTER in row.text] == [45]
    assert all(row.n_chars == len(row.text) for row in stage_rows)

    packed_ids = np.frombuffer(
        b"".join(row.ids for row in pieces if row.doc_id == 40), "<u4"
    )
    assert [packed_ids.tolist()] == reference_token_ids(
        [generate_text(40, 120)], end_id=2
    )
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == remaining_ids
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in pieces)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_data_folder(spark, tmp_path, [])
        ).collect()
        == []
    )


def test_shard_manifest_matches_stored_texts(spark, tmp_path):
    data_dir = write_data_folder(
        spark, tmp_path, [make_doc(1, None), make_doc(2, "é😀")]
    )
    manifest = queries.hash_tree_shards(spark, data_dir).orderBy("doc_id").collect()
    assert [row[:3] for row in manifest] == [
        (1, 8, 0),
        (2, 14, zlib.crc32("é😀".encode())),
    ]
    assert all(row.grown_shard in (row.shard, 24) for row in manifest)
