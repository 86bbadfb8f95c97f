"""Tests that sharding respects weights, limits key movement, and stores each row exactly once."""

from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lendgauge.llm.sharding import (
    Shard,
    choose_shard,
    count_shard_moves,
    read_shards,
    build_uniform_layout,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_DOCS, to_sorted_tuples, make_doc, table

NUM_KEYS = 100_000


@pytest.fixture
def ids(spark):
    return spark.range(NUM_KEYS).toDF("doc_id")


def test_key_distribution_is_proportional_to_shard_weights(ids):
    layout = [
        replace(shard, weight=shard.number % 4)
        for shard in build_uniform_layout(13, per_rack=3)
    ]
    counts = dict(
        ids.groupBy(choose_shard(F.col("doc_id"), layout).alias("n")).count().collect()
    )
    keys_per_weight = NUM_KEYS / sum(shard.weight for shard in layout)
    expected = {
        shard.number: shard.weight * keys_per_weight for shard in layout if shard.weight
    }
    assert counts == pytest.approx(expected, rel=0.05)


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(ids):
    moves = count_shard_moves(
        ids, build_uniform_layout(24), build_uniform_layout(25)
    ).collect()
    assert {row.new_shard for row in moves} == {24}
    assert sum(row.documents for row in moves) == pytest.approx(NUM_KEYS / 25, rel=0.05)


def test_keys_move_only_to_subtrees_with_increased_weight(ids):
    layout = build_uniform_layout(24)
    reweighted_layout = [
        replace(shard, weight=3) if shard.number == 5 else shard for shard in layout
    ]
    moves = count_shard_moves(ids, layout, reweighted_layout).collect()
    assert moves
    for old_shard, new_shard, _ in moves:
        divergence_level = next(
            level
            for level in ("region", "rack", "number")
            if getattr(layout[old_shard], level) != getattr(layout[new_shard], level)
        )
        assert getattr(layout[new_shard], divergence_level) == getattr(
            layout[5], divergence_level
        )


@pytest.mark.usefixtures("as_if_huge")
def test_edge_case_rows_round_trip_in_contiguous_slots(spark, tmp_path):
    docs_df = table(
        spark,
        [
            *EDGE_CASE_DOCS,
            *(make_doc(n, "same") for n in range(200)),
            *[make_doc(7, "hot")] * 100,
        ],
    )
    output_dir = str(tmp_path / "shards")
    stored_rows = write_shards(docs_df, output_dir, build_uniform_layout(3)).collect()
    assert to_sorted_tuples(row.document for row in stored_rows) == to_sorted_tuples(
        docs_df.collect()
    )
    assert to_sorted_tuples(
        read_shards(spark, output_dir).collect()
    ) == to_sorted_tuples(stored_rows)

    ids_by_shard = defaultdict(list)
    for row in sorted(stored_rows, key=lambda row: row.slot):
        assert row.slot == len(ids_by_shard[row.shard])
        ids_by_shard[row.shard].append(row.document.doc_id)
    distinct_ids = {row.document.doc_id for row in stored_rows}
    assert sum(len(set(doc_ids)) for doc_ids in ids_by_shard.values()) == len(
        distinct_ids
    )
    for doc_ids in ids_by_shard.values():
        assert doc_ids == sorted(
            doc_ids, key=lambda doc_id: (doc_id is not None, doc_id or 0)
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        write_shards(
            table(spark, []), str(tmp_path / "s"), build_uniform_layout(24)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "b", -1)], [Shard(0, "a", "b")] * 2]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        choose_shard(F.col("doc_id"), layout)
