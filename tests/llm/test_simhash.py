"""Tests for SimHash fingerprints, pairs and components against a brute-force all-pairs reference."""

import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from lendgauge.llm import hamming
from lendgauge.llm.components import connected_components
from lendgauge.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    ascii_lower,
    to_sorted_tuples,
    make_doc,
    generate_text,
    table,
    split_words,
)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 3]).encode(), 42)
        for start in shingle_starts
    ]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes), strict=True)
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize(
    ("max_distance", "segments", "crowded"),
    [(2, 2, 512), (2, 2, 3), (3, 3, 9), (1, 4, 3)],
)
def test_hamming_search_matches_brute_force(
    spark, monkeypatch, max_distance, segments, crowded
):
    monkeypatch.setattr(hamming, "CROWDED_BUCKET", crowded)
    rng = random.Random(7)
    bit_positions = [0, 1, 5, 15, 16, 20, 21, 31, 32, 41, 42, 47, 48, 62, 63]
    fingerprints = {
        (center ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(5))))
        - 2**63
        for center in (0, 2**63, rng.getrandbits(64))
        for _ in range(200)
    }
    fingerprints_df = spark.createDataFrame(
        pa.table({"fingerprint": list(fingerprints)})
    )
    actual = hamming.find_close_pairs(fingerprints_df, max_distance, segments).collect()
    expected = {
        frozenset(pair)
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    }
    assert set(map(frozenset, actual)) == expected


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(8).sample(range(-50, 50), 100)
    edges = [
        *pairwise(chain),
        *pairwise(range(100, 130)),
        *((999, n) for n in range(500, 700)),
    ]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges, (7, 7))))))
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }
    assert to_sorted_tuples(
        connected_components(edges_df).collect()
    ) == to_sorted_tuples(roots.items())


def test_edge_case_and_near_duplicate_components_match_reference(spark):
    words = generate_text("original", 1500).split(" ")
    edited_texts = (
        " ".join([*words[: 9 * n], "edited", *words[9 * n + n % 4 :]])
        for n in range(30)
    )
    rows = [
        *EDGE_CASE_DOCS,
        *(make_doc(100 - n, text) for n, text in enumerate(edited_texts)),
        make_doc(1, generate_text("repeated").upper().replace(" ", " \t")),
        make_doc(2, "a b " * 40_000),
        make_doc(3, "two words"),
    ]
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert {distance(fingerprints[a], fingerprints[b]) for a, b in edges} == {0, 1, 2}
    doc_ids = [row["doc_id"] for row in rows]
    expected = [
        (
            doc_ids[n],
            fingerprints[n],
            min({doc_ids[m] for m in component} - {None}, default=None),
        )
        for n, component in find_connected_components(range(len(rows)), edges).items()
    ]
    actual = find_near_duplicate_groups(table(spark, rows)).collect()
    assert to_sorted_tuples(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == to_sorted_tuples(expected)


@pytest.mark.usefixtures("as_if_huge")
def test_deduplication_keeps_one_row_per_group(spark):
    originals = [
        make_doc(1, generate_text(1)),
        make_doc(1, generate_text(2)),
        make_doc(None, generate_text(3)),
        make_doc(5, None),
        make_doc(7, "same"),
    ]
    duplicates = [
        make_doc(None, generate_text(1)),
        make_doc(6, ""),
        *(make_doc(n, "SAME") for n in range(8, 99)),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, [*originals, *originals[1:3], *duplicates])
    )
    assert deduplicated_df.dtypes == table(spark, []).dtypes
    assert to_sorted_tuples(deduplicated_df.collect()) == to_sorted_tuples(
        table(spark, originals).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
