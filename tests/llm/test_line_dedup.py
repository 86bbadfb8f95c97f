"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict
from functools import partial

import pytest

from lendgauge.llm import line_dedup
from lendgauge.llm.bloom import suspected_repeats
from lendgauge.llm.line_dedup import LineDedupConfig, dedup_lines, drop_duplicate_lines
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    ascii_lower,
    to_sorted_tuples,
    make_doc,
    generate_text,
    table,
)

FOOTER = "All rights are reserved by the invented owner of this page"
SHARED_LINES = [
    FOOTER,
    f" \t{FOOTER.upper()}\r",
    f" {FOOTER}",
    "é" * 39,
    "é" * 40,
    "É" * 40,
    "",
]


def brute_force(rows, config):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(row["doc_id"])
    select_canonical = max if config.keep == "last" else min
    canonical_doc_ids = {
        line: select_canonical(doc_ids - {None})
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= config.min_chars and len(doc_ids) >= config.min_documents
    }
    for row in rows:
        lines, doc_id = (row["text"] or "").split("\n"), row["doc_id"]
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def make_corpus():
    rng = random.Random(6)
    line_pool = [*SHARED_LINES * 8, *generate_text("rare", 12 * 150).split("\n")]
    random_docs = (
        make_doc(n, "\n".join(rng.choices(line_pool, k=n % 9))) for n in range(200)
    )
    return [
        *EDGE_CASE_DOCS,
        *random_docs,
        make_doc(None, FOOTER),
        make_doc(5, f"{FOOTER}\n" * 50_000),
    ]


@pytest.mark.parametrize("rule", [LineDedupConfig(), LineDedupConfig(1, 2, "first")])
def test_dedup_lines_matches_brute_force_on_edge_cases(spark, rule):
    rows = make_corpus()
    assert to_sorted_tuples(
        dedup_lines(table(spark, rows), rule).collect()
    ) == to_sorted_tuples(brute_force(rows, rule))


@pytest.mark.usefixtures("as_if_huge")
def test_saturated_bloom_filters_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "suspected_repeats", partial(suspected_repeats, bits_per_key=0)
    )
    rows = make_corpus()[:-1]
    assert to_sorted_tuples(
        dedup_lines(table(spark, rows)).collect()
    ) == to_sorted_tuples(brute_force(rows, LineDedupConfig()))


def test_bloom_filters_find_all_duplicates_with_few_false_positives(spark):
    keys = spark.range(0, 51_000, numPartitions=5).selectExpr("id % 50000 AS key")
    candidates = [row.key for row in suspected_repeats(keys, "key", 51_000).collect()]
    assert sum(key < 1000 for key in candidates) == 2000
    assert sum(key >= 1000 for key in candidates) < 0.005 * 49_000


def test_drop_duplicate_lines_updates_only_text_and_length(spark):
    unchanged_rows = [
        make_doc(4, f"{FOOTER}\n{FOOTER}"),
        make_doc(9, None),
        make_doc(8, "own") | {"n_chars": None},
    ]
    input_rows = [
        make_doc(0, FOOTER),
        *(make_doc(n, f"own\n{FOOTER}\n") for n in (1, 2, 3, 3)),
        *unchanged_rows,
    ]
    expected_rows = [
        make_doc(0, ""),
        *(make_doc(n, "own\n") for n in (1, 2, 3, 3)),
        *unchanged_rows,
    ]
    actual = drop_duplicate_lines(table(spark, input_rows))
    assert actual.dtypes == table(spark, []).dtypes
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(
        table(spark, expected_rows).collect()
    )


@pytest.mark.parametrize("rows", [[], [make_doc(1, None)]])
def test_tables_without_long_lines_pass_through(spark, rows):
    assert to_sorted_tuples(dedup_lines(table(spark, rows)).collect()) == [
        (1, 1, 0, "")
    ] * len(rows)
