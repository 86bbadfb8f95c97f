"""Test benchmark overlap against a brute-force n-gram search. All benchmark items are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendgauge.llm import decontamination
from lendgauge.llm.decontamination import decontaminate, build_overlap_report
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    ascii_lower,
    to_sorted_tuples,
    make_doc,
    generate_text,
    table,
)

BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
QUESTION = "Which river flows past the old mill of Quenby in 1850, and why?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION.upper()),
    (9, QUESTION),
    (2, "Élan vital"),
    (3, None),
    (4, " ?! "),
    (5, "12"),
    (None, "nameless item here"),
    (6, " ".join(generate_text("long", 30_000).split()[505:530])),
    (7, "a b a a b b a b a a b"),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(
        spark,
        (dict(zip(BENCHMARK_SCHEMA.names, item)) for item in items),
        BENCHMARK_SCHEMA,
    )


def brute_force(rows, items=BENCHMARK_ITEMS):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for offset in range(max(len(tokenize(text)) - 9, bool(tokenize(text)))):
            item_ids_by_ngram[tuple(tokenize(text)[offset : offset + 10])].add(item_id)
    for row in rows:
        doc_words = tuple(tokenize(row["text"]))
        matched_positions = set()
        matched_item_ids = set()
        for start in range(len(doc_words)):
            for end in range(start + 1, min(start + 10, len(doc_words)) + 1):
                if doc_words[start:end] in item_ids_by_ngram:
                    matched_positions.update(range(start, end))
                    matched_item_ids.update(item_ids_by_ngram[doc_words[start:end]])
        yield row["doc_id"], len(doc_words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def make_corpus():
    rng = random.Random(9)
    texts = [
        f"{generate_text(1)} {QUESTION.replace(' ', '_-')} {generate_text(2)} {QUESTION}",
        " ".join(QUESTION.split()[:9]),
        " ".join(QUESTION.split()[2:12]),
        "élan vital, ÉLAN\nVITAL; a nameless item here",
        "vital Élan",
        *(" ".join(rng.choices("ab", k=1500)) for _ in range(5)),
    ]
    return [
        *EDGE_CASE_DOCS,
        *(make_doc(n, text) for n, text in enumerate(texts)),
        *[make_doc(None, QUESTION)] * 2,
    ]


def test_overlap_report_matches_brute_force_on_edge_cases(spark):
    rows = make_corpus()
    actual = build_overlap_report(
        table(spark, rows), make_benchmark_df(spark)
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force(rows))


@pytest.mark.usefixtures("as_if_huge")
def test_hash_collisions_and_multiple_blocks_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_hash", lambda words: F.xxhash64(words) % 4)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(decontamination, "STRETCH_WORDS", 7)
    rows = make_corpus()
    actual = build_overlap_report(
        table(spark, rows), make_benchmark_df(spark)
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(brute_force(rows))


@pytest.mark.parametrize(
    ("remove", "rest"),
    [("documents", []), ("spans", [make_doc(1, " (Quiz: The End"), make_doc(2, "")])],
)
def test_decontaminate_preserves_clean_rows(spark, remove, rest):
    clean_rows = [make_doc(1, generate_text(1)), make_doc(3, None), make_doc(3, None)]
    docs = table(
        spark,
        [
            *clean_rows,
            make_doc(1, f" (Quiz: {QUESTION})\nThe End"),
            make_doc(2, QUESTION),
        ],
    )
    actual = decontaminate(docs, make_benchmark_df(spark), remove)
    assert actual.dtypes == docs.dtypes
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(
        table(spark, [*clean_rows, *rest]).collect()
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        build_overlap_report(table(spark, []), make_benchmark_df(spark)).collect() == []
    )
    actual = build_overlap_report(
        table(spark, [make_doc(1, QUESTION)]), make_benchmark_df(spark, [])
    ).collect()
    assert to_sorted_tuples(actual) == [(1, 13, [], [])]
