"""Tests for text statistics against a Python reference and robust estimates on injected outliers."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendgauge.llm.outliers import chi_squared_quantile, add_robust_distances
from lendgauge.llm.quality_rules import drop_low_quality, evaluate_document_quality
from lendgauge.llm.text_statistics import compute_text_statistics
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_sorted_tuples,
    make_doc,
    generate_text,
    table,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def plain_statistics(row):
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        row["doc_id"],
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng, fragments = random.Random(4), ["a ", "a ", "a\n", "é# ", "\n", "\r\n", "a  "]
    noisy_docs = (
        make_doc(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(400)
    )
    rows = [*EDGE_CASE_DOCS, *noisy_docs, *[make_doc(400, "a b c d e f g h")] * 9]
    actual = (
        compute_text_statistics(table(spark, rows)).select(*COUNT_COLUMNS).collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(map(plain_statistics, rows))


@pytest.mark.parametrize(
    ("share", "degrees", "value"), [(0.95, 1, 3.8415), (0.999, 6, 22.4577)]
)
def test_chi_squared_quantiles_match_tabulated_values(share, degrees, value):
    assert chi_squared_quantile(share, degrees) == pytest.approx(value, abs=1e-4)


def test_robust_distances_detect_clustered_outliers_without_masking(spark):
    rng = np.random.default_rng(5)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    inliers = rng.multivariate_normal([0, 0], covariance, 3000)
    # Add multivariate outliers: neither coordinate is unusual on its own.
    points = np.concatenate([inliers, rng.normal([1.5, -1.5], 0.4, (600, 2))])
    columns = {"n": range(len(points)), "x": points[:, 0], "y": points[:, 1]}
    points_df = spark.createDataFrame(pa.table(columns)).selectExpr("*", "7L AS peers")
    distances_df = add_robust_distances(points_df, {"x": 1e-3, "y": 1e-3}, F.lit(True))
    actual = np.array(
        [row.squared_distance for row in distances_df.orderBy("n").collect()]
    )

    def squared_mahalanobis(center, cov):
        return np.einsum(
            "ij,jk,ik->i", points - center, np.linalg.inv(cov), points - center
        )

    threshold = chi_squared_quantile(0.999, 2)
    assert np.median(actual / squared_mahalanobis(0, covariance)) == pytest.approx(
        1, abs=0.1
    )
    assert (
        (actual[3000:] > threshold).mean()
        > 0.99
        > 0.005
        > (actual[:3000] > threshold).mean()
    )
    assert (
        squared_mahalanobis(points.mean(axis=0), np.cov(points.T))[3000:] > threshold
    ).mean() < 0.01


def test_low_quality_documents_are_flagged_relative_to_their_source(spark):
    # The low-quality texts are synthetic.
    low_quality_texts = [
        generate_text("symbols").replace(" ", "### "),
        generate_text("table").replace(" ", " | "),
        generate_text("shouting").upper(),
        " ".join(str(n * 7919) for n in range(60)),
        " ".join(word * 3 for word in generate_text("long words").split()),
        " ".join(f"{word} " * 5 for word in generate_text("stutter", 12).split()),
    ]
    base_rule_texts = [
        generate_text(1, 19),
        generate_text(2, 20),
        "the same eight words come again and again " * 9,
    ]
    rows = [
        *EDGE_CASE_DOCS,
        *(make_doc(n, generate_text(n, 40 + n)) for n in range(100)),
        *(
            make_doc(100 + n, generate_text(n).replace(" ", " | "), source="tables")
            for n in range(40)
        ),
        *(make_doc(200 + n, text) for n, text in enumerate(low_quality_texts)),
        *(make_doc(300 + n, text) for n, text in enumerate(base_rule_texts)),
        *(
            make_doc(400 + n, generate_text(n, lang="de"), "de", f"site {n}")
            for n in range(12)
        ),
        make_doc(412, low_quality_texts[0], "de", "site 12"),
    ]
    results = evaluate_document_quality(table(spark, rows)).collect()
    assert to_sorted_tuples(row[:1] for row in results) == to_sorted_tuples(
        [row["doc_id"]] for row in rows
    )
    base_failures = [row for row in results if row.base_failed]
    assert {row.doc_id for row in base_failures} == {
        300,
        302,
        900,
        901,
        902,
        903,
        904,
        906,
        None,
    }
    assert {(row.kept, row.distance) for row in base_failures} == {(False, None)}
    outlier_ids = {row.doc_id for row in results if not (row.kept or row.base_failed)}
    assert outlier_ids == {200, 201, 202, 203, 204, 205, 412}


@pytest.mark.usefixtures("as_if_huge")
def test_filter_handles_duplicate_ids_and_preserves_columns(spark):
    valid_docs = [
        make_doc(1, generate_text(1)),
        make_doc(1, generate_text(1)),
        make_doc(None, generate_text(2), None, None),
    ]
    filtered_df = drop_low_quality(
        table(spark, [*valid_docs, make_doc(1, "short"), make_doc(None, None)])
    )
    assert filtered_df.schema.names == table(spark, []).columns
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        table(spark, valid_docs).collect()
    )


@pytest.mark.parametrize("rows", [[], [make_doc(1, None)]])
def test_rejects_all_rows_when_no_data_to_fit(spark, rows):
    results = evaluate_document_quality(table(spark, rows)).collect()
    assert [row.kept for row in results] == [False] * len(rows)
