"""Test the forward algorithm against exhaustive segmentation, and accuracy on held-out texts."""

import math
import random
from decimal import Decimal
from itertools import product

import numpy as np
import pytest

from lendgauge.llm.language_id import (
    LanguageModels,
    identify_languages,
    read_pieces,
    train_language_models,
)
from lendgauge.llm.lattice import Lattice, PieceTrie
from lendgauge.llm.queries import SENTENCEPIECE_MODEL_FILE
from lendgauge.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    to_sorted_tuples,
    make_doc,
    generate_text,
    table,
)

PIECES = ["a", "b", "ab", "ba", "aa", "abab", "éa"]
WORDS = [
    "".join(letters) for size in range(1, 7) for letters in product("abé", repeat=size)
]


def enumerate_segmentations(word):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in PIECES or end == 1:
            piece_id = PIECES.index(word[:end]) + 1 if word[:end] in PIECES else 0
            yield from (
                [piece_id, *rest] for rest in enumerate_segmentations(word[end:])
            )


def test_likelihoods_and_expected_counts_match_exhaustive_segmentation():
    piece_probs = np.random.default_rng(12).dirichlet(np.ones(len(PIECES) + 1))
    word_counts = np.arange(len(WORDS)) % 5
    likelihoods = []
    expected_counts = np.zeros(len(piece_probs))
    for word, weight in zip(WORDS, word_counts, strict=True):
        segmentations = [
            (piece_ids, math.prod(piece_probs[piece_ids]))
            for piece_ids in enumerate_segmentations(word)
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for piece_ids, prob in segmentations:
            np.add.at(expected_counts, piece_ids, weight * prob / likelihoods[-1])
    lattice = Lattice(PieceTrie(PIECES), WORDS)
    assert np.exp(lattice.log_likelihoods(piece_probs)) == pytest.approx(
        likelihoods, rel=1e-12, abs=0
    )
    assert lattice.expected_counts(piece_probs, word_counts) == pytest.approx(
        expected_counts
    )


def forward_backward(word, piece_probs):
    """Compute a word's log-likelihood and expected counts, using ``Decimal`` to avoid underflow."""
    arcs = [
        (
            start,
            end,
            PIECES.index(word[start:end]) + 1 if word[start:end] in PIECES else 0,
        )
        for start in range(len(word))
        for end in range(start + 1, min(start + 4, len(word)) + 1)
        if word[start:end] in PIECES or end == start + 1
    ]
    forward = [1] + [0] * len(word)
    backward = [0] * len(word) + [1]
    counts = np.zeros(len(piece_probs))
    for start, end, piece_id in arcs:
        forward[end] += forward[start] * Decimal(piece_probs[piece_id])
    for start, end, piece_id in reversed(arcs):
        suffix_prob = Decimal(piece_probs[piece_id]) * backward[end]
        backward[start] += suffix_prob
        counts[piece_id] += float(forward[start] * suffix_prob / forward[-1])
    return float(forward[-1].ln()), counts


def test_includes_pieces_spanning_chunk_boundaries_in_long_words():
    piece_probs = np.random.default_rng(3).dirichlet(np.ones(len(PIECES) + 1))
    rng = random.Random(3)
    sizes = [*range(1, 90), 3000]
    words = ["".join(rng.choices([*PIECES, "z"], k=size))[:size] for size in sizes]
    words += ["b" + "ab" * 14, "ab" * 15, "b" + "ab" * 40]
    log_likelihoods, piece_counts = zip(
        *(forward_backward(word, piece_probs) for word in words), strict=True
    )
    lattice = Lattice(PieceTrie(PIECES), words)
    word_counts = np.arange(len(words)) % 4 + 1
    assert lattice.log_likelihoods(piece_probs) == pytest.approx(
        log_likelihoods, rel=1e-12
    )
    assert lattice.expected_counts(piece_probs, word_counts) == pytest.approx(
        word_counts @ np.array(piece_counts)
    )


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        make_doc(n, generate_text(n, lang=lang), lang)
        for n in range(60)
        for lang in SYLLABLES
    ]
    rows += [
        make_doc(1, generate_text(1, lang="fr"), None),
        make_doc(2, "123", "digits"),
        make_doc(None, None, "none"),
    ]
    pieces = read_pieces(resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    return train_language_models(
        table(spark, rows), pieces, max_bytes_per_language=15_000
    )


def test_classifies_short_held_out_documents_from_text_only(spark, models):
    labels = dict(enumerate([*SYLLABLES] * 100, 1000))
    held_out_docs = [
        make_doc(n, generate_text(n, 6, lang), "wrong", "wrong")
        for n, lang in labels.items()
    ]
    actual = identify_languages(table(spark, held_out_docs), models).collect()
    assert models.languages == ["de", "en", "fr"]
    assert models.probabilities.sum(axis=1) == pytest.approx(1)
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in actual]) > 0.98


def test_classifies_edge_case_documents_using_full_text(spark, models):
    mixed_language_text = generate_text(1, 2000) + generate_text(2, 9000, "de")
    rows = [
        *EDGE_CASE_DOCS,
        make_doc(1, mixed_language_text),
        make_doc(2, "12 + 3 = 15 😀 ́"),
        make_doc(3, "eaumentç" * 5000),
    ]
    actual = identify_languages(table(spark, rows), models).collect()
    assert to_sorted_tuples(row[:1] for row in actual) == to_sorted_tuples(
        [row["doc_id"]] for row in rows
    )
    undetermined = {(row.doc_id, row.score) for row in actual if row.lang_pred == "und"}
    assert undetermined == {(n, 0) for n in (2, 900, 901, 902, None)}
    assert all(1 / 3 <= row.score <= 1 for row in actual if row.lang_pred != "und")
    predictions = {row.doc_id: row.lang_pred for row in actual}
    assert (predictions[1], predictions[3], predictions[905]) == ("de", "fr", "en")


def test_ties_resolve_to_first_language(spark):
    identical_models = LanguageModels(
        PieceTrie(PIECES), ["aa", "bb"], np.full((2, 8), 1 / 8)
    )
    actual = identify_languages(
        table(spark, [make_doc(1, "ab")]), identical_models
    ).collect()
    assert to_sorted_tuples(actual) == [(1, "aa", 0.5)]


def test_training_and_prediction_handle_empty_input(spark, models):
    empty_models = train_language_models(table(spark, []), PIECES, iterations=1)
    assert to_sorted_tuples(
        identify_languages(table(spark, [make_doc(1, "ab")]), empty_models).collect()
    ) == [(1, "und", 0)]
    assert identify_languages(table(spark, []), models).collect() == []
