"""Tests for sharded Kneser-Ney scoring against a recursive, in-memory reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendgauge.llm import kneser_ney, perplexity
from lendgauge.llm.corpus import distinct_texts, sample_training_texts
from lendgauge.llm.kneser_ney import NgramShard, estimate_discounts, train_kneser_ney
from lendgauge.llm.ngrams import END, NgramCoder, ShardMap, compute_sort_keys
from lendgauge.llm.packed_rows import pack_rows, unpack_rows
from lendgauge.llm.perplexity import drop_high_perplexity, flag_by_perplexity
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_sorted_tuples,
    make_doc,
    generate_text,
    table,
    split_words,
)

SHORT_IDS = 2500
REFERENCE_DOCS = [
    make_doc(n, generate_text(n, 80, lang), lang)
    for n in range(60)
    for lang in ("en", "de")
]


class ReferenceKneserNey:
    """Reference trigram model with interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in self.words(text)}
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            estimates = (k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))
            self.discounts[order] = [
                0,
                *(discount if discount > 0 else y for discount in estimates),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = cache(self.masses)

    @staticmethod
    def words(text):
        return [word.lower().strip(".,;:") for word in split_words(text)]

    def trigrams(self, text):
        words = (word if word in self.known else "<unk>" for word in self.words(text))
        padded = ["<s>", "<s>", *words, "</s>"]
        return list(zip(padded, padded[1:], padded[2:]))

    def masses(self, context):
        counts = self.followers[context].values()
        discounts = self.discounts[len(context) + 1]
        return sum(counts), sum(discounts[min(count, 3)] for count in counts)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        total, backoff_mass = self.masses(ngram[:-1])
        count = self.followers[ngram[:-1]].get(ngram[-1], 0)
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + backoff_mass * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def perplexity(self, text):
        log_probs = [math.log(self.probability(ngram)) for ngram in self.trigrams(text)]
        return math.exp(-np.mean(log_probs))


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kneser_ney, "NGRAMS_PER_SHARD", 400)
        patch.setattr(kneser_ney, "SHORT_IDS", SHORT_IDS)
        return train_kneser_ney(table(spark, REFERENCE_DOCS * 2))


@pytest.mark.parametrize("pass_size", [500, perplexity.NGRAMS_PER_PASS])
def test_perplexity_and_quantile_thresholds_match_reference(
    spark, monkeypatch, model, pass_size
):
    monkeypatch.setattr(perplexity, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(perplexity, "NGRAMS_PER_LANE", 5000)
    monkeypatch.setattr(perplexity, "NGRAMS_PER_PASS", pass_size)
    unseen_docs = (
        make_doc(n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(["en", "de"] * 20, 100)
    )
    rows = [*EDGE_CASE_DOCS, REFERENCE_DOCS[0], *unseen_docs]
    reference_model = ReferenceKneserNey([row["text"] for row in REFERENCE_DOCS])
    actual = flag_by_perplexity(table(spark, rows), model).collect()
    assert len(model.smoothing.shards) > 20

    unscored = [(row.doc_id, row.kept) for row in actual if row.perplexity is None]
    assert to_sorted_tuples(unscored) == to_sorted_tuples(
        (n, False) for n in (900, 901, 902, None)
    )
    scored = sorted(
        (row for row in actual if row.n_words), key=lambda row: row.perplexity
    )
    nonblank_docs = (row for row in rows if split_words(row["text"]))
    expected = sorted(
        (reference_model.perplexity(row["text"]), str(row["doc_id"]))
        for row in nonblank_docs
    )
    assert [row.perplexity for row in scored] == pytest.approx(
        [score for score, _ in expected], rel=1e-5
    )
    assert {(f"{row.perplexity:.3g}", str(row.doc_id)) for row in scored} == {
        (f"{score:.3g}", doc_id) for score, doc_id in expected
    }
    for row in scored:
        threshold = np.quantile(
            [other.perplexity for other in scored if other.lang == row.lang], 0.9
        )
        assert row.threshold == pytest.approx(threshold)
        assert row.kept == (row.perplexity <= row.threshold)


def test_rare_words_keep_separate_counts_in_large_vocabulary(spark):
    # The vocabulary is synthetic.
    large_vocab_text = " ".join(f"w{n}" for n in range(70_000))
    trained_model = train_kneser_ney(
        table(
            spark,
            [
                make_doc(1, f"{large_vocab_text} {large_vocab_text}"),
                make_doc(2, "x y z"),
            ],
        )
    )
    docs_df = table(
        spark, [make_doc(1, "x y z"), make_doc(2, "z y x"), make_doc(3, "p q r")]
    )
    scores = (
        perplexity.score_perplexity(docs_df, trained_model).orderBy("doc_id").collect()
    )
    seen_score, reordered_score, unseen_score = (row.perplexity for row in scores)
    assert seen_score < reordered_score
    assert seen_score < unseen_score


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(60, 20, 10, 5) == pytest.approx([0, 0.6, 1.1, 1.8])
    assert estimate_discounts(60, 20, 10, 50) == pytest.approx([0, 0.6, 1.1, 0.6])
    assert estimate_discounts(9, 0, 0, 0) == pytest.approx([0, 0.5, 0.5, 0.5])


@pytest.mark.parametrize(
    "context", [(1, 1), (3, 4), (0, 0), (2400, 7), (3, None), (None, 3)]
)
def test_conditional_probabilities_sum_to_one(model, context):
    smoothing = model.smoothing
    reference_model = ReferenceKneserNey([row["text"] for row in REFERENCE_DOCS])
    words = [*reference_model.known, "<unk>"]
    ids = np.append(smoothing.coder.ids_of(pa.array(words)), END)
    unigram_probs = [reference_model.probability((word,)) for word in (*words, "</s>")]
    rare_word_probs = {
        n: probability for n, probability in zip(ids, unigram_probs) if n >= SHORT_IDS
    }
    previous_id, pivot_id = (min(rare_word_probs) if n is None else n for n in context)
    ngrams = np.array(np.broadcast_arrays(pivot_id, previous_id, ids))
    counts = model.counts.filter(
        f"shard = {smoothing.shards.shard_of(ngrams)[0]}"
    ).toArrow()
    factors = NgramShard(smoothing, counts).factors(ngrams)
    assert len(rare_word_probs) > 100
    assert factors @ [rare_word_probs.get(n, 1) for n in ids] / rare_word_probs.get(
        pivot_id, 1
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4])
def test_scores_are_independent_of_shard_size(spark, monkeypatch, order):
    docs_df = table(
        spark,
        [REFERENCE_DOCS[0], *(make_doc(n, generate_text(n)) for n in range(100, 110))],
    )
    scores = []
    monkeypatch.setattr(kneser_ney, "SHORT_IDS", 300)
    for shard_size in (300, 1_000_000):
        monkeypatch.setattr(kneser_ney, "NGRAMS_PER_SHARD", shard_size)
        trained_model = train_kneser_ney(table(spark, REFERENCE_DOCS), order)
        scores.append(
            to_sorted_tuples(
                perplexity.score_perplexity(docs_df, trained_model).collect()
            )
        )
    assert scores[0] == scores[1]


def test_counts_all_trigrams_in_deduplicated_training_texts(model):
    trigram_counts = [
        unpack_rows(row.counts)[-1]
        for row in model.counts.filter("length = 3").collect()
    ]
    assert np.concatenate(trigram_counts).sum() == sum(
        len(split_words(row["text"])) + 1 for row in REFERENCE_DOCS
    )


def test_skewed_word_is_distributed_evenly_across_its_shards():
    coder = NgramCoder([f"w{n}" for n in range(997)], 3)
    shard_map = ShardMap(coder, np.array([0, 0, 0, 50_000, *[100] * 996]), 5000)
    shard_loads = np.bincount(
        shard_map.shard_of(np.array(np.broadcast_arrays(3, np.arange(1000), 0)))
    )
    assert shard_loads[:10] == pytest.approx(100, abs=5)


def test_sort_keys_order_rows_wider_than_one_integer():
    columns = np.random.default_rng(3).integers(0, 200, (12, 1000)) << 55
    assert np.array_equal(
        np.argsort(compute_sort_keys(columns)), np.lexsort(columns[::-1])
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 40_000), st.integers(0, 2**63 - 1))
    )
)
def test_packed_rows_round_trip(rows):
    columns = np.array(sorted(rows * 2), np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack_rows(pack_rows(columns)), columns)


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_distinct_texts_removes_duplicates(spark, request, scale):
    request.getfixturevalue(scale)
    rows = [*EDGE_CASE_DOCS, *[make_doc(1, "copy")] * 50]
    expected = {(row["text"] or "",) for row in rows}
    assert to_sorted_tuples(
        distinct_texts(table(spark, rows)).collect()
    ) == to_sorted_tuples(expected)


def test_filter_drops_gibberish_and_keeps_unseen_prose(spark, model):
    valid_docs = [make_doc(n, generate_text(n)) for n in range(200, 219)]
    # The gibberish documents are synthetic.
    gibberish_docs = [
        make_doc(n, generate_text(n).replace(" ", "&&& ")) for n in (200, 201)
    ]
    filtered_df = drop_high_perplexity(
        table(spark, [*valid_docs, *gibberish_docs]), model
    )
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        table(spark, valid_docs).collect()
    )


def test_handles_empty_training_or_scoring_input(spark, model):
    empty_model = train_kneser_ney(table(spark, []))
    scored = flag_by_perplexity(
        table(spark, [make_doc(1, "a b"), make_doc(2, "c d")]), empty_model
    ).collect()
    assert [(row.perplexity, row.kept) for row in scored] == [
        (pytest.approx(2), True)
    ] * 2
    assert flag_by_perplexity(table(spark, []), model).collect() == []


def test_training_sample_is_deduplicated_and_bounded_per_group(spark):
    rows = [
        make_doc(n, f"text {n % 500:05}", "en" if n % 500 > 2 else None)
        for n in range(1000)
    ]
    sample = sample_training_texts(table(spark, rows), 95, by=["lang"]).collect()
    assert Counter(row.lang for row in sample) == {"en": 10, None: 3}
    assert len({row.text for row in sample}) == 13
