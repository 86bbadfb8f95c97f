"""Language identification with one unigram model per language over a fixed piece vocabulary.

A text's likelihood in a language is the sum over all its segmentations into pieces, computed with
the forward algorithm. Pieces do not cross word boundaries, so the sum factors by word, and each
distinct word in a chunk is scored once. Words are lowercased runs of letters; the rest is ignored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lendgauge.distributed.staging import collect_small, stage
from lendgauge.llm.batches import Columns, map_chunks, find_run_starts, split_words
from lendgauge.llm.corpus import select_texts, sample_training_texts
from lendgauge.llm.lattice import SEGMENT_CHARS, Lattice, PieceTrie

UNDETERMINED = "und"
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
SMOOTHING = 0.05
_SEGMENTS_PER_LATTICE = 20_000


@dataclass(frozen=True)
class LanguageModels:
    """Unigram models, with one row of piece ``probabilities`` for each of the sorted ``languages``."""

    trie: PieceTrie
    languages: list[str]
    probabilities: np.ndarray


def read_pieces(model_path: str) -> list[str]:
    """Read the non-special pieces of a SentencePiece model, ignoring its scores and merges."""
    model = SentencePieceProcessor(model_file=str(model_path))
    return [
        model.id_to_piece(piece_id)
        for piece_id in range(model.get_piece_size())
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
    ]


def train_language_models(
    docs: DataFrame,
    pieces: Sequence[str],
    max_bytes_per_language: int = 2_000_000,
    iterations: int = 3,
    max_languages: int = 2_000,
) -> LanguageModels:
    """Fit the piece probabilities of each ``lang`` by expectation maximisation.

    Training uses a ``max_bytes_per_language`` sample of distinct, whole texts. Rows with a null
    ``lang`` or without letters are ignored; if no rows remain, no language is learned. The models
    are broadcast, so input with more than ``max_languages`` labels is rejected.
    """
    sample = sample_training_texts(
        docs.filter("lang IS NOT NULL"), max_bytes_per_language, by=["lang"]
    )
    chunk_counts = map_chunks(
        sample, _count_words, "lang string, word string, times bigint"
    )
    word_counts = stage(
        chunk_counts.groupBy("lang", "word").agg(F.sum("times").alias("times"))
    )
    language_rows = collect_small(
        word_counts.select("lang").distinct(), "languages", max_languages
    )
    trie = PieceTrie(pieces)
    languages = sorted(row.lang for row in language_rows)

    probabilities = np.full((len(languages), trie.size), 1 / trie.size)
    for _ in range(iterations):
        broadcast_probs = docs.sparkSession.sparkContext.broadcast(probabilities)
        e_step_fn = partial(_compute_expected_counts, trie, languages, broadcast_probs)
        partial_counts = map_chunks(
            word_counts, e_step_fn, "cell bigint, uses double", sized_by="word"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        broadcast_probs.unpersist()
        counts = np.full(probabilities.shape, SMOOTHING)
        counts.reshape(-1)[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
        probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModels(trie, languages, probabilities)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the language of each row's full text; return ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's posterior probability under a uniform prior; ties go to
    the first language by name. Null texts and texts without letters get ``und`` and 0, as do all
    texts if no language was learned. Predictions depend only on the text, so null or duplicate ids
    and other columns have no effect. Empty input returns no rows. No shuffle is required.
    """
    broadcast_probs = docs.sparkSession.sparkContext.broadcast(models.probabilities)
    predict_fn = partial(_predict, models.trie, models.languages, broadcast_probs)
    texts = select_texts(docs).select("doc_id", "text")
    schema = "lang_pred string, score double"
    return map_chunks(texts, predict_fn, schema, keep=["doc_id"], chunk_bytes=4 << 20)


def _words(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    letters = pc.replace_substring_regex(
        pc.utf8_lower(chunk["text"]), r"[^\pL\pM ]+", " "
    )
    return split_words(letters)


def _build_lattices(
    trie: PieceTrie, words: pa.Array
) -> Iterator[tuple[Lattice, np.ndarray]]:
    """Yield a lattice for each batch of ``words``, along with the indices of its words.

    Long words are batched separately, as only they need the passes that link their segments.
    """
    prefixed_words = WORD_START + words.to_numpy(zero_copy_only=False)
    num_segments = pc.utf8_length(words).to_numpy() // SEGMENT_CHARS + 1
    for group_indices in (
        np.flatnonzero(num_segments == 1),
        np.flatnonzero(num_segments > 1),
    ):
        batch_ids = np.cumsum(num_segments[group_indices]) // _SEGMENTS_PER_LATTICE
        for word_indices in np.split(group_indices, find_run_starts(batch_ids))[1:]:
            yield Lattice(trie, prefixed_words[word_indices]), word_indices


def _count_words(chunk: pa.RecordBatch) -> Columns:
    words, text_indices = _words(chunk)
    pairs = pa.table({"lang": chunk["lang"].take(text_indices), "word": words})
    word_counts = pairs.group_by(["lang", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    columns = {"lang": "lang", "word": "word", "times": "count_all"}
    return {
        name: word_counts[source].combine_chunks() for name, source in columns.items()
    }


def _compute_expected_counts(
    trie: PieceTrie,
    languages: list[str],
    probabilities: Broadcast,
    chunk: pa.RecordBatch,
) -> Columns:
    """Compute the expected count (``uses``) per ``cell`` of the flattened language-piece matrix."""
    cells, expected_counts = [], []
    for language in chunk["lang"].unique().to_pylist():
        lang_rows, lang_index = chunk.filter(
            pc.equal(chunk["lang"], language)
        ), languages.index(language)
        counts = sum(
            lattice.expected_counts(
                probabilities.value[lang_index],
                lang_rows["times"].to_numpy()[word_indices],
            )
            for lattice, word_indices in _build_lattices(trie, lang_rows["word"])
        )
        cells.append(lang_index * trie.size + np.flatnonzero(counts))
        expected_counts.append(counts[counts != 0])
    return {"cell": np.concatenate(cells), "uses": np.concatenate(expected_counts)}


def _predict(
    trie: PieceTrie,
    languages: list[str],
    probabilities: Broadcast,
    chunk: pa.RecordBatch,
) -> Columns:
    if not languages:
        return {"lang_pred": [UNDETERMINED] * len(chunk), "score": np.zeros(len(chunk))}
    words, text_indices = _words(chunk)
    encoded = words.dictionary_encode()
    lattices = list(_build_lattices(trie, encoded.dictionary))
    codes = encoded.indices.to_numpy()
    log_likelihoods = np.empty((len(languages), len(chunk)))
    for lang_index, piece_probs in enumerate(probabilities.value):
        word_scores = np.zeros(len(encoded.dictionary))
        for lattice, word_indices in lattices:
            word_scores[word_indices] = lattice.log_likelihoods(piece_probs)
        log_likelihoods[lang_index] = np.bincount(
            text_indices, word_scores[codes], len(chunk)
        )

    has_letter = pc.match_substring_regex(chunk["text"], r"\pL").to_numpy(
        zero_copy_only=False
    )
    predictions = np.array(languages, object)[log_likelihoods.argmax(axis=0)]
    posterior = 1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(axis=0)
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": posterior * has_letter,
    }
