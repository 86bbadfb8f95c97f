"""Word, character and repetition counts over the full text of each document."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lendgauge.llm.batches import Columns, map_chunks, split_words
from lendgauge.llm.corpus import DOC_KEY_COLUMNS, select_texts

REPEAT_WINDOW = 8
# Maps each output column to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_non_letters": (string.digits + string.punctuation).encode(),
}
REPETITION_COLUMNS = ("n_dup_lines", "n_repeat_words", "n_stutters")
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    *CHARACTER_CLASSES,
    *REPETITION_COLUMNS,
)


def compute_text_statistics(docs: DataFrame, *label_columns: str) -> DataFrame:
    """Return the document key, ``label_columns`` and :data:`STATISTIC_COLUMNS` for each row.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words in any 8-gram that repeats within the text, and ``n_stutters``
    counts words equal to the previous word. All statistics are 0 for a null text.
    """
    schema = ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
    keep_columns = (*DOC_KEY_COLUMNS, *label_columns)
    return map_chunks(
        select_texts(docs, *label_columns),
        _compute_chunk_statistics,
        schema,
        keep_columns,
        chunk_bytes=1 << 18,
    )


def _compute_chunk_statistics(chunk: pa.RecordBatch) -> Columns:
    words, text_indices = split_words(chunk["text"])
    # Assign one id per distinct (text, word) pair so words never match across texts.
    word_ids = _dictionary_encode(
        pa.array(text_indices * len(words) + _dictionary_encode(words))
    )
    contents = chunk["text"].cast(pa.large_binary()).to_pylist()
    lines_by_text = [
        [line for line in content.split(b"\n") if line.strip()] for content in contents
    ]

    def sum_per_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_indices, values, len(chunk)).astype(np.int64)

    return {
        "n_words": sum_per_text(None),
        "word_chars": sum_per_text(pc.utf8_length(words).to_numpy()),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": sum_per_text(_is_repeated(word_ids)),
        "n_stutters": sum_per_text(np.diff(word_ids, prepend=-1) == 0),
    } | {
        name: [
            len(content) - len(content.translate(None, chars)) for content in contents
        ]
        for name, chars in CHARACTER_CLASSES.items()
    }


def _is_repeated(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words that are part of a repeated n-gram, given their ids.

    N-gram ids are built from the ids of two shorter n-grams, so equal n-grams within a text share
    an id. An n-gram that crosses a text boundary is always unique.
    """
    n_words, width = len(ids), 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        ids = _dictionary_encode(pa.array(ids[:-step] * n_words + ids[step:]))
        width = width + step
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    is_repeated = np.zeros(n_words, bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[starts + shift] = True
    return is_repeated


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
