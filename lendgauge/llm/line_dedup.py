"""Line-level deduplication of boilerplate such as menus, footers and licence notices."""

from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.staging import stage, stage_with_metrics
from lendgauge.llm.batches import Columns, map_chunks
from lendgauge.llm.bloom import suspected_repeats
from lendgauge.llm.corpus import (
    DOC_KEY_COLUMNS,
    sanitize_text,
    select_texts,
    join_doc_results,
    replace_text,
)


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for duplicate lines, and whether the first or the last ``doc_id`` keeps them."""

    min_chars: int = 40
    min_documents: int = 5
    keep: Literal["first", "last"] = "last"

    def __post_init__(self) -> None:
        if self.keep not in ("first", "last"):
            raise ValueError("keep must be 'first' or 'last'")


def dedup_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for every row.

    Full texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and
    A-Z lowercased. If a key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents, its lines are dropped from all but one of them, which keeps every
    occurrence. Bloom filters select candidates, and only those are grouped and confirmed by the
    SHA-256 of their key.

    A null or empty text counts as one empty line. Rows that share a ``doc_id`` count as one
    document, but each gets an output row. Rows with a null id also count as one document, which
    keeps a duplicate line only if no other document has it. Empty input returns no rows, and other
    columns are ignored.
    """
    return _with_lines(docs, rule).select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.coalesce(_build_deduplicated_text(), sanitize_text("row.text")).alias("text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Deduplicate lines as :func:`dedup_lines` does, preserving all rows and columns of ``docs``.

    A text with no dropped lines is unchanged, even if null; one with all lines dropped becomes empty.
    """
    return replace_text(
        _with_lines(docs, rule),
        F.col("dropped").isNotNull(),
        _build_deduplicated_text(),
    )


def find_duplicate_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each affected document's key columns and its zero-based ``dropped`` line numbers."""
    extract_fn = partial(_extract_line_keys, rule.min_chars)
    lines, metrics = stage_with_metrics(
        map_chunks(
            select_texts(docs),
            extract_fn,
            "line_no int, key binary",
            keep=DOC_KEY_COLUMNS,
        ),
        lines=F.count("*"),
    )
    candidates = stage(suspected_repeats(lines, "key", metrics["lines"]))
    retained_doc_id = F.max("doc_id") if rule.keep == "last" else F.min("doc_id")
    duplicate_keys = (
        candidates.select("key", "doc_id")
        .distinct()
        .groupBy("key")
        .agg(retained_doc_id.alias("keeper"), F.count("*").alias("documents"))
        .filter(F.col("documents") >= rule.min_documents)
    )
    return (
        LookupTable(duplicate_keys.drop("documents"), "key")
        .attach_to(candidates)
        .filter("NOT doc_id <=> keeper")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.collect_set("line_no").alias("dropped"))
    )


def _extract_line_keys(min_chars: int, chunk: pa.RecordBatch) -> Columns:
    text_indices, line_numbers, keys = [], [], []
    for text_index, content in enumerate(
        chunk["text"].cast(pa.large_binary()).to_pylist()
    ):
        # On bytes, ``lower`` and ``strip`` only affect ASCII characters.
        for line_no, key in enumerate(map(bytes.strip, content.lower().split(b"\n"))):
            if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                text_indices.append(text_index)
                line_numbers.append(line_no)
                keys.append(sha256(key).digest())
    doc_keys = chunk.select(DOC_KEY_COLUMNS).take(pa.array(text_indices, pa.int32()))
    return {name: doc_keys[name] for name in DOC_KEY_COLUMNS} | {
        "line_no": line_numbers,
        "key": keys,
    }


def _with_lines(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    joined_docs = join_doc_results(docs, find_duplicate_lines(docs, rule))
    return joined_docs.withColumn("lines", F.split(sanitize_text("row.text"), "\n"))


def _build_deduplicated_text() -> Column:
    """Concatenate the ``lines`` not in ``dropped`` in linear time; null if none were dropped."""
    return F.expr(
        "if(dropped IS NULL, NULL, array_join("
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n]), '\\n'))"
    )
