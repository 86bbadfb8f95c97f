"""Finding and removing benchmark passages in training text, with built-in functions only.

The benchmark's word windows form a hash set that is broadcast. Documents are scanned in place:
every window is hashed and looked up, and a hit counts only if its words are really equal. Nothing
but verified hits is shuffled. A benchmark too large for one broadcast is looked for in blocks.
"""

import string
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.staging import materialize_with_size, stage
from lendgauge.llm.corpus import (
    DOC_KEY_COLUMNS,
    sanitize_text,
    select_texts,
    join_doc_results,
    replace_text,
    exclude_documents,
)

BLOCK_BYTES = 64 << 20
WINDOW_WORDS = 10
# A document is scanned in stretches, so that no row per word carries more of it than this.
STRETCH_WORDS = 512

# All of ASCII but its letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def build_overlap_report(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, the places from 0 of its ``hit_words``, and ``item_ids``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A benchmark
    item (``item_id``, ``text``) gives every ``window`` consecutive words, or all its words if it
    has fewer. A word anywhere in a document is hit if it lies inside an occurrence of these.
    ``item_ids`` are those of the items found, as sorted strings.

    Null and empty texts have no words, on either side. Every document row gets a result, also if
    it is repeated or has no id. An item id is listed once however many rows have it; an item
    without one hits words but is not listed. An empty benchmark hits nothing, an empty corpus
    gives no rows, and other columns are ignored.
    """
    return join_doc_results(docs, find_overlaps(docs, benchmark, window)).select(
        "doc_id",
        F.regexp_count(sanitize_text("row.text"), F.lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("n_words"),
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """``docs`` with all its columns, without what :func:`overlap_report` finds.

    Either whole documents go, or only the hit words, each with the separators that follow it.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be 'documents' or 'spans'")
    overlaps = find_overlaps(docs, benchmark, window).drop("item_ids")
    if remove == "documents":
        return exclude_documents(docs, overlaps)
    is_hit = F.col("hit_words").isNotNull()
    text = sanitize_text("row.text")
    parts = F.regexp_extract_all(text, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    kept = F.expr(
        "transform(array_except(sequence(0, size(parts) - 1), hit_words), n -> parts[n])"
    )
    lead = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    found = join_doc_results(docs, overlaps).withColumn("parts", F.when(is_hit, parts))
    return replace_text(found, is_hit, F.concat(lead, F.array_join(kept, "")))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The identity, ``hit_words`` and ``item_ids`` of the contaminated documents only."""
    if window < 1:
        raise ValueError("window must be positive")
    windows, size = materialize_with_size(_build_benchmark_ngrams(benchmark, window))
    blocks = size // BLOCK_BYTES + 1
    starts = _explode_words(docs, window)
    hits = (
        stage(
            _match_benchmark_ngrams(
                starts, windows.filter(F.pmod("hash", F.lit(blocks)) == block)
            )
        )
        for block in range(blocks)
    )

    def united(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    return (
        reduce(DataFrame.unionByName, hits)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            united(F.expr("sequence(first, first + length - 1)")).alias("hit_words"),
            united(F.col("item_ids")).alias("item_ids"),
        )
    )


def _words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _hash(words: Column) -> Column:
    return F.xxhash64(words)


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct ``phrase`` with its ``hash`` and the ``item_ids`` that hold it."""
    return (
        benchmark.select(
            F.col("item_id").cast("string"), _words(sanitize_text()).alias("words")
        )
        .selectExpr(
            "*", f"explode(sequence(1, greatest(size(words) - {window - 1}, 1))) AS at"
        )
        .selectExpr("item_id", f"slice(words, at, {window}) AS phrase")
        .filter("size(phrase) > 0")
        .groupBy("phrase")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", _hash(F.col("phrase")))
    )


def _explode_words(docs: DataFrame, window: int) -> DataFrame:
    """A row per ``word``, with the ``stretch`` in which it lies ``at`` and that one's ``base``."""
    return (
        select_texts(docs)
        .select(*DOC_KEY_COLUMNS, _words(F.col("text")).alias("words"))
        .selectExpr("*", f"explode(sequence(0, size(words), {STRETCH_WORDS})) AS base")
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "base",
            f"slice(words, base + 1, {STRETCH_WORDS + window - 1}) AS stretch",
        )
        .selectExpr(
            "*", f"posexplode(slice(stretch, 1, {STRETCH_WORDS})) AS (at, word)"
        )
    )


def _match_benchmark_ngrams(starts: DataFrame, windows: DataFrame) -> DataFrame:
    """A window is hashed only at the lengths that the benchmark has for its first word."""
    openings = windows.selectExpr(
        "phrase[0] AS word", "size(phrase) AS length"
    ).distinct()
    candidate = F.expr("slice(stretch, at + 1, length)")
    # Written as an equality, the words would become part of the join key of every look-up.
    is_equal = F.array_contains(F.array(candidate), F.col("phrase"))
    return (
        starts.join(F.broadcast(openings), "word")
        .withColumn("hash", _hash(candidate))
        .join(F.broadcast(windows), "hash")
        .filter((F.size("phrase") == F.col("length")) & is_equal)
        .selectExpr(*DOC_KEY_COLUMNS, "base + at AS first", "length", "item_ids")
    )
