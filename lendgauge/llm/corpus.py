"""Helpers for selecting operator inputs from a corpus and joining the results back to its rows.

A corpus has an integer ``doc_id`` and a ``text``. Ids may be null or duplicated, so the document
key combines the id with a ``digest`` of the operator's input columns. Rows with the same key get
the same results. Operators select only the columns they need, which avoids column name collisions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.ordering import add_running_sums
from lendgauge.distributed.staging import stage

DOC_KEY_COLUMNS = ("doc_id", "digest")


def sanitize_text(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def null_safe_hash(*values: Column) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, distinguishes ``(null, x)`` from ``(x, null)``."""
    return F.xxhash64(*values, *(value.isNull() for value in values[1:]))


def select_texts(docs_df: DataFrame, *label_cols: str) -> DataFrame:
    """Select ``doc_id``, ``digest``, the sanitized ``text`` and ``label_cols`` cast to strings."""
    return docs_df.select(
        *_build_doc_key(label_cols),
        sanitize_text().alias("text"),
        *_cast_to_strings(label_cols)
    )


def join_doc_results(
    docs_df: DataFrame, results_df: DataFrame, *label_cols: str
) -> DataFrame:
    """Pack each document into a ``row`` struct and left join ``results_df`` on the document key.

    ``results_df`` must have one row per key, built by :func:`select_texts` with the same
    ``label_cols``.
    """
    return _build_doc_key_lookup(results_df).attach_to(
        _pack_rows_with_key(docs_df, label_cols), "left"
    )


def exclude_documents(
    docs_df: DataFrame, excluded_df: DataFrame, *label_cols: str
) -> DataFrame:
    """Drop the rows of ``docs_df`` whose document key appears in ``excluded_df``."""
    excluded_keys = _build_doc_key_lookup(
        excluded_df.select(*DOC_KEY_COLUMNS).distinct()
    )
    return excluded_keys.attach_to(
        _pack_rows_with_key(docs_df, label_cols), "anti"
    ).select("row.*")


def replace_text(
    joined_df: DataFrame, condition: Column, new_text: Column
) -> DataFrame:
    """Unpack the output of :func:`join_doc_results`, replacing ``text`` where ``condition`` is true.

    If there is an ``n_chars`` column, it is recomputed for the updated rows.
    """
    row_schema = joined_df.schema["row"].dataType
    updated_df = joined_df.select("row", F.when(condition, new_text).alias("text"))
    row = F.col("row").withField("text", F.coalesce("text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return updated_df.select(row.alias("row")).select("row.*")


def distinct_texts(docs_df: DataFrame) -> DataFrame:
    """Return the distinct ``text`` values, shuffling only texts with a duplicate hash."""
    hashed_df = docs_df.select(
        null_safe_hash(sanitize_text()).alias("digest"), sanitize_text().alias("text")
    )
    duplicate_digests = LookupTable(
        hashed_df.groupBy("digest").count().filter("count > 1").select("digest"),
        "digest",
    )
    deduplicated_df = stage(
        duplicate_digests.attach_to(hashed_df, "semi").select("text").distinct()
    )
    return (
        duplicate_digests.attach_to(hashed_df, "anti")
        .select("text")
        .unionByName(deduplicated_df)
    )


def sample_training_texts(
    docs_df: DataFrame, max_bytes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Sample distinct texts in hash order until each group reaches ``max_bytes``.

    Texts are not truncated, so the last one may take a group over the limit. The sample is
    deterministic: it depends only on the texts and ``by``.
    """
    keys = [*by, "digest"]
    candidates_df = select_texts(docs_df, *by).drop("doc_id")
    sizes_df = candidates_df.select(
        *keys, F.octet_length("text").alias("bytes")
    ).distinct()
    selected_df = add_running_sums(sizes_df, ["digest"], ["bytes"], by).filter(
        F.col("running_bytes") - F.col("bytes") < max_bytes
    )
    sample_df = LookupTable(
        selected_df.select(*keys), *keys, nulls_match=True
    ).attach_to(candidates_df, "semi")
    return stage(sample_df.dropDuplicates(keys).drop("digest"))


def _cast_to_strings(label_cols: Sequence[str]) -> list[Column]:
    return [F.col(name).cast("string") for name in label_cols]


def _build_doc_key(label_cols: Sequence[str]) -> list[Column]:
    return [
        F.col("doc_id").cast("bigint"),
        null_safe_hash(sanitize_text(), *_cast_to_strings(label_cols)).alias("digest"),
    ]


def _pack_rows_with_key(docs_df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    return docs_df.select(F.struct("*").alias("row"), *_build_doc_key(label_cols))


def _build_doc_key_lookup(results_df: DataFrame) -> LookupTable:
    return LookupTable(results_df, *DOC_KEY_COLUMNS, nulls_match=True)
