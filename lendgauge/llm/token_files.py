"""Read and write a corpus as Huffman-coded token ids.

A token folder contains two Parquet tables:

* ``code`` has a single row: ``lengths`` (the canonical code length in bits, one byte per token id)
  and ``block_ids``. It is written last, so it also serves as a completion marker.
* ``documents`` has one row per document, sorted by ``doc_id`` across files: ``start`` and ``stop``
  (corpus-wide token offsets, ``stop`` exclusive), ``n_tokens``, the bitstream ``content``, and
  ``checkpoints``, the bit offset of each block in the bitstream.
"""

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendgauge.distributed.staging import stage
from lendgauge.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
)
from lendgauge.llm.corpus import DOC_KEY_COLUMNS, select_texts
from lendgauge.llm.huffman import Bitstreams, HuffmanCode, compute_code_lengths
from lendgauge.llm.tokenizing import Encoder
from lendgauge.sources.files import join_path

_SORT_COLUMNS = ("sort_id", "digest", "row_id")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    ids_per_block: int = 256,
    ids_per_file: int = 64_000_000,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write a new token ``folder``.

    All files share one Huffman code, built from corpus-wide token frequencies. Texts are tokenized
    once and compressed before the shuffle.

    A null or empty text produces only ``end_id``. Rows are not deduplicated; ties on ``doc_id`` are
    ordered by text hash, and null ids sort last. Empty input produces a folder with no documents.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = Encoder(spark, tokenizer_path, end_id)
    id_dtype = np.dtype("<u2" if encoder.id_count <= 1 << 16 else "<u4")
    tokens = stage(_tokenize_documents(docs, encoder, id_dtype))
    counts = _count_token_ids(tokens, encoder.id_count, id_dtype)
    code = HuffmanCode(compute_code_lengths(counts, max_bits), ids_per_block)
    n_files = max(
        spark.sparkContext.defaultParallelism, -(-int(counts.sum()) // ids_per_file)
    )

    running_window = (
        Window.partitionBy("file")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        F.col("file_start") + F.sum("n_tokens").over(running_window) - F.col("n_tokens")
    )
    (
        _encode_documents(tokens, code, id_dtype, n_files)
        .repartitionById(n_files, "file")
        .withColumn("start", start)
        .sortWithinPartitions("file", *_SORT_COLUMNS)
        .withColumn("stop", F.col("start") + F.col("n_tokens"))
        .select("doc_id", "start", "stop", "n_tokens", "checkpoints", "content")
        .write.parquet(join_path(folder, "documents"))
    )
    header = [
        F.lit(code.lengths.tobytes()).alias("lengths"),
        F.lit(ids_per_block).alias("block_ids"),
    ]
    spark.range(1, numPartitions=1).select(*header).write.parquet(
        join_path(folder, "code")
    )


def read_huffman_code(spark: SparkSession, folder: str) -> HuffmanCode:
    """Read the Huffman code from a token folder."""
    header = spark.read.parquet(join_path(folder, "code")).first()
    return HuffmanCode(np.frombuffer(header.lengths, np.uint8), header.block_ids)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
    return _decode_documents(
        spark.read.parquet(join_path(folder, "documents")),
        read_huffman_code(spark, folder),
    )


def read_token_range(
    spark: SparkSession, folder: str, begin: int, end: int
) -> DataFrame:
    """Read the tokens at corpus offsets ``[begin, end)``, with the schema of :func:`read_token_files`.

    Documents are trimmed to the range. Files outside it are skipped using Parquet statistics, and
    only overlapping blocks are decoded.
    """
    code = read_huffman_code(spark, folder)
    block_size = code.block_ids
    doc_end_sql = f"least(n_tokens, {end:d} - start)"
    blocks = (
        spark.read.parquet(join_path(folder, "documents"))
        .filter(f"{begin:d} < {end:d} AND start < {end:d} AND stop > {begin:d}")
        .selectExpr(
            "*", f"int(greatest({begin:d} - start, 0) DIV {block_size}) AS skip"
        )
        .selectExpr(
            "doc_id",
            f"start + skip * {block_size}L AS start",
            f"{doc_end_sql} - skip * {block_size}L AS n_tokens",
            f"slice(checkpoints, skip + 1, int(ceil({doc_end_sql} / {block_size})) - skip) AS checkpoints",
            "content",
        )
    )
    return (
        _decode_documents(blocks, code)
        .selectExpr("*", f"int(greatest({begin:d} - start, 0)) AS early")
        .selectExpr(
            "doc_id",
            "start + early AS start",
            "n_tokens - early AS n_tokens",
            "substring(ids, 4 * early + 1) AS ids",
        )
    )


def _tokenize_documents(
    docs: DataFrame, encoder: Encoder, id_dtype: np.dtype
) -> DataFrame:
    def tokenize(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(chunk["text"])
        return {
            "n_tokens": np.diff(offsets),
            "ids": to_binary_array(ids.astype(id_dtype), offsets),
        }

    tokens = map_chunks(
        select_texts(docs),
        tokenize,
        "n_tokens bigint, ids binary",
        keep=DOC_KEY_COLUMNS,
    )
    # The row id breaks ties so heavily duplicated rows can span several files, avoiding skew.
    return tokens.withColumns(
        {
            "sort_id": F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max)),
            "row_id": F.monotonically_increasing_id(),
        }
    )


def _count_token_ids(
    tokens: DataFrame, vocab_size: int, id_dtype: np.dtype
) -> np.ndarray:
    """Count the occurrences of each token id. Collects at most ``vocab_size`` rows to the driver."""

    def count(chunk: pa.RecordBatch) -> Columns:
        chunk_counts = np.bincount(flatten_bytes(chunk["ids"])[0].view(id_dtype))
        return {
            "token_id": np.flatnonzero(chunk_counts),
            "times": chunk_counts[chunk_counts > 0],
        }

    partial_counts = map_chunks(
        tokens.select("ids"), count, "token_id int, times bigint", sized_by="ids"
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, frequency in (
        partial_counts.groupBy("token_id").sum("times").collect()
    ):
        counts[token_id] = frequency
    return counts


def _encode_documents(
    tokens: DataFrame, code: HuffmanCode, id_dtype: np.dtype, n_files: int
) -> DataFrame:
    """Huffman-encode each document and add its ``file`` and that file's token offset, ``file_start``.

    Range boundaries are computed from the sort keys alone; one row per file is collected.
    """
    key_ranges = sorted(
        tokens.select(*_SORT_COLUMNS, "n_tokens")
        .repartitionByRange(n_files, *_SORT_COLUMNS)
        .groupBy(F.spark_partition_id().alias("file"))
        .agg(F.min(F.struct(*_SORT_COLUMNS)), F.sum("n_tokens"))
        .drop("file")
        .collect()
    )
    lower_bounds = [tuple(key) for key, _ in key_ranges]
    file_starts = lengths_to_offsets([n_tokens for _, n_tokens in key_ranges])

    def encode(chunk: pa.RecordBatch) -> Columns:
        n_tokens = chunk["n_tokens"].to_numpy()
        streams = code.encode(
            flatten_bytes(chunk["ids"])[0].view(id_dtype), lengths_to_offsets(n_tokens)
        )
        keys = zip(*(chunk[name].to_pylist() for name in _SORT_COLUMNS), strict=True)
        file_indices = [bisect_right(lower_bounds, key) - 1 for key in keys]
        return {
            "file": file_indices,
            "file_start": file_starts[file_indices],
            "checkpoints": to_list_array(
                streams.checkpoints, lengths_to_offsets(code.block_counts(n_tokens))
            ),
            "content": to_binary_array(streams.content, streams.content_offsets),
        }

    schema = "file int, file_start bigint, checkpoints array<bigint>, content binary"
    return map_chunks(
        tokens, encode, schema, ("doc_id", "n_tokens", *_SORT_COLUMNS), sized_by="ids"
    )


def _decode_documents(documents: DataFrame, code: HuffmanCode) -> DataFrame:
    def decode(chunk: pa.RecordBatch) -> Columns:
        n_tokens = chunk["n_tokens"].to_numpy()
        checkpoints = chunk["checkpoints"].flatten()
        streams = Bitstreams(*flatten_bytes(chunk["content"]), checkpoints.to_numpy())
        return {
            "ids": to_binary_array(
                code.decode(streams, n_tokens), lengths_to_offsets(n_tokens)
            )
        }

    keep_columns = ("doc_id", "start", "n_tokens")
    return map_chunks(documents, decode, "ids binary", keep_columns, sized_by="content")
