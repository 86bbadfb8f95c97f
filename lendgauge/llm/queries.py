"""Jobs that run each corpus operator on a data directory and return compact per-document results.

The directory contains ``documents`` and, as needed, ``benchmark``, ``labels`` and
``conversations``. Texts and token ids are reported as digests so that runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.staging import new_run_dir
from lendgauge.llm import chat, language_id, sharding
from lendgauge.llm.corpus import sanitize_text
from lendgauge.llm.decontamination import build_overlap_report
from lendgauge.llm.kneser_ney import train_kneser_ney
from lendgauge.llm.line_dedup import dedup_lines
from lendgauge.llm.packing import pack_documents
from lendgauge.llm.perplexity import flag_by_perplexity
from lendgauge.llm.quality_rules import evaluate_document_quality
from lendgauge.llm.reply_trees import turns_to_reply_trees
from lendgauge.llm.simhash import find_near_duplicate_groups
from lendgauge.llm.token_files import read_token_files, write_token_files
from lendgauge.llm.tokenizing import resolve_vocabulary_path
from lendgauge.sources import files

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data: str, table_name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``table_name`` from a data directory.

    A single small file usually has one row group and would be processed by a single task, so it is
    repartitioned across the available cores.
    """
    path = files.require_path(spark, files.join_path(data, f"{table_name}.parquet"))
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and 1 < (size_mb := files.size(spark, path) >> 20) < 128
    ):
        return df.repartition(min(size_mb, spark.sparkContext.defaultParallelism))
    return df


def chat_transcripts(spark: SparkSession, data: str) -> DataFrame:
    """Format each conversation as training text with its loss mask spans."""
    return chat.format_reply_trees(
        turns_to_reply_trees(read_corpus_table(spark, data, "conversations"))
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then hash the turns and loss text parsed from the output."""
    text = F.col("text")
    parsed = chat.format_reply_trees(turns_to_reply_trees(turns)).select(
        "conv_id",
        chat.parse_turns(text).alias("turns"),
        chat.extract_loss_text(text, F.col("loss_spans")).alias("loss"),
        F.length(text).cast("bigint").alias("formatted_chars"),
    )
    turns_text_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_text_sql}, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def huffman_token_files(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents as Huffman-coded token ids, then read them back and checksum each one."""
    output_dir = out or new_run_dir(spark)
    tokenizer_path = resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_corpus_table(spark, data), output_dir, tokenizer_path, end_id=0
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def outlier_quality_rules(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and outlier test."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_document_quality(read_corpus_table(spark, data))
    return evaluated.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return the pieces with ``ids`` and checksums."""
    pieces = pack_documents(
        docs, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir), end_id=2
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def genetic_packing(
    spark: SparkSession, data: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_corpus_table(spark, data), tokenizer_dir).drop(
        "ids"
    )


def benchmark_overlap(spark: SparkSession, data: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_corpus_table(spark, data)
    benchmark = read_corpus_table(spark, data, "benchmark")
    return build_overlap_report(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def hash_tree_shards(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Write documents to 24 shards; report each placement and its shard in a 25-shard layout."""
    docs = read_corpus_table(spark, data)
    output_dir = out or new_run_dir(spark)
    doc_id = F.col("document.doc_id")
    text_bytes = sanitize_text("document.text").cast("binary")
    return sharding.write_shards(
        docs, output_dir, sharding.build_uniform_layout(24)
    ).select(
        doc_id,
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.choose_shard(doc_id, sharding.build_uniform_layout(25)).alias(
            "grown_shard"
        ),
    )


def unigram_language_id(
    spark: SparkSession, data: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train language identification on two thirds of the documents and predict on all of them."""
    docs = read_corpus_table(spark, data)
    is_held_out = F.expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)")
    pieces = language_id.read_pieces(
        resolve_vocabulary_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    models = language_id.train_language_models(docs.filter(~is_held_out), pieces)
    predictions = language_id.identify_languages(docs, models)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_near_duplicates(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_corpus_table(spark, data)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def kneser_ney_perplexity(spark: SparkSession, data: str) -> DataFrame:
    """Flag documents by perplexity, training on those whose labels are all good and non-toxic."""
    docs = read_corpus_table(spark, data)
    trusted_ids = (
        read_corpus_table(spark, data, "labels")
        .groupBy("doc_id")
        .agg(F.expr("every(quality <=> 1 AND toxic <=> 0) AS is_trusted"))
        .filter("is_trusted")
    )
    trusted_docs = LookupTable(trusted_ids, "doc_id").attach_to(
        docs.select("doc_id", "text"), "semi"
    )
    return flag_by_perplexity(docs, train_kneser_ney(trusted_docs)).drop("digest")


def bloom_line_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's dropped boilerplate line count and a digest of the remaining text."""
    return dedup_lines(read_corpus_table(spark, data)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
