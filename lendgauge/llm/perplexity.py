"""Filter documents by perplexity under a Kneser-Ney model trained on trusted text.

Documents are batched into *blocks*. Each block sends one lookup request to every model shard it
needs and receives that shard's contribution to each document's log probability. To handle skew, hot
shards are replicated across salt buckets (the ``lane`` column) and requests are salted by block.
Each join task stays small even if every word maps to one shard, and replication grows only linearly
with the corpus.

Requests are larger than the source text, so a large corpus is scored in several *passes* over
disjoint subsets of the documents. Only one pass's requests are on disk at a time.
"""

from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.quantiles import exact_quantiles
from lendgauge.distributed.staging import freeing_shuffles, stage, stage_with_metrics
from lendgauge.llm.batches import (
    Columns,
    arrow_layout,
    to_list_array,
    map_chunks,
    map_groups,
    find_run_starts,
)
from lendgauge.llm.corpus import DOC_KEY_COLUMNS, select_texts, exclude_documents
from lendgauge.llm.kneser_ney import KneserNeyModel, NgramShard, SmoothingParams
from lendgauge.llm.ngrams import pack_by_shard, compute_sort_keys
from lendgauge.llm.packed_rows import pack_rows, unpack_rows

BLOCK_BYTES = 2 << 20
NGRAMS_PER_LANE = 8_000_000
NGRAMS_PER_PASS = 3_000_000
MAX_PASSES = 5
# Store costs as fixed-point integers at this scale so that sums are order-independent.
_UNITS_PER_NAT = 1 << 20
_DOCUMENT_SCHEMA = "doc_id bigint, digest bigint, lang string, n_words bigint"
_MESSAGE_SCHEMA = (
    f"block bigint, packed binary, documents array<struct<{_DOCUMENT_SCHEMA}>>"
)


def score_perplexity(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return each row's key, ``lang``, ``n_words`` and ``perplexity`` (including the end token)."""
    texts = select_texts(docs, "lang")
    salt_counts, num_passes = _plan_salts_and_passes(
        texts.select("text"), model.smoothing
    )
    pass_id = F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), F.lit(num_passes))
    with freeing_shuffles(docs.sparkSession):
        results = [
            stage(_run_scoring_pass(texts.filter(pass_id == i), model, salt_counts))
            for i in range(num_passes)
        ]
    return reduce(DataFrame.unionByName, results)


def _run_scoring_pass(
    texts: DataFrame, model: KneserNeyModel, salt_counts: LookupTable
) -> DataFrame:
    # Sort so that task retries produce the same block boundaries.
    indexed_texts = texts.sortWithinPartitions(*DOC_KEY_COLUMNS).withColumn(
        "block", F.monotonically_increasing_id()
    )
    build_requests = partial(_build_lookup_requests, model.smoothing)
    requests = map_chunks(
        indexed_texts,
        build_requests,
        f"shard int, {_MESSAGE_SCHEMA}",
        chunk_bytes=BLOCK_BYTES,
    )
    salted_requests = salt_counts.attach_to(requests).selectExpr(
        "*", "pmod(xxhash64(block), lanes) AS lane"
    )
    shard_replicas = salt_counts.attach_to(model.counts).selectExpr(
        "*", "explode(sequence(0, lanes - 1)) lane"
    )

    build_responses = partial(_build_lookup_responses, model.smoothing)
    arrow_schema = arrow_layout(_MESSAGE_SCHEMA)
    responses = (
        salted_requests.drop("lanes")
        .groupBy("shard", "lane")
        .cogroup(shard_replicas.drop("lanes").groupBy("shard", "lane"))
        .applyInArrow(
            lambda asked, counts: pa.table(
                build_responses(asked, counts), arrow_schema
            ),
            _MESSAGE_SCHEMA,
        )
    )
    return map_groups(
        responses,
        ["block"],
        _compute_perplexities,
        f"{_DOCUMENT_SCHEMA}, perplexity double",
    )


def flag_by_perplexity(
    docs: DataFrame, model: KneserNeyModel, keep_share: float = 0.9
) -> DataFrame:
    """Return :func:`score_perplexity` results with a per-language ``threshold`` and ``kept`` flag.

    The threshold is the exact ``keep_share`` quantile of perplexity within each ``lang``. Documents
    at or below it are kept, so ties get the same result. Texts in the model's training set score
    far lower than other texts of the same quality.

    A text with no words, including a null or empty one, has null perplexity and is not kept. Null
    languages form their own group. Every row gets a result and counts toward the quantile, including
    duplicates and rows with null ids. Empty input returns no rows, and extra columns are ignored.
    """
    if not 0 <= keep_share <= 1:
        raise ValueError("keep_share must lie between 0 and 1")
    perplexity = F.when(F.col("n_words") > 0, F.col("perplexity"))
    scores = score_perplexity(docs, model).withColumn("perplexity", perplexity)
    quantile = {"threshold": Fraction(keep_share).limit_denominator(10_000)}
    thresholds = exact_quantiles(scores, "perplexity", quantile, by=["lang"])
    with_thresholds = LookupTable(thresholds, "lang", nulls_match=True).attach_to(
        scores, "left"
    )
    return with_thresholds.selectExpr(
        "*", "coalesce(perplexity <= threshold, false) AS kept"
    )


def drop_high_perplexity(
    docs: DataFrame, model: KneserNeyModel, keep_share: float = 0.9
) -> DataFrame:
    """Filter ``docs`` to the rows kept by :func:`flag_by_perplexity`, preserving all columns."""
    return exclude_documents(
        docs, flag_by_perplexity(docs, model, keep_share).filter("NOT kept"), "lang"
    )


def _plan_salts_and_passes(
    texts: DataFrame, smoothing: SmoothingParams
) -> tuple[LookupTable, int]:
    """Return the salt count (``lanes``) for each ``shard`` the texts use, and the pass count."""
    chunk_counts = map_chunks(
        texts, partial(_count_ngrams_per_shard, smoothing), "shard int, ngrams bigint"
    )
    shard_totals, metrics = stage_with_metrics(
        chunk_counts.groupBy("shard").agg(F.sum("ngrams").alias("ngrams")),
        ngrams=F.expr("coalesce(sum(ngrams), 0)"),
    )
    num_passes = min(MAX_PASSES, metrics["ngrams"] // NGRAMS_PER_PASS + 1)
    salt_counts = shard_totals.selectExpr(
        "shard", f"ngrams div {num_passes * NGRAMS_PER_LANE} + 1 AS lanes"
    )
    return LookupTable(salt_counts, "shard"), num_passes


def _count_ngrams_per_shard(
    smoothing: SmoothingParams, chunk: pa.RecordBatch
) -> Columns:
    shard_ids = smoothing.shards.shard_of(smoothing.coder.encode(chunk["text"])[0])
    shards, ngram_counts = np.unique(shard_ids, return_counts=True)
    return {"shard": shards, "ngrams": ngram_counts}


def _build_lookup_requests(
    smoothing: SmoothingParams, block: pa.RecordBatch
) -> Columns:
    """Build one request per shard, pairing each n-gram with its document's index in the block.

    The block's first request also carries the document metadata.
    """
    ngrams, ngrams_per_doc = smoothing.coder.encode(block["text"])
    doc_idx = np.repeat(np.arange(len(block)), ngrams_per_doc)
    shard_ids = smoothing.shards.shard_of(ngrams)
    order = np.argsort(compute_sort_keys(ngrams))
    for key in (doc_idx, shard_ids):
        # Downcast to the smallest dtype so that NumPy can use radix sort.
        order = order[
            np.argsort(key.astype(np.min_scalar_type(key.max()))[order], kind="stable")
        ]
    columns = [column[order] for column in (doc_idx, *ngrams)]
    shards, packed = zip(*pack_by_shard(shard_ids[order], columns), strict=True)
    metadata_columns = [*DOC_KEY_COLUMNS, "lang"]
    documents = pa.StructArray.from_arrays(
        [*(block[name] for name in metadata_columns), pa.array(ngrams_per_doc - 1)],
        [*metadata_columns, "n_words"],
    )
    return {
        "shard": shards,
        "block": [block["block"][0].as_py()] * len(shards),
        "packed": packed,
        "documents": to_list_array(
            documents, np.array([0] + [len(block)] * len(shards))
        ),
    }


def _build_lookup_responses(
    smoothing: SmoothingParams, asked: pa.Table, counts: pa.Table
) -> Columns:
    shard = NgramShard(smoothing, counts)
    responses = []
    for request in asked["packed"]:
        doc_idx, *words = unpack_rows(request.as_py())
        nats = -np.log(shard.factors(np.array(words)))
        doc_starts = find_run_starts(doc_idx)
        costs = np.add.reduceat(
            np.rint(nats * _UNITS_PER_NAT).astype(np.int64), doc_starts
        )
        # Factors above one give negative costs. Packed values are unsigned, so split by sign.
        responses.append(
            pack_rows(
                [doc_idx[doc_starts], np.maximum(costs, 0), np.maximum(-costs, 0)]
            )
        )
    return {
        "block": asked["block"],
        "packed": responses,
        "documents": asked["documents"],
    }


def _compute_perplexities(answers: pa.Table) -> Columns:
    documents = pa.RecordBatch.from_struct_array(
        answers["documents"].combine_chunks().flatten()
    )
    total_costs = np.zeros(len(documents), np.int64)
    for response in answers["packed"]:
        doc_idx, positive_part, negative_part = unpack_rows(response.as_py())
        total_costs[doc_idx] += positive_part - negative_part
    perplexity = np.exp(
        total_costs / _UNITS_PER_NAT / (documents["n_words"].to_numpy() + 1)
    )
    return {name: documents[name] for name in documents.column_names} | {
        "perplexity": perplexity
    }
