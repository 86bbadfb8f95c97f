"""Detect near-duplicate documents with SimHash fingerprints (Charikar, 2002)."""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.staging import stage, stage_with_metrics
from lendgauge.llm.batches import Columns, map_chunks
from lendgauge.llm.components import connected_components
from lendgauge.llm.corpus import DOC_KEY_COLUMNS, select_texts, join_doc_results
from lendgauge.llm.hamming import find_close_pairs

_SHINGLE_BATCH_SIZE = 60_000


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching parameters. ``segments`` affects only search performance."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segments: int = 2


def compute_fingerprints(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's document key and the 64-bit ``fingerprint`` of its full text.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than
    half of the XXH64 hashes of the space-joined shingles, including duplicates. A text shorter than
    a shingle is treated as one shingle, and a text with no words has fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint_chunk, config.shingle_words, config.seed)
    return map_chunks(
        select_texts(docs), fingerprint_fn, "fingerprint bigint", keep=DOC_KEY_COLUMNS
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's document key, ``fingerprint``, ``component_id`` and ``is_first`` flag.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and ``is_first`` marks its first document.
    Fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint 0 and are matched normally. Rows with the same id are
    matched only by text, and the smaller text hash sorts first; identical rows get identical
    results. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    Empty input returns no rows, and extra columns are ignored.
    """
    fingerprints = stage(compute_fingerprints(docs, config))
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOC_KEY_COLUMNS)
    unique_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    edges = find_close_pairs(
        unique_fingerprints.select("fingerprint"), config.max_distance, config.segments
    )
    non_root_nodes = connected_components(edges).toDF("fingerprint", "root")
    components = non_root_nodes.unionByName(
        non_root_nodes.selectExpr("root AS fingerprint", "root").distinct()
    )

    # Most documents have no near duplicates, so exclude singleton groups from the lookup tables.
    members = stage(
        unique_fingerprints.join(components, "fingerprint", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "coalesce(root, fingerprint) AS root", "first")
    )
    first_by_root = LookupTable(
        members.groupBy("root").agg(F.min("first").alias("first")), "root"
    )
    first_by_fingerprint = LookupTable(
        first_by_root.attach_to(members.drop("first")).drop("root"), "fingerprint"
    )
    first_key = F.coalesce("first", sort_key)
    return first_by_fingerprint.attach_to(fingerprints, "left").select(
        *fingerprints.columns,
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep only the first row of each :func:`find_near_duplicate_groups` group, with all columns.

    Ties between rows with the same id and text are broken by the smallest hash of the full row.
    """
    key_counts = (
        find_near_duplicate_groups(docs, config)
        .groupBy(*DOC_KEY_COLUMNS, "is_first")
        .count()
    )
    duplicate_keys, metrics = stage_with_metrics(
        key_counts.filter("NOT is_first OR count > 1").drop("count"),
        repeated=F.count_if("is_first"),
    )
    joined = join_doc_results(docs, duplicate_keys)
    deduplicated = joined.filter("is_first IS NULL").select("row")
    if metrics["repeated"]:
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            joined.filter("is_first")
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(canonical_row)
            .select("row")
        )
    return deduplicated.select("row.*")


def _fingerprint_chunk(shingle_words: int, seed: int, chunk: pa.RecordBatch) -> Columns:
    bit_votes = np.zeros((len(chunk), 64), np.int64)
    texts = chunk["text"].cast(pa.large_binary()).to_pylist()
    for doc_votes, text in zip(bit_votes, texts, strict=True):
        words = text.lower().split()
        shifted_words = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(seed)
        )
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        ):
            bit_counts = (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            doc_votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return {"fingerprint": np.packbits(bit_votes > 0).view(np.int64)}
