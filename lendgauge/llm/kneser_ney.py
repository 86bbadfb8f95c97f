"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), as sharded counts.

The probability of a word needs the counts of every suffix of its n-gram and of their contexts. All
of these share the second-to-last word (the pivot), so sharding by pivot keeps each lookup within
one shard. A shard stores its highest-order n-grams and derives the lower orders when loaded. The
bigrams of a pivot that spans several shards are aggregated across them and replicated to each.

Only the unigram counts of words with short ids are sent to every task. The count of a hashed word
is sent to the shard where it is the pivot, and to the shards where it ends a bigram.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.staging import freeing_shuffles, stage, stage_with_metrics
from lendgauge.llm.batches import (
    Columns,
    arrow_layout,
    to_list_array,
    map_chunks,
    map_groups,
    find_run_starts,
)
from lendgauge.llm.corpus import distinct_texts
from lendgauge.llm.ngrams import (
    BEGIN,
    HASHED,
    RESERVED_IDS,
    NgramCoder,
    ShardMap,
    pack_by_shard,
    compute_sort_keys,
    tokenize_words,
)
from lendgauge.llm.packed_rows import pack_rows, unpack_rows

NGRAMS_PER_SHARD = 1_000_000
COUNT_CHUNK_BYTES = 4 << 20
# Number of short ids. This affects storage and sharding only, not the model's vocabulary.
SHORT_IDS = 65_536
_RARE_COUNTS = range(1, 5)
_SHARD_SCHEMA = (
    "shard int, counts binary, unigrams array<struct<word bigint, times bigint>>,"
    " split_bigrams array<struct<first int, last int, pivot bigint, word bigint, times bigint>>,"
    " rare array<struct<length int, times bigint, ngrams bigint>>"
)

# The word id columns of n-grams of one order, followed by their counts.
NgramCounts = np.ndarray


@dataclass(frozen=True)
class SmoothingParams:
    """Model parameters held by every task; their size is bounded by the number of short ids.

    ``discounts`` maps each order to the discounts for counts 0, 1, 2 and 3 or more. ``unigrams``
    holds the counts of the short ids, and ``total`` is the sum over all words. ``floor`` is the
    uniform share of the discounted mass for each trusted word, the end token and the unknown word.
    """

    coder: NgramCoder
    shards: ShardMap
    discounts: dict[int, np.ndarray]
    unigrams: np.ndarray
    total: int
    floor: float


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. A row of ``counts`` packs n-grams of one ``length`` for one ``shard``."""

    smoothing: SmoothingParams
    counts: DataFrame


def train_kneser_ney(trusted_docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train a model on the distinct texts of ``trusted_docs``; more text creates more shards.

    Nothing is sampled or pruned, so a word is unknown only if no trusted text contains it. Null
    texts are treated as empty, and other columns are ignored. Empty input gives an empty vocabulary.
    """
    texts = distinct_texts(trusted_docs)
    with freeing_shuffles(trusted_docs.sparkSession):
        return _train(texts, order)


def _train(texts: DataFrame, order: int) -> KneserNeyModel:
    coder, shards = _build_coder_and_shard_map(texts, order)
    count_fn = partial(_count_ngrams, coder, shards)
    partial_counts = map_chunks(
        texts, count_fn, "shard int, counts binary", chunk_bytes=COUNT_CHUNK_BYTES
    )
    shard_counts = stage(_merge_shard_counts(partial_counts, coder, shards))

    split_bigrams = shard_counts.selectExpr("inline(split_bigrams)")
    bigrams = stage(_sum_counts(split_bigrams, "first", "last", "pivot", "word"))
    unigrams, metrics = stage_with_metrics(
        _unigrams(shard_counts, bigrams, coder),
        total=F.expr("coalesce(sum(times), 0)"),
        **{
            f"seen_{count}": F.expr(f"count_if(least(times, 3) = {count})")
            for count in (1, 2, 3)
        },
    )
    unigram_spans = unigrams.selectExpr("inline(needed_by)", "word", "times")
    span_counts = stage(
        _pack_by_shard_span(bigrams, "pivot", "word").unionByName(
            _pack_by_shard_span(unigram_spans, "word")
        )
    )
    counts = shard_counts.selectExpr(
        "shard", f"{order} AS length", "counts"
    ).unionByName(
        span_counts.selectExpr(
            "explode(sequence(first, last)) AS shard", "length", "counts"
        )
    )

    discounts = _estimate_discounts_by_order(
        shard_counts.selectExpr("inline(rare)"), {1: unigrams, 2: bigrams}, order
    )
    total = metrics["total"]
    counts_of_counts = [metrics[f"seen_{count}"] for count in (1, 2, 3)]
    floor = (
        discounts[1][1:] @ counts_of_counts / total / (sum(counts_of_counts) + 1)
        if total
        else 0.5
    )
    smoothing = SmoothingParams(
        coder,
        shards,
        discounts,
        _collect_short_id_counts(unigrams, coder),
        total,
        floor,
    )
    return KneserNeyModel(smoothing, counts)


def estimate_discounts(*counts_of_counts: int) -> np.ndarray:
    """Estimate discounts for counts 0 to 3 from the numbers of n-grams seen 1, 2, 3 and 4 times.

    A count with too little data for its own estimate falls back to the single discount of plain
    Kneser-Ney, or to 0.5 if that cannot be estimated either.
    """
    n1, n2 = counts_of_counts[:2]
    base_discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    discounts = [0.0]
    for count, (n_current, n_next) in enumerate(pairwise(counts_of_counts), 1):
        estimate = count - (count + 1) * base_discount * n_next / max(n_current, 1)
        discounts.append(
            estimate if n_current and 0 < estimate < count else base_discount
        )
    return np.array(discounts)


class NgramShard:
    """The ``counts`` of one shard, unpacked and indexed for lookups."""

    def __init__(self, smoothing: SmoothingParams, counts: pa.Table):
        self._smoothing, self._orders = smoothing, []
        order = smoothing.coder.order
        rows = counts.to_pylist()

        def load_counts(length: int) -> NgramCounts:
            parts = [
                unpack_rows(row["counts"]) for row in rows if row["length"] == length
            ]
            return np.hstack([np.zeros((length + 1, 0), np.int64), *parts])

        tables, (words, word_counts) = _count_all_orders(
            load_counts(order)
        ), load_counts(1)
        if order > 2:
            is_unsplit = ~smoothing.shards.is_split(tables[2][0])
            tables[2] = np.hstack([tables[2][:, is_unsplit], load_counts(2)])
        columns = [words, *tables[2][:-1], *tables[order][1:-2]]
        self._words = pd.Index(
            pd.unique(np.concatenate([pd.unique(column) for column in columns]))
        )
        # A lookup miss returns index -1, which selects the appended default value.
        self._unigrams = np.zeros(len(self._words) + 1, np.int64)
        self._unigrams[self._words.get_indexer(words)] = word_counts
        for length in range(2, order + 1):
            self._open_order(tables.pop(length), smoothing.discounts[length])

    def unigram_probabilities(self, words: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probability of each word.

        Valid only for short ids, this shard's pivots and the words seen after those pivots.
        """
        smoothing = self._smoothing
        short_ids = self._smoothing.coder.short(words)
        counts = smoothing.unigrams[short_ids]
        is_hashed = short_ids == HASHED
        counts[is_hashed] = self._unigrams[self._words.get_indexer(words[is_hashed])]
        discounted_counts = counts - smoothing.discounts[1][np.minimum(counts, 3)]
        return discounted_counts / max(smoothing.total, 1) + smoothing.floor

    def factors(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one factor per n-gram; the product of a text's factors is its probability.

        A factor is the probability of the last word given its context, except that a hashed word's
        unigram probability is deferred to the next n-gram, where it is the pivot. A shard thus does
        not need that probability after a pivot that the word never followed, where it cancels out.
        """
        num_short_ids = self._smoothing.coder.short_ids
        unigram_probs = self.unigram_probabilities(ngrams[-1])
        deferred_probs = np.where(ngrams[-1] < num_short_ids, 1, unigram_probs)
        *context_words, last_word = map(self._words.get_indexer, ngrams)
        factors = unigram_probs / deferred_probs
        context = 0
        for word, (context_index, backoffs, ngram_index, discounted_probs) in zip(
            context_words, self._orders, strict=True
        ):
            context = context_index.get_indexer(self._keys(context, word))
            factors *= backoffs[context]
            factors += (
                discounted_probs[
                    ngram_index.get_indexer(self._keys(context, last_word))
                ]
                / deferred_probs
            )
        is_hashed = ngrams[0] >= num_short_ids
        factors[is_hashed] *= self.unigram_probabilities(ngrams[0][is_hashed])
        return factors

    def _open_order(self, table: NgramCounts, discounts: np.ndarray) -> None:
        """Index the next higher order; n-grams that share a context must be contiguous."""
        *context_words, last_word, counts = table
        keys = self._keys(0, self._words.get_indexer(context_words[0]))
        for word, (context_index, *_) in zip(
            context_words[1:], self._orders, strict=True
        ):
            keys = self._keys(
                context_index.get_indexer(keys), self._words.get_indexer(word)
            )
        run_starts = find_run_starts(keys)
        context = np.repeat(
            np.arange(len(run_starts)), np.diff(run_starts, append=len(counts))
        )
        totals = np.add.reduceat(counts, run_starts)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        self._orders.append(
            (
                pd.Index(keys[run_starts]),
                np.append(np.add.reduceat(ngram_discounts, run_starts) / totals, 1),
                pd.Index(self._keys(context, self._words.get_indexer(last_word))),
                np.append((counts - ngram_discounts) / totals[context], 0),
            )
        )

    def _keys(self, contexts: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        """Build composite keys from context and word indices; a miss (-1) matches no stored key."""
        return contexts * (len(self._words) + 1) + words


def _sum_counts(partial_counts: DataFrame, *keys: str) -> DataFrame:
    return partial_counts.groupBy(*keys).agg(F.sum("times").alias("times"))


def _build_coder_and_shard_map(
    texts: DataFrame, order: int
) -> tuple[NgramCoder, ShardMap]:
    """Build a coder with short ids for the most frequent words, and frequency-balanced shards."""
    word_counts = _sum_counts(
        map_chunks(texts, _count_words, "word string, times bigint"), "word"
    )
    staged_counts, metrics = stage_with_metrics(
        word_counts,
        uses=F.expr("coalesce(sum(if(word IS NULL, 0, times)), 0)"),
        texts=F.expr("coalesce(sum(if(word IS NULL, times, 0)), 0)"),
    )
    top_words = (
        staged_counts.dropna()
        .orderBy(F.desc("times"), "word")
        .take(SHORT_IDS - RESERVED_IDS)
    )
    coder = NgramCoder([row.word for row in top_words], order)
    top_counts = [row.times for row in top_words]
    occurrences = np.array([0] * RESERVED_IDS + top_counts, np.int64)
    occurrences[[HASHED, BEGIN]] = metrics["uses"] - sum(top_counts), metrics["texts"]
    return coder, ShardMap(coder, occurrences, NGRAMS_PER_SHARD)


def _count_words(chunk: pa.RecordBatch) -> Columns:
    """Count the words in a chunk; the row with a null word holds the number of texts."""
    words = tokenize_words(chunk["text"])[0]
    word_counts = pa.concat_arrays(
        [words, pa.nulls(len(chunk), words.type)]
    ).value_counts()
    return {"word": word_counts.field("values"), "times": word_counts.field("counts")}


def _count_ngrams(
    coder: NgramCoder, shards: ShardMap, chunk: pa.RecordBatch
) -> Columns:
    ngrams = coder.encode(chunk["text"])[0]
    row_shards, *columns = _count_distinct_rows([shards.shard_of(ngrams), *ngrams])
    shard_ids, packed = zip(*pack_by_shard(row_shards, columns), strict=True)
    return {"shard": shard_ids, "counts": packed}


def _merge_shard_counts(
    partial_counts: DataFrame, coder: NgramCoder, shards: ShardMap
) -> DataFrame:
    """Merge each shard's counts incrementally, so that a task holds only distinct n-grams."""
    arrow_schema = arrow_layout(_SHARD_SCHEMA)

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, num_pending = [], 0
        for batch in batches:
            for packed in batch["counts"]:
                parts.append(np.array(unpack_rows(packed.as_py())))
                num_pending += len(parts[-1][0])
                if num_pending > NGRAMS_PER_SHARD // 2:
                    parts, num_pending = [_merge_counts(parts)], 0
        summary = _summarize_shard(coder, shards, _merge_counts(parts))
        yield pa.RecordBatch.from_pydict(
            {"shard": batch["shard"][:1], **summary}, arrow_schema
        )

    return partial_counts.groupBy("shard").applyInArrow(merge_batches, _SHARD_SCHEMA)


def _summarize_shard(
    coder: NgramCoder, shards: ShardMap, highest_order_counts: NgramCounts
) -> Columns:
    """Return a shard's packed counts and its partial aggregates for the cross-shard totals."""
    tables = _count_all_orders(highest_order_counts)
    # A bigram model has no earlier word to salt a pivot with, so its first shard has all its counts.
    is_split = shards.is_split(tables[2][0]) & (coder.order > 2)
    split_bigrams, tables[2] = tables[2][:, is_split], tables[2][:, ~is_split]
    first_shard, last_shard = (
        bounds[split_bigrams[0]].astype(np.int32)
        for bounds in (shards.first, shards.last)
    )
    # Emit hashed pivots with a zero count so that this shard receives their unigram totals.
    hashed_pivots = np.unique(tables[2][0][tables[2][0] >= coder.short_ids])
    words, word_counts = _merge_counts(
        [
            _count_distinct_rows([tables[2][1]]),
            np.array([hashed_pivots, np.zeros_like(hashed_pivots)]),
        ]
    )
    counts_of_counts = [
        (length, count, np.count_nonzero(table[-1] == count))
        for length, table in tables.items()
        for count in _RARE_COUNTS
    ]
    return {
        "counts": [pack_rows(highest_order_counts)],
        "unigrams": _to_struct_list(word=words, times=word_counts),
        "split_bigrams": _to_struct_list(
            first=first_shard,
            last=last_shard,
            pivot=split_bigrams[0],
            word=split_bigrams[1],
            times=split_bigrams[2],
        ),
        "rare": [counts_of_counts],
    }


def _count_all_orders(highest_order_counts: NgramCounts) -> dict[int, NgramCounts]:
    """Return the counts for each order, down to bigrams.

    The highest order has raw counts; the others have continuation counts (distinct preceding words).
    """
    order = len(highest_order_counts) - 1
    tables = {order: highest_order_counts}
    for length in range(order - 1, 1, -1):
        *context, _, last_word, _ = tables[length + 1]
        tables[length] = _count_distinct_rows([*context, last_word])
    return tables


def _unigrams(
    shard_counts: DataFrame, bigrams: DataFrame, coder: NgramCoder
) -> DataFrame:
    """Aggregate unigram counts; ``needed_by`` lists the shard spans that need each hashed word."""
    shard_unigrams = shard_counts.selectExpr(
        "shard AS first", "shard AS last", "inline(unigrams)"
    )
    partial_counts = shard_unigrams.unionByName(
        bigrams.selectExpr("first", "last", "word", "1L AS times")
    )
    span = F.when(F.col("word") >= coder.short_ids, F.struct("first", "last"))
    # A word has few rows per task, so map-side aggregation would only widen the shuffled rows.
    by_word = partial_counts.repartition("word").groupBy("word")
    return by_word.agg(
        F.sum("times").alias("times"), F.collect_list(span).alias("needed_by")
    )


def _estimate_discounts_by_order(
    rare: DataFrame, cross_shard_counts: dict[int, DataFrame], order: int
) -> dict[int, np.ndarray]:
    """Estimate discounts from per-shard counts of counts (``rare``) and ``cross_shard_counts``."""
    for length, table in cross_shard_counts.items():
        rare_ngrams = table.where(F.col("times").isin(*_RARE_COUNTS))
        rare = rare.unionByName(
            rare_ngrams.selectExpr(f"{length} AS length", "times", "1L AS ngrams")
        )
    totals = rare.groupBy("length", "times").sum("ngrams").collect()
    counts_of_counts = {
        (length, count): num_ngrams for length, count, num_ngrams in totals
    }
    return {
        length: estimate_discounts(
            *(counts_of_counts.get((length, count), 0) for count in _RARE_COUNTS)
        )
        for length in range(1, order + 1)
    }


def _collect_short_id_counts(unigrams: DataFrame, coder: NgramCoder) -> np.ndarray:
    table = (
        unigrams.where(F.col("word") < coder.short_ids)
        .select("word", "times")
        .toArrow()
    )
    counts = np.zeros(coder.short_ids, np.int64)
    counts[table["word"].to_numpy()] = table["times"].to_numpy()
    return counts


def _pack_by_shard_span(counts: DataFrame, *words: str) -> DataFrame:
    """Pack the n-grams in the ``words`` columns into one row per ``first``-``last`` shard span."""
    pack_fn = partial(_pack_span, words)
    schema = "first int, last int, length int, counts binary"
    return map_groups(counts, ["first", "last"], pack_fn, schema)


def _pack_span(words: Sequence[str], rows: pa.Table) -> Columns:
    rows = rows.sort_by([(name, "ascending") for name in words])
    packed = pack_rows([rows[name].to_numpy() for name in (*words, "times")])
    span = {name: rows[name][:1] for name in ("first", "last")}
    return span | {"length": [len(words)], "counts": [packed]}


def _count_distinct_rows(
    columns: Sequence[np.ndarray], times: np.ndarray | None = None
) -> NgramCounts:
    """Return the sorted distinct rows with their counts, weighted by ``times`` if given."""
    keys = compute_sort_keys(columns)
    sort_indices = np.argsort(keys)
    run_starts = find_run_starts(keys[sort_indices])
    counts = np.empty((len(columns) + 1, len(run_starts)), np.int64)
    distinct_indices = sort_indices[run_starts]
    for i, column in enumerate(columns):
        counts[i] = column[distinct_indices]
    counts[-1] = np.add.reduceat(
        np.ones_like(keys) if times is None else times[sort_indices], run_starts
    )
    return counts


def _merge_counts(parts: Sequence[NgramCounts]) -> NgramCounts:
    """Sum partial counts and return them sorted by n-gram."""
    *columns, counts = np.hstack(parts)
    return _count_distinct_rows(columns, counts)


def _to_struct_list(**columns: np.ndarray) -> pa.Array:
    entries = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return to_list_array(entries, np.array([0, len(entries)]))
