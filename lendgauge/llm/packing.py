"""Pack documents into training sequences with an island-model grouping genetic algorithm.

Pieces that fill a sequence skip the search. The rest are sorted by length and assigned round-robin
to *lots* of bounded size, so every lot has the same length distribution as the corpus. Several
islands optimize each lot. An epoch is one Spark stage, and the shuffle between epochs migrates each
island's best packing to its neighbour. The search shuffles only lengths, not token ids.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import add_row_numbers
from lendgauge.distributed.staging import broadcast_if_small, stage, stage_with_metrics
from lendgauge.llm.batches import (
    Columns,
    to_binary_array,
    map_chunks,
    map_groups,
    lengths_to_offsets,
    concat_ranges,
)
from lendgauge.llm.corpus import DOC_KEY_COLUMNS, select_texts
from lendgauge.llm.genetic import Island
from lendgauge.llm.tokenizing import Encoder

_PACKING_SCHEMA = "lot bigint, island int, sizes array<int>, packing array<int>, bins int, evenness bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search parameters, applied to each lot of at most ``lot_size`` pieces."""

    lot_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.lot_size, self.islands, self.epochs, self.population) < 1:
            raise ValueError(
                "lot_size, islands, epochs and population must be positive"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Pack documents, each terminated by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full. Returns one row per piece: ``doc_id``, ``piece``, ``start`` in the document,
    ``length``, ``ids`` (little-endian 32-bit), ``sequence_id`` and ``offset`` in that sequence.

    A null or empty text yields a piece containing only ``end_id``. Rows with a null or duplicate
    ``doc_id`` are packed normally. Ties in length are broken by id, so reruns pack the same pieces
    together. Empty input returns no rows, and extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)
    pieces = stage(_tokenize_into_pieces(docs, encoder, capacity), by="is_full")
    partial_pieces = pieces.filter("is_full = 0")
    placements = pack_lengths(
        partial_pieces, capacity, search, tie_breakers=DOC_KEY_COLUMNS
    )
    full_piece_columns = {
        "sequence_id": F.col("item_id"),
        "offset": F.lit(0).cast("bigint"),
    }
    return (
        partial_pieces.join(broadcast_if_small(placements), "item_id")
        .unionByName(pieces.filter("is_full = 1").withColumns(full_piece_columns))
        .select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_lengths(
    items: DataFrame,
    capacity: int,
    search: SearchConfig = SearchConfig(),
    tie_breakers: tuple[str, ...] = (),
) -> DataFrame:
    """Bin-pack items by length, returning a ``sequence_id`` and ``offset`` for each ``item_id``.

    ``item_id`` must be unique and ``length`` must be between 1 and ``capacity``. No lot uses more
    sequences than best-fit decreasing would. Each sequence takes the id of its first item.
    """
    sort_columns = ["length", *tie_breakers, "item_id"]
    members = F.sort_array(F.collect_list(F.struct("row_no", "item_id", "length")))
    lots, metrics = stage_with_metrics(
        add_row_numbers(items.select(*sort_columns), sort_columns)
        .groupBy(
            F.expr(f"row_no % ((group_rows - 1) DIV {search.lot_size} + 1) AS lot")
        )
        .agg(members.alias("members")),
        lots=F.count("*"),
    )
    packings = lots.select(
        "lot",
        F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1))).alias("island"),
        F.col("members.length").cast("array<int>").alias("sizes"),
    )
    # Rows are small but compute-heavy, so Spark must not coalesce these partitions by size.
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(metrics["lots"] * search.islands, 4 * parallelism), metrics["lots"] // 64
    )
    for epoch in range(search.epochs):
        repartitioned = packings.repartition(num_partitions, "lot", "island")
        evolve = partial(_evolve_island, capacity, search, epoch)
        packings = map_groups(repartitioned, ["lot", "island"], evolve, _PACKING_SCHEMA)

    best_packings = packings.groupBy("lot").agg(
        F.min(F.struct("bins", "evenness", "packing")).alias("best")
    )
    sequence_window = Window.partitionBy("lot", "packing").orderBy(
        F.desc("members.row_no")
    )
    return (
        lots.join(best_packings, "lot")
        .select(
            "lot",
            F.inline(F.arrays_zip("members", F.col("best.packing").alias("packing"))),
        )
        .select(
            "members.item_id",
            F.first("members.item_id").over(sequence_window).alias("sequence_id"),
            (
                F.sum("members.length").over(sequence_window) - F.col("members.length")
            ).alias("offset"),
        )
    )


def _tokenize_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(chunk["text"])
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        doc_idx = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        ends = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return {name: chunk[name].take(doc_idx) for name in DOC_KEY_COLUMNS} | {
            "piece": piece_idx,
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }

    schema = "piece int, start bigint, length bigint, ids binary"
    return map_chunks(
        select_texts(docs), tokenize_and_split, schema, keep=DOC_KEY_COLUMNS
    ).withColumns(
        {
            "item_id": F.monotonically_increasing_id(),
            "is_full": (F.col("length") == capacity).cast("int"),
        }
    )


def _evolve_island(
    capacity: int, search: SearchConfig, epoch: int, arrivals: pa.Table
) -> Columns:
    """Evolve one island, retaining its population and copying the best packing to the next."""
    lot_id = arrivals["lot"][0].as_py()
    island_id = arrivals["island"][0].as_py()
    sizes = arrivals["sizes"][0].values.to_numpy()
    island = Island(sizes, capacity, (search.seed, lot_id, island_id, epoch))
    if epoch:
        # Row order is nondeterministic, so sort to make task retries produce the same offspring.
        population = sorted(
            (packing.values.to_numpy() for packing in arrivals["packing"]), key=bytes
        )
    else:
        population = island.founders(search.population)
    population = island.evolve(population, search.population, search.children)
    retained = population if epoch < search.epochs - 1 else []
    output_packings = [population[0], *retained]
    bins, evenness = zip(*map(island.cost, output_packings), strict=True)
    return {
        "lot": [lot_id] * len(output_packings),
        "island": [(island_id + 1) % search.islands] + [island_id] * len(retained),
        "sizes": [sizes] * len(output_packings),
        "packing": [packing.astype(np.int32) for packing in output_packings],
        "bins": bins,
        "evenness": evenness,
    }
