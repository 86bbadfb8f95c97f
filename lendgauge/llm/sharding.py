"""Shard by a weighted hash tree of regions, racks and shards, based on CRUSH (Weil et al., 2006).

Each level uses weighted rendezvous hashing: every child is scored by hashing the key with its name
and scaling by its weight, and the highest score wins. Scores are independent of siblings, so a
weight change moves keys only into or out of the affected subtrees, never between unchanged ones.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import (
    add_row_numbers_from_positions,
    sort_with_positions,
)

_LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A leaf node that receives keys in proportion to its ``weight``. A weight of 0 drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    num_shards: int, per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards, filling racks and regions in order.

    When all regions are full, as with 24 shards, an added shard starts a new region and keys move
    only to that shard. Otherwise keys may also move to other shards in the region it joins.
    """
    per_region = per_rack * racks_per_region
    return [
        Shard(n, f"region-{n // per_region}", f"rack-{n // per_rack}")
        for n in range(num_shards)
    ]


def choose_shard(doc_id: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for an integer id. All null ids map to the same shard."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be unique")
    active_shards = [shard for shard in layout if shard.weight != 0]
    if not active_shards or not all(shard.weight > 0 for shard in active_shards):
        raise ValueError("weights must not be negative, and one must be positive")
    tree_schema = "int"
    for _ in _LEVELS:
        tree_schema = (
            f"array<struct<name: string, weight: double, below: {tree_schema}>>"
        )

    def score_node(node: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(node["name"], doc_id.cast("bigint")), 11
        )
        return F.struct(
            F.log((hash_bits + 1) / 2.0**53) / node["weight"],
            node["below"].alias("below"),
        )

    selected = F.from_json(
        F.lit(json.dumps(_build_subtrees(active_shards, _LEVELS, ""))), tree_schema
    )
    for _ in _LEVELS:
        selected = F.array_max(F.transform(selected, score_node))["below"]
    return selected


def write_shards(docs: DataFrame, path: str, layout: Sequence[Shard]) -> DataFrame:
    """Write ``docs`` to a new directory ``path``, partitioned by shard, and return the stored rows.

    The result has ``shard``, a 0-based ``slot`` within the shard in ascending ``doc_id`` order, and
    the full input row as the struct ``document``, regardless of its column names. Large shards are
    written by multiple tasks.

    Texts are stored unchanged, including null, empty and very large ones. Rows with the same id,
    including null, go to the same shard and get adjacent slots in arbitrary order; null ids sort
    first. Empty input returns no rows.
    """
    doc_id = F.col("doc_id").cast("bigint")
    sharded_docs = docs.select(
        choose_shard(doc_id, layout).alias("shard"),
        doc_id,
        F.struct("*").alias("document"),
    )
    sorted_docs = sort_with_positions(sharded_docs, ["shard", "doc_id"]).drop("doc_id")
    sorted_docs.write.parquet(path, partitionBy="shard", compression="zstd")
    return _with_slots(docs.sparkSession.read.schema(sorted_docs.schema).parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows returned by :func:`write_shards`. ``path`` must hold at least one document."""
    return _with_slots(spark.read.parquet(path))


def count_shard_moves(
    docs: DataFrame, old_layout: Sequence[Shard], new_layout: Sequence[Shard]
) -> DataFrame:
    """Count the ``documents`` moved by a layout change, per ``old_shard`` and ``new_shard``."""
    doc_id = F.col("doc_id")
    assignments = docs.select(
        choose_shard(doc_id, old_layout).alias("old_shard"),
        choose_shard(doc_id, new_layout).alias("new_shard"),
    )
    pair_counts = assignments.groupBy("old_shard", "new_shard").agg(
        F.count("*").alias("documents")
    )
    return pair_counts.filter("old_shard != new_shard")


def _build_subtrees(
    shards: list[Shard], levels: Sequence[str], path: str
) -> list[dict] | int:
    if not levels:
        return shards[0].number
    level_key, nodes = attrgetter(levels[0]), []
    for value, group in groupby(sorted(shards, key=level_key), level_key):
        name, leaves = f"{path}/{value}", list(group)
        weight = float(sum(shard.weight for shard in leaves))
        nodes.append(
            {
                "name": name,
                "weight": weight,
                "below": _build_subtrees(leaves, levels[1:], name),
            }
        )
    return nodes


def _with_slots(df: DataFrame) -> DataFrame:
    return add_row_numbers_from_positions(df, by=["shard"]).selectExpr(
        "shard", "row_no - 1 AS slot", "document"
    )
