"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.distributed.staging import stage, stage_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges between integers ``a`` and ``b``.

    The root is the component's smallest node and has no row of its own. Each iteration attaches
    nodes to their smallest neighbour, compresses the paths, and replaces edge endpoints with their
    roots. Every two iterations at least halve the node count. Rows are never collected per
    component, so very large components are supported.
    """
    edges_df, num_edges = _deduplicate_edges(edges_df)
    roots_df = edges_df.toDF("node", "root").limit(0)
    while num_edges:
        parents = _compress_paths(
            edges_df.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        )
        roots_df = stage(
            _replace_with_parents(roots_df, "root", parents).union(parents.table)
        )
        edges_df, num_edges = _deduplicate_edges(
            _replace_with_parents(
                _replace_with_parents(edges_df, "a", parents), "b", parents
            )
        )
    return roots_df


def _deduplicate_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges, normalized to ``a > b`` without self-loops, and their count."""
    normalized_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS a", "least(a, b) AS b"
    )
    staged_df, metrics = stage_with_metrics(
        normalized_df.distinct(), links=F.count("*")
    )
    return staged_df, metrics["links"]


def _compress_paths(pointers_df: DataFrame) -> LookupTable:
    """Point every node at its root by pointer jumping, which halves path lengths per iteration."""
    pointers_df = stage(pointers_df)
    while True:
        parents = LookupTable(
            pointers_df.selectExpr("node AS via", "root AS beyond"), "via"
        )
        joined_df = parents.attach_to(
            pointers_df.selectExpr("node", "root AS via"), "left"
        )
        pointers_df, metrics = stage_with_metrics(
            joined_df.selectExpr("node", "coalesce(beyond, via) AS root", "beyond"),
            moved=F.count("beyond"),
        )
        if not metrics["moved"]:
            return parents


def _replace_with_parents(
    df: DataFrame, column: str, parents: LookupTable
) -> DataFrame:
    joined_df = parents.attach_to(df.withColumn("via", F.col(column)), "left")
    return joined_df.withColumn(column, F.coalesce("beyond", column)).select(
        *df.columns
    )
