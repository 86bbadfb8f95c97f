"""Select the highest-scoring root-to-leaf paths in reply trees using only built-in functions.

Uses binary lifting: each self-join doubles the jump distance up the tree (1, 2, 4, ...), so trees
of depth d need about log d joins. Every path is scored by jumping from leaf to root, and only the
selected paths are expanded into individual messages. Message text is excluded from these joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable, join_null_safe
from lendgauge.distributed.staging import broadcast_if_small, stage
from lendgauge.llm.corpus import sanitize_text

_NODE_KEY_COLUMNS = ("conv_id", "message_id")


def turns_to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert linear logs (``conv_id``, ``turn``, ``role``, ``text``) to single-branch trees.

    Each row, including duplicates, becomes a reply to the previous row. Null turns sort last, and
    ties are broken by role and text. Extra columns are ignored.
    """
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return sanitized.withColumn(
        "message_id", F.row_number().over(turn_window)
    ).selectExpr(
        *_NODE_KEY_COLUMNS,
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` paths, or on all paths if ``None``.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``conv_id``, the path's 1-based rank ``branch``, its mean score ``path_score``,
    and each message's 0-based ``position``, ``message_id``, ``role`` and ``text``.

    Score ties are broken by longer path, then smaller leaf id. Null or NaN scores become 0, null
    roles and texts become empty, and a null ``conv_id`` is a valid tree key. A message with a null
    or missing parent is a root. Rows are deduplicated by message id, keeping the highest score.
    Rows with a null message id and paths that lead into a cycle are dropped. Empty input returns no
    rows, and extra columns are ignored.
    """
    valid_messages = messages.filter("message_id IS NOT NULL").select(
        *_NODE_KEY_COLUMNS,
        F.expr("nanvl(coalesce(double(score), 0), 0) AS score"),
        "parent_id",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    jump_tables, max_tree_size = _build_jump_tables(
        _deduplicate_messages(valid_messages, "score", "parent_id")
    )
    paths = _score_paths(jump_tables).filter(F.col("depth") <= max_tree_size)
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("path_score"), F.desc("depth"), "leaf_id"
    )
    ranked_paths = paths.withColumn("branch", F.row_number().over(rank_window))
    top_paths = (
        ranked_paths
        if branches is None
        else ranked_paths.filter(F.col("branch") <= branches)
    )

    path_nodes = broadcast_if_small(_expand_paths(stage(top_paths), jump_tables))
    contents = _deduplicate_messages(
        valid_messages, "score", "parent_id", "role", "text"
    )
    return join_null_safe(contents, path_nodes, _NODE_KEY_COLUMNS).select(
        "conv_id", "branch", "path_score", "position", "message_id", "role", "text"
    )


def _deduplicate_messages(messages: DataFrame, *columns: str) -> DataFrame:
    deduplicated = messages.groupBy(*_NODE_KEY_COLUMNS).agg(
        F.max(F.struct(*columns)).alias("highest")
    )
    return deduplicated.select(*_NODE_KEY_COLUMNS, "highest.*")


def _build_jump_tables(edges: DataFrame) -> tuple[list[LookupTable], int]:
    """Return the binary lifting tables and the size of the largest tree.

    Table k maps a message to its 2^k-th ancestor (``above``) and the total score of the 2^k
    messages traversed (``gain``). A path longer than the largest tree must contain a cycle.
    """
    base_jumps = edges.selectExpr(
        *_NODE_KEY_COLUMNS, "parent_id AS above", "score AS gain"
    )
    jump_tables = [LookupTable(base_jumps, *_NODE_KEY_COLUMNS, nulls_match=True)]
    max_tree_size = (
        jump_tables[0].table.groupBy("conv_id").count().agg(F.max("count")).first()[0]
        or 0
    )
    while 2 ** len(jump_tables) <= max_tree_size + 1:
        midpoints = jump_tables[-1].table.selectExpr(
            "conv_id",
            "message_id AS start",
            "gain AS first_gain",
            "above AS message_id",
        )
        joined = jump_tables[-1].attach_to(midpoints.filter("message_id IS NOT NULL"))
        doubled_jumps = joined.selectExpr(
            "conv_id", "start", "above", "first_gain + gain"
        )
        next_table = LookupTable(
            doubled_jumps.toDF(*base_jumps.columns),
            *_NODE_KEY_COLUMNS,
            nulls_match=True,
        )
        if next_table.is_empty:
            break
        jump_tables.append(next_table)
    return jump_tables, max_tree_size


def _score_paths(jump_tables: list[LookupTable]) -> DataFrame:
    """Compute each leaf-to-root path's depth and mean score, taking the longest jumps first."""
    parents = (
        jump_tables[0].table.selectExpr("conv_id", "above AS message_id").distinct()
    )
    paths = join_null_safe(
        jump_tables[0].table, parents, _NODE_KEY_COLUMNS, "anti"
    ).selectExpr(
        *_NODE_KEY_COLUMNS, "message_id AS leaf_id", "0L AS depth", "0D AS total"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        paths = jump_table.attach_to(paths, "left").selectExpr(
            "conv_id",
            "if(gain IS NULL, message_id, above) AS message_id",
            "leaf_id",
            f"depth + if(gain IS NULL, 0, {2**level}L) AS depth",
            "total + coalesce(gain, 0) AS total",
        )
    return paths.selectExpr(
        "conv_id", "leaf_id", "depth", "total / depth AS path_score"
    )


def _expand_paths(paths: DataFrame, jump_tables: list[LookupTable]) -> DataFrame:
    """Expand each path to one row per message, doubling the rows with each jump table."""
    path_columns = ("conv_id", "branch", "path_score")
    path_nodes = paths.selectExpr(
        *path_columns, "leaf_id AS message_id", "depth - 1 AS position"
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        stack_sql = f"stack(2, message_id, position, above, position - {2**level}L)"
        path_nodes = (
            jump_table.attach_to(path_nodes, "left")
            .selectExpr(*path_columns, f"{stack_sql} AS (message_id, position)")
            .filter("position >= 0")
        )
    return path_nodes
