"""Deterministic stratified holdout and cross-validation splits with exact sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import CELL_BITS, add_bucketed_running_sums
from lendgauge.distributed.staging import stage

SEED = 42
FOLDS = 5
HOLDOUT_ONE_IN = 5
HOLDOUT_FOLD = 0

_ROWS_PER_TURN = 16


def assign_folds(
    examples: DataFrame, holdout_one_in: int | None = HOLDOUT_ONE_IN, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column, stratified by label.

    One in ``holdout_one_in`` rows gets ``HOLDOUT_FOLD``; the rest get 1 to ``FOLDS``.

    ``randomSplit`` only approximates sizes and depends on partitioning. Here each label's rows are
    ordered by a hash of the id and assigned round-robin, so sizes are exact to within one row.
    Rows are assigned in batches, and the remainder individually, so duplicates of a loan usually
    share a fold. ``examples`` is scanned twice, the first time only for its ids and labels.
    """
    if holdout_one_in is not None and holdout_one_in < 2:
        raise ValueError("the holdout can be at most one in 2 of the examples")
    tiebreakers = [name for name in examples.columns if name != "label"]
    hashed = examples.withColumns(
        {"_hash": F.xxhash64(F.lit(seed), "id"), "_one": F.lit(1)}
    )
    numbered = add_bucketed_running_sums(
        hashed,
        F.shiftright("_hash", 64 - CELL_BITS),
        ["_hash", *tiebreakers],
        ["_one"],
        by=["label"],
    ).withColumnsRenamed({"running__one": "row_no", "total__one": "group_rows"})
    cycle_size = _ROWS_PER_TURN * (holdout_one_in or 1) * FOLDS
    batch_sql = f"(row_no - 1) DIV if(row_no <= group_rows DIV {cycle_size} * {cycle_size}, {_ROWS_PER_TURN}, 1)"
    if holdout_one_in:
        train_batch_sql = f"turn - turn DIV {holdout_one_in} - 1"
        fold_sql = f"if(turn % {holdout_one_in} = 0, {HOLDOUT_FOLD}, ({train_batch_sql}) % {FOLDS} + 1)"
    else:
        fold_sql = f"turn % {FOLDS} + 1"
    batched = numbered.withColumn("turn", F.expr(batch_sql))
    return batched.select(*examples.columns, F.expr(fold_sql).cast("int").alias("fold"))


def build_training_table(
    examples: DataFrame, holdout_one_in: int | None = HOLDOUT_ONE_IN, seed: int = SEED
) -> DataFrame:
    """Assign folds and stage the examples by ``fold`` so each fold can be read independently."""
    return stage(assign_folds(examples, holdout_one_in, seed), by="fold")


def build_split_table(examples: DataFrame, seed: int = SEED) -> DataFrame:
    """Return ``id, label, subset, fold`` for every example; ``fold`` is null for test rows."""
    return assign_folds(stage(examples.select("id", "label")), seed=seed).selectExpr(
        "id",
        "label",
        f"if(fold = {HOLDOUT_FOLD}, 'test', 'train') AS subset",
        f"nullif(fold, {HOLDOUT_FOLD}) AS fold",
    )
