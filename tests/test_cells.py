"""Tests for fold assignment and metrics built on running sums over predefined buckets."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendgauge.distributed import ordering
from lendgauge.ml import metrics, split

NUM_LOANS = 50_000


@pytest.fixture
def checkpointed_rows(spark, monkeypatch):
    """Record the row count of every DataFrame checkpointed during a test."""
    df_class, row_counts = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_count(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_count)
    return row_counts


def test_fold_assignment_does_not_checkpoint_full_dataset(spark, checkpointed_rows):
    labeled_df = spark.range(NUM_LOANS).selectExpr("id", "int(id % 5 = 0) AS label")
    assert split.build_training_table(labeled_df).count() == NUM_LOANS
    assert max(checkpointed_rows) < NUM_LOANS / 5


def test_score_ranking_does_not_checkpoint_full_dataset(spark, checkpointed_rows):
    scored_df = spark.range(NUM_LOANS).selectExpr(
        f"id / {NUM_LOANS} AS probability", "id % 2 AS label"
    )
    (result,) = metrics.compute_classification_metrics(scored_df, []).collect()
    assert result.roc_auc == pytest.approx(0.5 + 1 / NUM_LOANS, abs=1e-12)
    assert max(checkpointed_rows) < NUM_LOANS / 5


@pytest.mark.parametrize("max_cell_rows", [5, 1000])
def test_running_sums_match_window_and_split_oversized_buckets(
    spark, monkeypatch, capsys, set_conf, max_cell_rows
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(ordering, "MAX_CELL_ROWS", max_cell_rows)
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS part", "nullif(id, 7) AS key", "id"
    )
    order_by = [F.desc("key")]
    window = Window.partitionBy("part")
    actual_df = ordering.add_bucketed_running_sums(
        df, F.expr("key DIV 40"), order_by, ["id"], ["part"], descending=True
    ).select("id", "running_id", "total_id")
    expected_df = df.select(
        "id", F.sum("id").over(window.orderBy(*order_by)), F.sum("id").over(window)
    )
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    actual_df.explain()
    assert ("direct_shuffle_partition_id" in capsys.readouterr().out) == (
        max_cell_rows == 5
    )
