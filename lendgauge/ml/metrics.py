"""Exact classification metrics for any number of groups at once.

Spark's evaluator bins the scores, interpolates precision linearly and handles one group per run.
These functions use row counts per distinct score and make no approximation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import (
    CELL_BITS,
    add_row_numbers,
    add_bucketed_running_sums,
)
from lendgauge.distributed.staging import stage
from lendgauge.functions.numbers import total

DECISION_THRESHOLD = 0.5


def compute_classification_metrics(
    scored: DataFrame, by: Sequence[str], predicted_positive: Column | None = None
) -> DataFrame:
    """Compute ROC AUC, average precision, Brier score and the confusion matrix per group.

    ``scored`` has ``probability`` and a 0/1 ``label``. ``predicted_positive`` is the condition on
    ``probability`` that predicts a default; if omitted, it is ``probability >= 0.5``.
    """
    if predicted_positive is None:
        predicted_positive = F.col("probability") >= DECISION_THRESHOLD
    score_counts = scored.groupBy(*by, "probability").agg(
        F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")
    )
    bucket = F.rint(F.col("probability") * 2**CELL_BITS)
    cumulative_counts = add_bucketed_running_sums(
        stage(score_counts),
        bucket,
        [F.desc("probability")],
        ["bad", "good"],
        by,
        descending=True,
    )
    concordant_pairs = F.expr("sum(bad * (total_good - running_good + good / 2))")
    precision_sum = F.expr("sum(bad * (running_bad / (running_bad + running_good)))")
    squared_error = F.expr(
        "sum(bad * pow(1 - probability, 2) + good * pow(probability, 2))"
    )
    positives, negatives = F.sum("bad"), F.sum("good")
    return (
        cumulative_counts.groupBy(*by)
        .agg(
            (positives + negatives).alias("loans"),
            F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
            F.try_divide(precision_sum, positives).alias("pr_auc"),
            F.try_divide(squared_error, positives + negatives).alias("brier_score"),
            total("good", ~predicted_positive).alias("tn"),
            total("good", predicted_positive).alias("fp"),
            total("bad", ~predicted_positive).alias("fn"),
            total("bad", predicted_positive).alias("tp"),
        )
        .selectExpr(
            "*",
            "tp / greatest(tp + fp, 1) AS precision",
            "tp / greatest(tp + fn, 1) AS recall",
            "2 * tp / greatest(2 * tp + fp + fn, 1) AS f1",
        )
    )


def compute_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed default rates in equal-frequency probability bins."""
    sort_cols = ["probability", "id", "label"]
    numbered = add_row_numbers(scored.select(sort_cols), sort_cols)
    bin_size = f"(group_rows DIV {n_bins:d})"
    remainder = f"(group_rows % {n_bins:d})"
    bin_sql = (
        f"1 + greatest((row_no - 1) DIV ({bin_size} + 1),"
        f" (row_no - 1 - {remainder}) DIV nullif({bin_size}, 0))"
    )
    return (
        numbered.groupBy(F.expr(bin_sql).cast("int").alias("decile"))
        .agg(
            F.count("*").alias("loans"),
            F.sum("label").alias("charged_off"),
            F.avg("label").alias("observed_rate"),
            F.min("probability").alias("min_probability"),
            F.avg("probability").alias("mean_probability"),
            F.max("probability").alias("max_probability"),
        )
        .orderBy("decile")
    )
