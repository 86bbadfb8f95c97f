"""Out-of-time validation of the logistic model, using a quarterly expanding window."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.staging import MAX_CONCURRENT_JOBS, stage
from lendgauge.ml.features import STANDARD_FEATURES, FeatureSpec, build_training_sets
from lendgauge.ml.metrics import compute_classification_metrics
from lendgauge.ml.models import fit_logistic, with_default_probability
from lendgauge.operators.cleaning import clean_columns


def backtest(loans: DataFrame, features: FeatureSpec = STANDARD_FEATURES) -> DataFrame:
    """Evaluate each issue quarter with a preprocessor and model fitted on all earlier loans.

    Loans without an issue date are excluded. Quarters whose training data lacks a class are omitted.
    """
    quarter = F.unix_date(F.trunc("issue_date", "quarter"))
    loans_with_quarter = clean_columns(loans, {"issue_date": "date"}).withColumn(
        "quarter", quarter
    )
    examples = stage(features.examples(loans_with_quarter, "quarter")).filter(
        "quarter IS NOT NULL"
    )
    # Safe to collect: there are at most two rows per quarter.
    quarter_labels = examples.select("quarter", "label").distinct().collect()
    first_quarters = {label: qtr for qtr, label in sorted(quarter_labels, reverse=True)}
    test_quarters = sorted(
        {
            qtr
            for qtr, _ in quarter_labels
            if len(first_quarters) == 2 and qtr > max(first_quarters.values())
        }
    )

    scored = examples.selectExpr(
        "quarter", "0L AS train_loans", "label", "0D AS probability"
    )
    scored = scored.limit(0)
    for start in range(0, len(test_quarters), MAX_CONCURRENT_JOBS):
        quarter_batch = test_quarters[start : start + MAX_CONCURRENT_JOBS]
        scored = scored.unionByName(
            stage(_score_quarters(examples, quarter_batch, features))
        )
    summary = scored.groupBy("quarter", "train_loans").agg(
        F.sum("label").alias("charged_off"),
        F.avg("probability").alias("mean_probability"),
    )
    metric_columns = (
        "train_loans",
        "loans",
        "charged_off",
        "mean_probability",
        "brier_score",
        "roc_auc",
    )
    return (
        summary.join(compute_classification_metrics(scored, ["quarter"]), "quarter")
        .select(
            F.date_from_unix_date("quarter").alias("quarter_start"), *metric_columns
        )
        .orderBy("quarter_start")
    )


def _score_quarters(
    examples: DataFrame, quarters: Sequence[int], features: FeatureSpec
) -> DataFrame:
    sets = build_training_sets(
        examples, [f"quarter < {quarter}" for quarter in quarters], features
    )
    scored_dfs = []
    for quarter, train_set, model in zip(
        quarters, sets, fit_logistic(examples, sets), strict=True
    ):
        train_size = (
            F.lit(sum(train_set.preparation.label_counts))
            .cast("bigint")
            .alias("train_loans")
        )
        scored = with_default_probability(
            model.pipeline, examples.filter(F.col("quarter") == quarter)
        )
        scored_dfs.append(scored.select("quarter", train_size, "label", "probability"))
    return reduce(DataFrame.unionByName, scored_dfs)
