"""Holdout evaluation and cross-validation of the models, plus an interest rate baseline."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.staging import materialize, run_concurrently
from lendgauge.ml.blocks import CategoryEncoder, pack_blocks
from lendgauge.ml.features import STANDARD_FEATURES, FeatureSpec, build_training_sets
from lendgauge.ml.metrics import compute_calibration, compute_classification_metrics
from lendgauge.ml.models import (
    BOOSTED,
    LEARNERS,
    LOGISTIC,
    DefaultModel,
    with_default_probability,
)
from lendgauge.ml.split import (
    FOLDS,
    HOLDOUT_FOLD,
    HOLDOUT_ONE_IN,
    SEED,
    build_training_table,
)
from lendgauge.operators.flags import OUTCOME_SQL

RATE_THRESHOLD = 0.15

_ALL_FOLDS = tuple(range(1, FOLDS + 1))
_HOLDOUT_METRICS = ("roc_auc", "pr_auc", "brier_score", "precision", "recall", "f1")
_CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")


@dataclass(frozen=True)
class BenchmarkResult:
    """Models trained on all non-holdout rows, keyed by name, with one metrics row per model."""

    models: dict[str, DefaultModel]
    metrics: DataFrame


def score_out_of_fold(
    examples: DataFrame,
    test_folds: Sequence[int],
    model_names: Sequence[str],
    features: FeatureSpec = STANDARD_FEATURES,
) -> tuple[dict[tuple[str, int], DefaultModel], DataFrame]:
    """Score each of ``test_folds`` with a preprocessor and models fitted on the other folds.

    The holdout is never used for training. Returns models keyed by (name, fold) and scored rows as
    ``model_name, id, label, fold, probability``; both are empty if any training set lacks a class.
    """
    conditions = [f"fold NOT IN ({HOLDOUT_FOLD}, {fold})" for fold in test_folds]
    sets = build_training_sets(examples, conditions, features)
    columns = ("id", "label", "fold")
    if not all(train_set.has_both_labels for train_set in sets):
        return {}, examples.selectExpr(
            "'' AS model_name", *columns, "0D AS probability"
        ).limit(0)
    shared_blocks = (
        pack_blocks(examples, CategoryEncoder(sets)) if len(model_names) > 1 else None
    )
    fit_jobs = [
        partial(LEARNERS[name], examples, sets, shared_blocks) for name in model_names
    ]
    models = {
        (name, fold): model
        for name, fold_models in zip(
            model_names, run_concurrently(examples.sparkSession, fit_jobs), strict=True
        )
        for fold, model in zip(test_folds, fold_models, strict=True)
    }
    scored_dfs = (
        with_default_probability(
            model.pipeline, examples.filter(F.col("fold") == fold)
        ).select(F.lit(name).alias("model_name"), *columns, "probability")
        for (name, fold), model in models.items()
    )
    return models, reduce(DataFrame.unionByName, scored_dfs)


def benchmark_models(
    loans: DataFrame,
    features: FeatureSpec = STANDARD_FEATURES,
    holdout_one_in: int = HOLDOUT_ONE_IN,
    seed: int = SEED,
) -> BenchmarkResult:
    """Train both models, evaluate them on the holdout, and cross-validate on the remaining rows."""
    examples = build_training_table(features.examples(loans), holdout_one_in, seed)
    models, scored = score_out_of_fold(
        examples, (HOLDOUT_FOLD, *_ALL_FOLDS), list(LEARNERS), features
    )
    holdout_filter = f"FILTER (WHERE fold = {HOLDOUT_FOLD})"
    cv_filter = f"FILTER (WHERE fold != {HOLDOUT_FOLD})"
    agg_exprs = (
        "sum(loans) AS total_rows",
        f"sum(loans) {cv_filter} AS train_rows",
        *(
            f"round(max({name}) {holdout_filter}, 4) AS {name}"
            for name in _HOLDOUT_METRICS
        ),
        f"round(avg(roc_auc) {cv_filter}, 4) AS cv_roc_auc_mean",
        f"round(stddev_pop(roc_auc) {cv_filter}, 4) AS cv_roc_auc_std",
        *(f"max({name}) {holdout_filter} AS {name}" for name in _CONFUSION_COUNTS),
    )
    fold_metrics = compute_classification_metrics(scored, ["model_name", "fold"])
    metrics = fold_metrics.groupBy("model_name").agg(*map(F.expr, agg_exprs))
    final_models = {
        name: model for (name, fold), model in models.items() if fold == HOLDOUT_FOLD
    }
    return BenchmarkResult(
        final_models, materialize(metrics.orderBy(F.desc("model_name")))
    )


def cross_validated_scores(
    loans: DataFrame,
    model_name: str = BOOSTED,
    features: FeatureSpec = STANDARD_FEATURES,
) -> DataFrame:
    """Return the out-of-fold default probability of each loan.

    The result is empty unless every fold contains both classes.
    """
    examples = build_training_table(features.examples(loans), holdout_one_in=None)
    if examples.select("fold", "label").distinct().count() < 2 * FOLDS:
        return examples.selectExpr("id", "label", "fold", "0D AS probability").limit(0)
    _, scored = score_out_of_fold(examples, _ALL_FOLDS, [model_name], features)
    return scored.drop("model_name")


def compute_fold_auc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC per fold, with its mean and population standard deviation across folds."""
    return compute_classification_metrics(scores, ["fold"]).selectExpr(
        "fold",
        "roc_auc",
        "avg(roc_auc) OVER () AS roc_auc_mean",
        "stddev_pop(roc_auc) OVER () AS roc_auc_std",
    )


def compute_holdout_calibration(
    loans: DataFrame, features: FeatureSpec = STANDARD_FEATURES
) -> DataFrame:
    """Compute the logistic model's calibration on the holdout, in ten score bands."""
    examples = build_training_table(features.examples(loans))
    _, scored = score_out_of_fold(examples, [HOLDOUT_FOLD], [LOGISTIC], features)
    return compute_calibration(scored)


def evaluate_rate_baseline(
    loans: DataFrame, threshold: float = RATE_THRESHOLD
) -> DataFrame:
    """Compute classification metrics, overall and per term, using interest rate as the probability."""
    scored = loans.filter("int_rate BETWEEN 0 AND 1").selectExpr(
        "int_rate AS probability",
        f"{OUTCOME_SQL['is_charged_off']} AS label",
        "explode(array('all', concat('term: ', term))) AS scope",
    )
    is_flagged = F.col("probability") > threshold
    return compute_classification_metrics(
        scored.filter("scope IS NOT NULL"), ["scope"], is_flagged
    )
