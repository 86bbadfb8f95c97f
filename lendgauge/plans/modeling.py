"""Training, evaluation and scoring jobs for the loan default models."""

from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from lendgauge.distributed.staging import run_concurrently, stage
from lendgauge.functions.reshape import create_literal_df
from lendgauge.ml import backtest, evaluation, models, scoring, split
from lendgauge.ml.features import (
    STANDARD_FEATURES,
    build_feature_table,
    fit_preprocessor,
)
from lendgauge.plans.inputs import load_book, load_raw_book
from lendgauge.schema import require_columns
from lendgauge.sources import files, versions
from lendgauge.sources.output import Destination, Output
from lendgauge.sources.tables import Data, read_table


def model_feature_table(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """The model's filled and scaled input; ``feature_preparation.json`` holds what was learned."""
    examples = stage(STANDARD_FEATURES.examples(load_raw_book(spark, data)))
    preprocessor = fit_preprocessor(examples)
    Output.of(spark, out).json("feature_preparation", asdict(preprocessor))
    return build_feature_table(examples, preprocessor)


def stratified_split(
    spark: SparkSession, data: Data, seed: int = split.SEED
) -> DataFrame:
    """Assign each loan to the holdout set or one of the five training folds."""
    return split.build_split_table(
        STANDARD_FEATURES.examples(load_raw_book(spark, data)), seed
    )


def logistic_coefficients(spark: SparkSession, data: Data) -> DataFrame:
    """Fit logistic regression on the full loan book and return its coefficients."""
    model = models.train_default_model(load_raw_book(spark, data))
    return create_literal_df(
        spark, model.coefficients if model else [], models.COEFFICIENT_SCHEMA
    )


def train_default_models(
    spark: SparkSession,
    data: Data,
    out: Destination = None,
    holdout_one_in: int = split.HOLDOUT_ONE_IN,
    seed: int = split.SEED,
) -> DataFrame:
    """Train and evaluate the logistic regression and gradient-boosted loan default models.

    Each is saved under its name as a Spark ML pipeline, alongside the
    ``logistic_coefficients`` and ``boosted_importances`` tables.
    """
    output = Output.of(spark, out)
    loans = load_raw_book(spark, data)
    benchmark = evaluation.benchmark_models(
        loans, holdout_one_in=holdout_one_in, seed=seed
    )
    if benchmark.models:
        logistic = benchmark.models[models.LOGISTIC]
        boosted = benchmark.models[models.BOOSTED]
        coefficients = create_literal_df(
            spark, logistic.coefficients, models.COEFFICIENT_SCHEMA
        )
        importances = create_literal_df(
            spark, boosted.importances, models.IMPORTANCE_SCHEMA
        )
        write_tasks = [
            lambda: output.model(models.LOGISTIC, logistic.pipeline),
            lambda: output.model(models.BOOSTED, boosted.pipeline),
            lambda: output.table("logistic_coefficients", coefficients),
            lambda: output.table("boosted_importances", importances),
        ]
        run_concurrently(spark, write_tasks)
    return output.table("model_evaluation", benchmark.metrics)


def boosted_default_scores(
    spark: SparkSession, data: Data, out: Destination = None
) -> DataFrame:
    """Return cross-validated probabilities and write ``boosted_scores`` and ``fold_roc_auc``."""
    output = Output.of(spark, out)
    scores = evaluation.cross_validated_scores(load_raw_book(spark, data))
    saved_scores = output.table("boosted_scores", scores)
    output.table("fold_roc_auc", evaluation.compute_fold_auc(saved_scores))
    return saved_scores


def holdout_calibration(spark: SparkSession, data: Data) -> DataFrame:
    """Compare predicted and observed default rates across ten score bands of the holdout set."""
    return evaluation.compute_holdout_calibration(load_raw_book(spark, data))


def backtest_default_model(spark: SparkSession, data: Data) -> DataFrame:
    """Backtest the linear model on each issue quarter, training only on earlier loans."""
    return backtest.backtest(load_raw_book(spark, data))


def rate_benchmark_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Return baseline model metrics using the interest rate as the only predictor."""
    return evaluation.evaluate_rate_baseline(load_book(spark, data))


def score_applications(
    spark: SparkSession, data: Data, model_path: str | None = None
) -> DataFrame:
    """Return each application's default probability and risk tier.

    Uses the model at ``model_path`` if given, otherwise fits logistic regression on the loan book.
    """
    return scoring.deduplicate_scores(_scored_applications(spark, data, model_path))


def explain_applications(spark: SparkSession, data: Data) -> DataFrame:
    """Return the rule-based risk factors and mitigating factors for each application."""
    return scoring.explain_applications(read_table(spark, data, "loan_applications"))


def assess_applications(
    spark: SparkSession, data: Data, model_path: str | None = None
) -> DataFrame:
    """Return each application's score, risk tier, factors and explanation for underwriting."""
    scored = scoring.with_explanation(_scored_applications(spark, data, model_path))
    explained = scoring.explain_applications(
        scored, "probability", "risk_tier", "explanation"
    )
    return explained.select(*explained.drop("explanation").columns, "explanation")


def _scored_applications(
    spark: SparkSession, data: Data, model_path: str | None
) -> DataFrame:
    applications = read_table(spark, data, "loan_applications")
    require_columns(applications, ("application_id", *STANDARD_FEATURES.names))
    if model_path:
        saved_model = PipelineModel.load(
            versions.resolve_current_version(
                spark, files.require_path(spark, model_path)
            )
        )
        return scoring.with_scores(saved_model, applications)
    if model := models.train_default_model(load_raw_book(spark, data)):
        return scoring.with_scores(model.pipeline, applications)
    return applications.selectExpr("*", "0D AS probability", "'' AS risk_tier").limit(0)
