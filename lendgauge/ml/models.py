"""Class-balanced logistic regression and gradient-boosted trees, as Spark ML pipelines.

Both train on every loan, using standardised numeric features and one-hot encoded categorical
features. Models for multiple training sets share the same passes over the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.staging import stage
from lendgauge.ml.boosting import Forest, Tree, fit_forests
from lendgauge.ml.features import (
    STANDARD_FEATURES,
    FeatureSpec,
    Preprocessor,
    TrainingSet,
    build_training_sets,
)
from lendgauge.ml.logistic import fit_coefficients

LOGISTIC = "logistic_regression"
BOOSTED = "gradient_boosting"

COEFFICIENT_SCHEMA = "feature string, category string, coefficient double"
IMPORTANCE_SCHEMA = "feature string, importance double"


@dataclass(frozen=True)
class DefaultModel:
    """A fitted default model with its ``coefficients`` or feature ``importances``.

    ``pipeline`` includes preprocessing and uses only built-in stages, so plain Spark can load it.
    """

    pipeline: PipelineModel
    coefficients: list[dict] | None = None
    importances: list[dict] | None = None


def fit_logistic(
    examples: DataFrame, sets: Sequence[TrainingSet], packed: DataFrame | None = None
) -> list[DefaultModel]:
    """Fit an L2-regularised (C = 1) logistic regression for each training set."""
    fitted = zip(sets, fit_coefficients(examples, sets, packed), strict=True)
    return [_build_linear_model(ts.preparation, *solution) for ts, solution in fitted]


def fit_boosted(
    examples: DataFrame, sets: Sequence[TrainingSet], packed: DataFrame | None = None
) -> list[DefaultModel]:
    """Fit gradient-boosted trees for each training set; results do not depend on row order."""
    fitted = zip(sets, fit_forests(examples, sets, packed), strict=True)
    return [_build_boosted_model(ts.preparation, forest) for ts, forest in fitted]


LEARNERS = {LOGISTIC: fit_logistic, BOOSTED: fit_boosted}


def train_default_model(
    loans: DataFrame,
    algorithm: str = LOGISTIC,
    features: FeatureSpec = STANDARD_FEATURES,
) -> DefaultModel | None:
    """Train on all loans, scanning the input once; return ``None`` if either class is absent."""
    examples = stage(features.examples(loans))
    (full_set,) = build_training_sets(examples, ["true"], features)
    return (
        LEARNERS[algorithm](examples, [full_set])[0]
        if full_set.has_both_labels
        else None
    )


def with_default_probability(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of default to a DataFrame with cleaned features."""
    scored = pipeline.transform(df)
    probability = F.col("probability")
    if dict(scored.dtypes)["probability"] == "vector":
        probability = vector_to_array(probability)[1]
    return scored.select(*df.columns, probability.alias("probability"))


def _build_linear_model(
    preprocessor: Preprocessor, weights: dict[str, list[float]], intercept: float
) -> DefaultModel:
    """Compile the model to one SQL expression; coefficient lookup by index avoids vectors."""
    numeric = preprocessor.features.numeric
    # Centre each categorical feature's coefficients and move the mean into the intercept. This
    # lowers the penalty without changing the loss; the solver converges slowest in this direction.
    means = {name: fmean(weights[name]) for name in preprocessor.features.text}
    categories = {name: [""] for name in numeric} | preprocessor.categories
    weights = {
        name: [w - means.get(name, 0) for w in weights[name]] for name in categories
    }
    intercept += sum(means.values())

    coefficients = [
        {"feature": name, "category": category, "coefficient": value}
        for name, feature_weights in weights.items()
        for category, value in zip(categories[name], feature_weights, strict=True)
    ]
    coefficients.append(
        {"feature": "intercept", "category": "", "coefficient": intercept}
    )
    terms = [
        (
            f"{feature_weights[0]!r}D * _{name}_z"
            if name in numeric
            else f"from_json('{[*feature_weights, 0]}', 'array<double>')[int(_{name}_index)]"
        )
        for name, feature_weights in weights.items()
    ]
    log_odds = f"{intercept!r}D + {' + '.join(terms)}"
    return DefaultModel(
        _build_scoring_pipeline(preprocessor, log_odds), coefficients=coefficients
    )


def _build_boosted_model(preprocessor: Preprocessor, forest: Forest) -> DefaultModel:
    """Compile the trees to one SQL expression; importance is a feature's share of split gain."""
    features = preprocessor.features

    def tree_to_sql(tree: Tree, level: int = 0, node: int = 0) -> str:
        if level == len(tree.levels):
            return f"{tree.values[node]!r}D"
        split = tree.levels[level][node]
        left = tree_to_sql(tree, level + 1, 2 * node)
        if split is None:
            return left
        name = features.names[split.feature]
        right = tree_to_sql(tree, level + 1, 2 * node + 1)
        if name in features.text:
            return f"if(_{name}_index = {split.cell}, {right}, {left})"
        threshold = float(forest.thresholds[split.feature][split.cell])
        return f"if(_{name}_z > {threshold!r}D, {right}, {left})"

    gains = dict.fromkeys(features.names, 0.0)
    for tree in forest.trees:
        for split in (split for level in tree.levels for split in level if split):
            gains[features.names[split.feature]] += split.gain
    total = sum(gains.values()) or 1
    importances = [
        {"feature": name, "importance": gain / total} for name, gain in gains.items()
    ]
    log_odds = f"2 * ({' + '.join(map(tree_to_sql, forest.trees))})"
    return DefaultModel(
        _build_scoring_pipeline(preprocessor, log_odds), importances=importances
    )


def _build_scoring_pipeline(preprocessor: Preprocessor, log_odds: str) -> PipelineModel:
    """Derive ``_<name>_z`` and ``_<name>_index``, then convert SQL ``log_odds`` to a probability.

    Unseen categories get the last index. Values are prefixed before indexing because Spark ML does
    not accept ``''`` as a name.
    """
    exprs = preprocessor.filled_sql()
    categories = preprocessor.categories
    numeric = preprocessor.features.numeric
    scaled = {f"_{name}_z": f"coalesce({exprs[f'{name}_z']}, 0D)" for name in numeric}
    labels = {f"_{name}_label": f"concat('=', {exprs[name]})" for name in categories}

    select_list = ", ".join(
        f"{sql} AS {name}" for name, sql in (scaled | labels).items()
    )
    stages = [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")]
    for name, values in categories.items():
        vocab = [f"={value}" for value in values]
        columns = (f"_{name}_label", f"_{name}_index")
        stages.append(
            StringIndexerModel.from_labels(vocab, *columns, handleInvalid="keep")
        )
    probability = f"1 / (1 + exp(-({log_odds})))"
    scorer = SQLTransformer(
        statement=f"SELECT *, {probability} AS probability FROM __THIS__"
    )
    return PipelineModel([*stages, scorer])
