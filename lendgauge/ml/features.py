"""Feature selection, imputation and standardisation for the default models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.quantiles import exact_quantiles
from lendgauge.distributed.staging import collect_small, materialize, run_concurrently
from lendgauge.functions.reshape import unpivot_columns
from lendgauge.functions.text import text_sql
from lendgauge.operators.cleaning import clean_columns
from lendgauge.operators.flags import OUTCOME_SQL
from lendgauge.schema import LOAN_TYPES

# Columns available at origination. Any other feature is rejected to prevent target leakage.
KNOWN_AT_ORIGINATION = frozenset(
    (
        "address_state",
        "application_type",
        "emp_length",
        "grade",
        "home_ownership",
        "purpose",
        "sub_grade",
        "term",
        "verification_status",
        "annual_income",
        "dti",
        "installment",
        "int_rate",
        "loan_amount",
        "total_acc",
    )
)


class LeakageError(ValueError):
    """Raised when a requested feature is not available at loan origination."""


@dataclass(frozen=True)
class FeatureSpec:
    """The numeric and categorical (``text``) columns that a model is trained on."""

    numeric: tuple[str, ...] = (
        "loan_amount",
        "int_rate",
        "annual_income",
        "dti",
        "installment",
    )
    text: tuple[str, ...] = (
        "term",
        "grade",
        "home_ownership",
        "verification_status",
        "purpose",
    )

    def __post_init__(self) -> None:
        if disallowed := sorted(set(self.names) - KNOWN_AT_ORIGINATION):
            raise LeakageError(f"not known at origination: {', '.join(disallowed)}")
        if not (self.numeric and self.text):
            raise ValueError("a model needs at least one numeric and one text feature")

    @property
    def names(self) -> tuple[str, ...]:
        """All feature column names."""
        return (*self.numeric, *self.text)

    def clean(self, df: DataFrame) -> DataFrame:
        """Clean the feature columns of loans or applications; fails if one is missing."""
        return clean_columns(df, {name: LOAN_TYPES[name] for name in self.names})

    def examples(self, loans: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``id``, ``label``, the cleaned features and ``passthrough_cols``.

        ``loans`` may be raw or already cleaned.
        """
        cleaned = clean_columns(
            self.clean(loans), {"id": "bigint", "loan_status": "string"}
        )
        label_sql = f"{OUTCOME_SQL['is_charged_off']} AS label"
        return cleaned.selectExpr("id", label_sql, *self.names, *passthrough_cols)


STANDARD_FEATURES = FeatureSpec()


@dataclass(frozen=True)
class ScalingStats:
    """A feature's median, and its mean and population standard deviation after imputation."""

    median: float
    mean: float
    deviation: float

    def sql(self, column: str) -> str:
        """Return SQL that imputes ``column`` with the median and standardises it."""
        if not self.deviation:
            return "0D"
        return f"(coalesce({column}, {self.median!r}D) - ({self.mean!r}D)) / {self.deviation!r}D"


@dataclass
class Preprocessor:
    """Preprocessing parameters fitted on training data and applied identically to any row.

    ``categories`` lists each categorical feature's values by descending frequency; nulls are
    imputed with the mode. All-null features appear in neither ``scales`` nor ``categories``.
    """

    features: FeatureSpec
    label_counts: list[int] = field(default_factory=lambda: [0, 0])
    scales: dict[str, ScalingStats] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    def filled_sql(self) -> dict[str, str]:
        """Return SQL for each preprocessed column; standardised ones get the suffix ``_z``."""
        numeric = {
            f"{name}_z": (
                self.scales[name].sql(name) if name in self.scales else "double(NULL)"
            )
            for name in self.features.numeric
        }
        modes = {name: text_sql(values[0]) for name, values in self.categories.items()}
        text = {
            name: f"coalesce({name}, {modes.get(name, 'NULL')})"
            for name in self.features.text
        }
        return numeric | text

    def standardised(self, name: str, values: np.ndarray) -> np.ndarray:
        """Impute and standardise a numeric feature; return zeros if it has no variance."""
        stats = self.scales.get(name)
        if not (stats and stats.deviation):
            return np.zeros_like(values)
        return (
            np.where(np.isnan(values), stats.median, values) - stats.mean
        ) / stats.deviation

    def category_counts(self) -> list[int]:
        """Return each categorical feature's cardinality; an all-null feature counts as 1."""
        return [len(self.categories.get(name, [None])) for name in self.features.text]

    def label_weights(self) -> list[float]:
        """Return balanced class weights, giving labels 0 and 1 half of the total weight each."""
        return [sum(self.label_counts) / (2 * count) for count in self.label_counts]


@dataclass(frozen=True)
class TrainingSet:
    """The examples matching the SQL ``condition``, and the preprocessor fitted on them."""

    condition: str
    preparation: Preprocessor

    @property
    def has_both_labels(self) -> bool:
        """Whether both classes are present, as training requires."""
        return all(self.preparation.label_counts)


def fit_preprocessor(
    examples: DataFrame, features: FeatureSpec = STANDARD_FEATURES
) -> Preprocessor:
    """Fit imputation values, scaling statistics and categories on all of ``examples``."""
    return build_training_sets(examples, ["true"], features)[0].preparation


def build_training_sets(
    examples: DataFrame,
    conditions: Sequence[str],
    features: FeatureSpec = STANDARD_FEATURES,
) -> list[TrainingSet]:
    """Fit preprocessors on overlapping subsets of ``examples``, scanning each feature only once.

    Collects one row per category to the driver, since the models need a coefficient for each.
    """
    categorical_cols = (*features.text, "label")
    numeric_counts = _value_counts(examples, conditions, features.numeric, "double")
    category_counts = _value_counts(examples, conditions, categorical_cols, "string")
    stats_rows, category_rows = run_concurrently(
        examples.sparkSession,
        [
            lambda: collect_small(
                _compute_scaling_stats(
                    _explode_set_counts(materialize(numeric_counts))
                ),
                "numeric features",
            ),
            lambda: _explode_set_counts(category_counts).dropna().collect(),
        ],
    )

    preprocessors = [Preprocessor(features) for _ in conditions]
    for row in sorted(stats_rows):
        name = features.numeric[row.position]
        stddev = math.sqrt(row.variance)
        if not math.isfinite(stddev):
            raise ValueError(f"{name} has values too large to be standardised")
        preprocessors[row.set_no].scales[name] = ScalingStats(
            row.median, row.mean, stddev
        )
    for row in sorted(
        category_rows, key=lambda row: (row.position, -row.rows, row.value)
    ):
        name = categorical_cols[row.position]
        preprocessor = preprocessors[row.set_no]
        if name == "label":
            preprocessor.label_counts[int(row.value)] = row.rows
        else:
            preprocessor.categories.setdefault(name, []).append(row.value)
    return [TrainingSet(*pair) for pair in zip(conditions, preprocessors, strict=True)]


def build_feature_table(examples: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Return ``id``, ``label`` and the preprocessed features as scalar columns."""
    feature_exprs = (
        f"{sql} AS {name}" for name, sql in preprocessor.filled_sql().items()
    )
    return examples.selectExpr("id", "label", *feature_exprs)


def count_outcomes_by_value(
    examples: DataFrame, sets: Sequence[TrainingSet]
) -> DataFrame:
    """Count ``good``/``bad`` loans per ``set_no``, numeric ``position`` and imputed ``value``."""
    numeric = sets[0].preparation.features.numeric
    counts = _value_counts(
        examples, [ts.condition for ts in sets], numeric, "double", "label"
    )
    scales = (ts.preparation.scales for ts in sets)
    medians = [
        [stats[name].median if name in stats else 0.0 for name in numeric]
        for stats in scales
    ]
    imputed = F.coalesce("value", F.lit(medians)[F.col("set_no")][F.col("position")])
    return (
        _explode_set_counts(counts, "label")
        .groupBy("set_no", "position", imputed.alias("value"))
        .agg(
            F.expr("sum(rows * (1 - label)) AS good"),
            F.expr("sum(rows * label) AS bad"),
        )
    )


def _value_counts(
    examples: DataFrame,
    conditions: Sequence[str],
    columns: Sequence[str],
    dtype: str,
    *by: str,
) -> DataFrame:
    """Count rows per column ``position`` and ``value``; ``counts`` has one entry per subset."""
    counts_sql = ", ".join(f"count_if({condition})" for condition in conditions)
    unpivoted = examples.select(
        "*", unpivot_columns(columns, "position", "value", dtype)
    )
    return unpivoted.groupBy("position", "value", *by).agg(
        F.expr(f"array({counts_sql}) AS counts")
    )


def _explode_set_counts(counts: DataFrame, *by: str) -> DataFrame:
    exploded = counts.selectExpr(
        "posexplode(counts) AS (set_no, rows)", "position", "value", *by
    )
    return exploded.filter("rows > 0")


def _compute_scaling_stats(counts: DataFrame) -> DataFrame:
    """Compute each feature's ``median``, and its ``mean`` and ``variance`` after imputation.

    The mean is within one standard deviation of the median, so moments about the median are
    numerically stable.
    """
    keys = ["set_no", "position"]
    medians = exact_quantiles(counts, "value", {"median": Fraction(1, 2)}, keys, "rows")
    # Safe to broadcast: one row per training set and feature, regardless of input size.
    return (
        counts.join(F.broadcast(medians), keys)
        .withColumn("offset", F.expr("coalesce(value - median, 0)"))
        .groupBy(*keys, "median")
        .agg(
            F.expr("sum(rows * offset) / sum(rows) AS offset"),
            F.expr("sum(rows * offset * offset) / sum(rows) AS square"),
        )
        .withColumn("mean", F.expr("median + offset"))
        .withColumn("variance", F.expr("square - offset * offset"))
    )
