"""Mahalanobis distances from minimum-covariance-determinant estimates, for groups of any size.

A group's estimate is the mean and covariance of the most tightly clustered fraction of its rows.
It is found by the concentration steps of Rousseeuw and Van Driessen (1999): compute each row's
distance from the current estimate, and refit on the nearest rows. Each step is one aggregation. Row
moments are summed per narrow distance bin (``shell``) before the shuffle, so a group of any size
reduces to at most a few hundred rows, and no row is left out of the fit.
"""

import math
from collections.abc import Mapping
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lendgauge.distributed.joins import LookupTable
from lendgauge.llm.batches import Columns, map_groups

DISTANCE_BINS_PER_LOG_UNIT = 48
MAX_ITERATIONS = 20
# Iteration stops when no group's log determinant decreases by more than this.
TOLERANCE = 0.02
REWEIGHTING_LEVEL = 0.975

_ESTIMATE_COLUMNS = ("center", "whitening", "log_determinant", "gain")
_ESTIMATE_SCHEMA = (
    "peers bigint, center array<double>, whitening array<double>, log_determinant double,"
    " gain double"
)


def add_robust_distances(
    df: DataFrame,
    min_stddevs: Mapping[str, float],
    fit_condition: Column,
    support: float = 0.75,
) -> DataFrame:
    """Add each row's robust ``squared_distance`` within its group, keyed by the integer ``peers``.

    ``min_stddevs`` maps each feature column to a standard deviation whose square is added to its
    variance. This keeps the covariance invertible when a feature is nearly constant or a group is
    tiny. Only rows matching ``fit_condition`` are fitted, and the ``support`` fraction of them is
    treated as inliers. Rows in a group with no matching rows get null.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and less than 1")
    fit_df = df.filter(fit_condition)
    distance = _squared_distance(list(min_stddevs))

    def add_distances(input_df: DataFrame, estimates: LookupTable) -> DataFrame:
        return estimates.attach_to(input_df, "left").withColumn(
            "squared_distance", distance
        )

    initial_columns = {
        "squared_distance": F.lit(0.0),
        "log_determinant": F.lit(math.inf),
    }
    estimates, gain = _update_estimates(
        fit_df.withColumns(initial_columns), min_stddevs, support
    )
    for _ in range(MAX_ITERATIONS):
        if gain <= TOLERANCE:
            break
        estimates, gain = _update_estimates(
            add_distances(fit_df, estimates), min_stddevs, support
        )
    estimates, _ = _update_estimates(
        add_distances(fit_df, estimates), min_stddevs, support, reweight=True
    )
    return add_distances(df, estimates).drop(*_ESTIMATE_COLUMNS)


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the incomplete gamma function."""
    half, shape = value / 2, dof / 2
    powers = (shape + n for n in range(int(value) + 60))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert :func:`chi_squared_cdf` by bisection."""
    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-7:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _update_estimates(
    distances_df: DataFrame,
    min_stddevs: Mapping[str, float],
    support: float,
    reweight: bool = False,
) -> tuple[LookupTable, float]:
    """Refit all groups once; return the new estimates and the largest log determinant decrease.

    The final step (``reweight``) also includes trimmed rows that are within the distance cutoff.
    """
    dof = len(min_stddevs)
    coverage = REWEIGHTING_LEVEL if reweight else support
    cutoff = chi_squared_quantile(coverage, dof)
    # Truncating a normal distribution reduces its variance; this factor corrects the bias.
    consistency_factor = coverage / chi_squared_cdf(cutoff, dof + 2)
    ridge = np.diag(np.square(list(min_stddevs.values())))
    refit_fn = partial(
        _refit, support, cutoff if reweight else -1, consistency_factor, ridge
    )
    estimates_df = map_groups(
        _aggregate_moments_by_bin(distances_df, list(min_stddevs)),
        ["peers"],
        refit_fn,
        _ESTIMATE_SCHEMA,
    )
    observation = Observation()
    estimates = LookupTable(
        estimates_df.observe(observation, F.max("gain").alias("gain")), "peers"
    )
    return estimates, 0 if estimates.is_empty else observation.get["gain"]


def _squared_distance(features: list[str]) -> Column:
    """Build the squared Mahalanobis distance expression.

    ``whitening`` is the inverse of the covariance's Cholesky factor, in row-major order.
    """
    num_features = len(features)
    centred = [f"({name} - center[{j}])" for j, name in enumerate(features)]
    components = (
        " + ".join(
            f"whitening[{i * num_features + j}] * {centred[j]}" for j in range(i + 1)
        )
        for i in range(num_features)
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def _aggregate_moments_by_bin(
    distances_df: DataFrame, features: list[str]
) -> DataFrame:
    """Sum the upper triangle of the ``(1, *features)`` moment matrix per group and distance bin."""
    pairs = combinations_with_replacement(["1D", *features], 2)
    distance_bin = F.floor(F.log1p("squared_distance") * DISTANCE_BINS_PER_LOG_UNIT)
    return distances_df.groupBy("peers", distance_bin.alias("shell")).agg(
        F.array(*(F.expr(f"sum({a} * {b})") for a, b in pairs)).alias("moments"),
        F.max("squared_distance").alias("farthest"),
        F.max("log_determinant").alias("log_determinant"),
    )


def _refit(
    support: float, edge: float, widening: float, ridge: np.ndarray, shells: pa.Table
) -> Columns:
    """Refit a group on its nearest ``support`` fraction of rows, plus any within the cutoff ``edge``.

    The bin that straddles the ``support`` boundary is weighted by the fraction of its rows needed.
    """
    shells = shells.sort_by("shell")
    size = len(ridge) + 1
    moments = (
        shells["moments"].combine_chunks().flatten().to_numpy().reshape(len(shells), -1)
    )
    counts = moments[:, 0]
    weights = np.clip((support * counts.sum() - counts.cumsum()) / counts + 1, 0, 1)
    weights[shells["farthest"].to_numpy() <= edge] = 1
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = weights @ moments / (weights @ counts)
    center = upper[0, 1:]
    second_moments = (upper + np.triu(upper, 1).T)[1:, 1:]

    cholesky_factor = np.linalg.cholesky(
        (second_moments - np.outer(center, center)) * widening + ridge
    )
    log_determinant = 2 * np.log(np.diag(cholesky_factor)).sum()
    return {
        "peers": [shells["peers"][0].as_py()],
        "center": [center],
        "whitening": [np.linalg.inv(cholesky_factor).ravel()],
        "log_determinant": [log_determinant],
        "gain": [shells["log_determinant"][0].as_py() - log_determinant],
    }
