"""Class-balanced gradient-boosted trees with logistic loss.

Each pass grows one tree level for all training sets at once, using residual histograms per node
and feature. Numeric features split on a threshold; categorical features use one-vs-rest splits.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.distributed.ordering import add_running_sums
from lendgauge.distributed.staging import collect_small, stage
from lendgauge.functions.reshape import create_literal_df
from lendgauge.ml.blocks import (
    Block,
    CategoryEncoder,
    Terms,
    convert_blocks,
    pack_blocks,
    sum_over,
)
from lendgauge.ml.features import Preprocessor, TrainingSet, count_outcomes_by_value

# Each tree level costs a pass over the data, so use a few shallow trees and a high learning rate.
TREES = 10
DEPTH = 3
STEP_SIZE = 0.3
MIN_NODE_ROWS = 20
BINS = 32

# Residuals are summed in fixed point so the trees do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-26
_MIN_GAIN_PER_WEIGHT = 1e-15


class Split(NamedTuple):
    """A node split. Rows go right if their numeric bin exceeds ``cell`` or their category equals it."""

    feature: int
    cell: int
    gain: float


@dataclass
class Tree:
    """A decision tree, stored as splits per level and the leaf ``values`` added to the margin.

    Node ``n`` has children ``2n`` and ``2n + 1``. If a node has no split, all its rows go left.
    """

    levels: list[list[Split | None]] = field(default_factory=list)
    values: list[float] = field(default_factory=list)


class Forest(NamedTuple):
    """A boosted ensemble with the standardised bin ``thresholds`` of each numeric feature."""

    trees: list[Tree]
    thresholds: list[np.ndarray]


def fit_forests(
    examples: DataFrame, sets: Sequence[TrainingSet], packed: DataFrame | None = None
) -> list[Forest]:
    """Fit a boosted ensemble per training set, reusing the ``packed`` example blocks if given."""
    encoder = CategoryEncoder(sets)
    thresholds = compute_bin_thresholds(examples, sets)
    bin_block = partial(_bin_block, encoder, thresholds)
    blocks = (
        pack_blocks(examples, encoder, bin_block)
        if packed is None
        else convert_blocks(packed, bin_block)
    )
    sizes = [_count_bins_per_feature(train_set.preparation) for train_set in sets]
    forests: list[list[Tree]] = [[] for _ in sets]
    for tree_no in range(TREES):
        for trees in forests:
            trees.append(Tree())
        for _ in range(DEPTH):
            sums = sum_over(
                blocks, partial(_compute_block_histograms, encoder, forests, sizes)
            )
            for set_no, train_set in enumerate(sets):
                histograms = np.array([sums[set_no, label] for label in (0, 1)])
                _grow_tree(
                    forests[set_no][-1],
                    histograms,
                    train_set.preparation,
                    STEP_SIZE if tree_no else 1,
                )
    return [Forest(*pair) for pair in zip(forests, thresholds, strict=True)]


def compute_bin_thresholds(
    examples: DataFrame, sets: Sequence[TrainingSet]
) -> list[list[np.ndarray]]:
    """Compute thresholds for ``BINS`` weighted quantile bins per training set and numeric feature.

    Uses all rows, without sampling. Each threshold is the midpoint of two adjacent values, and a
    feature with at most ``BINS`` distinct values gets one bin per value.
    """
    feature_keys = ["set_no", "position"]
    outcomes = count_outcomes_by_value(examples, sets).withColumn("rank", F.lit(1))
    quantile_sql = "((running_good - good / 2) / total_good + (running_bad - bad / 2) / total_bad) / 2"
    bin_sql = f"if(total_rank <= {BINS}, running_rank, ceil({quantile_sql} * {BINS})) - 1 AS bin_no"
    ranked = stage(
        add_running_sums(
            outcomes, ["value"], ["good", "bad", "rank"], feature_keys
        ).selectExpr(*feature_keys, "value", "running_rank AS rank", bin_sql)
    )
    rank_ranges = defaultdict(dict)
    bins = ranked.groupBy(*feature_keys, "bin_no").agg(F.min("rank"), F.max("rank"))
    for set_no, position, bin_no, *bounds in collect_small(bins, "bins"):
        rank_ranges[set_no, position][bin_no] = bounds
    bin_starts = {
        key: list(_find_bin_starts(ranges)) for key, ranges in rank_ranges.items()
    }

    edge_keys = (
        {"set_no": set_no, "position": position, "rank": rank}
        for (set_no, position), starts in bin_starts.items()
        for start in starts
        for rank in (start - 1, start)
    )
    edge_keys_df = create_literal_df(
        ranked.sparkSession, edge_keys, "set_no int, position int, rank long"
    )
    edges_df = ranked.join(F.broadcast(edge_keys_df), edge_keys_df.columns, "semi")
    values = {
        (r.set_no, r.position, r.rank): r.value
        for r in collect_small(edges_df, "bin edges")
    }

    def compute_midpoints(set_no: int, position: int, name: str) -> np.ndarray:
        starts = bin_starts[set_no, position]
        edge_values = [
            [values[set_no, position, start - offset] for start in starts]
            for offset in (0, 1)
        ]
        return (
            sets[set_no]
            .preparation.standardised(name, np.array(edge_values))
            .mean(axis=0)
        )

    numeric_features = sets[0].preparation.features.numeric
    return [
        [compute_midpoints(set_no, *feature) for feature in enumerate(numeric_features)]
        for set_no in range(len(sets))
    ]


def _find_bin_starts(rank_ranges: Mapping[int, Sequence[int]]) -> Iterator[int]:
    """Yield the start rank of each bin after the first, given each quantile bin's min and max rank.

    Bins that a frequent value would leave empty are reassigned to the values that follow it.
    """
    start = 1
    max_rank = rank_ranges[max(rank_ranges)][1]
    for bin_no in range(1, max(rank_ranges) + 1):
        start = max(
            start + 1,
            min(bounds[0] for index, bounds in rank_ranges.items() if index >= bin_no),
        )
        if start <= max_rank:
            yield start


def _count_bins_per_feature(preprocessor: Preprocessor) -> list[int]:
    return [BINS] * len(preprocessor.features.numeric) + preprocessor.category_counts()


def _bin_block(
    coding: CategoryEncoder, thresholds: Sequence[Sequence[np.ndarray]], block: Block
) -> Iterator[Block]:
    """Replace each numeric value with a compact code that maps to its bin in every training set.

    Binning is monotonic in every set, so the sum of a value's bin indices uniquely identifies them.
    Missing values, which each set imputes separately, get the last code.
    """
    bins = np.zeros((len(block.sets), *block.numbers.shape), np.min_scalar_type(BINS))
    for set_no, set_bins in zip(block.sets, bins, strict=True):
        scaled_values = coding.prepared(block, set_no).numbers
        for feature_bins, values, edges in zip(
            set_bins, scaled_values, thresholds[set_no], strict=True
        ):
            for edge in edges:
                feature_bins += (values > edge).view(np.uint8)
    missing_code = BINS * len(block.sets)
    codes = bins.sum(axis=0, dtype=np.min_scalar_type(missing_code))
    codes[np.isnan(block.numbers)] = missing_code
    bin_of = np.zeros((*bins.shape[:2], missing_code + 1), bins.dtype)
    np.put_along_axis(bin_of, codes[None].astype(np.intp), bins, axis=2)
    profiles = block.profiles.astype(np.min_scalar_type(block.profiles.max()))
    yield block._replace(numbers=codes, profiles=profiles, bin_of=bin_of)


def _compute_block_histograms(
    coding: CategoryEncoder,
    forests: Sequence[Sequence[Tree]],
    sizes: Sequence[Sequence[int]],
    block: Block,
) -> Terms:
    for set_no, bin_of in zip(block.sets, block.bin_of, strict=True):
        set_block = block._replace(
            sets=[set_no], profiles=coding.profiles(block, set_no)
        )
        yield from _build_histograms(forests, sizes, set_block, bin_of)


def _build_histograms(
    forests: Sequence[Sequence[Tree]],
    sizes: Sequence[Sequence[int]],
    block: Block,
    bin_of: np.ndarray,
) -> Terms:
    """Yield row counts and residual sums per current leaf and bin, concatenated across features."""
    (set_no,), sign, n_numeric = block.sets, 2 * block.label - 1, len(block.numbers)
    profile_indices = block.profile_of.astype(np.intp)
    n_loans = len(block.profile_of)

    @cache
    def goes_right(feature: int, split_bin: int) -> np.ndarray:
        if feature >= n_numeric:
            return (block.profiles[feature - n_numeric] == split_bin).take(
                profile_indices
            )
        codes = block.numbers[feature]
        is_above = bin_of[feature] > split_bin
        above_or_missing = codes >= int(np.append(is_above[:-1], True).argmax())
        return (
            above_or_missing
            if is_above[-1]
            else above_or_missing & (codes < len(is_above) - 1)
        )

    *fitted_trees, current_tree = forests[set_no]
    if fitted_trees:
        # Accumulate the odds of each loan's true label as a product to avoid an exp() per loan.
        odds = np.ones(n_loans)
        for tree in fitted_trees:
            odds *= np.exp(2 * sign * np.array(tree.values)).take(
                _assign_leaf_nodes(tree, goes_right, n_loans)
            )
        residuals = np.rint(4 * sign / _FIXED_POINT_UNIT / (1 + odds))
    else:
        residuals = np.full(n_loans, sign / _FIXED_POINT_UNIT)
    node_ids = _assign_leaf_nodes(current_tree, goes_right, n_loans)
    n_nodes = 2 ** len(current_tree.levels)

    def sum_by_bin(
        node_ids: np.ndarray, bin_ids: np.ndarray, stats: Sequence, n_bins: int
    ) -> np.ndarray:
        flat_indices = (
            node_ids.astype(np.min_scalar_type(n_nodes * n_bins)) * n_bins + bin_ids
        )
        flat_indices = flat_indices.astype(np.intp).ravel()
        return np.array(
            [np.bincount(flat_indices, stat, n_nodes * n_bins) for stat in stats]
        )

    feature_histograms = []
    for codes, bins in zip(block.numbers, bin_of, strict=True):
        code_stats = sum_by_bin(node_ids, codes, (None, residuals), len(bins))
        feature_histograms.append(
            sum_by_bin(np.arange(n_nodes)[:, None], bins, code_stats, BINS)
        )
    profile_stats = sum_by_bin(
        node_ids, block.profile_of, (None, residuals), block.profiles.shape[1]
    )
    for category_ids, n_bins in zip(
        block.profiles, sizes[set_no][n_numeric:], strict=True
    ):
        feature_histograms.append(
            sum_by_bin(np.arange(n_nodes)[:, None], category_ids, profile_stats, n_bins)
        )
    histograms = np.dstack(
        [histogram.reshape(2, n_nodes, -1) for histogram in feature_histograms]
    )
    yield (set_no, block.label), histograms.astype(np.int64)


def _assign_leaf_nodes(
    tree: Tree, goes_right: Callable[[int, int], np.ndarray], loans: int
) -> np.ndarray:
    """Traverse the tree and return the leaf index of each loan."""
    node_ids = np.zeros(loans, np.min_scalar_type(2**DEPTH))
    for level in tree.levels:
        child_ids = node_ids + node_ids
        for node_id, split in enumerate(level):
            if split:
                child_ids += (
                    goes_right(split.feature, split.cell) & (node_ids == node_id)
                ).view(np.uint8)
        node_ids = child_ids
    return node_ids


def _grow_tree(
    tree: Tree, histograms: np.ndarray, preprocessor: Preprocessor, step_size: float
) -> None:
    """Add a level to ``tree`` from histograms indexed by label, statistic, node and bin."""
    weights, residuals = np.tensordot(preprocessor.label_weights(), histograms, 1)
    stats = np.array(
        [histograms[:, 0].sum(axis=0), weights, residuals * _FIXED_POINT_UNIT]
    )
    best_splits = [
        _find_best_split(node_stats, preprocessor)
        for node_stats in stats.swapaxes(0, 1)
    ]
    tree.levels.append([split for split, _ in best_splits])
    tree.values = [
        step_size * float(mean) for _, means in best_splits for mean in means
    ]


def _find_best_split(
    node_stats: np.ndarray, preprocessor: Preprocessor
) -> tuple[Split | None, Sequence[float]]:
    """Return the split that most reduces a node's squared error, and each child's mean residual.

    ``node_stats`` holds the row count, total weight and weighted residual sum of each bin.
    """
    feature_stats = np.split(
        node_stats, np.cumsum(_count_bins_per_feature(preprocessor))[:-1], axis=1
    )
    totals = feature_stats[0].sum(axis=1, keepdims=True)
    _, weight, residual = totals.ravel()
    best_split = None
    best_means = [residual / weight if weight else 0] * 2
    best_gain = _MIN_GAIN_PER_WEIGHT * weight
    for feature, bin_stats in enumerate(feature_stats):
        is_numeric = feature < len(preprocessor.features.numeric)
        left_stats = bin_stats.cumsum(axis=1) if is_numeric else totals - bin_stats
        child_stats = np.stack([left_stats, totals - left_stats], axis=1)
        valid_bins = np.flatnonzero(child_stats[0].min(axis=0) >= MIN_NODE_ROWS)
        _, weights, residuals = child_stats[:, :, valid_bins]
        means = residuals / weights
        gains = (
            weights[0] * weights[1] / weights.sum(axis=0) * (means[0] - means[1]) ** 2
        )
        if gains.max(initial=0) > best_gain:
            best_index = gains.argmax()
            best_gain = float(gains.max())
            best_split = Split(feature, int(valid_bins[best_index]), best_gain)
            best_means = means[:, best_index]
    return best_split, best_means
