"""Class-balanced logistic regression with L2 regularisation (C = 1).

Each pass computes the loss, gradient and Hessian for all training sets at once, and Newton's method
converges in about ten passes. The Hessian is dense for numeric features and the most frequent
categories, and diagonal for rarer categories, where L-BFGS approximates the missing terms. This
affects the number of passes but not the optimum, and keeps memory linear in the number of
categories.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from lendgauge.ml.blocks import Block, CategoryEncoder, Terms, pack_blocks, sum_over
from lendgauge.ml.features import Preprocessor, TrainingSet

MAX_ITERATIONS = 1000
TOLERANCE = 1e-9
FREQUENT_VALUES = 64

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_LOSS_TERMS = ("loss", "gradient", "diagonal", "matrix")


def fit_coefficients(
    examples: DataFrame, sets: Sequence[TrainingSet], packed: DataFrame | None = None
) -> list[tuple[dict[str, list[float]], float]]:
    """Fit each training set and return its coefficients by feature and its intercept.

    Pass ``packed`` to reuse examples that are already packed into blocks.
    """
    encoder = CategoryEncoder(sets)
    blocks = pack_blocks(examples, encoder) if packed is None else packed
    layouts = [_CoefficientLayout(ts.preparation) for ts in sets]
    optimizers = [_Optimizer(layout) for layout in layouts]
    for _ in range(MAX_ITERATIONS):
        trials = {i: opt.trial for i, opt in enumerate(optimizers) if not opt.is_done}
        if not trials:
            break
        sums = sum_over(blocks, partial(_evaluate_block, encoder, layouts, trials))
        for set_no in trials:
            optimizers[set_no].advance(*(sums[set_no, term] for term in _LOSS_TERMS))
    return [opt.layout.named(opt.trial) for opt in optimizers]


class _CoefficientLayout:
    """Layout of the coefficient vector: numeric features, categories, then the intercept."""

    def __init__(self, preprocessor: Preprocessor):
        self.features = preprocessor.features
        self.label_weights = preprocessor.label_weights()
        sizes = [1] * len(self.features.numeric) + preprocessor.category_counts() + [1]
        self.starts = np.cumsum([0, *sizes[:-1]])
        self.is_frequent = np.concatenate(
            [np.arange(size) < FREQUENT_VALUES for size in sizes]
        )
        self.penalised = np.append(np.ones(sum(sizes) - 1), 0)
        # Rare categories all map to the Hessian's last row and column, which are later dropped.
        self.places = np.where(
            self.is_frequent, np.cumsum(self.is_frequent) - 1, self.is_frequent.sum()
        )

    def named(self, coefficients: np.ndarray) -> tuple[dict[str, list[float]], float]:
        *parts, (intercept,) = (
            part.tolist() for part in np.split(coefficients, self.starts[1:])
        )
        return dict(zip(self.features.names, parts, strict=True)), intercept


class _Optimizer:
    """Optimisation state for one model; ``trial`` holds the coefficients to evaluate next."""

    def __init__(self, layout: _CoefficientLayout):
        self.layout = layout
        self.trial = self._best = self._gradient = np.zeros(len(layout.penalised))
        self.is_done = False
        self._loss = np.inf
        self._history = deque(maxlen=0 if layout.is_frequent.all() else _HISTORY_SIZE)

    def advance(
        self,
        loss: float,
        gradient: np.ndarray,
        hessian_diag: np.ndarray,
        hessian: np.ndarray,
    ) -> None:
        """Take a new step if the trial meets the Armijo condition; otherwise halve the step."""
        penalised = self.layout.penalised
        delta = self.trial - self._best
        loss = loss + penalised @ self.trial**2 / 2
        gradient = gradient + penalised * self.trial
        step = delta / 2
        if loss <= self._loss + _SUFFICIENT_DECREASE * (self._gradient @ delta):
            if delta @ (gradient - self._gradient) > 0:
                self._history.append((delta, gradient - self._gradient))
            self._best, self._loss, self._gradient = self.trial, loss, gradient
            penalty = np.diag(penalised[self.layout.is_frequent])
            step = self._direction(hessian_diag + penalised, hessian + penalty)
        self.trial = self._best + step
        self.is_done = -(self._gradient @ step) <= TOLERANCE * self._loss

    def _direction(self, hessian_diag: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        descent, alphas = -self._gradient, []
        for delta, grad_delta in reversed(self._history):
            alphas.append(delta @ descent / (delta @ grad_delta))
            descent = descent - alphas[-1] * grad_delta
        step = descent / hessian_diag
        step[self.layout.is_frequent] = np.linalg.solve(
            hessian, descent[self.layout.is_frequent]
        )
        for delta, grad_delta in self._history:
            step += (alphas.pop() - grad_delta @ step / (delta @ grad_delta)) * delta
        return step


def _evaluate_block(
    coding: CategoryEncoder,
    layouts: Sequence[_CoefficientLayout],
    trials: Mapping[int, np.ndarray],
    block: Block,
) -> Terms:
    for set_no in trials.keys() & block.sets:
        layout = layouts[set_no]
        terms = _compute_loss_terms(
            coding.prepared(block, set_no), layout, trials[set_no]
        )
        for name, term in zip(_LOSS_TERMS, terms, strict=True):
            yield (set_no, name), layout.label_weights[block.label] * term


def _compute_loss_terms(
    block: Block, layout: _CoefficientLayout, coefficients: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the unweighted ``_LOSS_TERMS`` of a preprocessed block.

    Categorical features are processed once per profile (distinct combination of categories).
    """
    x_numeric = block.numbers
    profile_idx = block.profile_of.astype(np.intp)
    n_numeric = len(x_numeric)
    sign = 1 - 2 * block.label
    coef_idx = layout.starts[n_numeric:, None] + np.pad(
        block.profiles, ((0, 1), (0, 0))
    )
    signed_coefs = sign * coefficients
    margin = (
        signed_coefs[:n_numeric] @ x_numeric
        + signed_coefs[coef_idx].sum(axis=0)[profile_idx]
    )
    loss = np.maximum(margin, 0) + np.log1p(np.exp(-np.abs(margin)))
    error_prob = np.exp(margin - loss)
    curvature = error_prob * (1 - error_prob)

    gradient = _scatter_add(
        coef_idx, np.bincount(profile_idx, error_prob), len(coefficients)
    )
    gradient[:n_numeric] = x_numeric @ error_prob
    profile_curvature = np.bincount(profile_idx, curvature)
    hessian_diag = _scatter_add(coef_idx, profile_curvature, len(coefficients))

    hessian_idx = layout.places[coef_idx]
    dim = layout.is_frequent.sum() + 1
    hessian = _scatter_add(
        hessian_idx[:, None] * dim + hessian_idx, profile_curvature, dim**2
    ).reshape(dim, dim)
    for i, values in enumerate(x_numeric):
        weighted = values * curvature
        row = _scatter_add(hessian_idx, np.bincount(profile_idx, weighted), dim)
        row[:n_numeric] = x_numeric @ weighted
        hessian[i] = hessian[:, i] = row
    return loss.sum(), sign * gradient, hessian_diag, hessian[:-1, :-1]


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Add each profile's value at all of its ``indices``, whose last axis is the profile."""
    return np.bincount(
        indices.ravel(), np.broadcast_to(values, indices.shape).ravel(), size
    )
