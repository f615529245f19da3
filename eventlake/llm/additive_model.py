"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log odds are a sum of small lookup tables, one per feature and one per selected feature pair.
The tables are learned by cyclic gradient boosting: each round fits a depth-two tree for every term,
using only that term's features, and adds it to the term's table scaled by the learning rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 64
PAIR_BINS = 16
NUM_INTERACTION_PAIRS = 8
FEATURE_BOOSTING_ROUNDS = 100
PAIR_BOOSTING_ROUNDS = 30
LEARNING_RATE = 0.03
TREE_DEPTH = 2

# Added to each leaf's Hessian sum to shrink the values of leaves with few rows towards zero.
L2_REGULARIZATION = 5.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup ``table`` with one axis per entry in ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature values."""
        bins = [
            np.searchsorted(edges, values[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose log odds are the sum of its ``intercept`` and ``terms``."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of feature values."""
        log_odds = np.full(len(values), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(values))
        return _sigmoid(log_odds)


def fit_additive_model(
    values: np.ndarray, labels: np.ndarray, pairs: int = NUM_INTERACTION_PAIRS
) -> AdditiveModel:
    """Fit the main effects, then the top ``pairs`` interactions ranked by gain on the residuals.

    Labels must be in [0, 1]. Empty input produces a model that always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    features = range(values.shape[1])
    edges = [_compute_bin_edges(column, FEATURE_BINS) for column in values.T]
    main_effects = [_create_empty_term((feature,), edges) for feature in features]
    _boost(main_effects, values, labels, log_odds, FEATURE_BOOSTING_ROUNDS)

    def compute_interaction_gain(term: Term) -> float:
        gradient, hessian = _compute_gradient_histograms(
            term, term.cells(values), labels, log_odds
        )
        return float((gradient * _tree(gradient, hessian, TREE_DEPTH)).sum())

    coarse_edges = [_compute_bin_edges(column, PAIR_BINS) for column in values.T]
    candidates = [
        _create_empty_term(pair, coarse_edges) for pair in combinations(features, 2)
    ]
    interactions = sorted(candidates, key=compute_interaction_gain, reverse=True)[
        :pairs
    ]
    _boost(interactions, values, labels, log_odds, PAIR_BOOSTING_ROUNDS)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return quantile-based bin edges, placed midway between adjacent distinct values."""
    distinct = np.unique(column)
    upper_indices = np.searchsorted(
        distinct, np.quantile(column, np.arange(1, bins) / bins), side="right"
    )
    upper_indices = (
        np.unique(np.clip(upper_indices, 1, len(distinct) - 1))
        if len(distinct) > 1
        else upper_indices[:0]
    )
    return (distinct[upper_indices - 1] + distinct[upper_indices]) / 2


def _create_empty_term(features: tuple[int, ...], edges: Sequence[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Run cyclic boosting, updating the term tables and ``log_odds`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(num_rounds):
        for term, cell_indices in zip(terms, cells_by_term):
            gradient, hessian = _compute_gradient_histograms(
                term, cell_indices, labels, log_odds
            )
            step = LEARNING_RATE * _tree(gradient, hessian, TREE_DEPTH)
            term.table[...] += step
            log_odds += step.take(cell_indices)


def _compute_gradient_histograms(
    term: Term, cell_indices: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and negative Hessian of the log-likelihood for each table cell."""
    predicted = _sigmoid(log_odds)
    return [
        np.bincount(cell_indices, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - predicted, predicted * (1 - predicted))
    ]


def _tree(gradient: np.ndarray, hessian: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree with axis-aligned splits and return the Newton step for each cell."""
    axes = [axis for axis, bins in enumerate(gradient.shape) if depth and bins > 1]
    splits = [
        _find_best_split(gradient, hessian, axis, look_ahead=depth > 1) for axis in axes
    ]
    gain, axis, split_index = max(splits, default=(0.0, 0, 0))
    if gain <= 0:
        return np.full(
            gradient.shape, gradient.sum() / (hessian.sum() + L2_REGULARIZATION)
        )
    children = zip(
        np.split(gradient, [split_index], axis), np.split(hessian, [split_index], axis)
    )
    return np.concatenate([_tree(*child, depth - 1) for child in children], axis)


def _find_best_split(
    gradient: np.ndarray, hessian: np.ndarray, axis: int, look_ahead: bool
) -> tuple[float, int, int]:
    """Return the gain, axis and index of the best split along ``axis``.

    A pure interaction gains nothing from its first split, so ``look_ahead`` scores each child
    as if it were split again along the other axis.
    """
    sums = np.stack(
        [np.moveaxis(histogram, axis, 0) for histogram in (gradient, hessian)]
    )
    sums = sums.reshape(2, gradient.shape[axis], -1).cumsum(axis=1).cumsum(axis=2)
    sums = sums if look_ahead else sums[..., -1:]

    def score_leaf(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + L2_REGULARIZATION)

    def score_child(stats: np.ndarray) -> np.ndarray:
        return (score_leaf(stats) + score_leaf(stats[..., -1:] - stats)).max(axis=1)

    gains = (
        score_child(sums[:, :-1])
        + score_child(sums[:, -1:] - sums[:, :-1])
        - score_leaf(sums[:, -1, -1])
    )
    return float(gains.max()), axis, int(gains.argmax()) + 1


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
