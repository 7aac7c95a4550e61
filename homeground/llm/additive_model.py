"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of table lookups: a 1D table per binned feature and a 2D table per selected feature pair.
Tables are learnt by cyclic gradient boosting, which fits one shallow tree per term using only that term's bins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

NUM_BINS = 128
BINS_PER_GRID_CELL = 4
NUM_INTERACTIONS = 6
BOOSTING_ROUNDS = 60
LEARNING_RATE = 0.05
# Added to each leaf's Hessian sum to shrink leaves with few examples towards zero.
L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions, per bin for a main effect or per grid cell for an interaction."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, *features: int) -> Term:
        return cls(
            features,
            np.zeros(
                NUM_BINS
                if len(features) == 1
                else (NUM_BINS // BINS_PER_GRID_CELL,) * 2
            ),
        )

    def cells(self, bins: np.ndarray) -> np.ndarray:
        return np.ravel_multi_index(
            bins[list(self.features)] * len(self.table) // NUM_BINS, self.table.shape
        )


@dataclass(frozen=True)
class AdditiveModel:
    edges: Sequence[np.ndarray]
    intercept: float
    terms: Sequence[Term]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each column of a (feature, example) matrix."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(features.shape[1], self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(bins)]
        return _sigmoid(log_odds)

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model to labels between 0 and 1. With no training examples, it always predicts 0.5."""
        if not len(labels):
            return cls([np.empty(0)] * len(features), 0.0, [])
        edges = [_compute_bin_edges(values) for values in features]
        bins = _bin_features(features, edges)
        prior = (labels.sum() + 0.5) / (len(labels) + 1)
        intercept = float(np.log(prior / (1 - prior)))
        main_effects = [Term.blank(feature) for feature in range(len(features))]
        log_odds = _boost(
            main_effects,
            _fit_main_effect_tree,
            bins,
            labels,
            np.full(len(labels), intercept),
        )

        derivatives = _gradients_and_hessians(labels, log_odds)
        interactions = [
            Term.blank(*pair) for pair in combinations(range(len(features)), 2)
        ]
        interactions.sort(
            key=lambda term: -_find_best_quadrant_split(
                _build_histograms(term, term.cells(bins), derivatives)
            )[0]
        )
        _boost(
            interactions[:NUM_INTERACTIONS],
            _fit_interaction_tree,
            bins,
            labels,
            log_odds,
        )
        return cls(edges, intercept, main_effects + interactions[:NUM_INTERACTIONS])


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint between two observed values."""
    distinct = np.unique(values)
    upper_idx = np.searchsorted(
        distinct,
        np.quantile(values, np.arange(1, NUM_BINS) / NUM_BINS, method="lower"),
        "right",
    )
    upper_idx = np.unique(np.minimum(upper_idx, len(distinct) - 1))
    return (distinct[upper_idx - 1] + distinct[upper_idx])[upper_idx > 0] / 2


def _bin_features(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.stack(
        [
            np.searchsorted(feature_edges, values)
            for feature_edges, values in zip(edges, features)
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient (residual) and negative Hessian (weight) of each example's log-likelihood."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histograms(
    term: Term, cells: np.ndarray, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in derivatives
        ]
    )


def _boost(
    terms: Sequence[Term],
    fit_tree: Callable[..., np.ndarray],
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
) -> np.ndarray:
    """Update the terms' tables in place by cyclic boosting and return the updated log-odds."""
    cells = [term.cells(bins) for term in terms]
    for _ in range(BOOSTING_ROUNDS):
        for term, term_cells in zip(terms, cells):
            step = LEARNING_RATE * fit_tree(
                _build_histograms(
                    term, term_cells, _gradients_and_hessians(labels, log_odds)
                )
            )
            term.table[...] += step
            log_odds = log_odds + step.ravel()[term_cells]
    return log_odds


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + L2_REGULARIZATION)


def _leaf_values(histograms: np.ndarray) -> np.ndarray:
    return np.full(
        histograms.shape[1:],
        histograms[0].sum() / (histograms[1].sum() + L2_REGULARIZATION),
    )


def _fit_main_effect_tree(histograms: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy regression tree over ordered bins and return its prediction for each bin."""
    if not depth or histograms.shape[1] < 2:
        return _leaf_values(histograms)
    left_sums = histograms.cumsum(axis=1)
    split_idx = 1 + np.argmax(
        (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1]
    )
    return np.concatenate(
        [
            _fit_main_effect_tree(child, depth - 1)
            for child in np.split(histograms, [split_idx], axis=1)
        ]
    )


def _find_best_quadrant_split(histograms: np.ndarray) -> tuple[float, int, int]:
    """Return the gain, row index and column index of the best split of a grid into quadrants."""
    prefix_sums = histograms.cumsum(axis=1).cumsum(axis=2)
    top_sums = prefix_sums[:, :, -1:]
    left_sums = prefix_sums[:, -1:]
    total = prefix_sums[:, -1:, -1:]
    gains = sum(
        map(
            _gain,
            (
                prefix_sums,
                top_sums - prefix_sums,
                left_sums - prefix_sums,
                total - top_sums - left_sums + prefix_sums,
            ),
        )
    )
    row, column = np.unravel_index(np.argmax(gains), gains.shape)
    return gains[row, column], row + 1, column + 1


def _fit_interaction_tree(histograms: np.ndarray) -> np.ndarray:
    _, row, column = _find_best_quadrant_split(histograms)
    halves = np.split(histograms, [row], axis=1)
    return np.block(
        [
            [_leaf_values(quadrant) for quadrant in np.split(half, [column], axis=2)]
            for half in halves
        ]
    )
