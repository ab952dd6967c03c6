"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables, each indexed by the bins of one or two features. Cyclic gradient boosting
adds a shallow tree to each table in turn, so every table can be plotted and audited independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

SINGLE_BINS, PAIR_BINS = 128, 32
LEADING_CYCLES = 40
SINGLE_CYCLES = 80
PAIR_CYCLES = 30
PAIRS = 6
LEARNING_RATE = 0.1
# Added to each leaf's Hessian sum to shrink leaves with few samples towards zero.
L2_REGULARIZATION = 1.0


@dataclass
class Term:
    """A model term, stored as a lookup table with one axis per feature."""

    features: tuple[int, ...]
    edges: list[np.ndarray]
    table: np.ndarray

    @classmethod
    def blank(cls, rows: np.ndarray, features: tuple[int, ...], num_bins: int) -> Term:
        edges = [_compute_bin_edges(rows[:, feature], num_bins) for feature in features]
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bin_indices = [
            np.searchsorted(edges, rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, leading: tuple[int, ...] = ()
    ) -> AdditiveModel:
        """Fit main effects, then the interactions that best explain the residuals. With no rows, predict 0.5.

        The ``leading`` features are boosted first, so signal shared with other features is attributed to them.
        """
        model = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
        )
        if not len(labels):
            return model
        features = range(rows.shape[1])
        model.terms += [
            Term.blank(rows, (feature,), SINGLE_BINS) for feature in features
        ]
        model._boost(
            [model.terms[feature] for feature in leading], rows, labels, LEADING_CYCLES
        )
        model._boost(model.terms, rows, labels, SINGLE_CYCLES)

        probs = model.probability(rows)
        pairs = [
            Term.blank(rows, pair, PAIR_BINS) for pair in combinations(features, 2)
        ]
        pairs.sort(
            key=lambda term: -_fit_shallow_tree(
                _build_gradient_histogram(term, term.cells(rows), labels, probs)
            )[0]
        )
        model.terms += pairs[:PAIRS]
        model._boost(pairs[:PAIRS], rows, labels, PAIR_CYCLES)
        return model

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.ravel()[term.cells(rows)] for term in self.terms),
            np.full(len(rows), self.intercept),
        )

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(rows))

    def _boost(
        self, terms: list[Term], rows: np.ndarray, labels: np.ndarray, num_cycles: int
    ) -> None:
        log_odds = self.log_odds(rows)
        cells_by_term = [term.cells(rows) for term in terms]
        for _ in range(num_cycles):
            for term, cells in zip(terms, cells_by_term):
                step = (
                    LEARNING_RATE
                    * _fit_shallow_tree(
                        _build_gradient_histogram(
                            term, cells, labels, _sigmoid(log_odds)
                        )
                    )[1]
                )
                term.table += step
                log_odds += step.ravel()[cells]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximate quantile bin edges, each at the midpoint of two consecutive distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_indices = np.unique(
        np.searchsorted(
            np.cumsum(counts), np.arange(1, num_bins) * len(values) / num_bins
        )
    )
    lower_indices = np.unique(np.minimum(lower_indices, len(distinct) - 2))
    return (
        (distinct[lower_indices] + distinct[lower_indices + 1]) / 2
        if len(distinct) > 1
        else np.empty(0)
    )


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and Hessian of the log loss per cell, stacked along the last axis."""
    sums = [
        np.bincount(cells, weights, term.table.size)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + L2_REGULARIZATION)


def _fit_shallow_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a tree with up to four leaves to a histogram. Return its gain and the Newton step for each cell."""
    if histogram.ndim == 2:
        return _fit_univariate_tree(histogram, depth=2)
    (gain, steps), (transposed_gain, transposed_steps) = _fit_interaction_tree(
        histogram
    ), _fit_interaction_tree(histogram.swapaxes(0, 1))
    return (
        (gain, steps)
        if gain >= transposed_gain
        else (transposed_gain, transposed_steps.T)
    )


def _fit_univariate_tree(histogram: np.ndarray, depth: int) -> tuple[float, np.ndarray]:
    total = histogram.sum(axis=0)
    if not depth or len(histogram) == 1:
        return float(_gain(total)), np.full(
            len(histogram), total[0] / (total[1] + L2_REGULARIZATION)
        )
    left_sums = histogram.cumsum(axis=0)[:-1]
    split_index = (_gain(left_sums) + _gain(total - left_sums)).argmax() + 1
    gains, steps = zip(
        *(
            _fit_univariate_tree(child, depth - 1)
            for child in np.split(histogram, [split_index])
        )
    )
    return sum(gains), np.concatenate(steps)


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Split on the first feature, then split each child on the second.

    The root split is chosen by the gain of its child splits, since in a pure interaction it has no gain on its own.
    """
    cumsums = histogram.cumsum(axis=0).cumsum(axis=1)
    split_gains = sum(
        (_gain(child) + _gain(child[:, -1:] - child)).max(axis=1)
        for child in (cumsums, cumsums[-1] - cumsums)
    )
    children = np.split(histogram, [split_gains.argmax() + 1])
    gains, steps = zip(
        *(_fit_univariate_tree(child.sum(axis=0), depth=1) for child in children)
    )
    return sum(gains), np.repeat(steps, [len(child) for child in children], axis=0)
