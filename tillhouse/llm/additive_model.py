"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic gradient boosting fits shallow trees to one term at a time and adds them to that term's lookup table.
A prediction sums one cell from each table, so every score can be broken down into per-term contributions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

_BINS = 64
# Number of adjacent bins merged per feature in pairwise interaction tables.
_PAIR_MERGE = 4
_TREE_DEPTH = 2
_LEAF_PENALTY = 2.0


@dataclass(frozen=True)
class Term:
    """Per-bin log-odds contributions of a single feature or a feature pair."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, *features: int) -> Term:
        n_bins = _BINS if len(features) == 1 else _BINS // _PAIR_MERGE
        return cls(features, np.zeros((n_bins,) * len(features)))

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        return np.ravel_multi_index(
            bins[list(self.features)] // (_BINS // len(self.table)), self.table.shape
        )

    def totals(self, cells: np.ndarray, *values: np.ndarray) -> np.ndarray:
        """Return a histogram of per-cell sums for each array in `values`."""
        return np.stack(
            [
                np.bincount(cells, value, self.table.size).reshape(self.table.shape)
                for value in values
            ]
        )


@dataclass(frozen=True)
class AdditiveModel:
    cuts: list[np.ndarray]
    intercept: float
    terms: list[Term] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        pairs: int = 6,
        n_rounds: int = 60,
        learning_rate: float = 0.05,
    ) -> AdditiveModel:
        """Fit main effects, then the top `pairs` interactions on the residuals. With no data, the model predicts 0.5."""
        positives = float(labels.sum())
        model = cls(
            [_compute_bin_edges(column) for column in features.T],
            np.log((positives + 1) / (len(labels) - positives + 1)),
        )
        bins = model.bins(features)
        log_odds = np.full(len(labels), model.intercept)
        main_effects = [Term.blank(feature) for feature in range(len(bins))]
        _boost(main_effects, bins, labels, log_odds, n_rounds, learning_rate)
        grad_hess = _gradients_and_hessians(labels, log_odds)
        interactions = [Term.blank(*pair) for pair in combinations(range(len(bins)), 2)]
        interactions.sort(
            key=lambda term: -_quadrant_gains(
                term.totals(term.cells(bins), *grad_hess)
            ).max()
        )
        _boost(
            interactions[:pairs], bins, labels, log_odds, n_rounds // 4, learning_rate
        )
        model.terms.extend([*main_effects, *interactions[:pairs]])
        return model

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (n_features, n_samples)."""
        return np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.cuts, features.T)
            ]
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        return _sigmoid(
            self.intercept
            + sum(term.table.ravel()[term.cells(bins)] for term in self.terms)
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between observed values, at quantiles and in the widest gaps to isolate outliers."""
    distinct, counts = np.unique(values, return_counts=True)
    n_gap_edges = _BINS // 8
    quantiles = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(values), _BINS - n_gap_edges + 1)[1:-1]
    )
    lower_indices = np.union1d(
        quantiles, np.argsort(-np.diff(distinct), kind="stable")[:n_gap_edges]
    )
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _boost(
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    learning_rate: float,
) -> None:
    """Run Newton boosting with one shallow tree per term and round, updating the tables and `log_odds` in place."""
    term_cells = [(term, term.cells(bins)) for term in terms]
    for _ in range(n_rounds):
        for term, cells in term_cells:
            step = learning_rate * _fit_tree(
                term.totals(cells, *_gradients_and_hessians(labels, log_odds)),
                _TREE_DEPTH,
            )
            term.table[...] += step
            log_odds += step.ravel()[cells]


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree to the gradient and Hessian histograms and return each cell's leaf value."""
    gradients, hessians = histograms
    if not depth or gradients.size == 1:
        return np.full(
            gradients.shape, gradients.sum() / (hessians.sum() + _LEAF_PENALTY)
        )
    if gradients.ndim == 2 and depth == _TREE_DEPTH:
        # An interaction only yields gain after two splits, so choose the first split with lookahead.
        split, axis = int(_quadrant_gains(histograms)[:-1].max(axis=1).argmax()) + 1, 0
    else:
        _, split, axis = max(
            (*_find_best_split(histograms, axis), axis)
            for axis, n_bins in enumerate(gradients.shape)
            if n_bins > 1
        )
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in np.split(histograms, [split], axis + 1)
        ],
        axis,
    )


def _find_best_split(histograms: np.ndarray, axis: int) -> tuple[float, int]:
    transposed = np.moveaxis(histograms, axis + 1, 1)
    left_sums = transposed.reshape(*transposed.shape[:2], -1).sum(axis=2).cumsum(axis=1)
    gains = (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1]
    return gains.max(), int(gains.argmax()) + 1


def _quadrant_gains(histograms: np.ndarray) -> np.ndarray:
    """Return the gain from splitting an interaction table into four quadrants just after each cell."""
    top_left = histograms.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _gain(totals: np.ndarray) -> np.ndarray:
    return totals[0] ** 2 / (totals[1] + _LEAF_PENALTY)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
