"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log odds are a sum of lookup table entries, with one table per feature and per selected feature
pair. The tables are learned by cyclic gradient boosting: each cycle adds one shallow tree to each.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink the updates of leaves with few rows.
_LEAF_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds with one axis per feature, binned by `edges`."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> "Term":
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [
            np.searchsorted(bin_edges, values[:, feature])
            for feature, bin_edges in axes
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float = 0.0
    terms: tuple[Term, ...] = ()

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        contributions = (term.table.ravel()[term.cells(values)] for term in self.terms)
        return sum(contributions, np.full(len(values), self.intercept))

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(values))


@dataclass(frozen=True)
class Boosting:
    """Fits main effects with depth-two trees over `bins` quantile bins, then the top `pairs`
    interactions by gain on the residuals, with four-leaf trees over `pair_bins` bins per axis.
    """

    cycles: int = 60
    learning_rate: float = 0.05
    bins: int = 64
    pairs: int = 6
    pair_bins: int = 16

    def fit(
        self, values: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> AdditiveModel:
        """Fit the model. Empty input yields a model that always predicts probability 0.5."""
        if not len(labels):
            return AdditiveModel()
        intercept = np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5))
        residuals = _Residuals(labels, weights, np.full(len(labels), intercept))
        main_edges, pair_edges = (
            [_quantile_bin_edges(column, n) for column in values.T]
            for n in (self.bins, self.pair_bins)
        )
        main_terms = [
            Term.blank((feature,), main_edges) for feature in range(values.shape[1])
        ]
        self._boost(main_terms, values, residuals)

        def score_interaction(term: Term) -> float:
            return _quadrant_gains(residuals.histogram(term, term.cells(values))).max(
                initial=0
            )

        pair_terms = [
            Term.blank(pair, pair_edges)
            for pair in combinations(range(values.shape[1]), 2)
        ]
        splittable_pairs = (term for term in pair_terms if min(term.table.shape) > 1)
        top_pairs = sorted(splittable_pairs, key=score_interaction, reverse=True)[
            : self.pairs
        ]
        self._boost(top_pairs, values, residuals)
        return AdditiveModel(float(intercept), (*main_terms, *top_pairs))

    def _boost(
        self, terms: list[Term], values: np.ndarray, residuals: "_Residuals"
    ) -> None:
        indexed_terms = [(term, term.cells(values)) for term in terms]
        for term, bin_indices in indexed_terms * self.cycles:
            fit_tree = (
                _fit_interval_tree if len(term.features) == 1 else _fit_quadrant_tree
            )
            update = self.learning_rate * fit_tree(
                residuals.histogram(term, bin_indices)
            )
            term.table[...] += update
            residuals.log_odds += update.ravel()[bin_indices]


@dataclass
class _Residuals:
    labels: np.ndarray
    weights: np.ndarray
    log_odds: np.ndarray

    def histogram(self, term: Term, bin_indices: np.ndarray) -> np.ndarray:
        """Sum the log-likelihood gradient and negative Hessian per bin, stacked on axis 0."""
        probabilities = _logistic(self.log_odds)
        derivatives = (self.labels - probabilities, probabilities * (1 - probabilities))
        sums = [
            np.bincount(bin_indices, self.weights * d, term.table.size)
            for d in derivatives
        ]
        return np.reshape(sums, (2, *term.table.shape))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _quantile_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between each quantile and the next larger distinct value."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins, method="lower")
    indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[:-1] + np.diff(distinct) / 2)[indices[indices >= 0]]


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _LEAF_L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    left_sums = histogram.cumsum(1)
    if depth == 0 or histogram.shape[1] == 1:
        return np.full(histogram.shape[1], _leaf_value(left_sums[:, -1]))
    split = (
        np.argmax((_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1]) + 1
    )
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.hsplit(histogram, [split])
        ]
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain for every pair of split points, one on each of two features."""
    top_left = histogram.cumsum(1).cumsum(2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = top_left, top - top_left, left - top_left, total - top - left + top_left
    return sum(map(_gain, quadrants))[:-1, :-1]


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    gains = _quadrant_gains(histogram)
    tree = np.empty(histogram.shape[1:])
    row_split, column_split = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
    for rows in (slice(row_split), slice(row_split, None)):
        for columns in (slice(column_split), slice(column_split, None)):
            tree[rows, columns] = _leaf_value(histogram[:, rows, columns].sum((1, 2)))
    return tree
