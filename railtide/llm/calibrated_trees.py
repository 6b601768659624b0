"""Gradient-boosted trees for binary classification, and isotonic calibration, fitted on a bounded sample."""

from typing import NamedTuple

import numpy as np


class BoostingSettings(NamedTuple):
    """Boosting hyperparameters. Each feature has at most ``bins`` candidate split points, at its quantiles."""

    rounds: int = 50
    depth: int = 3
    learning_rate: float = 0.2
    ridge: float = 1.0
    min_gain: float = 1.0
    bins: int = 64


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per array row, in heap layout: node ``n`` has children ``2n`` and ``2n + 1``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
    ) -> "BoostedTrees":
        """Minimise the logistic loss by Newton steps, growing each tree level by level from histograms."""
        bin_edges = np.array(
            [_split_points(column, settings.bins) for column in rows.T]
        )
        binned = np.array(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
        )
        shape = (settings.rounds, 2**settings.depth)
        n_bins = settings.bins + 1
        prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        trees = cls(
            prior, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
        )
        margins = np.full(len(labels), prior)
        row_indices = np.arange(len(labels))

        def leaf_gain(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + settings.ridge)

        for features, thresholds, leaves in zip(*trees[1:]):
            probs = 1 / (1 + np.exp(-margins))
            grad_hess, nodes = (labels - probs, probs * (1 - probs)), np.ones(
                len(labels), np.int64
            )
            for n_nodes in (2**level for level in range(settings.depth)):
                bin_ids = (nodes - n_nodes) * n_bins + binned
                hist = np.array(
                    [
                        [np.bincount(ids, stat, n_nodes * n_bins) for ids in bin_ids]
                        for stat in grad_hess
                    ]
                )
                cumulative = (
                    hist.reshape(2, -1, n_nodes, n_bins).swapaxes(1, 2).cumsum(axis=3)
                )
                left = cumulative[..., :-1]
                total = cumulative[..., -1:]
                gains = (
                    leaf_gain(left) + leaf_gain(total - left) - leaf_gain(total)
                ).reshape(n_nodes, -1)
                best_feature, best_bin = np.divmod(gains.argmax(axis=1), settings.bins)
                features[n_nodes : 2 * n_nodes] = best_feature
                should_split = gains.max(axis=1) > settings.min_gain
                thresholds[n_nodes : 2 * n_nodes] = np.where(
                    should_split, bin_edges[best_feature, best_bin], np.inf
                )
                nodes = 2 * nodes + (
                    rows[row_indices, features[nodes]] > thresholds[nodes]
                )
            residual_sums, hessian_sums = (
                np.bincount(nodes - len(leaves), stat, len(leaves))
                for stat in grad_hess
            )
            leaves[:] = (
                settings.learning_rate * residual_sums / (hessian_sums + settings.ridge)
            )
            margins += leaves[nodes - len(leaves)]
        return trees

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each row."""
        tree_indices = np.arange(len(self.leaves))[:, None]
        n_leaves = self.leaves.shape[1]
        nodes = np.ones((len(tree_indices), len(rows)), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = rows[np.arange(len(rows)), self.features[tree_indices, nodes]]
            nodes = 2 * nodes + (values > self.thresholds[tree_indices, nodes])
        return (
            self.prior + self.leaves[tree_indices, nodes - n_leaves].cumsum(axis=0)[-1]
        )


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit isotonic regression by pooling adjacent violators (PAVA). With no rows, every probability is 0."""
        unique_margins, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        pools: list[tuple[float, float, float, int]] = []
        for high, positives, total in zip(
            unique_margins, np.bincount(inverse, labels), counts
        ):
            low = high
            while pools and pools[-1][2] * total >= positives * pools[-1][3]:
                low, _, prev_positives, prev_total = pools.pop()
                positives, total = positives + prev_positives, total + prev_total
            pools.append((low, high, positives, total))
        knots = {
            end: positives / total
            for low, high, positives, total in pools
            for end in (low, high)
        } or {0.0: 0.0}
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def _split_points(column: np.ndarray, n_splits: int) -> np.ndarray:
    """Return midpoints between a feature's distinct values, evenly spaced by rank."""
    values = np.unique(column)
    if len(values) < 2:
        return np.full(n_splits, np.inf)
    indices = np.linspace(0, len(values) - 2, n_splits).round().astype(np.int64)
    return (values[indices] + values[indices + 1]) / 2
