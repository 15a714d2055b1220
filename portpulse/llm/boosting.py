"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


class FlatTrees(NamedTuple):
    """An ensemble of complete binary trees, one per array row.

    Node ``n`` has left child ``2n + 1`` and right child ``2n + 2``; values above the threshold go right. Nodes that
    do not split have an infinite threshold, so all paths have the same depth.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per row. Each tree level is vectorized over all rows and trees."""
        n_trees, n_splits = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(inputs), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(inputs, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - n_splits].sum(axis=1))


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss, using ``n_bins`` quantiles of each feature as split candidates."""

    n_trees: int = 40
    depth: int = 4
    n_bins: int = 64
    learning_rate: float = 0.25
    l2: float = 1.0
    min_gain: float = 1.0

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        n_nodes: int,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the last bin of the left child for each node in a level.

        If no split reaches ``min_gain``, all bins go left.
        """

        def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
            histograms = [
                np.bincount(
                    nodes * self.n_bins + column, weights, n_nodes * self.n_bins
                )
                for column in bins
            ]
            return (
                np.reshape(histograms, (len(bins), n_nodes, self.n_bins))
                .cumsum(axis=2)
                .swapaxes(0, 1)
            )

        g = cumulative_histograms(gradient)
        h = cumulative_histograms(hessian)
        scores = g**2 / (h + self.l2) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + self.l2
        )
        scores[..., -1] += self.min_gain
        return np.divmod(scores.reshape(n_nodes, -1).argmax(axis=1), self.n_bins)

    def _bin_edges(self, values: np.ndarray) -> np.ndarray:
        """Return each bin's upper edge: the midpoint between its quantile and the next larger value."""
        sorted_values = np.append(np.sort(values), np.inf)
        quantiles = sorted_values[
            np.arange(1, self.n_bins + 1) * len(values) // self.n_bins
        ]
        return (
            quantiles
            + sorted_values.take(
                np.searchsorted(sorted_values, quantiles, "right"), mode="clip"
            )
        ) / 2

    def fit(self, inputs: np.ndarray, labels: np.ndarray) -> FlatTrees:
        """Fit trees to finite ``inputs`` and 0/1 ``labels``. With no training rows, the model always predicts 0.5."""
        edges = np.array([self._bin_edges(column) for column in inputs.T])
        bins = np.array(
            [
                np.searchsorted(upper, column)
                for upper, column in zip(edges, inputs.T, strict=True)
            ]
        )
        n_leaves = 2**self.depth
        rows = np.arange(len(labels))
        trees = FlatTrees(
            bias=float(
                np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
            ),
            features=np.zeros((self.n_trees, n_leaves - 1), np.intp),
            thresholds=np.zeros((self.n_trees, n_leaves - 1)),
            leaves=np.zeros((self.n_trees, n_leaves)),
        )
        margins = np.full(len(labels), trees.bias)
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves, strict=True
        ):
            probs = sigmoid(margins)
            gradient, hessian, nodes = (
                probs - labels,
                probs * (1 - probs),
                np.zeros(len(labels), np.intp),
            )
            for n_nodes in 2 ** np.arange(self.depth):
                feature, split_bin = self._best_splits(
                    bins, nodes, n_nodes, gradient, hessian
                )
                level = slice(n_nodes - 1, 2 * n_nodes - 1)
                features[level], thresholds[level] = feature, edges[feature, split_bin]
                nodes = 2 * nodes + (bins[feature[nodes], rows] > split_bin[nodes])
            g, h = (
                np.bincount(nodes, weights, n_leaves) for weights in (gradient, hessian)
            )
            leaves[:] = -self.learning_rate * g / (h + self.l2)
            margins += leaves[nodes]
        return trees
