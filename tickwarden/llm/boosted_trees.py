"""Histogram-based gradient-boosted trees for binary classification, stored in flat arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tickwarden.llm.batches import sigmoid

BINS = 256
L2_PENALTY = 1.0
MIN_LEAF_ROWS = 2


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees of equal depth, with one tree per row of each array.

    Node `n` has left child `2n + 1` and right child `2n + 2`; values above the threshold go right. A node
    that does not split has an infinite threshold. Leaves store their contribution to the log-odds.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float,
    ) -> Self:
        """Fit by Newton boosting on the logistic loss, choosing splits from histograms over quantile bins."""
        n_splits = (1 << depth) - 1
        base = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        model = cls(
            base,
            np.zeros((trees, n_splits), int),
            np.full((trees, n_splits), np.inf),
            np.zeros((trees, n_splits + 1)),
        )
        if not len(labels):
            return model

        bin_edges = np.stack([_compute_bin_edges(column) for column in samples.T])
        binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        log_odds = np.full(len(labels), base)
        row_idx = np.arange(len(labels))
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probability = sigmoid(log_odds)
            gradient = probability - labels
            hessian = probability * (1 - probability)
            node = np.zeros(len(labels), int)
            for n_nodes in (1 << level for level in range(depth)):
                feature, split_bin = _find_best_splits(
                    binned, node, n_nodes, gradient, hessian
                )
                features[n_nodes - 1 : 2 * n_nodes - 1] = feature
                thresholds[n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                    feature, split_bin
                ]
                node = 2 * node + (binned[feature[node], row_idx] > split_bin[node])
            step = np.bincount(node, gradient, n_splits + 1) / (
                np.bincount(node, hessian, n_splits + 1) + L2_PENALTY
            )
            leaves[:] = -learning_rate * step
            log_odds += leaves[node]
        return model

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1. Traversal is vectorized over rows and trees, one level at a time."""
        n_trees, n_splits = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), int)
        for _ in range(n_splits.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.thresholds[tree, node])
        return sigmoid(self.base + self.leaves[tree, node - n_splits].sum(axis=1))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return each bin's upper edge: the midpoint of a quantile and the next larger value, or infinity for the last."""
    sorted_values = np.append(np.sort(column), np.inf)
    quantiles = np.quantile(column, np.arange(1, BINS + 1) / BINS, method="lower")
    return (
        quantiles
        + sorted_values[np.searchsorted(sorted_values, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and last left-hand bin for each node in a level. With no gain, all bins go left."""
    flat_bins = binned + node * BINS

    def split_sums(weights: np.ndarray | None) -> np.ndarray:
        hist = np.stack(
            [
                np.bincount(idx, weights, n_nodes * BINS).reshape(n_nodes, BINS)
                for idx in flat_bins
            ],
            axis=1,
        )
        left = hist.cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    score = (split_sums(gradient) ** 2 / (split_sums(hessian) + L2_PENALTY)).sum(axis=0)
    gain = np.where(
        split_sums(None).min(axis=0) >= MIN_LEAF_ROWS, score - score[:, :, -1:], 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), BINS)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, BINS - 1)
