"""Gradient-boosted trees for binary classification, with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

NUM_BINS = 32
L2_REGULARIZATION = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row of each array. Node n has children 2n + 1 and 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit the ensemble by Newton boosting on the logistic loss, with histogram-based split finding."""
        bin_edges = np.array(
            [
                np.quantile(np.unique(column), np.linspace(0, 1, NUM_BINS))
                for column in samples.T
            ]
        )
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        margins, fitted_trees = np.zeros(len(samples)), []
        for _ in range(trees):
            probs = sigmoid(margins)
            features, split_bins, leaf_values, leaf_ids = _grow_tree(
                bins, labels - probs, probs * (1 - probs), depth
            )
            margins += learning_rate * leaf_values[leaf_ids]
            fitted_trees.append(
                (features, bin_edges[features, split_bins], learning_rate * leaf_values)
            )
        return cls(*map(np.array, zip(*fitted_trees)))

    def calibrated(self, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy calibrated with Platt scaling. ``samples`` must be held out from training."""
        inputs = np.column_stack([self._margins(samples), np.ones(len(samples))])
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        coefficients = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(inputs @ coefficients)
            hessian = (
                inputs.T * probs * (1 - probs)
            ) @ inputs + L2_REGULARIZATION * np.eye(2)
            coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return replace(self, slope=coefficients[0], intercept=coefficients[1])

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self._margins(samples) + self.intercept)

    def _margins(self, samples: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(samples))
        row_indices = np.arange(len(samples))
        num_splits = self.features.shape[1]
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(samples), np.int64)
            for _ in range(num_splits.bit_length()):
                nodes = (
                    2 * nodes
                    + 1
                    + (samples[row_indices, features[nodes]] > thresholds[nodes])
                )
            margins += leaf_values[nodes - num_splits]
        return margins


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree level-wise. Return each split's feature and bin, the leaf values and each row's leaf index."""
    num_rows, num_features = bins.shape
    flat_bins = np.arange(num_features) * NUM_BINS + bins
    weights = [np.repeat(values, num_features) for values in (gradients, hessians)]
    nodes = np.zeros(num_rows, np.int64)
    best_splits = []
    for level in range(depth):
        indices = (nodes[:, None] * num_features * NUM_BINS + flat_bins).ravel()
        cum_grad, cum_hess = (
            np.bincount(indices, values, 2**level * num_features * NUM_BINS)
            .reshape(-1, num_features, NUM_BINS)
            .cumsum(axis=2)
            for values in weights
        )
        gains = cum_grad**2 / (cum_hess + L2_REGULARIZATION) + (
            cum_grad[..., -1:] - cum_grad
        ) ** 2 / (cum_hess[..., -1:] - cum_hess + L2_REGULARIZATION)
        best_splits.append(gains.reshape(2**level, -1).argmax(axis=1))
        features, split_bins = np.divmod(best_splits[-1][nodes], NUM_BINS)
        nodes = 2 * nodes + (bins[np.arange(num_rows), features] > split_bins)
    leaf_values = np.bincount(nodes, gradients, 2**depth) / (
        np.bincount(nodes, hessians, 2**depth) + L2_REGULARIZATION
    )
    return *np.divmod(np.concatenate(best_splits), NUM_BINS), leaf_values, nodes
