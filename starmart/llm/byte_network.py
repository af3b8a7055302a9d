"""A byte-level convolutional network with filters of several widths, max pooling and a softmax layer.

The input is one-hot, so each filter is a lookup table of weights by offset and byte, and convolution sums table rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

PADDING = 256
WIDTHS = (2, 3, 5)
# Small enough for a batch's feature maps to fit in the CPU cache.
INFERENCE_BATCH_SIZE = 48
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier.

    ``filters`` holds one (offset, byte, filter) array per width. The last row of ``output`` is the bias.
    """

    filters: tuple[np.ndarray, ...]
    output: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> ByteNetwork:
        shapes = [(width, PADDING + 1, filters_per_width) for width in WIDTHS]
        shapes.append((len(WIDTHS) * filters_per_width + 1, num_classes))
        *filters, output = (
            rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes
        )
        return cls(tuple(filters), output)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of ``windows``, which holds bytes right-padded with ``PADDING``."""
        pooled = np.empty((len(windows), len(self.output) - 1), np.float32)
        for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
            batch = slice(start, start + INFERENCE_BATCH_SIZE)
            pooled[batch] = np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in self._responses(windows[batch])
                ]
            )
        return self._classify(pooled)

    def train(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Run ``steps`` Adam updates on (windows, labels) batches, decaying the learning rate linearly to 0."""
        params = [*self.filters, self.output]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in params]
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / steps)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, gradient, (first_moment, second_moment) in zip(
                params, self.gradients(*batch), moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss.

        Because of max pooling, only the bytes at a filter's maximum activation receive a gradient.
        """
        feature_maps = self._responses(windows)
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        logit_grads = (
            self._classify(pooled) - np.eye(self.output.shape[1])[labels]
        ) / len(windows)
        pooled_grads = np.hsplit(
            logit_grads @ self.output[:-1].T * (pooled > 0), len(self.filters)
        )
        gradients = []
        for tables, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            gradient = np.zeros_like(tables)
            max_positions = feature_map.argmax(axis=0)
            for offset, table in enumerate(gradient):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    table,
                    (input_bytes, np.arange(table.shape[1])),
                    pooled_grad.astype(table.dtype),
                )
            gradients.append(gradient)
        return [
            *gradients,
            np.vstack([np.maximum(pooled, 0).T @ logit_grads, logit_grads.sum(axis=0)]),
        ]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape (position, window, filter) per filter width."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for tables in self.filters:
            num_positions = len(columns) - len(tables) + 1
            feature_map = tables[0].take(columns[:num_positions], axis=0)
            for offset in range(1, len(tables)):
                feature_map += tables[offset].take(
                    columns[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = (
            np.maximum(pooled, 0).astype(np.float64) @ self.output[:-1]
            + self.output[-1]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
