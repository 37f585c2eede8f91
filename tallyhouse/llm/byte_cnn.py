"""A small convolutional network that classifies byte windows (based on Kim, 2014), implemented in numpy.

The layers are a byte embedding, 1D convolutions with several kernel widths, global max pooling, a ReLU and a
softmax output.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Input id used to pad a window past the end of its text.
PADDING_ID = 256

KERNEL_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
# Adam's decay rates for the first and second moment estimates (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass
class ByteCNN:
    """Model weights. Each filter is a column sized for the widest kernel, masked to its width by ``within_width``."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    within_width: np.ndarray

    @classmethod
    def untrained(
        cls, num_classes: int, filters_per_width: int, rng: np.random.Generator
    ) -> "ByteCNN":
        fan_in = np.repeat(KERNEL_WIDTHS, filters_per_width) * EMBEDDING_SIZE
        kernel_mask = np.arange(fan_in.max())[:, None] < fan_in
        weights = [
            rng.normal(size=(PADDING_ID + 1, EMBEDDING_SIZE)) / 3,
            rng.normal(size=kernel_mask.shape) * kernel_mask / np.sqrt(fan_in),
            np.zeros(len(fan_in)),
            rng.normal(size=(len(fan_in), num_classes)) / np.sqrt(len(fan_in)),
            np.zeros(num_classes),
            kernel_mask,
        ]
        return cls(*[array.astype(np.float32) for array in weights])

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_SIZE // 4):
            batch_slice = slice(start, start + _BATCH_SIZE // 4)
            pooled[batch_slice] = self._convolve(windows[batch_slice])[2].max(axis=0)
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of the ``parameters``."""
        input_ids, inputs, feature_maps = self._convolve(windows)
        max_indices = feature_maps.argmax(axis=0)[None]
        hidden, d_logits = self._classify(
            np.take_along_axis(feature_maps, max_indices, axis=0)[0]
        )
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)

        d_pooled = (d_logits @ self.output.T) * (hidden > 0)
        d_feature_maps = np.zeros_like(feature_maps)
        np.put_along_axis(d_feature_maps, max_indices, d_pooled[None], axis=0)
        d_feature_maps = d_feature_maps.reshape(len(inputs), -1)
        d_inputs = (d_feature_maps @ self.filters.T).reshape(-1, EMBEDDING_SIZE)
        d_embeddings = np.stack(
            [np.bincount(input_ids, column, PADDING_ID + 1) for column in d_inputs.T],
            axis=1,
        )
        d_filters = (inputs.T @ d_feature_maps) * self.within_width
        return [
            d_embeddings,
            d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unfolded input ids, their embeddings, and feature maps of shape (position, window, filter)."""
        batch_size, length = windows.shape
        padded = np.full(
            (length + max(KERNEL_WIDTHS) - 1, batch_size), PADDING_ID, np.intp
        )
        padded[:length] = windows.T
        input_ids = sliding_window_view(padded, max(KERNEL_WIDTHS), axis=0).ravel()
        inputs = self.embeddings.take(input_ids, axis=0).reshape(
            length * batch_size, -1
        )
        return (
            input_ids,
            inputs,
            (inputs @ self.filters).reshape(length, batch_size, -1),
        )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    steps: int,
    filters_per_width: int = FILTERS_PER_WIDTH,
    seed: int = 0,
) -> ByteCNN:
    """Train a model with Adam on class-balanced batches. ``labels`` are zero-based class indices.

    About half of each batch is randomly truncated, so the model also learns short texts and their higher uncertainty.
    """
    rng = np.random.default_rng(seed)
    model = ByteCNN.untrained(labels.max() + 1, filters_per_width, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model.parameters] for _ in range(2)
    )
    weights = 1 / np.bincount(labels)[labels]
    positions = np.arange(windows.shape[1])
    for step, indices in enumerate(
        rng.choice(len(labels), (steps, _BATCH_SIZE), p=weights / weights.sum()),
        start=1,
    ):
        batch = np.where(
            positions < rng.integers(1, 2 * len(positions), (_BATCH_SIZE, 1)),
            windows[indices],
            PADDING_ID,
        )
        lr = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        gradients = model.gradients(batch, labels[indices])
        for param, gradient, m, v in zip(
            model.parameters, gradients, first_moments, second_moments, strict=True
        ):
            m += (1 - _MEAN_DECAY) * (gradient - m)
            v += (1 - _SQUARE_DECAY) * (gradient**2 - v)
            param -= lr * m / (np.sqrt(v) + 1e-8)
    return model
