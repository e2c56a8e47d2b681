"""Small networks as functions of NumPy arrays, for training and scoring on executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def hidden_layer_start(features: int, hidden: int, classes: int, seed: int = 42) -> dict[str, np.ndarray]:
    """Random arrays of a network with one hidden layer: W1, b1, W2, b2."""
    rng = np.random.default_rng(seed)
    return {
        "W1": rng.normal(0, np.sqrt(2 / features), (hidden, features)), "b1": np.zeros(hidden),
        "W2": rng.normal(0, np.sqrt(1 / hidden), (classes, hidden)), "b2": np.zeros(classes),
    }


def hidden_layer_values(arrays: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """``W2 max(0, W1 x + b1) + b2`` for each row of ``x``."""
    return np.maximum(x @ arrays["W1"].T + arrays["b1"], 0) @ arrays["W2"].T + arrays["b2"]


def hidden_layer_gradient(arrays: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Summed cross-entropy of rows ``x`` with labels ``y``, and its gradient for each array."""
    hidden = np.maximum(x @ arrays["W1"].T + arrays["b1"], 0)
    values = hidden @ arrays["W2"].T + arrays["b2"]
    values -= values.max(axis=1, keepdims=True)
    total = np.exp(values).sum(axis=1)
    rows = np.arange(len(y))
    loss = float((np.log(total) - values[rows, y]).sum())
    error = np.exp(values) / total[:, None]
    error[rows, y] -= 1
    back = (error @ arrays["W2"]) * (hidden > 0)
    return loss, {"W1": back.T @ x, "b1": back.sum(axis=0), "W2": error.T @ hidden, "b2": error.sum(axis=0)}


# Rows of responses that a convolution works out at once: their patches stay in a core's cache.
ROWS_AT_ONCE = 8


def convolution(filters: np.ndarray, stride: int, padding: int) -> Callable[[np.ndarray], np.ndarray]:
    """A backbone of one convolution: the mean positive response of each filter (k, channels, rows, columns).

    Returns a function of one image (channels, height, width). The image's patches are laid
    out as matrices of a few rows of responses each, so that all responses are matrix products.
    """
    k, _, height, width = filters.shape
    weights, rows = filters.reshape(k, -1), ROWS_AT_ONCE

    def features(image: np.ndarray) -> np.ndarray:
        padded = np.pad(image, ((0, 0), (padding, padding), (padding, padding)))
        patches = np.lib.stride_tricks.sliding_window_view(padded, (height, width), axis=(1, 2))[:, ::stride, ::stride]
        total = np.zeros(k)
        for first in range(0, patches.shape[1], rows):
            responses = weights @ patches[:, first:first + rows].transpose(0, 3, 4, 1, 2).reshape(weights.shape[1], -1)
            total += np.maximum(responses, 0, out=responses).sum(axis=1)
        return total / (patches.shape[1] * patches.shape[2])

    return features
