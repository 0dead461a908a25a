"""Executor-side NumPy routines for the multilayer perceptron: scoring and loss/gradient aggregation.

``sizes`` lists the width of every layer, from the input to the single output logit. Hidden layers use sigmoid
activations. A block of samples holds their ``features``, labels ``y`` and sample weights ``copies``.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Larger inputs may overflow float32 in a layer's weighted sums.
_MAX_FLOAT32_INPUT = 1e15


def initial_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Initialise a flat weight vector uniformly within +/- 2.4 / sqrt(fan_in) per layer, as in MLlib."""
    rng = np.random.default_rng(seed % 2**64)
    return np.concatenate(
        [
            rng.uniform(-2.4, 2.4, (n_in + 1) * n_out) / n_in**0.5
            for n_in, n_out in pairwise(sizes)
        ]
    )


def to_block(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Convert an Arrow batch with ``features``, ``y`` and ``copies`` columns to a block of NumPy arrays."""
    return {
        "features": _to_feature_matrix(batch["features"]),
        "y": batch["y"].to_numpy(),
        "copies": batch["copies"].to_numpy(),
    }


def score(sizes: Sequence[int], weights: np.ndarray, features: pa.Array) -> pa.Array:
    """Return the probability of class 1 for each flattened sample."""
    return pa.array(
        _sigmoid(
            _forward(
                _unflatten_weights(sizes, weights.astype(np.float32)),
                _to_feature_matrix(features),
            )[1]
        )
    )


def compute_loss_sums(
    blocks: Iterable[dict],
    sizes: Sequence[int],
    weights: np.ndarray,
    with_gradient: bool,
) -> np.ndarray:
    """Return the weighted sample count and total log loss, followed by the loss gradient if ``with_gradient``."""
    layers = _unflatten_weights(sizes, weights.astype(np.float32))
    sums = np.zeros(2 + with_gradient * len(weights))
    for block in blocks:
        (inputs, logits), y, sample_weights = (
            _forward(layers, block["features"]),
            block["y"],
            block["copies"],
        )
        sums[:2] += sample_weights.sum(), sample_weights @ (
            np.logaddexp(0, logits) - y * logits
        )
        if with_gradient:
            delta = (sample_weights * (_sigmoid(logits) - y)).astype(inputs[0].dtype)[
                :, None
            ]
            for x, layer, gradient in reversed(
                list(
                    zip(
                        inputs, layers, _unflatten_weights(sizes, sums[2:]), strict=True
                    )
                )
            ):
                gradient += np.vstack([x.T @ delta, delta.sum(axis=0)])
                if x is not inputs[0]:
                    delta = np.dot(delta, layer[:-1].T) * x * (1 - x)
    return sums


def _unflatten_weights(sizes: Sequence[int], weights: np.ndarray) -> list[np.ndarray]:
    """Split the flat weights into per-layer views, each with one row per input followed by a bias row."""
    end_offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(sizes)])
    return [
        chunk.reshape(-1, n_out)
        for chunk, n_out in zip(
            np.split(weights, end_offsets[:-1]), sizes[1:], strict=True
        )
    ]


def _forward(
    layers: Sequence[np.ndarray], samples: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run the forward pass and return each layer's input along with the logits."""
    inputs = [samples]
    for layer in layers[:-1]:
        inputs.append(_sigmoid(inputs[-1] @ layer[:-1] + layer[-1]))
    return inputs, (inputs[-1] @ layers[-1][:-1] + layers[-1][-1])[:, 0].astype(
        np.float64
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * 0.5) * 0.5 + 0.5


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    matrix = features.flatten().to_numpy().reshape(len(features), -1)
    return (
        matrix.astype(np.float32)
        if np.abs(matrix).max() <= _MAX_FLOAT32_INPUT
        else matrix
    )
