"""Unbatched NumPy reference implementation of the fusion network's forward pass."""

import numpy as np
import pyarrow.parquet as pq


def load_checkpoint_tensors(folder: str) -> dict[str, np.ndarray]:
    """Load a study's checkpoint tensors, keyed by name."""
    rows = pq.read_table(f"{folder}/network_checkpoint.parquet").to_pylist()
    return {row["tensor_name"]: np.reshape(row["weights"], row["dims"]) for row in rows}


def score_unscaled(weights: dict[str, np.ndarray], x_time, x_env) -> float:
    """Standardize a sample given in its original units and return its score."""
    x_time_scaled = (np.array(x_time) - weights["scaler_time.mean"]) / weights[
        "scaler_time.scale"
    ]
    return score(
        weights,
        x_time_scaled,
        (np.array(x_env) - weights["scaler_env.mean"]) / weights["scaler_env.scale"],
    )


def score(weights: dict[str, np.ndarray], x_time, x_env) -> float:
    """Run the forward pass on a scaled sample and return its score."""
    steps = list(x_time)
    for layer in (1, 2):
        steps = [_apply_conv_block(weights, layer, steps, t) for t in range(len(steps))]
    env_features = np.maximum(weights["env.weight"] @ x_env + weights["env.bias"], 0)
    fused = np.concatenate(
        [
            _apply_recurrent_layer(weights, "lstm_forward", steps),
            _apply_recurrent_layer(weights, "lstm_backward", steps[-1:]),
            env_features,
        ]
    )
    hidden = np.maximum(weights["fc1.weight"] @ fused + weights["fc1.bias"], 0)
    return _sigmoid(weights["fc2.weight"] @ hidden + weights["fc2.bias"]).item()


def _sigmoid(x):
    return np.exp(np.minimum(x, 0)) / (1 + np.exp(-np.abs(x)))


def _apply_conv_block(weights, layer, steps, t):
    taps = [
        weights[f"conv{layer}.weight"][:, :, k] @ steps[t + k - 1]
        for k in range(3)
        if 0 <= t + k - 1 < len(steps)
    ]
    normalized = (
        sum(taps) + weights[f"conv{layer}.bias"] - weights[f"bn{layer}.running_mean"]
    ) / np.sqrt(weights[f"bn{layer}.running_var"] + 1e-5)
    return np.maximum(
        normalized * weights[f"bn{layer}.weight"] + weights[f"bn{layer}.bias"], 0
    )


def _apply_recurrent_layer(weights, name, steps):
    hidden = cell = np.zeros(64)
    for step in steps:
        gates = (
            weights[f"{name}.weight_ih"] @ step + weights[f"{name}.weight_hh"] @ hidden
        )
        input_gate, forget_gate, candidate, output_gate = np.split(
            gates + weights[f"{name}.bias_ih"] + weights[f"{name}.bias_hh"], 4
        )
        cell = _sigmoid(forget_gate) * cell + _sigmoid(input_gate) * np.tanh(candidate)
        hidden = _sigmoid(output_gate) * np.tanh(cell)
    return hidden
