"""The arithmetic of the fusion network on one mini-batch. ``models.fusion`` runs it across the cluster.

Two convolutions and a two-way LSTM read the sensor history, a dense layer reads the day's context, and two more dense
layers fuse both into one logit. Only the newest position of the LSTM is used, so its backward half sees one step.
"""

import math
from collections.abc import Callable
from itertools import accumulate, pairwise

import numpy as np

_BATCH_NORM_PARAMS = ("weight", "bias", "running_mean", "running_var")
_LSTM_SHAPES = {
    "weight_ih": (256, 128),
    "weight_hh": (256, 64),
    "bias_ih": (256,),
    "bias_hh": (256,),
}
# The share of activations dropped in training after the LSTMs, the context layer and the first fusion layer.
_DROPOUT_RATES = {"lstm": 0.3, "env": 0.2, "fc1": 0.3}
_NORM_EPSILON, _NORM_MOMENTUM = 1e-5, 0.1

# A layer gives its output, and a function that turns the gradient of that output into the gradient of its input.
# Fresh arrays would push a batch out of the processor's cache, so ReLU and normalisation overwrite what they get.
Layer = tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]


class Network:
    """The network for samples of so many channels and context values. Its weights are one flat vector of ``size``."""

    def __init__(self, n_channels: int, n_context: int) -> None:
        # The shape of every tensor, under the name that it has in a checkpoint. Convolutions are (out, in, k), dense
        # layers (out, in), and LSTM rows hold the input, forget, cell and output gates.
        self.shapes = {
            "conv1.weight": (64, n_channels, 3),
            "conv1.bias": (64,),
            **{f"bn1.{part}": (64,) for part in _BATCH_NORM_PARAMS},
            "conv2.weight": (128, 64, 3),
            "conv2.bias": (128,),
            **{f"bn2.{part}": (128,) for part in _BATCH_NORM_PARAMS},
            **{
                f"lstm_{way}.{part}": shape
                for way in ("forward", "backward")
                for part, shape in _LSTM_SHAPES.items()
            },
            "env.weight": (32, n_context),
            "env.bias": (32,),
            "fc1.weight": (64, 160),
            "fc1.bias": (64,),
            "fc2.weight": (1, 64),
            "fc2.bias": (1,),
        }
        bounds = [0, *accumulate(map(math.prod, self.shapes.values()))]
        self._places = [slice(*ends) for ends in pairwise(bounds)]
        self.size = bounds[-1]

    def tensors(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Named, shaped views into the flat weights."""
        pieces = [weights[place] for place in self._places]
        return {
            name: piece.reshape(shape)
            for (name, shape), piece in zip(self.shapes.items(), pieces, strict=True)
        }

    def initial_weights(self, seed: int) -> np.ndarray:
        """Fresh weights: uniform within one over the root of a layer's fan-in, and neutral batch normalisation."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(self.size, np.float32)
        for name, tensor in self.tensors(weights).items():
            layer, part = name.split(".")
            if layer.startswith("bn"):
                tensor[:] = part in ("weight", "running_var")
            else:
                inputs = self.shapes[
                    (
                        f"{layer}.weight_hh"
                        if layer.startswith("lstm")
                        else f"{layer}.weight"
                    )
                ][1:]
                tensor[:] = rng.uniform(-1, 1, tensor.shape) / math.sqrt(
                    math.prod(inputs)
                )
        return weights

    def probabilities(self, weights: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each flattened sample."""
        return _sigmoid(
            _ForwardPass(self, weights).logits(samples)[0].astype(np.float64)
        )

    def loss_and_gradient(
        self,
        weights: np.ndarray,
        samples: np.ndarray,
        y: np.ndarray,
        pos_weight: float,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """The weighted log loss of a training batch and its gradient. Moves the running statistics in ``weights``."""
        training = _ForwardPass(self, weights, rng)
        logits, back = training.logits(samples)
        importance = np.where(y == 1, pos_weight, 1.0) / len(y)
        back((importance * (_sigmoid(logits) - y)).astype(weights.dtype))
        return (
            float(importance @ (np.logaddexp(0, logits) - y * logits)),
            training.gradient,
        )


STUDY_NETWORK = Network(n_channels=7, n_context=8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _relu(x: np.ndarray) -> Layer:
    is_active = x > 0
    return np.maximum(x, 0, out=x), lambda d: np.multiply(d, is_active, out=d)


def _apply_layers(x: np.ndarray, *layers: tuple) -> Layer:
    backs = []
    for layer, *arguments in layers:
        x, back = layer(x, *arguments)
        backs.append(back)

    def through_all(d: np.ndarray) -> np.ndarray:
        for back in reversed(backs):
            d = back(d)
        return d

    return x, through_all


class _ForwardPass:
    """One batch's way through the network: training if it has a random generator, else scoring.

    Sequences are laid out as (step, sample, channel).
    """

    def __init__(
        self, net: Network, weights: np.ndarray, rng: np.random.Generator | None = None
    ) -> None:
        self.rng, self.w = rng, net.tensors(weights)
        if rng:
            self.gradient = np.zeros_like(weights)
            self.g = net.tensors(self.gradient)

    def logits(self, samples: np.ndarray) -> Layer:
        n_context = self.w["env.weight"].shape[1]
        n_channels = self.w["conv1.weight"].shape[1]
        history = (
            samples[:, :-n_context]
            .reshape(len(samples), -1, n_channels)
            .transpose(1, 0, 2)
        )
        convolutions = [
            step
            for n in "12"
            for step in ((self.conv, f"conv{n}"), (self.norm, f"bn{n}"), (_relu,))
        ]
        sensed, sensed_back = _apply_layers(
            history, *convolutions, (self.both_ways,), (self.dropout, "lstm")
        )
        context, context_back = _apply_layers(
            samples[:, -n_context:],
            (self.dense, "env"),
            (_relu,),
            (self.dropout, "env"),
        )
        fusion = [
            (self.dense, "fc1"),
            (_relu,),
            (self.dropout, "fc1"),
            (self.dense, "fc2"),
        ]
        fused, fused_back = _apply_layers(np.hstack([sensed, context]), *fusion)

        def back(d: np.ndarray) -> np.ndarray:
            d_sensed, d_context = np.hsplit(fused_back(d[:, None]), [sensed.shape[1]])
            return np.hstack(
                [
                    sensed_back(d_sensed).transpose(1, 0, 2).reshape(len(d), -1),
                    context_back(d_context),
                ]
            )

        return fused[:, 0], back

    def dense(self, x: np.ndarray, layer: str) -> Layer:
        matrix = self.w[f"{layer}.weight"].reshape(-1, x.shape[1])

        def back(d: np.ndarray) -> np.ndarray:
            self.record(layer, x, d)
            return d @ matrix

        out = x @ matrix.T
        out += self.w[f"{layer}.bias"]
        return out, back

    def record(
        self, layer: str, x: np.ndarray, d: np.ndarray, suffix: str = ""
    ) -> None:
        """Set the gradient of a layer's weight and bias, from its input rows and the gradient of its output rows."""
        np.matmul(d.T, x, out=self.g[f"{layer}.weight{suffix}"].reshape(-1, x.shape[1]))
        d.sum(axis=0, out=self.g[f"{layer}.bias{suffix}"])

    def conv(self, x: np.ndarray, layer: str) -> Layer:
        patches = np.empty((*x.shape, 3), x.dtype)
        patches[0], patches[-1] = 0, 0
        patches[1:, ..., 0], patches[..., 1], patches[:-1, ..., 2] = x[:-1], x, x[1:]
        rows = patches.reshape(-1, 3 * x.shape[2])

        def back(d: np.ndarray) -> np.ndarray:
            d = d.reshape(len(rows), -1)
            self.record(layer, rows, d)
            taps = np.ascontiguousarray(self.w[f"{layer}.weight"].transpose(2, 0, 1))
            d_earlier, d_x, d_later = (d @ taps).reshape(3, *x.shape)
            d_x[:-1] += d_earlier[1:]
            d_x[1:] += d_later[:-1]
            return d_x

        return self.dense(rows, layer)[0].reshape(*x.shape[:2], -1), back

    def norm(self, x: np.ndarray, layer: str) -> Layer:
        gain, shift, mean, variance = (
            self.w[f"{layer}.{part}"] for part in _BATCH_NORM_PARAMS
        )
        n = x.shape[0] * x.shape[1]

        def per_step(channels: np.ndarray) -> np.ndarray:
            return channels[None].repeat(x.shape[1], axis=0)

        centre = x.mean(axis=(0, 1)) if self.rng else mean
        x -= per_step(centre)
        out = np.empty_like(x)
        if self.rng:
            batch_variance = np.square(x, out=out).mean(axis=(0, 1))
            mean += _NORM_MOMENTUM * (centre - mean)
            variance += _NORM_MOMENTUM * (batch_variance * n / (n - 1) - variance)
            variance = batch_variance
        inverse = 1 / np.sqrt(variance + _NORM_EPSILON)
        standard = np.multiply(x, per_step(inverse), out=x)

        def back(d: np.ndarray) -> np.ndarray:
            d_gain = np.einsum("tsc,tsc->c", d, standard)
            d_shift = d.sum(axis=(0, 1))
            self.g[f"{layer}.weight"][:], self.g[f"{layer}.bias"][:] = d_gain, d_shift
            d -= per_step(d_shift / n)
            d -= np.multiply(standard, per_step(d_gain / n), out=standard)
            d *= per_step(gain * inverse)
            return d

        np.multiply(standard, per_step(gain), out=out)
        out += per_step(shift)
        return out, back

    def dropout(self, x: np.ndarray, layer: str) -> Layer:
        rate = _DROPOUT_RATES[layer]
        keep = (
            ((self.rng.random(x.shape) >= rate) / (1 - rate)).astype(x.dtype)
            if self.rng
            else 1
        )
        return x * keep, lambda d: d * keep

    def both_ways(self, x: np.ndarray) -> Layer:
        forward, forward_back = self.lstm(x, "lstm_forward")
        backward, backward_back = self.lstm(x[-1:], "lstm_backward")

        def back(d: np.ndarray) -> np.ndarray:
            d_forward, d_backward = np.hsplit(d, 2)
            d_x = forward_back(d_forward)
            d_x[-1:] += backward_back(d_backward)
            return d_x

        return np.hstack([forward, backward]), back

    def lstm(self, x: np.ndarray, layer: str) -> Layer:
        """The final hidden state. All four gates share one tanh, as a sigmoid is a tanh halved on both sides."""
        inward, recurrent, *biases = (
            self.w[f"{layer}.{part}"] for part in _LSTM_SHAPES
        )
        (steps, batch, _), width = x.shape, recurrent.shape[1]
        halves = np.array([0.5, 0.5, 1, 0.5], x.dtype)[:, None, None]
        rows = x.reshape(steps * batch, -1)
        from_input = inward * halves.repeat(width)[:, None]
        inputs = (rows @ from_input.T).reshape(steps, batch, 4, width)
        from_hidden = np.multiply(recurrent.reshape(4, width, -1).mT, halves, order="C")
        halving = np.tile(halves, (1, batch, width))
        offset, (input_bias, hidden_bias) = 1 - halving, [
            bias.reshape(4, 1, width) * halving for bias in biases
        ]
        hidden, cell, squashed = np.empty((3, steps + 1, batch, width), x.dtype)
        gates = np.empty((steps, *halving.shape), x.dtype)
        spare = np.empty_like(halving)
        hidden[0], cell[0] = 0, 0
        for t, drive in enumerate(gates):
            drive[:] = inputs[t].transpose(1, 0, 2)
            drive += input_bias
            drive += hidden_bias
            if t:
                drive += np.matmul(hidden[t], from_hidden, out=spare)
            np.tanh(drive, out=drive)
            drive *= halving
            drive += offset
            enter, forget, candidate, leave = drive
            np.multiply(forget, cell[t], out=cell[t + 1])
            cell[t + 1] += enter * candidate
            np.multiply(leave, np.tanh(cell[t + 1], out=squashed[t]), out=hidden[t + 1])

        def back(d_hidden: np.ndarray) -> np.ndarray:
            d_cell, d_drive = np.zeros_like(cell[0]), inputs
            d_gates = np.empty_like(halving)
            steepest = halving**2
            for t in reversed(range(steps)):
                enter, forget, candidate, leave = gates[t]
                d_cell += d_hidden * leave * (1 - squashed[t] ** 2)
                np.multiply(d_cell, candidate, out=d_gates[0])
                np.multiply(d_cell, cell[t], out=d_gates[1])
                np.multiply(d_cell, enter, out=d_gates[2])
                np.multiply(d_hidden, squashed[t], out=d_gates[3])
                np.square(np.subtract(gates[t], offset, out=spare), out=spare)
                d_gates *= np.subtract(steepest, spare, out=spare)
                d_drive[t] = d_gates.transpose(1, 0, 2)
                if t:
                    d_hidden = d_drive[t].reshape(batch, -1) @ recurrent
                    d_cell *= forget
            d = d_drive.reshape(steps * batch, -1)
            self.record(layer, rows, d, "_ih")
            self.g[f"{layer}.bias_hh"][:] = self.g[f"{layer}.bias_ih"]
            np.matmul(
                d.T, hidden[:-1].reshape(len(d), -1), out=self.g[f"{layer}.weight_hh"]
            )
            return (d @ inward).reshape(x.shape)

        return hidden[-1], back
