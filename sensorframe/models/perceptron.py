"""Multilayer perceptron classifier, a lightweight alternative to the fusion network.

It is trained by full-batch L-BFGS. Each evaluation of the loss and its gradient is one Spark job over cached blocks.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, count_if, isnull, lit, size

from sensorframe.functions.arithmetic import flatten_features
from sensorframe.models import dense
from sensorframe.models.blocks import build_blocks, cached_blocks, tree_sum
from sensorframe.models.fitted import ArrayModel
from sensorframe.models.layout import RUN_ORDER, repartition_by_run
from sensorframe.operators.balance import resample_balanced, count_classes
from sensorframe.schemas import SAMPLE_KEY

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(dense)

_REMEMBERED_STEPS, _TOLERANCE = 10, 1e-6
# Line search settings: the Wolfe sufficient decrease and curvature constants, and the maximum number of trials.
_DECREASE = 1e-4
_CURVATURE = 0.9
_MOST_TRIALS = 20


class Perceptron(ArrayModel):
    """Multilayer perceptron defined by its layer ``sizes`` and flat ``weights``."""

    def probability(self, features: Column) -> Column:
        sizes = self.arrays["sizes"]
        weights = self.arrays["weights"]

        @arrow_udf("double")
        def perceptron(samples: pa.Array) -> pa.Array:
            return dense.score(sizes, weights, samples)

        return perceptron(features)


def fit_perceptron(
    train: DataFrame,
    hidden: Sequence[int] = (64,),
    iterations: int = 30,
    seed: int = 42,
) -> Perceptron | None:
    """Fit a perceptron on a class-balanced resample of the training set. Return None if either class is absent."""
    class_counts = count_classes(train)
    if not all(class_counts):
        return None
    with cached_blocks(
        build_blocks(
            draw_balanced_samples(train, sum(class_counts), seed), dense.to_block
        )
    ) as blocks:
        return _run_lbfgs(_init_perceptron(train, hidden, seed), blocks, iterations)[0]


def draw_balanced_samples(train: DataFrame, n_samples: int, seed: int) -> DataFrame:
    """Return one flattened row per sample drawn by ``resample_balanced``, with its draw count in ``copies``.

    Draws are unioned in as key-only rows, so a single shuffle of the samples co-locates each one with its draws.
    """
    draws_df = resample_balanced(train.select(*SAMPLE_KEY, "y"), seed=seed).select(
        *SAMPLE_KEY
    )
    combined_df = repartition_by_run(
        _flatten_samples(train).unionByName(draws_df, allowMissingColumns=True),
        n_samples,
    )
    draw_count = count_if(isnull("copies")).over(Window.partitionBy(*RUN_ORDER))
    return combined_df.withColumn("copies", draw_count).filter(
        "copies > 0 AND y IS NOT NULL"
    )


@dataclass(frozen=True)
class PerceptronLearner:
    """Trains a perceptron for a few full-batch iterations per epoch. Create one with ``perceptron_learner``."""

    untrained: Perceptron
    iterations: int
    train: RDD
    val: RDD

    @property
    def settings(self) -> tuple[list[int], int]:
        """The layer sizes and iterations per epoch, which must match when training is resumed."""
        return self.untrained.arrays["sizes"].tolist(), self.iterations

    def advance(self, model: Perceptron | None, epoch: int) -> tuple[Perceptron, float]:
        """Train one epoch from the model's weights. Return the new model and its unweighted training log loss."""
        return _run_lbfgs(model or self.untrained, self.train, self.iterations)

    def validation_loss(self, model: Perceptron) -> float:
        """Return the unweighted log loss over all validation samples."""
        return _compute_loss_and_gradient(
            self.val, **model.arrays, with_gradient=False
        )[0]

    def save(self, model: Perceptron, path: str) -> None:
        """Save the model as an ML pipeline stage."""
        model.write().overwrite().save(path)

    def load(self, path: str) -> Perceptron:
        """Load a model written by ``save``."""
        return Perceptron.load(path)


@contextmanager
def perceptron_learner(
    train: DataFrame,
    val: DataFrame,
    hidden: Sequence[int] = (16,),
    iterations: int = 5,
    seed: int = 42,
) -> Iterator[PerceptronLearner]:
    """Yield a learner over scaled samples, which stay cached until the context exits."""
    partitioned_df = repartition_by_run(_flatten_samples(train), train.count())
    with cached_blocks(
        build_blocks(partitioned_df, dense.to_block)
    ) as train_blocks, cached_blocks(
        build_blocks(_flatten_samples(val), dense.to_block)
    ) as val_blocks:
        yield PerceptronLearner(
            _init_perceptron(train, hidden, seed), iterations, train_blocks, val_blocks
        )


def _flatten_samples(samples: DataFrame) -> DataFrame:
    return samples.select(
        *SAMPLE_KEY, flatten_features().alias("features"), "y", lit(1).alias("copies")
    )


def _init_perceptron(train: DataFrame, hidden: Sequence[int], seed: int) -> Perceptron:
    sizes = np.array([train.select(size(flatten_features())).first()[0], *hidden, 1])
    return Perceptron(sizes=sizes, weights=dense.initial_weights(sizes, seed))


def _compute_loss_and_gradient(
    blocks: RDD, sizes: np.ndarray, weights: np.ndarray, with_gradient: bool
) -> tuple[float, np.ndarray]:
    sums = tree_sum(
        blocks,
        partial(
            dense.compute_loss_sums,
            sizes=sizes,
            weights=weights,
            with_gradient=with_gradient,
        ),
    )
    return float(sums[1] / sums[0]), sums[2:] / sums[0]


def _run_lbfgs(
    model: Perceptron, blocks: RDD, iterations: int
) -> tuple[Perceptron, float]:
    """Run L-BFGS and return the updated model and its loss. Stop early on convergence or a failed line search."""
    sizes = model.arrays["sizes"]
    weights = model.arrays["weights"]
    history = deque(maxlen=_REMEMBERED_STEPS)
    loss, gradient = _compute_loss_and_gradient(
        blocks, sizes, weights, with_gradient=True
    )
    for _ in range(iterations):
        if np.linalg.norm(gradient) <= _TOLERANCE * loss:
            break
        direction = _compute_lbfgs_direction(gradient, history)
        low = 0.0
        high = math.inf
        step_size = 1.0
        slope = gradient @ direction
        for _ in range(_MOST_TRIALS):
            new_loss, new_gradient = _compute_loss_and_gradient(
                blocks, sizes, weights + step_size * direction, with_gradient=True
            )
            if not new_loss <= loss + _DECREASE * step_size * slope:
                high = step_size
            elif new_gradient @ direction < _CURVATURE * slope:
                low = step_size
            else:
                break
            step_size = min(2 * step_size, (low + high) / 2)
        else:
            break
        history.append((step_size * direction, new_gradient - gradient))
        weights = weights + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return Perceptron(sizes=sizes, weights=weights), loss


def _compute_lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over a ``history`` of weight and gradient deltas."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    weight_delta, grad_delta = history[-1]
    direction *= weight_delta @ grad_delta / (grad_delta @ grad_delta)
    for (weight_delta, grad_delta), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (
            alpha - grad_delta @ direction / (weight_delta @ grad_delta)
        ) * weight_delta
    return direction
