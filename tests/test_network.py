import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from sensorframe.functions.arithmetic import flatten_features
from sensorframe.models.checkpoints import (
    CheckpointError,
    load_checkpoint,
    save_checkpoint,
)
from sensorframe.models.network import STUDY_NETWORK as network
from tests import plain_network
from tests.helpers import values


@pytest.fixture(scope="module")
def checkpoint_table(spark, small_study):
    return spark.read.parquet(f"{small_study}/network_checkpoint.parquet")


def test_network_has_expected_trainable_parameter_count():
    assert (
        sum(
            math.prod(shape)
            for name, shape in network.shapes.items()
            if "running" not in name
        )
        == 136_481
    )


def test_prediction_depends_only_on_output_bias_when_weights_are_zero():
    weights = np.zeros(network.size, np.float32)
    network.tensors(weights)["fc2.bias"][:] = math.log(3)
    assert network.probabilities(
        weights, np.ones((3, 148), np.float32)
    ) == pytest.approx([0.75] * 3)


@pytest.mark.parametrize("batch", [1, 5])
def test_batched_scoring_matches_reference_implementation(
    checkpoint_table, small_study, batch
):
    samples = np.random.default_rng(batch).normal(size=(batch, 148))
    tensors = plain_network.load_checkpoint_tensors(small_study)
    expected = [
        plain_network.score(tensors, sample[:140].reshape(20, 7), sample[140:])
        for sample in samples
    ]
    scores = network.probabilities(
        load_checkpoint(checkpoint_table).weights, samples.astype(np.float32)
    )
    assert scores == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("name", network.shapes)
def test_gradient_matches_finite_differences(name):
    rng = np.random.default_rng(3)
    weights = network.initial_weights(1) + rng.normal(0, 0.05, network.size)
    samples = rng.normal(size=(4, 148))
    y = np.array([1, 0, 0, 1])
    perturbation = np.zeros(network.size)
    network.tensors(perturbation)[name][:] = 1e-8 * rng.normal(
        size=network.shapes[name]
    )

    def compute_loss_and_gradient(params):
        return network.loss_and_gradient(
            params.copy(), samples, y, 2.5, np.random.default_rng(0)
        )

    central_difference = (
        compute_loss_and_gradient(weights + perturbation)[0]
        - compute_loss_and_gradient(weights - perturbation)[0]
    ) / 2
    assert compute_loss_and_gradient(weights)[1] @ perturbation == pytest.approx(
        central_difference, rel=1e-4, abs=1e-14
    )


def test_checkpoint_save_load_round_trip(spark, checkpoint_table, tmp_path):
    original = load_checkpoint(checkpoint_table)
    save_checkpoint(spark, original, str(tmp_path / "copy.parquet"))
    reloaded = load_checkpoint(spark.read.parquet(str(tmp_path / "copy.parquet")))
    assert (
        np.array_equal(reloaded.weights, original.weights)
        and reloaded.scaler == original.scaler
    )


@pytest.mark.parametrize(
    ("column", "damage", "complaint"),
    [
        ("tensor_name", "'unknown'", "missing"),
        ("tensor_name", "'fc2.bias'", "twice"),
        ("dims", "array(4, 2)", "shape"),
        ("weights", "slice(weights, 1, 7)", "7 values"),
        ("weights", "array_repeat(float('NaN'), 8)", "finite"),
        ("weights", "array_repeat(float(0), 8)", "spread"),
    ],
)
def test_rejects_corrupted_checkpoint(checkpoint_table, column, damage, complaint):
    corrupted_df = checkpoint_table.withColumn(
        column, expr(f"if(tensor_name = 'scaler_env.scale', {damage}, {column})")
    )
    with pytest.raises(CheckpointError, match=complaint):
        load_checkpoint(corrupted_df)


class StubLearner:
    """Stub learner that uses the epoch number as its model and returns predefined validation losses."""

    def __init__(self, losses, fail_at=None):
        self.losses = losses
        self.fail_at = fail_at
        self.trained = []

    def advance(self, model, epoch):
        assert (model or 0) == epoch - 1
        if epoch == self.fail_at:
            raise InterruptedError
        self.trained.append(epoch)
        return epoch, 0.0

    def validation_loss(self, model):
        return self.losses[model - 1]

    def save(self, model, path):
        assert self.load(path) == model

    def load(self, path):
        return int(path.rpartition("/")[2])
