"""Test the perceptron learner against reference computations on synthetic samples."""

from collections import Counter

import numpy as np
import pytest

from sensorframe.evaluation.metrics import weighted_log_loss
from sensorframe.models import dense
from sensorframe.models.layout import score_samples
from sensorframe.models.perceptron import draw_balanced_samples, perceptron_learner
from sensorframe.operators.balance import resample_balanced
from tests.helpers import capture_spark_jobs, make_noisy_samples, values


@pytest.mark.parametrize("sizes", [(6, 1), (6, 4, 1), (6, 4, 3, 1)])
def test_gradient_matches_finite_differences_and_weights_by_copy_count(sizes):
    rng = np.random.default_rng(1)
    weights = dense.initial_weights(sizes, 1)
    block = {
        "features": rng.normal(size=(9, 6)),
        "y": rng.integers(2, size=9),
        "copies": rng.integers(1, 4, size=9),
    }
    expanded_block = {
        name: array.repeat(block["copies"], axis=0)
        for name, array in (block | {"copies": np.ones(9)}).items()
    }
    sums = dense.compute_loss_sums([block], sizes, weights, True)
    perturbation = 1e-3 * rng.normal(size=len(weights))
    loss_plus, loss_minus = (
        dense.compute_loss_sums([expanded_block], sizes, weights + step, False)[1]
        for step in (perturbation, -perturbation)
    )
    assert sums[2:] @ perturbation == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-3
    )
    assert sums == pytest.approx(
        dense.compute_loss_sums([expanded_block], sizes, weights, True)
    )


def test_balanced_samples_are_deduplicated_with_draw_counts(spark):
    samples = make_noisy_samples(spark, 2000)
    draw_counts = Counter(
        values(
            resample_balanced(samples.select("user_key", "anchor_no", "y")), "anchor_no"
        )
    )
    assert sorted(
        values(draw_balanced_samples(samples, 2000, 42), "anchor_no", "copies")
    ) == sorted(draw_counts.items())


def test_training_round_limits_spark_jobs_and_reports_full_dataset_loss(spark):
    train_df = make_noisy_samples(spark, 2000)
    val_df = train_df.filter("user_key = 1")
    with perceptron_learner(train_df, val_df) as learner:
        first_model, first_loss = learner.advance(None, 1)
        with capture_spark_jobs(spark) as jobs:
            model, train_loss = learner.advance(first_model, 2)
        losses = [train_loss, learner.validation_loss(model)]
    assert losses == pytest.approx(
        [
            weighted_log_loss(score_samples(model, df)).first().log_loss
            for df in (train_df, val_df)
        ]
    )
    assert train_loss < first_loss and len(jobs) <= 10
