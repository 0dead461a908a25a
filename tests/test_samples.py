"""Test dataset splits, feature scaling, class weights and balanced resampling."""

import math

import pytest
from pyspark.sql.functions import col, when

from sensorframe.operators.balance import resample_balanced, compute_class_weights
from sensorframe.operators.cohort import Cohort, validate_design
from sensorframe.operators.scaling import IDENTITY_SCALER, Scaler, fit_scaler
from sensorframe.operators.sequences import scale_samples
from sensorframe.operators.splits import (
    LeakageError,
    validate_disjoint_splits,
    assign_splits,
    hash_split,
)
from sensorframe.plans import samples as sample_jobs
from sensorframe.plans.samples_sql import SAMPLES
from sensorframe.schemas import CHANNELS, CONTEXT_COLUMNS, SPLITS, SampleDesign
from tests.helpers import assert_same_rows, run_sql, create_df, values


def make_features(spark, n_users, rows_per_user=25):
    inputs = [
        f"double(id * {i} % 11) AS {name}"
        for i, name in enumerate(CHANNELS + CONTEXT_COLUMNS)
    ]
    keys = [
        f"id % {n_users} AS user_key",
        "id AS datetime",
        "0L AS env_id",
        "int(id % 2) AS event_attack_window",
    ]
    return spark.range(n_users * rows_per_user).selectExpr(*keys, *inputs)


@pytest.mark.parametrize(
    ("users", "sizes"),
    [(1, (0, 0, 1)), (3, (2, 0, 1)), (90, (62, 14, 14)), (1500, (1050, 225, 225))],
)
def test_split_sizes_truncate_in_double_precision(spark, users, sizes):
    assignment = assign_splits(
        spark.range(2 * users).selectExpr(f"id % {users} AS user_key")
    ).orderBy("position")
    expected = [
        name for name, size in zip(SPLITS, sizes, strict=True) for _ in range(size)
    ]
    assert values(assignment, "position", "split") == list(enumerate(expected, start=1))


def test_hash_split_approximates_target_proportions(spark):
    counts = dict(spark.range(20_000).groupBy(hash_split("id")).count().collect())
    assert [counts[name] / 20_000 for name in SPLITS] == pytest.approx(
        [0.7, 0.15, 0.15], abs=0.01
    )


def test_user_in_two_splits_raises_leakage_error(spark):
    rows = [(1, "train"), (1, "train"), (2, "val"), (2, "test")]
    assignment = create_df(spark, rows, "user_key long, split string")
    validate_disjoint_splits(assignment.where("split <> 'test'"))
    with pytest.raises(LeakageError, match="val and test share 1"):
        validate_disjoint_splits(assignment)


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_columns(
    spark, tmp_path
):
    scaler = fit_scaler(
        create_df(spark, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)], "a double, b double"),
        ["a", "b"],
    )
    held_out_df = scaler.apply(create_df(spark, [(4.0, 2.1)], "a double, b double"))
    assert tuple(held_out_df.first()) == pytest.approx((2.449490, 2))
    scaler.save(spark, str(tmp_path / "scaler"))
    assert Scaler.load(spark, str(tmp_path / "scaler")) == scaler


def test_held_out_users_do_not_affect_the_scaler(spark):
    cohort = Cohort(make_features(spark, 10))
    is_train = col("user_key").isin(
        values(cohort.assignment.where("split = 'train'"), "user_key")
    )
    modified_cohort = Cohort(
        cohort.features.withColumn(
            "hr_std", when(is_train, col("hr_std")).otherwise(1e6)
        )
    )
    assert modified_cohort.scaler.mean == pytest.approx(cohort.scaler.mean)
    assert modified_cohort.scaler.scale == pytest.approx(cohort.scaler.scale)


def test_scaling_before_or_after_windowing_gives_same_samples(spark):
    cohort = Cohort(make_features(spark, 4))
    assert_same_rows(
        scale_samples(cohort.samples(IDENTITY_SCALER), cohort.scaler),
        cohort.samples(),
        tolerance=0,
    )


def test_custom_design_produces_expected_samples(spark):
    design = SampleDesign(
        steps=8,
        shift=12,
        target="flag",
        channels=("a", "b", "c", "d", "e", "flag"),
        context=("f",),
    )
    inputs = [
        f"int(id div 2) * {10**power} AS {name}" for power, name in enumerate("abcdef")
    ]
    keys = [
        "id % 2 AS user_key",
        "id div 2 AS datetime",
        "0L AS env_id",
        "int(id div 2 = 21) AS flag",
    ]
    cohort = Cohort(spark.range(2 * 22).selectExpr(*keys, *inputs), design)
    unscaled_df = (
        cohort.samples(IDENTITY_SCALER).where("user_key = 0").orderBy("anchor_no")
    )
    assert values(unscaled_df, "anchor_no", "x_time", "x_env", "y") == [
        (
            9,
            [[i, i * 10, i * 100, i * 1000, i * 10_000, 0] for i in range(8)],
            [800_000],
            0,
        ),
        (
            10,
            [[i, i * 10, i * 100, i * 1000, i * 10_000, 0] for i in range(1, 9)],
            [900_000],
            1,
        ),
    ]
    assert sorted(values(cohort.samples(), "y")) == [0, 0, 1, 1]
    assert values(
        cohort.summary().where("split = 'train'"), "n_steps", "n_channels", "n_context"
    ) == [(8, 6, 1)]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [({"context": ["mood"]}, "mood"), ({"target": "o3"}, "0 and 1")],
)
def test_rejects_design_incompatible_with_features(spark, change, complaint):
    with pytest.raises(ValueError, match=complaint):
        validate_design(make_features(spark, 2), SampleDesign(**change))


def test_samples_are_empty_without_train_users(spark):
    assert Cohort(make_features(spark, 1)).samples().count() == 0


def test_class_weights_for_six_negatives_and_two_positives(spark):
    weights = (
        compute_class_weights(spark.range(8).selectExpr("int(id < 2) AS y"))
        .orderBy("y")
        .collect()
    )
    assert tuple(weights[0]) == pytest.approx((0, 6, 2 / 3, 1 / 6, 1, 1))
    assert tuple(weights[1]) == pytest.approx((1, 2, 2, 1 / 2, 3, 3))


@pytest.mark.parametrize("positives", [400, 1, 0, 4000])
def test_balanced_resampling_is_uniform_across_and_within_classes(spark, positives):
    total = 4000
    train_df = spark.range(total).selectExpr(
        "id % 7 AS user_key", "id AS anchor_no", f"int(id < {positives}) AS y"
    )
    resampled = resample_balanced(train_df).toArrow()
    assert_same_rows(resample_balanced(train_df.repartition(5)), resampled)
    draws = resampled.to_pandas()
    assert sorted(draws.draw_no) == list(range(1, total + 1))
    assert (draws.y == (draws.anchor_no < positives)).all()
    if 0 < positives < total:
        assert abs(draws.y.sum() - total / 2) < 3 * math.sqrt(total)
    for label, class_draws in draws.groupby("y"):
        class_size = positives if label else total - positives
        assert abs(
            class_draws.anchor_no.nunique()
            - class_size * (1 - (1 - 1 / class_size) ** len(class_draws))
        ) < 3 * math.sqrt(class_size)


def test_resample_job_draws_only_from_train_samples(spark, awkward_study):
    train_rows = run_sql(
        f"SELECT user_key, anchor_no, y FROM ({SAMPLES}) WHERE split = 'train'",
        awkward_study,
    ).to_pylist()
    draws = values(
        sample_jobs.resample_train_samples(spark, awkward_study),
        "user_key",
        "anchor_no",
        "y",
    )
    assert len(draws) == len(train_rows)
    assert set(draws) <= {tuple(sample.values()) for sample in train_rows}
