"""Test the resource usage of model fitting and sample storage on synthetic samples."""

import time

import numpy as np
import pytest
from sensorframe.operators.cohort import Cohort
from sensorframe.schemas import STUDY_DESIGN
from sensorframe.sources.scratch import materialize
from sensorframe.sources.stores import SampleStore
from tests.helpers import assert_same_rows, make_noisy_samples, get_physical_plan


@pytest.fixture(scope="module")
def samples(spark):
    return make_noisy_samples(spark, 3000)


def test_fold_filter_uses_partition_pruning(samples):
    samples_with_fold = samples.selectExpr("*", "int(user_key) AS fold")
    fold_df = materialize(samples_with_fold, "samples", partition_by="fold").filter(
        "fold = 2"
    )
    assert "PartitionFilters: [isnotnull(fold" in get_physical_plan(fold_df)
    assert_same_rows(fold_df, samples_with_fold.filter("fold = 2"), tolerance=0)


@pytest.fixture(scope="module")
def cohort(spark):
    features = spark.range(8000).selectExpr(
        "id % 8 AS user_key",
        "timestamp_ntz'2020-01-01' + INTERVAL 15 MINUTES * id AS datetime",
        "id AS env_id",
        "int(id % 3 = 0) AS event_attack_window",
        *[f"sin(xxhash64(id, '{name}')) AS {name}" for name in STUDY_DESIGN.inputs],
    )
    return Cohort(materialize(features, "features"))


def test_stored_sample_size_is_close_to_raw_feature_size_despite_window_overlap(
    spark, cohort, tmp_path
):
    store = SampleStore(spark, str(tmp_path / "samples"))
    store.save(cohort.samples())
    assert_same_rows(
        store.load(), cohort.samples().select(store.load().columns), tolerance=0
    )
    assert sum(
        path.stat().st_size for path in tmp_path.rglob("*.parquet")
    ) < 1.25 * 8000 * 8 * len(STUDY_DESIGN.inputs)


def test_ordering_samples_by_split_or_fold_adds_no_sort_after_collect_list(cohort):
    folds = cohort.assignment.selectExpr("user_key", "position % 5 AS fold")
    for sort_column, samples in {
        "split": cohort.samples(),
        "fold": cohort.samples(per_user=folds),
    }.items():
        assert (
            "Sort "
            not in get_physical_plan(
                samples.sortWithinPartitions(sort_column)
            ).partition("collect_list")[0]
        )
