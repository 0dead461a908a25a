"""Test the physical plan properties that determine job scalability."""

import re

import pytest

from sensorframe.operators.features import create_feature_table
from sensorframe.plans import events, ingest, samples, scores
from sensorframe.plans.inputs import StudyInputs
from tests.helpers import get_physical_plan


@pytest.fixture(scope="module")
def large_spark(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_readings_are_pruned_parsed_once_and_preaggregated_before_single_shuffle(
    large_spark, small_study
):
    plan = get_physical_plan(StudyInputs(large_spark, small_study).buckets)
    assert plan.count("Exchange") == 1 and "partial_avg" in plan
    assert plan.count("RLIKE") == 1
    assert "synced_at" not in plan and "IsNotNull(user_key)" in plan


def test_all_feature_windows_share_one_shuffle_and_one_sort(large_spark, small_study):
    inputs = StudyInputs(large_spark, small_study)
    plan = get_physical_plan(
        create_feature_table(inputs.stored_buckets, inputs.environment)
    )
    after_join, _, before_join = plan.partition("SortMergeJoin")
    assert (after_join.count("Exchange"), after_join.count("Sort ")) == (1, 1)
    assert before_join and "Broadcast" not in before_join


def test_sample_arrays_are_built_after_last_shuffle(large_spark, small_study):
    plan = get_physical_plan(StudyInputs(large_spark, small_study).cohort.samples())
    assert "Exchange" not in plan.partition("collect_list")[0]


@pytest.mark.parametrize(
    "job",
    [
        ingest.infer_file_schemas,
        events.build_event_episodes,
        samples.split_users,
        scores.compute_roc_auc,
        scores.compute_roc_points,
        scores.estimate_roc_curve,
        scores.find_best_thresholds,
        scores.compute_weighted_log_loss,
        scores.compare_paired_errors,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    large_spark, small_study, job
):
    plan = get_physical_plan(job(large_spark, small_study))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )
