from sensorframe.operators import balance
from sensorframe.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_noisy_samples, get_physical_plan


def test_balanced_resampling_avoids_broadcast_and_is_independent_of_task_size(
    spark, monkeypatch
):
    train_df = materialize(
        make_noisy_samples(spark, 1100).select("user_key", "anchor_no", "y"), "train"
    )
    baseline_df = balance.resample_balanced(train_df)
    monkeypatch.setattr(balance, "_DRAWS_PER_TASK", 100)
    small_tasks_df = balance.resample_balanced(train_df)
    assert_same_rows(small_tasks_df, baseline_df)
    assert (
        "Broadcast" not in get_physical_plan(small_tasks_df)
        and small_tasks_df.rdd.getNumPartitions() == 11
    )
