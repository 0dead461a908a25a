from types import SimpleNamespace

from sensorframe.sources.shards import stream_shards
from sensorframe.streaming.feeds import IncrementLog, process_available_batches
from tests.helpers import assert_same_rows, create_df


def test_micro_batch_uses_fewer_tasks_than_input_files(spark, tmp_path):
    session = spark.newSession()
    input_dir = tmp_path / "inbox"
    batch_info = {}
    input_dir.mkdir()
    for i in range(150):
        (input_dir / f"{i}.csv").write_text("hr\n70\n")

    def capture_batch_info(batch_df, position):
        batch_info.update(
            n_files=batch_df.count(),
            group=spark.sparkContext.getLocalProperty("spark.jobGroup.id"),
        )

    original_conf = session.conf.getAll
    table = SimpleNamespace(apply=capture_batch_info, read=dict)
    process_available_batches(
        stream_shards(session, str(input_dir), 150), table, str(tmp_path / "progress")
    )
    tracker = spark.sparkContext.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup(batch_info["group"])
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)
        < batch_info["n_files"]
        == 150
    )
    assert session.conf.getAll == original_conf


def test_first_increment_is_not_coalesced_and_second_contains_only_new_rows(
    spark, tmp_path
):
    initial_df = spark.range(0, 400, 1, 4).selectExpr(
        "id AS entry_id", "id % 7 AS answer"
    )
    increment_log = IncrementLog(spark, str(tmp_path), initial_df.schema, "entry_id")
    increment_log.record(initial_df.limit(0), 1)
    increment_log.record(initial_df, 1)
    assert len(increment_log.stored.read().inputFiles()) == 4

    new_df = create_df(
        spark,
        [(3, 3), (3, None), (None, 3), (900_000, 1)],
        "entry_id long, answer long",
    )
    for _ in range(2):
        increment_log.record(initial_df.union(new_df), 1)
    assert increment_log.stored.partitions() == {0, 1}
    for increment_id, expected in enumerate([initial_df, new_df]):
        assert_same_rows(
            increment_log.stored.read({increment_id}).drop("_number"), expected
        )
