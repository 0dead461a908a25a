from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit

from sensorframe.schemas import (
    LONG,
    SAMPLES,
    SAVED_SCORES,
    SPLITS,
    STRING,
    build_schema,
)
from sensorframe.sources import snapshots
from sensorframe.sources.scratch import materialize
from sensorframe.sources.snapshots import UpsertTable, SnapshotTable
from sensorframe.sources.stores import PredictionStore, SampleStore
from sensorframe.sources.tables import create_local_df
from tests.helpers import assert_same_rows, make_noisy_samples, values

KEY_VALUE_SCHEMA = build_schema(key=LONG, value=STRING)
NOON = datetime(2020, 1, 1, 12)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: SnapshotTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, floor(col("key") / 10)
    )


@pytest.fixture
def open_keyed(spark, tmp_path):
    return lambda: UpsertTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, floor(col("key") / 10), ["key"]
    )


def create_key_value_df(spark, mapping):
    return create_local_df(spark, mapping.items(), KEY_VALUE_SCHEMA)


def test_upsert_merges_rows_without_rewriting_existing_files(spark, open_keyed):
    table = open_keyed()
    table.upsert(create_key_value_df(spark, {1: "a", 2: "b", -11: "c"}))
    initial_files = set(table.read().inputFiles())
    table.upsert(create_key_value_df(spark, {2: "B", 21: "d"}))
    assert sorted(open_keyed().read().collect()) == [
        (-11, "c"),
        (1, "a"),
        (2, "B"),
        (21, "d"),
    ]
    assert initial_files < set(open_keyed().read().inputFiles())


def test_compaction_skips_large_old_folder_and_preserves_deletes(
    spark, open_keyed, monkeypatch
):
    monkeypatch.setattr(snapshots, "_MAX_FOLDERS", 3)
    table = open_keyed()
    table.upsert(
        spark.range(3000).selectExpr("id % 3 AS key", "sha2(string(id), 256) AS value")
    )
    initial_files = set(table.read().inputFiles())
    table.replace(
        create_key_value_df(spark, {0: None, 1: None}), create_key_value_df(spark, {})
    )
    for i in range(4):
        table.upsert(create_key_value_df(spark, {2: f"turn {i}"}))
    assert table.read().collect() == [(2, "turn 3")]
    assert (
        initial_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= 3
    )


def test_append_skips_duplicate_and_stale_positions_after_reopening(spark, open_table):
    for position in (0, 0, 5, 3):
        open_table().append(create_key_value_df(spark, {position: "x"}), position)
    assert (
        sorted(values(open_table().read(), "key")) == open_table().history() == [0, 5]
    )


def test_failed_upsert_preserves_previous_snapshot(spark, open_keyed):
    table = open_keyed()
    table.upsert(create_key_value_df(spark, {1: "a"}), 0)
    failing_df = spark.range(30).selectExpr(
        "id AS key", "if(id = 29, raise_error('disk full'), 'new') AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(failing_df, 1)
    assert (open_keyed().read().collect(), open_keyed().position) == ([(1, "a")], 0)


def test_concurrent_writer_cannot_overwrite_commit(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(create_key_value_df(spark, {1: "first"}))
    with pytest.raises(FileExistsError):
        second_writer.append(create_key_value_df(spark, {1: "second"}))
    assert values(open_table().read(), "value") == ["first"]


def test_writer_compacts_appends_and_deletes_only_its_own_superseded_files(
    spark, open_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "_MAX_FOLDERS", 2)
    open_table().append(create_key_value_df(spark, {0: "earlier run"}))
    previous_run_files = set(tmp_path.rglob("*.parquet"))
    table = open_table()
    for key in range(1, 7):
        previous_snapshot_df = table.read()
        table.append(create_key_value_df(spark, {key: "this run"}))
        assert previous_snapshot_df.count() == key
    assert sorted(values(table.read(), "key")) == list(range(7))
    remaining_files = set(tmp_path.rglob("*.parquet"))
    assert previous_run_files < remaining_files and len(remaining_files) <= 5


def test_saving_predictions_overwrites_only_the_given_model(spark, tmp_path):
    model_names = ["forest", "Forest", "007", "", "a/b=ü"]
    scores_df = create_local_df(
        spark, [(name, 1, NOON, 1, 0.5) for name in model_names * 2], SAVED_SCORES
    )
    store = PredictionStore(spark, str(tmp_path))
    assert store.load().count() == 0
    store.save_each(scores_df)
    store.save("forest", scores_df.limit(0))
    store.save("a/b=ü", scores_df.limit(1))
    assert dict(store.load().groupBy("model").count().collect()) == {
        "Forest": 2,
        "007": 2,
        "": 2,
        "a/b=ü": 1,
    }
    assert values(spark.read.parquet(*store.superseded()), "model") == ["forest"] * 2


def test_sample_store_overwrites_all_splits_and_prunes_partitions_on_load(
    spark, tmp_path
):
    samples_df = create_local_df(
        spark, [(1, 21, NOON, split, [[1.0]], [2.0], 0) for split in SPLITS], SAMPLES
    )
    store = SampleStore(spark, str(tmp_path))
    store.save(samples_df)
    store.save(samples_df.filter("split <> 'val'"))
    assert sorted(values(store.load(), "split")) == ["test", "train"]
    # The train files are corrupted on purpose: loading another split must not open them.
    for part_file in (tmp_path / "split=train").glob("*.parquet"):
        part_file.write_bytes(b"unreadable")
    assert (store.load("test").count(), store.load("val").count()) == (1, 0)


def test_sample_array_columns_have_no_parquet_dictionary_or_statistics(spark, tmp_path):
    metadata_columns = {
        "split": lit("train"),
        "anchor_ts": lit(NOON).cast("timestamp_ntz"),
    }
    samples_df = (
        make_noisy_samples(spark, 600)
        .withColumns(metadata_columns)
        .select(*SAMPLES.names)
    )
    store = SampleStore(spark, str(tmp_path / "samples"))
    store.save(samples_df)
    for stored_df in (store.load(), materialize(samples_df, "samples")):
        assert_same_rows(stored_df, samples_df, tolerance=0)
        for chunk in (
            pq.read_metadata(stored_df.inputFiles()[0])
            .row_group(0)
            .to_dict()["columns"]
        ):
            is_array = chunk["path_in_schema"].startswith("x_")
            assert (chunk["has_dictionary_page"] or chunk["is_stats_set"]) != is_array
