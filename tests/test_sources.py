"""Tests for reading raw tables and CSV exports, and for the outputs of the data preparation jobs."""

import csv
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import avg, count, count_distinct, spark_partition_id

from sensorframe import schemas
from sensorframe.operators import watch_lines
from sensorframe.plans import features, ingest
from sensorframe.plans.features_sql import LABELLED_TABLE
from sensorframe.sources import files, shards
from sensorframe.sources.csv_tables import (
    MissingColumnsError,
    read_csv,
    write_and_reload_csv,
)
from sensorframe.sources.scratch import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_scratch_root,
)
from sensorframe.sources.tables import read_table
from tests.helpers import assert_same_rows, read_report, run_sql, create_df, values


def read_valid_readings(spark, folder):
    return watch_lines.get_valid_readings(
        watch_lines.parse_lines(shards.read_shard_lines(spark, str(folder)))
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\r\nlines\n",
        "back\\slash",
        "#hash",
        "müde",
    ]
    numbers = [None, float("nan"), 0.1 + 0.2, 1e-300, -0.0, 1e300, 72.0, -9999.0]
    timestamp = datetime(2020, 3, 8, 2, 30, 0, 123456)
    df = create_df(
        spark,
        [
            (text, number, timestamp)
            for text, number in zip(texts, numbers, strict=True)
        ],
        "text string, number double, moment timestamp_ntz",
    )
    write_and_reload_csv(df.union(df), str(tmp_path / "table"))
    assert_same_rows(write_and_reload_csv(df, str(tmp_path / "table")), df, tolerance=0)
    assert read_csv(spark, str(tmp_path / "table")).dtypes == df.dtypes


def test_missing_required_column_or_table_raises(spark, small_study, tmp_path):
    readings_df = spark.read.parquet(f"{small_study}/watch_readings.parquet")
    readings_df.drop("steps").write.parquet(str(tmp_path / "watch_readings.parquet"))
    with pytest.raises(MissingColumnsError, match="steps"):
        features.resample_readings(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(FileNotFoundError, match="daily_questionnaire"):
        features.label_symptom_days(spark, tmp_path)


def test_read_table_resolves_csv_columns_by_name_and_adds_row_ids(spark, tmp_path):
    (tmp_path / "daily_questionnaire.csv").write_text(
        "date,user_key,mood,daily_relief_inhaler,daily_day_symp,daily_night_symp,daily_limit_activity\n"
        '3.0,12,"so, so",NA,True,0,1.0\n'
        ",12,,2,FALSE,,0.0\n"
    )
    df = read_table(spark, str(tmp_path), "daily_questionnaire", schemas.QUESTIONNAIRE)
    assert values(df, *schemas.QUESTIONNAIRE.names, "mood") == [
        (1, 12, 3, False, True, True, None, "so, so"),
        (2, 12, None, None, False, False, 2.0, None),
    ]


def test_shard_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("hr,steps\n1,2\n")
    (tmp_path / "b.csv").write_text("steps,hr\n20,10\n")
    assert sorted(values(read_valid_readings(spark, tmp_path), "hr", "steps")) == [
        (1, 2),
        (10, 20),
    ]


def test_large_shard_header_applies_to_all_input_splits(spark, tmp_path):
    lines = [
        f"{i},{i % 24}:00:00,{i}" if i % 97 else "hr,time,user_key"
        for i in range(1, 3000)
    ]
    (tmp_path / "big.csv").write_text(
        "\N{BYTE ORDER MARK}"
        + "\r\n" * 3000
        + "\r\n".join(["hr,time,user_key", *lines])
    )
    (tmp_path / "small.csv").write_text("user_key,hr\n5,6")
    split_session = spark.newSession()
    split_session.conf.set("spark.sensorframe.wholeFileBytes", "100")
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    split_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    split_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    split_session.conf.set("spark.sql.shuffle.partitions", "32")
    assert_same_rows(
        read_valid_readings(split_session, tmp_path),
        read_valid_readings(spark, tmp_path),
    )
    lines_df = shards.read_shard_lines(split_session, str(tmp_path)).withColumn(
        "task", spark_partition_id()
    )
    n_lines, n_partitions = lines_df.agg(count("line"), count_distinct("task")).first()
    assert n_lines == len(lines) + 1 and n_partitions > 8


def test_write_uploads_as_files_is_idempotent(spark, awkward_study, tmp_path):
    uploads_df = spark.read.parquet(f"{awkward_study}/watch_files.parquet")
    for _ in range(2):
        shards.write_uploads_as_files(uploads_df, str(tmp_path))
    expected_df = watch_lines.get_valid_readings(
        watch_lines.parse_lines(shards.explode_upload_lines(uploads_df))
    )
    assert_same_rows(read_valid_readings(spark, tmp_path), expected_df)


def test_headerless_files_do_not_add_extra_columns(spark):
    contents = ['"hr" , "battery"\n70,88\n'] + [f"{i},{i}.5\n" for i in range(1000)]
    uploads_df = create_df(
        spark,
        [(i, "", text) for i, text in enumerate(contents)],
        schemas.UPLOADS.toDDL(),
    )
    lines_df = shards.explode_upload_lines(uploads_df)
    extra_columns = watch_lines.extra_column_exprs(
        watch_lines.collect_header_names(lines_df)
    )
    assert list(extra_columns) == ["battery"]
    readings_df = watch_lines.get_valid_readings(
        watch_lines.parse_lines(lines_df), extra_columns
    )
    assert values(readings_df, "hr", "battery") == [(70, "88")]


def test_part_file_columns_are_resolved_by_name(spark, tmp_path):
    folder = tmp_path / "watch_readings.csv"
    folder.mkdir()
    (folder / "a [1].csv").write_text(
        "user_key,date,time,hr,steps,intensity\n1,0,10:00:00,70,5,NA\n"
    )
    reordered_csv = '\N{BYTE ORDER MARK}"steps","hr","time","date","user_key"\r\n5,70,"10:01:00",0,1\r\n'
    (folder / "b %20.csv").write_text(reordered_csv)
    assert values(
        features.resample_readings(spark, tmp_path), "hr_mean", "steps_sum"
    ) == [(70, 10)]
    (folder / "c.csv").write_text("1,0,10:02:00,70,5,1\n")
    with pytest.raises(MissingColumnsError, match="c.csv names none"):
        features.resample_readings(spark, tmp_path)


@pytest.mark.parametrize("note", ["plain", 'two\r\n""lines""\n'])
def test_reads_standard_csv_with_or_without_schema(spark, tmp_path, note):
    path = tmp_path / "export.csv"
    path.write_text(
        f'"time",hr,note,split\r\n10:00:00,NA,"{note}",train\r\n24:10:00,7.5,,"val"\r\n,,,\r\n',
        newline="",
    )
    expected = [
        ("10:00:00", None, note.replace('""', '"'), "train"),
        ("24:10:00", 7.5, None, "val"),
        (None,) * 4,
    ]
    for schema in (None, schemas.build_schema(hr=schemas.DOUBLE)):
        assert read_csv(spark, str(path), schema).collect() == expected


def test_raw_csv_with_extra_column_remains_splittable(spark, tmp_path):
    lines = [
        "user_key,date,time,hr,steps,intensity,battery",
        *[f'{i},0,1:00:00,70,1,1,"8,5"' for i in range(2000)],
    ]
    (tmp_path / "watch_readings.csv").write_text("\n".join(lines))
    split_session = spark.newSession()
    split_session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    df = read_table(split_session, str(tmp_path), "watch_readings", schemas.READINGS)
    assert df.rdd.getNumPartitions() > 8 and df.where("battery = '8,5'").count() == 2000


def test_imported_csv_exports_are_usable_as_data_dir(spark, awkward_study, tmp_path):
    for table_name in schemas.RAW_TABLES:
        pdf = run_sql(f"SELECT * FROM {table_name}", awkward_study).to_pandas(
            integer_object_nulls=True
        )
        pdf.iloc[:, ::-1].to_csv(
            tmp_path / f"{table_name}.csv",
            index=False,
            na_rep="NA",
            lineterminator="\r\n",
        )
    ingest.import_csv_exports(spark, tmp_path, tmp_path / "typed")
    assert_same_rows(
        run_sql(LABELLED_TABLE, str(tmp_path / "typed")),
        run_sql(LABELLED_TABLE, awkward_study),
    )
    notes_query = "SELECT entry_id, nullif(note, '') AS note, submitted_at FROM daily_questionnaire"
    assert_same_rows(
        run_sql(notes_query, str(tmp_path / "typed")),
        run_sql(notes_query, awkward_study),
    )


def test_combined_table_is_sorted_and_preserves_extra_columns(
    spark, awkward_study, tmp_path
):
    ingest.combine_watch_files(spark, awkward_study, tmp_path)
    part_files = sorted((tmp_path / "readings").glob("part-*"))
    rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    keys = [
        (
            not row["user_key"],
            int(row["user_key"] or 0),
            not row["datetime"],
            row["datetime"],
        )
        for row in rows
    ]
    assert keys == sorted(keys)
    assert {row["charging"] for row in rows} == {"", "TRUE", "false"}
    assert ("1", "2", '"quoted') in {
        (row["further_HR"], row["further_file_id"], row["a.b"]) for row in rows
    }


def test_profile_writes_preview_of_each_file(spark, tmp_path):
    (tmp_path / "watch_files").mkdir()
    (tmp_path / "watch_files" / "long.csv").write_text(
        "hr\n\n9\ntoo,many\n8\n7\n6\n5\n4\n"
    )
    (tmp_path / "watch_files" / "bare.csv").write_text("hr,steps\n")
    ingest.profile_watch_files(spark, tmp_path, tmp_path / "out")
    previews_df = spark.read.parquet(str(tmp_path / "out" / "file_heads")).orderBy(
        "file_name"
    )
    assert values(previews_df, "columns", "first_rows") == [
        (["hr", "steps"], []),
        (["hr"], list("98765")),
    ]


def test_validation_routes_all_readings_unchanged_to_accepted_or_quarantine(
    spark, awkward_study, tmp_path
):
    ingest.validate_readings(spark, awkward_study, tmp_path)
    accepted_df = spark.read.parquet(f"{tmp_path}/validated/table=accepted")
    rejected_df = spark.read.parquet(f"{tmp_path}/validated/table=quarantine")
    assert set(values(accepted_df, "status")) == {"ok", "no_hr"}
    assert set(values(rejected_df, "status")) == {"no_user", "no_date", "bad_time"}
    source_df = spark.read.parquet(f"{awkward_study}/watch_readings.parquet")
    assert_same_rows(accepted_df.union(rejected_df).drop("status"), source_df)


def test_feature_table_preserves_extra_context_columns_and_writes_report(
    spark, awkward_study, tmp_path
):
    result_df = features.build_feature_table(spark, awkward_study, tmp_path)
    stored_df = read_csv(spark, str(tmp_path / "features"), schemas.FEATURES)
    pollen_df = spark.read.parquet(f"{awkward_study}/daily_environment.parquet").select(
        "env_id", "pollen"
    )
    assert set(values(stored_df, "env_id", "pollen")) <= {
        (0, None),
        *values(pollen_df, "env_id", "pollen"),
    }
    n_rows, positive_rate = result_df.agg(
        count("*"), avg("event_attack_window")
    ).first()
    report = read_report(tmp_path, "features")
    assert (report["n_rows"], report["event_attack_window"]) == (
        n_rows,
        pytest.approx({"0": 1 - positive_rate, "1": positive_rate}),
    )


def test_labelled_table_reports_dropped_rows(spark, awkward_study, tmp_path):
    n_labelled = features.build_labelled_table(spark, awkward_study, tmp_path).count()
    report = read_report(tmp_path, "labelled")
    assert report["after_drop"] == {"n_rows": n_labelled, "n_missing_labels": 0}
    assert (
        report["before_drop"]["n_rows"] - n_labelled
        == report["before_drop"]["n_missing_labels"]
        > 0
    )
    assert sum(report["asthma_attack"].values()) == n_labelled


def test_features_match_for_csv_and_parquet_environment_tables(
    spark, awkward_study, tmp_path
):
    shutil.copy(f"{awkward_study}/watch_readings.parquet", tmp_path)
    write_and_reload_csv(
        spark.read.parquet(f"{awkward_study}/daily_environment.parquet"),
        str(tmp_path / "daily_environment.csv"),
    )
    csv_df, parquet_df = (
        features.join_same_day_context(spark, folder)
        for folder in (tmp_path, awkward_study)
    )
    assert_same_rows(csv_df.drop("pollen"), parquet_df.drop("pollen"))


def test_scratch_scope_uses_shared_root_and_cleans_up_only_its_own_tables(spark):
    def to_local_path(path):
        return Path(files.to_arrow_uri(files.qualify_path(spark, path)))

    unscoped_dir = to_local_path(create_scratch_dir(spark, "lasting"))
    with scratch_scope(spark):
        scoped_file = to_local_path(
            materialize(spark.range(3), "brief").inputFiles()[0]
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            to_local_path(get_scratch_root(spark))
        )
    assert unscoped_dir.exists() and not scoped_file.exists()


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(spark)
