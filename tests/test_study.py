"""End-to-end tests for the study pipeline on raw CSV input, and tests for the CLI."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from sensorframe import cli
from sensorframe.plans import features, ingest, samples, stages, training
from tests.helpers import run_sql, values

TINY_MODEL_PARAMS = {"forest_trees": 3, "boosted_trees": 2, "epochs": 1}


@pytest.fixture
def csv_study(awkward_study, tmp_path):
    raw_dir = tmp_path / "raw"
    (raw_dir / "watch_files").mkdir(parents=True)
    for upload in pq.read_table(f"{awkward_study}/watch_files.parquet").to_pylist():
        (raw_dir / "watch_files" / f"watch{upload['file_id']}.csv").write_bytes(
            upload["content"].encode()
        )
    for table_name in ("daily_environment", "daily_questionnaire"):
        run_sql(f"SELECT * FROM {table_name}", awkward_study).to_pandas(
            integer_object_nulls=True
        ).to_csv(raw_dir / f"{table_name}.csv", index=False)
    return raw_dir


def test_chained_jobs_share_output_dir_and_build_each_table_once(spark, csv_study):
    out_dir = csv_study.parent / "out"
    written_files = set()
    upstream_jobs = [
        ingest.combine_watch_files,
        features.resample_readings,
        features.build_feature_table,
    ]
    branch_jobs = [
        features.build_same_day_feature_table,
        partial(samples.prepare_symptom_samples, day_mode="offset"),
    ]
    for job in [
        *upstream_jobs,
        samples.prepare_samples,
        *branch_jobs,
        partial(training.train_random_forest, trees=2, depth=2),
    ]:
        assert not job(spark, csv_study, out_dir).isEmpty()
        assert written_files < (written_files := set(out_dir.rglob("part-*")))


def test_cli_runs_job_with_options(spark, small_study, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "resample_several_widths",
            small_study,
            "--option",
            "widths=30,120",
            "--result",
            result_path,
        ]
    )
    assert set(values(spark.read.parquet(result_path), "width_minutes")) == {30, 120}


def test_cli_lists_supported_options_on_unknown_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["train_random_forest", "anywhere", "--option", "epochs=3"])
    assert (
        "it takes: out_dir, trees, depth, steps, shift, target"
        in capsys.readouterr().err
    )
