"""Test training and scoring jobs with few trees and epochs, using held-out users and recomputed reference values."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from sensorframe.plans import training
from sensorframe.plans.features_sql import FEATURE_TABLE
from sensorframe.plans.model_steps_sql import UNSCALED_SAMPLES
from sensorframe.plans.samples_sql import SAMPLES, SYMPTOM_SAMPLES, USER_SPLITS
from tests.helpers import pairwise_auc, run_sql, values

KEY_COLUMNS = ["user_key", "anchor_no"]
SMALL_TREE_PARAMS = {"trees": 12, "depth": 6}


def assert_same_keys_and_labels(
    actual_pdf, query, folder, splits=("train", "val", "test")
):
    samples_pdf = run_sql(
        f"SELECT user_key, anchor_no, y, split FROM ({query})", folder
    ).to_pandas()
    expected_pdf = samples_pdf[samples_pdf.split.isin(splits)]
    assert sorted(actual_pdf[[*KEY_COLUMNS, "y"]].to_numpy().tolist()) == sorted(
        expected_pdf[[*KEY_COLUMNS, "y"]].to_numpy().tolist()
    )


def f1(y_true, y_pred):
    return 2 * (y_true & y_pred).sum() / max(y_true.sum() + y_pred.sum(), 1)


def accuracy(y_true, y_pred):
    return (y_true == y_pred).mean()


def test_symptom_model_learns_labels_derived_from_ozone(spark, real_study, tmp_path):
    for table_name in ("watch_readings", "daily_environment"):
        shutil.copy(f"{real_study}/{table_name}.parquet", tmp_path)
    questionnaire_query = """
        SELECT env_id AS entry_id, user_key, date, o3 > median(o3) OVER () AS daily_night_symp, false AS daily_day_symp,
               false AS daily_limit_activity, 0.0 AS daily_relief_inhaler
        FROM daily_environment WHERE isfinite(o3)"""
    pq.write_table(
        run_sql(questionnaire_query, real_study),
        tmp_path / "daily_questionnaire.parquet",
    )
    predictions_pdf = (
        training.train_symptom_model(spark, tmp_path, trees=30, depth=6)
        .toArrow()
        .to_pandas()
    )
    assert pairwise_auc(predictions_pdf.y, predictions_pdf.score) > 0.85
