"""Check a synthetic study built from the sample click events against counts computed independently of this library."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from sensorframe.evaluation.roc import roc_auc
from sensorframe.operators.cohort import Cohort
from sensorframe.operators.features import create_feature_table
from sensorframe.operators.joins import join_labels
from sensorframe.operators.labels import add_symptom_label
from sensorframe.operators.resampling import (
    aggregate_sensor_buckets,
    to_timestamped_readings,
)
from sensorframe.schemas import CONTEXT_COLUMNS
from sensorframe.sources.scratch import materialize


@pytest.fixture(scope="module")
def clicks(spark, real_study):
    return spark.read.parquet(f"{real_study}/events.parquet").selectExpr(
        "*",
        "user_id AS user_key",
        "datediff(ts, DATE '2024-01-01') AS date",
        "int(get_json_object(props, '$.k')) AS k",
    )


def test_six_hour_features_labels_and_samples_match_known_counts(clicks):
    readings = clicks.selectExpr(
        "user_key",
        "date",
        "substr(string(ts), 12, 8) AS time",
        "if(event_type = 'error', NULL, double(60 + floor(value / 4))) AS hr",
        "double(k) AS steps",
        "double(event_id % 5) AS intensity",
    )
    by_user_day = clicks.groupBy("user_key", "date")
    environment = by_user_day.agg(
        F.min("event_id").alias("env_id"),
        *[lit(1.0).alias(name) for name in CONTEXT_COLUMNS],
    )
    entries = by_user_day.agg(
        expr("bool_or(event_type = 'error' AND hour(ts) < 6) AS daily_night_symp"),
        expr(
            "bool_or(event_type = 'error' AND hour(ts) BETWEEN 6 AND 17) AS daily_day_symp"
        ),
        expr(
            "if((user_key + date) % 17 = 0, NULL, max(value) > 200) AS daily_limit_activity"
        ),
        expr("double(count_if(event_type = 'purchase')) AS daily_relief_inhaler"),
    )
    features = materialize(
        create_feature_table(
            aggregate_sensor_buckets(to_timestamped_readings(readings), 360),
            environment,
        ),
        "features",
    )
    labels = add_symptom_label(entries)

    flag_columns = ["hr_spike", "hr_anomaly", "event_attack", "event_attack_window"]
    assert features.agg(count("*"), *map(F.sum, flag_columns)).first() == (
        6434,
        306,
        663,
        684,
        4510,
    )
    assert labels.agg(count("*"), F.sum("asthma_attack")).first() == (4006, 1740)
    assert join_labels(features, labels).count() == 5522
    assert Cohort(features).sample_keys().agg(count("*"), F.sum("y")).first() == (
        3284,
        2629,
    )


def test_roc_auc_of_synthetic_scores_matches_known_value(clicks):
    scores = clicks.selectExpr(
        "int(value > 60) AS y", "(2 * least(floor(value), 150) + 7 * k) / 1000 AS score"
    )
    assert roc_auc(scores).first().auc == pytest.approx(0.689069, abs=1e-6)
