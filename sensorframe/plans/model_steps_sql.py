"""DuckDB reference queries for the ``model_steps`` jobs, run against views of the raw tables."""

from sensorframe.plans.features_sql import FEATURE_TABLE
from sensorframe.plans.samples_sql import (
    COHORT,
    CUSTOM_SPLIT_BUCKETS,
    SAMPLES,
    split_overlap_sql,
    samples_sql,
)
from sensorframe.plans.scores_sql import (
    CURVES,
    VALID_SCORES,
    confusion_counts_sql,
    ratios_sql,
)
from sensorframe.schemas import CHANNELS, CONTEXT_COLUMNS

_INPUT_SELECT_LIST = ", ".join(CHANNELS + CONTEXT_COLUMNS)

MODEL_INPUTS = f"SELECT user_key, datetime, env_id, {_INPUT_SELECT_LIST}, event_attack_window FROM ({FEATURE_TABLE})"

CUSTOM_SPLIT_SCALER = f"WITH listed AS MATERIALIZED ({CUSTOM_SPLIT_BUCKETS}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, 'time' AS scaler, count(*) AS n_rows, avg({name}) AS mean,
               CASE WHEN min({name}) < max({name}) THEN stddev_pop({name}) ELSE 1 END AS scale
        FROM listed WHERE split = 'train' HAVING count(*) > 0"""
    for name in CHANNELS
)

SCALED_INPUTS = f"{COHORT} SELECT user_key, datetime, env_id, split, {_INPUT_SELECT_LIST} FROM scaled"

UNSCALED_SAMPLES = (
    f"SELECT * EXCLUDE (target_date) FROM ({samples_sql('cohort, fitted')})"
)

UNSCALED_FLAT_SAMPLES = f"SELECT user_key, anchor_no, flatten(x_time) || x_env AS features, y FROM ({UNSCALED_SAMPLES})"

HELD_OUT_SAMPLES = f"{SAMPLES} WHERE split <> 'train'"

TEST_SCORES = f"SELECT * EXCLUDE (split) FROM ({VALID_SCORES}) WHERE split = 'test'"

TEST_PREDICTIONS = "SELECT * EXCLUDE (split) FROM model_scores WHERE split = 'test'"

PREDICTION_SPLIT_OVERLAP = split_overlap_sql("model_scores")

PREDICTED_CLASSES = """
SELECT *, CASE WHEN score BETWEEN 0 AND 1 THEN (score > 0.5)::INTEGER END AS predicted FROM model_scores"""

MODEL_CONFUSION = f"SELECT model, {confusion_counts_sql('score > 0.5')} FROM ({VALID_SCORES}) GROUP BY model"

HOURLY_DETECTION = f"""
SELECT model, hour(anchor_ts)::INTEGER AS hour, {confusion_counts_sql("score > 0.5")}, {ratios_sql("sensitivity", "specificity")}
FROM ({TEST_SCORES}) GROUP BY 1, 2"""

THRESHOLD_CURVES = f"SELECT * FROM ({CURVES}) WHERE threshold_pct % 5 = 0"

SPLIT_THRESHOLDS = f"""
SELECT model, split, 'f1' AS metric, CASE WHEN f1 > 0 THEN threshold_pct / 100 ELSE 0.5 END AS threshold,
       f1 AS best_value
FROM ({THRESHOLD_CURVES}) WHERE threshold_pct BETWEEN 30 AND 65
QUALIFY row_number() OVER (PARTITION BY model, split ORDER BY f1 DESC, threshold_pct) = 1"""
