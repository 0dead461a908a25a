"""DuckDB reference queries for the final output of the ``live`` jobs, run against views of the raw tables."""

from sensorframe.plans.events_sql import ANOMALIES, USER_WINDOW, ZSCORES
from sensorframe.plans.features_sql import (
    ATTACK_FLAG,
    CLEAN_ENVIRONMENT,
    FEATURE_TABLE,
    LABELS,
    TIMESTAMPED_READINGS,
    buckets_sql,
    features_sql,
)
from sensorframe.plans.ingest_sql import COMBINED_READINGS
from sensorframe.plans.scores_sql import (
    IS_VALID_SCORE,
    confusion_counts_sql,
    ratios_sql,
)
from sensorframe.schemas import CONTEXT_COLUMNS

BUCKETS_WITH_SYNC_STATS = buckets_sql(
    TIMESTAMPED_READINGS,
    further=", count(*) AS n_readings, max(synced_at) AS last_synced_at",
)

CURRENT_LABELS = f"""
SELECT user_key, date, entry_id, submitted_at, {ATTACK_FLAG} AS asthma_attack FROM daily_questionnaire
WHERE user_key IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_key, date ORDER BY submitted_at DESC, entry_id DESC) = 1"""

_EARLY_FEATURES = features_sql(
    buckets_sql(f"{TIMESTAMPED_READINGS} AND synced_at < TIMESTAMP '2021-01-01'")
)

FEATURE_CHANGES = f"""
SELECT user_key, datetime, env_id, late.hr_zscore, late.event_attack_window,
       CASE WHEN early.event_attack_window IS NULL THEN 'new'
            WHEN early.event_attack_window <> late.event_attack_window THEN 'flipped' ELSE 'kept' END AS change
FROM ({FEATURE_TABLE}) late LEFT JOIN ({_EARLY_FEATURES}) early USING (user_key, datetime, env_id)"""

DISTINCT_READINGS = f"""
SELECT DISTINCT user_key, datetime, hr, steps, intensity FROM ({COMBINED_READINGS})
WHERE user_key IS NOT NULL AND datetime IS NOT NULL"""

ALERTS = f"""
SELECT user_key, datetime, hr_mean, steps_sum, hr_limit, is_night,
       (sum(hr_anomaly) OVER (w ROWS 11 PRECEDING))::INTEGER AS anomaly_count_3h
FROM ({ANOMALIES}) {USER_WINDOW} QUALIFY hr_anomaly = 1"""

USER_BASELINES = f"""
SELECT user_key, count(*) OVER (PARTITION BY user_key) AS n_buckets, hr_user_mean, hr_user_std,
       datetime AS last_bucket, hr_zscore AS last_zscore, coalesce(hr_zscore > 1.3, false)::INTEGER AS event_attack
FROM ({ZSCORES}) QUALIFY datetime = max(datetime) OVER (PARTITION BY user_key)"""

WEAR_SESSIONS = f"""
SELECT user_key, min(moment) AS first_reading, max(moment) AS last_reading, count(*) AS n_readings, avg(hr) AS hr_mean
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_key ORDER BY moment) AS session_no
      FROM (SELECT *, moment > lag(moment) OVER (PARTITION BY user_key ORDER BY moment) + INTERVAL 15 MINUTES AS starts
            FROM ({TIMESTAMPED_READINGS}) WHERE hr IS NOT NULL))
GROUP BY user_key, session_no"""

LABELLED_DAYS = f"""
SELECT entry_id, coalesce(env_id, 0) AS env_id, user_key, date, asthma_attack, {", ".join(CONTEXT_COLUMNS)}
FROM ({LABELS}) LEFT JOIN ({CLEAN_ENVIRONMENT}) USING (user_key, date)"""

DAILY_SCORES = f"""
SELECT model, anchor_ts::DATE AS day, count(*) FILTER (truth IS NULL) AS n_unusable,
       {confusion_counts_sql("score > 0.5", "truth")}, avg(score) FILTER (truth IS NOT NULL) AS mean_score, {ratios_sql("f1")}
FROM (SELECT *, CASE WHEN {IS_VALID_SCORE} THEN y END AS truth FROM model_scores) GROUP BY 1, 2"""
