"""DuckDB SQL equivalents of the jobs in ``steps``, run against views of the raw tables."""

from sensorframe.plans.events_sql import (
    ANOMALIES,
    BASELINES,
    USER_WINDOW,
    TIME_WINDOW_COUNTS,
    HEART_RATE_EVENTS,
    ZSCORES,
)
from sensorframe.plans.features_sql import (
    BUCKETS,
    CLEAN_ENVIRONMENT,
    FEATURE_TABLE,
    LABELS,
    LAGS,
    TIMESTAMPED_READINGS,
    buckets_sql,
    day_offset_sql,
)
from sensorframe.plans.ingest_sql import (
    TIME_PATTERN,
    COMBINED_READINGS,
    FILES,
    READING_TIMESTAMP,
)
from sensorframe.plans.samples_sql import splits_sql
from sensorframe.schemas import BUCKET_KEY, CHANNELS, CONTEXT_COLUMNS, SYMPTOMS

QUESTIONNAIRE = "SELECT * FROM daily_questionnaire"

ENVIRONMENT = "SELECT * FROM daily_environment"

LAYOUTS = f"""
SELECT array_to_string(header, ',') AS layout, count(*) AS n_files, sum(len(body))::BIGINT AS n_lines
FROM ({FILES}) GROUP BY layout"""

ALL_READINGS = f"SELECT * FROM watch_readings UNION ALL BY NAME SELECT * EXCLUDE (datetime) FROM ({COMBINED_READINGS})"

STAGE_SHAPES = f"""
SELECT 'readings' AS stage, count(*) AS n_rows, 7 AS n_columns FROM watch_readings
UNION ALL SELECT 'buckets', count(*), 9 FROM ({BUCKETS})
UNION ALL SELECT 'features', count(*), 51 FROM ({FEATURE_TABLE})"""

DISTINCT_USERS = (
    "SELECT DISTINCT user_key FROM watch_readings WHERE user_key IS NOT NULL"
)

READING_TIMESTAMPS = f"""
SELECT user_key, date, time, CASE WHEN regexp_full_match(trim(time, ' '), '{TIME_PATTERN}') THEN {READING_TIMESTAMP} END AS datetime
FROM watch_readings"""

READINGS_WITH_HEART_RATE = (
    "SELECT * FROM watch_readings WHERE user_key IS NOT NULL AND NOT isnan(hr)"
)

ORDERED_READINGS = f"SELECT user_key, moment AS datetime, hr, steps, intensity FROM ({TIMESTAMPED_READINGS}) ORDER BY 1, 2"

CUSTOM_TRAIN_READINGS = """
SELECT * FROM watch_readings WHERE user_key IN (SELECT user_key FROM user_splits WHERE split = 'train')"""

HALF_HOUR_BUCKETS = buckets_sql(TIMESTAMPED_READINGS, 30)

BUCKETS_PREVIEW = f"{BUCKETS} ORDER BY 1, 2 LIMIT 5"

STORED_BUCKET_TIMESTAMPS = f"""
SELECT user_key, strftime(datetime, '%Y-%m-%d %H:%M:%S.%f') AS written, datetime AS parsed FROM ({BUCKETS})"""

DAY_KEYS = f"""
SELECT user_key, datetime, dayofyear(datetime)::INTEGER AS day_of_year, {day_offset_sql("datetime")} AS "offset"
FROM ({BUCKETS})"""

DAY_NIGHT_FLAGS = f"""
SELECT user_key, datetime, hour(datetime)::INTEGER AS hour, is_night, 1 - is_night AS is_day FROM ({ANOMALIES})"""

SPIKES = f"""
SELECT user_key, datetime, hr_mean, hr_max, (hr_max > hr_mean + 10 + 1e-9)::INTEGER AS hr_spike FROM ({BUCKETS})"""

RANGES = f"SELECT user_key, datetime, hr_min, hr_max, hr_max - hr_min AS hr_range FROM ({BUCKETS})"

ACTIVITY_RATIOS = f"""
SELECT user_key, datetime, steps_sum / nullif(hr_mean + 1, 0) AS activity_level,
       hr_std / nullif(hr_mean + 1, 0) AS hr_cv, steps_sum / (hr_std + 1) AS steps_intensity
FROM ({BUCKETS})"""

BUCKET_DIFFERENCES = f"""
SELECT user_key, datetime, hr_mean, steps_sum, hr_mean - lag(hr_mean) OVER w AS hr_diff,
       steps_sum - lag(steps_sum) OVER w AS steps_diff
FROM ({BUCKETS}) {USER_WINDOW}"""

BUCKET_LAGS = f"SELECT user_key, datetime, hr_mean, steps_sum, {LAGS} FROM ({BUCKETS}) {USER_WINDOW}"

ROLLING_MEANS = f"""
SELECT user_key, datetime, hr_mean, avg(hr_mean) OVER (w ROWS 2 PRECEDING) AS hr_rolling_mean
FROM ({BUCKETS}) {USER_WINDOW}"""

ROLLING_STDS = f"""
SELECT user_key, datetime, hr_mean, stddev_samp(hr_mean) OVER (w ROWS 2 PRECEDING) AS hr_rolling_std
FROM ({BUCKETS}) {USER_WINDOW}"""

RESTING_ANOMALIES = f"SELECT user_key, datetime, hr_mean, steps_sum, hr_limit, hr_anomaly FROM ({ANOMALIES})"

DAY_NIGHT_ANOMALIES = f"""
SELECT user_key, datetime, hr_anomaly * is_night AS night_anomaly, hr_anomaly * (1 - is_night) AS day_anomaly
FROM ({ANOMALIES})"""

RECENT_ANOMALIES = f"""
SELECT user_key, datetime, count_4_rows AS anomaly_count_1h, count_12_rows AS anomaly_count_3h FROM ({TIME_WINDOW_COUNTS})"""

BUCKET_BASELINES = (
    f"SELECT user_key, datetime, hr_mean, hr_user_mean, hr_user_std FROM ({BASELINES})"
)

BUCKET_ZSCORES = f"SELECT user_key, datetime, hr_mean, hr_zscore FROM ({ZSCORES})"

BUCKET_EVENTS = f"SELECT * EXCLUDE (event_attack_window) FROM ({HEART_RATE_EVENTS})"

BUCKET_TARGETS = f"SELECT user_key, datetime, event_attack_window AS target FROM ({HEART_RATE_EVENTS})"

_BUCKETS_WITH_DATE = f"SELECT *, dayofyear(datetime) AS date FROM ({BUCKETS})"
_JOINED_COLUMNS = (*BUCKET_KEY, *CHANNELS, "env_id", *CONTEXT_COLUMNS)

BUCKETS_WITH_CONTEXT = f"""
SELECT {", ".join(_JOINED_COLUMNS)} FROM ({_BUCKETS_WITH_DATE}) LEFT JOIN ({CLEAN_ENVIRONMENT}) USING (user_key, date)"""

CONTEXT_MISSING_COUNTS = f"WITH gappy AS MATERIALIZED ({BUCKETS_WITH_CONTEXT}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows, {len(_JOINED_COLUMNS)} AS n_columns,
               count(*) - count({name}) AS n_missing FROM gappy"""
    for name in _JOINED_COLUMNS
)

FILLED_ENVIRONMENT = f"""
SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in CONTEXT_COLUMNS)}) FROM ({CLEAN_ENVIRONMENT})"""

EXPOSURE_INTERACTIONS = f"""
SELECT user_key, datetime, env_id, pm2_5 * z AS pm25_hr, humidity * z AS humidity_hr, temperature * z AS temp_hr
FROM (SELECT *, (hr_mean - avg(hr_mean) OVER u) / (stddev_samp(hr_mean) OVER u + 1e-5) AS z
      FROM ({BUCKETS_WITH_CONTEXT}) WINDOW u AS (PARTITION BY user_key))"""

SYMPTOM_ANSWERS = f"""
SELECT entry_id, {", ".join(f"coalesce({name}, true) AS {name}" for name in SYMPTOMS)} FROM daily_questionnaire"""

SYMPTOM_DISTRIBUTION = " UNION ALL ".join(
    f"""SELECT '{name}' AS question, {name} AS answer, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
               (row_number() OVER (ORDER BY count(*) DESC, {name}))::INTEGER AS frequency_rank
        FROM daily_questionnaire WHERE {name} IS NOT NULL GROUP BY {name}"""
    for name in SYMPTOMS
)

REPORTED_ATTACKS = f"""
SELECT entry_id, user_key, date,
       coalesce({" OR ".join(SYMPTOMS)} OR (daily_relief_inhaler >= 2 AND NOT isnan(daily_relief_inhaler)),
                false)::INTEGER AS asthma_attack
FROM daily_questionnaire"""

BUCKETS_WITH_LABELS = f"""
SELECT user_key, datetime, entry_id, asthma_attack
FROM ({_BUCKETS_WITH_DATE}) LEFT JOIN ({LABELS}) USING (user_key, date)"""

RESPONDENT_SPLITS = splits_sql(QUESTIONNAIRE)
