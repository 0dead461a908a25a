"""DuckDB reference queries for the jobs in ``features``, run against views of the raw tables."""

from sensorframe.plans.ingest_sql import (
    TIME_PATTERN,
    READING_TIMESTAMP,
    nan_to_null_sql,
)
from sensorframe.schemas import CHANNELS, CONTEXT_COLUMNS, FEATURES, MEASURES

TIMESTAMPED_READINGS = f"""
SELECT user_key, {READING_TIMESTAMP} AS moment, {nan_to_null_sql(*MEASURES)}, synced_at
FROM watch_readings
WHERE user_key IS NOT NULL AND date IS NOT NULL AND regexp_full_match(trim(time, ' '), '{TIME_PATTERN}')"""

CLEAN_ENVIRONMENT = (
    f"SELECT * REPLACE ({nan_to_null_sql(*CONTEXT_COLUMNS)}) FROM daily_environment"
)

ATTACK_FLAG = """(coalesce(daily_night_symp, true) OR coalesce(daily_day_symp, true) OR coalesce(daily_limit_activity, true)
    OR coalesce(daily_relief_inhaler >= 2 AND NOT isnan(daily_relief_inhaler), false))::INTEGER"""

LAGS = ", ".join(
    f"lag(hr_mean, {k}) OVER w AS hr_mean_lag_{k}, lag(steps_sum, {k}) OVER w AS steps_lag_{k}"
    for k in (1, 2, 4)
)


def buckets_sql(readings_query: str, minutes: int = 15, further: str = "") -> str:
    """Return SQL that aggregates a query of timestamped readings into sensor buckets."""
    return f"""
SELECT user_key, time_bucket(to_minutes({minutes}), moment, TIMESTAMP '2020-01-01') AS datetime,
       avg(hr) AS hr_mean, coalesce(stddev_samp(hr), 0) AS hr_std, min(hr) AS hr_min, max(hr) AS hr_max,
       coalesce(sum(steps), 0) AS steps_sum, avg(steps) AS steps_mean, avg(intensity) AS intensity_mean {further}
FROM ({readings_query}) GROUP BY 1, 2 HAVING count(hr) > 0"""


def day_offset_sql(moment: str) -> str:
    """Return a SQL expression for the number of days from the study start date to a timestamp."""
    return f"({moment}::DATE - DATE '2020-01-01')::INTEGER"


def features_sql(buckets_query: str, date_expr: str = "dayofyear(datetime)") -> str:
    """Return SQL that builds the feature table from ``buckets_query``, joining environment data on ``date_expr``."""
    zero_filled_cols = ", ".join(
        f"coalesce({f.name}, 0)::{f.dataType.simpleString()} AS {f.name}"
        for f in FEATURES[2:]
    )
    return f"""
WITH joined AS (
    SELECT * FROM (SELECT *, {date_expr} AS date, hour(datetime) AS hour FROM ({buckets_query}))
    LEFT JOIN ({CLEAN_ENVIRONMENT}) USING (user_key, date)),
framed AS (
    SELECT *, {LAGS},
           avg(hr_mean) OVER (w ROWS 2 PRECEDING) AS hr_rolling_mean,
           stddev_samp(hr_mean) OVER (w ROWS 2 PRECEDING) AS hr_rolling_std,
           avg(steps_sum) OVER (w ROWS 2 PRECEDING) AS steps_rolling_mean,
           avg(hr_mean) OVER (PARTITION BY user_key) AS hr_user_mean,
           stddev_samp(hr_mean) OVER (PARTITION BY user_key) AS hr_user_std
    FROM joined WINDOW w AS (PARTITION BY user_key ORDER BY datetime, env_id)),
flagged AS (
    SELECT *, (hour BETWEEN 6 AND 17)::INTEGER AS is_day, (hour NOT BETWEEN 6 AND 17)::INTEGER AS is_night,
           (hr_mean - hr_user_mean) / (hr_user_std + 1e-5) AS hr_zscore,
           coalesce(hr_zscore > 1.3, false)::INTEGER AS event_attack,
           coalesce(hr_mean > hr_rolling_mean + hr_rolling_std + 1e-9 AND steps_sum + 1e-9 < steps_rolling_mean,
                    false)::INTEGER AS hr_anomaly
    FROM framed),
derived AS (
    SELECT *, hr_mean - hr_mean_lag_1 AS hr_diff, steps_sum - steps_lag_1 AS steps_diff,
           (hr_max > hr_mean + 10 + 1e-9)::INTEGER AS hr_spike, steps_sum / nullif(hr_mean + 1, 0) AS activity_level,
           hr_anomaly * is_night AS night_anomaly, hr_anomaly * is_day AS day_anomaly,
           sum(hr_anomaly) OVER (w ROWS 3 PRECEDING) AS anomaly_count_1h,
           sum(hr_anomaly) OVER (w ROWS 11 PRECEDING) AS anomaly_count_3h,
           hr_max - hr_min AS hr_range, hr_std / nullif(hr_mean + 1, 0) AS hr_cv,
           steps_sum / (hr_std + 1) AS steps_intensity,
           pm2_5 * hr_zscore AS pm25_hr, humidity * hr_zscore AS humidity_hr, temperature * hr_zscore AS temp_hr,
           max(event_attack) OVER (w ROWS 11 PRECEDING) AS event_attack_window
    FROM flagged WINDOW w AS (PARTITION BY user_key ORDER BY datetime, env_id))
SELECT user_key, datetime, {zero_filled_cols} FROM derived"""


BUCKETS = buckets_sql(TIMESTAMPED_READINGS)

BUCKETS_BY_WIDTH = " UNION ALL ".join(
    f"SELECT {minutes} AS width_minutes, * FROM ({buckets_sql(TIMESTAMPED_READINGS, minutes)})"
    for minutes in (5, 60, 360, 1440)
)

LABELS = f"SELECT entry_id, user_key, date, {ATTACK_FLAG} AS asthma_attack FROM daily_questionnaire"

MAX_DAILY_LABELS = f"""
SELECT user_key, date, max(asthma_attack) AS asthma_attack FROM ({LABELS})
WHERE user_key IS NOT NULL AND date IS NOT NULL GROUP BY user_key, date"""

FEATURE_TABLE = features_sql(BUCKETS)

LABELLED_TABLE = (
    f"SELECT * FROM ({FEATURE_TABLE}) JOIN ({LABELS}) USING (user_key, date)"
)

SAME_DAY_FEATURES = f"""
SELECT * REPLACE (coalesce(entry_id, 0) AS entry_id)
FROM ({features_sql(BUCKETS, day_offset_sql("datetime"))}) LEFT JOIN ({LABELS}) USING (user_key, date)"""

SAME_DAY_CONTEXT = f"""
SELECT user_key, datetime, coalesce(env_id, 0) AS env_id, date, {", ".join(CHANNELS + CONTEXT_COLUMNS)}, pollen
FROM (SELECT *, {day_offset_sql("datetime")} AS date FROM ({BUCKETS}))
LEFT JOIN ({CLEAN_ENVIRONMENT}) USING (user_key, date)"""
