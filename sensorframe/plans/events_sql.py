"""DuckDB reference queries for the jobs in ``events``, run against views of the raw tables."""

from sensorframe.plans.features_sql import BUCKETS, day_offset_sql

USER_WINDOW = "WINDOW w AS (PARTITION BY user_key ORDER BY datetime)"

BASELINES = f"""
SELECT *, avg(hr_mean) OVER (PARTITION BY user_key) AS hr_user_mean,
       stddev_samp(hr_mean) OVER (PARTITION BY user_key) AS hr_user_std
FROM ({BUCKETS})"""

ZSCORES = f"SELECT *, (hr_mean - hr_user_mean) / (hr_user_std + 1e-5) AS hr_zscore FROM ({BASELINES})"

ANOMALIES = f"""
SELECT *, avg(hr_mean) OVER (w ROWS 2 PRECEDING) + stddev_samp(hr_mean) OVER (w ROWS 2 PRECEDING) AS hr_limit,
       coalesce(hr_mean > hr_limit + 1e-9 AND steps_sum + 1e-9 < avg(steps_sum) OVER (w ROWS 2 PRECEDING),
                false)::INTEGER AS hr_anomaly,
       (hour(datetime) NOT BETWEEN 6 AND 17)::INTEGER AS is_night
FROM ({BUCKETS}) {USER_WINDOW}"""

_EVENT_FLAGS = """hr_zscore, coalesce(hr_zscore > 1.3, false)::INTEGER AS event_attack,
    max(event_attack) OVER (w ROWS 11 PRECEDING) AS event_attack_window"""

HEART_RATE_EVENTS = (
    f"SELECT user_key, datetime, hr_mean, {_EVENT_FLAGS} FROM ({ZSCORES}) {USER_WINDOW}"
)

POINT_IN_TIME_EVENTS = f"""
SELECT user_key, datetime, baseline_mean, baseline_std, {_EVENT_FLAGS}
FROM (SELECT *, avg(hr_mean) OVER w AS baseline_mean, stddev_samp(hr_mean) OVER w AS baseline_std,
             CASE WHEN min(hr_mean) OVER w = max(hr_mean) OVER w THEN 0 * baseline_std
                  ELSE (hr_mean - baseline_mean) / (baseline_std + 1e-5) END AS hr_zscore
      FROM ({BUCKETS}) {USER_WINDOW})
{USER_WINDOW}"""

EPISODES = f"""
SELECT user_key, min(datetime) AS first_bucket, max(datetime) AS last_bucket, count(*) AS n_buckets,
       sum(event_attack)::BIGINT AS n_events, max(hr_mean) AS peak_hr, max(hr_zscore) AS peak_zscore
FROM (SELECT *, row_number() OVER w
                - row_number() OVER (PARTITION BY user_key, event_attack_window ORDER BY datetime) AS island
      FROM ({HEART_RATE_EVENTS}) {USER_WINDOW})
WHERE event_attack_window = 1 GROUP BY user_key, island"""

THRESHOLD_SWEEP = f"WITH scored AS MATERIALIZED ({ZSCORES}) " + " UNION ALL ".join(
    f"""SELECT {threshold} AS cut_tenths, {window_size} AS window_rows, count(*) FILTER (hit) AS n_events,
               count(*) FILTER (positive) AS n_positive, count(DISTINCT user_key) FILTER (hit) AS n_users,
               avg(positive::INTEGER) AS positive_rate
        FROM (SELECT user_key, coalesce(hr_zscore > {threshold} / 10, false) AS hit,
                     bool_or(hit) OVER (w ROWS {window_size - 1} PRECEDING) AS positive
              FROM scored {USER_WINDOW})"""
    for threshold in (10, 13, 16, 20)
    for window_size in (4, 12, 24)
)

DAILY_SUMMARY = f"""
SELECT user_key, {day_offset_sql("datetime")} AS date, count(*) AS n_buckets, avg(a.hr_mean) AS hr_mean,
       max(a.hr_max) AS hr_max, sum(steps_sum) AS steps_sum,
       count(*) FILTER (a.hr_max > a.hr_mean + 10 + 1e-9) AS n_spikes,
       count(*) FILTER (hr_anomaly = 1 AND is_night = 0) AS n_day_anomalies,
       count(*) FILTER (hr_anomaly = 1 AND is_night = 1) AS n_night_anomalies
FROM ({ANOMALIES}) a GROUP BY 1, 2"""

HOURLY_PROFILE = f"""
SELECT hour, is_night, sum(n)::BIGINT AS n_buckets, count(*) AS n_users, avg(hr) AS hr_mean, avg(steps) AS steps_sum,
       avg(rate) AS anomaly_rate
FROM (SELECT user_key, hour(datetime)::INTEGER AS hour, is_night, count(*) AS n, avg(hr_mean) AS hr,
             avg(steps_sum) AS steps, avg(hr_anomaly) AS rate
      FROM ({ANOMALIES}) GROUP BY 1, 2, 3)
GROUP BY hour, is_night"""

TIME_WINDOW_COUNTS = f"""
SELECT user_key, datetime, hr_anomaly,
       (sum(hr_anomaly) OVER (w ROWS 3 PRECEDING))::INTEGER AS count_4_rows,
       (sum(hr_anomaly) OVER (w ROWS 11 PRECEDING))::INTEGER AS count_12_rows,
       (sum(hr_anomaly) OVER (w RANGE INTERVAL 45 MINUTES PRECEDING))::INTEGER AS count_1h,
       (sum(hr_anomaly) OVER (w RANGE INTERVAL 165 MINUTES PRECEDING))::INTEGER AS count_3h
FROM ({ANOMALIES}) {USER_WINDOW}"""
