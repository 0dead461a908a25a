"""DuckDB reference queries for the jobs in ``audits``, run against views of the raw tables."""

from sensorframe.plans.events_sql import HEART_RATE_EVENTS
from sensorframe.plans.features_sql import (
    ATTACK_FLAG,
    BUCKETS,
    CLEAN_ENVIRONMENT,
    FEATURE_TABLE,
    LABELLED_TABLE,
    MAX_DAILY_LABELS,
    day_offset_sql,
)
from sensorframe.plans.samples_sql import USER_WINDOW, COHORT
from sensorframe.plans.scores_sql import confusion_counts_sql, ratios_sql
from sensorframe.schemas import CHANNELS, CONTEXT_COLUMNS, FEATURES

CLASS_BALANCE = f"""
SELECT target, value, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY target) AS share,
       (row_number() OVER (PARTITION BY target ORDER BY count(*) DESC, value))::INTEGER AS frequency_rank
FROM (SELECT unnest(['event_attack', 'event_attack_window']) AS target,
             unnest([event_attack, event_attack_window]) AS value FROM ({FEATURE_TABLE})
      UNION ALL SELECT 'asthma_attack', asthma_attack FROM ({LABELLED_TABLE}))
GROUP BY target, value"""

JOIN_COVERAGE = f"""
SELECT user_key, count(*) AS n_buckets, count(*) FILTER (e = 0) AS n_no_environment,
       count(*) FILTER (q = 0) AS n_no_label, sum(greatest(e, 1))::BIGINT AS n_feature_rows,
       sum(greatest(e, 1) * q)::BIGINT AS n_labelled_rows
FROM (SELECT user_key,
             (SELECT count(*) FROM daily_environment d WHERE d.user_key = b.user_key AND d.date = b.day) AS e,
             (SELECT count(*) FROM daily_questionnaire d WHERE d.user_key = b.user_key AND d.date = b.day) AS q
      FROM (SELECT user_key, dayofyear(datetime) AS day FROM ({BUCKETS})) b)
GROUP BY user_key"""

DAY_KEY_SHIFT = f"""
WITH verdicts AS (SELECT *, if(asthma_attack = 1, 'attack', 'clear') AS verdict FROM ({MAX_DAILY_LABELS}))
SELECT coalesce(y.verdict, 'none') AS by_day_of_year, coalesce(o.verdict, 'none') AS by_offset,
       count(*) AS n_buckets, count(DISTINCT b.user_key) AS n_users
FROM ({BUCKETS}) b
LEFT JOIN verdicts y ON y.user_key = b.user_key AND y.date = dayofyear(datetime)
LEFT JOIN verdicts o ON o.user_key = b.user_key AND o.date = {day_offset_sql("datetime")}
GROUP BY 1, 2"""

MISSING_ANSWERS = f"""
SELECT user_key, count(*) AS n_entries,
       count(*) FILTER (daily_night_symp IS NULL OR daily_day_symp IS NULL
                        OR daily_limit_activity IS NULL) AS n_skipped,
       count(*) FILTER (daily_night_symp OR daily_day_symp OR daily_limit_activity
                        OR (daily_relief_inhaler >= 2 AND NOT isnan(daily_relief_inhaler))) AS n_attack_stated,
       sum({ATTACK_FLAG})::BIGINT AS n_attack_default,
       (n_attack_default - n_attack_stated) / nullif(n_attack_default, 0) AS assumed_share
FROM daily_questionnaire WHERE user_key IS NOT NULL GROUP BY user_key"""

PROXY_AGREEMENT = f"""
SELECT user_key, {confusion_counts_sql("flagged", "asthma_attack")}, {ratios_sql("sensitivity", "specificity")}
FROM (SELECT user_key, {day_offset_sql("datetime")} AS date, max(event_attack) = 1 AS flagged
      FROM ({HEART_RATE_EVENTS}) GROUP BY 1, 2)
JOIN ({MAX_DAILY_LABELS}) USING (user_key, date) GROUP BY user_key"""

EXPOSURE_LAGS = f"""
WITH days AS MATERIALIZED ({MAX_DAILY_LABELS}),
air AS MATERIALIZED (
    {CLEAN_ENVIRONMENT} QUALIFY row_number() OVER (PARTITION BY user_key, date ORDER BY env_id DESC) = 1)
""" + " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, {lag} AS lag_days,
               count({measure}) FILTER (asthma_attack = 1) AS n_attack,
               count({measure}) FILTER (asthma_attack = 0) AS n_other,
               avg({measure}) FILTER (asthma_attack = 1) AS mean_attack,
               avg({measure}) FILTER (asthma_attack = 0) AS mean_other
        FROM days JOIN air ON air.user_key = days.user_key AND air.date = days.date - {lag}"""
    for measure in CONTEXT_COLUMNS
    for lag in (0, 1, 2, 4)
)

SAMPLE_GAPS = f"""{COHORT},
covered AS (
    SELECT user_key, split, list(datetime) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 FOLLOWING) AS moments
    FROM scaled {USER_WINDOW}),
paced AS (
    SELECT *, [date_diff('minute', moments[i], moments[i + 1]) FOR i IN range(1, 22)] AS pauses
    FROM covered WHERE len(moments) = 22)
SELECT user_key, split, count(*) AS n_samples, count(*) FILTER (list_max(pauses) > 15) AS n_with_gap,
       count(*) FILTER (list_min(pauses) = 0) AS n_with_repeat,
       count(*) FILTER (list_min(pauses) = 15 AND list_max(pauses) = 15) AS n_unbroken,
       max(list_sum(pauses))::BIGINT AS max_span_minutes
FROM paced GROUP BY user_key, split"""

HISTORY_BASELINE = f"""{COHORT}
SELECT split, {confusion_counts_sql("seen = 1")}, {ratios_sql("accuracy", "recall", "f1")}
FROM (SELECT split, max(event_attack) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS seen,
             lead(event_attack_window) OVER w AS y
      FROM scaled {USER_WINDOW} QUALIFY row_number() OVER w > 20 AND y IS NOT NULL)
GROUP BY split"""

FEATURE_DRIFT = COHORT + " UNION ALL ".join(
    f""" SELECT split, '{name}' AS column_name, count(*) AS n_rows, avg({name}) AS scaled_mean,
                stddev_pop({name}) AS scaled_std, count(*) FILTER (abs({name}) > 3) AS n_outliers
         FROM scaled WHERE split <> 'train' GROUP BY split"""
    for name in CHANNELS + CONTEXT_COLUMNS
)

FEATURE_CORRELATIONS = f"WITH labelled AS MATERIALIZED ({LABELLED_TABLE}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, '{target}' AS target, count(*) AS n_rows,
               CASE WHEN min({name}) < max({name}) AND min({target}) < max({target})
                    THEN corr({name}, {target}) END AS correlation
        FROM labelled"""
    for name in FEATURES.names
    if name not in ("user_key", "datetime", "env_id", "date", "event_attack_window")
    for target in ("event_attack_window", "asthma_attack")
)
