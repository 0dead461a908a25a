"""DuckDB reference queries for the ``samples`` jobs, run against views of the raw tables."""

from sensorframe.plans.features_sql import BUCKETS, FEATURE_TABLE, MAX_DAILY_LABELS
from sensorframe.schemas import CHANNELS, CONTEXT_COLUMNS

USER_WINDOW = "WINDOW w AS (PARTITION BY user_key ORDER BY datetime, env_id)"
_INPUT_COLUMNS = CHANNELS + CONTEXT_COLUMNS


def splits_sql(source_query: str) -> str:
    """Build a query that deterministically shuffles the users in ``source_query`` and splits them 70/15/15."""
    return f"""
SELECT user_key, position,
       CASE WHEN position <= floor(n * 0.7::DOUBLE) THEN 'train'
            WHEN position <= floor(n * 0.85::DOUBLE) THEN 'val' ELSE 'test' END AS split
FROM (SELECT user_key, row_number() OVER (ORDER BY md5('42:' || user_key), user_key) AS position,
             (count(*) OVER ())::DOUBLE AS n
      FROM (SELECT DISTINCT user_key FROM ({source_query}) WHERE user_key IS NOT NULL))"""


def _clean_assignment_sql(table: str) -> str:
    return f"""SELECT DISTINCT user_key, split FROM {table}
               WHERE user_key IS NOT NULL AND split IN ('train', 'val', 'test')"""


def split_overlap_sql(table: str) -> str:
    """Build a query that counts the users shared by each pair of splits in ``table``."""
    return f"""
WITH given AS ({_clean_assignment_sql(table)})
SELECT split_a, split_b, (SELECT count(*) FROM given WHERE split = split_a) AS n_users_a,
       (SELECT count(*) FROM given WHERE split = split_b) AS n_users_b,
       (SELECT count(*) FROM given a JOIN given b USING (user_key)
        WHERE a.split = split_a AND b.split = split_b) AS n_shared
FROM (VALUES ('train', 'val'), ('train', 'test'), ('val', 'test')) pairs(split_a, split_b)"""


USER_SPLITS = splits_sql(BUCKETS)

SPLIT_OVERLAP = split_overlap_sql("user_splits")

CUSTOM_SPLIT_BUCKETS = f"SELECT split, b.* FROM ({BUCKETS}) b JOIN ({_clean_assignment_sql('user_splits')}) USING (user_key)"

_STATISTICS = ", ".join(
    f"avg({c}) AS {c}_mean_, CASE WHEN min({c}) = max({c}) THEN 1 ELSE stddev_pop({c}) END AS {c}_scale_"
    for c in _INPUT_COLUMNS
)
_SCALED = ", ".join(f"({c} - {c}_mean_) / {c}_scale_ AS {c}" for c in _INPUT_COLUMNS)

# CTEs for the feature rows with their split, the train statistics (at most one row), and the scaled rows.
COHORT = f"""
WITH cohort AS MATERIALIZED (SELECT * FROM ({FEATURE_TABLE}) JOIN ({USER_SPLITS}) USING (user_key)),
fitted AS MATERIALIZED (
    SELECT count(*) AS n_fitted, {_STATISTICS} FROM cohort WHERE split = 'train' HAVING count(*) > 0),
scaled AS MATERIALIZED (SELECT * REPLACE ({_SCALED}) FROM cohort, fitted)"""

SCALERS = COHORT + " UNION ALL ".join(
    f""" SELECT '{c}' AS column_name, '{"time" if c in CHANNELS else "env"}' AS scaler, n_fitted AS n_rows,
                {c}_mean_ AS mean, {c}_scale_ AS scale FROM fitted"""
    for c in _INPUT_COLUMNS
)


def samples_sql(from_clause: str) -> str:
    """Build a query for sliding-window samples and their target dates from the cohort CTEs in ``from_clause``."""
    return f"""{COHORT}
SELECT user_key, row_number() OVER w AS anchor_no, datetime AS anchor_ts, split,
       list([{", ".join(CHANNELS)}]) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS x_time,
       [{", ".join(CONTEXT_COLUMNS)}] AS x_env, lead(event_attack_window) OVER w AS y, lead(date) OVER w AS target_date
FROM {from_clause} {USER_WINDOW} QUALIFY anchor_no > 20 AND y IS NOT NULL"""


_DATED_SAMPLES = samples_sql("scaled")

SAMPLES = f"SELECT * EXCLUDE (target_date) FROM ({_DATED_SAMPLES})"

SYMPTOM_SAMPLES = f"""
SELECT s.user_key, anchor_no, anchor_ts, split, x_time, x_env, asthma_attack AS y
FROM ({_DATED_SAMPLES}) s JOIN ({MAX_DAILY_LABELS}) l ON l.user_key = s.user_key AND l.date = s.target_date"""

FLAT_SAMPLES = f"SELECT user_key, anchor_no, split, flatten(x_time) || x_env AS features, y FROM ({SAMPLES})"

SPLIT_SUMMARY = f"""
SELECT split, coalesce(n_users, 0) AS n_users, coalesce(n_rows, 0) AS n_rows, coalesce(n_samples, 0) AS n_samples,
       positive_rate, n_steps, n_channels, n_context
FROM (VALUES ('train'), ('val'), ('test')) splits(split)
LEFT JOIN ({COHORT} SELECT split, count(DISTINCT user_key) AS n_users, count(*) AS n_rows FROM cohort GROUP BY split)
    USING (split)
LEFT JOIN (SELECT split, count(*) AS n_samples, avg(y) AS positive_rate, max(len(x_time))::INTEGER AS n_steps,
                  max(len(x_time[1]))::INTEGER AS n_channels, max(len(x_env))::INTEGER AS n_context
           FROM ({SAMPLES}) GROUP BY split) USING (split)"""

CLASS_WEIGHTS = f"""
SELECT y, n_samples, total / (2 * n_samples) AS balanced_weight, 1 / (n_samples + 1e-6) AS sampler_weight,
       CASE WHEN y = 1 THEN (total - n_samples) / (n_samples + 1e-6) ELSE 1 END AS boosting_weight,
       CASE WHEN y = 1 THEN (total - n_samples) / n_samples ELSE 1 END AS loss_weight
FROM (SELECT y, count(*) AS n_samples, sum(count(*)) OVER () AS total
      FROM ({SAMPLES}) WHERE split = 'train' GROUP BY y)"""
