"""DuckDB SQL equivalent of the manifest returned by ``study``, run against views of the raw tables."""

from sensorframe.plans.features_sql import (
    BUCKETS,
    FEATURE_TABLE,
    LABELLED_TABLE,
    LABELS,
)
from sensorframe.plans.ingest_sql import COMBINED_READINGS
from sensorframe.plans.samples_sql import SAMPLES

_SCORED_SAMPLES = """SELECT * FROM samples
    WHERE split = 'test' AND (SELECT count(DISTINCT y) FROM samples WHERE split = 'train') = 2"""

_STAGES = [
    ("readings", "SELECT * FROM watch_readings", "NULL"),
    ("buckets", BUCKETS, "NULL"),
    ("features", FEATURE_TABLE, "count(*) FILTER (event_attack_window = 1)"),
    ("labels", LABELS, "count(*) FILTER (asthma_attack = 1)"),
    ("labelled", LABELLED_TABLE, "count(*) FILTER (asthma_attack = 1)"),
    ("samples", "SELECT * FROM samples", "count(*) FILTER (y = 1)"),
    *[
        (model, _SCORED_SAMPLES, "count(*) FILTER (y = 1)")
        for model in ("forest", "boosted", "network")
    ],
]

# The watch_readings CTE shadows the raw table, so all subsequent queries read the combined exports instead.
STAGE_MANIFEST = f"""
WITH watch_readings AS MATERIALIZED (SELECT *, NULL AS synced_at FROM ({COMBINED_READINGS})),
samples AS MATERIALIZED (SELECT user_key, split, y FROM ({SAMPLES}))
""" + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT user_key) AS n_users,
               ({positive_count_expr})::BIGINT AS n_positive FROM ({source_sql})"""
    for stage, source_sql, positive_count_expr in _STAGES
)
