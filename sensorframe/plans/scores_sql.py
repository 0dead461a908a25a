"""DuckDB SQL equivalents of the jobs in ``scores``, run against views of the raw tables."""

IS_VALID_SCORE = (
    "coalesce(y IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score), false)"
)
VALID_SCORES = f"SELECT * FROM model_scores WHERE {IS_VALID_SCORE}"
_VALID_TEST_SCORES = f"{VALID_SCORES} AND split = 'test'"

_RATIOS = {
    "accuracy": "(tp + tn) / (tn + fp + fn + tp)",
    "precision": "coalesce(tp / nullif(tp + fp, 0), 0)",
    "recall": "coalesce(tp / nullif(tp + fn, 0), 0)",
    "f1": "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)",
    "sensitivity": "tp / nullif(tp + fn, 0)",
    "specificity": "tn / nullif(tn + fp, 0)",
}


def confusion_counts_sql(prediction_expr: str, label_column: str = "y") -> str:
    """Build a SELECT list of the four confusion matrix counts."""
    return f"""count(*) FILTER (NOT ({prediction_expr}) AND {label_column} = 0) AS tn,
        count(*) FILTER (({prediction_expr}) AND {label_column} = 0) AS fp,
        count(*) FILTER (NOT ({prediction_expr}) AND {label_column} = 1) AS fn,
        count(*) FILTER (({prediction_expr}) AND {label_column} = 1) AS tp"""


def ratios_sql(*metric_names: str) -> str:
    """Build a SELECT list that computes the given metrics from the confusion matrix counts."""
    return ", ".join(f'{_RATIOS[name]} AS "{name}"' for name in metric_names)


def _roc_auc_sql(source_sql: str, group_by: str) -> str:
    """Build a query that computes ROC AUC per group using the rank-sum identity."""
    return f"""
SELECT {group_by}, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
       (sum(midrank * y) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS midrank FROM ({source_sql}))
GROUP BY {group_by}"""


METRICS = f"SELECT model, split, {confusion_counts_sql('score > 0.5')}, {ratios_sql(*_RATIOS)} FROM ({VALID_SCORES}) GROUP BY model, split"

ROC_AUC = _roc_auc_sql(VALID_SCORES, "model, split")

ROC_POINTS = f"""
WITH points AS (
    SELECT DISTINCT model, split, dense_rank() OVER w AS point_no, score AS threshold,
           sum(1 - y) OVER w / nullif(sum(1 - y) OVER whole, 0) AS fpr,
           sum(y) OVER w / nullif(sum(y) OVER whole, 0) AS tpr
    FROM ({VALID_SCORES})
    WINDOW whole AS (PARTITION BY model, split), w AS (PARTITION BY model, split ORDER BY score DESC)
    QUALIFY fpr IS NOT NULL AND tpr IS NOT NULL)
SELECT * FROM points UNION ALL SELECT DISTINCT model, split, 0, NULL, 0, 0 FROM points"""

CURVES = f"""
SELECT model, split, threshold_pct, {confusion_counts_sql("score > threshold_pct / 100")}, {ratios_sql(*_RATIOS)}
FROM (SELECT *, unnest(range(10, 86))::INTEGER AS threshold_pct FROM ({VALID_SCORES}))
GROUP BY model, split, threshold_pct"""

BEST_THRESHOLDS = f"""
WITH curves AS MATERIALIZED (SELECT * FROM ({CURVES}) WHERE split = 'val')
SELECT model, metric, CASE WHEN best_value > 0 THEN threshold_pct / 100 ELSE 0.5 END AS threshold, best_value
FROM (SELECT model, 'f1' AS metric, threshold_pct, f1 AS best_value FROM curves
      WHERE threshold_pct BETWEEN 30 AND 65 AND threshold_pct % 5 = 0
      UNION ALL
      SELECT model, 'accuracy', threshold_pct, accuracy FROM curves
      WHERE threshold_pct BETWEEN 30 AND 78 AND threshold_pct % 2 = 0)
QUALIFY row_number() OVER (PARTITION BY model, metric ORDER BY best_value DESC, threshold_pct) = 1"""

TUNED_REPORT = f"""
WITH tuned AS (SELECT * FROM ({BEST_THRESHOLDS}) WHERE (metric = 'accuracy') = (model = 'network'))
SELECT m.*, auc
FROM (SELECT model, split, threshold, {confusion_counts_sql("score > threshold")},
             {ratios_sql("accuracy", "precision", "recall", "f1", "specificity")}
      FROM (SELECT s.*, coalesce(threshold, 0.5) AS threshold FROM ({VALID_SCORES}) s LEFT JOIN tuned USING (model))
      GROUP BY model, split, threshold) m
JOIN ({ROC_AUC}) USING (model, split)"""

EARLY_WARNINGS = f"""
WITH points AS (
    SELECT model, split, threshold, user_key, anchor_ts, max(y) = 1 AS sick, max(score) > threshold AS warned
    FROM ({VALID_SCORES}) JOIN (SELECT DISTINCT model, threshold FROM ({TUNED_REPORT})) USING (model)
    GROUP BY model, split, threshold, user_key, anchor_ts),
edges AS (
    SELECT *, coalesce(anchor_ts - lag(anchor_ts) OVER w <= INTERVAL 15 MINUTE, false) AS follows,
           sick AND NOT (follows AND lag(sick) OVER w) AS falls_sick,
           warned AND NOT (follows AND lag(warned) OVER w) AS rings
    FROM points WINDOW w AS (PARTITION BY model, split, user_key ORDER BY anchor_ts)),
runs AS (
    SELECT *, CASE WHEN sick THEN max(CASE WHEN falls_sick THEN anchor_ts END) OVER w END AS sick_since,
           CASE WHEN warned THEN max(CASE WHEN rings THEN anchor_ts END) OVER w END AS warned_since
    FROM edges WINDOW w AS (PARTITION BY model, split, user_key ORDER BY anchor_ts)),
judged AS (
    SELECT *, rings AND NOT bool_or(sick) OVER (PARTITION BY model, split, user_key, warned_since) AS is_false,
           min(warned_since) OVER (PARTITION BY model, split, user_key, sick_since) AS first_warning,
           CASE WHEN falls_sick THEN epoch(sick_since - first_warning) / 60 END AS lead_minutes
    FROM runs)
SELECT model, split, threshold, count(*) FILTER (falls_sick) AS n_episodes, count(*) FILTER (rings) AS n_alarms,
       count(lead_minutes) AS n_caught, count(*) FILTER (lead_minutes > 0) AS n_early,
       avg(lead_minutes) AS mean_lead_minutes, count(*) FILTER (is_false) AS n_false_alarms,
       n_false_alarms / count(DISTINCT (user_key, anchor_ts::DATE)) AS false_alarms_per_day
FROM judged GROUP BY model, split, threshold"""

F1_CURVE = f"""
SELECT model, threshold_pct, tp + fp AS n_predicted, "precision", recall, f1
FROM ({CURVES}) WHERE split = 'test' AND threshold_pct % 5 = 0"""

LOG_LOSSES = f"""
WITH odds AS (
    SELECT model, nullif(sum(1 - y), 0) / nullif(sum(y), 0) AS odds
    FROM ({VALID_SCORES}) WHERE split = 'train' GROUP BY model)
SELECT model, split, count(*) AS n_rows, pos_weight, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss,
       avg(-(pos_weight * y * ln(p) + (1 - y) * ln(1 - p))) AS weighted_loss
FROM (SELECT *, coalesce(odds.odds, 1) AS pos_weight, least(greatest(score, 1e-15), 1 - 1e-15) AS p
      FROM ({VALID_SCORES}) LEFT JOIN odds USING (model))
GROUP BY model, split, pos_weight"""

MODEL_COMPARISON = f"""
WITH sized AS (
    SELECT model, coalesce(n_positive + n_negative, 0) AS n_test, auc AS area
    FROM (SELECT model FROM model_scores UNION SELECT unnest(['network', 'forest', 'boosted']))
    LEFT JOIN ({_roc_auc_sql(_VALID_TEST_SCORES, "model")}) USING (model)),
judged AS (
    SELECT model, n_test,
           CASE WHEN n_test = 0 THEN 'absent'
                WHEN n_test <> (SELECT n_test FROM sized WHERE model = 'network') THEN 'mismatch'
                ELSE 'compared' END AS status,
           CASE WHEN n_test = (SELECT n_test FROM sized WHERE model = 'network') THEN area END AS auc
    FROM sized)
SELECT *, CASE WHEN auc IS NOT NULL THEN rank() OVER (ORDER BY auc DESC NULLS LAST) END::INTEGER AS auc_rank
FROM judged"""

USER_METRICS = f"""
SELECT m.*, auc
FROM (SELECT model, user_key, {confusion_counts_sql("score > 0.5")}, {ratios_sql("sensitivity", "specificity")}
      FROM ({_VALID_TEST_SCORES}) GROUP BY model, user_key) m
JOIN ({_roc_auc_sql(_VALID_TEST_SCORES, "model, user_key")}) USING (model, user_key)"""

PAIRED_ERRORS = f"""
WITH verdicts AS (
    SELECT model, user_key, anchor_ts, y, (max(score) > 0.5) = (y = 1) AS ok FROM ({_VALID_TEST_SCORES}) GROUP BY 1, 2, 3, 4)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_shared, count(*) FILTER (a.ok AND b.ok) AS both_right,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right, count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right,
       count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
FROM verdicts a JOIN verdicts b USING (user_key, anchor_ts, y) WHERE a.model < b.model GROUP BY 1, 2"""

REPLACED_SCORES = f"""
SELECT model, user_key, anchor_ts, y, score FROM model_scores
WHERE split = 'test' AND (model <> 'forest_small' OR {IS_VALID_SCORE})"""
