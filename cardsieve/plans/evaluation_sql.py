"""DuckDB reference queries for the evaluation jobs."""

from cardsieve.plans.shared_sql import (
    EVENTS_CTE,
    F1_EXPR,
    HISTORY_CTE,
    PRECISION_RECALL_EXPR,
    confusion_counts_sql,
    count_where,
    safe_divide,
    scores,
)

_LIVE_AND_CHALLENGER_CTE = f"""{EVENTS_CTE},
{scores("forest", "events", "forest")}, {scores("challenger", "events", "challenger")},
compared AS (
    SELECT forest.transaction_id, forest.is_fraud,
           forest.fraud_prob AS live, challenger.fraud_prob AS shadow
    FROM forest JOIN challenger USING (msg_id))"""

EVALUATE_SAVED_MODELS = f"""
WITH RECURSIVE {HISTORY_CTE}, {scores("scored", "labelled", None)},
sizes AS (
    SELECT model_name, count(*)::INT AS feature_count
    FROM model_features JOIN saved_models USING (model_name)
    WHERE model_kind != 'margin' GROUP BY ALL),
counted AS (SELECT model_name, {confusion_counts_sql("fraud_prob >= 0.5")} FROM scored GROUP BY ALL)
SELECT *, {PRECISION_RECALL_EXPR}, {F1_EXPR},
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc_hard
FROM sizes JOIN counted USING (model_name)
"""

ROC_AUC = f"""
WITH RECURSIVE {HISTORY_CTE}, {scores("scored", "labelled", None)},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY fraud_prob)
              + (count(*) OVER (PARTITION BY model_name, fraud_prob) - 1) / 2 AS mean_rank
    FROM scored)
SELECT model_name, {count_where("is_fraud = 1")} AS frauds, count(*) - frauds AS non_frauds,
       (sum(mean_rank * is_fraud) - frauds * (frauds + 1) / 2) / nullif(frauds * non_frauds, 0)
           AS auc
FROM ranked GROUP BY model_name
"""

CLASSIFICATION_REPORT = f"""
WITH RECURSIVE {HISTORY_CTE}, {scores("scored", "labelled", "forest")},
counted AS (SELECT {confusion_counts_sql("fraud_prob >= 0.5")} FROM scored),
classes AS (
    SELECT report_row, {PRECISION_RECALL_EXPR}, {F1_EXPR}, tp + fn AS support
    FROM (SELECT '1' AS report_row, tp, fp, fn FROM counted
          UNION ALL SELECT '0', tn, fn, fp FROM counted))
SELECT * FROM classes
UNION ALL
SELECT 'accuracy', NULL, NULL, {safe_divide("tp + tn", "tp + fp + fn + tn")}, tp + fp + fn + tn
FROM counted
UNION ALL
SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT
FROM classes
"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {HISTORY_CTE}, {scores("scored", "labelled", "forest")},
counted AS (
    SELECT pct::INT AS threshold_pct, {confusion_counts_sql("fraud_prob >= pct / 100")}
    FROM scored, range(101) thresholds(pct) GROUP BY pct)
SELECT *, {PRECISION_RECALL_EXPR}, {safe_divide("fp", "fp + tn")} AS false_alarm_rate, {F1_EXPR},
       row_number() OVER (ORDER BY f1 DESC, threshold_pct DESC) = 1 AS is_best
FROM counted
"""

SCORE_CALIBRATION = f"""
WITH RECURSIVE {HISTORY_CTE}, {scores("scored", "labelled", None)}
SELECT model_name, len([k FOR k IN range(1, 10) IF fraud_prob >= k / 10])::INT AS tenth,
       count(*) AS row_count, avg(fraud_prob) AS mean_prob, avg(is_fraud) AS fraud_rate
FROM scored JOIN saved_models USING (model_name) WHERE model_kind != 'margin' GROUP BY ALL
"""

EVALUATE_ENSEMBLE = f"""
WITH RECURSIVE {EVENTS_CTE},
{scores("forest", "events", "forest")}, {scores("boosted", "events", "boosted")},
alone AS (FROM forest UNION ALL FROM boosted),
candidates AS (
    SELECT model_name, is_fraud, fraud_prob FROM alone
    UNION ALL SELECT 'average', is_fraud, avg(fraud_prob) FROM alone GROUP BY msg_id, is_fraud)
SELECT *, {PRECISION_RECALL_EXPR}, {F1_EXPR}
FROM (SELECT model_name, {confusion_counts_sql("fraud_prob >= 0.5")} FROM candidates GROUP BY ALL)
"""

SHADOW_AGREEMENT = f"""
WITH RECURSIVE {_LIVE_AND_CHALLENGER_CTE}
SELECT live_flag, shadow_flag, count(live) AS event_count, count(is_fraud) AS labelled,
       {count_where("is_fraud = 1")} AS frauds, avg(abs(live - shadow)) AS mean_abs_diff
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) flags(live_flag, shadow_flag)
LEFT JOIN compared ON live_flag = (live >= 0.5)::INT AND shadow_flag = (shadow >= 0.5)::INT
GROUP BY ALL
"""

AB_TEST_METRICS = f"""
WITH RECURSIVE {_LIVE_AND_CHALLENGER_CTE},
assigned AS (
    SELECT is_fraud, IF(('0x' || md5(transaction_id)[1])::INT >= 8, 'b', 'a') AS arm,
           IF(arm = 'a', live, shadow) >= 0.5 AS alert
    FROM compared)
SELECT *, {PRECISION_RECALL_EXPR}
FROM (SELECT arm, count(alert) AS event_count, {count_where("alert")} AS alert_count,
             {confusion_counts_sql("alert")}
      FROM (VALUES ('a'), ('b')) arms(arm) LEFT JOIN assigned USING (arm) GROUP BY arm)
"""
