"""DuckDB reference queries for the scoring jobs."""

from cardsieve.plans.shared_sql import (
    EVENTS_CTE,
    FLAGGED_EXPR,
    BATCHED_MESSAGES_CTE,
    HISTORY_CTE,
    RISK_LEVEL_EXPR,
    RUN_TIME_EXPR,
    count_where,
    scores,
)

SCORE_HISTORY_BATCH = f"""
WITH RECURSIVE {HISTORY_CTE}, {scores("scored", "history", "forest")}
SELECT row_id, fraud_prob, {FLAGGED_EXPR} AS flagged, {RISK_LEVEL_EXPR} AS risk_level, {RUN_TIME_EXPR} AS scored_at
FROM scored
"""

EXPLAIN_ALERTS = f"""
WITH RECURSIVE {EVENTS_CTE}, {scores("scored", "events", "forest")},
variants AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, msg_id, transaction_id, fraud_prob AS alert_prob,
           feature_no, feature_name AS left_out
    FROM scored JOIN model_features USING (model_name) WHERE fraud_prob >= 0.5),
variants_values AS (
    SELECT v.row_key, feature_name, value
    FROM variants v JOIN events_values e ON e.row_key = msg_id AND feature_name != left_out),
{scores("rescored", "variants", "forest")}
SELECT msg_id,
       row_number() OVER (PARTITION BY msg_id ORDER BY round(r.fraud_prob, 9), feature_no)
           AS reason_rank,
       transaction_id, alert_prob AS fraud_prob, left_out AS feature_name, value AS feature_value,
       r.fraud_prob AS prob_without
FROM rescored r LEFT JOIN events_values e ON e.row_key = msg_id AND e.feature_name = left_out
QUALIFY reason_rank <= 3
"""

SCORE_LOGISTIC = f"""
WITH RECURSIVE {EVENTS_CTE}, {scores("scored", "events", "logistic")}
SELECT msg_id, transaction_id, margin AS log_odds, fraud_prob, {FLAGGED_EXPR} AS flagged FROM scored
"""

SCORE_ENSEMBLE_MEAN = f"""
WITH RECURSIVE {EVENTS_CTE},
{scores("forest", "events", "forest")}, {scores("boosted", "events", "boosted")}
SELECT *, {FLAGGED_EXPR} AS flagged, {RISK_LEVEL_EXPR} AS risk_level
FROM (SELECT msg_id, forest.transaction_id, forest.fraud_prob AS forest_prob,
             boosted.fraud_prob AS boosted_prob, (forest_prob + boosted_prob) / 2 AS fraud_prob
      FROM forest JOIN boosted USING (msg_id))
"""

SCORE_MINMAX_FALLBACK = f"""
WITH RECURSIVE {EVENTS_CTE}, {BATCHED_MESSAGES_CTE}, {scores("scored", "events", "booster")}
SELECT *, {FLAGGED_EXPR} AS flagged
FROM (SELECT msg_id, batch_id, margin AS raw_score,
             (margin - min(margin) OVER batch)
                 / (max(margin) OVER batch - min(margin) OVER batch + 1e-9) AS fraud_prob
      FROM scored JOIN held USING (msg_id) WINDOW batch AS (PARTITION BY batch_id))
"""

ALIGN_MODEL_FEATURES = f"""
WITH {EVENTS_CTE}
SELECT msg_id, list(coalesce(value, fill_value) ORDER BY feature_no) AS features,
       ({count_where("v.row_key IS NULL")})::INT AS absent_count,
       ({count_where("value IS NULL")})::INT AS filled_count
FROM events e CROSS JOIN (FROM model_features WHERE model_name = 'challenger') f
LEFT JOIN events_values v ON v.row_key = e.row_key AND v.feature_name = f.feature_name
GROUP BY msg_id
"""

RISK_LEVEL_DAILY = f"""
WITH RECURSIVE {EVENTS_CTE}, {scores("scored", "events", "forest")}
SELECT sent_at::DATE AS sent_day, {RISK_LEVEL_EXPR} AS risk_level, count(*) AS event_count,
       count(is_fraud) AS labelled, {count_where("is_fraud = 1")} AS frauds,
       coalesce(sum(amount), 0) AS amount_sum, avg(fraud_prob) AS mean_prob
FROM scored GROUP BY ALL
"""

BATCH_STATS = f"""
WITH RECURSIVE {EVENTS_CTE}, {BATCHED_MESSAGES_CTE}, {scores("scored", "events", "forest")}
SELECT batch_id, count(*) AS total, {count_where("fraud_prob >= 0.5")} AS fraud,
       total - fraud AS clean, avg(fraud_prob) AS mean_prob, max(fraud_prob) AS max_prob
FROM scored JOIN held USING (msg_id) GROUP BY batch_id
"""
