"""DuckDB reference queries for the decision store jobs."""

from cardsieve.plans.shared_sql import (
    DOCUMENTS_CTE,
    EVENTS_CTE,
    BATCHED_MESSAGES_CTE,
    PRECISION_RECALL_EXPR,
    RUN_TIME_EXPR,
    STORE_EXPR,
    confusion_counts_sql,
    count_where,
    scores,
)

STORE_TODAY_COUNTS = f"""
WITH {DOCUMENTS_CTE}
SELECT store, since, {count_where("scored_at >= since")} AS today_count,
       count(doc_id) AS total_count
FROM (VALUES ('alerts'), ('clean')) stores(store) LEFT JOIN stored USING (store),
     (SELECT max(scored_at)::DATE::TIMESTAMP AS since FROM stored)
GROUP BY ALL
"""

STORE_RUNNING_COUNTS = f"""
WITH {DOCUMENTS_CTE}
SELECT *, (sum(alerts_added) OVER today)::BIGINT AS alerts_today,
       (sum(clean_added) OVER today)::BIGINT AS clean_today
FROM (SELECT scored_at, {count_where("store = 'alerts'")} AS alerts_added,
             {count_where("store = 'clean'")} AS clean_added FROM stored GROUP BY ALL)
WINDOW today AS (PARTITION BY scored_at::DATE ORDER BY scored_at)
"""

STORE_MERGE_LATEST = f"""
WITH {DOCUMENTS_CTE}
SELECT * FROM latest JOIN (
    SELECT transaction_id, count(*) AS copies, count(DISTINCT store) = 2 AS in_both
    FROM stored GROUP BY ALL) USING (transaction_id)
UNION ALL SELECT *, 1, false FROM stored WHERE transaction_id IS NULL
"""

STORE_UPSERT_RESCORED = f"""
WITH RECURSIVE {DOCUMENTS_CTE}, {EVENTS_CTE}, {scores("scored", "events", "forest")},
rescored AS (
    SELECT transaction_id, fraud_prob, {STORE_EXPR} AS store, {RUN_TIME_EXPR} AS scored_at
    FROM scored WHERE transaction_id IS NOT NULL
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY transaction_id))
SELECT transaction_id, coalesce(r.fraud_prob, l.fraud_prob) AS fraud_prob,
       coalesce(r.store, l.store) AS store, coalesce(r.scored_at, l.scored_at) AS scored_at,
       CASE WHEN l.store IS NULL THEN 'inserted' WHEN r.store IS NULL THEN 'kept'
            WHEN r.store = l.store THEN 'updated' ELSE 'moved' END AS outcome,
       l.fraud_prob AS old_prob
FROM latest l FULL JOIN rescored r USING (transaction_id)
"""

STORE_CHANGE_THRESHOLD = f"""
WITH {DOCUMENTS_CTE}
SELECT * REPLACE ({STORE_EXPR} AS store), stored.store != {STORE_EXPR} AS moved FROM stored
"""

STORE_RECONCILE = f"""
WITH {DOCUMENTS_CTE}, {EVENTS_CTE}, {BATCHED_MESSAGES_CTE},
sent AS (
    SELECT transaction_id, count(*) AS times FROM events JOIN held USING (msg_id)
    WHERE committed_at IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT transaction_id, coalesce(max(times), 0) AS consumed,
           {count_where("store = 'alerts'")} AS alert_docs,
           {count_where("store = 'clean'")} AS clean_docs
    FROM sent FULL JOIN stored USING (transaction_id) GROUP BY ALL)
SELECT *, CASE WHEN consumed = 0 AND alert_docs + clean_docs > 0 THEN 'orphan'
               WHEN alert_docs + clean_docs < consumed THEN 'lost'
               WHEN alert_docs + clean_docs > consumed THEN 'duplicated'
               WHEN least(alert_docs, clean_docs) > 0 THEN 'conflict' END AS finding
FROM counted WHERE transaction_id IS NOT NULL AND finding IS NOT NULL
"""

STORED_DECISION_PERFORMANCE = f"""
WITH {DOCUMENTS_CTE}, {EVENTS_CTE},
last_labels AS (
    SELECT transaction_id, max_by(is_fraud, msg_id) AS is_fraud FROM events
    WHERE events.is_fraud IS NOT NULL GROUP BY ALL)
SELECT *, {PRECISION_RECALL_EXPR}
FROM (SELECT scored_at::DATE AS scored_day, {confusion_counts_sql("store = 'alerts'")},
             {count_where("is_fraud IS NULL")} AS unlabelled
      FROM latest LEFT JOIN last_labels USING (transaction_id) GROUP BY ALL)
"""

ALERT_TRIAGE_QUEUE = f"""
WITH {EVENTS_CTE},
ordered AS (
    SELECT *, scored_at::DATE AS scored_day,
           row_number() OVER (ORDER BY fraud_prob DESC, scored_at, doc_id) AS place
    FROM fraud_alerts WHERE transaction_id IS NOT NULL),
firsts AS (FROM ordered QUALIFY place = min(place) OVER (PARTITION BY scored_day, transaction_id)),
last_events AS (FROM events QUALIFY msg_id = max(msg_id) OVER (PARTITION BY transaction_id))
SELECT scored_day, row_number() OVER (PARTITION BY scored_day ORDER BY place)::INT AS queue_rank,
       doc_id, transaction_id, fraud_prob, amount
FROM firsts LEFT JOIN last_events USING (transaction_id) QUALIFY queue_rank <= 10
"""

ALERTS_FOLDER_APPEND = f"""
WITH RECURSIVE {EVENTS_CTE}, {BATCHED_MESSAGES_CTE}, {scores("scored", "events", "forest")}
SELECT msg_id, batch_id, transaction_id, fraud_prob, 1 AS flagged, scored_at
FROM scored JOIN held USING (msg_id)
JOIN (SELECT batch_id, min(started_at) AS scored_at FROM batch_offsets GROUP BY ALL)
USING (batch_id)
WHERE fraud_prob >= 0.5
"""
