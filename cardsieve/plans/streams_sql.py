"""DuckDB reference queries for the final results of the streaming jobs."""

from cardsieve.plans.features_sql import engineered
from cardsieve.plans.shared_sql import (
    EVENTS_CTE,
    F1_EXPR,
    FLAGGED_EXPR,
    BATCHED_MESSAGES_CTE,
    CSV_LINES_CTE,
    MESSAGES_CTE,
    PRECISION_RECALL_EXPR,
    RISK_LEVEL_EXPR,
    STORE_EXPR,
    confusion_counts_sql,
    finite,
    unpivot_features_sql,
    scores,
)
from cardsieve.schema import COMPONENTS, FIELDS, to_column_names

_SCORED_CTE = f"WITH RECURSIVE {EVENTS_CTE}, {BATCHED_MESSAGES_CTE}, {scores('scored', 'events', 'forest')}"
_DECISION_EXPR = f"transaction_id, fraud_prob, {FLAGGED_EXPR} AS flagged"
_ENERGY_EXPR = " + ".join(
    f"coalesce({c} * {c}, 0)" for c in to_column_names(COMPONENTS)
)

STREAM_SCORE_AND_ROUTE = (
    f"{_SCORED_CTE} SELECT msg_id, {_DECISION_EXPR}, {STORE_EXPR} AS store FROM scored"
)

STREAM_RESTART_EXACTLY_ONCE = f"""
{_SCORED_CTE}
SELECT msg_id, {STORE_EXPR} AS destination, transaction_id, fraud_prob FROM scored
UNION ALL SELECT msg_id, 'dead_letter', NULL, NULL FROM messages WHERE fault IS NOT NULL
"""

DEAD_LETTER_REDRIVE = rf"""
WITH RECURSIVE {MESSAGES_CTE},
letters AS MATERIALIZED (
    SELECT msg_id, fault, IF(json_valid(body), body::JSON, NULL) AS whole,
           IF(json_array_length(whole) = 1, whole -> 0, whole) AS retried
    FROM messages WHERE fault IS NOT NULL),
repaired AS (SELECT msg_id AS row_key, retried FROM letters WHERE json_type(retried) = 'OBJECT'),
repaired_values AS MATERIALIZED (
    SELECT row_key, member.key AS feature_name, member.value ->> '$' AS spelling,
           member.type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') AS mistyped,
           IF(regexp_full_match(spelling, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'),
              {finite("try_cast(spelling AS DOUBLE)")}, NULL) AS value
    FROM repaired, json_each(retried) member WHERE member.key IN {FIELDS}),
{scores("scored", "repaired", "forest")},
recovered AS (
    SELECT row_key AS msg_id, {STORE_EXPR} AS store, retried ->> 'transaction_id' AS transaction_id,
           fraud_prob, count(value) FILTER (mistyped) AS converted_count,
           count(*) FILTER (mistyped AND value IS NULL) AS nulled_count
    FROM scored LEFT JOIN repaired_values USING (row_key) GROUP BY ALL)
SELECT msg_id, fault, coalesce(store, 'parked') AS destination, transaction_id, fraud_prob,
       converted_count, nulled_count
FROM letters LEFT JOIN recovered USING (msg_id)
"""

STREAM_RESUME_FROM_OFFSETS = f"""
{_SCORED_CTE}
SELECT msg_id, partition_id, msg_offset, {_DECISION_EXPR}, batch_id IS NOT NULL AS was_started
FROM scored LEFT JOIN held USING (msg_id) WHERE committed_at IS NULL
"""

STREAM_START_AT_LATEST = f"""
{_SCORED_CTE}
SELECT msg_id, partition_id, {_DECISION_EXPR}
FROM scored SEMI JOIN (
    SELECT msg_id FROM txn_messages
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset)
            > count(*) OVER (PARTITION BY partition_id) // 2) USING (msg_id)
"""

STREAM_DEDUP_TRANSACTIONS = f"""
{_SCORED_CTE}
SELECT msg_id, {_DECISION_EXPR} FROM scored
QUALIFY transaction_id IS NULL OR msg_id = min(msg_id) OVER (PARTITION BY transaction_id)
"""

CSV_TO_ALERTS = f"""
WITH RECURSIVE {CSV_LINES_CTE}, {scores("scored", "records", "forest")}
SELECT line_id, file_name, transaction_id AS given_id, fraud_prob FROM scored
WHERE fraud_prob >= 0.5
"""

SCORE_CUSTOM_MODEL = f"""
WITH {EVENTS_CTE}
SELECT msg_id, {_DECISION_EXPR}
FROM (SELECT *, {_ENERGY_EXPR} AS energy, energy / (energy + 100) AS fraud_prob FROM events)
"""

STREAM_ENGINEER_AND_SCORE = f"""
WITH RECURSIVE {engineered("txn_history")}, {unpivot_features_sql("engineered")},
{scores("forest", "engineered", "forest")}, {scores("boosted", "engineered", "boosted")}
SELECT raw_id, {_DECISION_EXPR}, {RISK_LEVEL_EXPR} AS risk_level
FROM (SELECT raw_id, forest.transaction_id,
             (forest.fraud_prob + boosted.fraud_prob) / 2 AS fraud_prob
      FROM forest JOIN boosted USING (raw_id))
"""

STREAM_THROUGHPUT_ERRORS = f"""
WITH {MESSAGES_CTE}
SELECT date_trunc('minute', sent_at) AS minute_start, count(*) AS message_count,
       count(fault) AS faulty_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       message_count / 60 AS per_second, faulty_count / message_count AS error_rate
FROM messages WHERE sent_at IS NOT NULL GROUP BY minute_start
"""

STREAM_MODEL_PERFORMANCE = f"""
{_SCORED_CTE}
SELECT *, {PRECISION_RECALL_EXPR}, {F1_EXPR}
FROM (SELECT time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(6 * back) AS window_start,
             count(*) AS event_count, avg({FLAGGED_EXPR}) AS alert_rate, {confusion_counts_sql("fraud_prob >= 0.5")}
      FROM scored, range(4) steps(back) WHERE sent_at IS NOT NULL GROUP BY ALL)
"""
