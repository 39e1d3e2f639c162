"""DuckDB reference queries for the monitoring jobs."""

from cardsieve.plans.shared_sql import (
    DOCUMENTS_CTE,
    EVENTS_CTE,
    FLAGGED_EXPR,
    BATCHED_MESSAGES_CTE,
    HISTORY_CTE,
    MESSAGES_CTE,
    count_where,
    scores,
)
from cardsieve.schema import FIELDS, ID_KEY

_EXPECTED_KEYS = [*FIELDS, ID_KEY]


def _psi_sql(live_bins: str, baseline_bins: str) -> str:
    """Build the population stability index (PSI) expression for two lists of bin assignments."""
    actual, expected = (
        f"greatest(len([x FOR x IN {bins} IF x = k]) / len({bins}), 1e-4)"
        for bins in (live_bins, baseline_bins)
    )
    return f"""IF(len({live_bins}) > 0 AND len({baseline_bins}) > 0,
                  list_sum([({actual} - {expected}) * ln({actual} / {expected}) FOR k IN range(10)]), NULL)"""


FEATURE_DRIFT_PSI = f"""
WITH {HISTORY_CTE}, {EVENTS_CTE},
sorted AS (
    SELECT feature_name, list(value ORDER BY value) FILTER (value IS NOT NULL) AS baseline
    FROM history_values GROUP BY feature_name),
deciles AS MATERIALIZED (
    SELECT *, [baseline[ceil(k * len(baseline) / 10)::BIGINT] FOR k IN range(1, 10)] AS edges
    FROM sorted),
weekly AS (
    SELECT date_trunc('week', sent_at)::DATE AS week_start, feature_name,
           list(value) FILTER (value IS NOT NULL) AS live
    FROM events CROSS JOIN (SELECT feature_name FROM deciles)
    LEFT JOIN events_values USING (row_key, feature_name)
    WHERE sent_at IS NOT NULL GROUP BY ALL),
binned AS MATERIALIZED (
    SELECT week_start, feature_name,
           [len([edge FOR edge IN edges IF edge < v]) FOR v IN live] AS live_bins,
           [len([edge FOR edge IN edges IF edge < v]) FOR v IN baseline] AS baseline_bins
    FROM weekly JOIN deciles USING (feature_name))
SELECT week_start, feature_name, coalesce(len(baseline_bins), 0) AS baseline_count,
       coalesce(len(live_bins), 0) AS live_count, {_psi_sql("live_bins", "baseline_bins")} AS psi
FROM binned
"""

_SCORE_BINS_EXPR = (
    "list(len([edge FOR edge IN range(1, 10) IF fraud_prob >= edge / 10]))"
)

SCORE_DRIFT_PSI = f"""
WITH RECURSIVE {HISTORY_CTE}, {EVENTS_CTE},
{scores("past", "history", "forest")}, {scores("live", "events", "forest")},
daily AS (
    SELECT sent_at::DATE AS sent_day, count(*) AS event_count, avg(fraud_prob) AS mean_prob,
           avg({FLAGGED_EXPR}) AS alert_rate, {_SCORE_BINS_EXPR} AS live_bins
    FROM live WHERE sent_at IS NOT NULL GROUP BY sent_day)
SELECT sent_day, event_count, mean_prob, alert_rate, {_psi_sql("live_bins", "baseline_bins")} AS psi
FROM daily, (SELECT {_SCORE_BINS_EXPR} AS baseline_bins FROM past)
"""

SCHEMA_DRIFT_REPORT = f"""
WITH {MESSAGES_CTE},
objects AS (SELECT msg_id, sent_at::DATE AS sent_day FROM messages WHERE doc IS NOT NULL),
listed AS (
    SELECT sent_day, key_name FROM objects JOIN members USING (msg_id)
    UNION SELECT sent_day, unnest({_EXPECTED_KEYS}) FROM objects)
SELECT listed.sent_day, key_name, key_name IN {_EXPECTED_KEYS} AS is_expected,
       {count_where("kind IS NULL")} AS absent, {count_where("kind = 'number'")} AS as_number,
       {count_where("kind = 'string'")} AS as_string, {count_where("kind = 'null'")} AS as_null,
       {count_where("kind = 'other'")} AS as_other
FROM listed JOIN objects ON listed.sent_day IS NOT DISTINCT FROM objects.sent_day
LEFT JOIN members USING (msg_id, key_name)
GROUP BY ALL
"""

MODEL_FEATURE_COVERAGE = f"""
WITH {EVENTS_CTE}
SELECT model_name, feature_no, feature_name, count(value) AS usable,
       total - count(row_key) AS absent, count(row_key) - usable AS unusable,
       usable / nullif(total, 0) AS coverage
FROM model_features LEFT JOIN events_values USING (feature_name),
     (SELECT count(*) AS total FROM events)
GROUP BY model_name, feature_no, feature_name, total
"""

LATENCY_PERCENTILES = f"""
WITH {EVENTS_CTE}, {DOCUMENTS_CTE},
delays AS (
    SELECT scored_at::DATE AS scored_day,
           IF(scored_at < sent_at, NULL, (epoch_us(scored_at) - epoch_us(sent_at)) / 1000) AS delay
    FROM (SELECT transaction_id, min(sent_at) AS sent_at FROM events GROUP BY ALL)
    JOIN (SELECT transaction_id, min(scored_at) AS scored_at FROM stored GROUP BY ALL)
    USING (transaction_id)
    WHERE sent_at IS NOT NULL)
SELECT scored_day, count(delay) AS measured_count, count(*) - count(delay) AS negative_count,
       quantile_cont(delay, 0.5) AS p50_ms, quantile_cont(delay, 0.95) AS p95_ms,
       quantile_cont(delay, 0.99) AS p99_ms, max(delay) AS max_ms
FROM delays GROUP BY ALL
"""

CONSUMER_LAG = f"""
WITH {BATCHED_MESSAGES_CTE},
progress AS (
    SELECT partition_id, max(end_offset) FILTER (committed_at IS NOT NULL) AS committed_offset
    FROM batch_offsets GROUP BY ALL),
marked AS (
    SELECT *, committed_offset IS NULL OR msg_offset >= committed_offset AS waits
    FROM txn_messages FULL JOIN progress USING (partition_id) LEFT JOIN held USING (msg_id))
SELECT partition_id, count(msg_id) AS message_count, max(msg_offset) + 1 AS next_offset,
       committed_offset, count(msg_id) FILTER (waits) AS waiting_count,
       count(msg_id) FILTER (NOT waits AND committed_at IS NULL) AS skipped_count,
       min(sent_at) FILTER (waits) AS oldest_waiting_at
FROM marked GROUP BY ALL
"""
