"""DuckDB reference queries for the ingestion jobs."""

from cardsieve.plans.shared_sql import (
    EVENTS_CTE,
    HISTORY_CTE,
    CSV_LINES_CTE,
    MESSAGES_CTE,
    count_where,
)
from cardsieve.schema import PREDICTOR_COLUMNS

_SEND_SEQUENCE_EXPR = "row_number() OVER (ORDER BY file_name, line_no)"

CSV_LOAD_TYPED = (
    f"WITH {CSV_LINES_CTE} SELECT * EXCLUDE (row_key, line_no) FROM records"
)

CSV_REJECTED_LINES = f"""
WITH {CSV_LINES_CTE}
SELECT line_id, file_name, line_no, reason, len(headings)::INT AS expected_cells,
       IF(reason = 'blank', NULL, len(cells))::INT AS found_cells,
       IF(reason = 'bad_number', bad_cell, NULL) AS bad_field
FROM lines WHERE reason IS NOT NULL
"""

CSV_STREAM_INGEST = f"""
WITH {CSV_LINES_CTE}
SELECT csv_lines.file_name, count(row_key) AS records, count(reason) AS rejected,
       count(is_fraud) AS labelled, {count_where("is_fraud = 1")} AS frauds,
       count(row_key) FILTER ({" + ".join(PREDICTOR_COLUMNS)} IS NULL) AS incomplete,
       coalesce(sum(amount), 0) AS amount_sum
FROM csv_lines LEFT JOIN lines USING (line_id) LEFT JOIN records USING (line_id)
GROUP BY ALL
"""

HISTORY_CSV_EXPORT_IMPORT = (
    f"WITH {HISTORY_CTE} SELECT * EXCLUDE (row_key, row_id) FROM history"
)

REPLAY_SCHEDULE = f"""
WITH {CSV_LINES_CTE}
SELECT line_id, {_SEND_SEQUENCE_EXPR} AS seq, (seq - 1) * 50 AS due_ms,
       due_ms // 10000 AS slice_no, (seq - 1) // 10000 AS flush_no
FROM records
"""

REPLAY_FIRST_RECORDS = f"""
WITH {CSV_LINES_CTE}
SELECT {_SEND_SEQUENCE_EXPR} AS seq, line_id, file_name, line_no, transaction_id AS given_id, amount
FROM records QUALIFY seq <= 1000
"""

PARSE_EVENTS = f"WITH {EVENTS_CTE} SELECT * EXCLUDE (row_key, partition_id, msg_offset) FROM events"

DEAD_LETTER_MESSAGES = f"""
WITH {MESSAGES_CTE}
SELECT msg_id, partition_id, msg_offset, fault,
       coalesce(octet_length(payload), 0) AS payload_bytes, bad_field
FROM messages WHERE fault IS NOT NULL
"""
