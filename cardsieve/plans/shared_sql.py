"""Common table expressions for the DuckDB reference queries used to test the Spark jobs.

They favour simplicity over speed and share no logic with the Spark code. By convention, a relation
``x`` has a ``row_key`` and a long-format counterpart ``x_values`` with one row per key and feature.
"""

from collections.abc import Iterable

from cardsieve.schema import FIELDS, PREDICTORS, PREDICTOR_COLUMNS, to_column_name

RISK_LEVEL_EXPR = "CASE WHEN fraud_prob < 0.5 THEN 'LOW' WHEN fraud_prob < 0.8e0 THEN 'MEDIUM' ELSE 'HIGH' END"
FLAGGED_EXPR = "(fraud_prob >= 0.5)::INT"
STORE_EXPR = "IF(fraud_prob >= 0.5, 'alerts', 'clean')"
RUN_TIME_EXPR = "TIMESTAMP '2025-05-19 00:00:00'"


def finite(value: str) -> str:
    return f"IF(isfinite({value}), {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def confusion_counts_sql(alert_condition: str) -> str:
    return f"""
        {count_where(f"({alert_condition}) AND is_fraud = 1")} AS tp,
        {count_where(f"({alert_condition}) AND is_fraud = 0")} AS fp,
        {count_where(f"NOT ({alert_condition}) AND is_fraud = 1")} AS fn,
        {count_where(f"NOT ({alert_condition}) AND is_fraud = 0")} AS tn"""


PRECISION_RECALL_EXPR = f"""
    {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall"""
F1_EXPR = f"{safe_divide('2 * tp', '2 * tp + fp + fn')} AS f1"


def typed_fields_sql(template: str) -> str:
    """Select the cleaned fields; ``template`` builds each raw value from {name} and {column}."""
    columns = []
    for name in FIELDS:
        value = template.format(name=name, column=to_column_name(name))
        cleaned = (
            f"IF({value} IN (0, 1), {value}, NULL)::INT"
            if name == "Class"
            else finite(value)
        )
        columns.append(f"{cleaned} AS {to_column_name(name)}")
    return ", ".join(columns)


def unpivot_features_sql(source: str) -> str:
    return f"""{source}_values AS (
        SELECT row_key, is_fraud, unnest({list(PREDICTORS)}) AS feature_name,
               unnest([{", ".join(map(finite, PREDICTOR_COLUMNS))}]) AS value
        FROM {source})"""


def pivot_features_sql(value: str, names: Iterable[str] = PREDICTORS) -> str:
    return ", ".join(
        f"max({value}) FILTER (feature_name = '{name}') AS {to_column_name(name)}"
        for name in names
    )


def scores(cte_name: str, source: str, model_name: str | None) -> str:
    """Build CTEs adding ``model_name``, ``margin`` and ``fraud_prob`` for one or all models."""
    model_filter = f"model_name = '{model_name}'" if model_name else "true"
    return f"""
    {cte_name}_inputs AS MATERIALIZED (
        SELECT r.row_key, f.*, coalesce(v.value, f.fill_value) AS value
        FROM {source} r CROSS JOIN (FROM model_features WHERE {model_filter}) f
        LEFT JOIN {source}_values v ON v.row_key = r.row_key AND v.feature_name = f.feature_name),
    {cte_name}_walk AS (
        SELECT row_key, n.* FROM {source}, (FROM model_nodes WHERE {model_filter} AND node_no = 0) n
        UNION ALL
        SELECT w.row_key, n.*
        FROM {cte_name}_walk w
        JOIN {cte_name}_inputs i USING (row_key, model_name, feature_name)
        JOIN model_nodes n ON n.model_name = w.model_name AND n.tree_no = w.tree_no
         AND n.node_no = IF(i.value <= w.threshold, w.left_no, w.right_no)
        WHERE NOT w.is_leaf),
    {cte_name}_terms AS (
        SELECT row_key, model_name, leaf_value AS term FROM {cte_name}_walk WHERE is_leaf
        UNION ALL
        SELECT row_key, model_name, weight * (value - center) / spread
        FROM {cte_name}_inputs JOIN saved_models USING (model_name) WHERE model_kind = 'linear'),
    {cte_name} AS (
        SELECT * FROM {source} JOIN (
            SELECT row_key, model_name, intercept + fsum(term ORDER BY term) AS margin,
                   CASE model_kind WHEN 'forest' THEN sum(term) / count(*) WHEN 'margin' THEN margin
                        ELSE 1 / (1 + exp(-margin)) END AS fraud_prob
            FROM {cte_name}_terms JOIN saved_models USING (model_name)
            GROUP BY row_key, model_name, model_kind, intercept) USING (row_key))"""


PREDICTOR_NAMES_CTE = f"""predictors AS (
    SELECT unnest({list(PREDICTORS)}) AS feature_name, unnest(range({len(PREDICTORS)})) AS place)"""

MESSAGES_CTE = rf"""
decoded AS MATERIALIZED (
    SELECT *, try(decode(payload)) AS body,
           IF(json_valid(body), IF(json_type(body) = 'OBJECT', body, NULL), NULL) AS doc
    FROM txn_messages),
members AS MATERIALIZED (
    SELECT msg_id, member.key AS key_name, member.value AS sent,
           CASE WHEN member.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type = 'NULL' THEN 'null' ELSE 'other' END AS kind
    FROM decoded, json_each(doc) member),
wrong_types AS (
    SELECT msg_id, min_by(key_name, list_position({list(FIELDS)}, key_name)) AS bad_field
    FROM members WHERE key_name IN {FIELDS} AND kind IN ('string', 'other') GROUP BY msg_id),
messages AS (
    SELECT *, CASE WHEN payload IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
                   WHEN doc IS NULL THEN 'malformed'
                   WHEN bad_field IS NOT NULL THEN 'bad_type' END AS fault
    FROM decoded LEFT JOIN wrong_types USING (msg_id))"""

EVENTS_CTE = f"""{MESSAGES_CTE},
events AS MATERIALIZED (
    SELECT msg_id AS row_key, msg_id, partition_id, msg_offset, sent_at,
           doc ->> 'transaction_id' AS transaction_id,
           {typed_fields_sql("try_cast(doc ->> '{name}' AS DOUBLE)")}
    FROM messages WHERE fault IS NULL),
events_values AS (
    SELECT msg_id AS row_key, key_name AS feature_name,
           IF(kind = 'number', {finite("try_cast(sent::VARCHAR AS DOUBLE)")}, NULL) AS value
    FROM members SEMI JOIN events USING (msg_id))"""

HISTORY_CTE = f"""
history AS (SELECT row_id AS row_key, row_id, {typed_fields_sql("t.{column}")} FROM txn_history t),
{unpivot_features_sql("history")},
labelled AS (FROM history WHERE is_fraud IS NOT NULL),
{unpivot_features_sql("labelled")}"""

BATCHED_MESSAGES_CTE = """
held AS (
    SELECT msg_id, batch_id, started_at, committed_at
    FROM txn_messages m JOIN batch_offsets b ON m.partition_id = b.partition_id
     AND msg_offset >= start_offset AND msg_offset < end_offset)"""

DOCUMENTS_CTE = """
stored AS (
    SELECT *, 'alerts' AS store FROM fraud_alerts UNION ALL SELECT *, 'clean' FROM clean_txns),
latest AS (
    FROM stored WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY scored_at DESC, doc_id DESC) = 1)"""

CSV_LINES_CTE = rf"""
cut AS MATERIALIZED (
    SELECT *, [regexp_replace(cell, '^"(.*)"$', '\1', 's')
               FOR cell IN string_split(regexp_replace(line_text, '\r$', ''), ',')] AS cells
    FROM csv_lines),
body AS (
    SELECT line.*, header.cells AS headings
    FROM cut line JOIN cut header ON line.file_name = header.file_name AND header.line_no = 1
    WHERE line.line_no > 1),
named_cells AS MATERIALIZED (
    SELECT line_id, unnest(headings) AS heading, unnest(cells) AS cell,
           generate_subscripts(cells, 1) AS place
    FROM body WHERE len(cells) = len(headings)),
bad_cells AS (
    SELECT line_id, min_by(heading, place) AS bad_cell FROM named_cells
    WHERE heading IN {FIELDS} AND cell NOT IN ('', 'NaN', 'inf', '-inf')
      AND NOT regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    GROUP BY line_id),
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '[ \t\r]*') THEN 'blank'
                   WHEN len(cells) != len(headings) THEN 'cell_count'
                   WHEN bad_cell IS NOT NULL THEN 'bad_number' END AS reason
    FROM body LEFT JOIN bad_cells USING (line_id)),
records AS MATERIALIZED (
    SELECT line_id AS row_key, line_id, file_name, line_no,
           nullif(cells[list_position(headings, 'transaction_id')], '') AS transaction_id,
           {typed_fields_sql("try_cast(cells[list_position(headings, '{name}')] AS DOUBLE)")}
    FROM lines WHERE reason IS NULL),
{unpivot_features_sql("records")}"""
