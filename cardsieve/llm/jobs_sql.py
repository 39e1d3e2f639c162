"""Equivalent DuckDB queries for the text jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

CHAT_PERSPECTIVES = """
WITH sized AS (
    SELECT conv_id, role, coalesce(text, '') AS said,
           strlen(concat(role, text)) + 64 AS size,
           row_number() OVER (
               PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS FIRST, said
           ) AS place
    FROM conversations
), turns AS (
    SELECT *, ((sum(size) OVER so_far - size) // 262144)::BIGINT AS part
    FROM sized
    WINDOW so_far AS (PARTITION BY conv_id ORDER BY place)
), participants AS (
    SELECT DISTINCT conv_id AS speaks_in, role AS perspective FROM turns WHERE role <> 'system'
), blocks AS (
    SELECT conv_id, part, perspective, place,
           CASE role WHEN 'system' THEN 'system' WHEN perspective THEN 'assistant' ELSE 'user' END
               AS shown_as,
           '<|im_start|>' || shown_as
               || IF(shown_as = 'user', ' name=' || coalesce(role, 'unknown'), '')
               || chr(10) AS header,
           header || said || '<|im_end|>' || chr(10) AS block
    FROM turns LEFT JOIN participants ON conv_id IS NOT DISTINCT FROM speaks_in
), placed AS (
    SELECT *, sum(length(block)) OVER so_far AS stop
    FROM blocks
    WINDOW so_far AS (PARTITION BY conv_id, part, perspective ORDER BY place)
)
SELECT conv_id, part, perspective,
       string_agg(block, '' ORDER BY place) AS text,
       list(shown_as ORDER BY place) AS roles,
       list(shown_as = 'assistant' ORDER BY place) AS turn_mask,
       coalesce(
           list({'start': (stop - length(block) + length(header))::INT, 'end': (stop - 1)::INT}
                ORDER BY place) FILTER (shown_as = 'assistant'),
           []
       ) AS loss_spans
FROM placed
GROUP BY ALL
"""
