"""DuckDB SQL for the publishing plans."""

from cardsift.plans.shared_sql import (
    CSV_ROWS_CTE,
    FEATURE_NAMES,
    FEATURE_VALUES,
    MESSAGE_FIELD_NAMES,
    NUMBER_PATTERN,
    TRANSACTIONS_CTE,
)

HISTORY_CSV_LOAD_SQL = f"WITH {CSV_ROWS_CTE} SELECT * FROM csv_rows"

HISTORY_CSV_INFER_TYPES_SQL = f"""
WITH {CSV_ROWS_CTE}
SELECT file_name, column_name,
    count(*) FILTER (field = '') AS empty_count,
    count(*) FILTER (regexp_full_match(field, '[+-]?[0-9]+')) AS integer_count,
    count(*) FILTER (regexp_full_match(field, '{NUMBER_PATTERN}')) - integer_count AS decimal_count,
    count(*) - empty_count - integer_count - decimal_count AS text_count,
    CASE WHEN text_count > 0 OR empty_count = count(*) THEN 'string'
        WHEN decimal_count > 0 THEN 'double' ELSE 'integer' END AS inferred_type
FROM (
    SELECT file_name, unnest({MESSAGE_FIELD_NAMES}) AS column_name, unnest(fields) AS field
    FROM csv_fields WHERE len(fields) = 31)
GROUP BY file_name, column_name
"""

PUBLISH_AUDIT_SQL = """
SELECT topic_name, partition_no, error_text, error_text IS NULL AS delivered,
    count(*) AS report_count, count(DISTINCT offset_no) AS offset_count,
    min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    min(reported_at) AS first_reported_at, max(reported_at) AS last_reported_at
FROM (SELECT DISTINCT * FROM delivery_reports) GROUP BY ALL
"""

PUBLISH_RECONCILIATION_SQL = """
WITH acknowledged AS (
    SELECT partition_no, offset_no, min(reported_at) AS seen_at FROM delivery_reports
    WHERE topic_name = 'transactions' AND error_text IS NULL
        AND partition_no IS NOT NULL AND offset_no IS NOT NULL
    GROUP BY ALL
)
SELECT partition_no, offset_no, 'lost' AS status, seen_at
FROM acknowledged ANTI JOIN tx_messages USING (partition_no, offset_no)
UNION ALL
SELECT partition_no, offset_no, 'unreported', sent_at
FROM tx_messages ANTI JOIN acknowledged USING (partition_no, offset_no)
"""

PARTITION_SUMMARY_SQL = """
SELECT topic_name, partition_no, count(*) AS message_count, min(offset_no) AS first_offset,
    max(offset_no) AS last_offset, last_offset - first_offset + 1 - message_count AS skipped_offsets,
    CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes, max(sent_at) AS last_sent_at
FROM (
    SELECT 'transactions' AS topic_name, * REPLACE (encode(payload) AS payload) FROM tx_messages
    UNION ALL BY NAME SELECT 'fraud_alerts' AS topic_name, * FROM alert_messages)
GROUP BY topic_name, partition_no
"""

CURRENT_COMMITS_CTE = """
current_commits AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, topic_name, partition_no
        ORDER BY committed_at DESC, next_offset DESC) = 1
)"""

CONSUMER_LAG_SQL = f"""
WITH {CURRENT_COMMITS_CTE},
messages AS (
    SELECT 'transactions' AS topic_name, partition_no, offset_no, sent_at FROM tx_messages
    UNION ALL SELECT 'fraud_alerts', partition_no, offset_no, sent_at FROM alert_messages
)
SELECT group_name, topic_name, partition_no, next_offset, max(offset_no) + 1 AS end_offset,
    count(*) FILTER (offset_no >= coalesce(next_offset, offset_no)) AS pending_count,
    min(sent_at) FILTER (offset_no >= coalesce(next_offset, offset_no)) AS oldest_pending_at
FROM (SELECT DISTINCT group_name, topic_name FROM offset_commits) JOIN messages USING (topic_name)
LEFT JOIN current_commits USING (group_name, topic_name, partition_no)
GROUP BY ALL
"""

REJECTED_MESSAGES_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT job_name, partition_no, offset_no,
    CASE WHEN is_record THEN 'bad_field' ELSE 'not_a_record' END AS reason,
    CASE WHEN is_record THEN offender END AS field_name, payload
FROM (
    SELECT *, unnest(['rule', 'model', 'archive']) AS job_name, unnest([
        CASE WHEN list_contains(mistyped, 'Amount') THEN 'Amount' END,
        {FEATURE_NAMES}[list_position(
            list_transform({FEATURE_VALUES}, lambda x: coalesce(isfinite(x), false)), false)],
        CASE WHEN NOT is_typed THEN coalesce(mistyped[1], 'Class') END]) AS offender
    FROM messages)
WHERE NOT is_record OR offender IS NOT NULL
"""

MESSAGE_FIELD_CENSUS_SQL = f"""
WITH {TRANSACTIONS_CTE},
expected AS (SELECT *, unnest({MESSAGE_FIELD_NAMES}) AS key FROM texts WHERE is_record)
SELECT key AS field_name, kind AS value_type, list_contains({MESSAGE_FIELD_NAMES}, key) AS in_schema,
    count(*) AS message_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (
    SELECT key, kind, sent_at FROM fields
    UNION ALL
    SELECT key, 'absent', sent_at FROM expected ANTI JOIN fields USING (partition_no, offset_no, key))
GROUP BY ALL
"""

LABEL_CONVERSION_AUDIT_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT class_form, tx_class, count(*) AS message_count,
    count(*) / sum(count(*)) OVER () AS message_share
FROM (
    SELECT tx_class, CASE
        WHEN class_kind = 'number' THEN if(trunc(class_number) = class_number, 'whole', 'fraction')
        WHEN class_kind IN ('array', 'object') THEN 'nested'
        ELSE coalesce(class_kind, 'absent') END AS class_form
    FROM messages WHERE is_record)
GROUP BY class_form, tx_class
"""
