"""DuckDB SQL for the alert topic plans."""

from cardsift.plans.publishing_sql import CURRENT_COMMITS_CTE
from cardsift.plans.shared_sql import (
    ALERTS_CTE,
    AMOUNT_RULE,
    FINITE_AMOUNT_SUM,
    KEY_COLUMNS_SQL,
)
from cardsift.schema import TRANSACTION_KEY_COLUMNS

_SAME_TRANSACTION = " AND ".join(
    f"l.{name} IS NOT DISTINCT FROM a.{name}" for name in TRANSACTION_KEY_COLUMNS
)

_CASES = f"""
cases AS (
    SELECT {KEY_COLUMNS_SQL}, count(*) FILTER (detector = 'rule') AS rule_alerts,
        count(*) FILTER (detector = 'model') AS model_alerts,
        min(sent_at) AS first_alert_at, max(sent_at) AS last_alert_at
    FROM messages WHERE is_typed GROUP BY ALL
)"""

ALERT_FEED_SQL = f"""
WITH {ALERTS_CTE}
SELECT partition_no, offset_no,
    CASE WHEN is_record THEN 'ok' WHEN payload IS NOT NULL AND text IS NULL THEN 'bad_encoding'
        ELSE 'bad_json' END AS status,
    tx_time, amount, class_number AS tx_class, is_fraud, CASE WHEN is_record THEN text END AS alert
FROM messages
"""

RESUMED_FEED_SQL = f"""
WITH {ALERTS_CTE}, {CURRENT_COMMITS_CTE}
SELECT partition_no, offset_no, next_offset AS resumed_from,
    if(is_record, detector, 'unreadable') AS alert_kind
FROM messages LEFT JOIN (
    SELECT * FROM current_commits WHERE group_name = 'feed' AND topic_name = 'fraud_alerts'
) USING (partition_no)
WHERE next_offset IS NULL OR offset_no >= next_offset
"""

ALERT_CASES_SQL = f"WITH {ALERTS_CTE}, {_CASES} SELECT * FROM cases"

MISSED_RULE_ALERTS_SQL = f"""
WITH {ALERTS_CTE}, {_CASES}
SELECT {KEY_COLUMNS_SQL}, min(ingest_hour) AS first_hour, count(*) AS copy_count
FROM lake_rows l ANTI JOIN (SELECT * FROM cases WHERE rule_alerts > 0) a ON {_SAME_TRANSACTION}
WHERE {AMOUNT_RULE} GROUP BY ALL
"""

ALERT_OUTCOMES_SQL = f"""
WITH {ALERTS_CTE}, {_CASES},
labels AS (SELECT {KEY_COLUMNS_SQL}, bool_or(tx_class = 1) AS fraud FROM lake_rows GROUP BY ALL)
SELECT
    CASE WHEN rule_alerts > 0 AND model_alerts > 0 THEN 'both' WHEN rule_alerts > 0 THEN 'rule'
        WHEN model_alerts > 0 THEN 'model' ELSE 'none' END AS alerted_by,
    CASE WHEN fraud THEN 'fraud' WHEN NOT fraud THEN 'not_fraud' ELSE 'not_in_lake' END AS outcome,
    count(*) AS transaction_count,
    CAST(coalesce(sum(rule_alerts + model_alerts), 0) AS BIGINT) AS alert_count,
    {FINITE_AMOUNT_SUM} AS amount_total
FROM (
    SELECT fraud, rule_alerts, model_alerts, coalesce(l.amount, a.amount) AS amount
    FROM labels l FULL JOIN cases a ON {_SAME_TRANSACTION})
GROUP BY alerted_by, outcome
"""
