"""DuckDB SQL for the plans that run a user-defined scorer or function."""

from cardsift.plans.shared_sql import IS_SCORABLE, TRANSACTIONS_CTE
from cardsift.schema import COMPONENT_KEYS

QUARANTINE_VERDICTS_SQL = f"""
WITH {TRANSACTIONS_CTE},
scored AS (
    SELECT *, {IS_SCORABLE} AS scorable, if(scorable AND amount > 0, abs(v13) * ln(amount), NULL) AS score FROM messages
)
SELECT partition_no, offset_no,
    CASE WHEN NOT scorable THEN 'unscorable' WHEN amount <= 0 THEN 'failed' WHEN score > 15 THEN 'alert'
        ELSE 'clear' END AS status,
    score, if(status = 'failed', 'amount not positive', NULL) AS error_text
FROM scored
"""

RETRIED_FAILURES_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT partition_no, offset_no,
    CASE WHEN score IS NULL THEN 'failed' WHEN score > 15 THEN 'alert' ELSE 'clear' END AS status, score
FROM (SELECT *, abs(v13) * ln(nullif(-amount, 0)) AS score FROM messages WHERE {IS_SCORABLE} AND amount <= 0)
"""

OUTLYING_COMPONENTS_SQL = f"""
WITH {TRANSACTIONS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY partition_no, offset_no) AS key_count FROM fields)
SELECT partition_no, offset_no,
    CAST(row_number() OVER (PARTITION BY partition_no, offset_no ORDER BY length(key), key) AS INTEGER) AS item_no,
    key AS feature_name, number AS feature_value, CAST(key_count AS INTEGER) AS key_count
FROM counted WHERE key IN {COMPONENT_KEYS} AND kind = 'number' AND abs(number) > 4
"""
