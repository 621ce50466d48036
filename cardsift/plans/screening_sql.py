"""DuckDB SQL for the screening plans."""

from cardsift.plans.shared_sql import (
    AMOUNT_RULE,
    FEATURE_VALUES,
    KEY_COLUMNS_SQL,
    IS_SCORABLE,
    SCORED_TRANSACTIONS_CTE,
    TRANSACTIONS_CTE,
)

RULE_ALERTS_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT partition_no, offset_no, amount, payload AS alert FROM messages WHERE {AMOUNT_RULE}
"""

MODEL_ALERTS_SQL = rf"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT partition_no, offset_no, amount, true AS is_fraud,
    regexp_replace(payload, '\}}\s*$', ', "is_fraud": true}}') AS alert
FROM served WHERE fraud_probability > 0.5
"""

ALERTS_UNION_SQL = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT partition_no, offset_no, 'rule' AS detector, amount, tx_time, is_fraud
FROM served WHERE {AMOUNT_RULE}
UNION ALL
SELECT partition_no, offset_no, 'model', amount, tx_time, true
FROM served WHERE fraud_probability > 0.5
"""

EXAMPLE_RULE_ALERTS_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT partition_no, offset_no, rule_name, amount FROM (
    SELECT *, unnest(['small_probe', 'large_refund', 'extreme_feature']) AS rule_name, unnest([
        amount > 0 AND amount <= 1 AND v13 < -1.5,
        amount < -1000,
        len(list_filter({FEATURE_VALUES}[:28], lambda x: abs(x) > 12 AND NOT isnan(x))) > 0]) AS met
    FROM messages)
WHERE met
"""

Z_SCORES_CTE = f"""
z_scores AS (
    SELECT partition_no, offset_no, sent_at, generate_subscripts(centers, 1) AS feature,
        unnest(feature_names) AS feature_name,
        (unnest({FEATURE_VALUES}) - unnest(centers)) / unnest(scales) AS z
    FROM messages, saved_models WHERE model_name = 'sampled' AND {IS_SCORABLE}
)"""

DEVIATION_ALERTS_SQL = f"""
WITH {TRANSACTIONS_CTE}, {Z_SCORES_CTE}
SELECT partition_no, offset_no, avg(z * z) AS score,
    first(feature_name ORDER BY abs(z) DESC, feature) AS top_feature
FROM z_scores GROUP BY partition_no, offset_no HAVING score > 4
"""

FIRST_TIME_ALERTS_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT DISTINCT {KEY_COLUMNS_SQL} FROM messages WHERE is_typed AND {AMOUNT_RULE}
"""

MODEL_DISAGREEMENT_SQL = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT partition_no, offset_no, if(served.fraud_probability > 0.5, 'sampled', 'full') AS flagged_by,
    served.fraud_probability AS sampled_probability, shadow.fraud_probability AS full_probability,
    amount, CAST(CASE WHEN class_number IN (0, 1) THEN class_number END AS INTEGER) AS tx_class
FROM served JOIN scores shadow USING (row_key)
WHERE shadow.model_name = 'full'
    AND (served.fraud_probability > 0.5) <> (shadow.fraud_probability > 0.5)
"""

HOURLY_SCORING_SQL = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS seen_count,
    count(*) - count(fraud_probability) AS skipped_count, count(fraud_probability) AS scored_count,
    avg(fraud_probability) AS mean_probability,
    count(*) FILTER (fraud_probability > 0.5) AS alert_count
FROM served GROUP BY ALL
"""

SCREENED_COUNTS_SQL = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT partition_no, count(*) AS message_count, count(*) FILTER ({AMOUNT_RULE}) AS rule_alerts,
    count(*) FILTER (fraud_probability > 0.5) AS model_alerts,
    count(*) FILTER (is_typed) AS archived_rows,
    count(*) FILTER (is_typed AND tx_class = 1) AS archived_frauds
FROM served GROUP BY ALL
"""
