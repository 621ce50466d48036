"""DuckDB SQL queries for the monitoring tables."""

from cardsift.plans.screening_sql import Z_SCORES_CTE
from cardsift.plans.shared_sql import (
    ALERTS_CTE,
    AMOUNT_RULE,
    SCORED_TRANSACTIONS_CTE,
    TRANSACTIONS_CTE,
)

ALERT_RATE_SQL = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) AS window_start, count(*) AS message_count,
    count(*) FILTER (is_record) AS record_count, count(*) FILTER ({AMOUNT_RULE}) AS rule_alerts,
    count(*) FILTER (fraud_probability > 0.5) AS model_alerts,
    count(*) FILTER ({AMOUNT_RULE} OR fraud_probability > 0.5) / count(*) AS alert_rate
FROM served GROUP BY window_start
"""

MODEL_QUALITY_SQL = f"""
WITH {SCORED_TRANSACTIONS_CTE}
SELECT date_trunc('hour', sent_at) - to_hours(back) AS window_start, count(*) AS labelled_count,
    count(*) FILTER (fraud_probability > 0.5 AND class_number = 1) AS true_positives,
    count(*) FILTER (fraud_probability > 0.5 AND class_number = 0) AS false_positives,
    count(*) FILTER (fraud_probability <= 0.5 AND class_number = 1) AS false_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM served, range(6) hours(back)
WHERE fraud_probability IS NOT NULL AND class_number IN (0, 1) GROUP BY window_start
"""

FEATURE_SHIFT_SQL = f"""
WITH {TRANSACTIONS_CTE}, {Z_SCORES_CTE}
SELECT date_trunc('hour', sent_at) AS hour_start, feature_name, count(*) AS message_count,
    avg(z) AS mean_shift, sqrt(avg(z * z)) AS rms, count(*) FILTER (abs(z) > 4) AS outlier_count
FROM z_scores GROUP BY hour_start, feature_name
"""

ALERT_BURSTS_SQL = f"""
WITH {ALERTS_CTE}
SELECT detector, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
    count(*) AS alert_count, max(amount) FILTER (isfinite(amount)) AS amount_max
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY detector ORDER BY sent_at) AS burst
    FROM (
        SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY detector ORDER BY sent_at)
            + INTERVAL 60 SECOND AS starts
        FROM messages WHERE is_record))
GROUP BY detector, burst
"""

LATE_MESSAGES_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT partition_no, offset_no, tx_time, max(tx_time) OVER (PARTITION BY partition_no
    ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - tx_time AS seconds_late
FROM messages WHERE isfinite(tx_time) QUALIFY seconds_late > 3600
"""
