"""DuckDB SQL for the batch scoring and detector evaluation plans."""

from cardsift.plans.shared_sql import (
    AMOUNT_RULE,
    FEATURE_NAMES,
    SCORED_HISTORY_CTE,
    SCORED_LAKE_CTE,
    IS_TRAINABLE,
    build_feature_unpivot_sql,
)

BATCH_SCORES_SQL = f"""
WITH {SCORED_HISTORY_CTE}
SELECT row_id, model_name, fraud_probability, CAST(fraud_probability > 0.5 AS INTEGER) AS prediction
FROM history CROSS JOIN saved_models LEFT JOIN scores USING (row_key, model_name)
"""

EXPORTED_SCORES_SQL = (
    f"SELECT * FROM ({BATCH_SCORES_SQL}) WHERE fraud_probability IS NOT NULL"
)

RULE_AND_MODEL_QUALITY_SQL = f"""
WITH {SCORED_HISTORY_CTE},
verdicts AS (
    SELECT tx_class, amount, {AMOUNT_RULE} AS by_rule, fraud_probability > 0.5 AS by_model,
        unnest(['rule', 'model', 'either', 'both']) AS detector,
        unnest([by_rule, by_model, by_rule OR by_model, by_rule AND by_model]) AS alerts
    FROM served WHERE {IS_TRAINABLE}
)
SELECT detector, count(*) FILTER (alerts AND tx_class = 1) AS true_positives,
    count(*) FILTER (alerts AND tx_class = 0) AS false_positives,
    count(*) FILTER (NOT alerts AND tx_class = 1) AS false_negatives,
    count(*) FILTER (NOT alerts AND tx_class = 0) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate,
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1,
    coalesce(sum(amount) FILTER (NOT alerts AND tx_class = 1), 0) AS missed_amount
FROM verdicts GROUP BY detector
"""

AMOUNT_THRESHOLD_SWEEP_SQL = """
SELECT CAST(step AS INTEGER) AS threshold,
    count(*) FILTER (amount > step AND NOT isnan(amount)) AS alert_count,
    count(*) FILTER (amount > step AND NOT isnan(amount) AND tx_class = 1) AS caught_frauds,
    caught_frauds / nullif(alert_count, 0) AS precision_rate,
    caught_frauds / nullif(count(*) FILTER (tx_class = 1), 0) AS recall_rate
FROM generate_series(0, 10000, 100) steps(step), lake_rows WHERE tx_class IN (0, 1) GROUP BY step
"""

CUTOFF_SWEEP_SQL = f"""
WITH {SCORED_HISTORY_CTE}
SELECT model_name, CAST(step AS INTEGER) AS cutoff_percent,
    count(*) FILTER (fraud_probability > step / 100) AS alert_count,
    count(*) FILTER (fraud_probability > step / 100 AND tx_class = 1) AS caught_frauds,
    caught_frauds / nullif(alert_count, 0) AS precision_rate,
    caught_frauds / nullif(count(*) FILTER (tx_class = 1), 0) AS recall_rate,
    (alert_count - caught_frauds) / nullif(count(*) FILTER (tx_class = 0), 0) AS false_alarm_rate
FROM history JOIN scores USING (row_key), range(100) steps(step)
WHERE tx_class IN (0, 1) GROUP BY model_name, step
"""

CUTOFF_COSTS_SQL = f"""
WITH {SCORED_LAKE_CTE}
SELECT model_name, CAST(step AS INTEGER) AS cutoff_percent,
    count(*) FILTER (fraud_probability > step / 100) AS alert_count,
    coalesce(sum(amount) FILTER (fraud_probability <= step / 100 AND tx_class = 1), 0) AS missed_amount,
    missed_amount + 10 * alert_count AS total_cost
FROM lake JOIN scores USING (row_key), range(100) steps(step)
WHERE tx_class IN (0, 1) GROUP BY model_name, step
"""

RANKING_QUALITY_SQL = f"""
WITH {SCORED_LAKE_CTE},
scored AS (
    SELECT row_key, model_name AS scorer, fraud_probability AS score FROM scores
    UNION ALL SELECT row_key, 'amount', amount FROM lake
),
days AS MATERIALIZED (
    SELECT row_key, scorer, ingest_hour[:10] AS ingest_day, score, tx_class
    FROM scored JOIN lake USING (row_key) WHERE {IS_TRAINABLE}
),
frauds AS (
    SELECT scorer, ingest_day,
        avg((sign(f.score - o.score) + 1) / 2) FILTER (o.tx_class = 0) AS won,
        avg(o.tx_class) FILTER (o.score >= f.score) AS fraud_share
    FROM days f JOIN days o USING (scorer, ingest_day) WHERE f.tx_class = 1
    GROUP BY scorer, ingest_day, f.row_key
)
SELECT * FROM (
    SELECT scorer, ingest_day, count(*) AS row_count, count(*) FILTER (tx_class = 1) AS fraud_count
    FROM days GROUP BY ALL
) LEFT JOIN (
    SELECT scorer, ingest_day, avg(won) AS roc_area, avg(fraud_share) AS average_precision
    FROM frauds GROUP BY ALL
) USING (scorer, ingest_day)
"""

CALIBRATION_SQL = f"""
WITH {SCORED_LAKE_CTE}
SELECT model_name,
    CAST(len(list_filter(range(1, 10), lambda k: fraud_probability >= k / 10)) AS INTEGER) AS bin_no,
    count(*) AS row_count, count(*) FILTER (tx_class = 1) AS fraud_count,
    avg(fraud_probability) AS mean_probability, avg(tx_class) AS fraud_rate,
    avg(pow(fraud_probability - tx_class, 2)) AS squared_error
FROM lake JOIN scores USING (row_key) WHERE tx_class IN (0, 1) GROUP BY model_name, bin_no
"""

_TREE_COUNT = "(SELECT count(*) FROM saved_trees WHERE model_name = 'sampled')"

_REASONS = f"""
credits AS (
    SELECT row_key, credited AS feature, sum(credit) / {_TREE_COUNT} AS credit
    FROM walks WHERE model_name = 'sampled' GROUP BY row_key, credited
),
reasons AS (
    SELECT *, coalesce(credit, 0) AS contribution,
        CAST(row_number() OVER (PARTITION BY row_key ORDER BY contribution DESC, feature) AS INTEGER) AS reason_rank
    FROM ({build_feature_unpivot_sql("served", "*")} WHERE fraud_probability > 0.5)
    LEFT JOIN credits USING (row_key, feature)
)"""

ALERT_EXPLANATIONS_SQL = f"""
WITH {SCORED_HISTORY_CTE}, {_REASONS}
SELECT row_id, reason_rank, feature_name, value AS feature_value, contribution, fraud_probability
FROM reasons WHERE reason_rank <= 3
"""

ALERT_REASON_TREND_SQL = f"""
WITH {SCORED_LAKE_CTE}, {_REASONS}
SELECT ingest_hour[:10] AS ingest_day, feature_name, count(*) AS alert_count,
    count(*) FILTER (tx_class = 1) AS caught_frauds, avg(contribution) AS mean_contribution
FROM reasons WHERE reason_rank = 1 GROUP BY ingest_day, feature_name
"""

FEATURE_ABLATION_SQL = f"""
WITH {SCORED_HISTORY_CTE},
on_path AS MATERIALIZED (
    SELECT DISTINCT row_key, tree_id, feature AS neutral FROM walks
    WHERE model_name = 'sampled' AND feature > 0
),
rewalks AS (
    SELECT row_key, neutral, nodes.* FROM on_path JOIN nodes USING (tree_id) WHERE node = 0
    UNION ALL
    SELECT w.row_key, w.neutral, child.*
    FROM rewalks w JOIN scaled s USING (row_key, model_name, feature)
    JOIN nodes child ON child.tree_id = w.tree_id AND child.node = CASE
        WHEN if(w.feature = w.neutral, 0, s.z) <= w.threshold THEN w.left_node ELSE w.right_node END
),
leaves AS MATERIALIZED (SELECT * FROM walks WHERE model_name = 'sampled' AND feature = 0),
changes AS (
    SELECT row_key, neutral, sum(rewalks.share - leaves.share) AS change
    FROM rewalks JOIN leaves USING (row_key, tree_id) WHERE rewalks.feature = 0 GROUP BY ALL
),
compared AS (
    SELECT neutral, tx_class, total / {_TREE_COUNT} AS before,
        (total + coalesce(change, 0)) / {_TREE_COUNT} AS after
    FROM history JOIN (SELECT row_key, sum(share) AS total FROM leaves GROUP BY ALL) USING (row_key)
    CROSS JOIN range(1, 30) features(neutral) LEFT JOIN changes USING (row_key, neutral)
    WHERE tx_class IN (0, 1)
)
SELECT {FEATURE_NAMES}[neutral] AS feature_name, count(*) FILTER (after > 0.5) AS alert_count,
    count(*) FILTER (after > 0.5 AND tx_class = 1) AS caught_frauds,
    count(*) FILTER (before > 0.5 AND after <= 0.5) AS lost_alerts,
    count(*) FILTER (before <= 0.5 AND after > 0.5) AS new_alerts,
    avg(abs(after - before)) AS mean_change
FROM compared GROUP BY neutral
"""
