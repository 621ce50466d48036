"""DuckDB SQL for the plans on the typed history."""

from cardsift.plans.shared_sql import (
    FEATURE_NAMES,
    FEATURE_VALUES,
    KEY_COLUMNS_SQL,
    IS_SCORABLE,
    IS_TRAINABLE,
    build_feature_unpivot_sql,
)
from cardsift.schema import FEATURE_COLUMNS

TRAINING_SET_AUDIT_SQL = f"""
SELECT tx_class, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
    count(*) FILTER ({IS_SCORABLE}) AS scorable_rows,
    count(DISTINCT [{KEY_COLUMNS_SQL}]) AS transaction_count,
    count(*) FILTER (classes > 1) AS conflicting_rows
FROM (
    SELECT *, count(DISTINCT tx_class) OVER (PARTITION BY {KEY_COLUMNS_SQL}) AS classes
    FROM card_history)
GROUP BY tx_class
"""

TRAINING_TABLE_SQL = f"""
SELECT {KEY_COLUMNS_SQL}, max(tx_class) AS tx_class,
    CASE count(ingest_hour) WHEN 0 THEN 'history' WHEN count(*) THEN 'lake' ELSE 'both' END AS origin,
    max(ingest_hour) AS last_hour
FROM (FROM card_history UNION ALL BY NAME FROM lake_rows) WHERE {IS_TRAINABLE} GROUP BY {KEY_COLUMNS_SQL}
"""

FEATURE_VECTORS_SQL = f"""
SELECT row_id, CASE WHEN {IS_SCORABLE} THEN {FEATURE_VALUES} END AS features,
    CAST(tx_class AS DOUBLE) AS label_value, {IS_TRAINABLE} AS usable
FROM card_history
"""

FEATURE_MOMENTS_SQL = f"""
SELECT feature_name, count(value) AS row_count, avg(value) AS mean_value,
    stddev_pop(value) AS population_std, stddev_samp(value) AS sample_std,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT unnest({FEATURE_NAMES}) AS feature_name)
LEFT JOIN ({build_feature_unpivot_sql("card_history")} WHERE {IS_SCORABLE}) USING (feature_name)
GROUP BY feature_name
"""


def _build_scaling_sql(numerator_template: str, stddev_function: str) -> str:
    scaled_columns = (
        f"coalesce({numerator_template.format(name)} / nullif({stddev_function}({name}) OVER (), 0), 0) AS {name}"
        for name in FEATURE_COLUMNS
    )
    return f"SELECT row_id, {', '.join(scaled_columns)} FROM card_history WHERE {IS_SCORABLE}"


UNIT_VARIANCE_SQL = _build_scaling_sql("{0}", "stddev_samp")
Z_SCORE_SQL = _build_scaling_sql("({0} - avg({0}) OVER ())", "stddev_pop")

FEATURE_CORRELATIONS_SQL = f"""
WITH cells AS (
    SELECT row_id, unnest(range(30)) AS place, unnest({FEATURE_NAMES} || ['Class']) AS name,
        unnest({FEATURE_VALUES} || [tx_class]) AS value
    FROM card_history WHERE {IS_TRAINABLE}
)
SELECT a.name AS first_name, b.name AS second_name, count(*) AS row_count,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.place < b.place GROUP BY ALL
"""

_GINI_GAIN = """(2 * (frauds / rows) * (1 - frauds / rows)
    - 2 * left_frauds * (1 - left_frauds / left_rows) / rows
    - 2 * (frauds - left_frauds) * (1 - (frauds - left_frauds) / (rows - left_rows)) / rows)"""

BEST_SPLITS_SQL = f"""
WITH splits AS (
    SELECT DISTINCT feature_name, value AS threshold,
        count(*) OVER up_to AS left_rows, count(*) FILTER (tx_class = 1) OVER up_to AS left_frauds,
        count(*) OVER whole AS rows, count(*) FILTER (tx_class = 1) OVER whole AS frauds
    FROM ({build_feature_unpivot_sql("card_history")} WHERE {IS_TRAINABLE})
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value)
)
SELECT feature_name, threshold, gain, left_rows, left_frauds,
    rows - left_rows AS right_rows, frauds - left_frauds AS right_frauds
FROM (
    SELECT *, {_GINI_GAIN} AS gain FROM splits WHERE left_rows < rows
    QUALIFY gain >= max(gain) OVER (PARTITION BY feature_name) - 1e-12)
QUALIFY threshold = min(threshold) OVER (PARTITION BY feature_name)
"""


def _build_tree_level_sql(depth: int) -> str:
    return f"""
splits_{depth} AS MATERIALIZED (
    SELECT node_no, feature, feature_name, threshold FROM (
        SELECT *, {_GINI_GAIN} AS gain, max(gain) OVER (PARTITION BY node_no) AS best FROM (
            SELECT node_no, feature, feature_name, threshold, count(*) AS rows,
                count(*) FILTER (tx_class = 1) AS frauds,
                count(*) FILTER (features[feature] <= threshold) AS left_rows,
                count(*) FILTER (features[feature] <= threshold AND tx_class = 1) AS left_frauds
            FROM level_{depth}, candidates GROUP BY ALL)
        WHERE left_rows > 0 AND left_rows < rows)
    WHERE best > 1e-9 AND gain >= best - 1e-12
    QUALIFY row_number() OVER (PARTITION BY node_no ORDER BY feature, threshold) = 1
),
level_{depth + 1} AS MATERIALIZED (
    SELECT 2 * node_no + CAST(features[feature] > threshold AS INTEGER) AS node_no, features, tx_class
    FROM level_{depth} JOIN splits_{depth} USING (node_no)
)"""


GINI_TREE_SQL = f"""
WITH candidates AS MATERIALIZED (
    SELECT DISTINCT feature, feature_name, sorted[(k * len(sorted) + 31) // 32] AS threshold
    FROM (
        SELECT feature, feature_name, list(value ORDER BY value) AS sorted
        FROM ({build_feature_unpivot_sql("card_history")} WHERE {IS_TRAINABLE}) GROUP BY ALL), range(1, 32) steps(k)
),
level_0 AS (SELECT 1 AS node_no, {FEATURE_VALUES} AS features, tx_class FROM card_history WHERE {IS_TRAINABLE}),
{", ".join(_build_tree_level_sql(depth) for depth in range(5))}
SELECT node_no, count(*) AS row_count, count(*) FILTER (tx_class = 1) AS fraud_count,
    feature_name, threshold
FROM ({" UNION ALL ".join(f"FROM level_{depth}" for depth in range(6))})
LEFT JOIN ({" UNION ALL ".join(f"FROM splits_{depth}" for depth in range(5))}) USING (node_no)
GROUP BY ALL
"""
