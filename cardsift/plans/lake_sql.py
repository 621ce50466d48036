"""DuckDB SQL for the lake plans."""

from cardsift.plans.shared_sql import (
    AMOUNT_RULE,
    FEATURE_VALUES,
    FINITE_AMOUNT_SUM,
    KEY_COLUMNS_SQL,
    MESSAGE_FIELD_NAMES,
    NUMBER_PATTERN,
    IS_SCORABLE,
    SCORED_LAKE_CTE,
    TRANSACTIONS_CTE,
    build_feature_unpivot_sql,
    scores,
)
from cardsift.schema import (
    KEY_TO_COLUMN,
    COMPONENT_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
    NUMERIC_KEYS,
)
from cardsift.sources.lake import ROWS_PER_FILE

_HOUR_FORMAT = "'%Y-%m-%d--%H'"

ARCHIVED_ROWS_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT partition_no, offset_no, strftime(sent_at, {_HOUR_FORMAT}) AS ingest_hour, {KEY_COLUMNS_SQL}, tx_class
FROM messages WHERE is_typed
"""

ARCHIVED_FIELDS_SQL = f"""
WITH {TRANSACTIONS_CTE},
channels AS (SELECT partition_no, offset_no, content AS channel FROM fields WHERE key = 'channel' AND kind = 'string'),
devices AS (
    SELECT partition_no, offset_no,
        last(if(part.type = 'VARCHAR', part.value ->> '$', NULL) ORDER BY part.id)
            FILTER (part.key = 'os') AS device_os,
        last(if(part.type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), part.value ->> '$', NULL)::DOUBLE ORDER BY part.id)
            FILTER (part.key = 'Amount') AS any_amount
    FROM (FROM fields WHERE key = 'device' AND kind = 'object'), json_each(content) part GROUP BY ALL
)
SELECT partition_no, offset_no, strftime(sent_at, {_HOUR_FORMAT}) AS ingest_hour, {KEY_COLUMNS_SQL}, tx_class,
    channel, device_os, if(isnan(any_amount), NULL, any_amount) AS device_amount
FROM messages LEFT JOIN channels USING (partition_no, offset_no) LEFT JOIN devices USING (partition_no, offset_no)
WHERE is_typed
"""

UNLABELLED_ARCHIVE_SQL = f"""
WITH {TRANSACTIONS_CTE}
SELECT partition_no, offset_no, strftime(sent_at, {_HOUR_FORMAT}) AS ingest_hour, {KEY_COLUMNS_SQL},
    if(class_kind IS NULL, NULL, tx_class) AS tx_class,
    class_kind IS NOT NULL AND {IS_SCORABLE} AND messages.tx_class IN (0, 1) AS usable
FROM messages WHERE is_typed
"""

_TRANSACTION_JOIN_CONDITION = " AND ".join(
    f"lake.{column} IS NOT DISTINCT FROM labels.{column}"
    for column in TRANSACTION_KEY_COLUMNS
)

CORRECTED_ROWS_SQL = f"""
WITH labels AS (
    SELECT {KEY_COLUMNS_SQL}, max(tx_class) AS confirmed FROM card_history WHERE tx_class IN (0, 1) GROUP BY ALL
)
SELECT lake.* EXCLUDE (file_name, tx_class), coalesce(confirmed, lake.tx_class) AS tx_class,
    if(confirmed != lake.tx_class, lake.tx_class, NULL) AS previous_class
FROM lake_rows lake LEFT JOIN labels ON {_TRANSACTION_JOIN_CONDITION}
"""

_REPAIRED_NUMERIC_COLUMNS = ", ".join(
    f"max(mended) FILTER (key = '{key}') AS {KEY_TO_COLUMN[key]}"
    for key in NUMERIC_KEYS
)

_RECOVERED_CTE = f"""{TRANSACTIONS_CTE},
repairs AS (
    SELECT *, if(kind = 'string' AND regexp_full_match(content, '{NUMBER_PATTERN}'), CAST(content AS DOUBLE), number)
        AS mended,
        CASE WHEN mended IS NOT NULL THEN TRY_CAST(trunc(mended) AS INTEGER)
            WHEN kind = 'boolean' THEN CAST(content = 'true' AS INTEGER)
            WHEN kind = 'string' AND regexp_full_match(content, ' *[+-]?[0-9]+ *') THEN TRY_CAST(content AS INTEGER)
        END AS whole
    FROM fields WHERE key IN {MESSAGE_FIELD_NAMES}
),
recovered AS (
    SELECT partition_no, offset_no, strftime(sent_at, {_HOUR_FORMAT}) AS ingest_hour, {_REPAIRED_NUMERIC_COLUMNS},
        coalesce(max(whole) FILTER (key = 'Class'), 0) AS tx_class
    FROM repairs GROUP BY partition_no, offset_no, sent_at
    HAVING bool_and(if(key = 'Class', whole IS NOT NULL, mended IS NOT NULL OR kind = 'null'))
)"""

RECOVERED_MESSAGES_SQL = f"""
WITH {_RECOVERED_CTE}
SELECT partition_no, offset_no, if(ingest_hour IS NULL, 'rejected', 'recovered') AS status,
    recovered.* EXCLUDE (partition_no, offset_no)
FROM (SELECT partition_no, offset_no FROM messages WHERE NOT is_typed)
LEFT JOIN recovered USING (partition_no, offset_no)
"""

LATE_ALERTS_SQL = f"""
WITH RECURSIVE {_RECOVERED_CTE},
mended AS MATERIALIZED (
    SELECT * FROM recovered JOIN (
        SELECT partition_no, offset_no, row_key, {AMOUNT_RULE} AS met_rule, {IS_SCORABLE} AS was_scored
        FROM messages WHERE NOT is_typed) USING (partition_no, offset_no)
), {scores("mended")}
SELECT partition_no, offset_no, amount, CAST({AMOUNT_RULE} AND NOT met_rule AS BIGINT) AS rule_alerts,
    CAST(coalesce(fraud_probability > 0.5, false) AND NOT was_scored AS BIGINT) AS model_alerts
FROM served
"""

ARCHIVED_LINES_SQL = (
    f"SELECT * EXCLUDE (partition_no, offset_no) FROM ({ARCHIVED_ROWS_SQL})"
)

HOURLY_CELLS_SQL = f"""
SELECT ingest_hour, count(*) AS row_count, count(*) FILTER (tx_class = 1) AS fraud_count,
    CAST(sum(len(list_filter(cells, lambda x: x IS NULL))) AS BIGINT) AS null_cells,
    CAST(sum(len(list_filter(cells, lambda x: isnan(x)))) AS BIGINT) AS nan_cells,
    CAST(sum(len(list_filter(cells, lambda x: isinf(x)))) AS BIGINT) AS infinite_cells,
    {FINITE_AMOUNT_SUM} AS amount_total
FROM (SELECT *, [{KEY_COLUMNS_SQL}] AS cells FROM lake_rows) GROUP BY ingest_hour
"""

_MIGRATED_NUMERIC_COLUMNS = ", ".join(
    f"TRY_CAST(cells[{index}] AS DOUBLE) AS {column}"
    for index, column in enumerate(TRANSACTION_KEY_COLUMNS, 1)
)

MIGRATED_ROWS_SQL = rf"""
SELECT ingest_hour, file_name, line_no, {_MIGRATED_NUMERIC_COLUMNS},
    TRY_CAST(cells[31] AS INTEGER) AS tx_class
FROM (SELECT *, string_split(line[4:-2], ', ') AS cells FROM lake_text_lines)
WHERE NOT starts_with(file_name, '.') AND starts_with(line, '+I[') AND ends_with(line, ']')
    AND len(cells) = 31 AND regexp_full_match(cells[31], '-?[0-9]+') AND tx_class IS NOT NULL
    AND list_bool_and(
        list_transform(cells[:30], lambda cell: regexp_full_match(cell, 'null|{NUMBER_PATTERN}')))
"""

COMPACTED_HOURS_SQL = f"""
SELECT ingest_hour, count(DISTINCT file_name) AS files_before,
    CAST(ceil(count(*) / {ROWS_PER_FILE}) AS BIGINT) AS files_after, count(*) AS row_count,
    count(*) FILTER (tx_class = 1) AS fraud_count, {FINITE_AMOUNT_SUM} AS amount_total
FROM lake_rows GROUP BY ingest_hour
"""

DEDUPLICATED_ROWS_SQL = f"""
SELECT {KEY_COLUMNS_SQL}, if(bool_or(tx_class = 1), 1, max(tx_class)) AS tx_class,
    min(ingest_hour) AS ingest_hour, count(*) AS copy_count
FROM lake_rows GROUP BY {KEY_COLUMNS_SQL}
"""

BACKFILLED_ALERTS_SQL = f"""
WITH {SCORED_LAKE_CTE}
SELECT ingest_hour, file_name, tx_time, amount, tx_class, fraud_probability
FROM served WHERE fraud_probability > 0.5
"""

HOURLY_SUMMARY_SQL = f"""
WITH hours AS (
    SELECT strftime(unnest(generate_series(strptime(min(ingest_hour), {_HOUR_FORMAT}),
        strptime(max(ingest_hour), {_HOUR_FORMAT}), INTERVAL 1 HOUR)), {_HOUR_FORMAT}) AS ingest_hour
    FROM lake_rows
)
SELECT ingest_hour, count(tx_class) AS row_count, count(*) FILTER (tx_class = 1) AS fraud_count,
    count(*) FILTER ({AMOUNT_RULE}) AS large_count, {FINITE_AMOUNT_SUM} AS amount_total,
    coalesce(sum(amount) FILTER (isfinite(amount) AND tx_class = 1), 0) AS fraud_amount,
    max(amount) FILTER (isfinite(amount)) AS amount_max,
    fraud_count / nullif(row_count, 0) AS fraud_rate
FROM hours LEFT JOIN lake_rows USING (ingest_hour) GROUP BY ingest_hour
"""

QUALITY_PROFILE_SQL = f"""
WITH checked AS (
    SELECT *, [false] || list_transform({FEATURE_VALUES}, lambda x: NOT coalesce(isfinite(x), false))
        || [tx_class NOT IN (0, 1)] AS faults
    FROM lake_rows
)
SELECT ingest_day, column_name, count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (isnan(value)) AS nan_count, count(*) FILTER (isinf(value)) AS infinite_count,
    count(*) FILTER (isfinite(value)) AS finite_count,
    min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
    count(*) FILTER (at_fault AND fault_count = 1) AS sole_fault_count
FROM (
    SELECT ingest_hour[:10] AS ingest_day, unnest({MESSAGE_FIELD_NAMES}) AS column_name,
        unnest([{KEY_COLUMNS_SQL}, tx_class]) AS value, unnest(faults) AS at_fault,
        len(list_filter(faults, lambda fault: fault)) AS fault_count
    FROM checked)
GROUP BY ingest_day, column_name
"""

REVIEW_QUEUE_SQL = f"""
WITH {SCORED_LAKE_CTE}
SELECT ingest_hour, CAST(row_number() OVER (PARTITION BY ingest_hour ORDER BY fraud_probability DESC,
        amount DESC, tx_time NULLS LAST, {", ".join(COMPONENT_COLUMNS)}) AS INTEGER) AS queue_rank,
    tx_time, amount, fraud_probability, count(*) AS copy_count
FROM served WHERE fraud_probability IS NOT NULL
GROUP BY ingest_hour, fraud_probability, {KEY_COLUMNS_SQL} QUALIFY queue_rank <= 10
"""

FEATURE_DRIFT_SQL = f"""
WITH past AS ({build_feature_unpivot_sql("card_history", "'history' AS part")} WHERE {IS_SCORABLE}),
recent AS ({build_feature_unpivot_sql("lake_rows", "ingest_hour[:10] AS part")} WHERE {IS_SCORABLE}),
edges AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM past GROUP BY feature)
),
shares AS (
    SELECT part, feature_name, bin, count(*) AS row_count,
        (count(*) FILTER (len(list_filter(edges, lambda edge: edge < value)) = bin) + 0.5)
            / (count(*) + 5) AS share
    FROM (FROM past UNION ALL FROM recent) JOIN edges USING (feature), range(10) bins(bin)
    GROUP BY part, feature_name, bin
)
SELECT a.part AS ingest_day, feature_name, a.row_count,
    sum((a.share - b.share) * ln(a.share / b.share)) AS psi, psi > 0.2 AS drifted
FROM shares a JOIN shares b USING (feature_name, bin)
WHERE a.part <> 'history' AND b.part = 'history' GROUP BY a.part, feature_name, a.row_count
"""
