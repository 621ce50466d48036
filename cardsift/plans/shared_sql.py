"""DuckDB SQL fragments and common table expressions (CTEs) shared across plans."""

from cardsift.schema import (
    KEY_TO_COLUMN,
    FEATURE_KEYS,
    FEATURE_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
    MESSAGE_KEYS,
    NUMERIC_KEYS,
)

KEY_COLUMNS_SQL = ", ".join(TRANSACTION_KEY_COLUMNS)
FEATURE_VALUES = f"[{', '.join(FEATURE_COLUMNS)}]"
FEATURE_NAMES = str(list(FEATURE_KEYS))
MESSAGE_FIELD_NAMES = str(list(MESSAGE_KEYS))

IS_SCORABLE = f"coalesce({' AND '.join(f'isfinite({column})' for column in FEATURE_COLUMNS)}, false)"
IS_TRAINABLE = f"coalesce({IS_SCORABLE} AND tx_class IN (0, 1), false)"
AMOUNT_RULE = "coalesce(amount > 2000 AND NOT isnan(amount), false)"
FINITE_AMOUNT_SUM = "coalesce(sum(amount) FILTER (isfinite(amount)), 0)"
NUMBER_PATTERN = (
    r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)"
)


def _build_message_ctes(table: str, payload_expr: str) -> str:
    """Build CTEs for each record's last value per key (``fields``) and every decoded message (``messages``)."""
    numeric_columns = ", ".join(
        f"max(number) FILTER (key = '{key}') AS {KEY_TO_COLUMN[key]}"
        for key in NUMERIC_KEYS
    )
    # json_valid alone is too lenient: DuckDB accepts trailing commas and other spellings of NaN and infinity.
    return rf"""
texts AS MATERIALIZED (
    SELECT *, coalesce(
        json_valid(text) AND regexp_matches(bare, '^\s*\{{')
        AND NOT regexp_matches(bare, ',\s*[\]}}]|-NaN')
        AND NOT regexp_matches(
            regexp_replace(bare, 'true|false|null|NaN|Infinity|[0-9][eE]', '', 'g'), '[A-Za-z]'),
        false) AS is_record
    FROM (
        SELECT *, regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS bare
        FROM (SELECT *, {payload_expr} AS text FROM {table}))
),
fields AS MATERIALIZED (
    SELECT partition_no, offset_no, sent_at, key, json_extract_string(value, '$') AS content,
        CASE WHEN type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(content AS DOUBLE) END AS number,
        CASE WHEN isfinite(number) THEN 'number' WHEN number IS NOT NULL THEN 'non_finite'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind
    FROM texts, json_each(CASE WHEN is_record THEN text ELSE '{{}}' END)
    QUALIFY id = max(id) OVER (PARTITION BY partition_no, offset_no, key)
),
messages AS MATERIALIZED (
    SELECT * EXCLUDE (offenders), coalesce(offenders, []) AS mistyped,
        CASE WHEN NOT is_record THEN NULL
            WHEN class_kind IS NULL THEN 0
            WHEN class_kind = 'number' THEN TRY_CAST(trunc(class_number) AS INTEGER)
            WHEN class_kind = 'boolean' THEN CAST(class_content = 'true' AS INTEGER)
            WHEN class_kind = 'string' AND regexp_full_match(class_content, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(class_content) AS INTEGER)
        END AS tx_class,
        tx_class IS NOT NULL AND len(mistyped) = 0 AS is_typed,
        CASE WHEN is_fraud THEN 'model' ELSE 'rule' END AS detector,
        row_number() OVER () AS row_key
    FROM texts LEFT JOIN (
        SELECT partition_no, offset_no, {numeric_columns},
            max(number) FILTER (key = 'Class') AS class_number,
            max(kind) FILTER (key = 'Class') AS class_kind,
            max(content) FILTER (key = 'Class') AS class_content,
            bool_or(content = 'true') FILTER (key = 'is_fraud' AND kind = 'boolean') AS is_fraud,
            list(key ORDER BY list_position({list(NUMERIC_KEYS)}, key))
                FILTER (key IN {NUMERIC_KEYS} AND number IS NULL AND kind <> 'null') AS offenders
        FROM fields GROUP BY partition_no, offset_no
    ) USING (partition_no, offset_no)
)"""


def scores(table: str) -> str:
    """Build CTEs for the decision paths (``walks``) and probabilities (``scores``) of scorable rows in ``table``."""
    return f"""
nodes AS MATERIALIZED (
    SELECT model_name, tree_id, generate_subscripts(thresholds, 1) - 1 AS node,
        unnest(split_features) + 1 AS feature, unnest(thresholds) AS threshold,
        unnest(left_nodes) AS left_node, unnest(right_nodes) AS right_node,
        unnest(fraud_shares) AS share
    FROM saved_trees
),
scaled AS MATERIALIZED (
    SELECT row_key, model_name, generate_subscripts(centers, 1) AS feature,
        (unnest({FEATURE_VALUES}) - unnest(centers)) / unnest(scales) AS z
    FROM {table}, saved_models WHERE {IS_SCORABLE}
),
walks AS (
    SELECT row_key, nodes.*, 0 AS credited, CAST(0 AS DOUBLE) AS credit
    FROM {table}, nodes WHERE {IS_SCORABLE} AND node = 0
    UNION ALL
    SELECT w.row_key, child.*, w.feature, child.share - w.share
    FROM (
        SELECT walks.*, if(z <= threshold, left_node, right_node) AS next_node
        FROM walks LEFT JOIN scaled USING (row_key, model_name, feature) WHERE feature > 0) w
    JOIN nodes child ON child.tree_id = w.tree_id AND child.node = w.next_node
),
scores AS MATERIALIZED (
    SELECT row_key, model_name, sum(share) / count(*) AS fraud_probability
    FROM walks WHERE feature = 0 GROUP BY ALL
),
served AS (
    SELECT * FROM {table} LEFT JOIN (SELECT * FROM scores WHERE model_name = 'sampled') USING (row_key)
)"""


def build_feature_unpivot_sql(table: str, id_columns: str = "tx_class") -> str:
    """Build a query that unpivots the features into ``feature`` (1-based index), ``feature_name`` and ``value``."""
    return f"""SELECT {id_columns}, unnest(range(1, {len(FEATURE_COLUMNS) + 1})) AS feature,
        unnest({FEATURE_NAMES}) AS feature_name, unnest({FEATURE_VALUES}) AS value FROM {table}"""


TRANSACTIONS_CTE = _build_message_ctes("tx_messages", "payload")
ALERTS_CTE = _build_message_ctes("alert_messages", "try(decode(payload))")
SCORED_TRANSACTIONS_CTE = f"RECURSIVE {TRANSACTIONS_CTE}, {scores('messages')}"
SCORED_HISTORY_CTE = f"""RECURSIVE
history AS (SELECT row_id AS row_key, * FROM card_history), {scores("history")}"""
SCORED_LAKE_CTE = f"""RECURSIVE
lake AS MATERIALIZED (SELECT row_number() OVER () AS row_key, * FROM lake_rows), {scores("lake")}"""

_CSV_VALUES = ", ".join(
    f"CASE WHEN status = 'ok' THEN TRY_CAST(fields[{index}] AS DOUBLE) END AS {column}"
    for index, column in enumerate(KEY_TO_COLUMN.values(), 1)
)

CSV_ROWS_CTE = rf"""
csv_fields AS MATERIALIZED (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:[^",]|"[^"]*"?)*)', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\1')) AS fields
    FROM history_lines WHERE line_no > 1
),
csv_rows AS (
    SELECT file_name, line_no,
        CASE WHEN len(fields) <> 31 THEN 'field_count'
            WHEN list_bool_and(list_transform(
                fields, lambda field: regexp_full_match(field, '{NUMBER_PATTERN}?'))) THEN 'ok'
            ELSE 'bad_number' END AS status,
        {_CSV_VALUES}
    FROM csv_fields
)"""
