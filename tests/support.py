"""Synthetic test data builders and assertion helpers."""

import itertools
import json
import math
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardsift.frames import create_local_df
from cardsift.operators.forest import Forest, Scaler, Tree
from cardsift.schema import (
    FEATURE_KEYS,
    FEATURE_COLUMNS,
    TRANSACTION_KEY_COLUMNS,
    TRANSACTION_SCHEMA,
)
from cardsift.sources import storage
from cardsift.sources.topics import MESSAGE_SCHEMA, FolderTopic

NAN, INF = math.nan, math.inf
NOON = datetime(2025, 3, 12, 12)
ROW_SCHEMA = (
    f"row_id bigint, {TRANSACTION_SCHEMA}, ingest_hour string, file_name string"
)


class FixtureTables:
    """A directory of Parquet test tables, each exposed as a DuckDB view."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for table_path in folder.glob("*.parquet"):
            source = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            self._database.execute(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._database.sql(sql).arrow())

    def rows(self, sql: str) -> list[tuple]:
        return self._database.sql(sql).fetchall()


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert [_normalise_type(field.type) for field in actual_table.schema] == [
        _normalise_type(f.type) for f in expected.schema
    ]
    assert_same_rows(_to_tuples(actual_table), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _normalise_type(data_type: pa.DataType) -> str:
    return "list" if pa.types.is_list(data_type) else str(data_type)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float | list | None)]
    rounded = [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact, rounded


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def record(**fields) -> str:
    """Build a JSON payload with all 31 keys defaulting to 0. Keys set to ``...`` are omitted."""
    values = {"Time": 0.0, **dict.fromkeys(FEATURE_KEYS, 0.0), "Class": 0.0, **fields}
    return json.dumps({key: value for key, value in values.items() if value is not ...})


def _make_message_table(
    payloads, first_offset: int, partition_no: int, times
) -> pa.Table:
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    count = len(encoded)
    sent_at = [NOON + timedelta(seconds=seconds) for seconds in times or [0] * count]
    return pa.table(
        {
            "partition_no": pa.array([partition_no] * count, pa.int64()),
            "offset_no": pa.array(
                range(first_offset, first_offset + count), pa.int64()
            ),
            "sent_at": pa.array(sent_at, pa.timestamp("us")),
            "payload": pa.array(encoded, pa.binary()),
        }
    )


def make_message_df(spark: SparkSession, payloads, times=None) -> DataFrame:
    """Build a DataFrame of messages at offsets 0, 1, ... in partition 0, sent ``times`` seconds after noon."""
    rows = [
        (*row, None) for row in _to_tuples(_make_message_table(payloads, 0, 0, times))
    ]
    df = create_local_df(
        spark, rows, MESSAGE_SCHEMA.replace("payload string", "payload binary")
    )
    return df.withColumn("payload", df.payload.cast("string"))


def send_messages(
    topic: FolderTopic,
    payloads,
    first_offset: int = 0,
    partition_no: int = 0,
    times=None,
):
    """Write the messages to the topic directory as a single Parquet file."""
    topic_dir = Path(topic.location.removeprefix("file:"))
    topic_dir.mkdir(parents=True, exist_ok=True)
    temp_path = topic_dir / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(
        _make_message_table(payloads, first_offset, partition_no, times), temp_path
    )
    temp_path.rename(topic_dir / temp_path.name[1:])


def make_transaction_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a typed DataFrame usable as history or data lake input. Missing transaction fields default to 0."""
    defaults = {**dict.fromkeys(TRANSACTION_KEY_COLUMNS, 0.0), "tx_class": 0}
    defaults |= {"ingest_hour": "2025-03-07--00", "file_name": "tx-0.parquet"}
    full_rows = [
        {"row_id": row_id, **defaults, **row}.values()
        for row_id, row in enumerate(rows)
    ]
    return create_local_df(spark, full_rows, ROW_SCHEMA)


def make_random_rows(count: int, seed: int = 1, digits: int = 3) -> list[dict]:
    """Generate random transactions whose fraud label depends mainly on ``v1`` and ``v2``."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(count, len(FEATURE_COLUMNS))).round(digits)
    labels = features[:, 0] - features[:, 1] + 0.3 * rng.normal(size=count) > 1.5
    return [
        {
            "tx_time": float(i),
            **dict(zip(FEATURE_COLUMNS, row.tolist())),
            "tx_class": int(is_fraud),
        }
        for i, (row, is_fraud) in enumerate(zip(features, labels))
    ]


def make_tree(*nodes: tuple) -> Tree:
    """Build a tree from ``(feature, threshold, left, right, fraud probability)`` node tuples."""
    return Tree(*(np.array(column) for column in zip(*nodes)))


def leaf(fraud_probability: float) -> tuple:
    return -1, 0.0, -1, -1, fraud_probability


def forest(*trees: Tree, name: str = "test") -> Forest:
    """Build a forest model that leaves the features unscaled."""
    return Forest(name, Scaler(FEATURE_KEYS, np.zeros(29), np.ones(29)), trees)


def make_stump(feature_index: int = 0, name: str = "stump") -> Forest:
    """Build a decision stump model that flags exactly the rows where the given feature exceeds 1."""
    return forest(
        make_tree((feature_index, 1.0, 1, 2, 0.5), leaf(0.0), leaf(1.0)), name=name
    )


def roc_area(scores, labels) -> float:
    """Compute ROC AUC by pairwise comparison of fraud and non-fraud scores."""
    scores = np.asarray(scores)
    is_fraud = np.asarray(labels) == 1
    return float((np.sign(scores[is_fraud, None] - scores[~is_fraud]) + 1).mean() / 2)


def f1(predictions, labels) -> float:
    predictions = np.asarray(predictions, bool)
    is_fraud = np.asarray(labels) == 1
    return 2 * (predictions & is_fraud).sum() / (predictions.sum() + is_fraud.sum())


def inject_move_failure(monkeypatch, fail_at: int, within: str = "") -> None:
    """Raise ``OSError`` instead of the ``fail_at``-th file or directory move, counting only paths under ``within``."""
    original_move = storage.Path.move_to
    move_counter = itertools.count(1)

    def failing_move(path, target):
        if path.location.startswith(within) and next(move_counter) == fail_at:
            raise OSError("stopped")
        original_move(path, target)

    monkeypatch.setattr(storage.Path, "move_to", failing_move)
