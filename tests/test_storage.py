"""Tests for result tables, topics and object store configuration."""

import json
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from cardsift.frames import broadcast_if_small, collect_small, create_local_df
from cardsift.functions import times
from cardsift.functions.headers import headers
from cardsift.session import new_scratch_path
from cardsift.sources.object_store import object_store_settings
from cardsift.sources.tables import (
    MicroBatch,
    BatchTable,
    merge_partitions,
    read_table,
    replace_partitions,
)
from cardsift.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from tests.support import inject_move_failure

SCHEMA = "day string, n bigint"


def create_daily_df(spark, *rows):
    return create_local_df(spark, rows, SCHEMA)


def content(table) -> list:
    return sorted(map(tuple, table.read().collect()))


def plain(spark, path) -> list:
    return sorted(
        map(
            tuple,
            spark.read.schema(SCHEMA).parquet(str(path)).select("day", "n").collect(),
        )
    )


def highest(stored, changes):
    return stored.unionByName(changes).groupBy("day").agg(F.max("n").alias("n"))


def test_replace_partitions_overwrites_or_clears_only_selected_partitions(
    spark, tmp_path
):
    replace_partitions(
        create_daily_df(spark, ("a", 1), ("b", 2), ("c", 3)), str(tmp_path), "day"
    )
    replace_partitions(
        create_daily_df(spark, ("b", 20)), str(tmp_path), "day", lambda day: day >= "b"
    )
    assert plain(spark, tmp_path) == [("a", 1), ("b", 20)]
    with pytest.raises(ValueError, match="outside"):
        replace_partitions(
            create_daily_df(spark, ("a", 9)),
            str(tmp_path),
            "day",
            lambda day: day == "b",
        )
    replace_partitions(create_daily_df(spark), str(tmp_path), "day")
    assert plain(spark, tmp_path) == []


def test_failed_write_or_audit_leaves_table_unchanged(spark, tmp_path):
    replace_partitions(create_daily_df(spark, ("a", 1)), str(tmp_path), "day")

    def fail_audit(staged_df):
        assert staged_df.select("day", "n").collect() == [("a", 2)]
        raise RuntimeError("refused")

    with pytest.raises(RuntimeError, match="refused"):
        replace_partitions(
            create_daily_df(spark, ("a", 2)), str(tmp_path), "day", audit=fail_audit
        )
    with pytest.raises(Exception, match="broken row"):
        error_expr = raise_error("broken row").isNull()
        merge_partitions(
            create_daily_df(spark, ("a", 2)),
            str(tmp_path),
            "day",
            lambda stored, _: stored.filter(error_expr),
        )
    assert plain(spark, tmp_path) == [("a", 1)]


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    merge_partitions(
        create_daily_df(spark, ("a", 1), ("b", 1)), str(tmp_path), "day", highest
    )
    original_files = list(tmp_path.glob("day=a/*"))
    for _ in range(2):
        merge_partitions(
            create_daily_df(spark, ("b", 2), ("c", 1)), str(tmp_path), "day", highest
        )
    assert plain(spark, tmp_path) == [("a", 1), ("b", 2), ("c", 1)]
    assert list(tmp_path.glob("day=a/*")) == original_files


@pytest.mark.parametrize("move", [1, 2, 3, 4])
def test_interrupted_partition_swap_stays_readable_and_preserves_later_appends(
    spark, tmp_path, monkeypatch, move
):
    replace_partitions(create_daily_df(spark, ("a", 1)), str(tmp_path), "day")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        inject_move_failure(patch, move)
        replace_partitions(create_daily_df(spark, ("a", 2)), str(tmp_path), "day")
    expected_row = ("a", 2 if move == 4 else 1)
    assert read_table(spark, str(tmp_path), SCHEMA).select("day", "n").collect() == [
        expected_row
    ]
    create_daily_df(spark, ("a", 7)).write.mode("append").partitionBy("day").parquet(
        str(tmp_path)
    )
    merge_partitions(create_daily_df(spark, ("b", 1)), str(tmp_path), "day", highest)
    assert plain(spark, tmp_path) == [expected_row, ("a", 7), ("b", 1)]


def test_completed_batch_group_is_compacted_into_one_file(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, batches_per_folder=3)
    for batch_id in (0, 1, 2, 3, 3, 4):
        table.append(create_daily_df(spark, ("a", batch_id)), MicroBatch("q", batch_id))
    assert (
        content(table)
        == plain(spark, tmp_path)
        == [("a", batch_id) for batch_id in range(5)]
    )
    assert [
        len(list(tmp_path.glob(f"batch_group={group}/*.parquet"))) for group in (0, 1)
    ] == [1, 2]


def test_batch_table_ignores_replays_and_failed_writes(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert content(table) == []
    with pytest.raises(Exception, match="stopped"):
        table.append(
            create_daily_df(spark, ("lost", 0)).filter(
                "raise_error('stopped') IS NULL"
            ),
            MicroBatch("q", 0),
        )
    for row, batch_id in [(("a", 1), 0), (("a", 9), 0), (("b", 2), 1)]:
        table.append(create_daily_df(spark, row), MicroBatch("q", batch_id))
    assert content(table) == [("a", 1), ("b", 2)]
    assert [path.name for path in tmp_path.glob("[!_]*")] == ["batch_group=0"]


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = spark.range(100, numPartitions=3).select(
        col("id").cast("string").alias("payload"), headers(no="id")
    )
    published = [
        topic.publish(messages_df, batch)
        for batch in (
            MicroBatch("a"),
            MicroBatch("a"),
            MicroBatch("a", 1),
            MicroBatch("b"),
            None,
        )
    ]
    assert published == [True, False, True, True, True]
    stored_df = topic.read(spark)
    assert (
        stored_df.count()
        == stored_df.select("partition_no", "offset_no").distinct().count()
        == 400
    )
    assert stored_df.filter("headers.no = payload").count() == 400


def test_kafka_reader_resumes_from_committed_offsets():
    topic = KafkaTopic("broker:9092", "alerts").starting_at({1: 2**40}, range(3))
    assert json.loads(topic.reader_options()["startingOffsets"]) == {
        "alerts": {"0": -2, "1": 2**40, "2": -2}
    }


def test_kafka_uri_is_parsed_into_connector_options():
    topic = open_topic(
        "kafka://one:9092,two:9092/transactions?minPartitions=64&kafka.acks=all"
    )
    assert topic == KafkaTopic(
        "one:9092,two:9092",
        "transactions",
        {"minPartitions": "64", "kafka.acks": "all"},
    )
    assert topic.reader_options()["startingOffsets"] == "earliest"
    assert topic.reader_options()["subscribe"] == "transactions"
    assert topic.writer_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "topic": "transactions",
        "kafka.acks": "all",
    }
    assert open_topic("hdfs://cluster/topics/t") == FolderTopic(
        "hdfs://cluster/topics/t"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://one:9092")


def test_converts_to_and_from_kafka_schema(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 123456)
    duplicate_headers = [{"key": "k", "value": b"old"}, {"key": "k", "value": b"new"}]
    kafka_df = create_local_df(
        spark,
        [
            (
                3,
                2**40,
                sent_at.replace(tzinfo=timezone.utc),
                b"\xff{}",
                duplicate_headers,
            ),
            (3, 0, None, None, None),
        ],
        "partition int, offset bigint, timestamp timestamp, value binary, "
        "headers array<struct<key string, value binary>>",
    )
    messages_df = from_kafka(kafka_df).sort("offset_no")
    assert messages_df.drop("payload").collect() == [
        (3, 0, None, None),
        (3, 2**40, sent_at, {"k": "new"}),
    ]
    assert to_kafka(messages_df).collect() == [
        (None, None),
        (b"\xff{}", [("k", b"new")]),
    ]


def test_object_store_settings_come_only_from_environment():
    assert object_store_settings({}) == {"fs.s3a.path.style.access": "true"}
    # Dummy credentials for testing only.
    environment = {
        "AWS_ENDPOINT_URL": "http://store.test",
        "AWS_ACCESS_KEY_ID": "id",
        "AWS_SECRET_ACCESS_KEY": "key",
    }
    assert object_store_settings(environment) == {
        "fs.s3a.endpoint": "http://store.test",
        "fs.s3a.access.key": "id",
        "fs.s3a.secret.key": "key",
        "fs.s3a.path.style.access": "true",
    }
    with pytest.raises(ValueError):
        object_store_settings({"AWS_ACCESS_KEY_ID": "id"})


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_fake_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf=SimpleNamespace(get=lambda *_: checkpoint_dir)
        )

    assert Path(
        new_scratch_path(make_fake_session("yarn", "/shared/"), "x")
    ).is_relative_to("/shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", None), "x")


def test_only_small_dataframes_are_broadcast_or_collected(spark):
    df = spark.range(10)
    assert (
        "broadcast"
        in broadcast_if_small(df, 10)._jdf.queryExecution().analyzed().toString()
    )
    assert (
        broadcast_if_small(df, 9) is df
        and broadcast_if_small(df, 10, max_bytes=79) is df
    )
    with pytest.raises(ValueError, match="at most 9 numbers"):
        collect_small(df, "numbers", 9)


def test_time_functions_ignore_session_timezone_dst_gap(spark):
    df = create_local_df(
        spark, [(datetime(2025, 3, 9, 2, 30, 0, 500),)], "at timestamp_ntz"
    )
    result_df = df.withColumn("name", times.format_hour("at")).select(
        "name",
        times.truncate_to_hour("at"),
        times.parse_hour("name"),
        times.seconds_since("2025-03-09 00:00:00", "at").cast("double"),
    )
    assert result_df.first() == (
        "2025-03-09--02",
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 9, 2),
        9000.0005,
    )
