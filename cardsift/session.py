"""Spark session setup for the CLI jobs, and shared scratch paths for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Mapping
from functools import cache

from pyspark.sql import SparkSession

from cardsift.sources.object_store import object_store_settings

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Use RocksDB: alert deduplication keeps state for every alerted transaction, which may outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "cardsift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session with the object store settings from the environment."""
    hadoop_conf = {
        f"spark.hadoop.{key}": value for key, value in object_store_settings().items()
    }
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SETTINGS, **hadoop_conf, **(settings or {})}
    ).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _get_local_scratch_dir()
    return f"{base_dir.rstrip('/')}/cardsift/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='cardsift-')}"
