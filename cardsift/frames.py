"""DataFrame helpers for caching, materialization, and size-checked collects and broadcasts."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.session import new_scratch_path

SMALL_TABLE_ROWS = 200_000
SMALL_TABLE_BYTES = 256 << 20
_MERGE_SALTS = 512

Item = TypeVar("Item")
Result = TypeVar("Result")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_small(
    frame: DataFrame, description: str, limit: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect ``frame`` to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def broadcast_if_small(
    frame: DataFrame, limit: int = SMALL_TABLE_ROWS, max_bytes: int = SMALL_TABLE_BYTES
) -> DataFrame:
    """Broadcast ``frame`` if it fits within ``limit`` rows and ``max_bytes``; otherwise return it unchanged."""
    arrow_table = frame.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit or arrow_table.nbytes > max_bytes:
        return frame
    return broadcast(frame.sparkSession.createDataFrame(arrow_table, frame.schema))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def merge_salt() -> Column:
    """Return a salt column for merging sketches, which are large even after map-side aggregation.

    Without this extra grouping key, a single task would merge all the partial sketches of a group.
    """
    return (spark_partition_id() % _MERGE_SALTS).alias("lane")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the context. Blocks lost on executor failure are recomputed."""
    frame.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frame
    finally:
        frame.unpersist()


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the shared scratch directory and read it back, so later actions see the same rows."""
    spark = frame.sparkSession
    location = new_scratch_path(spark, purpose)
    frame.write.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


def concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 5,
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small stages can use otherwise idle executors."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
