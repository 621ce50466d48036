"""Output tables with idempotent writes, stored as plain Parquet folders that any reader can open."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cardsift.frames import cached, collect_small, create_local_df
from cardsift.sources.folders import (
    append_idempotent,
    new_staging_path,
    recover_interrupted_swap,
    list_swap_backups,
    swap_folders,
)
from cardsift.sources.storage import Path

# One hour of micro-batches at a five-second trigger interval.
BATCHES_PER_FOLDER = 720


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch of a streaming query. A batch replayed after a restart keeps the same identity."""

    writer: str
    number: int = 0

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.number:010d}"


def read_table(
    spark: SparkSession, location: str, schema: str | StructType
) -> DataFrame:
    """Read a table, including partition backups left by an interrupted swap. A missing table reads as empty."""
    root = Path(spark, location)
    if not root.exists():
        return create_local_df(spark, [], schema)
    df = spark.read.schema(schema).parquet(root.location)
    for folder in list_swap_backups(root):
        backup_dir = (root / folder).location
        df = df.unionByName(
            spark.read.schema(schema)
            .option("basePath", backup_dir.rpartition("/")[0])
            .parquet(backup_dir)
        )
    return df


def replace_table(df: DataFrame, root: Path, name: str) -> DataFrame:
    """Overwrite the table at ``root / name`` with ``df`` using a staged folder swap, and return the new table."""
    staging_path = new_staging_path(root)
    df.write.parquet((staging_path / name).location)
    swap_folders(root, staging_path, [name])
    return df.sparkSession.read.schema(df.schema).parquet((root / name).location)


def replace_partitions(
    df: DataFrame,
    location: str,
    partition_col: str,
    partition_filter: Callable[[str], bool] = lambda value: True,
    audit: Callable[[DataFrame], None] | None = None,
    files_read: Mapping[str, list[str]] | None = None,
    options: Mapping[str, str | int] | None = None,
) -> None:
    """Overwrite the partitions matching ``partition_filter`` with ``df``, dropping any that receive no rows.

    ``audit`` receives the data read back from the staged files and may raise to leave the table unchanged.
    Whole partitions are then swapped in one at a time, and a rerun completes an interrupted overwrite.
    """

    def should_replace(folder: str) -> bool:
        return partition_filter(unquote(folder.partition("=")[2]))

    root = Path(df.sparkSession, location)
    staging_path = new_staging_path(root)
    df.write.options(**(options or {})).partitionBy(partition_col).parquet(
        staging_path.location
    )
    staged_partitions = staging_path.glob(f"{partition_col}=*")
    if not all(map(should_replace, staged_partitions)):
        raise ValueError(f"rows for {location} lie outside the partitions to replace")
    if audit:
        audit(df.sparkSession.read.schema(df.schema).parquet(staging_path.location))
    recover_interrupted_swap(root)
    swap_folders(
        root,
        staging_path,
        sorted(
            {
                *staged_partitions,
                *filter(should_replace, root.glob(f"{partition_col}=*")),
            }
        ),
        files_read,
    )


def merge_partitions(
    updates_df: DataFrame,
    location: str,
    partition_col: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Rewrite only the partitions present in ``updates_df`` with ``merge_fn(existing_df, updates_df)``.

    ``merge_fn`` must be idempotent, because an interrupted run may leave some partitions already merged.
    """
    spark = updates_df.sparkSession
    root = Path(updates_df.sparkSession, location)
    recover_interrupted_swap(root)
    if not root.glob(f"{partition_col}=*"):
        replace_partitions(
            updates_df.hint("rebalance", partition_col), location, partition_col
        )
        return
    with cached(updates_df):
        if partition_values := [
            value
            for (value,) in collect_small(
                updates_df.select(partition_col).distinct(), "partitions"
            )
        ]:
            existing_df = read_table(spark, location, updates_df.schema).filter(
                col(partition_col).isin(partition_values)
            )
            merged_df = merge_fn(existing_df, updates_df).hint(
                "rebalance", partition_col
            )
            replace_partitions(
                merged_df,
                location,
                partition_col,
                set(map(str, partition_values)).__contains__,
            )


def update_summary(
    spark: SparkSession,
    root: Path,
    name: str,
    schema: str,
    batch: MicroBatch,
    update_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite a small table by applying ``update_fn``. Rows are tagged with ``batch``, so a replay is a no-op."""
    recover_interrupted_swap(root)
    existing_df = read_table(spark, (root / name).location, f"{schema}, batch string")
    if existing_df.filter(col("batch") == batch.name).isEmpty():
        replace_table(
            update_fn(existing_df.drop("batch")).withColumn("batch", lit(batch.name)),
            root,
            name,
        )


class BatchTable:
    """An append-only table that commits each micro-batch exactly once, even when it is replayed.

    Batches are grouped into folders. When a new folder starts, the previous folder's small files are compacted,
    so the file count scales with data volume rather than with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        batches_per_folder: int = BATCHES_PER_FOLDER,
    ):
        self._spark = spark
        self._root = Path(spark, location)
        self._schema = schema
        self._batches_per_folder = batches_per_folder

    def append(self, df: DataFrame, batch: MicroBatch, once: bool = True) -> None:
        """Append a micro-batch. If duplicates are harmless, pass ``once=False`` to skip the commit marker."""
        batch_group, index_in_group = divmod(batch.number, self._batches_per_folder)
        if batch_group and not index_in_group:
            self._compact(f"batch_group={batch_group - 1}")
        writer = (
            df.withColumn("batch_group", lit(batch_group))
            .write.format("parquet")
            .partitionBy("batch_group")
        )
        if once:
            append_idempotent(self._root, batch.name, writer)
        else:
            writer.mode("append").save(self._root.location)

    def read(self) -> DataFrame:
        return read_table(
            self._spark, self._root.location, f"{self._schema}, batch_group int"
        ).drop("batch_group")

    def _compact(self, folder: str) -> None:
        recover_interrupted_swap(self._root)
        partition_df = read_table(
            self._spark, (self._root / folder).location, self._schema
        )
        replace_table(partition_df.hint("rebalance"), self._root, folder)
