"""Represent a vector column as a mean-centred MLlib ``BlockMatrix`` and compute its scatter matrix and projections.

``BlockMatrix.multiply`` partitions work by the blocks of its *result*, and a task holds all the blocks it multiplies.
By default, a tall matrix would go through a single task for its scatter matrix, and through only a few for a
projection. To avoid this, the scatter splits its inner dimension and the projection arranges the blocks in a square grid.
``multiply`` also collects all block coordinates on the driver, so a matrix is processed in slabs of bounded block count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    unwrap_udt,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.frames import (
    cached,
    collect_small,
    create_local_df,
    materialize,
    union_all,
)
from cardsift.llm.vectors import to_matrix
from cardsift.session import new_scratch_path

ROWS_PER_BLOCK = 4096
BLOCKS_PER_SLAB = 65_536
# The driver collects three values per task. This limit covers 250 TB of input at the default split size.
_MAX_INPUT_TASKS = 2_000_000
_CELLS_PER_TASK = 1 << 22
_BLOCK_SCHEMA = (
    StructType()
    .add("place", StructType().add("row", "long").add("column", "long"))
    .add("cells", MatrixUDT())
)


@dataclass(frozen=True)
class ShiftedMean:
    """A mean stored as a nearby ``origin`` plus a small ``offset``, to preserve precision when it is far from zero."""

    origin: np.ndarray
    offset: np.ndarray


def _to_block_table(row: int, column: int, cells: np.ndarray) -> pa.Table:
    dense = {
        "type": 1,
        "numRows": len(cells),
        "numCols": cells.shape[1],
        "values": cells.ravel(),
        "isTransposed": True,
    }
    return pa.Table.from_pylist(
        [{"place": {"row": row, "column": column}, "cells": dense}],
        to_arrow_schema(_BLOCK_SCHEMA),
    )


def _block_matrix(
    blocks: DataFrame, shape: tuple[int, int], grid: tuple[int, int]
) -> BlockMatrix:
    """Build a ``BlockMatrix`` directly from a DataFrame, since an RDD would pickle every value individually."""
    matrix_shape = shape[0] * grid[0], shape[1] * grid[1]
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", blocks, *shape, *matrix_shape), *shape
    )


def _to_jvm_matrix(blocks: BlockMatrix):
    """Return the underlying Scala matrix, whose ``multiply`` accepts the number of inner-dimension splits."""
    return blocks._java_matrix_wrapper._java_model


@dataclass(frozen=True)
class RowBlocks:
    """``count`` materialized rows with a contiguous 0-based ``index`` and a finite ``vector`` of size ``dimensions``."""

    rows: DataFrame
    count: int
    dimensions: int
    rows_per_block: int

    @classmethod
    def of(
        cls, rows: DataFrame, vector: Column, dimensions: int, rows_per_block: int
    ) -> "RowBlocks":
        id_columns = {
            "task": spark_partition_id(),
            "serial": monotonically_increasing_id(),
        }
        materialized = materialize(rows.withColumns(id_columns), "matrix-rows")
        partition_stats = materialized.groupBy("task").agg(
            F.min("serial"), F.count("*")
        )
        partitions = sorted(collect_small(partition_stats, "tasks", _MAX_INPUT_TASKS))
        starts = [0, *accumulate(size for _, _, size in partitions)]
        offsets = [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(partitions, starts)
        ]
        indexed = materialized.join(
            broadcast(
                create_local_df(rows.sparkSession, offsets, "task int, shift long")
            ),
            "task",
        )
        indexed = indexed.withColumns(
            {"index": col("serial") + col("shift"), "vector": vector}
        )
        return cls(
            indexed, starts[-1], dimensions, max(min(rows_per_block, starts[-1]), 1)
        )

    @property
    def _block_count(self) -> int:
        return math.ceil(self.count / self.rows_per_block)

    @property
    def _tasks(self) -> int:
        min_tasks = math.ceil(self.count * self.dimensions / _CELLS_PER_TASK)
        return min(
            max(min_tasks, self.rows.sparkSession.sparkContext.defaultParallelism),
            self._block_count,
        )

    def centre(self) -> ShiftedMean:
        origin = np.array(
            self.rows.where("index = 0").select("vector").first()[0], np.float64
        )
        entries = self.rows.select(posexplode(col("vector").cast("array<double>")))
        offsets = entries.groupBy("pos").agg(avg(col("col") - lit(origin)[col("pos")]))
        return ShiftedMean(
            origin, np.array([offset for _, offset in sorted(offsets.collect())])
        )

    def _centred_blocks(self, mean: ShiftedMean, grid_columns: int) -> DataFrame:
        """Build centred blocks in row-major grid order. The last is zero-padded, which does not affect products."""
        height = self.rows_per_block
        width = self.dimensions

        def build_block(rows: pa.Table) -> pa.Table:
            cells = np.zeros((height, width))
            index = rows["index"].to_numpy()
            cells[index % height] = (
                to_matrix(rows["vector"].combine_chunks(), width)
                - mean.origin
                - mean.offset
            )
            return _to_block_table(
                *divmod(int(index[0]) // height, grid_columns), cells
            )

        rows = self.rows.select(
            expr(f"index DIV {height}").alias("block"), "index", "vector"
        )
        return (
            rows.repartition(self._tasks, "block")
            .groupBy("block")
            .applyInArrow(build_block, _BLOCK_SCHEMA)
        )

    def _slabs(self) -> Iterator[tuple[int, "RowBlocks"]]:
        """Yield each slab's start index and its rows, reindexed from 0.

        Multiple slabs are written to separate partition directories, so reading one does not scan the others.
        """
        spark = self.rows.sparkSession
        rows_per_slab = self.rows_per_block * BLOCKS_PER_SLAB
        if self.count <= rows_per_slab:
            yield 0, self
            return
        path = new_scratch_path(spark, "matrix-slabs")
        slab_exprs = (
            f"index DIV {rows_per_slab} AS slab",
            f"index % {rows_per_slab} AS index",
        )
        self.rows.selectExpr(*slab_exprs, "vector").write.partitionBy("slab").parquet(
            path
        )
        for slab, start in enumerate(range(0, self.count, rows_per_slab)):
            rows = spark.read.parquet(f"{path}/slab={slab}")
            yield start, replace(
                self, rows=rows, count=min(rows_per_slab, self.count - start)
            )

    def scatter(self, mean: ShiftedMean) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X`` of the centred matrix ``X``."""
        return sum(slab._scatter(mean) for _, slab in self._slabs())

    def times(self, mean: ShiftedMean, matrix: np.ndarray) -> DataFrame:
        """Multiply each centred vector by a small local matrix, returning the row ``index`` and the ``product``."""

        def multiply_slab(start: int, slab: RowBlocks) -> DataFrame:
            rows = slab._times(mean, matrix).withColumn("index", col("index") + start)
            # Until a product is materialized, its lineage keeps its block coordinates on the driver.
            return (
                materialize(rows, "slab-product")
                if start + slab.count < self.count
                else rows
            )

        return union_all(multiply_slab(*slab) for slab in self._slabs())

    def _scatter(self, mean: ShiftedMean) -> np.ndarray:
        with cached(self._centred_blocks(mean, 1)) as blocks:
            tall_matrix = _block_matrix(
                blocks, (self.rows_per_block, self.dimensions), (self._block_count, 1)
            )
            product = _to_jvm_matrix(tall_matrix.transpose()).multiply(
                _to_jvm_matrix(tall_matrix), self._tasks
            )
            return (
                BlockMatrix(product, self.dimensions, self.dimensions)
                .toLocalMatrix()
                .toArray()
            )

    def _times(self, mean: ShiftedMean, matrix: np.ndarray) -> DataFrame:
        """Multiply the square grid of blocks by a block-diagonal matrix made of copies of ``matrix``."""
        grid_size = math.isqrt(self._block_count - 1) + 1
        height = self.rows_per_block
        width = matrix.shape[1]

        def build_diagonal_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_idx in batch["id"].to_pylist():
                    yield from _to_block_table(
                        block_idx, block_idx, matrix
                    ).to_batches()

        diagonal_blocks = self.rows.sparkSession.range(
            0, grid_size, 1, math.isqrt(self._tasks)
        ).mapInArrow(build_diagonal_blocks, _BLOCK_SCHEMA)
        diagonal = _block_matrix(diagonal_blocks, matrix.shape, (grid_size, grid_size))
        grid = _block_matrix(
            self._centred_blocks(mean, grid_size),
            (height, self.dimensions),
            (grid_size, grid_size),
        )
        # MLlib stores products in column-major order, so computing the transpose keeps each row's values contiguous.
        product = callMLlibFunc(
            "getMatrixBlocks",
            _to_jvm_matrix(diagonal.transpose().multiply(grid.transpose())),
        )
        blocks = product.select(
            ((col("_1._2").cast("long") * grid_size + col("_1._1")) * height).alias(
                "first"
            ),
            unwrap_udt("_2")["values"].alias("cells"),
        )
        rows = expr(
            f"transform(sequence(0, {height - 1}), row -> slice(cells, row * {width} + 1, {width}))"
        )
        return blocks.select("first", posexplode(rows)).selectExpr(
            "first + pos AS index", "col AS product"
        )
