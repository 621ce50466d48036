"""Running aggregates that scale to arbitrarily large groups.

A plain window shuffles an entire group to one task. These operators split each group into slices of
consecutive rows, aggregate each slice independently, then combine it with the aggregate of the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, spark_partition_id

from cardsift.frames import materialize

_OFFSETS_PER_SLICE = 2**20


def running_sums(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_key: Column,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add a cumulative sum ``running_<name>``, including the current row, for each of ``sum_columns``.

    ``sort_key`` must be unique within a group, and the group keys must not be null. Spark chooses range
    boundaries by sampling, so the slices are materialized to keep them consistent across both passes.
    """
    partitioned_df = df.repartitionByRange(*group_keys, sort_key).withColumn(
        "slice", spark_partition_id()
    )
    sliced_df = materialize(partitioned_df, "slices")
    prefix_window = (
        Window.partitionBy(*group_keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums_df = sliced_df.groupBy(*group_keys, "slice").agg(
        *(
            coalesce(F.sum(F.sum(name)).over(prefix_window), lit(0)).alias(
                f"carried_{name}"
            )
            for name in sum_columns
        )
    )
    running_window = (
        Window.partitionBy(*group_keys, "slice")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced_df.join(prefix_sums_df, [*group_keys, "slice"]).select(
        *df.columns,
        *(
            (col(f"carried_{name}") + F.sum(name).over(running_window)).alias(
                f"running_{name}"
            )
            for name in sum_columns
        ),
    )


def with_preceding_max(
    messages_df: DataFrame, value_column: str, output_column: str
) -> DataFrame:
    """Add the maximum of ``value_column`` over earlier offsets in the same topic partition, or null if there is none.

    Offsets are unique within a partition, so slicing by a fixed offset range bounds the slice size.
    """
    slice_keys = ["partition_no", "slice"]
    sliced_df = messages_df.withColumn(
        "slice", expr(f"offset_no DIV {_OFFSETS_PER_SLICE}")
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    prefix_window = (
        Window.partitionBy("partition_no")
        .orderBy("slice")
        .rowsBetween(*preceding_frame)
    )
    prefix_max_df = sliced_df.groupBy(*slice_keys).agg(
        F.max(F.max(value_column)).over(prefix_window).alias("carried")
    )
    max_in_slice = F.max(value_column).over(
        Window.partitionBy(*slice_keys)
        .orderBy("offset_no")
        .rowsBetween(*preceding_frame)
    )
    return sliced_df.join(prefix_max_df, slice_keys).select(
        *messages_df.columns, greatest("carried", max_in_slice).alias(output_column)
    )
