"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from cardsift.frames import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    group: str,
    order_by: Sequence[Column | str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column`` with the sum of ``value_column`` over the preceding rows of the same ``group``.

    Rows are range-partitioned into roughly equal partitions, so a large group is spread across many tasks.
    Each partition computes a local prefix sum and adds the totals of the preceding partitions. The group must not be
    null, and ``order_by`` must have no ties. For integer values the result does not depend on partition boundaries.
    """
    partitioned = df.repartitionByRange(group, *order_by).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    keys = [group, "range_no"]

    def sum_preceding(window: WindowSpec) -> Column:
        return coalesce(
            F.sum(value_column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    totals = partitioned.groupBy(*keys).agg(F.sum(value_column).alias(value_column))
    offsets = totals.select(
        *keys,
        sum_preceding(Window.partitionBy(group).orderBy("range_no")).alias("carried")
    )
    local_sums = partitioned.withColumn(
        output_column, sum_preceding(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        local_sums.join(offsets, keys)
        .withColumn(output_column, col(output_column) + col("carried"))
        .drop("range_no", "carried")
    )
