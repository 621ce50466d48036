"""Whiten quantised embeddings and report quality metrics for the result."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    posexplode,
    struct,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    xxhash64,
    zip_with,
)

from cardsift.frames import materialize, union_all
from cardsift.llm.vectors import is_finite_vector, distinct_dimensions
from cardsift.llm.whitening import fit_whitening, moments, whiten


def _scaled_squared_deviation(distinct_df: DataFrame, count: Column) -> Column:
    """Compute the squared norm of ``count * vector - sum(distinct vectors)`` in integer arithmetic."""
    sum_rows = (
        distinct_df.select(posexplode("vector"))
        .groupBy("pos")
        .agg(try_sum("col"))
        .collect()
    )
    sums = array(*(lit(total) for _, total in sorted(sum_rows))).cast("array<long>")
    diffs = zip_with(
        "vector",
        sums,
        lambda entry, total: try_subtract(try_multiply(count, entry), total),
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )


def _build_report(
    vectors_df: DataFrame, dimensions: int, num_components: int | None
) -> DataFrame:
    distinct_df = materialize(vectors_df.select("vector").distinct(), "distinct-points")
    model = fit_whitening(distinct_df, dimensions, num_components, "vector")
    count = lit(model.count).cast("long")
    vector_hash = struct(
        xxhash64("vector").alias("low"), xxhash64(lit(1), "vector").alias("high")
    )
    df = whiten(
        vectors_df.withColumns(
            {
                "deviation": _scaled_squared_deviation(distinct_df, count),
                "point": vector_hash,
            }
        ),
        model,
        "vector",
    )
    df = materialize(df.drop("vector"), "whitened")

    output_dim = len(model.variances)
    _, _, covariance = moments(
        df.select("point", "whitened").dropDuplicates(["point"]), output_dim, "whitened"
    )
    return df.select("id", "deviation", posexplode("whitened")).select(
        "id",
        (col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained)[col("pos")].alias("explained"),
        lit(float(np.abs(covariance - np.eye(output_dim)).max(initial=0))).alias(
            "identity_error"
        ),
    )


def whitening_report(
    df: DataFrame,
    num_components: int | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per integer vector and leading ``component`` (1-based), with its ``whitened`` value.

    The model is fitted on the ``n`` distinct vectors, so duplicates appear in the output but do not bias the fit.
    Each vector length is fitted separately. ``deviation`` is the exact squared distance from the mean multiplied by
    n squared, or null on 64-bit overflow. ``explained`` is the explained variance ratio, and ``identity_error`` is
    the maximum absolute difference between the covariance of the whitened distinct vectors and the identity.

    Null vectors, empty vectors, vectors containing nulls and zero-variance components produce no rows. Other
    columns are ignored, and empty input gives empty output.
    """
    vector = df[vector_column].cast("array<long>")
    vectors_df = df.select(df[id_column].alias("id"), vector.alias("vector"))
    vectors_df = materialize(vectors_df, "points").filter(
        is_finite_vector(col("vector"))
    )
    reports = (
        _build_report(vectors_df.filter(F.size("vector") == size), size, num_components)
        for size in distinct_dimensions(vectors_df)
    )
    return union_all(reports).withColumnRenamed("id", id_column)
