"""Feature vector assembly, summary statistics and scaling."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from cardsift.frames import create_local_df
from cardsift.functions.numbers import (
    array_of,
    double_literal,
    is_finite,
    is_labelled,
    is_scorable,
    is_usable,
    label_at,
)
from cardsift.operators.forest import Scaler
from cardsift.operators.scoring import as_matrix
from cardsift.schema import KEY_TO_COLUMN, FEATURE_KEYS, FEATURE_COLUMNS


def unpivot_features(
    rows: DataFrame, *keep_cols: str | Column, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Unpivot features to long format, with a zero-based ``feature_no`` and a ``value``.

    Grouping by ``feature_no`` aggregates all features in one pass without adding shuffle overhead.
    """
    return rows.select(
        *keep_cols, posexplode(array_of(columns)).alias("feature_no", "value")
    )


def feature_name() -> Column:
    """Map ``feature_no`` to its feature key."""
    return label_at(FEATURE_KEYS, "feature_no").alias("feature_name")


def assemble_features(rows: DataFrame, id_column: str = "row_id") -> DataFrame:
    """Assemble all columns except id, time and class into a feature array; null if any value is not finite."""
    columns = [
        name for name in rows.columns if name not in (id_column, "tx_time", "tx_class")
    ]
    return rows.select(
        id_column,
        when(is_finite(*columns), array_of(columns)).alias("features"),
        col("tx_class").cast("double").alias("label_value"),
        coalesce(is_finite(*columns) & is_labelled(), lit(False)).alias("usable"),
    )


def feature_moments(rows: DataFrame) -> DataFrame:
    """Compute each feature's count, mean, population and sample standard deviation, and range over scorable rows."""
    # One null per feature keeps it in the output when the input is empty. Aggregates ignore the nulls.
    placeholder_df = create_local_df(
        rows.sparkSession,
        [(i, None) for i in range(len(FEATURE_COLUMNS))],
        "feature_no int, value double",
    )
    # Merging partial means can leave floating-point error in the standard deviation of a constant feature.
    has_variance = (F.min("value") != F.max("value")).cast("int")
    moments = (
        unpivot_features(rows.filter(is_scorable()))
        .unionByName(placeholder_df)
        .groupBy("feature_no")
        .agg(
            count("value").alias("row_count"),
            avg("value").alias("mean_value"),
            (stddev_pop("value") * has_variance).alias("population_std"),
            (stddev_samp("value") * has_variance).alias("sample_std"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return moments.select(feature_name(), *moments.columns[1:])


class Moments:
    """Summary statistics of finite-valued columns, computed in one pass with one running summary per task."""

    def __init__(self, rows: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS):
        vectors = array_to_vector(array_of(columns).cast("array<double>"))
        summary = Summarizer.metrics("count", "mean", "std", "min", "max").summary(
            vectors
        )
        # Summarizer fails on empty input; grouping by a constant returns no rows instead.
        result = rows.groupBy(lit(True)).agg(summary.alias("summary")).first()
        self.columns = tuple(columns)
        self.row_count: int = result.summary["count"] if result else 0
        self.means, stds, mins, maxs = (
            result.summary[name].toArray() if result else np.zeros(len(columns))
            for name in ("mean", "std", "min", "max")
        )
        self.sample_stds = np.where(mins == maxs, 0.0, stds)
        self.population_stds = self.sample_stds * np.sqrt(
            1 - 1 / max(self.row_count, 1)
        )

    def _terms(self, centred: bool) -> tuple[np.ndarray, np.ndarray]:
        if centred:
            return self.means, self.population_stds
        return np.zeros(len(self.columns)), self.sample_stds

    def scaled(self, centred: bool) -> list[str]:
        """Return SQL for each column: its z-score if ``centred``, else its value over the sample standard deviation.

        A constant column becomes 0.
        """
        return [
            (
                f"({column} - {double_literal(center)}) / {double_literal(scale)}"
                if scale
                else "0D"
            )
            for column, center, scale in zip(self.columns, *self._terms(centred))
        ]

    def scaler(self, centred: bool, names: Sequence[str] = FEATURE_KEYS) -> Scaler:
        """Build a ``Scaler`` for the first ``len(names)`` columns. Constant ones get scale 1; no tree splits on them."""
        centers, scales = (params[: len(names)] for params in self._terms(centred))
        return Scaler(tuple(names), centers, np.where(scales > 0, scales, 1.0))


def scale_features(rows: DataFrame, *keep_cols: str, centred: bool) -> DataFrame:
    """Scale each feature of the scorable rows to unit variance, and to zero mean if ``centred``."""
    scorable_df = rows.filter(is_scorable())
    scaled_exprs = Moments(scorable_df).scaled(centred)
    return scorable_df.selectExpr(
        *keep_cols,
        *(f"{sql} AS {name}" for sql, name in zip(scaled_exprs, FEATURE_COLUMNS)),
    )


def feature_correlations(rows: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the features and the class label over the usable rows.

    After standardising, each correlation is the mean product of two z-scores. Each task accumulates the
    sums of products with one matrix multiplication per batch and emits only those partial sums.
    """
    names = (*FEATURE_KEYS, "Class")
    num_columns = len(names)
    usable_df = rows.filter(is_usable())
    moments = Moments(usable_df, [KEY_TO_COLUMN[name] for name in names])
    first_idx, second_idx = (
        index.astype(np.int32) for index in np.triu_indices(num_columns, 1)
    )

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((num_columns, num_columns))
        for batch in batches:
            z_scores = as_matrix(batch["scores"], num_columns)
            gram_matrix += z_scores.T @ z_scores
        yield pa.record_batch(
            {
                "first": first_idx,
                "second": second_idx,
                "total": gram_matrix[first_idx, second_idx],
            }
        )

    schema = "first int, second int, total double"
    placeholder_df = create_local_df(
        rows.sparkSession, zip(first_idx, second_idx, np.zeros(len(first_idx))), schema
    )
    non_constant_idx = np.flatnonzero(moments.population_stds).tolist()
    both_non_constant = col("first").isin(non_constant_idx) & col("second").isin(
        non_constant_idx
    )
    mean_product = try_divide(F.sum("total"), lit(moments.row_count))
    correlation = when(
        both_non_constant, greatest(lit(-1.0), least(lit(1.0), mean_product))
    )
    return (
        usable_df.select(array_of(moments.scaled(centred=True)).alias("scores"))
        .mapInArrow(sum_products, schema)
        .unionByName(placeholder_df)
        .groupBy("first", "second")
        .agg(correlation.alias("correlation"))
        .select(
            label_at(names, "first").alias("first_name"),
            label_at(names, "second").alias("second_name"),
            lit(moments.row_count).cast("bigint").alias("row_count"),
            "correlation",
        )
    )
