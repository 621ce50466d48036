"""PCA whitening: centre and project embeddings so that their covariance is the identity matrix.

The scatter matrix and the projection are distributed block matrix products (see ``row_blocks``). Only the d x d
covariance matrix, where d is the vector length, is collected to the driver for eigendecomposition.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, size, struct

from cardsift.llm.row_blocks import ROWS_PER_BLOCK, ShiftedMean, RowBlocks
from cardsift.llm.vectors import MAX_DIMENSIONS, is_finite_vector

# Components below this fraction of the largest variance are rounding noise and cannot be scaled to unit variance.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform.

    The columns of ``components`` are the unit eigenvectors of the covariance, ordered by descending ``variances``.
    """

    count: int
    centre: ShiftedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def _is_valid_input(vector: Column, dimensions: int) -> Column:
    return is_finite_vector(vector) & (size(vector) == dimensions)


def moments(
    df: DataFrame,
    dimensions: int,
    vector_column: str = "embedding",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> tuple[int, ShiftedMean, np.ndarray]:
    """Return the count, mean and population covariance of finite vectors of this length, or zeros if none exist."""
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have at most {MAX_DIMENSIONS} components, not {dimensions}"
        )
    vectors_df = df.select(df[vector_column].alias("vector")).filter(
        _is_valid_input(col("vector"), dimensions)
    )
    blocks = RowBlocks.of(vectors_df, col("vector"), dimensions, rows_per_block)
    if not blocks.count:
        return (
            0,
            ShiftedMean(np.zeros(dimensions), np.zeros(dimensions)),
            np.zeros((dimensions, dimensions)),
        )
    mean = blocks.centre()
    return blocks.count, mean, blocks.scatter(mean) / blocks.count


def fit_whitening(
    df: DataFrame,
    dimensions: int,
    num_components: int | None = None,
    vector_column: str = "embedding",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> WhiteningModel:
    """Fit the top ``num_components`` principal components (default: all) on finite vectors of length ``dimensions``.

    Null and otherwise invalid vectors are ignored; duplicates are counted each time. Zero-variance components are
    dropped, so n vectors yield fewer than n components and empty input yields none. The order of components with
    equal variance is unspecified. Each component's largest-magnitude entry is positive.
    """
    count, mean, covariance = moments(df, dimensions, vector_column, rows_per_block)
    variances, eigenvectors = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[
        ::-1
    ][:num_components]
    eigenvectors = eigenvectors[:, top_indices]
    signs = [
        np.sign(eigenvector[np.abs(eigenvector).argmax()])
        for eigenvector in eigenvectors.T
    ]
    return WhiteningModel(
        count,
        mean,
        eigenvectors * signs,
        variances[top_indices],
        float(np.trace(covariance)),
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector_column: str = "embedding",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component and divided by its standard deviation.

    The value is null if the vector is null, has the wrong length or contains a null or non-finite entry. All rows
    are preserved, including duplicates, and empty input gives empty output. Other columns are kept, but an existing
    ``whitened`` column is replaced.
    """
    dimensions = len(model.components)
    vector = col("row")[vector_column]
    packed_df = df.select(struct("*").alias("row"))
    is_valid = _is_valid_input(vector, dimensions)
    blocks = RowBlocks.of(
        packed_df.filter(is_valid), vector, dimensions, rows_per_block
    )
    if blocks.count and len(model.variances):
        projected_df = blocks.times(
            model.centre, model.components / np.sqrt(model.variances)
        )
        result_df = blocks.rows.join(projected_df, "index").select("row", "product")
    else:
        result_df = blocks.rows.select(
            "row", array().cast("array<double>").alias("product")
        )
    result_df = result_df.unionByName(
        packed_df.filter(~is_valid), allowMissingColumns=True
    )
    passthrough_columns = [
        col("row")[name].alias(name) for name in df.columns if name != "whitened"
    ]
    return result_df.select(*passthrough_columns, col("product").alias("whitened"))
