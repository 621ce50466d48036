"""Helpers for validating embedding columns and converting them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    lit,
    size,
    xxhash64,
)

from cardsift.llm.sampling import sample_by_hash

# Bounds memory use: fitting holds a sample of the vectors and a few d x d matrices in a single process.
MAX_DIMENSIONS = 8192


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and all its components are finite. Never null."""
    infinity = float("inf")
    # If the vector contains a null but no NaN, array_contains returns null rather than false.
    no_missing = array_contains(vector, float("nan")).eqNullSafe(False)
    return coalesce(
        no_missing & (array_max(vector) < infinity) & (array_min(vector) > -infinity),
        lit(False),
    )


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is finite and non-zero. Never null."""
    return is_finite_vector(vector) & (
        (array_max(vector) != 0) | (array_min(vector) != 0)
    )


def distinct_dimensions(df: DataFrame) -> list[int]:
    """Return the sorted distinct lengths of an already validated ``vector`` column, or ``[1]`` if ``df`` is empty."""
    lengths = sorted(row[0] for row in df.select(size("vector")).distinct().collect())
    if lengths and lengths[-1] > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have at most {MAX_DIMENSIONS} components, not {lengths[-1]}"
        )
    return lengths or [1]


def to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow for huge components and underflow for tiny ones."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def sample_vectors(
    df: DataFrame, dimensions: int, sample_rows: int, seed: int
) -> np.ndarray:
    """Sample at most ``sample_rows`` values of ``vector``. The sample does not depend on partitioning."""
    sample_df = sample_by_hash(
        df.select("vector"), xxhash64(lit(seed), "vector"), sample_rows
    )
    return to_matrix(sample_df.toArrow()["vector"].combine_chunks(), dimensions)
