"""Integer vector utilities for Spark columns and exact NumPy matrix arithmetic."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlens.llm import ragged
from packlens.llm.batches import value_sizes

LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Wide enough to sum longs without overflow.
WIDE_INTEGER_TYPE = "decimal(38, 0)"


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per element, clamped to the long range, or null if any is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_valid = F.forall(
        doubles, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(is_valid, F.transform(doubles, lambda x: F.floor(x * scale)))


def drop_null_vectors(
    df: DataFrame, vector_column: str, *keep_columns: Column
) -> DataFrame:
    """Select ``keep_columns`` and ``vector``, dropping rows whose vector is null or contains a null."""
    wrapped = F.array(F.col(vector_column).cast("array<long>"))
    # A plain filter would be pushed below the projection and quantise every vector twice.
    non_null = F.filter(
        wrapped, lambda vector: F.forall(vector, lambda x: x.isNotNull())
    )
    return df.select(*keep_columns, F.explode(non_null).alias("vector"))


def as_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to an int64 matrix with one row per vector, zero-padding shorter vectors."""
    sizes = value_sizes(vectors)
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * dimensions:
        return values.reshape(len(vectors), dimensions)
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[ragged.owners(sizes), ragged.concat_ranges(0, sizes)] = values
    return matrix


def max_abs_value(matrix: np.ndarray) -> float:
    """Return the largest absolute value, with a lower bound of 1."""
    return max(float(matrix.max(initial=1)), -float(matrix.min(initial=0)))


def select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that holds integer sums up to ``max_sum`` without rounding or overflow."""
    return np.float32 if max_sum < 2**23 else np.float64 if max_sum < 2**52 else object


def to_aligned_matrices(
    left: pa.Array, right: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert two sets of vectors to equal-width matrices, using a dtype that keeps their inner products exact."""
    dimensions = max(value_sizes(side).max(initial=1) for side in (left, right))
    left_matrix = as_matrix(left, dimensions)
    right_matrix = as_matrix(right, dimensions)
    dtype = select_exact_dtype(
        dimensions * max_abs_value(left_matrix) * max_abs_value(right_matrix)
    )
    return left_matrix.astype(dtype), right_matrix.astype(dtype)


def clip_to_int64(values: np.ndarray) -> np.ndarray:
    """Cast exact integers of any dtype to int64, clipping out-of-range values."""
    return (
        np.clip(values, LOWEST, HIGHEST) if values.dtype == object else values
    ).astype(np.int64)


def clamp_to_long(value: Column) -> Column:
    """Cast an integral decimal column to long, clipping out-of-range values like ``clip_to_int64``."""
    return F.greatest(F.least(value, F.lit(HIGHEST)), F.lit(LOWEST)).cast("long")
