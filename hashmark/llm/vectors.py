"""Helpers for embeddings as Spark columns and as NumPy matrices inside tasks. Shorter vectors are zero-padded."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hashmark.llm.words import expand_run_lengths

# 8 MB of doubles.
SLICE_ENTRIES = 1 << 20


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert each vector to a row of doubles, padded or truncated to ``dimension``. Null vectors become zeros."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(False).astype(float)
    if (lengths == dimension).all():
        return values.reshape(len(vectors), dimension)
    row_indices, col_indices = expand_run_lengths(lengths)
    matrix = np.zeros((len(vectors), dimension))
    in_bounds = col_indices < dimension
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix


def iter_matrices(
    vectors: pa.ListArray, dimension: int, working_width: int = 1
) -> Iterator[np.ndarray]:
    """Split a batch into matrices that stay small even if each row expands to ``working_width`` values."""
    rows_per_slice = max(1, SLICE_ENTRIES // max(dimension, working_width))
    return (
        as_matrix(vectors[start : start + rows_per_slice], dimension)
        for start in range(0, len(vectors), rows_per_slice)
    )


def apply_vector_udf(
    func: Callable[[np.ndarray], pa.Array],
    return_type: str,
    vector: Column,
    dimension: int,
    working_width: int = 1,
) -> Column:
    """Apply ``func`` to a vector column as an Arrow UDF, passing the vectors in as matrices."""

    def process_batch(vectors: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(matrix)
                for matrix in iter_matrices(vectors, dimension, working_width)
            ]
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(vector)
