"""Whiten embeddings along their leading principal components, without materializing the covariance matrix.

The eigensolver only needs products of the covariance with a few vectors. Each product is one Spark job over the
checkpointed rows: a task centres its rows, does two matrix multiplications and returns a small partial result.
These are summed by tree aggregation, so memory and network traffic grow linearly with the dimension rather than
with its square or with the row count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions.columns import column
from hashmark.llm.batches import to_list_array
from hashmark.llm.jacobi_davidson import leading_eigenpairs
from hashmark.llm.vectors import is_finite_vector, iter_matrices, apply_vector_udf
from hashmark.session import checkpoint_df

# Variance below this fraction of the total is rounding noise, which whitening would only amplify.
MIN_VARIANCE_RATIO = 1e-12
TASK_ENTRIES = 1 << 21
SUMS_PER_TASK = 64


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``n`` vectors. ``components`` has unit columns, ordered by descending ``variances``.

    ``identity_error`` is the maximum absolute difference between the whitened training covariance and the identity.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    rows: DataFrame, n_components: int, vector_col: str = "embedding"
) -> Whitening:
    """Compute the mean and up to ``n_components`` eigenvectors of the population covariance of all finite vectors.

    Vectors that are null or contain a null or non-finite element are skipped, shorter ones are zero-padded, and
    duplicates are kept. Zero-variance directions are dropped, so empty or constant input yields no components.
    Tied variances get an arbitrary orthonormal basis. Each component's largest element is positive.
    """
    if n_components < 1:
        raise ValueError("Whitening needs at least one component")
    vectors = rows.select(column(vector_col).alias("vector")).filter(
        is_finite_vector(F.col("vector"))
    )
    n, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not dimension:
        return Whitening(n, np.zeros(0), np.zeros((0, 0)), np.zeros(0))

    blocks = _pack_vectors(
        vectors.coalesce(math.ceil(n * dimension / TASK_ENTRIES)), dimension
    )
    n_partitions = blocks.rdd.getNumPartitions()

    def average(
        func: Callable[[np.ndarray], np.ndarray], centre: np.ndarray | float
    ) -> np.ndarray:
        return (
            _tree_sum_blocks(
                blocks,
                n_partitions,
                lambda block: func(block.reshape(-1, dimension) - centre),
            )
            / n
        )

    def apply_covariance(directions: np.ndarray) -> np.ndarray:
        return average(
            lambda centred: centred.T @ (centred @ directions), mean
        ).reshape(directions.shape)

    # A naive sum loses precision far from the origin; a second pass over the centred rows corrects it.
    mean = average(lambda matrix: matrix.sum(axis=0), 0.0)
    mean = mean + average(lambda centred: centred.sum(axis=0), mean)
    total_variance = average(lambda centred: np.square(centred).sum(), mean).item()
    eigenvalues, eigenvectors = leading_eigenpairs(
        apply_covariance, dimension, n_components
    )
    rank = int((eigenvalues > MIN_VARIANCE_RATIO * total_variance).sum())
    projection = eigenvectors[:, :rank] / np.sqrt(eigenvalues[:rank])
    covariance = average(
        lambda centred: _gram_matrix(centred @ projection), mean
    ).reshape(rank, rank)
    identity_error = float(np.abs(covariance - np.eye(rank)).max(initial=0))
    return Whitening(
        n,
        mean,
        eigenvectors[:, :rank],
        eigenvalues[:rank],
        total_variance,
        identity_error,
    )


def whiten(
    rows: DataFrame, model: Whitening, vector_col: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component and scaled to unit variance.

    The result is null for null or non-finite vectors. Rows are transformed independently, including duplicates.
    Empty input gives empty output.
    """
    mean = model.mean
    projection = model.components / np.sqrt(model.variances)

    def project(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            np.full(len(matrix), projection.shape[1]),
            ((matrix - mean) @ projection).ravel(),
        )

    is_valid = is_finite_vector(column(vector_col))
    projected = apply_vector_udf(
        project, "array<double>", F.when(is_valid, column(vector_col)), len(mean)
    )
    return rows.withColumn("whitened", F.when(is_valid, projected))


def exact_deviation(train_df: DataFrame, vector_col: str) -> Column:
    """Return the squared distance from the mean of the n vectors in ``train_df``, multiplied by n^2.

    Requires integer vectors of equal length. The result is an integer, so it ranks outliers without rounding
    error. It is null on 64-bit overflow.
    """
    elements = train_df.select(F.posexplode(column(vector_col)).alias("place", "entry"))
    sums = sorted(
        elements.groupBy("place")
        .agg(F.count("*"), F.sum(F.col("entry").cast("decimal(28)")))
        .collect()
    )
    n = F.lit(sums[0][1] if sums else 0).cast("bigint")
    # Split each sum into n * quotient + remainder so intermediate values overflow only if the result does.
    quotients = F.lit([int(total) // count for _, count, total in sums]).cast(
        "array<bigint>"
    )
    remainders = F.lit([int(total) % count for _, count, total in sums]).cast(
        "array<bigint>"
    )
    deviations = F.transform(
        column(vector_col),
        lambda x, i: F.try_subtract(
            F.try_multiply(n, F.try_subtract(x, quotients[i])), remainders[i]
        ),
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def _pack_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Checkpoint the vectors as blocks of raw doubles, so later passes load them into NumPy without unpacking rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _as_batch(matrix)
            for batch in batches
            for matrix in iter_matrices(batch["vector"], dimension)
        )

    return checkpoint_df(vectors.mapInArrow(pack, "block binary"))


def _tree_sum_blocks(
    blocks: DataFrame, n_partitions: int, func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``func`` over all blocks into a flat array.

    Tree aggregation limits each task, and the driver, to merging a few dozen partial sums.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            func(np.frombuffer(block.as_buffer()))
            for batch in batches
            for block in batch["block"]
        )
        if (first := next(partials, None)) is not None:
            yield _as_batch(sum(partials, first))

    partial_sums = blocks.mapInArrow(sum_partition, "block binary")
    if n_partitions > SUMS_PER_TASK:
        n_reducers = math.ceil(n_partitions / SUMS_PER_TASK)
        return _tree_sum_blocks(
            partial_sums.repartition(n_reducers), n_reducers, lambda x: x
        )
    return sum(np.frombuffer(row.block) for row in partial_sums.collect())


def _as_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [values.tobytes()]})


def _gram_matrix(matrix: np.ndarray) -> np.ndarray:
    return matrix.T @ matrix
