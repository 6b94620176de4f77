"""PCA whitening: centre embeddings, project onto principal components and scale to unit variance.

Spark sums the vectors, then the outer products of the centred vectors. Each task emits one partial
sum per cell regardless of its row count, and no vectors are shuffled. The driver collects only the
covariance matrix, whose size depends on the dimension, and `spectrum` finds its leading eigenpairs.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    desc,
    when,
)

from ledgerloom.llm import arrays
from ledgerloom.llm.corpus import Columns, SharedBroadcast, map_batches
from ledgerloom.llm.spectrum import Eigenpairs, leading_eigenpairs

# The covariance matrix takes 128 MB at this dimension. Longer vectors are rejected.
MAX_DIMENSION = 4096


@dataclass(frozen=True)
class Moments:
    """The count, sum and population covariance of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """The count, sum, total variance and principal components of the training vectors."""

    n: int
    sums: np.ndarray
    variance: float
    axes: Eigenpairs

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.axes.values / self.variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.sums / max(self.n, 1)
        return centred @ self.axes.vectors.T / np.sqrt(self.axes.values)


def fit_whitening(
    df: DataFrame, column: str = "embedding", n_components: int = 8
) -> WhiteningModel:
    """Fit up to `n_components` principal components on all valid vectors, including duplicates.

    A vector is invalid if it is null or empty, contains a null or non-finite value, or differs from
    the most common length (the shorter on a tie). Zero-variance directions cannot be scaled and are
    dropped, so empty input or identical vectors yield no components. Components with equal variance
    form an arbitrary orthonormal basis of their eigenspace.
    """
    moments = compute_moments(df, column)
    eigenpairs = leading_eigenpairs(moments.covariance, n_components)
    return WhiteningModel(
        moments.n, moments.sums, np.trace(moments.covariance), eigenpairs
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return each row's `keep` columns and its `whitened` vector, which is null for invalid input.

    Other columns are dropped, as is any `keep` column named `whitened`. No shuffle is required.
    """
    broadcast_model = SharedBroadcast(df.sparkSession, model)
    dimension = len(model.sums)
    passthrough_cols = [name for name in keep if name != "whitened"]

    def whiten_batch(batch: pa.RecordBatch) -> Columns:
        vectors = batch["whitened"]
        values = broadcast_model.value.apply(_matrix(vectors, dimension))
        sizes = vectors.is_valid().to_numpy(zero_copy_only=False) * values.shape[1]
        offsets = arrays.lengths_to_offsets(sizes)
        is_null = vectors.is_null()
        whitened = pa.ListArray.from_arrays(offsets, values.ravel(), mask=is_null)
        return {
            **{name: batch[name] for name in passthrough_cols},
            "whitened": whitened,
        }

    input_df = df.select(
        *passthrough_cols, _valid_vector_or_null(column, dimension).alias("whitened")
    )
    return map_batches(input_df, whiten_batch, input_df.schema.toNullable())


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Return the covariance's maximum absolute deviation from the identity, or 0 with no vectors."""
    covariance = compute_moments(whitened, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def compute_moments(df: DataFrame, column: str) -> Moments:
    """Compute moments of valid vectors, centring first to avoid precision loss from a large mean."""
    lengths = df.select(
        array_size(_finite_vector_or_null(column)).alias("length")
    ).dropna()
    mode_row = (
        lengths.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    if mode_row is None:
        return Moments(0, np.empty(0), np.empty((0, 0)))
    dimension, n = mode_row
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSION} dimensions; these have {dimension}."
        )

    vectors = df.select(_valid_vector_or_null(column, dimension).alias("vector"))
    sums = _sum_over_batches(vectors, dimension, lambda matrix: matrix.sum(axis=0))

    def sum_cross_products(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - sums / n
        return (centred.T @ centred)[np.tri(dimension, dtype=bool)]

    lower_tri = np.zeros((dimension, dimension))
    lower_tri[np.tri(dimension, dtype=bool)] = (
        _sum_over_batches(vectors, dimension, sum_cross_products) / n
    )
    return Moments(n, sums, lower_tri + np.tril(lower_tri, -1).T)


def _finite_vector_or_null(column: str) -> Column:
    vector = col(column).cast("array<double>")
    # With no match, array_contains returns null rather than false if the array contains a null.
    has_no_nan = ~array_contains(vector, math.nan)
    is_finite = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return when(has_no_nan & is_finite, vector)


def _valid_vector_or_null(column: str, dimension: int) -> Column:
    return when(array_size(column) == dimension, _finite_vector_or_null(column))


def _matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert the non-null vectors to a matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimension)
    )


def _sum_over_batches(
    vectors: DataFrame, dimension: int, aggregate_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum `aggregate_fn` over all batches element-wise, first within and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = aggregate_fn(np.empty((0, dimension)))
        for batch in batches:
            total += aggregate_fn(_matrix(batch["vector"], dimension))
        yield pa.record_batch({"cell": np.arange(len(total)), "total": total})

    partial_sums = vectors.mapInArrow(sum_partition, "cell long, total double")
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    return totals.sort_by("cell")["total"].to_numpy()
