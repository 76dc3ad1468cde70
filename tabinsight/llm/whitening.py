"""PCA whitening: centre embeddings, project them onto the top principal components and scale to unit variance.

The first pass computes the mean. In the second, each task computes the Gram matrix of its centred rows and Spark
sums the results. Only that matrix, whose size depends on the embedding dimension alone, is collected to the driver.
The projection is broadcast, so the vectors are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabinsight.functions.matrices import to_list_array, to_matrix
from tabinsight.functions.numeric import as_column
from tabinsight.llm.eigenpairs import leading_eigenpairs

COMPONENTS = 16
# Components below this fraction of the largest variance are rounding noise, which whitening must not amplify.
RANK_TOLERANCE = 1e-10


class Moments(NamedTuple):
    """The count, mean and population covariance of a set of vectors."""

    rows: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening projection. The columns of ``components`` are unit vectors, ordered by descending variance."""

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", components: int = COMPONENTS
    ) -> WhiteningModel:
        """Fit the model on all valid vectors in an array column, including duplicates.

        A vector is valid if all its elements are finite and it has the most common length (the longest on a tie).
        Zero-variance components are dropped, so an empty table or a single distinct vector yields no components.
        Components with equal variance form an arbitrary orthogonal basis of their eigenspace. Other columns are ignored.
        """
        centre = _mean_vector(df, column)
        row_count, mean, covariance = centred_moments(
            df.select(_valid_vector_or_null(column, len(centre))).dropna(), centre
        )
        variances, eigenvectors = leading_eigenpairs(covariance, components)
        is_significant = variances > RANK_TOLERANCE * variances.max(initial=0)
        return cls(
            row_count,
            mean,
            eigenvectors[:, is_significant],
            variances[is_significant],
            float(covariance.trace()),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def transform(
        self, df: DataFrame, column: str = "embedding", output_column: str = "whitened"
    ) -> DataFrame:
        """Set ``output_column`` to the whitened vector, or to null if the input is invalid. No rows are dropped."""
        broadcast_params = df.sparkSession.sparkContext.broadcast(
            (self.mean, self.components / np.sqrt(self.variances))
        )

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            matrix = vectors.flatten().to_numpy().reshape(is_valid.sum(), len(mean))
            whitened = to_list_array(
                (matrix - mean) @ projection, np.full(len(matrix), projection.shape[1])
            )
            return whitened.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return df.withColumn(
            output_column, project(_valid_vector_or_null(column, len(self.mean)))
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        This measures numerical error on the training data and drift on other data.
        """
        num_components = len(self.variances)
        whitened_df = self.transform(df, column).select("whitened")
        return float(
            np.abs(
                centred_moments(whitened_df, np.zeros(num_components)).covariance
                - np.eye(num_components)
            ).max(initial=0)
        )


def is_finite_vector(vector: Column | str) -> Column:
    """Return whether an array is non-null and contains no null, NaN or infinite elements."""
    # array_contains supports codegen, unlike a per-element lambda. It returns null if there is a null and no match.
    doubles = as_column(vector).cast("array<double>")
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(doubles, value) for value in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def centred_moments(vectors_df: DataFrame, centre: np.ndarray) -> Moments:
    """Compute the moments of a single-column DataFrame of equal-length double arrays, skipping nulls.

    ``centre`` should be close to the mean. It is subtracted before multiplying to avoid losing precision when the
    mean is large relative to the spread. An appended column of ones provides the count and the residual mean.
    """
    size = len(centre) + 1

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            if len(non_null := batch[0].drop_null()):
                centred = np.column_stack(
                    [to_matrix(non_null) - centre, np.ones(len(non_null))]
                )
                gram += centred.T @ centred
        if gram[-1, -1]:
            yield pa.record_batch(
                {
                    "row": np.arange(size),
                    "products": to_list_array(gram, np.full(size, size)),
                }
            )

    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("products"))).alias(
        "products"
    )
    gram_table = (
        vectors_df.mapInArrow(compute_gram_matrix, "row bigint, products array<double>")
        .groupBy("row")
        .agg(sum_expr)
        .toArrow()
    )
    if not len(gram_table):
        return Moments(0, centre, np.zeros((len(centre), len(centre))))
    gram = to_matrix(gram_table.sort_by("row")["products"])
    row_count = gram[-1, -1]
    mean_offset = gram[-1, :-1] / row_count
    return Moments(
        int(row_count),
        centre + mean_offset,
        gram[:-1, :-1] / row_count - np.outer(mean_offset, mean_offset),
    )


def _valid_vector_or_null(column: str, dimensions: int) -> Column:
    vector = as_column(column).cast("array<double>")
    return F.when(
        (F.array_size(vector) == dimensions) & is_finite_vector(vector), vector
    ).alias("vector")


def _mean_vector(df: DataFrame, column: str) -> np.ndarray:
    """Compute the mean of the finite vectors that have the most common length."""
    finite_df = df.filter(is_finite_vector(column))
    exploded_df = finite_df.select(
        F.array_size(column).alias("length"),
        F.posexplode(column).alias("place", "entry"),
    )
    stats_df = exploded_df.groupBy("length", "place").agg(
        F.count("*").alias("rows"), F.avg("entry").alias("mean")
    )
    means = F.sort_array(F.collect_list(F.struct("place", "mean")))["mean"].alias(
        "means"
    )
    most_common = (
        stats_df.groupBy("rows", "length")
        .agg(means)
        .orderBy(F.desc("rows"), F.desc("length"))
        .first()
    )
    return np.array(most_common.means if most_common else [], float)
