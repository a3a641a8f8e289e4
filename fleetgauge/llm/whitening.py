"""PCA whitening of embeddings: project them onto their principal components and scale each to unit variance.

Tasks compute partial sums of products, which Spark aggregates. The driver collects one value per pair of dimensions,
regardless of the number of vectors. A vector is *valid* if it is non-null, non-empty and all its elements are
finite. A model uses only the valid vectors of the most common length and ignores the rest.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import to_column, is_finite
from fleetgauge.llm.batches import iter_bounded_slices
from fleetgauge.llm.eigen_refinement import compute_refined_eigenpairs

# A variance below this fraction of the largest is too close to rounding error to divide by safely.
RANK_TOLERANCE = 1e-11
_MAX_ENTRIES_PER_CHUNK = 1 << 20


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is valid. Spark sorts NaN above all numbers, so the min and max suffice for finiteness."""
    vector = to_column(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return F.coalesce(
        is_finite(F.array_min(vector)) & is_finite(F.array_max(vector)) & has_no_nulls,
        F.lit(False),
    )


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors.

    The mean is ``origin + offset``. Storing it in two parts preserves precision for vectors far from zero.
    """

    n: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray

    def takes(self, vector: Column | str) -> Column:
        return is_valid_vector(vector) & (F.size(vector) == len(self.origin))

    def merged(self, other: "Moments") -> "Moments":
        """Return the combined moments of both sets. Only centred values are multiplied, to avoid precision loss."""
        if not (self.n and other.n):
            return self if self.n else other
        if len(self.origin) != len(other.origin):
            raise ValueError(
                f"vectors of length {len(self.origin)} and {len(other.origin)} have no common moments"
            )
        weight = other.n / (self.n + other.n)
        delta = (other.origin - self.origin) + (other.offset - self.offset)
        covariance = (1 - weight) * (
            self.covariance + weight * np.outer(delta, delta)
        ) + weight * other.covariance
        return Moments(
            self.n + other.n, self.origin, self.offset + weight * delta, covariance
        )


def compute_moments(df: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the mean in one scan and the centred cross products in a second. Vectors are not deduplicated."""
    vectors = df.where(is_valid_vector(vector_col)).select(
        F.col(vector_col).alias("vector")
    )
    elements = vectors.select(F.size("vector").alias("width"), F.posexplode("vector"))
    means = elements.groupBy("width", "pos").agg(
        F.count("*").alias("n"), F.avg("col").alias("mean")
    )
    mean_vector = F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"]
    most_common = (
        means.groupBy("width", "n")
        .agg(mean_vector.alias("mean"))
        .orderBy(F.desc("n"), F.desc("width"))
        .first()
    )
    if most_common is None:
        return Moments(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    origin = np.array(most_common["mean"])
    gram_size = most_common["width"] + 1

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Append a 1 to every vector so that the same matrix product also yields their sum and count.
        gram = np.zeros((gram_size, gram_size))
        for chunk in iter_bounded_slices(
            (batch["vector"] for batch in batches), _MAX_ENTRIES_PER_CHUNK
        ):
            centred = np.column_stack(
                [_as_matrix(chunk, gram_size - 1) - origin, np.ones(len(chunk))]
            )
            gram += centred.T @ centred
        if gram[-1, -1]:
            upper_triangle = gram[np.triu_indices(gram_size)]
            yield pa.record_batch(
                {"cell": np.arange(len(upper_triangle)), "product": upper_triangle}
            )

    partial_sums = vectors.where(F.size("vector") == gram_size - 1).mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
    )
    averages = np.zeros((gram_size, gram_size))
    upper_indices = np.triu_indices(gram_size)
    averages[upper_indices] = averages[upper_indices[::-1]] = (
        totals["product"].to_numpy() / most_common["n"]
    )
    offset = averages[-1, :-1]
    return Moments(
        most_common["n"], origin, offset, averages[:-1, :-1] - np.outer(offset, offset)
    )


@dataclass(frozen=True)
class Whitening:
    """A whitening model: the top principal ``components`` as unit-norm columns, by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, moments: Moments, n_components: int | None = None) -> "Whitening":
        variances, components = compute_refined_eigenpairs(moments.covariance)
        top_indices = np.flatnonzero(
            variances > RANK_TOLERANCE * variances.max(initial=0)
        )[:n_components]
        return cls(moments, variances[top_indices], components[:, top_indices])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to the total variance in all dimensions."""
        return self.variances / np.trace(self.moments.covariance)

    def project(self, vector: Column | str) -> Column:
        """Return the whitened vector, or null if the input is invalid or its length differs from the model's."""
        origin = self.moments.origin
        offset = self.moments.offset
        projection = self.components / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def apply_whitening(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in iter_bounded_slices(batches, _MAX_ENTRIES_PER_CHUNK):
                whitened = (
                    _as_matrix(chunk, len(origin)) - origin - offset
                ) @ projection
                end_offsets = (
                    np.cumsum(chunk.is_valid().to_numpy(zero_copy_only=False))
                    * projection.shape[1]
                )
                yield pa.ListArray.from_arrays(
                    np.r_[0, end_offsets].astype(np.int32),
                    whitened.ravel(),
                    mask=chunk.is_null(),
                )

        return apply_whitening(F.when(self.moments.takes(vector), to_column(vector)))

    def to_json(self) -> str:
        """Serialize the model to JSON with enough precision to round-trip exactly."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "Whitening":
        moments, variances, components = json.loads(text).values()
        n, origin, offset, covariance = moments.values()
        moments = Moments(
            n,
            np.array(origin),
            np.array(offset),
            np.reshape(covariance, (len(origin), len(origin))),
        )
        return cls(
            moments,
            np.array(variances),
            np.reshape(components, (len(origin), len(variances))),
        )


def fit_whitening(
    df: DataFrame, vector_col: str = "embedding", n_components: int | None = None
) -> Whitening:
    """Fit a whitening model on all valid vectors. Deduplicate first if duplicates should not carry extra weight.

    Zero-variance directions cannot be scaled and are dropped, so the model may have fewer components than requested,
    and has none if the input is empty or all its vectors are equal.
    """
    _validate_n_components(n_components)
    return Whitening.of(compute_moments(df, vector_col), n_components)


def update_whitening(
    model: Whitening,
    df: DataFrame,
    vector_col: str = "embedding",
    n_components: int | None = None,
) -> Whitening:
    """Return the model updated incrementally with new vectors, scanning only the new data.

    Vectors whose length differs from the model's are ignored, and previously seen vectors are counted again. The
    components rotate, so previously whitened vectors must be recomputed to be comparable with new output.
    """
    _validate_n_components(n_components)
    compatible_df = (
        df.where(F.size(vector_col) == len(model.moments.origin))
        if model.moments.n
        else df
    )
    return Whitening.of(
        model.moments.merged(compute_moments(compatible_df, vector_col)), n_components
    )


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add a ``whitened`` column without a shuffle. See :meth:`Whitening.project`."""
    return df.withColumn("whitened", model.project(vector_col))


def identity_error(df: DataFrame, vector_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity, or 0 if no vector is valid."""
    covariance = compute_moments(df, vector_col).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _validate_n_components(n_components: int | None) -> None:
    if n_components is not None and n_components < 1:
        raise ValueError(f"there must be at least one component, not {n_components}")


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors) - vectors.null_count, width)
    )
