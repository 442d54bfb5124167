"""PCA whitening of embeddings: centre them, project them onto the leading components, and scale to unit variance.

Each task reduces its vectors to one centred scatter matrix, and these are merged by tree aggregation. Only the final
matrix reaches the driver, which computes the leading eigenpairs and broadcasts the projection. The vectors themselves
are never shuffled.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    arrow_udf,
    col,
    lit,
    mode,
    posexplode,
    try_add,
    try_element_at,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)
from pyspark.sql.types import IntegralType

from oddsloom.functions.columns import explode_with_position
from oddsloom.llm.batches import arrow_schema
from oddsloom.llm.eigen import leading_eigenpairs

# Caps the scatter matrix, and therefore the broadcast projection, at 128 MB.
MAX_DIMENSIONS = 4096
# Components below this fraction of the largest variance contain only rounding error and cannot be whitened.
_MIN_VARIANCE = 1e-11
_MOMENTS_SCHEMA = "n bigint, origin binary, offset binary, scatter binary"


@dataclass(frozen=True)
class Moments:
    """Summary statistics of ``n`` vectors: mean ``origin + offset``, and ``scatter``, the sum of centred outer products.

    ``origin`` is one of the input vectors, which keeps the mean precise even when all vectors are far from zero.
    """

    n: int
    origin: np.ndarray
    offset: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Moments:
        """Compute the moments of the rows of a matrix."""
        shifted = vectors - vectors[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(len(vectors), vectors[0], offset, shifted.T @ shifted)

    @classmethod
    def from_row(cls, row: dict) -> Moments:
        """Deserialise a row produced by ``to_row``."""
        origin, offset, scatter = (
            np.frombuffer(row[name]) for name in ("origin", "offset", "scatter")
        )
        return cls(row["n"], origin, offset, scatter.reshape(len(origin), -1))

    def to_row(self) -> dict:
        """Serialise the moments to a row that can be shuffled."""
        return {
            name: value if name == "n" else value.tobytes()
            for name, value in vars(self).items()
        }

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of vectors (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = (other.origin - self.origin) + (other.offset - self.offset)
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(n, self.origin, self.offset + delta * (other.n / n), scatter)

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix (divisor ``n``)."""
        return self.scatter / self.n


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted to ``n`` vectors. ``components`` are unit columns, by descending ``variances``."""

    n: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def dimensions(self) -> int:
        """Number of input dimensions."""
        return len(self.origin)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _merge_moments(
    partials: Iterator[Moments], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if first := next(partials, None):
        yield pa.RecordBatch.from_pylist(
            [reduce(operator.add, partials, first).to_row()], schema
        )


def compute_moments(df: DataFrame, column: str) -> Moments | None:
    """Compute the moments of a column of valid vectors in a single scan. Returns None if there are no rows."""
    schema = arrow_schema(_MOMENTS_SCHEMA)

    def summarise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_moments(
            (Moments.of(_to_matrix(batch[0])) for batch in batches if len(batch)),
            schema,
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_moments(
            (Moments.from_row(row) for batch in batches for row in batch.to_pylist()),
            schema,
        )

    vectors = df.select(column)
    n_reducers = math.isqrt(vectors.rdd.getNumPartitions()) + 1
    merged = (
        vectors.mapInArrow(summarise_partition, _MOMENTS_SCHEMA)
        .repartition(n_reducers)
        .mapInArrow(merge_partials, _MOMENTS_SCHEMA)
    )
    total = merged.repartition(1).mapInArrow(merge_partials, _MOMENTS_SCHEMA).first()
    return total and Moments.from_row(total.asDict())


def filter_valid_vectors(df: DataFrame, dimensions: int | None = None) -> DataFrame:
    """Keep rows whose ``embedding`` is non-empty, has only finite elements, and matches ``dimensions`` if given."""
    elements = col("embedding").cast("array<double>")
    length = array_size("embedding")
    # array_contains returns null if there is no match and an element is null, so such arrays are dropped too.
    finite_checks = [
        ~array_contains(elements, value) for value in (math.nan, math.inf, -math.inf)
    ]
    return df.filter(
        reduce(
            operator.and_,
            finite_checks,
            length == dimensions if dimensions else length > 0,
        )
    )


def _most_common_dimension(df: DataFrame) -> int:
    return (
        filter_valid_vectors(df)
        .agg(mode(array_size("embedding"), deterministic=True))
        .first()[0]
        or 0
    )


def fit_whitening(
    df: DataFrame, n_components: int, dimensions: int | None = None
) -> WhiteningModel:
    """Fit up to ``n_components`` components to the valid ``embedding`` vectors. Rows are not deduplicated.

    If ``dimensions`` is omitted, an extra scan finds the most common length, preferring the smaller on a tie.
    Zero-variance components are dropped, so fewer than two distinct vectors yield no components. Components with equal
    variance form an arbitrary orthonormal basis of their eigenspace.
    """
    dimensions = dimensions or _most_common_dimension(df)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors of {dimensions} entries are too long; the limit is {MAX_DIMENSIONS}."
        )
    moments = compute_moments(filter_valid_vectors(df, dimensions), "embedding")
    if moments is None:
        return WhiteningModel(
            0,
            np.zeros(dimensions),
            np.zeros(dimensions),
            np.zeros((dimensions, 0)),
            np.zeros(0),
            0.0,
        )
    variances, components = leading_eigenpairs(moments.covariance, n_components)
    total_variance = float(moments.covariance.trace())
    has_variance = (variances > _MIN_VARIANCE * variances.max(initial=0)) & (
        total_variance > 0
    )
    return WhiteningModel(
        moments.n,
        moments.origin,
        moments.offset,
        components[:, has_variance],
        variances[has_variance],
        total_variance,
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened`` to the rows whose ``embedding`` the model applies to. Their other columns stay as they are.

    Rows are dropped whose vector is null, empty or of another length, or holds a null or a non-finite entry.
    """
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.origin, model.offset, model.components / np.sqrt(model.variances))
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        origin, offset, projection = broadcast_params.value
        values = ((_to_matrix(vectors) - origin) - offset) @ projection
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * values.shape[1], values.ravel()
        )

    return filter_valid_vectors(df, model.dimensions).withColumn(
        "whitened", project("embedding")
    )


def identity_error(whitened: DataFrame) -> float:
    """Recompute the covariance of the ``whitened`` column and return its maximum absolute deviation from the identity."""
    moments = compute_moments(whitened, "whitened")
    return (
        float(np.abs(moments.covariance - np.eye(len(moments.origin))).max())
        if moments
        else 0.0
    )


def _scaled_squared_deviation(df: DataFrame, n: int) -> Column:
    """Sum ``(n * element - total) ** 2`` over a vector, where ``total`` is that dimension's sum over ``df``."""
    numeric_type = (
        "bigint"
        if isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        else "double"
    )
    elements = col("embedding").cast(f"array<{numeric_type}>")
    totals = (
        df.select(posexplode(elements)).groupBy("pos").agg(try_sum("col")).collect()
    )
    totals_array = lit([total for _, total in sorted(totals)]).cast(
        f"array<{numeric_type}>"
    )
    deviations = zip_with(
        elements,
        totals_array,
        lambda x, total: try_subtract(try_multiply(x, lit(n)), total),
    )
    return aggregate(
        deviations,
        lit(0).cast(numeric_type),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )


def build_whitening_report(df: DataFrame, n_components: int) -> DataFrame:
    """Whiten a table of ``vec_id`` and ``embedding``, returning one row per valid vector and 1-based ``component``.

    Each row has the ``whitened`` value, the number of valid vectors ``n``, the component's ``explained`` variance
    ratio, and the ``identity_error`` of the whole result. ``deviation`` is the vector's squared distance from the
    mean, multiplied by ``n`` squared. For integer vectors it is an exact integer, or null on 64-bit overflow.

    Invalid vectors are dropped as in ``whiten``. Null ids and duplicate rows pass through, and other columns are
    ignored. The result is empty if the input is empty or has fewer than two distinct valid vectors.
    """
    vectors = df.select("vec_id", "embedding")
    model = fit_whitening(vectors, n_components)
    whitened = whiten(vectors, model)
    error = identity_error(whitened) if len(model.variances) else 0.0
    explained_ratios = lit((model.variances / model.total_variance).tolist()).cast(
        "array<double>"
    )
    with_deviation = whitened.withColumn(
        "deviation",
        _scaled_squared_deviation(
            filter_valid_vectors(vectors, model.dimensions), model.n
        ),
    )
    return explode_with_position(
        with_deviation, "whitened", "component", "value"
    ).select(
        "vec_id",
        "component",
        lit(model.n).cast("bigint").alias("n"),
        "deviation",
        col("value").alias("whitened"),
        try_element_at(explained_ratios, "component").alias("explained"),
        lit(error).alias("identity_error"),
    )
