"""Means, covariances, principal axes and centroid distances of high-dimensional vectors.

The input has a ``vector`` column of ``size`` finite doubles. Covariance is a matrix product, so tasks pre-aggregate
their Arrow batches with NumPy, and only one partial aggregate per task and group is shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from jetsieve.core.arrays import to_lists, to_matrix
from jetsieve.core.bounded import collect_if_small
from jetsieve.core.filesystem import count_files
from jetsieve.core.joins import tiled_join
from jetsieve.core.scratch import materialize, save_table, new_scratch_path
from jetsieve.functions.columns import double_array_literal
from jetsieve.functions.vectors import (
    ROUNDING_TOLERANCE,
    is_complete_vector,
    squared_norm,
    subtract,
)

# A group's partial aggregates are first merged in this many salt buckets, so no single task receives all of them.
_MERGE_LANES = 64
_SUMMARIES_PER_BATCH = 256
# Above this limit, the distance matrix between a batch and all centroids gets too large.
MAX_BROADCAST_CENTROIDS = 1000


class _Moments(NamedTuple):
    """A group's count, mean and scatter matrix (the sum of the outer products of its centred vectors)."""

    key: Any
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    def merge(self, other: "_Moments") -> "_Moments":
        """Merge using the Chan-Golub-LeVeque pairwise update, which is numerically stable for large means."""
        n = self.n + other.n
        delta = other.mean - self.mean
        correction = np.outer(delta, delta).ravel() * (self.n * other.n / n)
        return _Moments(
            self.key,
            n,
            self.mean + delta * (other.n / n),
            self.scatter + other.scatter + correction,
        )


def _compute_batch_moments(batch: pa.RecordBatch, size: int) -> Iterator[_Moments]:
    keys = batch["key"].dictionary_encode(null_encoding="encode")
    codes = keys.indices.to_numpy()
    sorted_vectors = to_matrix(batch["vector"], size)[np.argsort(codes, kind="stable")]
    for key, vectors in zip(
        keys.dictionary.to_pylist(),
        np.split(sorted_vectors, np.cumsum(np.bincount(codes))),
    ):
        # Shift by the first vector so that identical vectors have a scatter of exactly zero.
        shifted = vectors - vectors[0]
        centred = shifted - shifted.mean(axis=0)
        yield _Moments(
            key,
            len(vectors),
            vectors[0] + shifted.mean(axis=0),
            (centred.T @ centred).ravel(),
        )


def _read_stored_moments(batch: pa.RecordBatch, size: int) -> Iterable[_Moments]:
    matrices = to_matrix(batch["mean"], size), to_matrix(batch["scatter"], size * size)
    return map(_Moments, batch["key"].to_pylist(), batch["n"].to_pylist(), *matrices)


def _merge_moments_by_key(
    batches: Iterable[pa.RecordBatch],
    read_moments: Callable[[pa.RecordBatch], Iterable[_Moments]],
) -> Iterator[pa.RecordBatch]:
    """Merge moments by key in bounded memory. Yields one row per key if the input is sorted by key."""
    merged: dict[Any, _Moments] = {}

    def flush(key_type: pa.DataType) -> pa.RecordBatch:
        keys, counts, means, scatters = zip(*merged.values())
        merged.clear()
        columns = [
            pa.array(keys, key_type),
            pa.array(counts),
            *map(to_lists, map(np.stack, (means, scatters))),
        ]
        return pa.record_batch(columns, names=_Moments._fields)

    for batch in batches:
        for moments in read_moments(batch):
            existing = merged.get(moments.key)
            if existing is None and len(merged) >= _SUMMARIES_PER_BATCH:
                yield flush(batch["key"].type)
            merged[moments.key] = (
                moments if existing is None else existing.merge(moments)
            )
    if merged:
        yield flush(batch["key"].type)


def filter_valid_vectors(rows: DataFrame, column: str, size: int) -> DataFrame:
    """Keep rows whose ``column`` has ``size`` finite components, renaming it to ``vector`` and casting to doubles."""
    valid = rows.where(is_complete_vector(F.col(column), size)).withColumnRenamed(
        column, "vector"
    )
    return valid.withColumn("vector", F.col("vector").cast("array<double>"))


def compute_group_moments(vectors: DataFrame, key: str, size: int) -> DataFrame:
    """Return ``(key, n, mean, scatter)`` per group, including the null key. ``scatter`` is a row-major matrix."""
    key_type = vectors.schema[key].dataType.simpleString()
    schema = f"key {key_type}, n bigint, mean array<double>, scatter array<double>"
    summarize = partial(
        _merge_moments_by_key, read_moments=partial(_compute_batch_moments, size=size)
    )
    combine = partial(
        _merge_moments_by_key, read_moments=partial(_read_stored_moments, size=size)
    )
    # Materialize the partial aggregates to keep them stable: a retried task may batch its input differently.
    path = new_scratch_path(vectors.sparkSession, "moments")
    partials = save_table(
        vectors.select(F.col(key).alias("key"), "vector").mapInArrow(summarize, schema),
        path,
    )
    if count_files(vectors.sparkSession, path) > _MERGE_LANES:
        salt = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(_MERGE_LANES))
        partials = (
            partials.withColumn("lane", salt)
            .repartition("key", "lane")
            .mapInArrow(combine, schema)
        )
    return (
        partials.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(combine, schema)
    )


def compute_covariance_matrix(vectors: DataFrame, size: int) -> DataFrame:
    """Return ``(i, j, n, mean_i, covariance)`` for each pair of components, using sample covariance (divisor n - 1)."""
    moments = compute_group_moments(
        vectors.withColumn("everything", F.lit(0)), "everything", size
    )
    global_moments = moments.agg(
        F.zeroifnull(F.first("n")).alias("n"),
        F.first("mean").alias("mean"),
        F.first("scatter").alias("scatter"),
    )
    cell, n = F.col("cell"), F.col("n")
    i = F.floor(cell / size).cast("int")
    return global_moments.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(size * size - 1)))
    ).select(
        i.alias("i"),
        (cell - i * size).alias("j"),
        n,
        F.col("mean")[i].alias("mean_i"),
        F.when(n > 1, F.col("scatter")[cell] / (n - 1)).alias("covariance"),
    )


def _compute_leading_eigenpair(scatter: np.ndarray) -> dict[str, Any]:
    if not scatter.any():
        return {"eigenvalue": 0.0, "axis": None}
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    axis = np.where(
        np.abs(eigenvectors[:, -1]) > ROUNDING_TOLERANCE, eigenvectors[:, -1], 0.0
    )
    return {
        "eigenvalue": eigenvalues[-1],
        "axis": axis * np.sign(axis[axis != 0][0]) + 0.0,
    }


def compute_principal_axes(vectors: DataFrame, key: str, size: int) -> DataFrame:
    """Return each group's ``n``, ``mean_vector``, first principal ``axis`` and ``axis_variance``.

    The axis is a unit vector whose first non-zero component is positive. It is null if all vectors are identical.
    """
    result_type = StructType.fromDDL("eigenvalue double, axis array<double>")
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def leading_eigenpair(scatters: pa.Array) -> pa.Array:
        matrices = to_matrix(scatters, size * size).reshape(-1, size, size)
        return pa.array(
            [_compute_leading_eigenpair(matrix) for matrix in matrices], arrow_type
        )

    return (
        compute_group_moments(vectors, key, size)
        .withColumn("leading", leading_eigenpair("scatter"))
        .select(
            F.col("key").alias(key),
            "n",
            F.col("mean").alias("mean_vector"),
            F.try_divide("leading.eigenvalue", F.col("n") - 1).alias("axis_variance"),
            "leading.axis",
        )
    )


def compute_mean_vectors(vectors: DataFrame, *key: str) -> DataFrame:
    """Return the component-wise ``mean`` of each group's vectors."""
    components = (
        vectors.select(*key, F.posexplode("vector"))
        .groupBy(*key, "pos")
        .agg(F.avg("col").alias("mean"))
    )
    return components.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.struct("pos", "mean")))["mean"].alias("mean")
    )


def center_vectors(vectors: DataFrame) -> DataFrame:
    """Add ``centered``, the vector minus the global mean, and its ``squared_distance`` from that mean."""
    mean = compute_mean_vectors(vectors).first()["mean"]
    centred = vectors.withColumn(
        "centered", subtract(F.col("vector"), double_array_literal(mean))
    )
    return centred.withColumn("squared_distance", squared_norm(F.col("centered")))


def compute_l1_to_centroids(
    vectors: DataFrame,
    row_key: str,
    label: str,
    size: int,
    max_broadcast: int = MAX_BROADCAST_CENTROIDS,
) -> DataFrame:
    """Return ``(row_key, centroid_label, distance, is_nearest)`` for each vector and each non-null label's centroid.

    Uses Manhattan distance and breaks ties by the lowest label. Up to ``max_broadcast`` centroids are broadcast,
    which avoids shuffling the vectors. Larger centroid sets fall back to a tiled join.
    """
    labelled = vectors.where(F.col(label).isNotNull())
    centroids = compute_mean_vectors(labelled, label).withColumnRenamed(
        label, "centroid_label"
    )
    collected = collect_if_small(centroids, max_broadcast)
    if collected is None:
        return _compute_tiled_l1_distances(
            vectors.select(row_key, "vector"), row_key, centroids
        )

    collected = collected.sort_by("centroid_label")
    means = to_matrix(collected["mean"].combine_chunks(), size)
    labels = F.lit(collected["centroid_label"].to_pylist()).cast(
        f"array<{dict(vectors.dtypes)[label]}>"
    )

    @F.arrow_udf("array<double>")
    def l1_distances(batch: pa.Array) -> pa.Array:
        points = to_matrix(batch, size)
        distance_matrix = np.array(
            [np.abs(points - mean).sum(axis=1) for mean in means]
        )
        return to_lists(distance_matrix.reshape(len(means), len(points)).T)

    nearest_idx = F.array_position("distances", F.array_min("distances")) - 1
    return (
        vectors.select(row_key, l1_distances("vector").alias("distances"))
        .select(row_key, "distances", nearest_idx.alias("nearest"))
        .select(
            row_key,
            "nearest",
            F.posexplode(F.arrays_zip(labels.alias("label"), "distances")),
        )
        .select(
            row_key,
            F.col("col.label").alias("centroid_label"),
            F.col("col.distances").alias("distance"),
            (F.col("pos") == F.col("nearest")).alias("is_nearest"),
        )
    )


def _compute_tiled_l1_distances(
    vectors: DataFrame, row_key: str, centroids: DataFrame
) -> DataFrame:
    """Compute L1 distances for all vector-centroid pairs of equal length, tiling the join to avoid skew."""
    pairs = tiled_join(
        vectors.withColumn("length", F.size("vector")),
        materialize(centroids, "centroids").withColumn("length", F.size("mean")),
        "length",
    )
    distance = F.aggregate(
        subtract(F.col("vector"), F.col("mean")),
        F.lit(0.0),
        lambda acc, x: acc + F.abs(x),
    )
    distances = materialize(
        pairs.select(row_key, "centroid_label", distance.alias("distance")), "distances"
    )
    nearest = distances.groupBy(row_key).agg(
        F.min(F.struct("distance", "centroid_label")).alias("nearest")
    )
    is_nearest = F.col("centroid_label") == F.col("nearest.centroid_label")
    return distances.join(nearest, row_key).select(
        *distances.columns, is_nearest.alias("is_nearest")
    )
