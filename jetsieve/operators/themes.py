"""Euclidean k-means on high-dimensional vectors, using MLlib's implementation directly.

Vectors are read from an MLlib vector column named ``features``.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.arrays import to_matrix
from jetsieve.operators.kmeans import MAX_ITERATIONS, TOLERANCE

_MIN_PARTITIONS = 8
_VECTORS_PER_PARTITION = 50_000


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by ``key`` alone, since MLlib's initial centroids depend on partitioning and row order."""
    n_partitions = max(_MIN_PARTITIONS, math.ceil(df.count() / _VECTORS_PER_PARTITION))
    return df.repartition(n_partitions, key).sortWithinPartitions(key)


def cluster_vectors(vectors: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``cluster_no`` using k-means with k-means|| initialization. ``vectors`` should be cached."""
    if vectors.isEmpty():
        return vectors.withColumn("cluster_no", F.lit(0))
    # MLlib's tolerance applies to the distance a centroid moves, ours to the squared distance. Use the row solver
    # because the block solver fails with fewer than k distinct vectors.
    kmeans = KMeans(
        k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=math.sqrt(TOLERANCE), solver="row"
    )
    return kmeans.setPredictionCol("cluster_no").fit(vectors).transform(vectors)


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return ``(cluster_no, n, centre)``, where ``centre`` is the mean of the cluster's vectors."""
    mean = vector_to_array(Summarizer.mean(F.col("features")))
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("n"), mean.alias("centre")
    )


def add_centroid_distances(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``squared_distance`` from each vector to the centroid of its assigned cluster."""
    centroid_by_cluster = {
        row["cluster_no"]: np.array(row["centre"]) for row in centroids.collect()
    }

    @F.arrow_udf("double")
    def squared_distance(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        row_centroids = np.stack(
            [centroid_by_cluster[cluster_no] for cluster_no in clusters.to_numpy()]
        )
        return pa.array(
            np.square(to_matrix(vectors, row_centroids.shape[1]) - row_centroids).sum(
                axis=1
            )
        )

    return clustered.withColumn(
        "squared_distance",
        squared_distance(vector_to_array(F.col("features")), "cluster_no"),
    )
