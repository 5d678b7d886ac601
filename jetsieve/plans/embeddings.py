"""Jobs for labelled high-dimensional vectors. Vectors without ``size`` finite components are filtered out."""

from pyspark.sql import DataFrame, SparkSession

from jetsieve.operators import vector_statistics
from jetsieve.sources.tables import read_table

EMBEDDING_SIZE = 64


def _load_vectors(spark: SparkSession, data_dir: str, size: int) -> DataFrame:
    return vector_statistics.filter_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "embedding", size
    )


def center_embeddings(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Mean-centre each vector and compute its squared distance from the mean."""
    centered = vector_statistics.center_vectors(_load_vectors(spark, data_dir, size))
    return centered.select("vec_id", "centered", "squared_distance")


def centroid_l1_distances(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Compute the Manhattan distance from every vector to every class centroid, and flag the nearest."""
    return vector_statistics.compute_l1_to_centroids(
        _load_vectors(spark, data_dir, size), "vec_id", "label", size
    )


def embedding_covariance(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Compute the component means and the sample covariance matrix of all vectors."""
    return vector_statistics.compute_covariance_matrix(
        _load_vectors(spark, data_dir, size), size
    )


def embedding_axes_by_label(
    spark: SparkSession, data_dir: str, size: int = EMBEDDING_SIZE
) -> DataFrame:
    """Compute the mean vector and principal axis for each label."""
    return vector_statistics.compute_principal_axes(
        _load_vectors(spark, data_dir, size), "label", size
    )
