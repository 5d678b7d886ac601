"""Bounding boxes, covariances and principal axes of 2D point clouds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.functions.vectors import principal_axis_2d
from jetsieve.operators.kmeans import Centroids

# Sentinel cluster number for statistics computed over all points.
ALL_POINTS_CLUSTER_NO = -1


def compute_bounding_box(points: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute ``(dim_no, n, min_value, max_value, extent)`` for each dimension in a single scan."""
    ranges = [
        F.struct(
            F.lit(dim_no).alias("dim_no"),
            F.count(name).alias("n"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            (F.max(name) - F.min(name)).alias("extent"),
        )
        for dim_no, name in enumerate(feature_cols)
    ]
    return points.agg(F.array(*ranges).alias("ranges")).select(F.inline("ranges"))


def compute_cluster_moments(clustered_df: DataFrame) -> DataFrame:
    """Compute the size, mean and sample covariance of each non-empty ``cluster_no``. Supports streaming."""
    return clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.var_samp("x").alias("var_x"),
        F.var_samp("y").alias("var_y"),
        F.covar_samp("x", "y").alias("cov_xy"),
    )


def fill_empty_clusters(
    moments: DataFrame, centroids: dict[int, Sequence[float | None]]
) -> DataFrame:
    """Return one row per centroid, adding ``center_x`` and ``center_y``. An empty cluster's mean is its centroid."""
    rows = [(cluster_no, *centroid) for cluster_no, centroid in centroids.items()]
    centroids_df = create_local_df(
        moments.sparkSession, rows, "cluster_no int, center_x double, center_y double"
    )
    return centroids_df.join(moments, "cluster_no", "left").withColumns(
        {
            "n": F.zeroifnull("n"),
            "mean_x": F.coalesce("mean_x", "center_x"),
            "mean_y": F.coalesce("mean_y", "center_y"),
        }
    )


def describe_clusters(clustered_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Compute the size, centroid, covariance and principal axis of each cluster, and of all points as cluster -1."""
    with_global_cluster = clustered_df.withColumn(
        "cluster_no", F.explode(F.array("cluster_no", F.lit(ALL_POINTS_CLUSTER_NO)))
    )
    axis_x, axis_y = principal_axis_2d(F.col("var_x"), F.col("var_y"), F.col("cov_xy"))
    centroids_by_cluster = {ALL_POINTS_CLUSTER_NO: (None, None)} | dict(
        enumerate(centroids)
    )
    return fill_empty_clusters(
        compute_cluster_moments(with_global_cluster), centroids_by_cluster
    ).select(
        "cluster_no",
        "n",
        F.col("mean_x").alias("center_x"),
        F.col("mean_y").alias("center_y"),
        "var_x",
        "var_y",
        "cov_xy",
        axis_x.alias("axis_x"),
        axis_y.alias("axis_y"),
    )


def project_on_axes(clustered_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Add each point's mean-centered projection onto the global principal axis and onto its own cluster's axis."""
    stat_cols = ["center_x", "center_y", "axis_x", "axis_y"]
    cluster_stats = sorted(
        describe_clusters(clustered_df, centroids)
        .select("cluster_no", *stat_cols)
        .collect()
    )

    def project(cluster_no: Column) -> Column:
        center_x, center_y, axis_x, axis_y = (
            F.lit([row[name] for row in cluster_stats]).cast("array<double>")[
                cluster_no - ALL_POINTS_CLUSTER_NO
            ]
            for name in stat_cols
        )
        return (F.col("x") - center_x) * axis_x + (F.col("y") - center_y) * axis_y

    return clustered_df.withColumns(
        {
            "overall_score": project(F.lit(ALL_POINTS_CLUSTER_NO)),
            "cluster_score": project(F.col("cluster_no")),
        }
    )
