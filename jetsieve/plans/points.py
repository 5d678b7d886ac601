"""Jobs for 2D points: parsing, k-means and principal axes."""

from collections.abc import Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.core.scratch import materialize, save_table, new_scratch_path
from jetsieve.functions.vectors import (
    Metric,
    axis_difference,
    largest_difference,
    quadratic_form,
    summed_difference,
)
from jetsieve.operators.kmeans import MAX_ITERATIONS, Centroids, KMeansRun, fit_kmeans
from jetsieve.operators.kmeans_progress import load_checkpoint, save_progress
from jetsieve.operators.point_clouds import (
    compute_bounding_box,
    describe_clusters,
    project_on_axes,
)
from jetsieve.sources.points import XY_COLUMNS, parse_points
from jetsieve.sources.tables import read_table
from jetsieve.sources.text_lines import export_lines, read_lines
from jetsieve.sources.versions import new_version

# Initial centroids along the diagonal and along the vertical axis.
DIAGONAL_INITIAL_CENTROIDS = ((10, 10), (-10, -10), (2, 2), (3, 3), (-3, -3))
VERTICAL_INITIAL_CENTROIDS = ((0, -8), (0, -5), (0, -1), (0, 1), (0, 5))

# Metrics for elongated clusters: "weighted" for a 7:1 width-to-height ratio, "quadratic" for rotated clusters.
QUADRATIC_METRICS = {
    "weighted": quadratic_form([[Fraction(1, 49), 0], [0, 1]]),
    "quadratic": quadratic_form(
        [[Fraction(1, 180), Fraction(-2, 45)], [Fraction(-2, 45), Fraction(32, 9)]]
    ),
}
AXIS_METRICS = {
    "summed": summed_difference,
    "largest": largest_difference,
    "vertical": axis_difference(1),
}


def _load_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "point_lines")


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_points(_load_point_lines(spark, data_dir)).rows


def _fit_and_assign_clusters(
    points: DataFrame, start: Centroids
) -> tuple[KMeansRun, DataFrame]:
    """Fit k-means and return the run and the labelled points. Materialises the points to parse them only once."""
    points = materialize(points, "points")
    run = KMeansRun(start)
    fit_kmeans(points, XY_COLUMNS, [run])
    return run, run.label(points, XY_COLUMNS)


def read_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse lines of coordinates into points, and quarantine malformed lines with their line numbers."""
    with new_version(spark, output_dir) as folder:
        return parse_points(_load_point_lines(spark, data_dir)).quarantine(folder)


def point_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box of the points, one row per dimension."""
    return compute_bounding_box(_load_points(spark, data_dir), XY_COLUMNS)


def cluster_points_from_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    start: Centroids = DIAGONAL_INITIAL_CENTROIDS,
) -> DataFrame:
    """Cluster points from text files, using ``start`` as the initial centroids.

    Writes each cluster's principal axis and quarantines malformed lines.
    """
    with new_version(spark, output_dir) as folder:
        points = parse_points(read_lines(spark, input_path)).quarantine(folder)
        run, labelled = _fit_and_assign_clusters(points.select(*XY_COLUMNS), start)
        return save_table(
            describe_clusters(labelled, run.centres), f"{folder}/clusters"
        )


def cluster_points_with_axes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: Centroids = DIAGONAL_INITIAL_CENTROIDS,
) -> DataFrame:
    """Run k-means and compute the principal axis of each cluster and of all points (reported as cluster -1)."""
    return cluster_points_from_files(
        spark, export_lines(_load_point_lines(spark, data_dir)), output_dir, start
    )


def kmeans_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: Centroids = DIAGONAL_INITIAL_CENTROIDS,
) -> DataFrame:
    """Assign every point to a cluster, and write the points partitioned by cluster without a shuffle."""
    run, labelled = _fit_and_assign_clusters(_load_points(spark, data_dir), start)
    cluster_sizes = F.lit([stats.n for stats in run.rounds[-1]]).cast("array<bigint>")
    members = labelled.withColumn("cluster_size", cluster_sizes[F.col("cluster_no")])
    with new_version(spark, output_dir) as folder:
        members.write.partitionBy("cluster_no").parquet(f"{folder}/members")
    return members


def project_points_on_axes(
    spark: SparkSession, data_dir: str, start: Centroids = DIAGONAL_INITIAL_CENTROIDS
) -> DataFrame:
    """Project each point onto the global principal axis and onto its cluster's principal axis."""
    run, labelled = _fit_and_assign_clusters(_load_points(spark, data_dir), start)
    return project_on_axes(labelled, run.centres).drop(*XY_COLUMNS)


def kmeans_resumable_trace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: Centroids = DIAGONAL_INITIAL_CENTROIDS,
    max_rounds: int = MAX_ITERATIONS,
) -> DataFrame:
    """Report the cluster sizes, costs and centroids of every k-means iteration.

    Progress is checkpointed after each iteration, and a rerun with the same ``output_dir`` resumes from there.
    """
    checkpoint_dir = output_dir or new_scratch_path(spark, "kmeans")
    run = KMeansRun(
        start,
        max_rounds=max_rounds,
        rounds=load_checkpoint(spark, checkpoint_dir, start),
    )
    fit_kmeans(
        _load_points(spark, data_dir),
        XY_COLUMNS,
        [run],
        after_round=partial(save_progress, spark, checkpoint_dir),
    )
    trace = [
        (iteration, cluster_no, stats.n, stats.cost, *stats.centre)
        for iteration, cluster_stats in enumerate(run.rounds, 1)
        for cluster_no, stats in enumerate(cluster_stats)
    ]
    schema = "round_no int, cluster_no int, n bigint, cost double, center_x double, center_y double"
    return create_local_df(spark, trace, schema)


def _compare_metrics(
    points: DataFrame, start: Centroids, metrics: Mapping[str, Metric]
) -> DataFrame:
    runs = {name: KMeansRun(start, metric) for name, metric in metrics.items()}
    fit_kmeans(points, XY_COLUMNS, list(runs.values()))
    clusters = [
        (name, cluster_no, stats.n, *stats.centre, len(run.rounds))
        for name, run in runs.items()
        for cluster_no, stats in enumerate(run.rounds[-1])
    ]
    schema = "metric string, cluster_no int, n bigint, center_x double, center_y double, rounds int"
    return create_local_df(points.sparkSession, clusters, schema)


def kmeans_quadratic_metrics(
    spark: SparkSession, data_dir: str, start: Centroids = DIAGONAL_INITIAL_CENTROIDS
) -> DataFrame:
    """Run k-means with axis-weighted and full quadratic-form distances, which suit elongated clusters."""
    return _compare_metrics(_load_points(spark, data_dir), start, QUADRATIC_METRICS)


def kmeans_axis_metrics(
    spark: SparkSession, data_dir: str, start: Centroids = VERTICAL_INITIAL_CENTROIDS
) -> DataFrame:
    """Run k-means using the summed, maximum and y-axis coordinate differences as distance metrics."""
    return _compare_metrics(_load_points(spark, data_dir), start, AXIS_METRICS)
