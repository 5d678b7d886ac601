"""Test k-means and principal axes against NumPy reference implementations."""

import numpy as np
import pytest

from jetsieve.core.bounded import create_local_df
from jetsieve.operators import vector_statistics
from jetsieve.operators.kmeans import KMeansRun, fit_kmeans
from jetsieve.operators.point_clouds import describe_clusters
from jetsieve.plans import embeddings, points, points_sql
from jetsieve.sources.tables import read_table
from tests import brute_force
from tests.support import as_tuples, assert_rows, run_sql

DIAGONAL_CENTRES = [(10, 10), (-10, -10), (2, 2), (3, 3), (-3, -3)]
VERTICAL_CENTRES = [(0, -8), (0, -5), (0, -1), (0, 1), (0, 5)]


class ExpectedClustering:
    """Reference k-means result, using ``DIAGONAL_CENTRES`` as the initial centroids."""

    def __init__(self, data_dir):
        self.lines = as_tuples(run_sql(data_dir, points_sql.POINTS_SQL))
        self.points = [row[1:] for row in self.lines]
        self.rounds, self.labels = brute_force.kmeans(self.points, DIAGONAL_CENTRES)

    def describe(self, cluster):
        members = np.array(
            [p for p, label in zip(self.points, self.labels) if cluster in (-1, label)]
        )
        fallback_centroid = (
            self.rounds[-1][cluster][2:] if cluster >= 0 else (None, None)
        )
        centroid = members.mean(axis=0).tolist() if len(members) else fallback_centroid
        if len(members) < 2:
            return (cluster, len(members), *centroid, *[None] * 5)
        (var_x, cov_xy), (_, var_y) = np.cov(members.T).tolist()
        return (
            cluster,
            len(members),
            *centroid,
            var_x,
            var_y,
            cov_xy,
            *brute_force.first_principal_component(members)[1],
        )

    def trace(self):
        return [
            (n, cluster, *step)
            for n, steps in enumerate(self.rounds, 1)
            for cluster, step in enumerate(steps)
        ]


def test_kmeans_handles_distance_tie_and_empty_cluster(spark):
    points_df = create_local_df(
        spark, [(0, 0), (0, 2), (10, 0), (10, 2), (5, 1)], "x double, y double"
    )
    run = KMeansRun([(0, 1), (10, 1), (100, 100)])
    fit_kmeans(points_df, ["x", "y"], [run])
    assert len(run.rounds) == 2
    assert_rows(run.centres, [(5 / 3, 1.0), (10.0, 1.0), (100.0, 100.0)])
    assert run.label(points_df, ["x", "y"]).where("x = 5").first().cluster_no == 0


def test_labels_use_centroids_from_before_final_update(spark):
    points_df = create_local_df(
        spark, [(0, 0, 0), (3, 0, 0), (100, 0, 0)], "x double, y double, z double"
    )
    run = KMeansRun([(0, 0, 0), (4, 0, 0)], max_rounds=1)
    fit_kmeans(points_df, points_df.columns, [run])
    assert_rows(
        run.label(points_df, points_df.columns).select("x", "cluster_no"),
        [(0.0, 0), (3.0, 1), (100.0, 1)],
    )


QUADRATIC_DISTANCES = {
    "weighted": lambda dx, dy: dx**2 / 49 + dy**2,
    "quadratic": lambda dx, dy: dx**2 / 180 - 4 * dx * dy / 45 + 32 * dy**2 / 9,
}
AXIS_ALIGNED_DISTANCES = {
    "summed": lambda dx, dy: abs(dx) + abs(dy),
    "largest": lambda dx, dy: max(abs(dx), abs(dy)),
    "vertical": lambda dx, dy: abs(dy),
}


def test_principal_axes_of_degenerate_clusters(spark):
    cases = [
        ([(0, 0), (1, 2), (2, 4)], (5**-0.5, 2 * 5**-0.5)),
        ([(0, 0), (-1, 1)], (2**-0.5, -(2**-0.5))),
        ([(0.1, 3), (0.1, -7), (0.1, 0.3)], (0.0, 1.0)),
        ([(3, 0.1), (-7, 0.1)], (1.0, 0.0)),
        ([(0.1, 0.1), (0.1, 0.7), (0.7, 0.1), (0.7, 0.7)], (None, None)),
        ([(0.1, 0.7)] * 3, (None, None)),
        ([(1, 1)], (None, None)),
    ]
    rows = [
        (cluster, *point)
        for cluster, (members, _) in enumerate(cases)
        for point in members
    ]
    cluster_stats_df = describe_clusters(
        create_local_df(spark, rows, "cluster_no int, x double, y double"),
        [(0, 0)] * len(cases),
    )
    axes_df = cluster_stats_df.where("cluster_no >= 0").select(
        "cluster_no", "axis_x", "axis_y"
    )
    assert_rows(axes_df, [(cluster, *axis) for cluster, (_, axis) in enumerate(cases)])


def expected_principal_axes(labelled_vectors):
    for label in {label for label, _ in labelled_vectors}:
        vectors = np.array(
            [
                vector
                for vector_label, vector in labelled_vectors
                if vector_label == label
            ]
        )
        if len(np.unique(vectors, axis=0)) > 1:
            first_component = brute_force.first_principal_component(vectors)
        else:
            first_component = (0.0 if len(vectors) > 1 else None, None)
        yield (label, len(vectors), vectors.mean(axis=0).tolist(), *first_component)


def test_principal_axes_with_many_groups_and_partitions(
    spark, monkeypatch, many_partitions
):
    """Cover a hot key, more groups than fit in one merge batch, and more input partitions than ``_MERGE_LANES``."""
    monkeypatch.setattr(vector_statistics, "_MERGE_LANES", 3)
    monkeypatch.setattr(vector_statistics, "_SUMMARIES_PER_BATCH", 4)
    vectors = np.random.default_rng(0).normal(1e4, [5, 1, 2], (1500, 3))
    rows = [(n % 100 if n % 3 else None, vector) for n, vector in enumerate(vectors)]
    df = create_local_df(spark, rows, "label int, vector array<double>").repartition(10)
    assert_rows(
        vector_statistics.compute_principal_axes(df, "label", 3),
        expected_principal_axes(rows),
    )
