"""K-means with custom initial centroids and distance metrics, for points stored as one column per coordinate.

MLlib's k-means accepts neither initial centroids nor a custom metric. Here each iteration is one aggregation over
the cached points and collects only k rows per run to the driver. Multiple runs share the same scans.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from jetsieve.core.bounded import cached
from jetsieve.functions.columns import double_array_literal
from jetsieve.functions.vectors import Metric, squared_euclidean

_log = logging.getLogger(__name__)

TOLERANCE = 1e-9
MAX_ITERATIONS = 100
# With fewer points per task, startup overhead would exceed the time spent on cluster assignment.
_MIN_POINTS_PER_TASK = 50_000

Centroids = Sequence[Sequence[float]]


class ClusterIterationStats(NamedTuple):
    """One cluster in one iteration: size, total distance to the old centroid, new centroid and centroid shift."""

    n: int
    cost: float
    centre: Sequence[float]
    move: float


@dataclass
class KMeansRun:
    """Configuration and iteration history of a single k-means run."""

    start: Centroids
    metric: Metric = squared_euclidean
    tolerance: float = TOLERANCE
    max_rounds: int = MAX_ITERATIONS
    rounds: list[list[ClusterIterationStats]] = field(default_factory=list)

    def centres_after(self, n_iterations: int) -> Centroids:
        return (
            [stats.centre for stats in self.rounds[n_iterations - 1]]
            if n_iterations
            else self.start
        )

    @property
    def centres(self) -> Centroids:
        return self.centres_after(len(self.rounds))

    @property
    def last_move(self) -> float:
        """The largest centroid shift in the last iteration, measured with the run's metric."""
        return max(stats.move for stats in self.rounds[-1]) if self.rounds else math.inf

    @property
    def is_finished(self) -> bool:
        return self.last_move <= self.tolerance or len(self.rounds) >= self.max_rounds

    def label(self, points: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        """Add ``cluster_no`` as of the last assignment step, which precedes the final centroid update."""
        return assign_clusters(
            points, feature_cols, self.centres_after(len(self.rounds) - 1), self.metric
        )


def _argmin(distances: Column | str) -> Column:
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def assign_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: Centroids,
    metric: Metric = squared_euclidean,
) -> DataFrame:
    """Add ``cluster_no``, the zero-based index of the nearest centroid (lowest on ties). Supports streaming."""
    features = [F.col(name) for name in feature_cols]
    distances = F.array(
        *(metric([x - c for x, c in zip(features, centroid)]) for centroid in centroids)
    )
    return points.withColumn("cluster_no", _argmin(distances))


def _build_iteration_query(
    points: DataFrame, feature_cols: Sequence[str], runs: Sequence[KMeansRun]
) -> Callable[[], DataFrame]:
    """Return a function that builds the next iteration's query, with one row per run and non-empty cluster.

    Centroids are passed as a generated column rather than inlined as literals in the distance expressions. Every
    iteration therefore produces the same generated code, which is compiled and JIT-warmed only once.
    """
    n_dims = len(feature_cols)
    flat_centroids = F.col("flat_centres")
    run_no = F.col("run_no")
    flat_indices = range(n_dims * max(len(run.start) for run in runs))
    delta_exprs = [
        (F.col(feature_cols[i % n_dims]) - F.get(flat_centroids, i)).alias(f"d{i}")
        for i in flat_indices
    ]
    delta_cols = [F.col(f"d{i}") for i in flat_indices]

    def dispatch_by_run(build_expr: Callable[[KMeansRun], Column]) -> Column:
        return F.coalesce(
            *(F.when(run_no == i, build_expr(run)) for i, run in enumerate(runs))
        )

    def compute_distances(run: KMeansRun) -> Column:
        return F.array(
            *(
                run.metric(delta_cols[i * n_dims : (i + 1) * n_dims])
                for i in range(len(run.start))
            )
        )

    distances = dispatch_by_run(compute_distances).alias("distances")
    cluster_no = _argmin("distances").alias("cluster_no")
    means = [F.avg(name) for name in feature_cols]
    shift = [
        mean - F.first(F.get(flat_centroids, F.col("cluster_no") * n_dims + dim))
        for dim, mean in enumerate(means)
    ]
    agg_exprs = [
        F.count("*").alias("n"),
        F.sum(F.array_min("distances")).alias("cost"),
        F.array(*means).alias("centre"),
        dispatch_by_run(lambda run: run.metric(shift)).alias("move"),
    ]
    all_cols = F.col("*")

    def build_query() -> DataFrame:
        centroids = F.array(
            *(double_array_literal(chain(*run.centres)) for run in runs)
        )
        return (
            points.select(
                all_cols, F.posexplode(centroids).alias("run_no", "flat_centres")
            )
            .select(all_cols, *delta_exprs)
            .select(all_cols, distances)
            .select(all_cols, cluster_no)
            .groupBy("run_no", "cluster_no")
            .agg(*agg_exprs)
        )

    return build_query


def _build_cluster_stats(
    centroids: Centroids, rows_by_cluster: dict[int, Row]
) -> list[ClusterIterationStats]:
    """Convert aggregated rows to per-cluster statistics. An empty cluster keeps its previous centroid."""
    return [
        (
            ClusterIterationStats(
                *(
                    rows_by_cluster[cluster_no][name]
                    for name in ClusterIterationStats._fields
                )
            )
            if cluster_no in rows_by_cluster
            else ClusterIterationStats(
                0, 0.0, [float(value) for value in centroid], 0.0
            )
        )
        for cluster_no, centroid in enumerate(centroids)
    ]


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    runs: Sequence[KMeansRun],
    after_round: Callable[[KMeansRun], None] | None = None,
) -> None:
    """Fit each run in place with Lloyd's algorithm until it converges or reaches its iteration limit."""
    for run in runs:
        if {len(centroid) for centroid in run.start} != {
            len(feature_cols)
        } or run.max_rounds < 1:
            raise ValueError(
                f"a run needs at least one round, and centres of {len(feature_cols)} coordinates"
            )
    with cached(points.select(*feature_cols)) as cached_df:
        features_df = cached_df.coalesce(1 + cached_df.count() // _MIN_POINTS_PER_TASK)
        while active_runs := [run for run in runs if not run.is_finished]:
            build_query = _build_iteration_query(features_df, feature_cols, active_runs)
            while not any(run.is_finished for run in active_runs):
                stats_rows = build_query().collect()
                for run_no, run in enumerate(active_runs):
                    rows_by_cluster = {
                        row["cluster_no"]: row
                        for row in stats_rows
                        if row["run_no"] == run_no
                    }
                    run.rounds.append(
                        _build_cluster_stats(run.centres, rows_by_cluster)
                    )
                    _log.info(
                        "round %d: largest move %g", len(run.rounds), run.last_move
                    )
                    if after_round:
                        after_round(run)
