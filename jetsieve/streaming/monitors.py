"""Streaming metrics over score logs and points. These classes have the same interface as those in ``reviews``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jetsieve.functions.vectors import squared_euclidean
from jetsieve.operators.evaluation import accuracy, mean_log_loss, filter_valid_scores
from jetsieve.operators.kmeans import Centroids, assign_clusters
from jetsieve.operators.point_clouds import compute_cluster_moments, fill_empty_clusters
from jetsieve.sources.points import XY_COLUMNS, parse_points
from jetsieve.sources.stored_tables import AppendOnlyTable, UpsertTable, OverwriteTable
from jetsieve.sources.tables import SCHEMAS
from jetsieve.streaming.running import drop_copies, start


class RollingMetrics:
    """Accuracy and log loss per training run over multi-day sliding windows, one starting every midnight."""

    _WINDOWS = (
        "run_name string, window_start date, n bigint, accuracy double, log_loss double"
    )

    def __init__(self, spark: SparkSession, root: str, window_days: int = 7):
        self.root, self.days = root, window_days
        self.windows = UpsertTable(
            spark, f"{root}/windows", self._WINDOWS, ["run_name", "window_start"]
        )

    def follow(
        self, score_log_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        metrics_df = (
            filter_valid_scores(score_log_df, "run_name", "scored_at")
            .transform(drop_copies, ["score_id"])
            .groupBy("run_name", F.window("scored_at", f"{self.days} days", "1 day"))
            .agg(
                F.count("*").alias("n"),
                accuracy().alias("accuracy"),
                mean_log_loss().alias("log_loss"),
            )
            .withColumn("window_start", F.col("window.start").cast("date"))
        )
        checkpoint_dir = f"{self.root}/checkpoint"
        return start(
            metrics_df,
            lambda batch_df, _: self.windows.upsert(batch_df),
            checkpoint_dir,
            trigger_interval,
            "update",
        )

    def read(self) -> DataFrame:
        return self.windows.read()


class ClusterMoments:
    """Mean, covariance and drift per cluster, with each point assigned to the nearest fixed centroid."""

    _MOMENTS = "cluster_no int, n bigint, mean_x double, mean_y double, var_x double, var_y double, cov_xy double"

    def __init__(self, spark: SparkSession, root: str, centroids: Centroids):
        self.root, self.centres = root, centroids
        self.moments = OverwriteTable(spark, f"{root}/moments", self._MOMENTS)
        self.quarantine = AppendOnlyTable(
            spark, f"{root}/quarantine", SCHEMAS["point_lines"]
        )

    def follow(
        self, point_lines_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start two queries: one that updates the cluster moments and one that quarantines malformed lines."""
        points_df, malformed_df = parse_points(point_lines_df)
        moments_df = compute_cluster_moments(
            assign_clusters(points_df, XY_COLUMNS, self.centres)
        )
        return [
            start(
                moments_df,
                self.moments.replace,
                f"{self.root}/checkpoint",
                trigger_interval,
                "complete",
                len(self.centres),
            ),
            start(
                malformed_df,
                self.quarantine.append,
                f"{self.root}/quarantine_checkpoint",
                trigger_interval,
            ),
        ]

    def read(self) -> DataFrame:
        """Return one row per centroid; ``drift`` is the squared distance from the centroid to the cluster mean."""
        drift = squared_euclidean(
            [F.col(f"mean_{axis}") - F.col(f"center_{axis}") for axis in XY_COLUMNS]
        )
        return fill_empty_clusters(
            self.moments.read(), dict(enumerate(self.centres))
        ).select(
            "cluster_no",
            "n",
            "mean_x",
            "mean_y",
            drift.alias("drift"),
            "var_x",
            "var_y",
            "cov_xy",
        )
