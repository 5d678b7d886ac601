"""Streaming jobs that process all available input and return their output table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new data. If ``every``
is set to a trigger interval such as ``1 minute``, the job keeps polling for new files until it is stopped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jetsieve.core.scratch import new_scratch_path
from jetsieve.models.networks import ONE_FIELD
from jetsieve.models.weights import load_weights
from jetsieve.operators.kmeans import Centroids
from jetsieve.plans.corpus import load_sequence_inputs
from jetsieve.plans.points import DIAGONAL_INITIAL_CENTROIDS
from jetsieve.sources.tables import read_table
from jetsieve.streaming.monitors import ClusterMoments, RollingMetrics
from jetsieve.streaming.reviews import (
    SCRAPE_KEY_COLUMNS,
    AirlineMetrics,
    LatestReviews,
    DailyRatings,
    ReviewScores,
)
from jetsieve.streaming.running import await_all, stream_table


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")


def stream_pages_to_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert clean reviews as fetched pages arrive; an older page never overwrites data from a newer one."""
    reviews = LatestReviews(spark, _resolve_output_dir(spark, output_dir))
    await_all(
        reviews.follow(
            stream_table(spark, data_dir, "review_pages", reviews.root), every
        )
    )
    return reviews.read()


def stream_airline_standings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each airline's review count, mean rating and recommendation rate as reviews are edited."""
    airline_metrics = AirlineMetrics(spark, _resolve_output_dir(spark, output_dir))
    await_all(
        airline_metrics.follow(
            stream_table(spark, data_dir, "raw_reviews", airline_metrics.root), every
        )
    )
    return airline_metrics.read()


def stream_airline_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track scrape count, rejected row count and mean rating per airline and day, including late-arriving rows."""
    daily_ratings = DailyRatings(spark, _resolve_output_dir(spark, output_dir))
    await_all(
        daily_ratings.follow(
            stream_table(spark, data_dir, "raw_reviews", daily_ratings.root), every
        )
    )
    return daily_ratings.read()


def stream_score_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming clean scrape exactly once with the pretrained recurrent network."""
    weights = load_weights(read_table(spark, data_dir, "model_weights"), ONE_FIELD)
    inputs = load_sequence_inputs(spark, data_dir, ONE_FIELD)
    score_fn = partial(
        inputs.score, key=SCRAPE_KEY_COLUMNS, network=ONE_FIELD, weights=weights
    )
    scores = ReviewScores(spark, _resolve_output_dir(spark, output_dir))
    await_all(
        scores.follow(
            stream_table(spark, data_dir, "raw_reviews", scores.root), score_fn, every
        )
    )
    return scores.read()


def stream_rolling_model_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each training run's accuracy and loss over sliding seven-day windows as its scores arrive."""
    metrics = RollingMetrics(spark, _resolve_output_dir(spark, output_dir))
    await_all(
        metrics.follow(stream_table(spark, data_dir, "score_log", metrics.root), every)
    )
    return metrics.read()


def stream_cluster_moments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    centres: Centroids = DIAGONAL_INITIAL_CENTROIDS,
) -> DataFrame:
    """Assign incoming points to fixed centroids, and update each cluster's mean, covariance and drift."""
    moments = ClusterMoments(spark, _resolve_output_dir(spark, output_dir), centres)
    await_all(
        *moments.follow(
            stream_table(spark, data_dir, "point_lines", moments.root), every
        )
    )
    return moments.read()
