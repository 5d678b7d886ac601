"""Checkpointing for k-means, so that an interrupted run can be resumed."""

import json

from pyspark.sql import SparkSession

from jetsieve.core.filesystem import read_small_file, write_small_file
from jetsieve.operators.kmeans import Centroids, ClusterIterationStats, KMeansRun
from jetsieve.sources.versions import has_version, latest_version, new_version

_CHECKPOINT_FILE = "progress.json"


def save_progress(spark: SparkSession, root: str, run: KMeansRun) -> None:
    """Commit the completed iterations as a new checkpoint version under ``root``."""
    with new_version(spark, root) as version_dir:
        write_small_file(
            spark,
            f"{version_dir}/{_CHECKPOINT_FILE}",
            json.dumps({"start": run.start, "rounds": run.rounds}),
        )


def load_checkpoint(
    spark: SparkSession, root: str, initial_centroids: Centroids
) -> list[list[ClusterIterationStats]]:
    """Load the completed iterations saved under ``root``. The checkpoint must match ``initial_centroids``."""
    if not has_version(spark, root):
        return []
    checkpoint = json.loads(
        read_small_file(spark, f"{latest_version(spark, root)}/{_CHECKPOINT_FILE}")
    )
    if checkpoint["start"] != [list(centroid) for centroid in initial_centroids]:
        raise ValueError(
            f"{root} holds a run from other starting centres: {checkpoint['start']}"
        )
    return [
        [ClusterIterationStats(*stats) for stats in iteration]
        for iteration in checkpoint["rounds"]
    ]
