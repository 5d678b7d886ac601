"""Shared scratch storage for intermediate results that must survive executor loss.

Each application writes under ``<spark.checkpoint.dir>/jetsieve-<application id>``. As with Spark's own
checkpoints, cleanup is left to the storage retention policy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, use a temporary directory in local mode, else raise."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jetsieve-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in scratch storage."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark).rstrip('/')}/jetsieve-{app_id}/{prefix}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. This truncates its lineage and survives executor loss."""
    return save_table(df, new_scratch_path(df.sparkSession, prefix))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
