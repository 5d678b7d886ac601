"""SparkSession configuration for jetsieve jobs. These settings affect performance only, not results."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let AQE coalesce cached plans; otherwise a small cached table keeps the full shuffle partition count.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A streaming micro-batch or training step generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs do not share sessions, and an isolated class loader slows down compilation of generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """A builder that leaves the master, memory and ``spark.checkpoint.dir`` to the cluster's own configuration."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
