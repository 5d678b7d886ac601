"""Helpers for reading tables as streams and running queries that resume from a checkpoint."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.streaming import StreamingQuery

from jetsieve.core.filesystem import count_files, is_directory
from jetsieve.sources.tables import SCHEMAS, read_table, table_path
from jetsieve.sources.versions import has_version, latest_version, publish_table

BACKLOG_BATCHES = 3
_MAX_FILES_PER_CORE = 8

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, root: str
) -> DataFrame:
    """Read an input table as a stream with its declared schema, splitting the backlog into several micro-batches.

    A directory is monitored in place, so files added later arrive as new batches. A single-file table is
    first split into multiple files staged under ``root``. This happens once; a restarted stream reuses them.
    """
    path = table_path(data_dir, table_name)
    files_per_batch = n_cores = spark.sparkContext.defaultParallelism
    if is_directory(spark, path):
        backlog_files_per_batch = max(
            math.ceil(count_files(spark, path) / BACKLOG_BATCHES), 1
        )
        files_per_batch = min(backlog_files_per_batch, _MAX_FILES_PER_CORE * n_cores)
    else:
        staging_dir = f"{root}/deliveries"
        if not has_version(spark, staging_dir):
            publish_table(
                read_table(spark, data_dir, table_name).repartition(
                    BACKLOG_BATCHES * files_per_batch
                ),
                staging_dir,
                table_name,
            )
        path = f"{latest_version(spark, staging_dir)}/{table_name}"
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def drop_copies(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key`` without a watermark, so duplicates are dropped however late they arrive.

    Spark's streaming deduplication has no map-side step and would shuffle all duplicates of a row to one task, so
    each Arrow batch is deduplicated before the shuffle. Only the key columns are transferred out of the JVM.
    """

    @F.arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        row_indices = np.arange(len(keys))
        key_cols = [field.name for field in keys.type]
        indexed_keys = pa.Table.from_struct_array(keys).append_column(
            "_row", pa.array(row_indices)
        )
        first_occurrences = indexed_keys.group_by(
            key_cols, use_threads=False
        ).aggregate([("_row", "min")])
        return pa.array(np.isin(row_indices, first_occurrences["_row_min"].to_numpy()))

    return stream.where(
        is_first_occurrence.asNondeterministic()(F.struct(*key))
    ).dropDuplicates(list(key))


@contextmanager
def _override_conf(conf: RuntimeConfig, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query copies them on start, so they can be restored immediately."""
    original_settings = {name: conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    n_keys: int | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``write_batch`` must be idempotent, as the last batch may be replayed.

    With a ``trigger_interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it stops after
    processing all available data. These queries have no watermark, so their state never expires. It is therefore
    kept in RocksDB rather than on the heap, unless the session configures a state store. If the number of state
    keys is known, pass ``n_keys`` to cap the number of shuffle partitions.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    settings = {
        name: conf.get(name, None) or value
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    if n_keys:
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(n_keys, int(conf.get(_SHUFFLE_PARTITIONS_KEY)))
        )
    with _override_conf(conf, settings):
        return writer.start(checkpointLocation=checkpoint_dir)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
