"""Size checks that guard every broadcast, and helpers for embedding small tables in the plan as local relations."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from jetsieve.functions.columns import sum_or_zero, total

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
MAX_BROADCAST_ROWS = 2_000_000

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_ARROW_BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    A worker holds several copies of each batch, and wide rows can fill Spark's default of 64 MB. The setting is not
    restored, because Spark only reads it at execution time.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, MAX_ARROW_BATCH_BYTES)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows. Using Arrow yields a local relation, which needs no tasks to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _estimate_size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as a fixed 8-byte slot plus any variable-length data."""
    fixed_size = F.lit(8).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            data_size = F.octet_length(value)
        case ArrayType(elementType=NumericType() as numeric_type):
            data_size = (
                F.array_size(value).cast("bigint")
                * to_arrow_type(numeric_type).byte_width
            )
        case ArrayType(elementType=element_type):
            data_size = F.aggregate(
                value,
                fixed_size,
                lambda acc, x: acc + _estimate_size_in_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            data_size = _estimate_size_in_bytes(
                F.map_entries(value), ArrayType(entry_type)
            )
        case StructType():
            data_size = total(
                _estimate_size_in_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case _:
            return fixed_size
    return fixed_size + F.zeroifnull(data_size)


def is_small(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether the rows are within ``max_rows`` and ``MAX_BROADCAST_BYTES``. They are measured where they lie."""
    n_rows, n_bytes = rows.agg(
        F.count("*"), sum_or_zero(_estimate_size_in_bytes(F.struct("*"), rows.schema))
    ).first()
    return n_rows <= max_rows and n_bytes <= MAX_BROADCAST_BYTES


def collect_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect ``rows`` as an Arrow table if small. Otherwise return None without sending any rows to the driver."""
    with cached(rows):
        return rows.toArrow() if is_small(rows, max_rows) else None


def localize(rows: DataFrame) -> DataFrame:
    """Collect a DataFrame that is known to be small and return it as a local relation."""
    return rows.sparkSession.createDataFrame(rows.toArrow(), rows.schema)


def localize_if_small(rows: DataFrame, max_rows: int) -> DataFrame | None:
    """Compute ``rows`` once and return it as a local relation, or return None if it is too large."""
    with cached(rows):
        return localize(rows) if is_small(rows, max_rows) else None


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a cached or materialized DataFrame if it is small; otherwise use a shuffle join."""
    return F.broadcast(rows) if is_small(rows, max_rows) else rows
