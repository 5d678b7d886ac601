"""Per-group operations that reduce hot keys map-side, before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from jetsieve.core.bounded import is_small
from jetsieve.core.scratch import materialize
from jetsieve.functions.columns import named, unique_column_name

# Default value of ``spark.sql.optimizer.windowGroupLimitThreshold``.
MAX_WINDOW_GROUP_LIMIT = 1000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_unique_and_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a unique key and candidate duplicates, so deduplication only shuffles the latter.

    The check reads and shuffles only the key column, and treats null as a regular key. If there are too many
    duplicate keys to broadcast, all rows are returned as candidate duplicates.
    """
    key_alias = unique_column_name(df.columns, "repeated_key")
    counts = df.groupBy(named(key).alias(key_alias)).count()
    duplicate_keys = materialize(
        counts.where(F.col("count") > 1).select(key_alias), "repeated-keys"
    )
    if duplicate_keys.isEmpty():
        return df, df.limit(0)
    if not is_small(duplicate_keys):
        return df.limit(0), df
    join_condition = named(key).eqNullSafe(F.col(key_alias))
    return tuple(
        df.join(F.broadcast(duplicate_keys), join_condition, how)
        for how in ("left_anti", "left_semi")
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with ``extra_aggs`` columns appended."""
    payload = F.struct(*(name for name in df.columns if name not in key))
    latest = df.groupBy(*key).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_latest"), *extra_aggs
    )
    return latest.select(*key, "_latest.*", *latest.columns[len(key) + 1 :])


def top_k_per_group(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    For k up to ``MAX_WINDOW_GROUP_LIMIT``, Spark limits before and after the shuffle, so no task gets a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def group_by_with_total(df: DataFrame, key: str) -> GroupedData:
    """Group by a non-null key, adding a grand-total group with a null key.

    Unlike ``rollup``, this produces the grand-total group even for empty input. That group contains one extra
    all-null placeholder row, so aggregate a column instead of using ``count("*")``.
    """
    null_key = F.lit(None).cast(df.schema[key].dataType)
    exploded = df.withColumn(key, F.explode(F.array(key, null_key)))
    placeholder = df.sparkSession.range(1, numPartitions=1).select(null_key.alias(key))
    return union_by_name([exploded, placeholder]).groupBy(key)
