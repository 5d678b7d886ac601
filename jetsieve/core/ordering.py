"""Row numbers and running totals over a global sort order, without a single-partition window.

Rows are range-partitioned, sorted and written once, which fixes the partition boundaries. Each partition's offset is
then computed from one summary row per partition.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.core.scratch import save_table, new_scratch_path

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def write_sorted(
    df: DataFrame, order_by: Sequence[Column | str], path: str | None = None
) -> DataFrame:
    """Write sorted part files, adding ``slice_no`` (partition ID) and ``slice_row`` (0-based index in the partition).

    File name order matches the sort order.
    """
    sorted_df = df.orderBy(*order_by).select(
        "*",
        F.spark_partition_id().alias("slice_no"),
        F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("slice_row"),
    )
    return save_table(sorted_df, path or new_scratch_path(df.sparkSession, "sorted"))


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    path: str | None = None,
) -> DataFrame:
    """Add a 1-based global row number as ``output_col``. The sorted rows are written to ``path``, if given."""
    sorted_df = write_sorted(df, order_by, path)
    partition_sizes = dict(sorted(sorted_df.groupBy("slice_no").count().collect()))
    offsets = list(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    )
    offsets_df = F.broadcast(
        create_local_df(df.sparkSession, offsets, "slice_no int, slice_start bigint")
    )
    row_number = F.col("slice_start") + F.col("slice_row")
    return sorted_df.join(offsets_df, "slice_no").select(
        *df.columns, row_number.alias(output_col)
    )


def add_running_totals(
    df: DataFrame, key: Sequence[str], order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """For each value column, add its group total as ``<column>_total`` and its cumulative sum within the group,
    including the current row, as ``<column>_so_far``. A group may span any number of partitions.
    """
    # Joining on a struct makes the join null-safe.
    join_key = F.struct(*key, "slice_no").alias("piece")
    sorted_df = write_sorted(df, [*key, order_by])
    group_window = Window.partitionBy(*key)
    preceding_window = group_window.orderBy("slice_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sorted_df.groupBy(*key, "slice_no")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            join_key,
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"{name}_carried"
                )
                for name in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy("piece")
        .orderBy("slice_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sorted_df.select("*", join_key)
        .join(offsets_df, "piece")
        .select(
            *df.columns,
            *(
                (F.col(f"{name}_carried") + F.sum(name).over(running_window)).alias(
                    f"{name}_so_far"
                )
                for name in value_cols
            ),
            *(f"{name}_total" for name in value_cols),
        )
    )
