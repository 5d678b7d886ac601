"""Data profiling: null counts, map key coverage and cardinality estimates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.grouping import group_by_with_total
from jetsieve.functions.columns import named, sum_or_zero

# 2^14 buckets give a standard error below 1%.
_SKETCH_PRECISION = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, and null and non-null counts, in a single scan."""
    counts = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*(F.count(named(name)) for name in df.columns)).alias("filled"),
    )
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    index = F.col("index")
    return counts.select(
        "n_rows", F.posexplode("filled").alias("index", "n_filled")
    ).select(
        names[index].alias("column_name"),
        (index + 1).alias("sort_pos"),
        types[index].alias("data_type"),
        "n_rows",
        (F.col("n_rows") - F.col("n_filled")).alias("n_missing"),
        "n_filled",
    )


def profile_map_keys(df: DataFrame, group_col: str, map_col: str) -> DataFrame:
    """Per group and map key, count the rows where the key is present, non-null and absent, and its distinct values."""
    key_stats = (
        df.select(group_col, F.explode(map_col).alias("attr_key", "value"))
        .groupBy(group_col, "attr_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_filled"),
            F.count_distinct("value").alias("n_values"),
        )
    )
    with_group_sizes = key_stats.join(df.groupBy(group_col).count(), group_col)
    return with_group_sizes.withColumn(
        "n_absent", F.col("count") - F.col("n_rows")
    ).drop("count")


def estimate_distinct(
    df: DataFrame, group_col: str, columns: Mapping[str, Column]
) -> DataFrame:
    """Return ``n_rows`` and approximate distinct counts of non-null values, per group and in total (null group).

    The totals come from merging the per-group HyperLogLog sketches, so the input is scanned only once.
    """

    def build_sketch(column: Column) -> Column:
        # Hash first to support any data type and to count empty strings, which the sketch would otherwise skip.
        return F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_PRECISION
        )

    sketches = df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        *(build_sketch(column).alias(name) for name, column in columns.items()),
    )
    return group_by_with_total(sketches, group_col).agg(
        sum_or_zero("n_rows").alias("n_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
            for name in columns
        ),
    )
