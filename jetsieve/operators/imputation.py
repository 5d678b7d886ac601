"""Median computation and median imputation of missing values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import localize_if_small
from jetsieve.core.joins import LookupTable
from jetsieve.core.ordering import add_running_totals

MAX_SINGLE_PARTITION_HISTOGRAM_ROWS = 100_000


def exact_medians(
    df: DataFrame,
    key: Sequence[str],
    max_local_rows: int = MAX_SINGLE_PARTITION_HISTOGRAM_ROWS,
) -> DataFrame:
    """Return the exact ``median`` of each group's non-null ``value``, averaging the middle two for an even count.

    Rows are first aggregated into a histogram. Spark's ``percentile`` holds a group's distinct values in one task,
    so it is used only when the histogram is known to be small; larger histograms use a distributed sort.
    """
    histogram = (
        df.dropna(subset=["value"]).groupBy(*key, "value").agg(F.count("*").alias("n"))
    )
    local_histogram = localize_if_small(histogram, max_local_rows)
    if local_histogram is not None:
        return local_histogram.groupBy(*key).agg(
            F.percentile("value", 0.5, F.col("n")).alias("median")
        )
    midpoint = F.col("n_total") / 2
    cum_count = F.col("n_so_far")
    middle_df = add_running_totals(histogram, key, "value", ["n"]).where(
        (cum_count >= midpoint) & (cum_count - F.col("n") <= midpoint)
    )
    return middle_df.groupBy(*key).agg(F.avg("value").alias("median"))


def exact_median(df: DataFrame, value: Column) -> float | None:
    """Return the exact median of a column, or None if it has no non-null values."""
    return exact_medians(df.select(value.alias("value")), []).first()["median"]


def approximate_median(
    df: DataFrame, value: Column, rank_error: float = 1e-4
) -> float | None:
    """Approximate the median to within a relative ``rank_error``, using a single scan and a fixed-size sketch."""
    return df.agg(F.percentile_approx(value, 0.5, round(1 / rank_error))).first()[0]


def fill_with_group_medians(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the group median, or the global median if the group or its median is null."""
    unpivoted_df = df.unpivot(group_col, list(columns), "column", "value")
    with_global_group = unpivoted_df.withColumn(
        group_col, F.explode(F.array(group_col, F.lit(None)))
    )
    medians = exact_medians(with_global_group, [group_col, "column"])
    global_medians = dict(
        medians.where(F.col(group_col).isNull()).select("column", "median").collect()
    )
    group_medians = medians.groupBy(group_col).agg(
        *(
            F.max(F.when(F.col("column") == name, F.col("median"))).alias(
                f"{name}_median"
            )
            for name in columns
        )
    )
    imputed_cols = {
        name: F.coalesce(name, f"{name}_median", F.lit(global_medians.get(name)))
        for name in columns
    }
    return (
        LookupTable(group_medians, group_col)
        .join(df)
        .withColumns(imputed_cols)
        .select(*df.columns)
    )
