"""Outcome counts and rates by cohort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df


def cohort_counts(
    df: DataFrame, dimensions: Mapping[str, Column], outcome: Column
) -> DataFrame:
    """Compute ``(dimension, category, total, positive)`` for all dimensions in one scan. Null is its own category."""
    cohort_structs = [
        F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("category"))
        for name, value in dimensions.items()
    ]
    return (
        df.select(F.inline(F.array(*cohort_structs)), outcome.alias("outcome"))
        .groupBy("dimension", "category")
        .agg(F.count("*").alias("total"), F.count_if("outcome").alias("positive"))
    )


def apply_report_layout(
    counts: DataFrame, layout: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return counts and ``sort_pos`` for exactly the categories in ``layout``, filling empty cohorts with zeros."""
    layout_rows = [
        (dimension, category, position)
        for dimension, categories in layout.items()
        for position, category in enumerate(categories, 1)
    ]
    layout_df = create_local_df(
        counts.sparkSession,
        layout_rows,
        "dimension string, category string, sort_pos int",
    )
    return layout_df.join(counts, ["dimension", "category"], "left").fillna(
        0, ["total", "positive"]
    )


def cohort_rate(
    df: DataFrame, keys: Sequence[str], outcome: str, output_col: str
) -> DataFrame:
    """Compute the row count ``n`` and mean outcome grouped by ``keys``, ignoring rows with a null key or outcome."""
    non_null_df = df.dropna(subset=[*keys, outcome])
    return non_null_df.groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg(outcome).alias(output_col)
    )
