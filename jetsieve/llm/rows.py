"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.functions.columns import named, unique_column_name

COPIES_PER_BLOCK = 64


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def is_finite_vector(vector_col: str) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    return F.coalesce(
        F.forall(vector_col, lambda x: F.abs(x) < float("inf")), F.lit(False)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    tmp_col = unique_column_name(df.columns, "_fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def apply_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with all columns except ``input_cols`` aliased, and return only the original columns."""
    aliases = [
        name if name in input_cols else f"carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``count_col``.

    Rows are compared by digests of their values cast to strings, because Spark cannot compare maps or variants.
    """
    digests = F.array(
        *(F.sha2(named(column).cast("string"), 256) for column in df.columns)
    )
    grouped = df.select(
        digests.alias("digests"), F.struct(*map(named, df.columns)).alias("row")
    ).groupBy("digests")
    counted = grouped.agg(F.first("row").alias("row"), F.count("*").alias("count"))
    return counted.select("row.*", F.col("count").alias(count_col))


def replicate_rows(
    df: DataFrame, count_col: str, index_col: str, spread_by: Column | None = None
) -> DataFrame:
    """Repeat each row ``count_col`` times, with a zero-based copy index in ``index_col``.

    If counts may be large, pass a row key as ``spread_by`` to avoid skew: blocks of copies are then repartitioned
    across all tasks before they are exploded.
    """
    block_start = F.explode(
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_BLOCK))
    )
    blocks = df.where(F.col(count_col) > 0).withColumn(index_col, block_start)
    if spread_by is not None:
        blocks = blocks.repartition(
            get_shuffle_partitions(df.sparkSession), spread_by, index_col
        )
    block_end = F.least(F.col(index_col) + COPIES_PER_BLOCK, F.col(count_col)) - 1
    return blocks.withColumn(
        index_col, F.explode(F.sequence(index_col, block_end))
    ).drop(count_col)
