"""Read and write text files with one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.joins import LookupTable
from jetsieve.core.ordering import add_running_totals
from jetsieve.core.scratch import materialize, new_scratch_path

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, line)`` for every line under ``path``. LF is the only line separator."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(line_no, line)``, numbered from 1 across the files under ``path`` in file name order.

    Each task numbers the lines of its own file splits, so only the per-split line counts need to be sorted.
    """
    split = F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split")
    indexed_df = spark.read.text(path, lineSep="\n").select(
        split, F.monotonically_increasing_id().alias("place"), "value"
    )
    lines_df = materialize(indexed_df, "lines")
    splits_df = lines_df.groupBy("split").agg(
        F.max("place").alias("last_place"), F.count("*").alias("n")
    )
    offset = (F.col("n_so_far") - F.col("last_place")).alias("shift")
    offset_lookup = LookupTable(
        add_running_totals(splits_df, [], "split", ["n"]).select("split", offset),
        "split",
    )
    return offset_lookup.join(lines_df).select(
        (F.col("place") + F.col("shift")).alias("line_no"), F.col("value").alias("line")
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line`` column as text, replacing embedded line feeds with spaces to keep each row on one line.

    Readers strip a byte-order mark (BOM) at the start of a file, so a blank line is added before any leading BOM.
    """
    line = F.replace("line", F.lit("\n"), F.lit(" "))
    bom_safe_line = F.when(
        line.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    lines_df.select(bom_safe_line).write.text(path, lineSep="\n")


def export_lines(lines_df: DataFrame) -> str:
    """Write lines to a scratch directory, for jobs that require file input, and return its path."""
    path = new_scratch_path(lines_df.sparkSession, "lines")
    write_lines(lines_df, path)
    return path
