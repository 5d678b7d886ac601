"""Parse point files: one point per line, as comma-separated decimal numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.functions.columns import all_of, with_optimizer_barrier
from jetsieve.functions.conversions import DECIMAL_NUMBER, is_finite
from jetsieve.sources.parsed import ParseResult

XY_COLUMNS = ("x", "y")


def parse_points(
    lines: DataFrame, coordinates: Sequence[str] = XY_COLUMNS
) -> ParseResult:
    """Parse ``line`` into one double column per coordinate.

    Blank lines are skipped. Any other line is rejected unless it contains one finite number per coordinate.
    """
    line = F.col("line")
    is_well_formed = line.rlike(
        r"\A" + ",".join([rf"\s*+{DECIMAL_NUMBER}\s*+"] * len(coordinates)) + r"\z"
    )
    numbers = F.when(is_well_formed, F.split(line, ",").cast("array<double>"))
    parsed_df = lines.where(line.rlike(r"\S")).withColumn(
        "numbers", with_optimizer_barrier(numbers)
    )
    coordinate_columns = {
        name: F.col("numbers")[index] for index, name in enumerate(coordinates)
    }
    is_valid = all_of(map(is_finite, coordinate_columns.values()))
    return ParseResult(
        rows=parsed_df.where(is_valid)
        .withColumns(coordinate_columns)
        .drop("line", "numbers"),
        rejected=parsed_df.where(~is_valid).drop("numbers"),
    )
