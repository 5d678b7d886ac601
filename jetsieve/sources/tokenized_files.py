"""Read CSV files of pre-tokenized reviews.

Each record has an unnamed row index, header, content, rating and recommended, followed by token ID lists such as
``[3, 1]``: either one for the content, or one each for the content and the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.sources.csv_files import cast_columns, read_csv_as_text, read_header

LEADING_COLUMNS = {
    "row_index": "bigint",
    "header": "string",
    "content": "string",
    "rating": "int",
    "recommended": "string",
}
# For each layout, maps the tokenized text fields to their token ID columns.
LAYOUTS = {
    "one_field": {"content": "token"},
    "two_field": {"content": "token_review", "header": "token_header"},
}


def detect_layout(spark: SparkSession, path: str) -> str:
    """Detect the layout from the header row of a file, or of the first file in a directory."""
    column_names = [name.strip() for name in read_header(spark, path)]
    for layout, id_columns in LAYOUTS.items():
        if column_names[1:] == [*LEADING_COLUMNS, *id_columns.values()][1:]:
            return layout
    raise ValueError(
        f"{path} does not hold tokenised reviews; its columns are {column_names}"
    )


def read_tokenized(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read typed records with ``content_ids`` and ``header_ids`` (null if the layout has no header tokens).

    Supports files of any size with LF or CRLF line endings. Empty strings become null; other text is unchanged.
    The read fails if a record has the wrong number of fields or contains a malformed number or list.
    """
    id_columns = LAYOUTS[layout]
    column_types = LEADING_COLUMNS | dict.fromkeys(id_columns.values(), "string")
    records_df = cast_columns(
        read_csv_as_text(spark, path, strict=True).toDF(*column_types), column_types
    )

    def parse_token_ids(field: str) -> Column:
        ids_json = (
            F.coalesce(id_columns[field], F.lit("[]"))
            if field in id_columns
            else F.lit(None).cast("string")
        )
        return F.from_json(ids_json, "array<bigint>", {"mode": "FAILFAST"}).alias(
            f"{field}_ids"
        )

    return records_df.select(
        *LEADING_COLUMNS, parse_token_ids("content"), parse_token_ids("header")
    )
