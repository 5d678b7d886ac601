"""Read and write CSV with a header row, quotes escaped by doubling, and line breaks allowed in quoted fields.

External files can be arbitrarily large, so they are split across tasks: by Spark's native reader if no field contains
a line break, otherwise by ``csv_records``. The output of ``write_csv`` already has one part file per task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from jetsieve.core.filesystem import count_files
from jetsieve.functions.columns import with_optimizer_barrier, named
from jetsieve.functions.conversions import DECIMAL_NUMBER
from jetsieve.sources.csv_records import (
    has_one_line_per_record,
    read_records,
    split_fields,
)

# By default, Spark treats backslashes and NULs as escape characters and rewrites quoted line breaks.
QUOTING_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
LOSSLESS_CSV_OPTIONS = {"header": True, "lineSep": "\n", **QUOTING_OPTIONS}

# Column types that can be inferred, narrowest first.
_INFERRED_TYPES = ("bigint", "double", "string")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with strings unchanged, nulls and empty strings as empty fields, and numeric arrays as ``[3, 1]``."""

    def to_csv_column(field: StructField) -> Column:
        if isinstance(field.dataType, ArrayType):
            return named(field.name).cast("string").alias(field.name)
        return named(field.name)

    df.select(*map(to_csv_column, df.schema)).write.csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        emptyValue="",
        **LOSSLESS_CSV_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read the output of ``write_csv``. Empty fields become null; a header mismatch or malformed record is an error."""
    array_columns = [
        name for name, data_type in types.items() if data_type.startswith("array")
    ]
    csv_schema = ", ".join(
        f"`{name}` {'string' if name in array_columns else data_type}"
        for name, data_type in types.items()
    )
    df = spark.read.csv(
        path,
        csv_schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        **LOSSLESS_CSV_OPTIONS,
    )
    return df.withColumns(
        {
            name: F.from_json(named(name), types[name], {"mode": "FAILFAST"})
            for name in array_columns
        }
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a file, or of one file in a directory. Spark renames empty and duplicate names."""
    return spark.read.csv(
        path, header=True, multiLine=True, recursiveFileLookup=True, **QUOTING_OPTIONS
    ).columns


def _read_records_with_header_check(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all files in a directory. The read fails if their headers differ, ignoring case."""
    records = read_records(spark, path, with_headers=True)
    is_header = F.col("record_no") < 0
    column_names = split_fields(F.lower("record"))
    first_header = (
        records.where(is_header).select("file", column_names.alias("names")).first()
    )
    if first_header is None:
        return records
    error_message = F.concat(
        F.lit("the header of "),
        "file",
        F.lit(f" differs from that of {first_header.file}"),
    )
    is_data_record = (
        F.when(~is_header, True)
        .when(column_names == F.lit(first_header.names), False)
        .otherwise(F.raise_error(error_message))
    )
    return records.where(is_data_record)


def _preserves_header_names(spark: SparkSession, path: str) -> bool:
    """Return whether Spark leaves the column names unchanged, which it must do to validate headers across files."""
    raw_header = spark.read.csv(
        path, multiLine=True, recursiveFileLookup=True, **QUOTING_OPTIONS
    ).first()
    return list(raw_header or ()) == read_header(spark, path)


def _split_records(
    records: DataFrame, column_names: Sequence[str], strict: bool
) -> DataFrame:
    records = records.withColumn(
        "fields", with_optimizer_barrier(split_fields("record"))
    )
    if strict:
        error_message = F.format_string(
            f"record %d of %s does not have {len(column_names)} fields",
            "record_no",
            "file",
        )
        records = records.where(
            F.assert_true(F.size("fields") == len(column_names), error_message).isNull()
        )
    return records.select(
        *(F.get("fields", index).alias(name) for index, name in enumerate(column_names))
    )


def read_csv_as_text(
    spark: SparkSession,
    path: str,
    null_markers: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Read CSV of any size and unknown schema, with LF or CRLF line endings, as string columns named by the header.

    Empty fields and ``null_markers`` become null. Missing fields become null and extra fields are ignored; with
    ``strict``, both are errors. All files in a directory must have the same columns in the same order, ignoring case.
    """
    is_single_file = count_files(spark, path) == 1
    if (
        not strict
        and has_one_line_per_record(spark, path)
        and (is_single_file or _preserves_header_names(spark, path))
    ):
        df = spark.read.csv(
            path,
            header=True,
            enforceSchema=is_single_file,
            recursiveFileLookup=True,
            **QUOTING_OPTIONS,
        )
    else:
        records = (
            read_records(spark, path)
            if is_single_file
            else _read_records_with_header_check(spark, path)
        )
        df = _split_records(records, read_header(spark, path), strict)
    return df.select(
        *(
            F.when(~named(c).isin("", *null_markers), named(c)).alias(c)
            for c in df.columns
        )
    )


def infer_types(raw_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column, in a single scan.

    Spark's built-in schema inference would parse a cabin like ``12D`` as a number and ``true`` as a boolean.
    """

    def get_type_rank(value: Column) -> Column:
        return (
            F.when(
                value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull(),
                0,
            )
            .when(value.rlike(rf"\A(?:{DECIMAL_NUMBER}|[+-]?(?:inf|Infinity))\z"), 1)
            .when(value.isNotNull(), 2)
        )

    max_ranks = raw_df.agg(
        *(F.max(get_type_rank(named(name))) for name in raw_df.columns)
    ).first()
    return {
        name: "string" if rank is None else _INFERRED_TYPES[rank]
        for name, rank in zip(raw_df.columns, max_ranks)
    }


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``types``. A failed cast is an error regardless of ANSI mode."""

    def cast_or_raise(name: str, data_type: str) -> Column:
        value = named(name)
        error_message = F.concat(
            F.lit(f"column {name} is not {data_type}: "), value.cast("string")
        )
        return F.coalesce(
            value.try_cast(data_type),
            F.when(value.isNotNull(), F.raise_error(error_message)),
        )

    return df.select(
        *(
            cast_or_raise(name, data_type).alias(name)
            for name, data_type in types.items()
        )
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    overrides: Mapping[str, str] | None = None,
    null_markers: Sequence[str] = (),
) -> DataFrame:
    """Read CSV with types inferred from all rows, except for the columns in ``overrides`` (case-insensitive)."""
    raw_df = read_csv_as_text(spark, path, null_markers)
    lowercase_overrides = {
        name.lower(): data_type for name, data_type in (overrides or {}).items()
    }
    types = {
        name: lowercase_overrides.get(name.lower(), inferred_type)
        for name, inferred_type in infer_types(raw_df).items()
    }
    return cast_columns(raw_df, types)
