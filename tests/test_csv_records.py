"""Test parallel reads of a single CSV file against Python's CSV reader. All input files are synthetic."""

import csv
import gzip
import io
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from jetsieve.plans import imports
from jetsieve.sources.csv_files import read_csv_as_text, read_csv_inferred
from jetsieve.sources.versions import read_published_table
from tests.support import assert_rows, session_setting

HEADER = ",rating,header,content,airline,recommended"
RECORD_LIKE_TEXT = '\n7,5,"looks, like",a record,alpha,yes\n'
EDGE_CASE_FRAGMENTS = [
    *'a ,"\\\n\r#\té👍\0',
    chr(0xFEFF),
    chr(0xFFFF),
    "\r\n",
    "\n\n",
    "NA",
    RECORD_LIKE_TEXT,
]


def write_csv_file(path, header: str, records, line_terminator: str = "\n") -> str:
    def format_field(value) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if set(str(value)) & set(',"\r\n')
            else str(value)
        )

    path.write_bytes(
        line_terminator.join(
            [header, *(",".join(map(format_field, record)) for record in records), ""]
        ).encode()
    )
    return str(path)


@pytest.mark.parametrize("name", ['Doe, "Jo"', "two\nlines", "a\rb"])
def test_infers_schema_of_file_split_across_partitions(spark, tmp_path, name):
    records = [(n, n / 2, name) for n in range(300)]
    path = write_csv_file(tmp_path / "a.csv", "id,age,name", records, "\r\n")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1500"):
        df = read_csv_inferred(spark, path)
        assert_rows(df, records)
        assert df.rdd.getNumPartitions() > 2


@pytest.mark.parametrize(
    ("first", "text", "strict"),
    [("id", "x", False), ("", "x", False), ("id", "x\ny", True)],
)
def test_files_in_directory_must_have_matching_headers(
    spark, tmp_path, first, text, strict
):
    write_csv_file(tmp_path / "a.csv", f"{first},name,place", [(1, text, "here")])
    write_csv_file(
        tmp_path / "b.csv",
        f'{chr(0xFEFF)}{first},"name",PLACE',
        [(2, text, "there")],
        "\r\n",
    )
    assert_rows(
        read_csv_as_text(spark, str(tmp_path), strict=strict),
        [("1", text, "here"), ("2", text, "there")],
    )
    write_csv_file(tmp_path / "c.csv", f"{first},place,name", [(3, "far", text)])
    with pytest.raises(Exception, match=r"header (of .* differs|does not conform)"):
        read_csv_as_text(spark, str(tmp_path), strict=strict).collect()


def test_malformed_records_are_quarantined_with_original_record_numbers(
    spark, tmp_path, output_dir
):
    trailing_fields = ("h", "c", "alpha", "no")
    records = [
        (0, "ten", *trailing_fields),
        (1, 2, *trailing_fields),
        (2, 3),
        (3, 2**31, *trailing_fields),
    ]
    imported_df = imports.import_export_from_file(
        spark, write_csv_file(tmp_path / "a.csv", HEADER, records), output_dir
    )
    assert_rows(imported_df, [(1, *records[1])])
    assert_rows(
        read_published_table(spark, output_dir, "quarantine").select("record_no"),
        [(0,), (2,), (3,)],
    )
    with pytest.raises(Exception, match="record 2 of .* does not have 6 fields"):
        read_csv_as_text(spark, str(tmp_path / "a.csv"), strict=True).collect()
