"""A folder of saved web pages: one UTF-8 file per fetch, and the fetch list ``fetches.jsonl``.

The list is a file, or a folder of files, with one JSON object per line: ``page_id``, ``url``, ``airline``,
``fetched_at`` and ``file_name``, a path relative to the folder.

Tasks open the listed files themselves, through PyArrow's file systems. Spark's own file readers would list the whole
folder in one process, skip empty files, and need a shuffle of all HTML to meet the list.
"""

from collections.abc import Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from jetsieve.core.filesystem import get_arrow_uri
from jetsieve.sources.csv_files import cast_columns
from jetsieve.sources.tables import SCHEMAS

FETCH_MANIFEST_FILE = "fetches.jsonl"
FETCH_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "airline": "string",
    "fetched_at": "timestamp_ntz",
    "file_name": "string",
}

_PAGE_BATCH_SIZE = 64


def _read_page(
    filesystem: FileSystem, root_dir: str, file_name: str | None
) -> str | None:
    if not file_name:
        return None
    if ".." in PurePosixPath(file_name).parts:
        raise ValueError(f"the fetch list names a file outside its folder: {file_name}")
    try:
        with filesystem.open_input_stream(
            f"{root_dir}/{file_name}", compression=None
        ) as file:
            return file.read().decode(errors="replace")
    except FileNotFoundError:
        return None


def read_saved_pages(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Return one ``review_pages`` row per ``page_id`` in the manifest; entries sharing an id are treated as duplicates.

    ``html`` is the full file content, including line endings and any byte-order mark, or null if the file is missing.
    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    uri = get_arrow_uri(spark, pages_dir)

    def add_html(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_dir = FileSystem.from_uri(uri)
        for batch in batches:
            for offset in range(0, len(batch), _PAGE_BATCH_SIZE):
                chunk = batch.slice(offset, _PAGE_BATCH_SIZE)
                html = [
                    _read_page(filesystem, root_dir, name)
                    for name in chunk["file_name"].to_pylist()
                ]
                yield chunk.drop_columns("file_name").append_column(
                    "html", pa.array(html, pa.string())
                )

    string_schema = ", ".join(f"{name} string" for name in FETCH_COLUMNS)
    manifest_df = cast_columns(
        spark.read.json(
            f"{pages_dir}/{FETCH_MANIFEST_FILE}", string_schema, mode="FAILFAST"
        ),
        FETCH_COLUMNS,
    )
    # Fix the partition count: AQE would size partitions by the small manifest, not by the files that tasks open.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    deduplicated_df = manifest_df.dropDuplicates(["page_id"]).repartition(
        n_partitions, "page_id"
    )
    return deduplicated_df.mapInArrow(add_html, SCHEMAS["review_pages"])
