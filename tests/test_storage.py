"""Tests for the checkpoint directory, versioned outputs, upsert and append-only tables, and CSV I/O."""

import random
from datetime import date
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.core.scratch import materialize, get_checkpoint_dir
from jetsieve.sources import versions
from jetsieve.sources.csv_files import read_csv, read_csv_inferred, write_csv
from jetsieve.sources.stored_tables import AppendOnlyTable, UpsertTable
from jetsieve.sources.versions import publish_table, read_published_table
from tests.support import (
    assert_rows,
    physical_plan,
    capture_results,
    session_setting,
    stopping_at_commit,
)


def make_stub_session(master, conf):
    """Return a SparkSession stub with only the attributes that ``get_checkpoint_dir`` uses."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_resolved_from_session():
    assert (
        get_checkpoint_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    local_session = make_stub_session("local[2]", {})
    assert get_checkpoint_dir(local_session) == get_checkpoint_dir(local_session) != ""
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session("yarn", {}))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_readers_see_only_committed_versions(spark, output_dir):
    first_version_df = publish_table(spark.range(1), output_dir, "numbers")
    with stopping_at_commit(1):
        publish_table(spark.range(2), output_dir, "numbers")
    assert read_published_table(spark, output_dir, "numbers").count() == 1
    publish_table(spark.range(3), output_dir, "numbers")
    assert (
        read_published_table(spark, output_dir, "numbers").count(),
        first_version_df.count(),
    ) == (3, 1)


@pytest.mark.parametrize(("bucket_rows", "final_sizes"), [(1, [4]), (1000, [4, 1])])
def test_upsert_table_keeps_latest_values_across_compactions(
    spark, output_dir, bucket_rows, final_sizes
):
    schema = "key int, value string"
    table, expected = (
        UpsertTable(spark, output_dir, schema, ["key"], bucket_rows, max_segments=3),
        {},
    )
    assert table.read().isEmpty()
    for changes in [{1: "a", 2: "a"}, {2: "b", 3: "b"}, {2: None}, {4: "d"}, {1: "e"}]:
        batch = create_local_df(spark, list(changes.items()), schema)
        assert_rows(
            table.with_stored(batch).select("key", "stored.value"),
            [(key, expected.get(key)) for key in changes],
        )
        table.upsert(batch)
        expected |= changes
        assert_rows(table.read(), expected.items())
    assert [segment.n_rows for segment in table.manifest().segments] == final_sizes


def test_compacts_small_segments_without_rewriting_large_segment(spark, output_dir):
    table = UpsertTable(
        spark, output_dir, "id bigint, value int", ["id"], max_segments=3
    )
    for value, n_rows in enumerate([100_000, 6, 5, 4, 3, 2, 1]):
        table.upsert(
            spark.range(n_rows, numPartitions=1).withColumn("value", F.lit(value))
        )
    sizes = {segment.version: segment.n_rows for segment in table.manifest().segments}
    assert sizes == {"v000001": 100_000, "v000008": 6, "v000009": 1}
    assert table.read().count() == 100_000
    assert_rows(table.read().where("value > 0"), [(key, 6 - key) for key in range(6)])


def test_point_lookup_reads_stay_bounded_as_table_grows(spark, output_dir):
    table = UpsertTable(
        spark, output_dir, "id bigint, value bigint", ["id"], 500, max_segments=2
    )
    n_stored = 0
    for n_added in (3_000, 300, 9_000, 300, 50_000, 300):
        table.upsert(
            spark.range(n_stored, n_stored + n_added, numPartitions=1).withColumn(
                "value", -F.col("id")
            )
        )
        n_stored += n_added
        keys = [0, n_stored // 2, n_stored - 1]
        joined = table.with_stored(
            create_local_df(spark, [(key,) for key in keys], "id int")
        )
        assert_rows(joined.select("id", "stored.value"), [(key, -key) for key in keys])
        file_row_counts = [
            pq.read_metadata(urlparse(file).path).num_rows
            for file in joined.inputFiles()
        ]
        assert len(file_row_counts) <= len(keys) + 1 and max(file_row_counts) < 600
    assert table.read().count() == n_stored


def test_increasing_new_keys_plus_one_existing_key_scan_one_file_at_any_table_size(
    spark, output_dir, monkeypatch
):
    scans = capture_results(monkeypatch, UpsertTable, "_scan_reach")
    table = UpsertTable(spark, output_dir, "id bigint, value bigint", ["id"], 500)
    n_stored = 0
    for n_added in (3_000, 30_000):
        table.upsert(
            spark.range(n_stored, n_stored + n_added).withColumn("value", -F.col("id"))
        )
        n_stored += n_added
        scans.clear()
        joined = table.with_stored(
            spark.range(n_stored, n_stored + 1000).union(spark.range(7, 8))
        )
        assert_rows(joined.groupBy("stored.value").count(), [(None, 1000), (-7, 1)])
        assert sum(len(scan.inputFiles()) for scan in scans) == 1


def test_values_are_not_read_for_new_keys_within_stored_key_range(spark, output_dir):
    table = UpsertTable(spark, output_dir, "name string, value bigint", ["name"], 100)
    df = spark.range(4000).select(
        F.md5(F.col("id").cast("string")).alias("name"), F.col("id").alias("value")
    )
    table.upsert(df.where("value < 3000"))
    joined = table.with_stored(df.where("value >= 2998"))
    assert_rows(
        joined.groupBy("stored.value").count(), [(None, 1000), (2998, 1), (2999, 1)]
    )
    assert len(joined.inputFiles()) <= 2 < len(table.read().inputFiles())
    assert not table.with_stored(df.where("value >= 3000")).inputFiles()


def test_segments_without_key_range_are_not_pruned(spark, output_dir):
    table = UpsertTable(spark, output_dir, "day date, value int", ["day"])
    days = create_local_df(spark, [(date(2024, 1, n), n) for n in (1, 2)], table.schema)
    table.upsert(days.where("value = 1"))
    assert table.manifest().segments[0].key_range is None
    assert_rows(
        table.with_stored(days).select(F.day("day"), "stored.value"),
        [(1, 1), (2, None)],
    )


def test_interrupted_compaction_loses_no_data_and_completes_on_next_upsert(
    spark, output_dir
):
    table = UpsertTable(
        spark, output_dir, "id bigint, value int", ["id"], bucket_rows=10
    )
    with stopping_at_commit(2):
        table.upsert(spark.range(30).withColumn("value", F.lit(1)))
    assert table.read().count() == 30
    restarted = UpsertTable(spark, output_dir, table.schema, ["id"], bucket_rows=10)
    restarted.upsert(spark.range(1).withColumn("value", F.lit(2)))
    assert [segment.n_buckets for segment in table.manifest().segments] == [4]
    assert_rows(table.read(), [(key, 1 + (key == 0)) for key in range(30)])


def test_append_compacts_batches_and_lists_versions_once(
    spark, output_dir, monkeypatch
):
    listings = capture_results(monkeypatch, versions, "list_names")
    table = AppendOnlyTable(spark, output_dir, "id bigint", max_segments=3)
    for batch_id in sorted([*range(10)] * 2):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(table.read().inputFiles()) <= 3
    assert_rows(table.read(), [(key,) for key in range(10)])
    assert len(listings) == 1


def test_lookup_pushes_down_key_range_filter(spark, output_dir):
    table = UpsertTable(spark, output_dir, "id bigint, value bigint", ["id"])
    table.upsert(spark.range(100).withColumn("value", -F.col("id")))
    joined = table.with_stored(spark.range(99, 101)).select("id", "stored.value")
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        assert "GreaterThanOrEqual(id,99), LessThanOrEqual(id,99)" in physical_plan(
            joined
        )
    assert_rows(joined, [(99, -99), (100, None)])
    assert table.with_stored(spark.range(0)).isEmpty()


def test_segment_stats_are_collected_without_rescan(spark, output_dir, monkeypatch):
    scans = capture_results(monkeypatch, UpsertTable, "_scan_folders")
    table = UpsertTable(spark, output_dir, "id bigint, value string", ["id"])
    table.upsert(create_local_df(spark, [], table.schema))
    table.upsert(
        create_local_df(
            spark, [(7, None), (-3, ""), (None, "a"), (7, None)], table.schema
        )
    )
    table.upsert(
        spark.range(5)
        .selectExpr("id % 2 AS id", "'a' AS value")
        .distinct()
        .where("id < 0")
    )
    assert [tuple(segment) for segment in table.manifest().segments] == [
        ("v000002", 4, 1, [], [-3, 7])
    ]
    assert not scans


def test_manifest_records_empty_buckets(spark, output_dir):
    table = UpsertTable(spark, output_dir, "name string", ["name"], bucket_rows=1)
    table.upsert(
        create_local_df(
            spark, [(name,) for name in ("", "a", "b", "z", "é")], table.schema
        )
    )
    (segment,) = table.manifest().segments
    non_empty_buckets = {
        row.key_bucket
        for row in spark.read.parquet(f"{output_dir}/{segment.version}").collect()
    }
    assert (segment.n_rows, segment.key_range, set(segment.empty_buckets)) == (
        5,
        ["", "é"],
        set(range(8)) - non_empty_buckets,
    )


def test_similar_sized_segments_are_each_scanned_once(spark, output_dir):
    table = UpsertTable(spark, output_dir, "value string, id int", ["id"])
    for rows in [
        [("a", 1), ("a", 2), ("a", 3)],
        [(None, 2), ("b", 3), ("b", None)],
        [("", 3), ("c", 4)],
    ]:
        table.upsert(create_local_df(spark, rows, table.schema))
    assert physical_plan(table.read()).count("FileScan") == 3
    assert_rows(table.read(), [("a", 1), (None, 2), ("", 3), ("c", 4), ("b", None)])


def test_append_is_idempotent_per_batch_id(spark, output_dir):
    table = AppendOnlyTable(spark, output_dir, "id bigint")
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows(table.read(), [(0,), (1,)])


def test_csv_round_trip_preserves_special_characters(spark, output_dir):
    # Build random strings from characters and tokens that CSV parsers often mishandle.
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "\t",
        "é",
        "👍",
        "NA",
        "null",
        "'",
        "\0",
        chr(0xFEFF),
    ]
    rng = random.Random(0)

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6))) or None

    rows = [
        (generate_text(), n, list(range(n % 3)), generate_text()) for n in range(3000)
    ] + [("x" * 2_000_000, -1, None, None)]
    df = create_local_df(
        spark, rows, "first string, id int, ids array<bigint>, last string"
    )
    write_csv(df, output_dir)
    assert_rows(read_csv(spark, output_dir, dict(df.dtypes)), rows)


def test_csv_schema_inference(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text(
        f"whole,mixed,cabin,flag,home.dest,Age,huge\n1,1,12D,true,,3,1\n-2,2.5e1,5F,false,NA,NA,{2**64}\n"
    )
    df = read_csv_inferred(spark, str(path), {"age": "double"}, null_markers=["NA"])
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
        "double",
        "double",
    ]
    assert_rows(
        df,
        [
            (1, 1.0, "12D", "true", None, 3.0, 1.0),
            (-2, 25.0, "5F", "false", None, None, 2.0**64),
        ],
    )
