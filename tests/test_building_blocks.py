"""Test the general-purpose operators on skewed inputs where one hot key accounts for a third of the rows."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jetsieve.core.bounded import (
    broadcast_if_small,
    collect_if_small,
    is_small,
    create_local_df,
)
from jetsieve.core.joins import LookupTable, salted_join, tiled_join
from jetsieve.core.ordering import add_row_numbers, add_running_totals
from jetsieve.operators.imputation import exact_medians
from tests.support import assert_rows, physical_plan


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def checksum(df):
    return df.agg(F.count("*"), F.bit_xor(F.xxhash64(*sorted(df.columns)))).first()


def test_tiled_join_matches_inner_join_and_distributes_hot_key(spark):
    left_df, right_df = (
        spark.range(3000).selectExpr(
            "if(id % 3 = 0, 0, id % 500) AS key", f"id AS {name}"
        )
        for name in "ab"
    )
    joined_df = tiled_join(left_df, right_df, "key")
    assert checksum(joined_df) == checksum(left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.4


@pytest.mark.parametrize(
    "hot_key", ["0", "-1", "NULL"], ids=["matched", "unmatched", "null"]
)
def test_lookup_join_above_broadcast_threshold_is_correct_and_balanced(spark, hot_key):
    facts_df = spark.range(3_000_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 2000) AS key"
    )
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = LookupTable(lookup_df, "key", max_rows=999).join(facts_df)
    assert (
        checksum(joined_df)
        == checksum(LookupTable(lookup_df, "key").join(facts_df))
        == checksum(facts_df.join(lookup_df, "key", "left"))
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_salted_join_with_precomputed_counts_distributes_hot_key_without_scanning_facts(
    spark,
):
    facts_df = spark.range(3_000_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 2000) AS key"
    )
    lookup_df = spark.range(1000).toDF("key")
    counts_df = create_local_df(spark, [(0, 1_001_000)], "key bigint, n bigint")
    salted_join(
        facts_df.where("assert_true(id < 0) IS NULL"),
        lookup_df,
        "key",
        counts=counts_df,
    )
    joined_df = salted_join(
        facts_df, lookup_df.distinct(), "key", counts=counts_df, is_grouped=True
    )
    assert (
        checksum(joined_df) == checksum(facts_df)
        and max_partition_fraction(joined_df) < 0.25
    )


def test_collect_and_broadcast_respect_row_limit(spark):
    df = spark.range(5)
    assert collect_if_small(df, 5).num_rows == 5 and collect_if_small(df, 4) is None
    assert broadcast_if_small(df, 4) is df and broadcast_if_small(df, 5) is not df


@pytest.mark.parametrize(
    "wide",
    [
        "repeat('x', 1000)",
        "array_repeat(1.0D, 125)",
        "array(struct(repeat('x', 1000)))",
        "map(1, repeat('x', 1000))",
    ],
)
def test_wide_rows_exceed_broadcast_byte_limit(spark, monkeypatch, wide):
    monkeypatch.setattr("jetsieve.core.bounded.MAX_BROADCAST_BYTES", 2500)
    assert [
        is_small(spark.range(n).selectExpr(f"if(id > 0, {wide}, NULL) AS wide"))
        for n in (3, 4)
    ] == [True, False]


@pytest.fixture
def skewed(spark):
    return spark.range(5000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 7) AS key", "id % 11 AS amount"
    )


def test_rows_are_numbered_and_written_in_order(
    spark, skewed, tmp_path, many_partitions
):
    sort_cols = [F.desc("amount"), "key", "id"]
    numbered_df = add_row_numbers(skewed, sort_cols, "place", str(tmp_path / "sorted"))
    assert_rows(
        numbered_df,
        skewed.withColumn("place", F.row_number().over(Window.orderBy(*sort_cols))),
    )
    assert "SinglePartition" not in physical_plan(numbered_df)

    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    written_ids = [
        row.id for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert len(files) > 1 and written_ids == [
        row.id for row in skewed.orderBy(*sort_cols).collect()
    ]


def test_running_totals_carry_across_partitions(skewed, many_partitions):
    window = Window.partitionBy("key")
    expected = skewed.select(
        "*", F.sum("amount").over(window.orderBy("id")), F.sum("amount").over(window)
    )
    assert_rows(add_running_totals(skewed, ["key"], "id", ["amount"]), expected)


@pytest.mark.parametrize("max_small", [0, 1000], ids=["sorted", "small"])
def test_exact_medians(spark, many_partitions, max_small):
    rng = random.Random(0)
    values_by_key = defaultdict(list)
    rows = [
        (
            rng.choice([None, rng.randrange(60), rng.randrange(60)]),
            rng.randrange(-20, 20) / 4,
        )
        for _ in range(400)
    ]
    for key, value in rows:
        values_by_key[key].append(value)
    df = create_local_df(spark, [*rows, (0, None), (99, None)], "key int, value double")
    assert_rows(
        exact_medians(df, ["key"], max_small),
        [(key, statistics.median(v)) for key, v in values_by_key.items()],
    )
    assert_rows(
        exact_medians(df, [], max_small),
        [(statistics.median(value for _, value in rows),)],
    )
