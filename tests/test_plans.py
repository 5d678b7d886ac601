"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest

from jetsieve.core.joins import salted_join, tiled_join
from jetsieve.plans import text
from jetsieve.sources.tables import read_table
from tests.support import assert_rows, physical_plan


def count_shuffles(df):
    return len(re.findall(r"(?<!Broadcast)Exchange ", physical_plan(df)))


@pytest.mark.parametrize("join", [salted_join, tiled_join])
@pytest.mark.parametrize("key", ["id", "id % 2"], ids=["even", "hot"])
def test_skew_joins_shuffle_each_side_once(spark, join, key):
    left = spark.range(200_000).selectExpr("id", f"{key} AS key")
    right = spark.range(10).toDF("key")
    assert count_shuffles(join(left, right, "key")) == 2


def test_join_reuses_partitioning_of_grouped_lookup(spark):
    facts = spark.range(1000).selectExpr("id", "nullif(id % 10, 0) AS key")
    lookup = facts.where("id % 10 < 5").groupBy("key").count()
    joined = salted_join(facts, lookup, "key", is_grouped=True)
    assert count_shuffles(joined) == 2 and "Broadcast" not in physical_plan(joined)
    assert_rows(joined, facts.join(lookup, "key", "left"))
