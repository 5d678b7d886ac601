"""Tests that task input sizes and Python worker memory usage are bounded. All texts and pages are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jetsieve.core.bounded import (
    ARROW_BATCH_SETTING,
    limit_arrow_batches,
    create_local_df,
)
from jetsieve.models import logistic
from jetsieve.operators.word_embeddings import WordVectors
from tests.support import assert_rows, session_setting

MAX_TASK_BYTES = 6_000_000


@pytest.fixture(autouse=True)
def default_batches(spark):
    spark.conf.unset(ARROW_BATCH_SETTING)


def test_limit_arrow_batches_preserves_configured_batch_size(spark):
    with session_setting(spark, ARROW_BATCH_SETTING, "12345"):
        limit_arrow_batches(spark)
        assert spark.conf.get(ARROW_BATCH_SETTING) == "12345"


def test_mean_pool_limits_rows_per_batch(spark):
    vectors = WordVectors(
        create_local_df(spark, [("a", [2.0, 4.0])], "word string, vector array<float>"),
        size=2,
    )
    original_read = vectors.read

    def read_with_size_check(batch):
        assert len(batch) <= 1024
        return original_read(batch)

    vectors.read = read_with_size_check
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "array_repeat('a', int(id % 3)) || array('b') AS words"
    )
    means_df = vectors.mean_pool(texts_df, ["id"], "words", "mean").select(
        "id", "mean.*"
    )
    assert_rows(
        means_df,
        [(n, n % 3, [x * (n % 3) / (n % 3 + 1) for x in (2, 4)]) for n in range(3000)],
    )


def test_fit_regression_limits_batch_bytes_for_wide_rows(spark, monkeypatch):
    def sum_batch_with_size_check(coefficients, batch):
        assert batch.nbytes < MAX_TASK_BYTES
        return original_sum_batch(coefficients, batch)

    original_sum_batch = logistic._sum_batch
    monkeypatch.setattr(logistic, "_sum_batch", sum_batch_with_size_check)
    columns = {
        "features": F.array_repeat(F.col("id") / 5000, 300),
        "label": F.lit(1),
        "is_train": F.lit(True),
    }
    logistic.fit_regression(
        spark.range(5000, numPartitions=1).withColumns(columns),
        300,
        ridge=1.0,
        tolerance=1.0,
    )
