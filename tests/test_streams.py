"""Tests for the final state of streaming jobs, including late data, duplicate input and recovery from failures."""

import pytest

from jetsieve.plans import reviews_sql, streams, streams_sql
from jetsieve.sources.stored_tables import AppendOnlyTable
from jetsieve.streaming.running import drop_copies, start
from tests import brute_force
from tests.support import as_tuples, assert_rows, run_sql


def current_reviews(data_dir):
    records = sorted(
        brute_force.extract_clean_reviews(data_dir),
        key=lambda r: (r["fetched_at"], r["page_id"], r["record_pos"]),
    )
    latest_by_id = {
        record["review_id"]: record
        for record in records
        if record["review_id"] is not None
    }
    columns = [
        "review_id",
        "page_id",
        "fetched_at",
        "airline",
        "rating",
        "header",
        "content",
        "published",
        "recommended",
    ]
    return [[record[column] for column in columns] for record in latest_by_id.values()]


def review_scores(data_dir):
    reviews = run_sql(
        data_dir, f"SELECT DISTINCT * FROM ({reviews_sql.CLEAN_REVIEWS_SQL})"
    ).to_pylist()
    logits = map(brute_force.get_recurrent_scorer(data_dir).one_field, reviews)
    return [
        (r["review_id"], r["scraped_at"], r["airline"], logit, int(logit > 0.5))
        for r, logit in zip(reviews, logits)
    ]


def make_sql_reference(sql):
    return lambda data_dir: as_tuples(run_sql(data_dir, sql))


RESTART_CASES = [
    (streams.stream_pages_to_reviews, "review_pages", "reviews", current_reviews),
    (
        streams.stream_airline_standings,
        "raw_reviews",
        "versions",
        make_sql_reference(streams_sql.AIRLINE_STANDINGS_SQL),
    ),
    (
        streams.stream_airline_daily_ratings,
        "raw_reviews",
        "days",
        make_sql_reference(streams_sql.DAILY_RATINGS_SQL),
    ),
    (streams.stream_score_reviews, "raw_reviews", "scores", review_scores),
    (
        streams.stream_rolling_model_metrics,
        "score_log",
        "windows",
        make_sql_reference(streams_sql.ROLLING_METRICS_SQL),
    ),
    (
        streams.stream_cluster_moments,
        "point_lines",
        "moments",
        make_sql_reference(streams_sql.CLUSTER_MOMENTS_SQL),
    ),
]


def test_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    df = spark.range(90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS key", "key * 2 AS value"
    )
    df.write.parquet(str(tmp_path / "rows"))
    stream = drop_copies(
        spark.readStream.schema(df.schema).parquet(str(tmp_path / "rows")), ["key"]
    )
    table = AppendOnlyTable(spark, str(tmp_path / "table"), "key bigint, value bigint")
    query = start(stream, table.append, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert_rows(table.read(), [(key, key * 2) for key in range(100)])
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 1000
    )
