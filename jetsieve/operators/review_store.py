"""Upsert batches of cleaned reviews into a table that holds the latest version of each review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.grouping import latest_per_key
from jetsieve.core.scratch import materialize
from jetsieve.sources.stored_tables import UpsertTable

_LATEST_REVIEWS_SCHEMA = (
    "review_id bigint, scraped_at timestamp_ntz, first_scraped_at timestamp_ntz, airline string, rating int, "
    "header string, content string, recommended string, published date"
)
_VERSION_COLUMNS = (
    "scraped_at",
    "airline",
    "rating",
    "header",
    "content",
    "recommended",
    "published",
)


def is_newer_than_stored(order_by: Sequence[str]) -> Column:
    """Check whether a row from ``UpsertTable.with_stored`` has a new key or sorts after the stored row."""
    return F.col("stored").isNull() | (
        F.struct(*order_by) > F.struct(*(f"stored.{name}" for name in order_by))
    )


def open_latest_reviews_table(spark: SparkSession, root: str) -> UpsertTable:
    """Open the table under ``root`` that ``upsert_scrapes`` maintains. It does not need to exist yet."""
    return UpsertTable(spark, root, _LATEST_REVIEWS_SCHEMA, ["review_id"])


def upsert_scrapes(table: UpsertTable, batch: DataFrame) -> None:
    """Upsert each review's latest scrape and first scrape time, writing only the rows that change.

    The operation is idempotent, and the result does not depend on how scrapes are ordered or batched.
    """
    first_scraped = F.min("scraped_at").alias("first_scraped_at")
    latest = latest_per_key(
        batch.select("review_id", *_VERSION_COLUMNS),
        table.key,
        ["scraped_at"],
        first_scraped,
    )
    is_newer = is_newer_than_stored(["scraped_at"])
    changed = table.with_stored(materialize(latest, "scrapes")).where(
        is_newer | (F.col("first_scraped_at") < F.col("stored.first_scraped_at"))
    )
    table.upsert(
        changed.select(
            "review_id",
            F.least("first_scraped_at", "stored.first_scraped_at").alias(
                "first_scraped_at"
            ),
            *(
                F.when(is_newer, F.col(c)).otherwise(F.col(f"stored.{c}")).alias(c)
                for c in _VERSION_COLUMNS
            ),
        )
    )
