"""Tables updated incrementally from streams of fetched pages and scraped reviews.

Each class stores its tables and checkpoint under one root directory. ``follow`` starts the query,
and ``read`` returns the table as of the last committed batch, even while the query is running.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jetsieve.core.bounded import cached
from jetsieve.core.grouping import latest_per_key
from jetsieve.functions.scores import recommendation_label
from jetsieve.operators.cleaning import clean_reviews, clean_extracted, rating_if_valid
from jetsieve.operators.review_pages import (
    SHOWING_KEY,
    SHOWING_ORDER_COLUMNS,
    extract_reviews,
    deduplicate_reviews,
)
from jetsieve.operators.review_store import is_newer_than_stored
from jetsieve.sources.stored_tables import AppendOnlyTable, UpsertTable, OverwriteTable
from jetsieve.streaming.running import drop_copies, start

SCRAPE_KEY_COLUMNS = ["review_id", "scraped_at"]


class LatestReviews:
    """The most recently fetched valid record for each review. Records that fail type conversion are quarantined."""

    _REVIEWS = (
        "review_id bigint, page_id bigint, record_pos int, fetched_at timestamp_ntz, airline string, "
        "rating int, header string, content string, published date, recommended string"
    )
    _QUARANTINE = (
        "page_id bigint, record_pos int, review_id bigint, airline string, rating string, header string, "
        "author string, published string, place string, content string, attrs map<string,string>, bad_fields string"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.reviews = UpsertTable(
            spark, f"{root}/reviews", self._REVIEWS, ["review_id"]
        )
        self.quarantine = UpsertTable(
            spark, f"{root}/quarantine", self._QUARANTINE, SHOWING_KEY
        )

    def follow(
        self, pages_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(pages_df, self._merge, f"{self.root}/checkpoint", trigger_interval)

    def _merge(self, pages_df: DataFrame, _batch_id: int) -> None:
        with (
            cached(pages_df.drop("url")) as batch_df,
            cached(extract_reviews(batch_df)) as extracted_df,
        ):
            valid_df, rejected_df = clean_extracted(
                extracted_df.where(F.col("review_id").isNotNull())
            )
            self.quarantine.upsert(rejected_df)
            with cached(
                deduplicate_reviews(valid_df.select(*self.reviews.columns))
            ) as latest_df:
                joined_df = self.reviews.with_stored(latest_df, SHOWING_ORDER_COLUMNS)
                self.reviews.upsert(
                    joined_df.where(is_newer_than_stored(SHOWING_ORDER_COLUMNS))
                )

    def read(self) -> DataFrame:
        return self.reviews.read().drop("record_pos")


class AirlineMetrics:
    """Review count, mean rating and recommendation rate per airline, based on the latest version of each review.

    Each batch adds new versions to the totals and retracts the superseded ones, so its cost does not
    depend on how many reviews an airline has.
    """

    _VERSIONS = "review_id bigint, scraped_at timestamp_ntz, airline string, rating int, recommends int"
    _TOTALS = "airline string, reviews bigint, rating bigint, recommends bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.versions = UpsertTable(
            spark, f"{root}/versions", self._VERSIONS, ["review_id"]
        )
        self.totals = OverwriteTable(spark, f"{root}/totals", self._TOTALS)

    def follow(
        self, raw_reviews_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        reviews_df = clean_reviews(raw_reviews_df).rows.withColumn(
            "recommends", recommendation_label()
        )
        return start(
            reviews_df.select(*self.versions.columns),
            self._merge,
            f"{self.root}/checkpoint",
            trigger_interval,
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit totals before versions, so a batch replayed between the two commits computes the same changes."""

        def build_delta(prefix: str, sign: int) -> Column:
            return F.struct(
                F.col(f"{prefix}airline").alias("airline"),
                F.lit(sign).alias("reviews"),
                *(
                    (sign * F.col(prefix + name)).alias(name)
                    for name in ("rating", "recommends")
                ),
            )

        with (
            cached(
                latest_per_key(batch_df, ["review_id"], ["scraped_at"])
            ) as latest_df,
            cached(
                self.versions.with_stored(latest_df).where(
                    is_newer_than_stored(["scraped_at"])
                )
            ) as changed_df,
        ):
            deltas_df = changed_df.select(
                F.inline(F.array(build_delta("", 1), build_delta("stored.", -1)))
            )
            by_airline = (
                self.totals.read()
                .unionByName(deltas_df.dropna(subset=["airline"]))
                .groupBy("airline")
            )
            totals_df = by_airline.agg(
                *(F.sum(name).alias(name) for name in self.totals.columns[1:])
            )
            self.totals.replace(totals_df.where(F.col("reviews") > 0), batch_id)
            self.versions.upsert(changed_df)

    def read(self) -> DataFrame:
        return self.totals.read().select(
            "airline",
            "reviews",
            (F.col("rating") / F.col("reviews")).alias("mean_rating"),
            (F.col("recommends") / F.col("reviews")).alias("recommend_rate"),
        )


class DailyRatings:
    """Distinct scrape count, rejected scrape count and mean rating per airline and scrape date."""

    _DAYS = "airline string, scraped_on date, n_scraped bigint, n_rejected bigint, mean_rating double"

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.days = UpsertTable(
            spark, f"{root}/days", self._DAYS, ["airline", "scraped_on"]
        )

    def follow(
        self, raw_reviews_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        daily_df = (
            raw_reviews_df.select(
                *SCRAPE_KEY_COLUMNS,
                "airline",
                rating_if_valid(raw_reviews_df.columns).alias("rating"),
            )
            .transform(drop_copies, SCRAPE_KEY_COLUMNS)
            .groupBy("airline", F.col("scraped_at").cast("date").alias("scraped_on"))
            .agg(
                F.count("*").alias("n_scraped"),
                F.count_if(F.isnull("rating")).alias("n_rejected"),
                F.avg("rating").alias("mean_rating"),
            )
        )
        return start(
            daily_df,
            lambda batch_df, _: self.days.upsert(batch_df),
            f"{self.root}/checkpoint",
            trigger_interval,
            "update",
        )

    def read(self) -> DataFrame:
        return self.days.read()


class ReviewScores:
    """Model scores for valid reviews, with one row per distinct ``(review_id, scraped_at)``."""

    _SCORES = "review_id bigint, scraped_at timestamp_ntz, airline string, logit double, prediction int"

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.scores = AppendOnlyTable(spark, f"{root}/scores", self._SCORES)

    def follow(
        self,
        raw_reviews_df: DataFrame,
        score_fn: Callable[[DataFrame], DataFrame],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Deduplicate reviews, then score each batch with ``score_fn``, which adds ``logit`` and ``prediction``."""
        deduplicated_df = drop_copies(
            clean_reviews(raw_reviews_df).rows.select(
                *SCRAPE_KEY_COLUMNS, "airline", "content"
            ),
            SCRAPE_KEY_COLUMNS,
        )

        def append_scores(batch_df: DataFrame, batch_id: int) -> None:
            self.scores.append(score_fn(batch_df), batch_id)

        return start(
            deduplicated_df, append_scores, f"{self.root}/checkpoint", trigger_interval
        )

    def read(self) -> DataFrame:
        return self.scores.read()
