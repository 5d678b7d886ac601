"""Review extraction from stored HTML pages, and crawl progress reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.grouping import (
    latest_per_key,
    split_unique_and_duplicates,
    union_by_name,
)
from jetsieve.functions.columns import all_of, sum_or_zero
from jetsieve.functions.strings import extract_parenthesized, trim_chars
from jetsieve.operators.cleaning import SCRAPED_FIELDS
from jetsieve.operators.extraction import (
    Attribute,
    Each,
    Fields,
    First,
    Selector,
    extract_records,
)

PAGES_PER_AIRLINE = 366

# Uniquely identifies one occurrence of a review on a page.
SHOWING_KEY = ("page_id", "record_pos")
SHOWING_ORDER_COLUMNS = ("fetched_at", *SHOWING_KEY)

# Review markup. The review ID follows this prefix in the article's class attribute.
REVIEW_CLASS = "comp comp_media-review-rated list-item media position-content review-"
_REVIEW_SELECTOR = Selector("article").class_containing(REVIEW_CLASS)
_BODY_SELECTOR = Selector("div").with_class("body")
_ATTRIBUTE_ROW_FIELDS = Fields(
    key=First(Selector("td").class_containing("review-rating-header")),
    text=First(Selector("td").with_class("review-value")),
    filled_stars=First(
        Selector("td").class_containing("review-rating-stars"),
        value=Each(Selector("span").where("class", "star fill")),
    ),
)
_REVIEW_FIELD_EXTRACTORS = {
    "review_id": Attribute("class"),
    "rating": First(Selector("div").with_class("rating-10"), Selector("span")),
    "header": First(_BODY_SELECTOR, Selector("h2")),
    "author": First(
        _BODY_SELECTOR, Selector("span").where("itemprop", "author"), Selector("span")
    ),
    "published": First(
        _BODY_SELECTOR,
        Selector("time").where("itemprop", "datePublished"),
        value=Attribute("datetime"),
    ),
    "place": First(_BODY_SELECTOR, Selector("h3")),
    "content": First(Selector("div").with_class("text_content")),
    "attrs": First(
        _BODY_SELECTOR,
        Selector("table").with_class("review-ratings"),
        value=Each(Selector("tr"), _ATTRIBUTE_ROW_FIELDS),
    ),
}


def parse_star_rating(filled_stars: Column) -> Column:
    """Return the maximum label among the filled stars, or null if none is filled."""
    return F.array_max(filled_stars)


def build_attribute_map(rows: Column) -> Column:
    """Convert attribute table rows to a map, keeping the last row per key. A missing table gives an empty map."""

    def is_last_occurrence(row: Column, index: Column) -> Column:
        return (
            F.array_position(F.slice(rows["key"], index + 2, F.size(rows)), row["key"])
            == 0
        )

    def to_entry(row: Column) -> Column:
        return F.struct(
            row["key"], F.coalesce(row["text"], parse_star_rating(row["filled_stars"]))
        )

    return F.coalesce(
        F.map_from_entries(F.transform(F.filter(rows, is_last_occurrence), to_entry)),
        F.create_map(),
    )


def extract_reviews(
    pages: DataFrame, fields: Sequence[str] = tuple(_REVIEW_FIELD_EXTRACTORS)
) -> DataFrame:
    """Extract one raw record per review and distinct ``page_id``, with ``fields`` and the page's other columns.

    Only records from duplicated pages are shuffled for deduplication. The HTML itself is never shuffled.
    """
    cleanup_exprs = {
        "review_id": F.regexp_extract(
            "review_id", f"{REVIEW_CLASS}([0-9]*)", 1
        ).try_cast("bigint"),
        "header": trim_chars(F.col("header"), '"'),
        "place": extract_parenthesized(F.col("place")),
        "content": trim_chars(F.col("content")),
        "attrs": build_attribute_map(F.col("attrs")),
    }
    extractors = {name: _REVIEW_FIELD_EXTRACTORS[name] for name in fields}
    unique_pages, duplicates = split_unique_and_duplicates(pages, "page_id")
    records = extract_records(unique_pages, _REVIEW_SELECTOR, extractors)
    if not duplicates.isEmpty():
        records = records.unionByName(
            extract_records(duplicates, _REVIEW_SELECTOR, extractors).dropDuplicates(
                list(SHOWING_KEY)
            )
        )
    return records.withColumns(
        {name: cleanup_exprs[name] for name in fields if name in cleanup_exprs}
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Return one record per non-null ``review_id``, taken from the most recently fetched page."""
    return latest_per_key(
        reviews.dropna(subset=["review_id"]), ["review_id"], SHOWING_ORDER_COLUMNS
    )


def parse_page_urls(pages: DataFrame) -> DataFrame:
    """Add ``page_no`` and ``airline_url`` (the URL of the airline's first page), both parsed from ``url``."""
    base_url = F.substring_index("url", "?", 1)
    page_pattern = r"/page/([0-9]{1,9})/\z"
    page_no = F.coalesce(
        F.regexp_extract(base_url, page_pattern, 1).try_cast("int"), F.lit(1)
    )
    return pages.withColumns(
        {
            "page_no": page_no,
            "airline_url": F.regexp_replace(base_url, page_pattern, ""),
        }
    )


def build_page_manifest(
    airlines: DataFrame, pages: DataFrame, n_pages: int = PAGES_PER_AIRLINE
) -> DataFrame:
    """List each airline's first ``n_pages`` URLs, with the count and latest time of their non-empty fetches."""
    if n_pages < 1:
        raise ValueError("n_pages must be at least 1")
    page_no = F.col("page_no")
    paged_url = F.concat("url", F.lit("/page/"), page_no.cast("string"), F.lit("/"))
    expected_pages = airlines.select(
        "airline",
        F.explode(F.sequence(F.lit(1), F.lit(n_pages))).alias("page_no"),
        "url",
    ).withColumn("url", F.when(page_no == 1, F.col("url")).otherwise(paged_url))
    fetch_stats = (
        pages.where(F.col("html") != "")
        .groupBy("url")
        .agg(
            F.count_distinct("page_id").alias("fetches"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return expected_pages.join(fetch_stats, "url", "left").select(
        "airline",
        "page_no",
        "url",
        F.zeroifnull("fetches").alias("fetches"),
        "last_fetched_at",
    )


def compute_crawl_yield(
    airlines: DataFrame, pages: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Count the fetched pages and extracted reviews for each airline."""
    page_counts = pages.groupBy("airline").agg(
        F.count_distinct("page_id").alias("n_pages")
    )
    review_counts = reviews.groupBy("airline").agg(
        F.count_if(F.col("record_pos") == 1).alias("pages_with_reviews"),
        F.count("*").alias("reviews"),
        F.count_distinct("review_id").alias("distinct_reviews"),
        F.count_if(all_of(F.col(name).isNotNull() for name in SCRAPED_FIELDS)).alias(
            "complete_reviews"
        ),
    )
    return (
        union_by_name([airlines.select("airline"), page_counts, review_counts])
        .groupBy("airline")
        .agg(
            sum_or_zero("n_pages").alias("n_pages"),
            (sum_or_zero("n_pages") - sum_or_zero("pages_with_reviews")).alias(
                "empty_pages"
            ),
            *(
                sum_or_zero(name).alias(name)
                for name in ("reviews", "distinct_reviews", "complete_reviews")
            ),
        )
    )
