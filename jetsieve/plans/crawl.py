"""Jobs for stored web pages: crawl tracking, extraction and CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.scratch import materialize, save_table
from jetsieve.functions.strings import trim_chars
from jetsieve.operators.cleaning import SCRAPED_FIELDS, clean_extracted
from jetsieve.operators.extraction import First, Selector, Text, extract_records
from jetsieve.operators.review_pages import (
    PAGES_PER_AIRLINE,
    SHOWING_KEY,
    compute_crawl_yield,
    extract_reviews,
    build_page_manifest,
)
from jetsieve.sources.csv_files import read_csv, write_csv
from jetsieve.sources.tables import read_table
from jetsieve.sources.versions import new_version


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_pages", spread=True).select(
        "page_id", "airline", "html"
    )


def page_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_pages: int = PAGES_PER_AIRLINE,
) -> DataFrame:
    """List every expected page with its fetch status, and write the missing ones so the crawl can resume."""
    airlines = read_table(spark, data_dir, "airlines")
    pages = read_table(spark, data_dir, "review_pages")
    with new_version(spark, output_dir) as folder:
        manifest = save_table(
            build_page_manifest(airlines, pages, n_pages), f"{folder}/manifest"
        )
        missing_pages = manifest.where(F.col("fetches") == 0)
        missing_pages.select("airline", "page_no", "url").write.parquet(
            f"{folder}/to_fetch"
        )
    return manifest


def extract_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one raw record per review from the stored pages."""
    reviews = extract_reviews(
        _load_pages(spark, data_dir), ["review_id", *SCRAPED_FIELDS]
    )
    return reviews.select(*SHOWING_KEY, "review_id", "airline", *SCRAPED_FIELDS)


def extract_review_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each review's attributes and star ratings, one row per key."""
    reviews = extract_reviews(_load_pages(spark, data_dir), ["attrs"])
    return reviews.select(
        *SHOWING_KEY, F.explode("attrs").alias("attr_key", "attr_value")
    )


def extract_page_articles(
    spark: SparkSession,
    data_dir: str,
    record_tag: str = "article",
    heading_tag: str = "h1",
) -> DataFrame:
    """Extract the heading and full text of every article from generic web pages."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    records = extract_records(
        pages,
        Selector(record_tag),
        {"heading": First(Selector(heading_tag)), "body": Text()},
    )
    return records.select(
        "page_id",
        "record_pos",
        "url",
        "heading",
        trim_chars(F.col("body")).alias("body"),
    )


def crawl_yield_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages containing reviews, distinct reviews and complete reviews per airline."""
    reviews = extract_reviews(
        _load_pages(spark, data_dir), ["review_id", *SCRAPED_FIELDS]
    )
    return compute_crawl_yield(
        read_table(spark, data_dir, "airlines"),
        read_table(spark, data_dir, "review_pages"),
        reviews,
    )


def review_etl_pages_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export cleaned reviews from the stored pages to CSV, and return the export read back from storage.

    Incomplete reviews are dropped, and those that fail type conversion are quarantined. Each page is parsed once.
    """
    extracted = materialize(extract_reviews(_load_pages(spark, data_dir)), "extracted")
    with new_version(spark, output_dir) as folder:
        reviews = clean_extracted(extracted).quarantine(folder)
        export_df = reviews.select(
            *SHOWING_KEY, "rating", "header", "content", "airline", "recommended"
        )
        write_csv(export_df, f"{folder}/reviews")
    return read_csv(spark, f"{folder}/reviews", dict(export_df.dtypes))
