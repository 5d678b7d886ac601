"""Ingestion jobs that load raw files into the data directory as input tables for all other jobs.

Friend lists are appended in batches. Exports and tokenised reviews are not input tables, so they are written to a
versioned output directory. All other imports fail if the target table already exists.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.filesystem import exists
from jetsieve.core.ordering import add_row_numbers
from jetsieve.core.scratch import save_table
from jetsieve.functions.text import basic_tokens
from jetsieve.operators.review_pages import parse_page_urls
from jetsieve.operators.vocabulary import make_vocabulary
from jetsieve.sources.csv_files import cast_columns, read_csv_as_text
from jetsieve.sources.lexicon_files import read_lexicon
from jetsieve.sources.review_exports import (
    NULL_MARKERS,
    REVIEW_COLUMNS,
    read_export_file,
)
from jetsieve.sources.saved_pages import read_saved_pages
from jetsieve.sources.tables import read_table, table_path, write_table
from jetsieve.sources.text_lines import read_numbered_lines
from jetsieve.sources.tokenized_files import LAYOUTS, detect_layout, read_tokenized
from jetsieve.sources.versions import new_version


def import_friend_lists(
    spark: SparkSession, input_path: str, data_dir: str, loaded_on: str
) -> DataFrame:
    """Append friend list files to ``friend_lines`` as the batch for the ISO date ``loaded_on``, e.g. 2024-03-25."""
    last_line_no = 0
    if exists(spark, table_path(data_dir, "friend_lines")):
        last_line_no = (
            read_table(spark, data_dir, "friend_lines").agg(F.max("line_no")).first()[0]
            or 0
        )
    batch_df = read_numbered_lines(spark, input_path).withColumns(
        {
            "line_no": F.col("line_no") + last_line_no,
            "loaded_on": F.lit(date.fromisoformat(loaded_on)),
        }
    )
    return write_table(batch_df, data_dir, "friend_lines", append=True)


def import_points(spark: SparkSession, input_path: str, data_dir: str) -> DataFrame:
    """Create ``point_lines`` from text files of comma-separated coordinates."""
    return write_table(read_numbered_lines(spark, input_path), data_dir, "point_lines")


def import_word_vectors(
    spark: SparkSession, input_path: str, data_dir: str
) -> DataFrame:
    """Create ``vector_lines`` from text files of pretrained word vectors."""
    return write_table(read_numbered_lines(spark, input_path), data_dir, "vector_lines")


def import_review_texts(
    spark: SparkSession, input_path: str, data_dir: str
) -> DataFrame:
    """Create ``review_texts`` from CSV files with a header row, such as the output of ``review_etl_pages_to_csv``.

    Ids are assigned by sorting on column values, so the same reviews always get the same ids and splits.
    """
    reviews = cast_columns(
        read_csv_as_text(spark, input_path, NULL_MARKERS), REVIEW_COLUMNS
    )
    # A unique tiebreaker lets the sort distribute duplicate rows across tasks, avoiding skew.
    with_tiebreaker = reviews.withColumn("copy", F.monotonically_increasing_id())
    numbered = add_row_numbers(
        with_tiebreaker, ["content", *REVIEW_COLUMNS, "copy"], "review_id"
    )
    return write_table(numbered, data_dir, "review_texts")


def import_lexicon(
    spark: SparkSession,
    dictionary_path: str,
    stopwords_path: str,
    data_dir: str,
    grammar_path: str | None = None,
) -> DataFrame:
    """Create ``lexicon`` from a dictionary, a stopword list and an optional CSV file of tags and lemmas."""
    return write_table(
        read_lexicon(spark, dictionary_path, stopwords_path, grammar_path),
        data_dir,
        "lexicon",
    )


def import_pages_from_files(
    spark: SparkSession, input_path: str, data_dir: str
) -> DataFrame:
    """Make ``review_pages`` and ``airlines`` from a folder of saved HTML files and its list ``fetches.jsonl``.

    Returns the pages with their ``page_no`` and ``airline_url``. An airline is listed with the least of its addresses.
    """
    pages = parse_page_urls(
        write_table(read_saved_pages(spark, input_path), data_dir, "review_pages")
    )
    write_table(
        pages.groupBy("airline").agg(F.min("airline_url").alias("url")),
        data_dir,
        "airlines",
    )
    return pages


def import_export_from_file(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load one exported review CSV file of any size, and write its typed ``reviews``, numbered in file order.

    The file is read in parallel splits. Malformed records are written to ``quarantine`` with their record numbers.
    """
    with new_version(spark, output_dir) as folder:
        return save_table(
            read_export_file(spark, input_path).quarantine(folder), f"{folder}/reviews"
        )


def import_tokenized_from_files(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load tokenised review CSV files of either layout, and write the typed ``reviews`` and their ``vocabulary``.

    The vocabulary is rebuilt from the stored texts, which are not normalised again, so no lexicon is needed.
    """
    layout = detect_layout(spark, input_path)
    with new_version(spark, output_dir) as folder:
        reviews = save_table(
            read_tokenized(spark, input_path, layout), f"{folder}/reviews"
        )
        token_cols = [basic_tokens(F.col(field)) for field in LAYOUTS[layout]]
        vocabulary = save_table(
            make_vocabulary(reviews, token_cols), f"{folder}/vocabulary"
        )
    vocabulary_size = F.lit(vocabulary.count()).cast("bigint")
    return reviews.select(
        F.lit(layout).alias("layout"), "*", vocabulary_size.alias("vocabulary_size")
    )
