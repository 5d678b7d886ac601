"""Pipeline from raw documents to packed training sequences: filter, deduplicate documents and substrings, mix, pack.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. See the operators' docstrings for how edge-case rows and empty tables are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.scratch import materialize, releasing_shuffles
from jetsieve.llm import mixing, quality, queries, simhash, substrings
from jetsieve.llm.rows import apply_preserving_columns


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labels in ``sf_dir``. Keep all if there are no labels."""
    return quality.filter_by_min_quality(
        docs, queries.fit_quality_model(spark, sf_dir), queries.MIN_QUALITY_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster. Documents with no words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and update ``n_chars``. Drop documents that lose all their words."""

    def deduplicate_text(df: DataFrame) -> DataFrame:
        deduped = substrings.remove_duplicate_substrings(df, queries.MIN_REPEAT_WORDS)
        is_unchanged = F.col("n_removed") == 0
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        return deduped.where(
            is_unchanged | (F.col("n_removed") < F.col("n_words"))
        ).withColumn("n_chars", n_chars)

    return apply_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], deduplicate_text
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to weight each source by the root of its size, then shuffle. Upsampled copies keep their ID."""
    weight = mixing.tempered_weights(queries.SOURCE_SIZE_EXPONENT)
    return apply_preserving_columns(
        docs, ["doc_id", "text", "source"], lambda df: mixing.mix_sources(df, weight)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows into one row per chunk, with its IDs. ``copy_no`` distinguishes document copies."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialize(result, name)
    return docs
