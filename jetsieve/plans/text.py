"""Jobs that normalise and tokenise review text, build vocabularies, and encode and batch token id sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.grouping import group_by_with_total
from jetsieve.core.scratch import materialize, new_scratch_path
from jetsieve.functions import text
from jetsieve.functions.scores import recommendation_label
from jetsieve.operators.cleaning import clean_reviews
from jetsieve.operators.normalization import (
    BODY_CONFIG,
    BODY_AND_HEADER_CONFIG,
    BODY_WITHOUT_DIGITS_CONFIG,
    NormalizationConfig,
    count_out_of_dictionary_words,
)
from jetsieve.operators.splits import DEFAULT_SEEDS, SplitSeeds, split_name
from jetsieve.operators.vocabulary import (
    UNKNOWN_ID,
    decode,
    encode,
    find_frequent_tokens,
    make_vocabulary,
    pad_in_batches,
)
from jetsieve.plans.corpus import (
    REVIEW_KEY,
    TOKENIZED_COLUMNS,
    Corpus,
    load_normalized,
    load_normalizer,
    load_reviews,
)
from jetsieve.sources.csv_files import read_csv, write_csv
from jetsieve.sources.tables import read_table
from jetsieve.sources.versions import (
    has_version,
    latest_version,
    new_version,
    publish_table,
    read_published_table,
)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _load_normalized_bodies(
    spark: SparkSession, data_dir: str, recipe: NormalizationConfig
) -> DataFrame:
    return load_normalized(spark, data_dir, recipe).select(
        "review_id",
        F.col("content").alias("text"),
        F.col("content_n_words").alias("n_words"),
    )


def normalize_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each review body to lemmatised dictionary words, removing markup and stop words."""
    return _load_normalized_bodies(spark, data_dir, BODY_CONFIG)


def normalize_review_text_no_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the review bodies after stripping digits, so that words attached to numbers are kept."""
    return _load_normalized_bodies(spark, data_dir, BODY_WITHOUT_DIGITS_CONFIG)


def basic_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw bodies into lower-case word and punctuation tokens, without dictionary filtering."""
    tokens = load_reviews(spark, data_dir).select(
        "review_id", text.basic_tokens(F.col("content")).alias("tokens")
    )
    return tokens.withColumn("n_tokens", F.size("tokens"))


def words_lost_to_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that the dictionary filter removes from the bodies, to identify gaps in the lexicon."""
    return count_out_of_dictionary_words(
        load_reviews(spark, data_dir), "content", read_table(spark, data_dir, "lexicon")
    )


def build_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vocabulary of the normalised bodies, with token ids assigned by frequency."""
    return publish_table(
        make_vocabulary(load_normalized(spark, data_dir), BODY_CONFIG.token_columns),
        output_dir,
        "vocabulary",
    )


def build_raw_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the frequency-ranked vocabulary of the raw bodies and headers; its size grows with the corpus."""
    token_columns = [
        text.basic_tokens(F.col(field)) for field in BODY_AND_HEADER_CONFIG.fields
    ]
    return publish_table(
        make_vocabulary(load_reviews(spark, data_dir), token_columns),
        output_dir,
        "vocabulary",
    )


def _write_tokenized(corpus: Corpus, output_dir: str | None) -> DataFrame:
    encoded = materialize(corpus.encoded(), "encoded")
    with new_version(encoded.sparkSession, output_dir) as version_dir:
        corpus.vocabulary.write.parquet(f"{version_dir}/vocabulary")
        write_csv(encoded, f"{version_dir}/reviews")
    return encoded


def tokenize_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the normalised bodies and their token ids as CSV, together with their vocabulary."""
    return _write_tokenized(Corpus.load(spark, data_dir, BODY_CONFIG), output_dir)


def tokenize_reviews_two_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the normalised bodies and headers and their token ids as CSV, with a shared vocabulary."""
    return _write_tokenized(
        Corpus.load(spark, data_dir, BODY_AND_HEADER_CONFIG), output_dir
    )


def _reload_tokenized(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    recipe: NormalizationConfig,
) -> DataFrame:
    """Read the tokenised reviews, decode each text field from its token ids and add a ``label`` column."""
    root = output_dir or new_scratch_path(spark, "tokenized")
    if not has_version(spark, root):
        _write_tokenized(Corpus.load(spark, data_dir, recipe), root)
    column_types = TOKENIZED_COLUMNS | dict.fromkeys(recipe.id_columns, "array<bigint>")
    tokenized = read_csv(spark, f"{latest_version(spark, root)}/reviews", column_types)
    vocabulary = make_vocabulary(
        tokenized, [text.basic_tokens(F.col(field)) for field in recipe.fields]
    )
    decoded = decode(
        tokenized, REVIEW_KEY, vocabulary, dict(zip(recipe.id_columns, recipe.fields))
    )
    return decoded.withColumn("label", recommendation_label())


def reload_tokenized_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload reviews using only the tokenised CSV: parse its id lists, rebuild the vocabulary and decode the ids.

    Reads the CSV that ``tokenize_reviews`` writes to ``output_dir``, creating it first if no complete version exists.
    """
    reloaded = _reload_tokenized(spark, data_dir, output_dir, BODY_CONFIG)
    return reloaded.select(
        "review_id", "token_ids", F.col("content").alias("decoded"), "label"
    )


def reload_tokenized_two_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the CSV written by ``tokenize_reviews_two_fields``, rebuilding the vocabulary from both fields."""
    reloaded = _reload_tokenized(spark, data_dir, output_dir, BODY_AND_HEADER_CONFIG)
    return reloaded.select(
        "review_id", "content_ids", "header_ids", "content", "header", "label"
    )


def encode_new_reviews(
    spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None
) -> DataFrame:
    """Encode the clean scrapes with a saved vocabulary and count their out-of-vocabulary tokens.

    Reads the vocabulary from ``vocabulary_dir``, creating it first with ``build_vocabulary`` if none exists.
    """
    root = vocabulary_dir or new_scratch_path(spark, "vocabulary")
    if not has_version(spark, root):
        build_vocabulary(spark, data_dir, root)
    key_columns = ["review_id", "scraped_at"]
    scrapes = (
        clean_reviews(read_table(spark, data_dir, "raw_reviews"))
        .rows.select(*key_columns, "content")
        .distinct()
    )
    normalized = load_normalizer(spark, data_dir).normalize(scrapes, key_columns)
    encoded = encode(
        normalized,
        key_columns,
        read_published_table(spark, root, "vocabulary"),
        {"content_tokens": "token_ids"},
    )
    n_unknown = F.size("token_ids") - F.size(F.array_remove("token_ids", UNKNOWN_ID))
    return encoded.select(*key_columns, "token_ids", n_unknown.alias("n_unknown"))


def split_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seeds: SplitSeeds = DEFAULT_SEEDS,
) -> DataFrame:
    """Write a reproducible random split of the reviews into training (72%), validation (8%) and test (20%) sets."""
    reviews = read_table(spark, data_dir, "review_texts").withColumns(
        {"split_name": split_name("review_id", seeds), "label": recommendation_label()}
    )
    with new_version(spark, output_dir) as version_dir:
        reviews.write.partitionBy("split_name").parquet(f"{version_dir}/reviews")
    return reviews.select("review_id", "split_name", "label")


def pad_batches(spark: SparkSession, data_dir: str, batch_size: int = 512) -> DataFrame:
    """Batch the encoded reviews in id order, and pad body and header ids to their maximum length in each batch."""
    sequences = (
        Corpus.load(spark, data_dir, BODY_AND_HEADER_CONFIG)
        .encoded()
        .select(
            "review_id",
            "content_ids",
            F.size("content_ids").alias("content_length"),
            "header_ids",
            F.size("header_ids").alias("header_length"),
            recommendation_label().alias("label"),
        )
    )
    padded = pad_in_batches(
        sequences, "review_id", ["content_ids", "header_ids"], batch_size
    )
    return padded.select("review_id", "batch_no", *sequences.columns[1:])


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens that make up at least 0.1% of the raw bodies, without counting the whole vocabulary."""
    return find_frequent_tokens(
        load_reviews(spark, data_dir), text.basic_tokens(F.col("content"))
    )


def approx_sequence_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of encoded body length, per airline and overall (null airline), for batch sizing."""
    lengths = load_normalized(spark, data_dir).select(
        "airline", F.size("content_tokens").alias("length")
    )
    quantiles = F.percentile_approx("length", list(_QUANTILES.values()))
    return group_by_with_total(lengths, "airline").agg(
        F.count("length").alias("n"),
        F.max("length").alias("max_length"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
