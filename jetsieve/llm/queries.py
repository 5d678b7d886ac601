"""Jobs that run the corpus operators on a directory of tables, using production settings and the full dataset.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``conversations``
(conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding, label). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.llm import (
    alignment,
    chat,
    embedding_dedup,
    language,
    mixing,
    packing,
    quality,
    simhash,
    substrings,
    token_counts,
    top_k,
)
from jetsieve.llm.byte_bpe import ByteBpe
from jetsieve.llm.piece_bpe import PieceBpe
from jetsieve.sources.tables import table_path

MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_REPEAT_WORDS = 13
SOURCE_SIZE_EXPONENT = 0.5
SEQUENCE_TOKENS = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% of documents held out from all model training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return quality.train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the byte-level tokenizer and add ``ids_crc32``, the checksum of each segment's token ids."""
    tokenizer = ByteBpe(_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"))
    return packing.pack_documents(
        docs, tokenizer, SEQUENCE_TOKENS, end_id=0
    ).withColumn("ids_crc32", F.crc32("ids"))


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's pre-tokens, and its tokens under a unigram model over 32,000 SentencePiece pieces."""
    model = token_counts.UnigramModel.from_sentencepiece(
        _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return counts.select("doc_id", "n_pretokens", "n_tokens")


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping those that are a duplicate or a prefix of another."""
    return chat.format_chats(read_corpus_table(spark, data_dir, "conversations"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector whose id is divisible by 100, find the top 10 other vectors by integer inner product."""
    vectors = top_k.quantize(
        read_corpus_table(spark, data_dir, "embeddings"), scale=1024
    )
    return top_k.search(
        top_k.build_index(vectors), vectors.where(F.col("vec_id") % 100 == 0), k=10
    )


def pack_corpus(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each segment's position and token id checksum."""
    segments = pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy_no",
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a classifier trained without the held-out labels."""
    scored = quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        fit_quality_model(spark, data_dir),
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using profiles fitted on all documents outside the held-out set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_profiles(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to its original size and shuffle it, weighting each source by the square root of its size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(SOURCE_SIZE_EXPONENT))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document, and return word counts and a digest of the remaining words."""
    cleaned = substrings.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93, and keep the minimum id of each connected component."""
    return embedding_dedup.group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def align_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and return frequency statistics for its links."""
    byte_bpe = ByteBpe(
        _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), plain_specials=True
    )
    piece_bpe = PieceBpe(_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model"))
    aligned = alignment.align_tokenizers(
        read_corpus_table(spark, data_dir, "documents"), byte_bpe, piece_bpe
    ).documents
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    n_links = F.col("n_groups").alias("n_links")
    return aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", n_links, "n_best", "count_sum", digest
    )
