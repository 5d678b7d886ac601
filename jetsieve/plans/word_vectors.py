"""Jobs that apply pretrained word vectors to the review corpus."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.bounded import cached
from jetsieve.core.scratch import materialize, save_table
from jetsieve.operators.normalization import BODY_CONFIG
from jetsieve.operators.themes import (
    compute_centroids,
    cluster_vectors,
    add_centroid_distances,
    repartition_deterministically,
)
from jetsieve.operators.vocabulary import make_vocabulary
from jetsieve.operators.word_embeddings import WordVectors, find_tokens_without_vector
from jetsieve.plans.corpus import (
    REVIEW_KEY,
    load_embeddings,
    load_normalized,
    load_normalizer,
    load_reviews,
    load_vector_lines,
)
from jetsieve.sources.versions import new_version, publish_table
from jetsieve.sources.word_vectors import parse_word_vectors


def _build_embedded_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_embeddings(
        spark,
        data_dir,
        make_vocabulary(load_normalized(spark, data_dir), BODY_CONFIG.token_columns),
    )


def read_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse a word vector file into a table, skipping malformed lines."""
    return publish_table(
        parse_word_vectors(load_vector_lines(spark, data_dir)), output_dir, "vectors"
    )


def embedding_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pretrained vector for each vocabulary id, defaulting to a zero vector."""
    embeddings = _build_embedded_vocabulary(spark, data_dir).select(
        "token_id", "token", "has_vector", "vector"
    )
    return publish_table(embeddings, output_dir, "embeddings")


def missing_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary tokens without a pretrained vector, with each token's share of the corpus."""
    return find_tokens_without_vector(_build_embedded_vocabulary(spark, data_dir))


def embed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each review body as the mean of its word vectors."""
    normalizer = load_normalizer(spark, data_dir)
    vectors = WordVectors(
        parse_word_vectors(
            load_vector_lines(spark, data_dir),
            only=normalizer.possible_tokens(BODY_CONFIG),
        )
    )
    normalized_df = normalizer.normalize(load_reviews(spark, data_dir), REVIEW_KEY)
    # Materialize the tokens so that each task uses one Python worker instead of one per lookup.
    tokens_df = materialize(
        normalized_df.select(*REVIEW_KEY, "content_tokens"), "tokens"
    )
    pooled_df = vectors.mean_pool(tokens_df, REVIEW_KEY, "content_tokens", "mean")
    return pooled_df.select(
        "review_id",
        F.size("content_tokens").alias("n_tokens"),
        "mean.n_found",
        "mean.vector",
    )


def cluster_review_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Cluster reviews that have tokens into ``k`` clusters by mean word vector; write the assignments and centroids."""
    features = array_to_vector(F.col("vector")).alias("features")
    vectors = embed_reviews(spark, data_dir).select("review_id", "n_tokens", features)
    with new_version(spark, output_dir) as version_dir, cached(
        repartition_deterministically(vectors, "review_id")
    ) as reviews:
        clustered_df = cluster_vectors(reviews.where(F.col("n_tokens") > 0), k)
        centroids = save_table(
            compute_centroids(clustered_df), f"{version_dir}/centres"
        )
        assignments = add_centroid_distances(clustered_df, centroids).select(
            "review_id", "cluster_no", "squared_distance"
        )
        return save_table(assignments, f"{version_dir}/themes")
