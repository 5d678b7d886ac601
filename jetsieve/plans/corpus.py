"""Shared loading and preprocessing steps for the review text jobs."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from jetsieve.core.scratch import materialize
from jetsieve.models.networks import Network, Weights
from jetsieve.models.recipes import load_recipe
from jetsieve.models.recurrent import SequenceInputs
from jetsieve.models.weights import load_weights
from jetsieve.operators.normalization import (
    BODY_CONFIG,
    Normalizer,
    NormalizationConfig,
)
from jetsieve.operators.vocabulary import encode, make_vocabulary
from jetsieve.operators.word_embeddings import embed_vocabulary
from jetsieve.sources.tables import read_table
from jetsieve.sources.versions import latest_version
from jetsieve.sources.word_vectors import parse_word_vectors

REVIEW_KEY = ("review_id",)

# Schema of a tokenised review, excluding the token id columns.
TOKENIZED_COLUMNS = {
    "review_id": "bigint",
    "header": "string",
    "content": "string",
    "rating": "int",
    "recommended": "string",
}


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_texts", spread=True)


def load_normalizer(spark: SparkSession, data_dir: str) -> Normalizer:
    return Normalizer(read_table(spark, data_dir, "lexicon"))


def load_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vector_lines", spread=True)


def load_sequence_inputs(
    spark: SparkSession, data_dir: str, *networks: Network
) -> SequenceInputs:
    """Load the lexicon and the subset of word vectors that the networks may need."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return SequenceInputs.from_tables(
        lexicon, load_vector_lines(spark, data_dir), *networks
    )


def load_network(
    spark: SparkSession, data_dir: str, network: Network, weights_dir: str | None
) -> tuple[Network, Weights]:
    """Return the network and its weights.

    If ``weights_dir`` is set, use the latest weights and normalisation config saved there by training.
    Otherwise, read the weights from the ``model_weights`` table.
    """
    if not weights_dir:
        return network, load_weights(
            read_table(spark, data_dir, "model_weights"), network
        )
    folder = latest_version(spark, weights_dir)
    network = replace(network, recipe=load_recipe(spark, folder))
    return network, load_weights(spark.read.parquet(f"{folder}/weights"), network)


def load_normalized(
    spark: SparkSession, data_dir: str, recipe: NormalizationConfig = BODY_CONFIG
) -> DataFrame:
    """Load normalised reviews for a single pass. Use ``Corpus`` to materialise them for reuse."""
    return load_normalizer(spark, data_dir).normalize(
        load_reviews(spark, data_dir), REVIEW_KEY, recipe
    )


def load_embeddings(
    spark: SparkSession, data_dir: str, vocabulary: DataFrame
) -> DataFrame:
    """Return the vocabulary with its pretrained word vectors."""
    return embed_vocabulary(
        vocabulary,
        parse_word_vectors(load_vector_lines(spark, data_dir), only=vocabulary),
    )


class Corpus(NamedTuple):
    """Normalised reviews, materialised for reuse, and their vocabulary."""

    recipe: NormalizationConfig
    texts: DataFrame
    vocabulary: DataFrame

    @classmethod
    def build(
        cls, reviews: DataFrame, normalizer: Normalizer, recipe: NormalizationConfig
    ) -> "Corpus":
        normalized = normalizer.normalize(reviews, REVIEW_KEY, recipe)
        texts = materialize(
            normalized.select(*TOKENIZED_COLUMNS, *recipe.token_columns), "corpus"
        )
        return cls(recipe, texts, make_vocabulary(texts, recipe.token_columns))

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        recipe: NormalizationConfig = BODY_CONFIG,
    ) -> "Corpus":
        return cls.build(
            load_reviews(spark, data_dir), load_normalizer(spark, data_dir), recipe
        )

    def encoded(self) -> DataFrame:
        """Return the reviews with tokens replaced by token ids."""
        column_mapping = dict(zip(self.recipe.token_columns, self.recipe.id_columns))
        return encode(self.texts, REVIEW_KEY, self.vocabulary, column_mapping).drop(
            *column_mapping
        )
