"""A review classifier: logistic regression on the mean-pooled word vectors of each text field."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.scratch import materialize
from jetsieve.models.logistic import Regression, Snapshot, fit_regression
from jetsieve.models.recipes import load_recipe, save_recipe
from jetsieve.operators.normalization import Normalizer, NormalizationConfig
from jetsieve.operators.token_lookup import TokenLookup
from jetsieve.operators.vocabulary import UNKNOWN_TOKEN
from jetsieve.operators.word_embeddings import WordVectors
from jetsieve.sources.word_vectors import VECTOR_SIZE

_FEATURE_BYTES_PER_TASK = 64 * 1024 * 1024


def repartition_for_features(
    texts: DataFrame, key: Sequence[str], config: NormalizationConfig
) -> DataFrame:
    """Repartition materialised texts to bound the size of the features computed per partition.

    Spark sizes scan tasks by file size, but features are far larger than the compressed tokens.
    """
    num_partitions = math.ceil(
        texts.count() * 8 * VECTOR_SIZE * len(config.fields) / _FEATURE_BYTES_PER_TASK
    )
    if num_partitions <= 1:
        return texts
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return texts.repartition(
        max(num_partitions, parallelism), *key
    ).sortWithinPartitions(*key)


def add_pooled_features(
    texts: DataFrame,
    key: Sequence[str],
    config: NormalizationConfig,
    embeddings: DataFrame,
) -> DataFrame:
    """Add a ``features`` column to normalised texts by concatenating the mean vector of each field."""
    vectors = WordVectors(
        embeddings.where("has_vector").select(F.col("token").alias("word"), "vector")
    )
    mean_cols = [f"{field}_mean" for field in config.fields]
    for token_col, mean_col in zip(config.token_columns, mean_cols):
        texts = vectors.mean_pool(texts, key, token_col, mean_col)
    return texts.withColumn(
        "features", F.concat(*(f"{mean_col}.vector" for mean_col in mean_cols))
    ).drop(*mean_cols)


def fit_pooled(examples: DataFrame, config: NormalizationConfig) -> list[Snapshot]:
    """Fit ``label`` on the ``features`` of the train split, evaluating on the validation split after every update.

    The ridge penalty assumes logits with roughly unit variance, and its effect diminishes as the dataset grows.
    """
    n_features = VECTOR_SIZE * len(config.fields)
    split = F.col("split_name")
    train_valid_df = examples.where(split.isin("train", "valid")).withColumn(
        "is_train", split == "train"
    )
    return fit_regression(
        train_valid_df, n_features, ridge=n_features, standardize=True
    )


@dataclass(frozen=True)
class PooledClassifier:
    """The model artifacts needed for scoring, except the lexicon. ``embeddings`` holds the vocabulary and vectors."""

    recipe: NormalizationConfig
    embeddings: DataFrame
    regression: Regression

    def score(
        self, reviews: DataFrame, key: Sequence[str], normalizer: Normalizer
    ) -> DataFrame:
        """Replace the text fields with a ``logit`` column. Out-of-vocabulary tokens map to the unknown token.

        Tokens are materialised between lookups; otherwise each task would hold one Python worker per lookup.
        """
        passthrough_cols = [
            name for name in reviews.columns if name not in self.recipe.fields
        ]
        normalized = normalizer.normalize(reviews, key, self.recipe)
        texts = materialize(
            normalized.select(*passthrough_cols, *self.recipe.token_columns), "tokens"
        )
        vocab_lookup = TokenLookup(
            self.embeddings.select("token", F.col("token").alias("itself"))
        )
        for token_col in self.recipe.token_columns:
            texts = vocab_lookup.translate(
                texts, key, F.col(token_col), token_col, default=UNKNOWN_TOKEN
            )
        features = add_pooled_features(
            materialize(texts, "known-tokens"), key, self.recipe, self.embeddings
        )
        return features.select(
            *passthrough_cols, self.regression.logit().alias("logit")
        )

    def save(self, path: str) -> None:
        save_recipe(self.embeddings.sparkSession, path, self.recipe)
        self.embeddings.write.parquet(f"{path}/embeddings")
        self.regression.save(self.embeddings.sparkSession, f"{path}/regression.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PooledClassifier":
        return cls(
            load_recipe(spark, path),
            spark.read.parquet(f"{path}/embeddings"),
            Regression.load(spark, f"{path}/regression.json"),
        )
