"""Jobs that score reviews with the recurrent networks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.grouping import union_by_name
from jetsieve.functions.scores import probability, recommendation_label
from jetsieve.models.networks import ONE_FIELD, TWO_FIELD, Network
from jetsieve.models.weights import load_weights
from jetsieve.operators.cleaning import clean_extracted
from jetsieve.operators.evaluation import classification_report
from jetsieve.operators.review_pages import SHOWING_KEY, extract_reviews
from jetsieve.plans.corpus import (
    REVIEW_KEY,
    load_network,
    load_reviews,
    load_sequence_inputs,
)
from jetsieve.sources.tables import read_table


def _score_reviews(
    reviews: DataFrame,
    key: Sequence[str],
    data_dir: str,
    network: Network,
    weights_dir: str | None,
) -> DataFrame:
    network, weights = load_network(
        reviews.sparkSession, data_dir, network, weights_dir
    )
    return load_sequence_inputs(reviews.sparkSession, data_dir, network).score(
        reviews, key, network, weights
    )


def score_reviews_recurrent(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Score every review body with the two-layer network, using pretrained weights or those in ``weights_dir``."""
    scores = _score_reviews(
        load_reviews(spark, data_dir), REVIEW_KEY, data_dir, ONE_FIELD, weights_dir
    )
    return scores.select("review_id", "logit", "prediction")


def score_two_field_recurrent(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Score body and header with the two-branch network, using pretrained weights or those in ``weights_dir``."""
    scores = _score_reviews(
        load_reviews(spark, data_dir), REVIEW_KEY, data_dir, TWO_FIELD, weights_dir
    )
    return scores.select("review_id", "logit", "prediction")


def evaluate_recurrent_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both pretrained networks on all labelled reviews, returning one row per model."""
    inputs = load_sequence_inputs(spark, data_dir, ONE_FIELD, TWO_FIELD)
    reviews = load_reviews(spark, data_dir).withColumn("label", recommendation_label())
    weights_df = read_table(spark, data_dir, "model_weights")

    def evaluate_network(network: Network) -> DataFrame:
        scores = inputs.score(
            reviews, REVIEW_KEY, network, load_weights(weights_df, network)
        )
        return classification_report(scores, []).select(
            F.lit(network.name).alias("model"), "*"
        )

    return union_by_name(map(evaluate_network, [ONE_FIELD, TWO_FIELD]))


def score_pages_by_airline(
    spark: SparkSession, data_dir: str, weights_dir: str | None = None
) -> DataFrame:
    """Score the reviews on the stored pages, and compare predicted with actual recommendations per airline."""
    pages = read_table(spark, data_dir, "review_pages", spread=True).select(
        "page_id", "airline", "html"
    )
    reviews = clean_extracted(extract_reviews(pages)).rows.select(
        *SHOWING_KEY, "airline", "content", recommendation_label().alias("label")
    )
    scores = _score_reviews(reviews, SHOWING_KEY, data_dir, ONE_FIELD, weights_dir)
    return scores.groupBy("airline").agg(
        F.count("*").alias("reviews"),
        F.sum("label").alias("stated_yes"),
        F.sum("prediction").alias("predicted_yes"),
        F.count_if(F.col("label") == F.col("prediction")).alias("agreed"),
        F.avg(probability(F.col("logit"))).alias("mean_probability"),
    )
