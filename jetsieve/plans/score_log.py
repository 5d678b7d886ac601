"""Jobs that evaluate the scores logged by earlier training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.operators import evaluation
from jetsieve.sources.tables import read_table

_RUN_KEY = ["run_name"]


def _load_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return evaluation.filter_valid_scores(
        read_table(spark, data_dir, "score_log"), *_RUN_KEY, *columns
    ).distinct()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by true and predicted class."""
    return evaluation.unpivot_confusion_matrix(
        evaluation.classification_report(_load_scores(spark, data_dir), _RUN_KEY),
        _RUN_KEY,
    )


def binary_metrics(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (0, 0.5)
) -> DataFrame:
    """Compute each run's accuracy, precision, recall and F1 at several logit thresholds, in one scan."""
    threshold_strings = F.lit([str(threshold) for threshold in thresholds])
    scores = _load_scores(spark, data_dir).withColumn(
        "threshold", F.explode(threshold_strings)
    )
    report = evaluation.classification_report(
        scores, [*_RUN_KEY, "threshold"], F.col("threshold").cast("double")
    )
    return report.drop("log_loss")


def loss_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and accuracy per run and epoch, and flag each run's lowest-loss epoch."""
    return evaluation.learning_curves(
        _load_scores(spark, data_dir, "epoch_no"), _RUN_KEY, "epoch_no"
    )


def classifier_errors_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count misclassified recommendations per run and airline."""
    reviews = read_table(spark, data_dir, "review_texts")
    return evaluation.count_errors_by_attribute(
        _load_scores(spark, data_dir, "review_id"), _RUN_KEY, reviews, "airline"
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the logit threshold that maximises F1 for each run."""
    return evaluation.find_best_thresholds(_load_scores(spark, data_dir), _RUN_KEY)
