"""Evaluation metrics for binary classifiers, computed from rows with a 0/1 ``label`` and a ``logit``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jetsieve.core.ordering import add_running_totals
from jetsieve.functions.conversions import is_finite
from jetsieve.functions.scores import LOGIT_THRESHOLD, cross_entropy, predicted_class

# The cells of the confusion matrix, as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def filter_valid_scores(score_log: DataFrame, *columns: str) -> DataFrame:
    """Keep logged scores with a 0/1 label and a finite logit. Rows that share a ``score_id`` are duplicates."""
    valid_df = score_log.where(F.col("label").isin(0, 1) & is_finite(F.col("logit")))
    return valid_df.select(
        "score_id", *columns, F.col("label").cast("int").alias("label"), "logit"
    )


def confusion_cell_count(
    cell: str, threshold: Column | float = LOGIT_THRESHOLD
) -> Column:
    """Return an aggregate expression that counts the scores in one of the ``CONFUSION_CELLS``."""
    label, prediction = CONFUSION_CELLS[cell]
    return F.count_if(
        (F.col("label") == label)
        & (predicted_class(F.col("logit"), threshold) == prediction)
    )


def mean_log_loss() -> Column:
    """Return an aggregate expression for the unweighted mean cross-entropy."""
    return F.avg(cross_entropy(F.col("logit"), F.col("label")))


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of predictions that match their label."""
    return F.avg((predicted_class(F.col("logit")) == F.col("label")).cast("int"))


def classification_report(
    scores: DataFrame,
    group_cols: Sequence[str],
    threshold: Column | float = LOGIT_THRESHOLD,
) -> DataFrame:
    """Compute ``n``, confusion matrix counts, accuracy, precision, recall, F1 and log loss per group.

    Class 1 is positive. Ratios are null if the denominator is zero, and F1 is null if there are no true positives.
    """
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    counts = scores.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        *(
            confusion_cell_count(cell, threshold).alias(cell)
            for cell in CONFUSION_CELLS
        ),
        mean_log_loss().alias("log_loss"),
    )
    return counts.select(
        *group_cols,
        "n",
        *CONFUSION_CELLS,
        F.try_divide(tp + tn, "n").alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        _f1().alias("f1"),
        "log_loss",
    )


def _f1() -> Column:
    tp = F.col("tp")
    return F.when(tp > 0, 2 * tp / (2 * tp + F.col("fp") + F.col("fn")))


def unpivot_confusion_matrix(report: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot a classification report into four ``(label, prediction, n)`` rows per group, including zero counts."""
    cells = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(prediction).alias("prediction"),
            F.col(cell).alias("n"),
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    ]
    return report.select(*group_cols, F.inline(F.array(*cells)))


def learning_curves(
    scores: DataFrame, group_cols: Sequence[str], epoch_col: str
) -> DataFrame:
    """Compute loss and accuracy per group and epoch. ``is_best`` marks the earliest epoch with the lowest loss."""
    curves = scores.groupBy(*group_cols, epoch_col).agg(
        F.count("*").alias("n"),
        mean_log_loss().alias("log_loss"),
        accuracy().alias("accuracy"),
    )
    loss_window = Window.partitionBy(*group_cols).orderBy("log_loss", epoch_col)
    return curves.withColumn("is_best", F.row_number().over(loss_window) == 1)


def find_best_thresholds(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the logit threshold that maximises F1 per group, with its counts. Ties go to the lowest threshold.

    Every distinct logit is evaluated, using running totals over a single distributed sort.
    """
    histogram = scores.groupBy(*group_cols, F.col("logit").alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("yes"),
        F.count_if(F.col("label") == 0).alias("no"),
    )
    candidates = add_running_totals(
        histogram, group_cols, "threshold", ["yes", "no"]
    ).withColumns(
        {
            "tp": F.col("yes_total") - F.col("yes_so_far"),
            "fp": F.col("no_total") - F.col("no_so_far"),
            "fn": F.col("yes_so_far"),
        }
    )
    best = F.min_by(
        F.struct("threshold", "tp", "fp", "fn", "f1"),
        F.struct(-F.col("f1"), "threshold"),
    )
    scored = candidates.withColumn("f1", F.coalesce(_f1(), F.lit(0.0)))
    return (
        scored.groupBy(*group_cols)
        .agg(best.alias("best"))
        .select(*group_cols, "best.*")
    )


def count_errors_by_attribute(
    scores: DataFrame, group_cols: Sequence[str], reviews: DataFrame, attribute: str
) -> DataFrame:
    """Count misclassifications per group and review attribute. The attribute is null for unmatched reviews.

    Scores are pre-aggregated per review, so a hot or null ``review_id`` cannot skew the join.
    """
    metrics = {
        "n": F.count("*"),
        "false_yes": confusion_cell_count("fp"),
        "false_no": confusion_cell_count("fn"),
    }
    per_review = scores.groupBy(*group_cols, "review_id").agg(
        *(value.alias(name) for name, value in metrics.items())
    )
    return (
        per_review.join(reviews.select("review_id", attribute), "review_id", "left")
        .groupBy(*group_cols, attribute)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("error_rate", (F.col("false_yes") + F.col("false_no")) / F.col("n"))
    )
