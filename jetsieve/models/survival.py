"""Logistic regression that predicts survival from the prepared passenger table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.functions.conversions import is_finite
from jetsieve.models.logistic import Regression, fit_regression

# Tight enough for the coefficients to converge, not just the loss.
_TOLERANCE = 1e-20


def _inputs() -> dict[str, Column]:
    """Return the unscaled features by name. The baseline is an adult male in first class who embarked at S."""
    return {
        "age": F.col("age"),
        "child": F.col("child"),
        "female": F.col("sex") == "female",
        "class_2": F.col("pclass") == 2,
        "class_3": F.col("pclass") == 3,
        "embarked_c": F.col("embarked_filled") == "C",
        "embarked_q": F.col("embarked_filled") == "Q",
    }


def build_survival_examples(passengers: DataFrame) -> DataFrame:
    """Return ``features``, ``label`` and ``in_fit`` per passenger. Missing or invalid inputs give null ``features``."""
    has_valid_inputs = (
        is_finite(F.col("age"))
        & F.col("pclass").isin(1, 2, 3)
        & F.col("sex").isin("male", "female")
        & F.col("embarked_filled").isin("S", "C", "Q")
    )
    features = F.when(
        has_valid_inputs,
        F.array(*(value.cast("double") for value in _inputs().values())),
    )
    in_fit = (has_valid_inputs & F.col("survived").isin(0, 1)).eqNullSafe(True)
    return passengers.select(
        "passenger_id",
        in_fit.alias("in_fit"),
        features.alias("features"),
        F.col("survived").alias("label"),
    )


def fit_survival(examples: DataFrame) -> Regression | None:
    """Fit on the ``in_fit`` examples with a ridge penalty of 1. Return None unless both classes are present."""
    train_df = examples.where("in_fit").withColumnRenamed("in_fit", "is_train")
    if train_df.select("label").distinct().count() < 2:
        return None
    return fit_regression(train_df, len(_inputs()), ridge=1.0, tolerance=_TOLERANCE)[
        -1
    ].model


def coefficient_table(spark: SparkSession, model: Regression | None) -> DataFrame:
    """Return ``(term, coefficient)`` rows for the intercept and each feature, or no rows if ``model`` is None."""
    rows = (
        [("intercept", model.intercept), *zip(_inputs(), model.weights)]
        if model
        else []
    )
    return create_local_df(spark, rows, "term string, coefficient double")
