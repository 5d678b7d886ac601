"""Feature engineering and survival reports for passenger data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.functions.columns import bin_label, bin_labels, indicator
from jetsieve.functions.conversions import nan_to_null
from jetsieve.operators.cohorts import cohort_counts, cohort_rate, apply_report_layout
from jetsieve.operators.imputation import exact_median

AGE_BIN_EDGES = range(0, 91, 10)
ADULT_AGE = 16
DEFAULT_PORT = "S"

# Categories in the survival report, in display order. The oldest age bin is excluded.
REPORT_CATEGORIES = {
    "age_bin": bin_labels(AGE_BIN_EDGES)[:-1],
    "sex": ["male", "female"],
    "pclass": ["1", "2", "3"],
    "child": ["1", "0"],
}


def age_or_null() -> Column:
    """Return ``age`` with NaN converted to null, since NaN would sort as the largest value in a median."""
    return nan_to_null(F.col("age"))


def impute_ages(passengers: DataFrame, fill_value: float | None) -> DataFrame:
    """Replace null or NaN ages with ``fill_value``, and add ``age_was_missing`` and ``child``."""
    imputed_age = F.coalesce(age_or_null(), F.lit(fill_value))
    return passengers.withColumns(
        {
            "age_was_missing": age_or_null().isNull(),
            "age": imputed_age,
            "child": indicator(imputed_age < ADULT_AGE),
        }
    )


def add_passenger_features(passengers: DataFrame) -> DataFrame:
    """Impute missing ages with the exact median, then add ``age_bin`` and ``embarked_filled``."""
    return impute_ages(passengers, exact_median(passengers, age_or_null())).withColumns(
        {
            "age_bin": bin_label(F.col("age"), AGE_BIN_EDGES),
            "embarked_filled": F.coalesce("embarked", F.lit(DEFAULT_PORT)),
        }
    )


def count_survivors_by_cohort(features_df: DataFrame) -> DataFrame:
    """Count passengers and survivors for each report category."""
    counts = cohort_counts(
        features_df,
        {name: F.col(name) for name in REPORT_CATEGORIES},
        F.col("survived") == 1,
    )
    return apply_report_layout(counts, REPORT_CATEGORIES).withColumnRenamed(
        "positive", "survivors"
    )


def compute_survival_rates(passengers: DataFrame) -> DataFrame:
    """Compute the survival rate by passenger class and sex."""
    return cohort_rate(passengers, ["pclass", "sex"], "survived", "survival_rate")
