"""Jobs for shipwreck passenger data: imputation, survival analysis and profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.scratch import materialize, save_table, new_scratch_path
from jetsieve.functions.conversions import nan_to_null
from jetsieve.functions.scores import probability
from jetsieve.models.survival import (
    coefficient_table,
    fit_survival,
    build_survival_examples,
)
from jetsieve.operators import passengers
from jetsieve.operators.imputation import approximate_median
from jetsieve.operators.profiling import profile_columns
from jetsieve.sources.csv_files import (
    cast_columns,
    read_csv_as_text,
    read_csv_inferred,
    write_csv,
)
from jetsieve.sources.tables import read_table
from jetsieve.sources.versions import new_version

# Columns required by the survival report. Input files may have extra columns, and column order does not matter.
_REPORT_INPUT_TYPES = {
    "pclass": "int",
    "survived": "int",
    "sex": "string",
    "age": "double",
    "embarked": "string",
}
_TYPE_LABELS = {"bigint": "integer", "double": "double", "string": "text"}


def _load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def _export_csv(spark: SparkSession, data_dir: str) -> str:
    df = _load_passengers(spark, data_dir)
    path = new_scratch_path(spark, "passengers")
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    write_csv(
        df.withColumns({name: nan_to_null(F.col(name)) for name in double_cols}), path
    )
    return path


def prepare_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with the median and missing ports with S, and add the age group and child flag."""
    return passengers.add_passenger_features(_load_passengers(spark, data_dir)).select(
        "passenger_id",
        "pclass",
        "sex",
        "survived",
        "age",
        "age_was_missing",
        "age_bin",
        "child",
        "embarked_filled",
    )


def approx_median_age_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with an approximate median, which avoids a sort regardless of cardinality."""
    df = _load_passengers(spark, data_dir)
    imputed = passengers.impute_ages(
        df, approximate_median(df, passengers.age_or_null())
    )
    return imputed.select("passenger_id", "age_was_missing", "age", "child")


def survival_rate_by_class_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate by passenger class and sex."""
    return passengers.compute_survival_rates(_load_passengers(spark, data_dir))


def fit_survival_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression, write its coefficients and return each passenger's survival probability.

    The probability is null for passengers with an unknown class, sex or port, or without a finite age. It is null
    for all passengers unless the training data contains both outcomes.
    """
    examples = materialize(
        build_survival_examples(
            passengers.add_passenger_features(_load_passengers(spark, data_dir))
        ),
        "examples",
    )
    model = fit_survival(examples)
    with new_version(spark, output_dir) as folder:
        coefficient_table(spark, model).write.parquet(f"{folder}/coefficients")
    survival_probability = (
        probability(model.logit()) if model else F.lit(None).cast("double")
    )
    return examples.select(
        "passenger_id", "in_fit", survival_probability.alias("probability")
    )


def survival_report_from_files(
    spark: SparkSession, input_path: str, output_dir: str | None = None
) -> DataFrame:
    """Write cohort counts and survival rates from passenger CSV files, and return the counts."""
    parsed = materialize(
        cast_columns(read_csv_as_text(spark, input_path), _REPORT_INPUT_TYPES),
        "passengers",
    )
    prepared = passengers.add_passenger_features(parsed)
    with new_version(spark, output_dir) as folder:
        passengers.compute_survival_rates(prepared).write.parquet(
            f"{folder}/survival_rates"
        )
        return save_table(
            passengers.count_survivors_by_cohort(prepared), f"{folder}/cohort_counts"
        )


def survival_cohort_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count passengers and survivors by age group, sex, class and child status, in report order."""
    return survival_report_from_files(spark, _export_csv(spark, data_dir), output_dir)


def profile_passengers_from_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Read passenger CSV files with schema inference, forcing age to double, and profile each column."""
    df = read_csv_inferred(spark, input_path, overrides={"age": "double"})
    profile = profile_columns(df.toDF(*(name.title() for name in df.columns)))
    return profile.replace(_TYPE_LABELS, subset="data_type").select(
        "column_name",
        "sort_pos",
        F.col("data_type").alias("kind"),
        "n_rows",
        F.col("n_filled").alias("non_null"),
    )


def profile_passenger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the passengers through CSV, and report each column's inferred type and non-null count."""
    return profile_passengers_from_files(spark, _export_csv(spark, data_dir))
