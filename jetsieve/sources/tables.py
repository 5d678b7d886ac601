"""Input table schemas and I/O. Each table is a Parquet file or directory at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jetsieve.core.filesystem import count_files, get_size_in_bytes

SCHEMAS = {
    "airlines": "airline string, url string",
    "review_pages": "page_id bigint, url string, airline string, fetched_at timestamp_ntz, html string",
    "pages": "page_id bigint, url string, html string",
    "raw_reviews": (
        "review_id bigint, scraped_at timestamp_ntz, airline string, rating string, header string, "
        "author string, published string, place string, content string, attrs map<string,string>"
    ),
    "review_files": "file_id bigint, body string",
    "review_texts": (
        "review_id bigint, rating int, header string, content string, airline string, recommended string"
    ),
    "lexicon": (
        "word string, in_dictionary boolean, is_stopword boolean, tag string, "
        "lemmas array<struct<pos:string,lemma:string>>"
    ),
    "vector_lines": "line_no bigint, line string",
    "model_weights": "tensor string, shape array<int>, weights array<float>",
    "score_log": (
        "score_id bigint, run_name string, epoch_no int, review_id bigint, label double, logit double, "
        "scored_at timestamp_ntz"
    ),
    "friend_lines": "line_no bigint, line string, loaded_on date",
    "point_lines": "line_no bigint, line string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "passengers": (
        "passenger_id bigint, pclass int, survived int, full_name string, sex string, age double, "
        "fare double, cabin string, embarked string"
    ),
}

_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` before expensive per-row work: a table too small to provide one Parquet row group per core
    is then repartitioned across all cores. Larger tables are not repartitioned.
    """
    path = table_path(data_dir, table_name)
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    if (
        spread
        and count_files(spark, path) < n_cores
        and get_size_in_bytes(spark, path) < n_cores * _ROW_GROUP_BYTES
    ):
        return df.repartition(n_cores)
    return df


def write_table(
    df: DataFrame, data_dir: str, table_name: str, append: bool = False
) -> DataFrame:
    """Create or append to an input table, and return the full table."""
    conformed_df = df.to(StructType.fromDDL(SCHEMAS[table_name]))
    conformed_df.write.parquet(
        table_path(data_dir, table_name), mode="append" if append else "errorifexists"
    )
    return read_table(df.sparkSession, data_dir, table_name)
