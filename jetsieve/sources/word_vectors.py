"""Parse pretrained word vectors in text format: a word followed by its components, separated by whitespace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.functions.columns import with_optimizer_barrier
from jetsieve.functions.strings import NON_WHITESPACE_PATTERN, WHITESPACE_PATTERN
from jetsieve.functions.vectors import is_complete_vector

VECTOR_SIZE = 300


def parse_word_vectors(
    lines_df: DataFrame, size: int = VECTOR_SIZE, only: DataFrame | None = None
) -> DataFrame:
    """Parse ``(line_no, line)`` into ``(word, line_no, vector)``, keeping the last valid line for each word.

    A valid line has ``size`` components that are finite as 32-bit floats; a lone ``.`` is parsed as 0. If given,
    ``only`` restricts the result to the words in its ``token`` column, which avoids parsing the other vectors.
    """
    lines_df = lines_df.withColumn(
        "word", F.regexp_extract("line", f"{NON_WHITESPACE_PATTERN}++", 0)
    )
    if only is not None:
        lines_df = lines_df.join(
            only.select(F.col("token").alias("word")), "word", "left_semi"
        )

    vector_text = F.substr("line", F.position("word", "line") + F.length("word"))
    # For strings limited to these characters, Spark's cast accepts exactly the valid decimal numbers.
    is_numeric = ~F.col("tail").rlike(f"[^0-9.eE+\\-{WHITESPACE_PATTERN}]")
    component_strings = F.regexp_extract_all("tail", F.lit("[0-9.eE+-]++"), 0)
    components = F.transform(
        component_strings,
        lambda x: F.when(x == ".", "0").otherwise(x).try_cast("float"),
    )
    return (
        lines_df.select("word", "line_no", vector_text.alias("tail"))
        .select(
            "word",
            "line_no",
            with_optimizer_barrier(F.when(is_numeric, components)).alias("vector"),
        )
        .where(is_complete_vector(F.col("vector"), size))
        .groupBy("word")
        .agg(
            F.max("line_no").alias("line_no"),
            F.max_by("vector", "line_no").alias("vector"),
        )
    )
