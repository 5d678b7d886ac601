"""Language resources as plain files: word lists with one word per line, and a ``word,tag,lemma`` CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.core.grouping import union_by_name
from jetsieve.functions.strings import trim_chars
from jetsieve.functions.text import word_class
from jetsieve.sources.csv_files import read_csv_as_text


def read_lexicon(
    spark: SparkSession,
    dictionary_path: str,
    stopwords_path: str,
    grammar_path: str | None = None,
) -> DataFrame:
    """Merge the files into one row per word. If a word has several grammar rows, keep the minimum ``(tag, lemma)``."""

    def read_word_list(path: str, flag_column: str) -> DataFrame:
        return spark.read.text(path).select(
            trim_chars(F.col("value")).alias("word"), F.lit(True).alias(flag_column)
        )

    grammar = create_local_df(spark, [], "word string, tag string, lemma string")
    if grammar_path:
        grammar = read_csv_as_text(spark, grammar_path)
    source_dfs = [
        read_word_list(dictionary_path, "in_dictionary"),
        read_word_list(stopwords_path, "is_stopword"),
        grammar.select("word", F.struct("tag", "lemma").alias("grammar")),
    ]
    lemma = F.struct(
        word_class(F.col("grammar.tag")).alias("pos"),
        F.col("grammar.lemma").alias("lemma"),
    )
    return (
        union_by_name(source_dfs)
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("in_dictionary", "is_stopword", "grammar")
            )
        )
        .fillna(False)
        .select(
            "word",
            "in_dictionary",
            "is_stopword",
            "grammar.tag",
            F.array(lemma).alias("lemmas"),
        )
    )
