"""Text normalization by dictionary filtering and lemmatization, with a lexicon table as the only language resource."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import MAX_BROADCAST_ROWS, create_local_df
from jetsieve.functions.text import basic_tokens, find_words, word_class
from jetsieve.operators.token_lookup import NO_MATCH, TokenMatches, TokenLookup


@dataclass(frozen=True)
class NormalizationConfig:
    """Text columns to normalize and their options. ``fallback`` replaces a field that has no words left."""

    fields: Sequence[str] = ("content",)
    without_digits: bool = False
    fallback: str = ""

    @property
    def token_columns(self) -> list[str]:
        return [f"{field}_tokens" for field in self.fields]

    @property
    def id_columns(self) -> list[str]:
        return (
            ["token_ids"]
            if len(self.fields) == 1
            else [f"{field}_ids" for field in self.fields]
        )


BODY_CONFIG = NormalizationConfig()
BODY_WITHOUT_DIGITS_CONFIG = NormalizationConfig(without_digits=True)
BODY_AND_HEADER_CONFIG = NormalizationConfig(
    fields=("content", "header"), fallback="flight"
)


def build_lemma_table(lexicon: DataFrame) -> DataFrame:
    """Return ``(word, lemma)`` for dictionary words that are not stop words.

    The lemma is the first one listed for the word's usual part of speech, falling back to the word itself. A single
    lookup therefore performs dictionary filtering, stop word removal and lemmatization.
    """
    pos_lemmas = F.filter(
        "lemmas",
        lambda entry: (entry["pos"] == word_class(F.col("tag")))
        & entry["lemma"].isNotNull(),
    )
    return lexicon.where(F.col("in_dictionary") & ~F.col("is_stopword")).select(
        "word", F.coalesce(F.get(pos_lemmas, 0)["lemma"], "word").alias("lemma")
    )


def _normalize_batch(matches: TokenMatches) -> pa.StructArray:
    entries = matches.values.take(matches.rows[matches.rows != NO_MATCH])
    offsets = matches.matched_offsets
    text = pc.binary_join(
        pa.ListArray.from_arrays(offsets, entries.field("lemma")), " "
    )
    tokens = pa.ListArray.from_arrays(
        entries.field("tokens").offsets.take(offsets), entries.field("tokens").values
    )
    return pa.StructArray.from_arrays(
        [text, np.diff(offsets), tokens], ["text", "n_words", "tokens"]
    )


class Normalizer:
    """Text normalizer that prepares a lexicon once for reuse across tables or streaming micro-batches.

    Lemmas are tokenized up front, so each text is scanned once for words and needs no second tokenization pass.
    """

    def __init__(
        self, lexicon: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
    ):
        self._lemmas = build_lemma_table(lexicon)
        entry = F.struct("lemma", basic_tokens(F.col("lemma")).alias("tokens"))
        self._lookup = TokenLookup(
            self._lemmas.select("word", entry), max_broadcast_rows
        )

    def normalize(
        self,
        df: DataFrame,
        key: Sequence[str],
        config: NormalizationConfig = BODY_CONFIG,
    ) -> DataFrame:
        """Replace each field with its normalized text, and add ``<field>_n_words`` and ``<field>_tokens``."""
        read_matches = self._lookup.read
        fallback = F.lit(config.fallback)

        @F.arrow_udf("text string, n_words int, tokens array<string>")
        def look_up_words(words: pa.Array) -> pa.Array:
            return _normalize_batch(read_matches(words))

        for field, token_col in zip(config.fields, config.token_columns):
            df = self._lookup.attach(
                df, key, find_words(F.col(field), config.without_digits), field
            )
            normalized = F.col(field)
            has_words = normalized["n_words"] > 0
            df = df.withColumn(field, look_up_words(field)).withColumns(
                {
                    field: F.when(has_words, normalized["text"]).otherwise(fallback),
                    f"{field}_n_words": normalized["n_words"],
                    token_col: F.when(has_words, normalized["tokens"]).otherwise(
                        basic_tokens(fallback)
                    ),
                }
            )
        return df

    def possible_tokens(self, *configs: NormalizationConfig) -> DataFrame:
        """Return every ``token`` that ``normalize`` can emit, including duplicates, without scanning any text."""
        fallbacks = create_local_df(
            self._lemmas.sparkSession, [(c.fallback,) for c in configs], "lemma string"
        )
        lemmas = self._lemmas.select("lemma").union(fallbacks)
        return lemmas.select(F.explode(basic_tokens(F.col("lemma"))).alias("token"))


def count_out_of_dictionary_words(
    df: DataFrame, field: str, lexicon: DataFrame
) -> DataFrame:
    """Return ``(word, in_lexicon, freq, n_reviews)`` for out-of-dictionary words that are not stop words.

    Each text's words are exploded twice, as is and deduplicated, which gives the document frequency without a
    second shuffle.
    """
    words = df.select(find_words(F.col(field)).alias("words"))
    counts = (
        words.select(
            F.posexplode(F.array("words", F.array_distinct("words"))).alias(
                "deduplicated", "words"
            )
        )
        .select("deduplicated", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.sum(1 - F.col("deduplicated")).alias("freq"),
            F.sum("deduplicated").alias("n_reviews"),
        )
    )
    is_known_word = F.coalesce(
        F.col("in_dictionary") | F.col("is_stopword"), F.lit(False)
    )
    return (
        counts.join(lexicon, "word", "left")
        .where(~is_known_word)
        .select(
            "word",
            F.col("in_dictionary").isNotNull().alias("in_lexicon"),
            "freq",
            "n_reviews",
        )
    )
