"""Embed vocabularies and texts using pretrained word vectors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.arrays import to_lists, to_matrix
from jetsieve.core.bounded import MAX_BROADCAST_BYTES
from jetsieve.operators.token_lookup import NO_MATCH, TokenMatches, TokenLookup
from jetsieve.sources.word_vectors import VECTOR_SIZE

_TOKENS_PER_SUM = 256
# A mean vector is much larger than its input tokens, so batches are processed in slices to limit the output size.
_TEXTS_PER_SLICE = 1024


class WordVectors(TokenLookup):
    """A lookup from words to float vectors of a fixed ``size``. Out-of-vocabulary tokens count as zero vectors."""

    def __init__(
        self,
        vectors: DataFrame,
        size: int = VECTOR_SIZE,
        max_broadcast: int | None = None,
    ):
        default_max_broadcast = MAX_BROADCAST_BYTES // (4 * size)
        self.table = vectors.select("word", "vector")
        self.size = size
        super().__init__(
            self.table,
            default_max_broadcast if max_broadcast is None else max_broadcast,
        )

    def mean_pool(
        self, texts: DataFrame, key: Sequence[str], token_col: str, output_col: str
    ) -> DataFrame:
        """Add the struct ``output_col`` with ``n_found`` (matched token count) and ``vector`` (mean of all tokens)."""
        read, size = self.read, self.size

        @F.arrow_udf("n_found int, vector array<double>")
        def mean_vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _TEXTS_PER_SLICE):
                    yield _mean_pool_batch(
                        read(batch.slice(start, _TEXTS_PER_SLICE)), size
                    )

        return self.attach(texts, key, F.col(token_col), output_col).withColumn(
            output_col, mean_vector(output_col)
        )


def _mean_pool_batch(matches: TokenMatches, size: int) -> pa.StructArray:
    matrix = to_matrix(matches.values, size)
    rows = matches.rows[matches.rows != NO_MATCH]
    offsets = matches.matched_offsets
    sums = np.zeros((len(offsets) - 1, size))
    text_ids = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    for start in range(0, len(rows), _TOKENS_PER_SUM):
        # Compute a segmented sum by multiplying the text-token indicator matrix by the block's vectors.
        block = slice(start, start + _TOKENS_PER_SUM)
        block_text_ids = np.unique(text_ids[block])
        sums[block_text_ids] += (block_text_ids[:, None] == text_ids[block]) @ matrix[
            rows[block]
        ].astype(np.float64)
    means = sums / np.maximum(np.diff(matches.offsets), 1)[:, None]
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(offsets)), to_lists(means)], ["n_found", "vector"]
    )


def embed_vocabulary(
    vocabulary: DataFrame, vectors: DataFrame, size: int = VECTOR_SIZE
) -> DataFrame:
    """Add ``has_vector`` and ``vector`` to a vocabulary. Tokens without a pretrained vector get a zero vector."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), size)
    joined = vocabulary.join(
        vectors.select(F.col("word").alias("token"), "vector"), "token", "left"
    )
    has_vector = F.col("vector").isNotNull().alias("has_vector")
    return joined.select(
        *vocabulary.columns, has_vector, F.coalesce("vector", zeros).alias("vector")
    )


def find_tokens_without_vector(embedded_vocabulary: DataFrame) -> DataFrame:
    """Return the tokens that have no pretrained vector, with their share of all token occurrences."""
    n_occurrences = embedded_vocabulary.agg(F.sum("freq")).first()[0]
    corpus_share = F.try_divide("freq", F.lit(n_occurrences)).alias("corpus_share")
    return embedded_vocabulary.where(~F.col("has_vector")).select(
        "token", "token_id", "freq", corpus_share
    )
