"""Order-preserving lookup of each text's tokens in a table.

Used for lemmas, token IDs and word vectors. A table within the size limit is broadcast and probed one Arrow
batch at a time, so the corpus is never shuffled. A larger table is joined to the exploded tokens, salting
frequent tokens to handle skew, and the matches are regrouped by text.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from jetsieve.core.bounded import MAX_BROADCAST_ROWS, cached, collect_if_small
from jetsieve.core.joins import salted_join
from jetsieve.core.scratch import materialize

NO_MATCH = -1


class TokenMatches(NamedTuple):
    """Lookup results for a batch of texts within a task. For each token of text i,
    ``rows[offsets[i]:offsets[i + 1]]`` holds its index into ``values``, or ``NO_MATCH``.
    """

    values: pa.Array
    rows: np.ndarray
    offsets: np.ndarray

    @property
    def matched_offsets(self) -> np.ndarray:
        """The text offsets after dropping unmatched tokens."""
        return np.append(0, np.cumsum(self.rows != NO_MATCH))[self.offsets].astype(
            np.int32
        )


def _get_list_offsets(lists: pa.Array) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return (offsets - offsets[0]).astype(np.int32)


def _match_in_broadcast(table: Broadcast, tokens: pa.Array) -> TokenMatches:
    """Probe the index once per distinct token in the batch. Each worker builds it once, on loading the broadcast."""
    index, values = table.value
    encoded = tokens.flatten().dictionary_encode(null_encoding="encode")
    distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    rows = np.array([index.get(token, NO_MATCH) for token in distinct_tokens], np.int32)
    return TokenMatches(
        values, rows[encoded.indices.to_numpy()], _get_list_offsets(tokens)
    )


def _unpack_resolved(table: Broadcast, rows: pa.Array) -> TokenMatches:
    return TokenMatches(
        table.value[1], rows.flatten().to_numpy(), _get_list_offsets(rows)
    )


def _unpack_joined(joined: pa.Array) -> TokenMatches:
    values = joined.flatten()
    found = values.is_valid().to_numpy(zero_copy_only=False)
    return TokenMatches(
        values.drop_null(),
        np.where(found, np.cumsum(found) - 1, NO_MATCH),
        _get_list_offsets(joined),
    )


class TokenLookup:
    """A reusable lookup over a two-column table of distinct tokens and their non-null values.

    ``read`` converts an Arrow batch of a column added by ``attach`` into ``TokenMatches``, and can be serialized to
    executors. ``read_resolved`` does the same for a column that has also been processed by ``resolve``.
    """

    def __init__(self, table: DataFrame, max_broadcast: int = MAX_BROADCAST_ROWS):
        table = table.toDF("_token", "_value")
        self._value_type = table.schema["_value"].dataType
        self.read: Callable[[pa.Array], TokenMatches] = _unpack_joined
        self.read_resolved: Callable[[pa.Array], TokenMatches] = _unpack_joined
        with cached(table):
            collected = collect_if_small(table, max_broadcast)
            self._large_table = (
                materialize(table, "lookup") if collected is None else None
            )
        if collected is not None:
            index = {
                token: row for row, token in enumerate(collected["_token"].to_pylist())
            }
            broadcast = table.sparkSession.sparkContext.broadcast(
                (index, collected["_value"].combine_chunks())
            )
            self.read = partial(_match_in_broadcast, broadcast)
            self.read_resolved = partial(_unpack_resolved, broadcast)

    def attach(
        self, texts: DataFrame, key: Sequence[str], tokens: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the input to ``read``, from a non-null token array. ``key`` identifies a text."""
        texts = texts.withColumn(output_col, tokens)
        if self._large_table is None:
            return texts
        texts = materialize(texts, "tokens")
        exploded = texts.select(
            *key, F.posexplode(output_col).alias("_position", "_token")
        )
        ordered_values = F.sort_array(F.collect_list(F.struct("_position", "_value")))[
            "_value"
        ]
        joined = (
            salted_join(exploded, self._large_table, "_token")
            .groupBy(*key)
            .agg(ordered_values.alias("_values"))
        )
        return (
            texts.join(joined, list(key), "left")
            .withColumn(output_col, F.coalesce("_values", F.array()))
            .drop("_values")
        )

    def resolve(self, texts: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Precompute matches for the attached ``columns``, for texts that will be cached and read many times.

        Tokens are replaced by row indices that are only valid for this lookup. This is a no-op for a large table,
        where the join has already matched the tokens.
        """
        if self._large_table is not None:
            return texts
        read = self.read

        @F.arrow_udf("array<int>")
        def to_row_indices(batch: pa.Array) -> pa.Array:
            matches = read(batch)
            return pa.ListArray.from_arrays(matches.offsets, matches.rows)

        return texts.withColumns({name: to_row_indices(name) for name in columns})

    def translate(
        self,
        texts: DataFrame,
        key: Sequence[str],
        tokens: Column,
        output_col: str,
        default: int | str | None = None,
    ) -> DataFrame:
        """Add ``output_col``, the tokens' values in order. Unmatched tokens get ``default``, or are dropped if None."""
        read = self.read

        @F.arrow_udf(ArrayType(self._value_type))
        def look_up(batch: pa.Array) -> pa.Array:
            matches = read(batch)
            unmatched = matches.rows == NO_MATCH
            if default is None:
                return pa.ListArray.from_arrays(
                    matches.matched_offsets,
                    matches.values.take(matches.rows[~unmatched]),
                )
            values = matches.values.take(pa.array(matches.rows, mask=unmatched))
            return pa.ListArray.from_arrays(matches.offsets, values.fill_null(default))

        return self.attach(texts, key, tokens, output_col).withColumn(
            output_col, look_up(output_col)
        )
