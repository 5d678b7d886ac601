"""Build ``(token, token_id, freq)`` vocabulary tables and use them to encode and decode texts."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import MAX_BROADCAST_ROWS, create_local_df
from jetsieve.core.joins import LookupTable
from jetsieve.core.ordering import add_row_numbers
from jetsieve.operators.token_lookup import TokenLookup

UNKNOWN_TOKEN = "<unk>"
UNKNOWN_ID = PADDING_ID = 0
_VOCABULARY_SCHEMA = "token string, token_id bigint, freq bigint"


def make_vocabulary(
    texts: DataFrame, token_columns: Sequence[Column | str]
) -> DataFrame:
    """Assign token IDs from 1 by descending frequency, then by code point. ID 0 is reserved for unknown tokens."""
    counts = (
        texts.select(F.explode(F.flatten(F.array(*token_columns))).alias("token"))
        .where(F.col("token") != UNKNOWN_TOKEN)
        .groupBy("token")
        .agg(F.count("*").alias("freq"))
    )
    unknown = create_local_df(
        texts.sparkSession, [(UNKNOWN_TOKEN, UNKNOWN_ID, 0)], _VOCABULARY_SCHEMA
    )
    return unknown.unionByName(
        add_row_numbers(counts, [F.desc("freq"), "token"], "token_id")
    )


def encode(
    texts: DataFrame,
    key: Sequence[str],
    vocabulary: DataFrame,
    columns: Mapping[str, str],
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Encode tokens as IDs, using 0 for unknown tokens. ``columns`` maps input columns to output columns."""
    lookup = TokenLookup(vocabulary.select("token", "token_id"), max_broadcast)
    for token_col, id_col in columns.items():
        texts = lookup.translate(
            texts, key, F.col(token_col), id_col, default=UNKNOWN_ID
        )
    return texts


def decode(
    texts: DataFrame,
    key: Sequence[str],
    vocabulary: DataFrame,
    columns: Mapping[str, str],
) -> DataFrame:
    """Decode IDs to space-separated tokens. ``columns`` maps input columns to output columns."""
    lookup = TokenLookup(vocabulary.select("token_id", "token"))
    for id_col, text_col in columns.items():
        decoded = lookup.translate(
            texts, key, F.col(id_col), text_col, default=UNKNOWN_TOKEN
        )
        texts = decoded.withColumn(text_col, F.array_join(text_col, " "))
    return texts


def pad_in_batches(
    texts: DataFrame, order_by: str, id_columns: Sequence[str], batch_size: int
) -> DataFrame:
    """Batch consecutive rows under a zero-based ``batch_no`` and zero-pad each ID column to its batch's max length."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    batch_no = F.expr(f"(_place - 1) div {batch_size:d}")
    batched = (
        add_row_numbers(texts, [order_by], "_place")
        .withColumn("batch_no", batch_no)
        .drop("_place")
    )
    widths = batched.groupBy("batch_no").agg(
        *(F.max(F.size(name)).alias(f"{name}_width") for name in id_columns)
    )

    def pad(name: str) -> Column:
        return F.concat(
            name,
            F.array_repeat(
                F.lit(PADDING_ID).cast("bigint"), F.col(f"{name}_width") - F.size(name)
            ),
        )

    with_widths = LookupTable(widths, "batch_no").join(batched)
    return with_widths.withColumns({name: pad(name) for name in id_columns}).select(
        *batched.columns
    )


def find_frequent_tokens(
    texts: DataFrame, tokens: Column, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Return ``(token, freq)`` for the exact heavy hitters: tokens with at least ``share`` of all occurrences.

    In the first pass, each Arrow batch emits only tokens whose share of that batch exceeds ``error``, leading to at
    most 1 / (share - error) candidates. The second pass counts only those, so the long tail is never shuffled.
    """

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = batch[0].flatten()
            counts = occurrences.value_counts()
            frequent = counts.filter(
                pc.greater(counts.field("counts"), math.floor(error * len(occurrences)))
            )
            yield pa.record_batch(frequent.flatten(), names=["token", "freq"])
            # A sentinel row with a null token holds the batch's total token count.
            yield pa.record_batch(
                {"token": pa.nulls(1, occurrences.type), "freq": [len(occurrences)]}
            )

    min_candidate_share = share - error
    top_counts = (
        texts.select(tokens.alias("tokens"))
        .mapInArrow(count_batches, "token string, freq bigint")
        .groupBy("token")
        .agg(F.sum("freq").alias("freq"))
        .orderBy(F.desc("freq"), "token")
        .limit(math.ceil(1 / min_candidate_share) + 1)
    )
    lower_bounds = dict(top_counts.collect())
    n_occurrences = lower_bounds.pop(None, 0)
    candidates = [
        token
        for token, freq in lower_bounds.items()
        if freq >= min_candidate_share * n_occurrences
    ]
    return (
        texts.select(F.explode(tokens).alias("token"))
        .where(F.col("token").isin(candidates))
        .groupBy("token")
        .agg(F.count("*").alias("freq"))
        .where(F.try_divide("freq", F.lit(n_occurrences)) >= share)
    )
