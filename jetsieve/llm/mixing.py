"""Resample a corpus to target source weights with Poisson sampling, using only built-in Spark expressions.

A source's sampling rate is its target size divided by its actual size, both in characters. Each document's copy count
is drawn from a Poisson distribution with that mean. The draw applies the inverse CDF to a hash of the document, so
results are deterministic across task retries and clusters.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import broadcast_if_small
from jetsieve.core.grouping import split_unique_and_duplicates
from jetsieve.core.scratch import materialize
from jetsieve.functions.columns import sum_or_zero, unique_column_name
from jetsieve.llm.rows import (
    COPIES_PER_BLOCK,
    deduplicate_with_counts,
    replicate_rows,
    get_shuffle_partitions,
)

# The tail probability beyond this many standard deviations is below the 53-bit precision of the hash.
_TAIL_STD_DEVS = 10
_MIN_RATE_FOR_STIRLING = 200


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return a column of target weights by source. Weights need not sum to 1, and unlisted sources get 0."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def tempered_weights(exponent: float) -> Column:
    """Weight each source by its size raised to ``exponent``: 1 keeps the original mix, and 0 makes it uniform."""
    return F.pow("source_chars", F.lit(exponent))


def compute_sampling_rates(
    docs: DataFrame, weight: Column, total_chars: int | None = None
) -> DataFrame:
    """Return each ``source``, its size ``source_chars`` and the ``rate`` that yields its share of ``total_chars``.

    ``weight`` is an expression over ``source`` and ``source_chars``. ``total_chars`` defaults to the corpus size.
    Sources with no text cannot be sampled, so they are omitted and their weight is redistributed among the others.
    """
    sizes = (
        docs.groupBy("source")
        .agg(F.sum(F.length("text")).alias("source_chars"))
        .where(F.col("source_chars") > 0)
    )
    weighted = materialize(
        sizes.withColumn("weight", weight.cast("double")), "source-sizes"
    )
    corpus_chars, total_weight = weighted.agg(
        sum_or_zero("source_chars"), sum_or_zero("weight")
    ).first()
    target_chars = F.try_divide("weight", F.lit(total_weight)) * (
        corpus_chars if total_chars is None else total_chars
    )
    return weighted.select(
        "source",
        "source_chars",
        F.zeroifnull(target_chars / F.col("source_chars")).alias("rate"),
    )


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds ``probability``.

    For large rates the probability of 0 underflows, so the sum starts far into the lower tail instead, using Stirling's
    series to approximate the factorial.
    """
    margin = _TAIL_STD_DEVS * F.sqrt(rate)
    min_count = F.when(rate < _MIN_RATE_FOR_STIRLING, 0).otherwise(
        F.floor(rate - margin)
    )
    log_factorial = (
        (min_count + 0.5) * F.log(min_count)
        - min_count
        + math.log(2 * math.pi) / 2
        + 1 / (12 * min_count)
    )
    initial_mass = F.exp(
        F.when(min_count == 0, -rate).otherwise(
            min_count * F.log(rate) - rate - log_factorial
        )
    )

    def make_state(count: Column, mass: Column, remaining: Column) -> Column:
        return F.struct(
            count.alias("count"), mass.alias("mass"), remaining.alias("left")
        )

    def step(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["mass"] * rate / count, acc["left"] - acc["mass"]
        )
        return F.when(acc["left"] < acc["mass"], acc).otherwise(next_state)

    counts = F.sequence(min_count + 1, F.ceil(rate + margin) + _TAIL_STD_DEVS)
    return F.aggregate(counts, make_state(min_count, initial_mass, probability), step)[
        "count"
    ]


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)


def mix_sources(
    docs: DataFrame, weight: Column, total_chars: int | None = None, seed: int = 0
) -> DataFrame:
    """Upsample and downsample documents so that each ``source`` has its target share of characters in expectation.

    See ``compute_sampling_rates`` for ``weight`` and ``total_chars``. The output keeps all input columns and adds a
    zero-based ``copy_no`` and a random ``shuffle_key``, replacing any existing columns with those names. Rows are
    globally ordered by ``shuffle_key``: each partition holds one sorted key range.

    A null source is treated as a separate source. Null and empty texts have size 0 and are sampled at their source's
    rate, but a source with only such texts is dropped. Null and duplicate ids are supported: n identical rows are
    sampled once at n times the rate, which has the same distribution as n independent draws. Empty input returns an
    empty DataFrame.
    """
    docs = docs.drop("copy_no", "shuffle_key")
    source_col, rate_col, hash_col, count_col = (
        unique_column_name(docs.columns, name)
        for name in ("_source", "_rate", "_draw", "_count")
    )
    rates = (
        compute_sampling_rates(docs, weight, total_chars)
        .select("source", "rate")
        .toDF(source_col, rate_col)
    )
    has_high_rates = not rates.where(F.col(rate_col) > COPIES_PER_BLOCK).isEmpty()
    rates = broadcast_if_small(rates)

    def sample_copies(counted_docs: DataFrame, redistribute: bool) -> DataFrame:
        sampled = (
            counted_docs.join(rates, F.col("source").eqNullSafe(F.col(source_col)))
            .withColumn(hash_col, F.xxhash64(F.lit(seed), "doc_id", "source", "text"))
            .withColumn(
                count_col,
                poisson_quantile(
                    F.col(rate_col) * F.col(count_col),
                    _hash_to_unit_interval(F.col(hash_col)),
                ),
            )
        )
        return replicate_rows(
            sampled, count_col, "copy_no", F.col(hash_col) if redistribute else None
        )

    unique_docs, duplicate_docs = split_unique_and_duplicates(docs, "doc_id")
    copies = sample_copies(unique_docs.withColumn(count_col, F.lit(1)), has_high_rates)
    copies = copies.union(
        sample_copies(deduplicate_with_counts(duplicate_docs, count_col), True)
    )
    keyed = copies.withColumn(
        "shuffle_key", _hash_to_unit_interval(F.xxhash64(hash_col, "copy_no"))
    ).drop(source_col, rate_col, hash_col)
    # Keys are uniformly distributed, so the range boundaries are known without the sampling pass of a global sort.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned = keyed.repartitionById(
        n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")
