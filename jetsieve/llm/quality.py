"""A text quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

The update is FTRL-Proximal, from McMahan et al., "Ad click prediction: a view from the trenches". It is sequential, so
examples are hash-partitioned by id into shards that train independently, and the shards' weights are averaged. The
model has one weight per hash bucket, and scoring is a map-side sparse dot product.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.bounded import broadcast_if_small
from jetsieve.core.grouping import split_unique_and_duplicates
from jetsieve.core.scratch import materialize
from jetsieve.functions.columns import unique_column_name
from jetsieve.llm.arrays import (
    merge_counts,
    extend_hashes,
    counts_to_offsets,
    segment_ids,
    releasing_memory,
)
from jetsieve.llm.rows import sanitized_text
from jetsieve.llm.texts import hash_strings, map_words, slices_by_size

_SLICE_BYTES = 1 << 20
_WORDS_AT_ONCE = 1 << 18
_MAX_HASH_BITS = 24
# A word shape collapses each run of capitals, other letters or digits to one character: "McCoy's," becomes "AaAa'a,".
_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0"))


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def _word_and_shape_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = words.dictionary_encode()
    indices = encoded.indices.to_numpy()
    shapes = encoded.dictionary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return hash_strings(encoded.dictionary)[indices], ~hash_strings(shapes)[indices]


class NgramHasher(NamedTuple):
    """A feature hasher that maps the word and word-shape n-grams of full texts to ``2 ** bits`` buckets.

    A shape also encodes whether the word repeats the previous one. Shapes let the model detect all-caps text, markup
    and repetition even in out-of-vocabulary words.
    """

    max_n: int = 2
    bits: int = 20

    def _entries(self, hashes: np.ndarray, row_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield packed (row, bucket) keys for the n-grams that start within the first ``_WORDS_AT_ONCE`` hashes."""
        ngrams, mask = hashes, (1 << self.bits) - 1
        for n in range(1, self.max_n + 1):
            chunk_ngrams = ngrams[:_WORDS_AT_ONCE].view(np.int64)
            first_row = row_ids[: len(chunk_ngrams)]
            last_row = row_ids[n - 1 : n - 1 + len(chunk_ngrams)]
            yield (first_row << self.bits | chunk_ngrams & mask)[first_row == last_row]
            ngrams = extend_hashes(ngrams[:-1], hashes[n:])

    def features(self, texts: pa.Array) -> SparseRows:
        """Return unit-length feature vectors. Each value is the square root of the bucket's relative frequency."""
        words, shapes, n_words = map_words(texts, _word_and_shape_hashes)
        row_ids = segment_ids(n_words)
        shapes[1:] += (words[1:] == words[:-1]) & (row_ids[1:] == row_ids[:-1])
        keys = counts = np.empty(0, np.int64)
        for start in range(0, len(words), _WORDS_AT_ONCE):
            chunk = slice(start, start + _WORDS_AT_ONCE + self.max_n - 1)
            chunk_keys = [
                key
                for hashes in (words, shapes)
                for key in self._entries(hashes[chunk], row_ids[chunk])
            ]
            new_keys, new_counts = np.unique(
                np.concatenate(chunk_keys), return_counts=True
            )
            keys, counts = merge_counts(keys, counts, new_keys, new_counts)
        rows = keys >> self.bits
        buckets = keys & (1 << self.bits) - 1
        return SparseRows(
            rows, buckets, np.sqrt(counts / np.bincount(rows, counts)[rows])
        )


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class FtrlConfig(NamedTuple):
    """FTRL hyperparameters. The per-bucket learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 5

    def _leader(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], n_buckets: int
    ) -> np.ndarray:
        """Fit weights to (distinct buckets, values, label) examples. The last weight is the intercept."""
        z = np.zeros(n_buckets + 1)
        n = np.zeros(n_buckets + 1)
        for buckets, values, label in examples * self.epochs:
            buckets = np.append(buckets, n_buckets)
            values = np.append(values, 1.0)
            prev_n = n[buckets]
            weights = self._leader(z[buckets], prev_n)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[buckets] = prev_n + gradient**2
            z[buckets] += (
                gradient
                - (np.sqrt(n[buckets]) - np.sqrt(prev_n)) / self.alpha * weights
            )
        return self._leader(z, n)


class QualityModel(NamedTuple):
    """A logistic regression model. ``weights`` holds one weight per hash bucket, followed by the intercept."""

    hasher: NgramHasher
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        rows, buckets, values = self.hasher.features(texts)
        return _sigmoid(
            np.bincount(rows, self.weights[buckets] * values, len(texts))
            + self.weights[-1]
        )


def _iter_examples(
    shard: pa.Table, hasher: NgramHasher
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    for chunk in slices_by_size(texts, _SLICE_BYTES):
        rows, buckets, values = hasher.features(texts[chunk])
        split_points = counts_to_offsets(
            np.bincount(rows, minlength=len(labels[chunk]))
        )[1:-1]
        buckets = buckets.astype(np.int32)
        values = values.astype(np.float32)
        yield from zip(
            np.split(buckets, split_points),
            np.split(values, split_points),
            labels[chunk],
        )


def _fit_shard(hasher: NgramHasher, optimizer: FtrlConfig, shard: pa.Table) -> pa.Table:
    weights = optimizer.fit(
        list(_iter_examples(shard.sort_by("draw"), hasher)), 1 << hasher.bits
    )
    buckets = np.flatnonzero(weights)
    return pa.table({"bucket": buckets, "weight": weights[buckets] * len(shard)})


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    optimizer: FtrlConfig = FtrlConfig(),
    max_examples: int = 24_000,
    examples_per_shard: int = 4_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from the full ``text`` of documents joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by a seeded hash of their ids. The model depends only on
    this sample and the settings, not on the cluster. Null labels and labels without a document are ignored. For
    duplicate ids, labels are averaged and the lexicographically greatest text is used. A null text is treated as
    empty. With no training examples, every text scores 0.5. Other columns are ignored.
    """
    if hasher.bits > _MAX_HASH_BITS:
        raise ValueError(
            f"every task holds the weights, so the hash may have {_MAX_HASH_BITS} bits at most"
        )
    targets = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    candidates = targets.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id")
    )
    sample = materialize(
        candidates.orderBy("draw", "doc_id").limit(max_examples), "labelled-sample"
    )
    n_examples = sample.count()
    weights = np.zeros((1 << hasher.bits) + 1, np.float32)
    if not n_examples:
        return QualityModel(hasher, weights)

    labelled = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast_if_small(sample), "doc_id"
    )
    unique, duplicates = split_unique_and_duplicates(labelled, "doc_id")
    examples = unique.unionByName(
        duplicates.groupBy(*sample.columns).agg(F.max("text").alias("text"))
    )
    n_shards = -(-n_examples // examples_per_shard)
    shard_id = F.pmod("draw", F.lit(n_shards)).cast("int")
    shards = examples.withColumn("shard", shard_id).repartitionById(n_shards, "shard")
    shard_weights = shards.groupBy("shard").applyInArrow(
        lambda shard: _fit_shard(hasher, optimizer, shard),
        "bucket bigint, weight double",
    )
    mean_weights = (
        shard_weights.groupBy("bucket")
        .agg((F.sum("weight") / n_examples).alias("weight"))
        .toArrow()
    )
    weights[mean_weights["bucket"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(hasher, weights)


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col`` with the probability that a document's label is 1, based only on its full ``text``.

    Null and empty texts are scored by the intercept alone. Long texts are not truncated and need about ten times their
    size in memory. Every row is scored, including duplicates. An existing ``output_col`` is replaced, and other columns
    pass through unchanged, including nulls. Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = slices_by_size(texts, _SLICE_BYTES)
        with releasing_memory():
            return pa.array(
                np.concatenate([model.predict(texts[chunk]) for chunk in chunks])
            )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it twice when filtering on the score.
    return docs.withColumn(output_col, score.asNondeterministic()(sanitized_text()))


def filter_by_min_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows with a ``score_quality`` score of at least ``min_score``, unchanged."""
    score_col = unique_column_name(docs.columns, "score")
    return (
        score_quality(docs, model, score_col)
        .where(F.col(score_col) >= min_score)
        .drop(score_col)
    )
