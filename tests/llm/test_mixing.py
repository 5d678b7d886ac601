"""Tests for source mixing by Poisson resampling: inverse CDF, target proportions and shuffle order."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from jetsieve.core.bounded import create_local_df
from jetsieve.llm import mixing, queries
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, physical_plan, read_rows


def reference_poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return (
        next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
        if rate
        else 0
    )


def test_poisson_quantile_at_small_and_large_rates(spark):
    cases = list(
        product(
            [0.0, 0.01, 1.0, 7.5, 199.0, 200.0, 5000.0], [1e-6, 0.1, 0.5, 0.9, 0.999999]
        )
    )
    cases_df = create_local_df(spark, cases, "rate double, probability double")
    actual_df = cases_df.withColumn(
        "count", mixing.poisson_quantile(F.col("rate"), F.col("probability"))
    )
    assert_rows(
        actual_df, [(*case, reference_poisson_quantile(*case)) for case in cases]
    )


def test_target_proportions_and_deterministic_order_with_conflicting_columns(spark):
    sources = ["web"] * 3000 + ["books"] * 300 + [None] * 5 + ["unwanted"] * 50
    rows = [
        make_document(n, "ten chars.", source=source)
        for n, source in enumerate(sources)
    ]
    docs_df = with_conflicting_columns(
        table(spark, "documents", rows + rows[:1] * 1500)
    )
    weights = mixing.fixed_weights({"web": 2, "books": 5, None: 3})
    mixed, repartitioned = (
        mixing.mix_sources(df, weights, 100_000)
        .select("doc_id", "copy_no", "source", "shuffle_key", "rate")
        .collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert mixed == repartitioned == sorted(mixed, key=lambda row: row.shuffle_key)
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 2000, "books": 5000, None: 3000}, rel=0.08
    )
    assert len({row[:2] for row in mixed}) == len(mixed) and {
        row.rate for row in mixed
    } == {"extra"}


def test_mix_corpus_matches_brute_force(spark, sample_dir):
    documents = read_rows(sample_dir, "documents")
    source_chars = Counter()
    for row in documents:
        source_chars[row["source"]] += len(row["text"] or "")
    chars_per_weight, copies = (
        source_chars.total() / sum(map(math.sqrt, source_chars.values())),
        [],
    )
    for row in documents:
        row_hash = brute_force.spark_xxhash64(
            bytes(4), row["doc_id"], row["source"], row["text"]
        )
        n_copies = reference_poisson_quantile(
            chars_per_weight / math.sqrt(source_chars[row["source"]]),
            row_hash % 2**64 / 2**64,
        )
        copies += [
            (row["doc_id"], n, brute_force.spark_xxhash64(row_hash, n) % 2**64)
            for n in range(n_copies)
        ]
    mixed = queries.mix_corpus(spark, sample_dir).select("doc_id", "copy_no").collect()
    assert list(map(tuple, mixed)) == [
        copy[:2] for copy in sorted(copies, key=lambda copy: copy[2])
    ]


def test_drops_source_with_no_text(spark):
    docs_df = table(
        spark,
        "documents",
        [make_document(1, "", source="blank"), make_document(2, "text")],
    )
    assert {
        row.doc_id
        for row in mixing.mix_sources(
            docs_df, mixing.tempered_weights(0), 100
        ).collect()
    } == {2}


def test_copies_edge_case_documents_unchanged_without_python_udfs(spark, odd_corpus):
    mixed_df = queries.mix_corpus(spark, odd_corpus)
    copies = {tuple(row[:5]) for row in mixed_df.collect()}
    assert copies and copies <= set(EDGE_CASE_DOCUMENTS)
    assert not any(
        keyword in physical_plan(mixed_df) for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("weight", [-1, math.inf, math.nan])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError):
        mixing.fixed_weights({"web": weight})
