"""Test the quality classifier's FTRL update, held-out accuracy, and protection against data leakage."""

import zlib

import numpy as np
import pytest

from jetsieve.llm import quality, queries
from tests.brute_force import area_under_roc
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    generate_corrupted_text,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows, read_rows

DOCUMENTS = [
    make_document(n, generate_text(n, 40) if n % 3 else generate_corrupted_text(n, 40))
    for n in range(150)
]
LABELS = [(n, int(n % 3 > 0), 0) for n in range(150)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_single_ftrl_update_matches_hand_computed_weights():
    optimizer = quality.FtrlConfig(alpha=1.0, beta=1.0, l1=0.1, l2=0.5, epochs=1)
    weights = optimizer.fit(
        [(np.array([0, 1]), np.array([1.0, 0.1]), 1.0)], n_buckets=3
    )
    assert weights.tolist() == pytest.approx([0.2, 0.0, 0.0, 0.2])


def test_training_and_scoring_match_reference_implementation(spark):
    rows = [
        *DOCUMENTS,
        *(make_document(1000 + n, row[1]) for n, row in enumerate(EDGE_CASE_DOCUMENTS)),
    ]
    docs = table(spark, "documents", rows)
    scored_df = quality.score_quality(
        docs, quality.train_quality_model(docs, table(spark, "labels", LABELS))
    )
    features = {
        doc_id: brute_force.ngram_features(text, 20) for doc_id, text, *_ in rows
    }
    shuffled_labels = sorted(
        LABELS, key=lambda row: brute_force.spark_xxhash64(bytes(4), row[0])
    )
    predict_proba = brute_force.train_ftrl_scorer(
        [(features[n], label) for n, label, _ in shuffled_labels], *quality.FtrlConfig()
    )
    expected = {
        doc_id: predict_proba(doc_features) for doc_id, doc_features in features.items()
    }
    assert dict(scored_df.select("doc_id", "score").collect()) == pytest.approx(
        expected, abs=1e-5
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    scored_rows = queries.classify_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert area_under_roc([(labels[row.doc_id], row.score) for row in held_out]) >= 0.9
    assert np.mean([labels[row.doc_id] == row.predicted for row in held_out]) >= 0.85


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, tmp_path_factory
):
    flipped_labels = [
        (n, 1 - label if is_held_out(n) else label, toxic) for n, label, toxic in LABELS
    ]
    modified_docs = [make_document(n, text, "yy", "books") for n, text, *_ in DOCUMENTS]
    baseline_scores, modified_scores = (
        queries.classify_quality(
            spark, write_corpus(tmp_path_factory.mktemp("labelled"), **tables)
        ).collect()
        for tables in (
            {"documents": DOCUMENTS, "labels": LABELS},
            {"documents": modified_docs, "labels": flipped_labels},
        )
    )
    assert_rows(baseline_scores, modified_scores)
    assert all(row.predicted == (row.doc_id % 3 > 0) for row in baseline_scores)


def test_scores_every_edge_case_document(spark, odd_corpus):
    scored_rows = queries.classify_quality(spark, odd_corpus).collect()
    assert_rows(
        [row[:1] for row in scored_rows], [row[:1] for row in EDGE_CASE_DOCUMENTS]
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.doc_id in (1, 2, 3)}) == 1


def test_quality_filter_preserves_conflicting_columns(spark):
    docs = with_conflicting_columns(table(spark, "documents", DOCUMENTS))
    model = quality.train_quality_model(
        docs,
        with_conflicting_columns(table(spark, "labels", LABELS)),
        examples_per_shard=50,
    )
    filtered_df = quality.filter_by_min_quality(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(n, "extra") for n in range(150) if n % 3],
    )


def test_score_defaults_to_one_half_without_labels(spark, tmp_path):
    scored_df = queries.classify_quality(
        spark,
        write_corpus(
            tmp_path, documents=[make_document(1, None), make_document(2, "")]
        ),
    )
    assert_rows(scored_df.select("doc_id", "score"), [(1, 0.5), (2, 0.5)])
