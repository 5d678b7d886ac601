"""Test the pooled classifiers' held-out accuracy, saved artifacts, and the inputs they must ignore."""

import math
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from jetsieve.core.bounded import create_local_df
from jetsieve.models.pooled import PooledClassifier
from jetsieve.plans import reviews_sql, training
from jetsieve.plans.corpus import load_normalizer, load_reviews
from jetsieve.sources.versions import latest_version, read_published_table
from tests.brute_force import area_under_roc, extract_clean_reviews
from tests.support import as_tuples, assert_rows, read_rows, run_sql


def load_saved_model(spark, output_dir):
    return PooledClassifier.load(spark, f"{latest_version(spark, output_dir)}/model")


@pytest.mark.parametrize(
    ("job", "ignores_digits", "reads_header"),
    [
        (training.train_review_classifier, False, False),
        (training.train_review_classifier_no_digits, True, False),
        (training.train_two_field_classifier, False, True),
    ],
)
def test_held_out_accuracy_and_saved_model(
    spark, sample_dir, output_dir, job, ignores_digits, reads_header
):
    scores = job(spark, sample_dir, output_dir).collect()
    assert len(scores) == len(read_rows(sample_dir, "review_texts"))
    held_out = [row for row in scores if row.split_name == "test"]
    accuracy = np.mean([row.label == row.prediction for row in held_out])
    assert (
        area_under_roc([(row.label, row.logit) for row in held_out]) >= 0.85
        and accuracy >= 0.75
    )

    metrics = {
        row.split_name: row
        for row in read_published_table(spark, output_dir, "metrics").collect()
    }
    assert metrics["test"].accuracy == pytest.approx(accuracy) and metrics[
        "valid"
    ].log_loss < math.log(2)
    assert read_published_table(spark, output_dir, "confusion_matrix").count() == 12
    assert (
        read_published_table(spark, output_dir, "missing_words")
        .where("token = '<unk>'")
        .count()
        == 1
    )

    model = load_saved_model(spark, output_dir)
    normalizer = load_normalizer(spark, sample_dir)
    rescored_df = model.score(
        load_reviews(spark, sample_dir), ["review_id"], normalizer
    ).select("review_id", "logit")
    assert dict(rescored_df.collect()) == {row.review_id: row.logit for row in scores}

    # Synthetic reviews: a baseline, a variant with a digit, and a variant with a different header.
    reviews = [
        (0, "good seat", "good"),
        (1, "go1od seat", "good"),
        (2, "good seat", "bad"),
    ]
    scored_df = model.score(
        create_local_df(spark, reviews, "id int, content string, header string"),
        ["id"],
        normalizer,
    )
    baseline_logit, digit_logit, header_logit = (
        row.logit for row in sorted(scored_df.collect())
    )
    assert (digit_logit == baseline_logit, header_logit != baseline_logit) == (
        ignores_digits,
        reads_header,
    )


def test_out_of_vocabulary_tokens_use_unk_embedding(spark, sample_dir, output_dir):
    training.train_review_classifier(spark, sample_dir, output_dir)
    vocabulary = [
        ("<unk>", True, [1.0] * 300),
        ("good", True, [1.0] * 300),
        ("seat", False, [0.0] * 300),
    ]
    embeddings_df = create_local_df(
        spark, vocabulary, "token string, has_vector boolean, vector array<float>"
    )
    model = replace(load_saved_model(spark, output_dir), embeddings=embeddings_df)
    reviews_df = create_local_df(
        spark, list(enumerate(["good", "bad", "seat", ""])), "id int, content string"
    )
    scored_df = model.score(reviews_df, ["id"], load_normalizer(spark, sample_dir))
    known_logit, oov_logit, no_vector_logit, empty_logit = (
        row.logit for row in sorted(scored_df.collect())
    )
    assert known_logit == oov_logit != no_vector_logit == empty_logit


def test_training_history_shows_loss_improving(spark, sample_dir):
    stages = sorted(training.training_history(spark, sample_dir).collect())
    assert [stage.stage_no for stage in stages] == [1, 2, 3, 4, 5, 6]
    assert all(earlier.passes <= later.passes for earlier, later in pairwise(stages))
    first, last = stages[0], stages[-1]
    assert last.passes > first.passes and 0 < last.train_loss < first.train_loss
    assert last.valid_accuracy >= 0.7 and last.valid_loss < 0.55


def test_final_validation_curve_step_matches_saved_model_metrics(
    spark, sample_dir, output_dir
):
    curves = sorted(
        training.saved_fit_validation_curves(spark, sample_dir, output_dir).collect()
    )
    for model_name in ("one_field", "two_field"):
        steps = [row for row in curves if row.model == model_name]
        valid_metrics = (
            read_published_table(spark, f"{output_dir}/{model_name}", "metrics")
            .where("split_name = 'valid'")
            .first()
        )
        assert [step.step_no for step in steps] == list(range(1, len(steps) + 1))
        assert (
            steps[0].train_loss == pytest.approx(math.log(2))
            and steps[-1].valid_accuracy >= 0.6
        )
        assert (steps[-1].valid_loss, steps[-1].valid_accuracy) == pytest.approx(
            (valid_metrics.log_loss, valid_metrics.accuracy)
        )


def test_saved_model_scores_another_crawl(spark, sample_dir):
    scores = training.score_with_saved_model(spark, sample_dir).collect()
    sql = f"SELECT review_id, (recommended IS NOT DISTINCT FROM 'yes')::INT FROM ({reviews_sql.LATEST_REVIEWS_SQL})"
    assert_rows([row[:2] for row in scores], as_tuples(run_sql(sample_dir, sql)))
    assert area_under_roc([(row.label, row.logit) for row in scores]) >= 0.85
    assert all(row.prediction == (row.logit > 0.5) for row in scores)


def test_trains_classifier_from_raw_pages(spark, sample_dir):
    scores = training.train_classifier_from_pages(spark, sample_dir).collect()
    expected_ids = {
        review["review_id"] for review in extract_clean_reviews(sample_dir)
    } - {None}
    assert sorted(row.review_id for row in scores) == sorted(expected_ids)
    assert (
        area_under_roc(
            [(row.label, row.logit) for row in scores if row.split_name == "test"]
        )
        >= 0.8
    )
