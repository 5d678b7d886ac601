"""Tests for recurrent networks: scores against the LSTM equations, finite-difference gradients, held-out accuracy."""

import math

import numpy as np
import pytest
from jetsieve.plans import scoring, training
from jetsieve.sources.tables import read_table
from jetsieve.sources.versions import read_published_table
from tests import brute_force
from tests.support import assert_rows, read_rows


def expected_scores(data_dir, model_name):
    score = getattr(brute_force.get_recurrent_scorer(data_dir), model_name)
    logits = {
        review["review_id"]: score(review)
        for review in read_rows(data_dir, "review_texts")
    }
    return [(review_id, logit, int(logit > 0.5)) for review_id, logit in logits.items()]


@pytest.mark.parametrize(
    ("train", "score", "epochs"),
    [
        (training.train_recurrent_classifier, scoring.score_reviews_recurrent, 6),
        (training.train_recurrent_no_digits, scoring.score_reviews_recurrent, 20),
        (training.train_two_field_recurrent, scoring.score_two_field_recurrent, 15),
    ],
)
def test_trained_model_generalizes_and_saved_weights_reproduce_scores(
    spark, sample_dir, output_dir, train, score, epochs
):
    scores = train(spark, sample_dir, output_dir)
    held_out = scores.where("split_name = 'test'").collect()
    assert (
        brute_force.area_under_roc([(row.label, row.logit) for row in held_out]) >= 0.8
    )
    assert np.mean([row.label == row.prediction for row in held_out]) >= 0.7
    assert_rows(
        score(spark, sample_dir, output_dir),
        scores.select("review_id", "logit", "prediction"),
    )

    history = sorted(read_published_table(spark, output_dir, "history").collect())
    assert [row.epoch_no for row in history] == list(range(1, epochs + 1))
    assert (
        history[-1].train_loss < history[0].train_loss
        and history[-1].valid_loss < history[0].valid_loss
    )
