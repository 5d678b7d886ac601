"""Tests for fitting logistic regression with Newton's method, using synthetic data."""

import numpy as np
import pytest

from jetsieve.core.bounded import create_local_df
from jetsieve.models.logistic import fit_regression


def test_fit_minimizes_loss_and_reports_pass_count(spark, monkeypatch):
    monkeypatch.setattr("jetsieve.models.logistic._SUMS_PER_TASK", 3)
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 3)) * [1, 50, 0]
    label = (features[:, 0] + rng.logistic(size=400) > 0.5).astype(int)
    is_train = np.arange(400) < 300
    rows = list(zip(features.tolist(), label.tolist(), is_train.tolist()))
    examples = create_local_df(
        spark, rows, "features array<double>, label int, is_train boolean"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    final_step = fit_regression(
        examples.mapInArrow(count_rows, examples.schema), 3, ridge=2.0, tolerance=1e-20
    )[-1]
    assert rows_read.value == 400 * final_step.passes and final_step.passes < 10

    logit = final_step.model.intercept + features @ final_step.model.weights
    error = (1 / (1 + np.exp(-logit)) - label)[is_train]
    loss = np.logaddexp(0, logit) - label * logit
    gradient = [
        error.sum(),
        *(error @ features[is_train] + 2.0 * np.array(final_step.model.weights)),
    ]
    assert gradient == pytest.approx([0] * 4, abs=1e-5)
    assert final_step[2:] == pytest.approx(
        (
            loss[is_train].mean(),
            loss[~is_train].mean(),
            ((logit > 0.5) == label)[~is_train].mean(),
        )
    )


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("jetsieve.models.logistic.MAX_PASSES", 2)
    rows = [([1.0], 1, True), ([-1.0], 0, True)]
    examples = create_local_df(
        spark, rows, "features array<double>, label int, is_train boolean"
    )
    with pytest.raises(ArithmeticError, match="has not converged"):
        fit_regression(examples, 1, ridge=0.001)
