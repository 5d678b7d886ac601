"""L2-regularised logistic regression using Newton's method, with losses recorded after every update.

MLlib only exposes the final model, so it cannot produce a validation curve. Here a single scan computes the training
and validation metrics along with the gradient and the Hessian, and a fit takes about six scans. Only these aggregates
are collected to the driver: their size is quadratic in the number of features and independent of the row count.
"""

import json
import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.arrays import to_matrix
from jetsieve.core.bounded import limit_arrow_batches
from jetsieve.core.filesystem import read_small_file, write_small_file
from jetsieve.functions.columns import double_array_literal
from jetsieve.functions.scores import LOGIT_THRESHOLD

MAX_PASSES = 100
_SUMS_PER_TASK = 32


class Regression(NamedTuple):
    intercept: float
    weights: list[float]

    def logit(self, features: Column | str = "features") -> Column:
        """Return the log-odds of class 1. Terms are summed in order, so equal features give identical logits."""
        terms = F.zip_with(
            features,
            double_array_literal(self.weights),
            lambda feature, weight: feature * weight,
        )
        return F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)

    def save(self, spark: SparkSession, path: str) -> None:
        write_small_file(spark, path, json.dumps(self._asdict()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Regression":
        return cls(**json.loads(read_small_file(spark, path)))


class Snapshot(NamedTuple):
    """A model and its metrics at scan number ``passes``. Losses exclude the penalty and are None for an empty split."""

    model: Regression
    passes: int
    train_loss: float | None
    valid_loss: float | None
    valid_accuracy: float | None


class _PartialSums(NamedTuple):
    """Aggregates computed by one scan. Index 0 of the gradient and the Hessian corresponds to the intercept."""

    gradient: np.ndarray
    hessian: np.ndarray
    n_train: float
    n_positive: float
    train_loss: float
    n_valid: float
    n_valid_right: float
    valid_loss: float

    def snapshot(self, coefficients: np.ndarray, passes: int) -> Snapshot:
        ratios = [
            (self.train_loss, self.n_train),
            (self.valid_loss, self.n_valid),
            (self.n_valid_right, self.n_valid),
        ]
        intercept, *weights = coefficients.tolist()
        return Snapshot(
            Regression(intercept, weights),
            passes,
            *(total / n if n else None for total, n in ratios),
        )


def _sum_batch(coefficients: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    inputs = np.insert(
        to_matrix(batch["features"], len(coefficients) - 1), 0, 1.0, axis=1
    )
    label = batch["label"].to_numpy()
    is_train = batch["is_train"].to_numpy(zero_copy_only=False)
    logit = inputs @ coefficients
    loss = np.logaddexp(0, np.where(label, -logit, logit))
    is_correct = (logit > LOGIT_THRESHOLD) == label
    inputs = inputs[is_train]
    prob = np.exp(-np.logaddexp(0, -logit[is_train]))
    weighted = inputs * np.sqrt(prob * (1 - prob))[:, None]
    metrics = map(
        np.sum,
        [
            is_train,
            label[is_train],
            loss[is_train],
            ~is_train,
            is_correct[~is_train],
            loss[~is_train],
        ],
    )
    return np.concatenate(
        [
            (prob - label[is_train]) @ inputs,
            (weighted.T @ weighted).ravel(),
            list(metrics),
        ]
    )


def _add_partial_sums(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(sums.as_buffer()) for sums in rows["sums"])


def _sum_per_partition(
    rows: DataFrame, sum_batch: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(sum_batch, batches))
        if np.ndim(total):
            yield pa.record_batch({"sums": [total.tobytes()]})

    return rows.mapInArrow(sum_partition, "sums binary")


def _scan(examples: DataFrame, n_tasks: int, coefficients: np.ndarray) -> _PartialSums:
    """Aggregate the examples in one scan. Tree aggregation limits the partial sums sent to any task or the driver."""
    partial_sums = _sum_per_partition(examples, partial(_sum_batch, coefficients))
    size = len(coefficients)
    while n_tasks > _SUMS_PER_TASK:
        n_tasks = math.ceil(n_tasks / _SUMS_PER_TASK)
        partial_sums = _sum_per_partition(
            partial_sums.repartition(n_tasks), _add_partial_sums
        )
    total = np.zeros(
        size + size**2 + len(_PartialSums._fields[2:])
    ) + _add_partial_sums(partial_sums.toArrow())
    gradient, hessian, metrics = np.split(total, [size, size + size**2])
    return _PartialSums(gradient, hessian.reshape(size, size), *metrics.tolist())


def _ridge_penalties(
    initial_sums: _PartialSums, ridge: float, standardize: bool
) -> np.ndarray:
    # With all coefficients at zero, the Hessian equals X^T X / 4.
    moments = 4 * initial_sums.hessian / max(initial_sums.n_train, 1)
    variances = moments.diagonal() - moments[0] ** 2
    penalties = ridge * np.where(
        standardize & (variances > 1e-12 * moments.diagonal()), variances, 1.0
    )
    penalties[0] = 0.0 if 0 < initial_sums.n_positive < initial_sums.n_train else 1.0
    return penalties


def fit_regression(
    examples: DataFrame,
    n_features: int,
    ridge: float,
    standardize: bool = False,
    tolerance: float = 1e-6,
) -> list[Snapshot]:
    """Fit the model and return an initial snapshot plus one per update. At least one update is always made.

    ``examples`` is scanned once per pass, so it should be cached or materialised. It must have ``features``, a 0/1
    ``label``, and ``is_train`` (false for validation rows). The objective is the total training cross-entropy plus
    ``ridge`` / 2 times the sum of squared weights. With ``standardize``, each weight is scaled by its feature's
    standard deviation in the penalty. The intercept is penalised only if a class is missing, as it then has no finite
    optimum. The fit converges when the next update would improve the objective by less than ``tolerance`` per row.
    Raises ``ArithmeticError`` if it does not converge within ``MAX_PASSES``.
    """
    limit_arrow_batches(examples.sparkSession)
    examples = examples.select("features", "label", "is_train")
    scan = partial(_scan, examples, examples.rdd.getNumPartitions())
    coefficients, passes = np.zeros(n_features + 1), 1
    sums = scan(coefficients)
    penalties = _ridge_penalties(sums, ridge, standardize)
    snapshots = [sums.snapshot(coefficients, passes)]

    def objective(scan_sums: _PartialSums, coefs: np.ndarray) -> float:
        return scan_sums.train_loss + penalties @ coefs**2 / 2

    step_size = 1.0
    while passes < MAX_PASSES:
        gradient = sums.gradient + penalties * coefficients
        newton_step = np.linalg.solve(sums.hessian + np.diag(penalties), gradient)
        if (
            len(snapshots) > 1
            and gradient @ newton_step / 2 <= tolerance * sums.n_train
        ):
            return snapshots
        candidate = coefficients - step_size * newton_step
        candidate_sums = scan(candidate)
        passes = passes + 1
        current_loss = objective(sums, coefficients)
        candidate_loss = objective(candidate_sums, candidate)
        if candidate_loss < current_loss or math.isclose(
            candidate_loss, current_loss, rel_tol=1e-12
        ):
            coefficients = candidate
            sums = candidate_sums
            step_size = 1.0
            snapshots.append(sums.snapshot(coefficients, passes))
        else:
            step_size /= 2
    raise ArithmeticError(
        f"the regression has not converged in {MAX_PASSES} passes; raise ridge or tolerance"
    )
