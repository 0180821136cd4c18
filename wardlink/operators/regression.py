"""Ridge-penalised regression using Newton's method, with the aggregation distributed in Spark.

Each iteration is one aggregation over all rows. Only the aggregated matrix, whose size depends on
the number of terms, is collected and solved on the driver. Unlike MLlib's estimators, this returns
the covariance of penalised coefficients and fits several models in the same passes.

The penalty is half the sum of the squared coefficients, excluding the intercept. It makes the
optimum unique even when a term is constant or perfectly separates the outcomes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlink.functions.vectors import vector
from wardlink.operators.groups import aggregate
from wardlink.sources.scratch import materialize

MAX_STEPS = 100

# Newton's method converges quadratically, so a step this small leaves an error of about 1e-10.
CONVERGENCE_TOLERANCE = 1e-5

Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]
"""The loss, gradient and Hessian, each indexed by model along the first axis."""


@dataclass(frozen=True)
class Fit:
    """Fitted coefficients in term order, their covariance, and the training row and event counts."""

    coefficients: np.ndarray
    covariance: np.ndarray
    n_rows: int
    n_events: int


def sum_by_model(
    df: DataFrame, stats_fn: Callable[..., np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum the matrices returned by `stats_fn` over all rows, grouped by the `model` column.

    `stats_fn` receives the model ID, plus the batch's other columns as NumPy arrays passed by
    keyword; an array column becomes a matrix. It runs on the executors. Define it as a nested
    function using only NumPy, so that it is serialized with the task and the executors do not need
    this package installed.
    """

    def to_numpy(values: pa.Array) -> np.ndarray:
        if pa.types.is_nested(values.type):
            return np.asarray(values.flatten()).reshape(len(values), -1)
        return np.asarray(values)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            columns = {name: to_numpy(batch[name]) for name in batch.column_names}
            model_ids = columns.pop("model")
            for model in np.unique(model_ids).tolist():
                model_columns = {
                    name: values[model_ids == model] for name, values in columns.items()
                }
                totals[model] += stats_fn(model, **model_columns)
        for model, total in totals.items():
            i, j = np.indices(total.shape).reshape(2, -1)
            entries = {
                "model": np.full(total.size, model),
                "i": i,
                "j": j,
                "part": total.ravel(),
            }
            yield pa.record_batch(entries)

    partial_sums_df = df.mapInArrow(
        sum_partition, "model bigint, i bigint, j bigint, part double"
    )
    entries_pdf = (
        aggregate(partial_sums_df, ["model", "i", "j"], total="sum(part)")
        .toArrow()
        .to_pandas()
    )
    return {
        model: model_pdf.pivot(index="i", columns="j", values="total").to_numpy()
        for model, model_pdf in entries_pdf.groupby("model")
    }


def ridge_penalty(n_coefficients: int, *, intercept: bool = True) -> np.ndarray:
    """Return the Hessian of the ridge penalty. The intercept, if any, is first and not penalised."""
    return np.diag(
        [0.0 if intercept and index == 0 else 1.0 for index in range(n_coefficients)]
    )


def fit_logistic(
    df: DataFrame, terms: Sequence[str], outcome: str, *, model: str = "0"
) -> list[Fit]:
    """Fit a logistic regression of the 0/1 `outcome` on an intercept and `terms`.

    `outcome` and `terms` are non-null SQL expressions. `model` assigns each row a 0-based model ID,
    and each model is fitted separately. Returns an empty list unless every model has both outcomes,
    because there is no optimum otherwise.
    """
    n_coefficients = len(terms) + 1
    keys = [f"int({model}) AS model", f"{vector(['1', *terms])} AS x"]
    patterns_df = materialize(
        aggregate(df, keys, n="count(*)", events=f"sum({outcome})")
    )
    model_counts = sorted(
        aggregate(patterns_df, ["model"], n="sum(n)", events="sum(events)").collect()
    )
    if not model_counts or any(row.events in (0, row.n) for row in model_counts):
        return []

    def compute_derivatives(coefficients: np.ndarray) -> Derivatives:
        def compute_batch_stats(
            model: int, x: np.ndarray, n: np.ndarray, events: np.ndarray
        ) -> np.ndarray:
            log_odds = x @ coefficients[model]
            log_normaliser = np.logaddexp(0, log_odds)
            probability = np.exp(log_odds - log_normaliser)
            weighted_x = (n * probability * (1 - probability))[:, None] * x
            residual = n * probability - events
            loss = n * log_normaliser - events * log_odds
            # The intercept term is always 1, so the first entry of the last column is the total loss.
            return x.T @ np.column_stack([weighted_x, residual, loss])

        sums_by_model = sum_by_model(patterns_df, compute_batch_stats)
        sums = np.stack([sums_by_model[row.model] for row in model_counts])
        return (
            sums[:, 0, n_coefficients + 1],
            sums[:, :, n_coefficients],
            sums[:, :, :n_coefficients],
        )

    initial_params = np.zeros((len(model_counts), n_coefficients))
    initial_params[:, 0] = [
        np.log(row.events / (row.n - row.events)) for row in model_counts
    ]
    coefficients, covariances = minimise(
        compute_derivatives, initial_params, ridge_penalty(n_coefficients)
    )
    return [
        Fit(coefficients[index], covariances[index], row.n, row.events)
        for index, row in enumerate(model_counts)
    ]


def minimise(
    derivatives_fn: Callable[[np.ndarray], Derivatives],
    initial_params: np.ndarray,
    penalty: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the penalised optimum and its inverse Hessian, using Newton's method with step halving."""
    best_params = initial_params
    best_loss = np.inf
    params = initial_params
    for _ in range(MAX_STEPS):
        losses, gradient, hessian = derivatives_fn(params)
        loss = losses.sum() + (params @ penalty * params).sum() / 2
        if not loss <= best_loss + 1e-9 * abs(best_loss):
            params = (best_params + params) / 2
            continue
        covariance = np.linalg.inv(hessian + penalty)
        step = np.einsum("mij,mj->mi", covariance, gradient + params @ penalty)
        best_params = params
        best_loss = loss
        params = params - step
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return params, covariance
    raise ArithmeticError(f"The model did not converge in {MAX_STEPS} steps.")
