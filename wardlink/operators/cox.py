"""Stratified proportional hazards model (Cox, 1972), using Breslow's method for tied times."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlink.functions.vectors import vector
from wardlink.operators.groups import aggregate
from wardlink.operators.regression import Derivatives, Fit, minimise, ridge_penalty
from wardlink.sources.scratch import materialize


def fit_cox(
    df: DataFrame, covariates: Sequence[str], *, stratum: str, time: str, event: str
) -> Fit | None:
    """Fit a ridge-penalised Cox model of the 0/1 `event`, or return None if there are no events.

    `time` must be coarse-grained, such as whole days. Each Newton step pre-aggregates rows by
    stratum and time within partitions, and shuffles only the partial sums to build the risk sets.
    """
    n_covariates = len(covariates)
    keys = [
        f"string({stratum}) AS stratum",
        f"bigint({time}) AS time",
        f"{vector(covariates)} AS x",
    ]
    patterns = aggregate(df, keys, n="count(*)", events=f"sum({event})")
    patterns = materialize(patterns.orderBy("stratum", "time", "x"))
    n_rows, n_events, min_values, event_sums = patterns.selectExpr(
        "sum(n)",
        "sum(events)",
        vector(f"min(x[{i}])" for i in range(n_covariates)),
        vector(f"sum(events * x[{i}])" for i in range(n_covariates)),
    ).first()
    if not n_events:
        return None
    # Shift covariates to be positive, which leaves the coefficients unchanged. All sums can then
    # be kept in log space, so an extreme value cannot overflow them.
    origin = np.array(min_values) - 1
    observed = np.array(event_sums) - n_events * origin

    def compute_derivatives(coefficients: np.ndarray) -> Derivatives:
        stratum_sums = _sum_over_risk_sets(
            _compute_log_moments(patterns, origin, coefficients[0]), n_covariates
        )
        sums = np.sum([row.sums for row in stratum_sums.collect()], axis=0)
        log_risk, expected, hessian = np.split(sums, [1, 1 + n_covariates])
        loss = log_risk - coefficients @ observed
        return (
            loss,
            (expected - observed)[None],
            hessian.reshape(1, n_covariates, n_covariates),
        )

    penalty = ridge_penalty(n_covariates, intercept=False)
    coefficients, covariances = minimise(
        compute_derivatives, np.zeros((1, n_covariates)), penalty
    )
    return Fit(coefficients[0], covariances[0], n_rows, n_events)


def _compute_log_moments(
    patterns: DataFrame, origin: np.ndarray, coefficients: np.ndarray
) -> DataFrame:
    """Aggregate consecutive rows with the same stratum and time.

    Returns each group's event count and the log of its sum of risk * (1, x)(1, x)'.
    """

    def aggregate_by_time(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stratum = np.asarray(batch["stratum"])
            time = np.asarray(batch["time"])
            key_changed = (stratum[1:] != stratum[:-1]) | (time[1:] != time[:-1])
            group_starts = np.flatnonzero(np.append(True, key_changed))
            x = np.asarray(batch["x"].flatten()).reshape(len(batch), -1) - origin
            log_risk = np.log(batch["n"]) + x @ coefficients
            log_x = np.log(np.insert(x, 0, 1, axis=1))
            moments = (log_x[:, :, None] + log_x[:, None, :]).reshape(len(batch), -1)
            log_sums = np.logaddexp.reduceat(log_risk[:, None] + moments, group_starts)
            yield pa.record_batch(
                {
                    "stratum": batch["stratum"].take(group_starts),
                    "time": time[group_starts],
                    "events": np.add.reduceat(
                        np.asarray(batch["events"]), group_starts
                    ),
                    "moments": list(log_sums),
                }
            )

    return patterns.mapInArrow(
        aggregate_by_time,
        "stratum string, time bigint, events bigint, moments array<double>",
    )


def _sum_over_risk_sets(log_moments: DataFrame, n_covariates: int) -> DataFrame:
    """Sum the log risk, mean and covariance of each event's risk set, per stratum."""

    def aggregate_stratum(table: pa.Table) -> pa.Table:
        table = table.sort_by([("time", "descending")])
        negated_times = -np.asarray(table["time"])
        events = np.asarray(table["events"])
        moments = np.asarray(table["moments"].combine_chunks().flatten())
        cumulative = np.logaddexp.accumulate(
            moments.reshape(-1, n_covariates + 1, n_covariates + 1)
        )
        at_risk = cumulative[
            np.searchsorted(negated_times, negated_times, side="right") - 1
        ]
        means = np.exp(at_risk - at_risk[:, :1, :1])
        covariances = means[:, 1:, 1:] - means[:, 1:, :1] * means[:, :1, 1:]
        stats = [
            at_risk[:, 0, :1],
            means[:, 0, 1:],
            covariances.reshape(len(events), -1),
        ]
        return pa.table({"sums": [events @ np.hstack(stats)]})

    return log_moments.groupBy("stratum").applyInArrow(
        aggregate_stratum, "sums array<double>"
    )
