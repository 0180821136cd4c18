"""Full-cohort mortality model with multiple imputation of missing severity scores (Rubin, 1987)."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.draws import normal
from wardlink.functions.patients import MAX_PLAUSIBLE_AGE
from wardlink.functions.vectors import constant, dot, vector
from wardlink.operators.regression import Fit, fit_logistic, ridge_penalty, sum_by_model
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.plans.models.effects import DIED_IN_30_DAYS, mortality_terms
from wardlink.plans.models.features import (
    GCS_RANGE,
    RLS_RANGE,
    value_and_missing_indicator,
)
from wardlink.session import create_small_dataframe
from wardlink.sources.registers import Source
from wardlink.sources.scratch import materialize
from wardlink.study import NEURO_STUDY, Study

_RESULT_SCHEMA = (
    "term string, odds_ratio double, ci_low double, ci_high double, std_error double, "
    "missing_information double, n_patients bigint, n_deaths bigint, n_imputed bigint, "
    "n_imputations int"
)


def multiply_imputed_mortality_odds(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    imputations: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return the `mortality_odds_model` odds ratios and 95% CIs with missing scores imputed.

    Dropping patients without a SAPS 3 score biases the model if they differ from the others.
    Instead, their scores are imputed `imputations` times from the model's other terms, the outcome
    and the daily assessments. The model is fitted to each imputed dataset and the fits are pooled.

    `std_error` is the standard error of the log odds ratio, and `missing_information` is the
    fraction of its variance due to the missing scores. The result is empty unless the cohort has
    at least one death, one survivor and two observed scores.
    """
    if imputations < 2:
        raise ValueError(f"Pooling needs at least two imputations, got {imputations}")
    sofa_cols = ("sofa_worst_gcs", "sofa_worst_rls85", "sofa_high_norepi_dose")
    cohort = cohort_patients(
        spark, source, study, ["saps_total_score", "any_amv", *sofa_cols]
    )
    patients = materialize(cohort.filter(f"age <= {MAX_PLAUSIBLE_AGE}"))
    dx_groups, n_scored = patients.selectExpr(
        "collect_set(dx_group)", "count(saps_total_score)"
    ).first()
    terms = mortality_terms(dx_groups, study)
    fits = []
    if n_scored >= 2:
        predictors = [
            *(sql for name, sql in terms.items() if name != "saps_10"),
            DIED_IN_30_DAYS,
            *value_and_missing_indicator("sofa_worst_gcs", GCS_RANGE),
            *value_and_missing_indicator("sofa_worst_rls85", RLS_RANGE),
            "sofa_high_norepi_dose",
        ]
        imputed = generate_imputations(
            patients, "saps_total_score", predictors, imputations, seed
        )
        fits = fit_logistic(
            imputed, list(terms.values()), DIED_IN_30_DAYS, model="imputation"
        )
    pooled = zip(terms, pool_estimates(fits)[1:]) if fits else ()
    rows = [
        (term, *np.exp([coef, coef - margin, coef + margin]), std_error, missing_info)
        + (fits[0].n_rows, fits[0].n_events, fits[0].n_rows - n_scored, imputations)
        for term, (coef, std_error, margin, missing_info) in pooled
    ]
    return create_small_dataframe(spark, rows, _RESULT_SCHEMA)


def generate_imputations(
    patients: DataFrame,
    column: str,
    predictors: Sequence[str],
    imputations: int,
    seed: int,
) -> DataFrame:
    """Return one row per patient and `imputation`, filling nulls in `column` with random draws.

    Each imputation samples its own coefficients and residual standard deviation from the posterior
    of a linear regression, so the imputations reflect both parameter uncertainty and noise.
    """
    n_terms = len(predictors) + 1
    design = patients.selectExpr("*", f"{vector(['1', *predictors])} AS _terms")
    observed = design.filter(f"{column} IS NOT NULL").selectExpr(
        "0 AS model", f"array_append(_terms, double({column})) AS x"
    )
    gram = sum_by_model(observed, lambda model, x: x.T @ x)[0]
    xtx_inv = np.linalg.inv(gram[:n_terms, :n_terms] + ridge_penalty(n_terms))
    coefs = xtx_inv @ gram[:n_terms, n_terms]
    residual_ss = max(gram[n_terms, n_terms] - coefs @ gram[:n_terms, n_terms], 0)

    rng = np.random.default_rng(seed)
    sigmas = np.sqrt(
        residual_ss / rng.chisquare(max(gram[0, 0] - n_terms, 3), imputations)
    )
    coef_noise = (
        rng.standard_normal((imputations, n_terms)) @ np.linalg.cholesky(xtx_inv).T
    )
    prediction = dot(
        "_terms", f"{constant(coefs + sigmas[:, None] * coef_noise)}[imputation]"
    )
    noise = f"{constant(sigmas)}[imputation] * {normal(seed, 'lopnr', 'imputation')}"
    return (
        design.selectExpr(
            "*", f"explode(sequence(0, {imputations - 1:d})) AS imputation"
        )
        .withColumn(column, F.expr(f"coalesce({column}, {prediction} + {noise})"))
        .drop("_terms")
    )


def pool_estimates(fits: Sequence[Fit]) -> np.ndarray:
    """Pool the fits using Rubin's rules.

    Returns one row per coefficient: estimate, standard error, 95% margin of error and fraction of
    missing information.
    """
    estimates = np.array([fit.coefficients for fit in fits])
    within = np.mean([np.diag(fit.covariance) for fit in fits], axis=0)
    between = (1 + 1 / len(fits)) * estimates.var(axis=0, ddof=1)
    std_error = np.sqrt(within + between)
    missing_info = between / (within + between)
    margin = _student_quantile(0.975, missing_info**2 / (len(fits) - 1)) * std_error
    return np.column_stack([estimates.mean(axis=0), std_error, margin, missing_info])


def _student_quantile(probability: float, inverse_dof: np.ndarray) -> np.ndarray:
    """Approximate a Student's t quantile as a series in 1 / degrees of freedom (Fisher, 1925)."""
    z = NormalDist().inv_cdf(probability)
    series = [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
    ]
    return np.polynomial.polynomial.polyval(inverse_dof, series)
