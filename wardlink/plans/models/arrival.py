"""Mortality risk prediction, imputation and clustering based on arrival measurements."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.vectors import constant, linear_predictor, sigmoid, vector
from wardlink.operators.clustering import assign_clusters, standardise_columns
from wardlink.operators.groups import stack_expr
from wardlink.operators.regression import fit_logistic, ridge_penalty, sum_by_model
from wardlink.plans.icu.details import arrival_assessment
from wardlink.plans.icu.outcomes import stays_with_deaths
from wardlink.plans.models.features import (
    PLAUSIBLE_RANGES,
    VITAL_SIGNS,
    Ranges,
    Term,
    arrival_terms,
    clip_to_range,
)
from wardlink.sources.registers import Source, read_register
from wardlink.sources.scratch import materialize


def mortality_risk_scores(
    spark: SparkSession,
    source: Source,
    from_year: int = 2020,
    ranges: Ranges = PLAUSIBLE_RANGES,
) -> DataFrame:
    """Return predicted and observed 30-day mortality for scored stays from `from_year` onwards.

    A logistic regression on the arrival measurements is trained on earlier stays only. A
    measurement outside its bounds in `ranges` is treated as missing.
    """
    assessments = arrival_assessment(read_register(spark, source, "sir_saps3"))
    scored = assessments.filter("saps3_score IS NOT NULL")
    stays = stays_with_deaths(spark, source).join(scored, "vtfid_lopnr")
    risk_expr = _fit_mortality_risk(stays.filter(f"start_year < {from_year:d}"), ranges)
    holdout_stays = stays.filter(f"start_year >= {from_year:d}")
    return holdout_stays.selectExpr("vtfid_lopnr", "died_30d", f"{risk_expr} AS risk")


def _fit_mortality_risk(stays: DataFrame, ranges: Ranges) -> str:
    terms = [term.sql for term in arrival_terms(ranges)]
    fits = fit_logistic(stays, terms, "died_30d")
    if fits:
        return sigmoid(linear_predictor(fits[0].coefficients, terms))
    # The training set is empty or has a single class, so fall back to a smoothed mortality rate.
    deaths, total = stays.selectExpr("count_if(died_30d = 1)", "count(*)").first()
    return constant((deaths + 1) / (total + 2))


def saps_imputation(
    spark: SparkSession, source: Source, ranges: Ranges = PLAUSIBLE_RANGES
) -> DataFrame:
    """Impute each stay's four vital signs, returning `observed`, `predicted` and `filled` values.

    Each sign is predicted from the other measurements by a linear regression fitted on the stays
    where it is observed. Predictions are clipped to the observed range, and are null only for a
    sign that was never observed. During training, a value outside its bounds in `ranges` is treated
    as missing when used as a predictor, and clipped to the nearest bound when used as a target.
    """
    terms = {f"term_{index}": term for index, term in enumerate(arrival_terms(ranges))}
    assessments = materialize(
        arrival_assessment(read_register(spark, source, "sir_saps3"))
    )
    stays = assessments.selectExpr(
        "*", *(f"{term.sql} AS {name}" for name, term in terms.items())
    )
    prediction_exprs = _regress_vital_signs(stays, terms, ranges)
    ranges = stays.selectExpr(
        *(f"struct(min({sign}), max({sign}))" for sign in VITAL_SIGNS)
    ).first()
    rows = []
    for sign, (low, high) in zip(VITAL_SIGNS, ranges):
        predicted = "double(NULL)"
        if sign in prediction_exprs:
            predicted = f"least(greatest({prediction_exprs[sign]}, {constant(low)}), {constant(high)})"
        rows.append((f"'{sign}'", f"double({sign})", predicted))
    unpivoted = stays.selectExpr(
        "vtfid_lopnr", stack_expr(rows, "variable_name", "observed", "predicted")
    )
    return unpivoted.selectExpr("*", "coalesce(observed, predicted) AS filled")


def _regress_vital_signs(
    stays: DataFrame, terms: Mapping[str, Term], ranges: Ranges
) -> dict[str, str]:
    """Return SQL predicting each observed vital sign from the `terms` columns not derived from it.

    Cross-products are summed by a bitmask of non-null signs, so one pass fits all four models.
    """
    bits = {sign: 1 << index for index, sign in enumerate(VITAL_SIGNS)}
    design = stays.selectExpr(
        " + ".join(f"if({sign} IS NULL, 0, {bit})" for sign, bit in bits.items())
        + " AS model",
        vector(["1", *terms]) + " AS x",
        vector(clip_to_range(sign, ranges) for sign in VITAL_SIGNS) + " AS y",
    )
    sums_by_mask = sum_by_model(design, lambda model, x, y: x.T @ np.hstack([y, x]))
    prediction_exprs = {}
    for index, sign in enumerate(VITAL_SIGNS):
        partial_sums = [
            matrix for mask, matrix in sums_by_mask.items() if mask & bits[sign]
        ]
        if partial_sums:
            xty, xtx = np.hsplit(sum(partial_sums), [len(VITAL_SIGNS)])
            predictors = [
                name for name, term in terms.items() if term.measurement != sign
            ]
            term_mask = np.array([True, *(name in predictors for name in terms)])
            normal_matrix = xtx[np.ix_(term_mask, term_mask)] + ridge_penalty(
                term_mask.sum()
            )
            coefficients = np.linalg.solve(normal_matrix, xty[term_mask, index])
            prediction_exprs[sign] = linear_predictor(coefficients, predictors)
    return prediction_exprs


def physiology_clusters(
    spark: SparkSession, source: Source, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster the stays that have all four vital signs and a SAPS 3 score into `clusters` groups.

    `distance` is the distance from a stay to its cluster centroid, in standard deviations.
    """
    measurements = [*VITAL_SIGNS, "saps3_score"]
    assessments = read_register(spark, source, "sir_saps3").select(
        "vtfid_lopnr", *measurements
    )
    stays = standardise_columns(
        materialize(assessments.dropna().distinct()), measurements
    )
    clustered = assign_clusters(stays, measurements, clusters, seed)
    return clustered.select("vtfid_lopnr", "cluster_no", "distance")
