"""Adjusted effect estimates: cohort mortality odds and hazard ratios, and after-hours discharge."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.patients import MAX_PLAUSIBLE_AGE, died_within
from wardlink.functions.vectors import linear_predictor, sigmoid
from wardlink.operators.cox import fit_cox
from wardlink.operators.groups import aggregate
from wardlink.operators.regression import fit_logistic
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.plans.icu.outcomes import live_discharges
from wardlink.plans.icu.variables import with_stay_variables
from wardlink.plans.reports.survival import with_follow_up
from wardlink.session import create_small_dataframe
from wardlink.sources.registers import Source
from wardlink.sources.scratch import materialize
from wardlink.study import NEURO_STUDY, Study

DIED_IN_30_DAYS = died_within("days_alive", 30)

# Effects are per ten years of age and per ten points of SAPS 3.
CASE_MIX_TERMS = {
    "age_10": "age / 10",
    "sex_female": "sex_female",
    "saps_10": "saps_total_score / 10",
    "any_amv": "any_amv",
}

# Reference category for the diagnosis group indicators.
BASELINE_GROUP = "TBI"

_COMPLETE_CASE = f"saps_total_score IS NOT NULL AND age <= {MAX_PLAUSIBLE_AGE}"

_DISCHARGE_FLAGS = (
    "any_amv",
    "dnr",
    "respiratory_instability_markers",
    "hemodynamic_instability_markers",
)


def mortality_terms(groups: Sequence[str], study: Study) -> dict[str, str]:
    """Return mortality model terms by name: case mix and indicators for non-baseline `groups`."""
    non_baseline = [
        group for group in study.dx_rules if group in groups and group != BASELINE_GROUP
    ]
    return CASE_MIX_TERMS | {
        f"dx_{group}": f"int(dx_group = '{group}')" for group in non_baseline
    }


def mortality_odds_model(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Estimate adjusted odds ratios for 30-day mortality in cohort patients with a SAPS 3 score.

    The result is empty unless there are both deaths and survivors.
    """
    cohort = cohort_patients(spark, source, study, ["saps_total_score", "any_amv"])
    patients = materialize(cohort.filter(_COMPLETE_CASE))
    terms = mortality_terms(
        patients.selectExpr("collect_set(dx_group)").first()[0], study
    )
    rows = [
        (term, np.exp(coefficient), fit.n_rows, fit.n_events)
        for fit in fit_logistic(patients, list(terms.values()), DIED_IN_30_DAYS)
        for term, coefficient in zip(terms, fit.coefficients[1:])
    ]
    return create_small_dataframe(
        spark,
        rows,
        "term string, odds_ratio double, n_patients bigint, n_deaths bigint",
    )


def survival_hazard_model(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Estimate mortality hazard ratios over full follow-up in cohort patients with a SAPS 3 score.

    The Cox model is stratified by diagnosis group. The result is empty if there are no deaths.
    """
    cohort = cohort_patients(
        spark, source, study, ["saps_total_score", "any_amv", "dnr"]
    )
    patients = with_follow_up(cohort.filter(_COMPLETE_CASE), study)
    terms = CASE_MIX_TERMS | {"dnr": "dnr"}
    fit = fit_cox(
        patients,
        list(terms.values()),
        stratum="dx_group",
        time="time_days",
        event="died",
    )
    hazard_ratios = zip(terms, np.exp(fit.coefficients)) if fit else ()
    rows = [(term, ratio, fit.n_rows, fit.n_events) for term, ratio in hazard_ratios]
    return create_small_dataframe(
        spark,
        rows,
        "term string, hazard_ratio double, n_patients bigint, n_deaths bigint",
    )


def after_hours_weighted_effect(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Compute crude and propensity-weighted early readmission rates by after-hours discharge flag.

    Each stay is weighted by its fitted probability of belonging to the other group. These
    overlap weights (Li, Morgan and Zaslavsky, 2018) are bounded, so no stay dominates.
    `weighted_saps` shows covariate balance. The result is empty unless both groups are present.
    """
    variables = ("icu_discharge_afterhours", "saps_total_score", *_DISCHARGE_FLAGS)
    stays = materialize(
        with_stay_variables(
            spark, source, live_discharges(spark, source), variables, study
        )
        .filter("saps_total_score IS NOT NULL")
        .selectExpr(
            "icu_discharge_afterhours AS afterhours", "returned_72h", *variables[1:]
        )
    )
    terms = ["saps_total_score / 10", *_DISCHARGE_FLAGS]
    fits = fit_logistic(stays, terms, "afterhours")
    log_odds = linear_predictor(fits[0].coefficients, terms) if fits else "double(NULL)"
    weighted = stays.selectExpr("*", f"abs(afterhours - {sigmoid(log_odds)}) AS weight")
    return aggregate(
        weighted.filter("weight IS NOT NULL"),
        ["afterhours"],
        n_stays="count(*)",
        weight_sum="sum(weight)",
        crude_return_rate="avg(returned_72h)",
        weighted_return_rate="try_divide(sum(weight * returned_72h), sum(weight))",
        weighted_saps="try_divide(sum(weight * saps_total_score), sum(weight))",
    )
