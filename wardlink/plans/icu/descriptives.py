"""Descriptive tables for every ICU stay in the register: one per topic and one combined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.operators.skew import has_hot_key, repeat_rows
from wardlink.plans.icu.variables import (
    DESCRIPTIVES_TABLE,
    STAY_VARIABLES,
    with_stay_variables,
)
from wardlink.sources.registers import Source, has_result, read_register
from wardlink.study import NEURO_STUDY, Study


def describe_stays(
    spark: SparkSession, source: Source, *names: str, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return one row per stay, across all units, with the stay ID and the requested variables."""
    stays = read_register(spark, source, "sir_basdata")
    return with_stay_variables(spark, source, stays, names, study).select(
        "vtfid_lopnr", *names
    )


def icu_stay_descriptives(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return every stay with all variables derived from the six ICU tables.

    A stay with duplicate arrival assessments appears once per assessment row.
    """
    if has_result(source, DESCRIPTIVES_TABLE):
        return source[DESCRIPTIVES_TABLE]
    stays = read_register(spark, source, "sir_basdata")
    descriptives = with_stay_variables(
        spark, source, stays, STAY_VARIABLES, study
    ).selectExpr(
        "vtfid_lopnr", *STAY_VARIABLES, "coalesce(arrival_copies, 1) AS copies"
    )
    is_skewed = has_hot_key(read_register(spark, source, "sir_saps3"), ["vtfid_lopnr"])
    return repeat_rows(descriptives, "copies", spread=is_skewed)


def stay_basics(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stay's unit, hospital type, times, body measurements and treatment limitation."""
    return describe_stays(
        spark,
        source,
        "sir_icu_name",
        "sir_hospital_type",
        "sir_adm_time",
        "sir_dsc_time",
        "sir_total_time",
        "admission_height",
        "admission_weight",
        "bmi",
        "dnr",
    )


def discharge_time_flags(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Flag daytime, nighttime and after-hours discharges; all 0 if the discharge time is null."""
    return describe_stays(
        spark,
        source,
        "icu_discharge_daytime",
        "icu_discharge_nighttime",
        "icu_discharge_afterhours",
        study=study,
    )


def worst_consciousness_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stay's arrival, worst daily and worst overall consciousness scores."""
    return describe_stays(
        spark,
        source,
        "saps_gcs",
        "saps_gcsm",
        "saps_rls85",
        "sofa_worst_rls85",
        "sofa_worst_gcs",
        "sofa_worst_gcsm",
        "overall_worst_rls85",
        "overall_worst_gcs",
        "overall_worst_gcsm",
    )


def consciousness_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stay's consciousness flags and level, harmonised across GCS and RLS85."""
    return describe_stays(
        spark,
        source,
        "saps_obtunded",
        "overall_obtunded",
        "saps_unconcious",
        "overall_unconcious",
        "sir_consciousness_level",
    )


def respiratory_status(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return each stay's ventilation, oxygenation, hypoxia and ARDS variables."""
    return describe_stays(
        spark,
        source,
        "saps_amv",
        "kva_imv",
        "kva_niv",
        "any_amv",
        "saps_pfi",
        "saps_pao2",
        "saps_hypoxia",
        "ards",
        study=study,
    )


def saps_vital_flags(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return each stay's vital signs on arrival, with a flag per threshold (null if unknown)."""
    return describe_stays(
        spark,
        source,
        "saps_min_sbp",
        "saps_max_hr",
        "saps_tachycardia",
        "saps_bradycardia",
        "saps_hypotension",
        "saps_hypertension",
        "saps_total_score",
        "saps_min_ph",
        "saps_max_temp",
        "saps_acidosis",
        "saps_hypothermia",
        study=study,
    )


def instability_markers(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Flag respiratory and hemodynamic instability from diagnoses, procedures and doses."""
    return describe_stays(
        spark,
        source,
        "respiratory_instability_markers",
        "hemodynamic_instability_markers",
        "sofa_high_norepi_dose",
        study=study,
    )
