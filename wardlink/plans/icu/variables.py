"""Catalogue of stay variables, each defined once with the detail tables it depends on."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions import severity
from wardlink.functions.severity import flag, flag_if_known
from wardlink.operators.groups import aggregate
from wardlink.plans.icu.details import build_stay_aggregators
from wardlink.sources.registers import Source, has_result, read_register
from wardlink.sources.schemas import SCHEMAS
from wardlink.study import NEURO_STUDY, Study

SAPS_TABLE = "sir_saps3"
SOFA_TABLE = "sir_sofa"
TREATMENT_LIMITS_TABLE = "sir_begransningar"
PROCEDURES_TABLE = "sir_atgarder"
DIAGNOSES_TABLE = "sir_diagnoser"

DESCRIPTIVES_TABLE = "icu_stay_descriptives"


class StayVariable:
    """A SQL expression over the stay table's columns and the per-stay aggregates of `tables`."""

    def __init__(self, sql: str, *tables: str) -> None:
        self.sql = sql
        self.tables = tables


def build_variable_catalogue(study: Study) -> dict[str, StayVariable]:
    """Return all stay variables by name, in the column order of the study table.

    The names match those used by the study's analyses, including the misspelling "unconcious".
    """
    arrival_scores = {"gcs": ["saps3_gcs"], "rls": ["saps3_rls85"]}
    overall_scores = {
        "gcs": ["saps3_gcs", "sofa_worst_gcs"],
        "rls": ["saps3_rls85", "sofa_worst_rls85"],
    }
    hours, limits = study.office_hours, study.limits

    def threshold_flag(measurement: str, operator: str, limit: float) -> StayVariable:
        return StayVariable(
            flag_if_known(f"{measurement} {operator} {limit}D"), SAPS_TABLE
        )

    return {
        # Basic stay attributes.
        "sir_icu_name": StayVariable("avdnamn"),
        "sir_hospital_type": StayVariable(severity.hospital_type("sjukhustyp")),
        "sir_adm_time": StayVariable("inskrtidpunkt"),
        "sir_dsc_time": StayVariable("utskrtidpunkt"),
        "sir_total_time": StayVariable("vardtidminuter"),
        "admission_height": StayVariable("lengd"),
        "admission_weight": StayVariable("ankivavikt"),
        "bmi": StayVariable("try_divide(ankivavikt, lengd * lengd)"),
        "dnr": StayVariable(flag("treatment_limited"), TREATMENT_LIMITS_TABLE),
        # Time of discharge.
        "icu_discharge_daytime": StayVariable(severity.daytime("utskrtidpunkt", hours)),
        "icu_discharge_nighttime": StayVariable(severity.night_time("utskrtidpunkt")),
        "icu_discharge_afterhours": StayVariable(
            severity.after_hours("utskrtidpunkt", hours)
        ),
        # Consciousness. Lower is worse on the GCS; higher is worse on the RLS85.
        "saps_gcs": StayVariable("saps3_gcs", SAPS_TABLE),
        "saps_gcsm": StayVariable("saps3_gcs_motorik", SAPS_TABLE),
        "saps_rls85": StayVariable("saps3_rls85", SAPS_TABLE),
        "sofa_worst_rls85": StayVariable("sofa_worst_rls85", SOFA_TABLE),
        "sofa_worst_gcs": StayVariable("sofa_worst_gcs", SOFA_TABLE),
        "sofa_worst_gcsm": StayVariable("sofa_worst_gcsm", SOFA_TABLE),
        "overall_worst_rls85": StayVariable(
            "greatest(saps3_rls85, sofa_worst_rls85)", SAPS_TABLE, SOFA_TABLE
        ),
        "overall_worst_gcs": StayVariable(
            "least(saps3_gcs, sofa_worst_gcs)", SAPS_TABLE, SOFA_TABLE
        ),
        "overall_worst_gcsm": StayVariable(
            "least(saps3_gcs_motorik, sofa_worst_gcsm)", SAPS_TABLE, SOFA_TABLE
        ),
        "saps_obtunded": StayVariable(severity.obtunded(**arrival_scores), SAPS_TABLE),
        "overall_obtunded": StayVariable(
            severity.obtunded(**overall_scores), SAPS_TABLE, SOFA_TABLE
        ),
        "saps_unconcious": StayVariable(
            severity.unconscious(**arrival_scores), SAPS_TABLE
        ),
        "overall_unconcious": StayVariable(
            severity.unconscious(**overall_scores), SAPS_TABLE, SOFA_TABLE
        ),
        "sir_consciousness_level": StayVariable(
            severity.consciousness_level("saps3_gcs", "saps3_rls85"), SAPS_TABLE
        ),
        # Respiration.
        "saps_amv": StayVariable(flag_if_known("ventilated"), SAPS_TABLE),
        "kva_imv": StayVariable(flag("invasive_ventilation"), PROCEDURES_TABLE),
        "kva_niv": StayVariable(flag("non_invasive_ventilation"), PROCEDURES_TABLE),
        "any_amv": StayVariable(
            flag("ventilated OR invasive_ventilation OR non_invasive_ventilation"),
            SAPS_TABLE,
            PROCEDURES_TABLE,
        ),
        "saps_pfi": StayVariable("oxygenation", SAPS_TABLE),
        "saps_pao2": StayVariable("saps3_pao2", SAPS_TABLE),
        "saps_hypoxia": threshold_flag("saps3_pao2", "<", limits.hypoxia),
        "ards": StayVariable(
            severity.ards("oxygenation", "ventilated", limits.ards), SAPS_TABLE
        ),
        "respiratory_instability_markers": StayVariable(
            flag("respiratory_diagnosis OR respiratory_procedure"),
            PROCEDURES_TABLE,
            DIAGNOSES_TABLE,
        ),
        # Circulation. The register records only minimum blood pressure and maximum heart rate.
        "saps_min_sbp": StayVariable("saps3_systbtmin", SAPS_TABLE),
        "saps_max_hr": StayVariable("saps3_hjartfrekvmax", SAPS_TABLE),
        "saps_tachycardia": threshold_flag(
            "saps3_hjartfrekvmax", ">", limits.tachycardia
        ),
        "saps_bradycardia": threshold_flag(
            "saps3_hjartfrekvmax", "<", limits.bradycardia
        ),
        "saps_hypotension": threshold_flag("saps3_systbtmin", "<", limits.hypotension),
        "saps_hypertension": threshold_flag(
            "saps3_systbtmin", ">", limits.hypertension
        ),
        "hemodynamic_instability_markers": StayVariable(
            flag("circulatory_diagnosis OR circulatory_procedure"),
            PROCEDURES_TABLE,
            DIAGNOSES_TABLE,
        ),
        "sofa_high_norepi_dose": StayVariable(
            "coalesce(sofa_high_norepi_dose, 0)", SOFA_TABLE
        ),
        # General severity.
        "saps_total_score": StayVariable("saps3_score", SAPS_TABLE),
        "saps_min_ph": StayVariable("saps3_phmin", SAPS_TABLE),
        "saps_max_temp": StayVariable("saps3_kroppstempmax", SAPS_TABLE),
        "saps_acidosis": threshold_flag("saps3_phmin", "<", limits.acidosis),
        "saps_hypothermia": threshold_flag(
            "saps3_kroppstempmax", "<", limits.hypothermia
        ),
    }


STAY_VARIABLES = tuple(build_variable_catalogue(NEURO_STUDY))


def required_stay_columns(names: Sequence[str], study: Study) -> list[str]:
    """Return the stay table columns referenced by the named variables."""
    catalogue = build_variable_catalogue(study)
    tokens = {
        token for name in names for token in re.findall(r"\w+", catalogue[name].sql)
    }
    return [column for column in SCHEMAS["sir_basdata"].names if column in tokens]


def with_stay_variables(
    spark: SparkSession,
    source: Source,
    stays: DataFrame,
    names: Sequence[str],
    study: Study = NEURO_STUDY,
) -> DataFrame:
    """Add the named variables to `stays`, preserving the row count.

    Only the required detail tables are read. Their aggregated columns remain in the result, and
    Spark prunes any that are not selected downstream. If the source contains the same study's
    precomputed descriptives under `DESCRIPTIVES_TABLE`, they are used instead of the detail tables.
    """
    catalogue = build_variable_catalogue(study)
    variables = {name: catalogue[name] for name in names}
    detail_variables = [name for name in names if catalogue[name].tables]
    if detail_variables and has_result(source, DESCRIPTIVES_TABLE):
        stays = _join_stored_descriptives(
            stays, source[DESCRIPTIVES_TABLE], detail_variables
        )
        variables |= {name: StayVariable(name) for name in detail_variables}
    for table, aggregator in build_stay_aggregators(study).items():
        if any(table in variable.tables for variable in variables.values()):
            stays = stays.join(
                aggregator(read_register(spark, source, table)), "vtfid_lopnr", "left"
            )
    other_columns = [column for column in stays.columns if column not in variables]
    return stays.selectExpr(
        *other_columns,
        *(f"{variable.sql} AS {name}" for name, variable in variables.items()),
    )


def _join_stored_descriptives(
    stays: DataFrame, descriptives: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Join precomputed detail-table variables, which are identical for all rows of a stay ID."""
    # A struct key makes the join null-safe: a null ID gets the values of a stay without details.
    join_key = "struct(vtfid_lopnr) AS _stay"
    per_stay = aggregate(
        descriptives, [join_key], **{name: f"max({name})" for name in names}
    )
    return stays.selectExpr("*", join_key).join(per_stay, "_stay", "left").drop("_stay")
