"""Aggregate each of the ICU register's five detail tables to one row per stay.

Each table is read once and partially aggregated before the shuffle, so stays with many rows do not
cause skew. All results are partitioned by the key used to join them to the stays.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from wardlink.functions import severity
from wardlink.functions.codes import is_one_of
from wardlink.operators.groups import aggregate
from wardlink.sources.schemas import SCHEMAS
from wardlink.study import Study

STAY_KEY = ["vtfid_lopnr"]

ARRIVAL_MEASUREMENTS = tuple(
    name
    for name in SCHEMAS["sir_saps3"].names
    if name not in (*STAY_KEY, "saps3_ventilator")
)


def arrival_assessment(saps3: DataFrame) -> DataFrame:
    """Return each stay's arrival measurements, ventilation flag, PaO2/FiO2 and source row count.

    Rows for the same stay are duplicates, so any aggregate that picks one value deduplicates them.
    """
    return aggregate(
        saps3,
        STAY_KEY,
        **{name: f"max({name})" for name in ARRIVAL_MEASUREMENTS},
        ventilated=f"max(saps3_ventilator = '{severity.VENTILATED}')",
        oxygenation="max(try_divide(saps3_pao2, saps3_fio2 / 100))",
        arrival_copies="count(*)",
    )


def worst_daily_scores(sofa: DataFrame, study: Study) -> DataFrame:
    """Return each stay's worst daily assessment scores. `sofa` may be a streaming DataFrame.

    A GCS total requires all three components in the same assessment.
    """
    high_dose_flag = severity.flag(is_one_of("noradrenalin", study.markers.high_doses))
    return aggregate(
        sofa,
        STAY_KEY,
        n_assessments="count(*)",
        sofa_worst_rls85="max(rls85)",
        sofa_worst_gcs="try_cast(min(bigint(gcs_motorik) + gcs_ogon + gcs_verbal) AS int)",
        sofa_worst_gcsm="min(gcs_motorik)",
        sofa_high_norepi_dose=f"max({high_dose_flag})",
    )


def treatment_limits(orders: DataFrame) -> DataFrame:
    """Return the distinct stays that have a treatment limitation order."""
    return orders.distinct().selectExpr("*", "true AS treatment_limited")


def procedure_findings(procedures: DataFrame, study: Study) -> DataFrame:
    """Flag procedure categories per stay by exact code match."""
    codes_by_flag = {
        "invasive_ventilation": (severity.INVASIVE_VENTILATION,),
        "non_invasive_ventilation": (severity.NON_INVASIVE_VENTILATION,),
        "respiratory_procedure": study.markers.respiratory_procedures,
        "circulatory_procedure": study.markers.circulatory_procedures,
    }
    conditions = {
        name: is_one_of("kvakod", codes) for name, codes in codes_by_flag.items()
    }
    return _aggregate_stay_flags(procedures, conditions)


def diagnosis_findings(diagnoses: DataFrame, study: Study) -> DataFrame:
    """Flag diagnosis categories per stay by code prefix (ASCII case-insensitive)."""
    codes_by_flag = {
        "respiratory_diagnosis": study.markers.respiratory_diagnoses,
        "circulatory_diagnosis": study.markers.circulatory_diagnoses,
    }
    return _aggregate_stay_flags(
        diagnoses,
        {name: _icd10_prefix_condition(codes) for name, codes in codes_by_flag.items()},
    )


def _icd10_prefix_condition(codes: Sequence[str]) -> str:
    return (
        f"icd10 RLIKE r'(?i)^({'|'.join(map(re.escape, codes))})'" if codes else "false"
    )


def _aggregate_stay_flags(df: DataFrame, conditions: dict[str, str]) -> DataFrame:
    matched = df.filter(" OR ".join(conditions.values()))
    return aggregate(
        matched,
        STAY_KEY,
        **{name: f"bool_or({condition})" for name, condition in conditions.items()},
    )


def build_stay_aggregators(study: Study) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Map each detail table name to the function that aggregates it to one row per stay."""
    return {
        "sir_saps3": arrival_assessment,
        "sir_sofa": partial(worst_daily_scores, study=study),
        "sir_begransningar": treatment_limits,
        "sir_atgarder": partial(procedure_findings, study=study),
        "sir_diagnoser": partial(diagnosis_findings, study=study),
    }
