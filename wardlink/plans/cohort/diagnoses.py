"""Classify admissions into diagnosis groups. All rules are evaluated in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.codes import ascii_upper, contains_any
from wardlink.functions.diagnosis import dx_group, meets_rule, matching_groups
from wardlink.operators.joins import lookup_join
from wardlink.plans.cohort.admissions import CLASSIFIED_TABLE, study_admissions
from wardlink.plans.cohort.deaths import aggregate_deaths
from wardlink.sources.registers import Source, has_result, read_register
from wardlink.study import NEURO_STUDY, Study


def with_code_evidence(admissions: DataFrame, study: Study) -> DataFrame:
    """Add or overwrite the rule inputs derived from codes: `dx_text` and `aneurysm_treated`."""
    dx_text = f"coalesce({ascii_upper('diagnos')}, '')"
    is_treated = contains_any(ascii_upper("op"), study.aneurysm_procedures)
    return admissions.withColumns(
        {"dx_text": F.expr(dx_text), "aneurysm_treated": F.expr(is_treated)}
    )


def with_evidence(admissions: DataFrame, deaths: DataFrame, study: Study) -> DataFrame:
    """Add all rule input columns, plus `death_day` if `deaths` (from `aggregate_deaths`) has it.

    Code strings are uppercased before the join. If this were done after it, Spark would inline the
    uppercasing into each of the fifty predicates of a downstream filter on the group.
    """
    died_within_window = (
        f"(bleed_death_day - indatum <= {study.bleed_death_days:d}) IS TRUE"
    )
    return (
        lookup_join(with_code_evidence(admissions, study), deaths, ["lopnr"])
        .selectExpr("*", f"{died_within_window} AS died_of_bleed")
        .drop("bleed_death_day")
    )


def classify(
    admissions: DataFrame, deaths: DataFrame, study: Study = NEURO_STUDY
) -> DataFrame:
    """Add `dx_group`, plus `death_day` if `deaths` (from `aggregate_deaths`) has it."""
    passthrough_columns = [
        *admissions.columns,
        *{"death_day"}.intersection(deaths.columns),
    ]
    evidence = with_evidence(admissions, deaths, study)
    return evidence.selectExpr(
        *passthrough_columns, f"{dx_group(study.dx_rules)} AS dx_group"
    )


def classified_admissions(
    spark: SparkSession,
    source: Source,
    study: Study,
    *,
    with_ids: bool = False,
    with_deaths: bool = False,
) -> DataFrame:
    """Return eligible study-hospital admissions with `dx_group` and, optionally, `death_day`.

    The source may provide a precomputed result as `CLASSIFIED_TABLE`. It must be for the same
    study and include `hadm_id` and `death_day`.
    """
    if has_result(source, CLASSIFIED_TABLE):
        include_column = {"hadm_id": with_ids, "death_day": with_deaths}
        return source[CLASSIFIED_TABLE].drop(
            *(name for name in include_column if not include_column[name])
        )
    deaths = aggregate_deaths(
        read_register(spark, source, "dors"), study, all_causes=with_deaths
    )
    return classify(
        study_admissions(spark, source, study, with_ids=with_ids), deaths, study
    )


def admission_evidence(
    spark: SparkSession, source: Source, study: Study, *, with_ids: bool = False
) -> DataFrame:
    """Return eligible study-hospital admissions with the columns needed to evaluate any rule."""
    deaths = aggregate_deaths(
        read_register(spark, source, "dors"), study, all_causes=False
    )
    return with_evidence(
        study_admissions(spark, source, study, with_ids=with_ids), deaths, study
    )


def admission_dx_groups(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return each eligible study-hospital admission with its first matching group, or OTHER."""
    classified = classified_admissions(spark, source, study, with_ids=True)
    return classified.select("hadm_id", "lopnr", "diagnos", "dx_group")


def dx_rule_members(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return one row per admission and matching rule, ignoring rule precedence."""
    evidence = admission_evidence(spark, source, study, with_ids=True)
    matching_rules = matching_groups(study.dx_rules)
    return evidence.selectExpr(
        f"explode({matching_rules}) AS dx_rule", "hadm_id", "lopnr"
    )


def admissions_matching_rule(
    spark: SparkSession, source: Source, group: str, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return admissions that match the rule for `group`, for single-disease studies."""
    evidence = admission_evidence(spark, source, study, with_ids=True)
    return evidence.filter(meets_rule(study.dx_rules[group])).select(
        "hadm_id", "lopnr", "alder"
    )


def asah_admissions(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Find aneurysmal subarachnoid haemorrhage admissions by code, treatment or cause of death."""
    return admissions_matching_rule(spark, source, "ASAH", study)
