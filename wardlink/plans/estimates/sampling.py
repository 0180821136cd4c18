"""Reproducible random samples, matched controls and bootstrap confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.dates import year_of
from wardlink.functions.draws import random_sort_key
from wardlink.functions.patients import SEX_FEMALE
from wardlink.operators.bootstrap import bootstrap_means
from wardlink.operators.groups import aggregate, first_per_key
from wardlink.operators.joins import lookup_join
from wardlink.operators.numbering import number_rows
from wardlink.plans.cohort.admissions import (
    ADMISSION_ORDER,
    eligible_admissions,
    with_order_columns,
)
from wardlink.plans.cohort.diagnoses import admission_dx_groups
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.sources.registers import Source, read_register
from wardlink.study import NEURO_STUDY, Study

_STRATUM_COLUMNS = ["sex_female", "age_decade", "adm_year"]


def chart_review_sample(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    size: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Draw a simple random sample of `size` admissions per diagnosis group for chart review.

    `sampling_weight` is the number of admissions in the group that each sampled row represents.
    """
    admissions = admission_dx_groups(spark, source, study)
    # Spark applies the limit from a rank filter both before and after the shuffle.
    window_spec = (
        f"PARTITION BY dx_group ORDER BY {random_sort_key(seed, 'hadm_id')}, hadm_id"
    )
    ranked = admissions.selectExpr("*", f"row_number() OVER ({window_spec}) AS draw_no")
    group_sizes = aggregate(admissions, ["dx_group"], group_size="count(*)")
    return (
        ranked.filter(f"draw_no <= {size:d}")
        .join(group_sizes, "dx_group")
        .selectExpr(
            "dx_group",
            "draw_no",
            "hadm_id",
            "lopnr",
            "diagnos",
            "group_size",
            f"group_size / least(group_size, {size:d}) AS sampling_weight",
        )
    )


def matched_controls(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    per_case: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Select up to `per_case` controls per cohort patient, matched on sex, age decade and year.

    Controls are patients who were never in intensive care, matched using their first eligible
    admission. Within a stratum, controls are randomly ordered and assigned to cases round-robin,
    which samples without replacement and avoids a cross join of cases and controls.
    """
    cases = cohort_patients(spark, source, study).selectExpr(
        "lopnr",
        *_stratum_exprs("sex_female", "age", "par_adm_date"),
        "true AS is_case",
        "0L AS lot",
    )
    controls = _find_eligible_controls(spark, source, study).selectExpr(
        "*", "false AS is_case", f"{random_sort_key(seed, 'lopnr')} AS lot"
    )
    # Assign a global row number (`seat`): each stratum's controls in random order, then its cases.
    sort_columns = [*_STRATUM_COLUMNS, "is_case", "lot", "lopnr"]
    numbered_patients = number_rows(cases.unionByName(controls), sort_columns, "seat")
    stratum_stats = aggregate(
        numbered_patients,
        _STRATUM_COLUMNS,
        first_seat="min(seat)",
        n_controls="count_if(NOT is_case)",
        n_cases="count_if(is_case)",
    )
    assigned_controls = (
        lookup_join(
            numbered_patients.filter("NOT is_case"),
            stratum_stats,
            _STRATUM_COLUMNS,
            "inner",
        )
        .selectExpr("*", "seat - first_seat AS card")
        .filter(f"card < {per_case:d} * n_cases")
        .selectExpr(
            "first_seat + n_controls + try_mod(card, n_cases) AS seat",
            "int(card div nullif(n_cases, 0)) + 1 AS match_no",
            "lopnr AS control_lopnr",
            *_STRATUM_COLUMNS,
        )
    )
    numbered_cases = numbered_patients.filter("is_case").selectExpr(
        "seat", "lopnr AS case_lopnr"
    )
    return numbered_cases.join(assigned_controls, "seat").drop("seat")


def _find_eligible_controls(
    spark: SparkSession, source: Source, study: Study
) -> DataFrame:
    admissions = eligible_admissions(spark, source, study).filter("lopnr IS NOT NULL")
    icu_patients = (
        read_register(spark, source, "sir_basdata").select("lopnr").distinct()
    )
    return (
        first_per_key(
            with_order_columns(admissions, study), ["lopnr"], ADMISSION_ORDER[1:]
        )
        .join(icu_patients, "lopnr", "anti")
        .selectExpr("lopnr", *_stratum_exprs(SEX_FEMALE, "alder", "indatum"))
    )


def _stratum_exprs(sex_female: str, age: str, day: str) -> list[str]:
    exprs = (sex_female, f"int(floor({age} / 10))", year_of(day))
    return [f"{expr} AS {name}" for expr, name in zip(exprs, _STRATUM_COLUMNS)]


def bootstrap_stay_length_intervals(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    resamples: int = 1000,
    seed: int = 1,
) -> DataFrame:
    """Return the mean index stay length per diagnosis group, with a 95% bootstrap interval.

    Lengths of stay are far from normally distributed, so the interval uses the percentiles of the
    resampled means rather than their standard error. Negative lengths are excluded.
    """
    cohort = cohort_patients(spark, source, study, ["sir_total_time"])
    patients = cohort.filter("sir_total_time >= 0")
    group_means = bootstrap_means(
        patients, "dx_group", "sir_total_time", resamples=resamples, seed=seed
    )
    return aggregate(
        group_means.selectExpr("*", "explode(resampled_means) AS resampled"),
        ["dx_group", "size AS n_patients", "mean AS mean_minutes"],
        std_error="stddev(resampled)",
        ci_low="percentile(resampled, 0.025)",
        ci_high="percentile(resampled, 0.975)",
    )
