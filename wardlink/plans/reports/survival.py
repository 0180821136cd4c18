"""Survival analysis from hospital admission, with patients censored at the end of follow-up.

Times are whole days, so the first aggregation leaves at most one row per group and follow-up day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlink.functions.codes import starts_with_any
from wardlink.operators.groups import aggregate, stack_expr
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.plans.reports.mortality import underlying_causes
from wardlink.sources.registers import Source, read_register
from wardlink.study import NEURO_STUDY, Study

# ICD-10 code prefixes for diseases of the nervous system, stroke, head injury and brain
# tumours, as underlying causes of death.
NEUROLOGICAL_CAUSES = ("G", "I6", "S0", "C70", "C71", "C72", "D32", "D33", "D42", "D43")


def with_follow_up(patients: DataFrame, study: Study) -> DataFrame:
    """Add `time_days` and the `died` flag to cohort patients; drop those with a negative time."""
    censor_time = f"({study.last_day:d}L - par_adm_date)"
    return patients.selectExpr(
        "*",
        f"try_cast(least(days_alive, {censor_time}) AS int) AS time_days",
        f"int((days_alive <= {censor_time}) IS TRUE) AS died",
    ).filter("time_days >= 0")


def survival_curves(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Compute the Kaplan-Meier estimate for each diagnosis group on every day with a death."""
    return _build_life_table(
        with_follow_up(cohort_patients(spark, source, study), study)
    )


def cause_specific_incidence(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Compute each group's cumulative incidence of neurological and other deaths, by day of death.

    The causes are competing risks, so a separate survival curve per cause would overstate both.
    This uses the Aalen-Johansen estimator: the two risks and survival sum to 1.
    """
    causes = underlying_causes(read_register(spark, source, "dors"))
    patients = cohort_patients(spark, source, study).join(causes, "lopnr", "left")
    is_neuro_death = (
        f"died = 1 AND {starts_with_any('cause_category', NEUROLOGICAL_CAUSES)}"
    )
    cumulative_window = "OVER (PARTITION BY dx_group ORDER BY time_days)"
    return (
        _build_life_table(
            with_follow_up(patients, study),
            n_neurological=f"count_if({is_neuro_death})",
        )
        .selectExpr(
            "*",
            "n_deaths - n_neurological AS n_other",
            f"lag(survival, 1, 1) {cumulative_window} / n_at_risk AS risk_per_death",
        )
        .selectExpr(
            "dx_group",
            "time_days",
            "n_at_risk",
            "n_neurological",
            "n_other",
            f"sum(n_neurological * risk_per_death) {cumulative_window} AS neurological_risk",
            f"sum(n_other * risk_per_death) {cumulative_window} AS other_risk",
        )
    )


def survival_log_rank(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Run a log-rank test of each diagnosis group against the rest of the cohort.

    `expected` is the number of deaths that the group would have if all groups had the same
    hazard. An absolute `z_score` above 1.96 is significant at 5%; positive means excess deaths.
    """
    groups = list(study.dx_rules)
    daily_counts = aggregate(
        with_follow_up(cohort_patients(spark, source, study), study),
        ["time_days"],
        **{f"leaving_{group}": f"count_if(dx_group = '{group}')" for group in groups},
        **{
            f"deaths_{group}": f"count_if(dx_group = '{group}' AND died = 1)"
            for group in groups
        },
        all_leaving="count(*)",
        all_deaths="sum(died)",
    )
    # One row per follow-up day and a column per group gives every group a risk set on every day.
    at_risk_window = "OVER (ORDER BY time_days DESC)"
    at_risk = daily_counts.selectExpr(
        "*",
        f"sum(all_leaving) {at_risk_window} AS everyone",
        *(
            f"sum(leaving_{group}) {at_risk_window} AS at_risk_{group}"
            for group in groups
        ),
    )
    rows = [
        (f"'{g}'", f"leaving_{g}", f"deaths_{g}", f"at_risk_{g} / everyone")
        for g in groups
    ]
    variance = "all_deaths * share * (1 - share) * try_divide(everyone - all_deaths, everyone - 1)"
    return aggregate(
        at_risk.selectExpr(
            "all_deaths",
            "everyone",
            stack_expr(rows, "dx_group", "leaving", "deaths", "share"),
        ),
        ["dx_group"],
        n_patients="sum(leaving)",
        observed="sum(deaths)",
        expected="sum(all_deaths * share)",
        z_score=f"try_divide(sum(deaths - all_deaths * share), sqrt(sum({variance})))",
    ).filter("n_patients > 0")


def _build_life_table(patients: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return number at risk, deaths, `extra_aggs` and survival per group and day with a death."""
    daily_counts = aggregate(
        patients,
        ["dx_group", "time_days"],
        leaving="count(*)",
        n_deaths="sum(died)",
        **extra_aggs,
    )
    at_risk_expr = (
        "sum(leaving) OVER (PARTITION BY dx_group ORDER BY time_days DESC) AS n_at_risk"
    )
    window = Window.partitionBy("dx_group").orderBy("time_days")
    return (
        daily_counts.selectExpr(
            "dx_group", "time_days", at_risk_expr, "n_deaths", *extra_aggs
        )
        .filter("n_deaths > 0")
        .withColumn(
            "survival", F.product(F.expr("1 - n_deaths / n_at_risk")).over(window)
        )
    )
