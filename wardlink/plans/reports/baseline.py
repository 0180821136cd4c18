"""Baseline characteristics table for study reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.patients import MAX_PLAUSIBLE_AGE
from wardlink.operators.groups import TOTAL, aggregate, stack_expr
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.sources.registers import Source
from wardlink.study import NEURO_STUDY, Study

_MEASURES = {
    "age": f"if(age <= {MAX_PLAUSIBLE_AGE}, age, NULL)",
    "saps": "saps_total_score",
    "minutes": "if(sir_total_time >= 0, sir_total_time, NULL)",
    "female": "sex_female",
    "unconscious": "overall_unconcious",
    "ventilated": "any_amv",
    "dnr": "dnr",
}


def cohort_baseline_table(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Summarise age, severity, length of stay, sex and treatment per diagnosis group and for 'ALL'.

    All statistics exclude nulls, placeholder ages and negative lengths of stay. The measures are
    integers, so they are pre-aggregated into histograms. Exact quantiles then need only one
    counter per distinct value, regardless of group size.
    """
    variables = (
        "saps_total_score",
        "sir_total_time",
        "overall_unconcious",
        "any_amv",
        "dnr",
    )
    measures = [(f"'{name}'", sql) for name, sql in _MEASURES.items()]
    unpivoted = (
        cohort_patients(spark, source, study, variables)
        .selectExpr("dx_group", stack_expr(measures, "measure", "value"))
        .selectExpr(
            f"explode(array(dx_group, '{TOTAL}')) AS dx_group", "measure", "value"
        )
    )
    histograms = aggregate(unpivoted, ["dx_group", "measure", "value"], n="count(*)")
    sum_of_squares = f"sum(n * pow({_value_expr('age')}, 2)) - {_count_expr('age')} * pow({_mean_expr('age')}, 2)"
    return aggregate(
        histograms,
        ["dx_group"],
        n_patients=_count_expr("female"),
        age_mean=_mean_expr("age"),
        age_sd=f"sqrt(try_divide(greatest({sum_of_squares}, 0), {_count_expr('age')} - 1))",
        saps_q1=_quantile_expr("saps", 0.25),
        saps_median=_quantile_expr("saps", 0.5),
        saps_q3=_quantile_expr("saps", 0.75),
        stay_minutes_median=_quantile_expr("minutes", 0.5),
        share_female=_mean_expr("female"),
        share_unconscious=_mean_expr("unconscious"),
        share_ventilated=_mean_expr("ventilated"),
        share_dnr=_mean_expr("dnr"),
    )


def _value_expr(measure: str) -> str:
    return f"if(measure = '{measure}', value, NULL)"


def _count_expr(measure: str) -> str:
    return f"sum(n) FILTER (WHERE {_value_expr(measure)} IS NOT NULL)"


def _mean_expr(measure: str) -> str:
    return f"sum(double(n) * {_value_expr(measure)}) / {_count_expr(measure)}"


def _quantile_expr(measure: str, quantile: float) -> str:
    return f"percentile({_value_expr(measure)}, {quantile}, n)"
