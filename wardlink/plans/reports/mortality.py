"""Reports on crude mortality, standardised mortality and causes of death."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.codes import NO_CODE, category, first_code
from wardlink.functions.dates import year_of
from wardlink.functions.patients import SEX_FEMALE, age_band, died_within
from wardlink.operators.groups import TOTAL, aggregate, first_per_key
from wardlink.plans.cohort.deaths import DEATH_DAY
from wardlink.plans.cohort.diagnoses import classified_admissions
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.sources.registers import Source, read_register
from wardlink.study import NEURO_STUDY, Study


def mortality_by_subgroup(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Compute crude mortality by diagnosis group, consciousness and sex, with all subtotals."""
    patients = cohort_patients(
        spark, source, study, ["sir_consciousness_level"]
    ).selectExpr(
        "dx_group",
        "coalesce(sir_consciousness_level, 'unknown') AS consciousness_level",
        "if(sex_female = 1, 'female', 'male') AS sex",
        "days_alive",
    )
    dimensions = ["dx_group", "consciousness_level", "sex"]
    deaths = [
        f"sum({died_within('days_alive', n)}) AS deaths_{n}"
        for n in study.mortality_days
    ]
    measures = [
        "count(*) AS n_patients",
        *deaths,
        f"avg({died_within('days_alive', 30)}) AS rate_30",
    ]
    return (
        patients.cube(*dimensions).agg(*map(F.expr, measures)).fillna(TOTAL, dimensions)
    )


def standardised_mortality_trend(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Compute crude and standardised 30-day mortality of admissions by diagnosis group and year.

    The standard population is the group's own sex and age-band distribution over all years, so
    trends in the standardised rate are not confounded by an ageing patient population.
    """
    strata = aggregate(
        classified_admissions(spark, source, study, with_deaths=True),
        [
            "dx_group",
            f"{year_of('indatum')} AS adm_year",
            f"{SEX_FEMALE} AS sex_female",
            f"{age_band('alder')} AS age_band",
        ],
        admissions="count(*)",
        deaths=f"sum({died_within('death_day - indatum', 30)})",
    )
    weight_expr = "sum(admissions) OVER (PARTITION BY dx_group, sex_female, age_band)"
    return aggregate(
        strata.selectExpr("*", f"{weight_expr} AS weight"),
        ["dx_group", "adm_year"],
        n_admissions="sum(admissions)",
        n_deaths="sum(deaths)",
        crude_rate="sum(deaths) / sum(admissions)",
        standardised_rate="sum(deaths / admissions * weight) / sum(weight)",
    )


def underlying_causes(deaths: DataFrame) -> DataFrame:
    """Return one `cause_category` per patient with a valid death date, using the earliest date.

    Ties go to the lowest non-null category. The category is null if no row on that date has a code.
    """
    causes = deaths.selectExpr(
        "lopnr",
        f"{DEATH_DAY} AS death_day",
        f"{category(first_code('ulorsak'))} AS cause_category",
    )
    dated_causes = causes.filter("death_day IS NOT NULL").selectExpr(
        "*", "cause_category IS NULL AS uncoded"
    )
    earliest = first_per_key(
        dated_causes, ["lopnr"], ["death_day", "uncoded", "cause_category"]
    )
    return earliest.select("lopnr", "cause_category")


def causes_of_death_by_dx_group(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Count cohort deaths by group, cause and period: 'early' (days 0-30) or 'late' (31-365)."""
    deceased = cohort_patients(spark, source, study).filter(
        "days_alive BETWEEN 0 AND 365"
    )
    cause_counts = aggregate(
        deceased.join(underlying_causes(read_register(spark, source, "dors")), "lopnr"),
        [
            "dx_group",
            "if(days_alive <= 30, 'early', 'late') AS death_period",
            f"coalesce(cause_category, '{NO_CODE}') AS cause_category",
        ],
        n_deaths="count(*)",
    )
    period_total = "sum(n_deaths) OVER (PARTITION BY dx_group, death_period)"
    return cause_counts.selectExpr("*", f"n_deaths / {period_total} AS share_of_deaths")
