"""Person-time and death rates by calendar year, age and time since admission (Lexis expansion)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.dates import year_of
from wardlink.functions.patients import MAX_PLAUSIBLE_AGE
from wardlink.operators.groups import aggregate
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.sources.registers import Source
from wardlink.study import NEURO_STUDY, Study

# Start of each period in days since admission: the first week, month, quarter, year, and later.
PERIOD_STARTS = (0, 8, 31, 91, 366)

# Ages are computed in quarter days so that a 365.25-day year is an integer.
_QUARTER_DAYS_PER_YEAR = 1461
_QUARTER_DAYS_PER_DECADE = 10 * _QUARTER_DAYS_PER_YEAR


def follow_up_person_time(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    period_starts: Sequence[int] = PERIOD_STARTS,
) -> DataFrame:
    """Aggregate person-days and deaths by group, calendar year, age and time since admission.

    Uses the all-site cohort. Follow-up runs from admission to death or the study's last day,
    both ends inclusive. Placeholder ages are excluded. `death_rate` is per 1,000 person-years.

    Follow-up is split only at year, age-decade and period boundaries, giving a few rows per patient
    instead of one per day. All three are monotonic, so a patient has at most one row per stratum.
    """
    periods = f"array({', '.join(f'{day:d}L' for day in sorted({0, *period_starts}))})"
    patients = (
        cohort_patients(spark, source, study.at_all_sites())
        .selectExpr(
            "*",
            f"least(bigint(days_alive), {study.last_day:d}L - par_adm_date) AS last",
        )
        .filter(f"age <= {MAX_PLAUSIBLE_AGE} AND last >= 0")
    )
    year_starts = f"""transform(sequence({year_of("par_adm_date")}, {year_of("par_adm_date + last")}),
        year -> bigint(unix_date(make_date(year, 1, 1)) - par_adm_date))"""
    decade_starts = f"""transform(sequence({_age_decade_expr("0")}, {_age_decade_expr("last")}),
        decade -> ceil((decade * {_QUARTER_DAYS_PER_DECADE} - age * {_QUARTER_DAYS_PER_YEAR}L) / 4))"""
    starts = f"filter(concat({periods}, {year_starts}, {decade_starts}), day -> day BETWEEN 0 AND last)"
    intervals = patients.selectExpr(
        "*", f"array_sort(array_distinct({starts})) AS starts"
    ).selectExpr("*", "posexplode(starts) AS (place, start)")
    strata = aggregate(
        intervals,
        [
            "dx_group",
            f"{year_of('par_adm_date + start')} AS calendar_year",
            f"int({_age_decade_expr('start')}) AS age_decade",
            f"int(array_max(filter({periods}, day -> day <= start))) AS period_start",
        ],
        n_patients="count(*)",
        person_days="sum(coalesce(get(starts, place + 1), last + 1) - start)",
        n_deaths="count_if(place + 1 = size(starts) AND days_alive = last)",
    )
    return strata.selectExpr(
        "*",
        f"n_deaths * {1000 * _QUARTER_DAYS_PER_YEAR / 4}D / person_days AS death_rate",
    )


def _age_decade_expr(day: str) -> str:
    return f"floor((age * {_QUARTER_DAYS_PER_YEAR}L + 4 * {day}) / {_QUARTER_DAYS_PER_DECADE})"
