"""Parse the death register's date strings and aggregate death records per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.codes import ascii_upper, starts_with_any
from wardlink.functions.dates import parse_compact_date
from wardlink.operators.groups import aggregate
from wardlink.sources.registers import Source, read_register
from wardlink.study import Study

DEATH_DAY = f"unix_date({parse_compact_date('dodsdat')})"


def death_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return every death record with its parsed `death_date` and the outcome as `date_status`.

    The status is 'valid', 'rolled_over' for a day past the end of its month, 'missing' for a null
    or empty string, and 'invalid' for anything else, such as a day or month of 00.
    """
    deaths = read_register(spark, source, "dors")
    return deaths.selectExpr(
        "*", f"{parse_compact_date('dodsdat')} AS death_date"
    ).selectExpr(
        "*",
        """CASE
            WHEN coalesce(dodsdat, '') = '' THEN 'missing'
            WHEN death_date IS NULL THEN 'invalid'
            WHEN day(death_date) = try_cast(substr(dodsdat, 7, 2) AS int) THEN 'valid'
            ELSE 'rolled_over'
        END AS date_status""",
    )


def first_deaths(deaths: DataFrame) -> DataFrame:
    """Return one row per patient with the earliest parseable date as `death_day`, or null.

    A patient has a death record within n days exactly when the earliest one is within n days, so
    this can replace the register in a join without causing fan-out.
    """
    return aggregate(deaths, ["lopnr"], death_day=f"bigint(min({DEATH_DAY}))")


def aggregate_deaths(deaths: DataFrame, study: Study, *, all_causes: bool) -> DataFrame:
    """Return each patient's earliest `bleed_death_day` and, if `all_causes`, earliest `death_day`.

    The diagnosis rules need only `bleed_death_day`, which few patients have. A job that also needs
    `death_day` gets both from one scan and one join.
    """
    is_bleed_death = starts_with_any(ascii_upper("ulorsak"), study.bleed_causes)
    if not all_causes:
        return first_deaths(deaths.filter(is_bleed_death)).toDF(
            "lopnr", "bleed_death_day"
        )
    death_days = deaths.selectExpr(
        "lopnr", f"bigint({DEATH_DAY}) AS day", f"{is_bleed_death} AS of_bleed"
    )
    bleed_day_expr = "min(day) FILTER (WHERE of_bleed)"
    return aggregate(
        death_days, ["lopnr"], bleed_death_day=bleed_day_expr, death_day="min(day)"
    )
