"""ICU mortality and readmission outcomes, compared by unit, severity score and discharge time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.dates import HOUR, utc_day, year_of
from wardlink.functions.patients import died_within
from wardlink.operators.groups import aggregate, stack_expr
from wardlink.operators.intervals import with_count_in_window
from wardlink.operators.joins import lookup_join
from wardlink.plans.cohort.deaths import first_deaths
from wardlink.plans.cohort.stays import START_DAY, traceable_stays
from wardlink.plans.icu.variables import with_stay_variables
from wardlink.sources.registers import Source, read_register
from wardlink.study import NEURO_STUDY, Study

# A new stay within 4 hours of discharge is a transfer; after that, up to 72 hours, a readmission.
TRANSFER_SECONDS = 4 * HOUR
READMISSION_SECONDS = 72 * HOUR

# Stays in the same five-point SAPS 3 band are treated as equally severe.
SCORE_BAND = "floor(saps_total_score / 5)"

# Direction of each severity score: 1 if higher is worse, -1 if lower is worse.
SCORE_DIRECTIONS = {
    "saps_total_score": 1,
    "overall_worst_rls85": 1,
    "overall_worst_gcs": -1,
    "overall_worst_gcsm": -1,
}


def stays_with_deaths(spark: SparkSession, source: Source) -> DataFrame:
    """Return traceable stays with `start_year`, `death_day`, `days_to_death` and `died_30d`."""
    deaths = first_deaths(read_register(spark, source, "dors"))
    days_to_death = f"death_day - {START_DAY}"
    return lookup_join(traceable_stays(spark, source), deaths, ["lopnr"]).selectExpr(
        "*",
        f"{year_of(START_DAY)} AS start_year",
        f"try_cast({days_to_death} AS int) AS days_to_death",
        f"{died_within(days_to_death, 30)} AS died_30d",
    )


def with_early_readmission(
    spark: SparkSession, source: Source, stays: DataFrame
) -> DataFrame:
    """Add the `returned_72h` readmission flag to traceable stays; null without a discharge time."""
    window_start = f"try_add(utskrtidpunkt, {TRANSFER_SECONDS + 1})"
    width = READMISSION_SECONDS - TRANSFER_SECONDS
    start_times = traceable_stays(spark, source).selectExpr(
        "lopnr", "inskrtidpunkt AS time"
    )
    with_counts = with_count_in_window(
        stays,
        start_times,
        "lopnr",
        opens=window_start,
        width=width,
        at_most=2,
        name="n_starts",
    )
    # Exclude self-matches, which can occur when a stay's recorded end precedes its start.
    self_match = f"int((try_subtract(inskrtidpunkt, {window_start}) BETWEEN 0 AND {width - 1}) IS TRUE)"
    return with_counts.selectExpr(
        *stays.columns, f"int(n_starts > {self_match}) AS returned_72h"
    )


def stay_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return days to death, 30-day mortality and 72-hour ICU readmission for each stay."""
    return with_early_readmission(
        spark, source, stays_with_deaths(spark, source)
    ).select(
        "vtfid_lopnr",
        "lopnr",
        "start_year",
        "days_to_death",
        "died_30d",
        "returned_72h",
    )


def live_discharges(spark: SparkSession, source: Source) -> DataFrame:
    """Return live discharges that have a plausible end time, with `end_day` and outcomes."""
    stays = stays_with_deaths(spark, source).selectExpr(
        "*", f"{utc_day('utskrtidpunkt')} AS end_day"
    )
    alive = stays.filter(
        "utskrtidpunkt >= inskrtidpunkt AND (death_day > end_day) IS NOT FALSE"
    )
    return with_early_readmission(spark, source, alive)


def after_hours_discharge_outcomes(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Aggregate readmissions, 30-day post-discharge deaths and mean severity by after-hours flag.

    Stratified by hospital type and treatment limitation, which both affect discharge timing.
    """
    variables = (
        "sir_hospital_type",
        "dnr",
        "icu_discharge_afterhours",
        "saps_total_score",
    )
    return aggregate(
        with_stay_variables(
            spark, source, live_discharges(spark, source), variables, study
        ),
        [
            "coalesce(sir_hospital_type, 'unknown') AS hospital_type",
            "dnr",
            "icu_discharge_afterhours AS afterhours",
        ],
        n_stays="count(*)",
        n_returned="sum(returned_72h)",
        n_died="count_if(death_day - end_day <= 30)",
        mean_saps="avg(saps_total_score)",
    )


def scored_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the `stays_with_deaths` with a unit and a `saps_total_score`, for unit comparisons."""
    stays = stays_with_deaths(spark, source).filter("avdnamn IS NOT NULL")
    scored = with_stay_variables(spark, source, stays, ["saps_total_score"])
    return scored.filter("saps_total_score IS NOT NULL")


def unit_mortality_ratios(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ratio of observed to expected 30-day deaths per unit and year.

    A stay's expected risk is the mortality rate of all stays in its five-point SAPS 3 band.
    """
    band_counts = aggregate(
        scored_stays(spark, source),
        ["avdnamn", "start_year", f"{SCORE_BAND} AS band"],
        stays="count(*)",
        deaths="sum(died_30d)",
    )
    band_risk = (
        "sum(deaths) OVER (PARTITION BY band) / sum(stays) OVER (PARTITION BY band)"
    )
    unit_totals = aggregate(
        band_counts.selectExpr("*", f"{band_risk} AS risk"),
        ["avdnamn", "start_year"],
        n_stays="sum(stays)",
        observed="sum(deaths)",
        expected="sum(stays * risk)",
    )
    return unit_totals.selectExpr(
        "*", "try_divide(observed, expected) AS mortality_ratio"
    )


def severity_score_discrimination(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each severity score's exact ROC AUC for 30-day mortality, per year.

    The AUC is the fraction of (death, survivor) pairs in which the death has the worse score, with
    ties counting as half. Pairs are counted from score histograms to avoid a cross join.
    """
    stays = with_stay_variables(
        spark, source, stays_with_deaths(spark, source), [*SCORE_DIRECTIONS]
    )
    scores = [
        (f"'{name}'", f"{sign}L * {name}") for name, sign in SCORE_DIRECTIONS.items()
    ]
    unpivoted = stays.selectExpr(
        "start_year", "died_30d", stack_expr(scores, "score_name", "severity")
    )
    histogram = aggregate(
        unpivoted.filter("severity IS NOT NULL"),
        ["score_name", "start_year", "severity"],
        deaths="sum(died_30d)",
        survivors="sum(1 - died_30d)",
    )
    cumulative_survivors = (
        "sum(survivors) OVER (PARTITION BY score_name, start_year ORDER BY severity)"
    )
    return aggregate(
        histogram.selectExpr(
            "*", f"{cumulative_survivors} - survivors / 2 AS milder_survivors"
        ),
        ["score_name", "start_year"],
        n_stays="sum(deaths + survivors)",
        n_deaths="sum(deaths)",
        auc="try_divide(sum(deaths * milder_survivors), double(sum(deaths)) * sum(survivors))",
    )
