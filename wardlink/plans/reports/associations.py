"""Screen all prior diagnoses for associations with mortality after ICU admission."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.codes import split_categories
from wardlink.functions.patients import died_within
from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join, lookup_join_counted
from wardlink.plans.cohort.deaths import first_deaths
from wardlink.plans.cohort.selection import select_first_stays
from wardlink.plans.cohort.stays import START_DAY
from wardlink.plans.icu.outcomes import SCORE_BAND
from wardlink.plans.icu.variables import with_stay_variables
from wardlink.sources.registers import Source, read_register
from wardlink.sources.scratch import working_tables, written_out


def diagnosis_mortality_scan(
    spark: SparkSession,
    source: Source,
    days: int = 1825,
    min_exposed: int = 10,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Test each diagnosis category in the `days` before a first stay against 30-day mortality.

    Patients are stratified by five-point SAPS 3 band. `odds_ratio` is the Mantel-Haenszel estimate
    and `chi_square` its test statistic without continuity correction; each is null if its
    denominator is 0. Categories with fewer than `min_exposed` patients are not tested. `discovery`
    flags those significant under the Benjamini-Hochberg procedure at `false_discovery_rate`.

    Only exposed patients are counted per category. Unexposed counts are derived from band totals.
    """
    with working_tables(spark) as stage:
        stays = stage(_scored_first_stays(spark, source))
        band_totals = aggregate(
            stays, ["band"], n="double(count(*))", deaths="double(sum(died))"
        )
        admissions = read_register(spark, source, "par").select(
            "lopnr", "indatum", "diagnos"
        )
        exposures = (
            lookup_join(admissions, stays, ["lopnr"], "inner")
            .filter(f"day - indatum BETWEEN 1 AND {days:d}")
            .selectExpr(
                "lopnr",
                "band",
                "died",
                f"explode({split_categories('diagnos')}) category",
            )
            .distinct()
        )
        counts = aggregate(
            exposures, ["category", "band"], exposed="count(*)", died="sum(died)"
        )
        variance = "exposed * (n - exposed) * deaths * (n - deaths) / (n * n * (n - 1))"
        results = aggregate(
            lookup_join_counted(
                counts, stage(band_totals.filter("n > 1")), ["band"], "inner"
            ),
            ["category"],
            n_exposed="sum(exposed)",
            n_exposed_deaths="sum(died)",
            odds_ratio="""try_divide(sum(died * (n - exposed - deaths + died) / n),
                sum((exposed - died) * (deaths - died) / n))""",
            chi_square=f"try_divide(pow(sum(died - exposed * deaths / n), 2), sum({variance}))",
        )
        results = written_out(results.filter(f"n_exposed >= {min_exposed:d}"))
    # Safe to collect at any register size: three alphanumerics give fewer than 50,000 categories.
    chi_squares = [
        value for (value,) in results.select("chi_square").dropna().collect()
    ]
    cutoff = fdr_threshold(chi_squares, false_discovery_rate)
    return results.selectExpr(
        "*", f"int((chi_square >= double('{cutoff!r}')) IS TRUE) AS discovery"
    )


def fdr_threshold(chi_squares: Iterable[float], false_discovery_rate: float) -> float:
    """Return the smallest chi-square (1 d.f.) passing Benjamini-Hochberg, or infinity if none."""
    ranked = sorted(chi_squares, reverse=True)
    significant = (
        value
        for rank, value in enumerate(ranked, 1)
        if math.erfc(math.sqrt(value / 2)) <= false_discovery_rate * rank / len(ranked)
    )
    return min(significant, default=math.inf)


def _scored_first_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the start `day`, severity `band` and outcome of first stays with a SAPS 3 score."""
    stays = read_register(spark, source, "sir_basdata")
    first_stays = select_first_stays(
        stays.select("lopnr", "inskrtidpunkt", "vtfid_lopnr")
    )
    deaths = first_deaths(read_register(spark, source, "dors"))
    stays_with_deaths = first_stays.filter("inskrtidpunkt > 0").join(
        deaths, "lopnr", "left"
    )
    scored = with_stay_variables(spark, source, stays_with_deaths, ["saps_total_score"])
    return scored.filter("saps_total_score IS NOT NULL").selectExpr(
        "lopnr",
        f"{START_DAY} AS day",
        f"{SCORE_BAND} AS band",
        f"{died_within(f'death_day - {START_DAY}', 30)} AS died",
    )
