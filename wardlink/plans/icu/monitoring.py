"""Risk-adjusted CUSUM monitoring of mortality per unit (Steiner et al., 2000)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.operators.cusum import with_cusum
from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join_counted
from wardlink.plans.icu.outcomes import SCORE_BAND, scored_stays
from wardlink.sources.registers import Source
from wardlink.sources.scratch import working_tables


def unit_mortality_cusum(
    spark: SparkSession, source: Source, odds_ratio: float = 2.0, limit: float = 4.5
) -> DataFrame:
    """Compute a risk-adjusted CUSUM chart of 30-day mortality per unit, one row per scored stay.

    `cusum` is the log-likelihood ratio for the hypothesis that the unit's recent odds of death are
    `odds_ratio` times the expected odds. `alarm` is 1 while `cusum` is at least `limit`; an alarm
    does not reset it. `expected_risk` is the mortality rate of all stays in the same SAPS 3 band,
    as in `unit_mortality_ratios`. `stay_no` numbers a unit's stays by start time, then stay ID.
    """
    if odds_ratio <= 0:
        raise ValueError(f"{odds_ratio} is not an odds ratio.")
    order_by = ["inskrtidpunkt", "vtfid_lopnr"]
    weight = f"died_30d * ln({odds_ratio}D) - log1p({odds_ratio - 1}D * expected_risk)"
    with working_tables(spark) as stage:
        scored = scored_stays(spark, source)
        stays = stage(
            scored.selectExpr("avdnamn", *order_by, "died_30d", f"{SCORE_BAND} AS band")
        )
        risks = stage(
            aggregate(stays, ["band"], expected_risk="sum(died_30d) / count(*)")
        )
        chart = with_cusum(
            lookup_join_counted(stays, risks, ["band"]), "avdnamn", order_by, weight
        )
    return chart.selectExpr(
        "vtfid_lopnr",
        "avdnamn",
        "place AS stay_no",
        "died_30d",
        "expected_risk",
        "cusum",
        f"int(cusum >= {limit}D) AS alarm",
    )
