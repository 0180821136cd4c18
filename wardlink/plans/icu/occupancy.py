"""Daily bed occupancy per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.dates import DAY, date_of, utc_day
from wardlink.operators.groups import aggregate
from wardlink.sources.registers import Source, read_register


def icu_daily_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the stay count, occupied bed-seconds and peak occupancy per unit and UTC day.

    A stay occupies a bed over the half-open interval [start, end) and produces two events
    regardless of its length. Events are aggregated by day first, so the per-unit window processes
    only one row per day and a busy unit's events are partitioned by day to limit skew.
    """
    unit_window = "OVER (PARTITION BY avdnamn ORDER BY day)"
    event_days = _daily_occupancy_deltas(
        read_register(spark, source, "sir_basdata")
    ).selectExpr(
        "*",
        f"sum(net) {unit_window} AS closing",
        f"lead(day) {unit_window} AS next_event_day",
    )
    # Forward-fill the closing occupancy over days without events. Explode the gaps in one-year
    # chunks, because a single mistyped discharge time can create a gap of millions of days.
    calendar = (
        event_days.selectExpr("*", "closing - net AS carried")
        .selectExpr("*", "if(closing > 0, next_event_day - 1, day) AS until")
        .selectExpr("*", "explode(sequence(day, until, 365L)) AS since")
        .selectExpr(
            "*", "explode(sequence(since, least(since + 364, until))) AS census_day"
        )
    )
    return calendar.selectExpr(
        "avdnamn",
        f"{date_of('census_day')} AS census_date",
        "if(census_day = day, carried - gone_at_midnight + arrivals, closing) AS n_stays",
        f"if(census_day = day, carried * {DAY} + net_seconds, closing * {DAY}) AS bed_seconds",
        "if(census_day = day, carried + greatest(rise, -gone_at_midnight), closing) AS peak_beds",
    ).filter("n_stays > 0")


def _daily_occupancy_deltas(stays: DataFrame) -> DataFrame:
    """Compute changes relative to the opening occupancy for each unit and day with events."""
    events = stays.filter(
        "avdnamn IS NOT NULL AND inskrtidpunkt > 0 AND utskrtidpunkt > inskrtidpunkt"
    ).selectExpr(
        "avdnamn", "stack(2, inskrtidpunkt, 1, utskrtidpunkt, -1) AS (time, step)"
    )
    deltas_by_second = aggregate(
        events,
        ["avdnamn", f"{utc_day('time')} AS day", f"time % {DAY} AS second"],
        arriving="count_if(step > 0)",
        change="sum(step)",
    )
    cumulative_change = "sum(change) OVER (PARTITION BY avdnamn, day ORDER BY second)"
    return aggregate(
        deltas_by_second.selectExpr("*", f"{cumulative_change} AS change_so_far"),
        ["avdnamn", "day"],
        net="sum(change)",
        net_seconds=f"sum(change * ({DAY} - second))",
        arrivals="sum(arriving)",
        gone_at_midnight="sum(if(second = 0, arriving - change, 0))",
        rise="max(change_so_far)",
    )
