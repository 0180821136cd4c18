"""Hospital care analyses: episodes, transfers, readmissions and days at home."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.dates import year_of
from wardlink.operators.groups import aggregate, with_previous
from wardlink.operators.intervals import with_count_in_window
from wardlink.operators.joins import lookup_join
from wardlink.operators.skew import has_hot_key, estimate_task_count
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.sources.registers import Source, read_hospitals, read_register
from wardlink.study import NEURO_STUDY, Study

# An admission up to this many days after a discharge continues the same care episode.
HANDOVER_DAYS = 1

# Last day of an admission. Falls back to the admission date if the discharge is null or earlier.
_LAST_DAY = "greatest(indatum, utdatum)"

# Days per bitmask, leaving room to shift within a signed 64-bit integer.
_MASK_DAYS = 60


def care_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Merge each patient's overlapping or adjacent admissions into care episodes.

    Admissions are deduplicated and pre-aggregated by start day, so the window functions process at
    most one row per patient and day. In both steps the partition count scales with the register to
    keep partition sizes stable. This requires a row count, so calling this triggers a Spark action.
    """
    register = read_register(spark, source, "par")
    day_keys = ["lopnr", "indatum"]
    admissions = register.dropna(subset=day_keys)
    n_partitions = estimate_task_count(register)
    # A hot key must be deduplicated and partially aggregated before it is shuffled to one task.
    if not has_hot_key(admissions, day_keys, n_partitions):
        admissions = admissions.repartition(n_partitions, *day_keys)
    admission_days = aggregate(
        admissions.distinct(),
        day_keys,
        until=f"max({_LAST_DAY})",
        admissions="count(*)",
        hospitals="collect_set(sjukhus)",
    )
    window = "PARTITION BY lopnr ORDER BY indatum"
    prev_end_day = (
        f"max(until) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_new_episode = (
        f"(bigint(indatum) - {prev_end_day} > {HANDOVER_DAYS}) IS NOT FALSE"
    )
    by_hospital = (
        admission_days.repartition(n_partitions, "lopnr")
        .selectExpr("*", f"{is_new_episode} AS opens")
        .selectExpr("*", f"int(count_if(opens) OVER ({window})) AS episode_no")
        .selectExpr("*", "posexplode_outer(hospitals) AS (place, sjukhus)")
    )
    return aggregate(
        by_hospital,
        ["lopnr", "episode_no"],
        first_day="min(indatum)",
        last_day="max(until)",
        n_admissions="sum(if(place > 0, 0, admissions))",
        n_hospitals="count(DISTINCT sjukhus)",
    )


def hospital_transfer_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Count transfers between each pair of listed hospitals, with the receiving centre.

    A transfer is a visit that starts at another hospital on the day the patient's previous visit
    ended, or the day after. Among visits with the same dates, those at a tertiary centre sort last.
    """
    visits = (
        read_register(spark, source, "par")
        .filter("lopnr IS NOT NULL AND utdatum >= indatum")
        .select("lopnr", "sjukhus", "indatum", "utdatum")
        .distinct()
        .join(read_hospitals(spark, source), "sjukhus")
    )
    visit_pairs = with_previous(
        visits,
        "lopnr",
        block="floor(indatum / 32)",
        order=["indatum", "utdatum", "center_name IS NOT NULL", "sjukhus"],
        value="struct(sjukhus, utdatum, care_region)",
    )
    transfers = visit_pairs.filter(
        "sjukhus != previous.sjukhus "
        f"AND bigint(indatum) - previous.utdatum BETWEEN 0 AND {HANDOVER_DAYS}"
    )
    return aggregate(
        transfers,
        [
            "previous.sjukhus AS from_hospital",
            "sjukhus AS to_hospital",
            "center_name AS to_center",
            "int(care_region != previous.care_region) AS crosses_region",
        ],
        n_transfers="count(*)",
        n_patients="count(DISTINCT lopnr)",
    )


def hospital_readmissions(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Compute the rate of readmission to any hospital, by discharging hospital and year.

    Admissions on the day of discharge or the day after are transfers; they neither count as a
    readmission nor rule out a later one.
    """
    admissions = read_register(spark, source, "par").filter("lopnr IS NOT NULL")
    discharges = (
        admissions.filter("sjukhus IS NOT NULL AND utdatum >= indatum")
        .select("lopnr", "sjukhus", "utdatum")
        .distinct()
    )
    flagged_discharges = with_count_in_window(
        discharges,
        admissions.selectExpr("lopnr", "indatum AS time"),
        "lopnr",
        opens=f"bigint(utdatum) + {HANDOVER_DAYS + 1}",
        width=within_days - HANDOVER_DAYS,
        at_most=1,
        name="readmitted",
        crowded=False,
    )
    return aggregate(
        flagged_discharges,
        ["sjukhus", f"{year_of('utdatum')} AS discharge_year"],
        n_discharges="count(*)",
        n_readmitted="sum(readmitted)",
        readmission_rate="avg(readmitted)",
    )


def days_alive_out_of_hospital(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY, horizon: int = 90
) -> DataFrame:
    """Count each cohort patient's days dead, in hospital and at home during follow-up.

    Follow-up lasts `horizon` days from the index admission. Each admission is encoded as a bitmask
    with one bit per day it covers. The masks are aggregated with `bit_or`, so overlapping and
    duplicate admissions count once without a sort.
    """
    patients = cohort_patients(spark, source, study).selectExpr(
        "lopnr",
        "dx_group",
        "bigint(par_adm_date) AS day_zero",
        f"int(greatest(least(days_alive, {horizon:d}), 0)) AS days_lived",
    )
    admissions = read_register(spark, source, "par").filter("indatum IS NOT NULL")
    # No patient is dropped here, because the index admission covers day 0.
    spells = (
        lookup_join(admissions, patients, ["lopnr"], "inner")
        .selectExpr(
            "*", "indatum - day_zero AS enters", f"{_LAST_DAY} - day_zero + 1 AS leaves"
        )
        .filter(f"enters < {horizon:d} AND leaves > 0")
    )
    hospital_days = " + ".join(
        f"bit_count(bit_or({_days_before_mask('least(leaves, days_lived)', start_day)} "
        f"& ~{_days_before_mask('enters', start_day)}))"
        for start_day in range(0, horizon, _MASK_DAYS)
    )
    totals = aggregate(
        spells, ["lopnr", "dx_group", "days_lived"], days_in_hospital=hospital_days
    )
    return totals.selectExpr(
        "lopnr",
        "dx_group",
        f"{horizon:d} - days_lived AS days_dead",
        "days_in_hospital",
        "days_lived - days_in_hospital AS days_at_home",
    )


def _days_before_mask(day_expr: str, start_day: int) -> str:
    """Build SQL for a bitmask from `start_day` with a bit set for each day before `day_expr`."""
    return f"(shiftleft(1L, int(least(greatest({day_expr} - {start_day}, 0), {_MASK_DAYS}))) - 1)"
