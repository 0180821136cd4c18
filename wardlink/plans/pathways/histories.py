"""Patient hospital histories: as-of joins from stays to admissions, and frequent care pathways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.codes import category, first_code
from wardlink.functions.dates import DAY
from wardlink.operators.as_of import Direction, join_as_of
from wardlink.operators.groups import aggregate, first_per_key
from wardlink.operators.sequences import mine_frequent_sequences
from wardlink.sources.registers import Source, read_register
from wardlink.study import NEURO_STUDY, Study

# To limit skew, patients with many rows are split into blocks of this many days, one task each.
BLOCK_DAYS = 64

_START_DAY = f"if(inskrtidpunkt > 0, inskrtidpunkt div {DAY}, NULL) AS start_day"


def last_discharge_before_stay(spark: SparkSession, source: Source) -> DataFrame:
    """Join each stay to the patient's latest hospital discharge before the stay's start day.

    The discharge may be at any hospital, with no time limit. Same-day ties are broken by the latest
    admission date, then the greatest hospital code and diagnosis list. The discharge columns are
    null if the stay has no patient ID, no valid start time or no earlier discharge.
    """
    stays = read_register(spark, source, "sir_basdata").selectExpr(
        "vtfid_lopnr", "lopnr", _START_DAY
    )
    discharges = read_register(spark, source, "par").select(
        "lopnr", "utdatum", "indatum", "sjukhus", "diagnos"
    )
    joined = join_as_of(
        stays, discharges, "lopnr", ("start_day", "utdatum"), block=BLOCK_DAYS
    )
    return joined.selectExpr(
        "vtfid_lopnr",
        "lopnr",
        "indatum",
        "utdatum",
        "sjukhus",
        "diagnos",
        "start_day - utdatum AS days_since_discharge",
    )


def next_admission_after_stay(spark: SparkSession, source: Source) -> DataFrame:
    """Join each stay to the patient's first hospital admission after the stay's end day.

    The admission may be at any hospital, with no time limit, so `days_to_admission` suits a
    time-to-event analysis. Same-day ties are broken by the latest discharge date, then the greatest
    hospital code and diagnosis list. The admission columns are null if the stay has no patient ID,
    no valid end time, an end before its start, or no later admission.
    """
    has_valid_end = "utskrtidpunkt >= greatest(inskrtidpunkt, 1)"
    stays = read_register(spark, source, "sir_basdata").selectExpr(
        "vtfid_lopnr",
        "lopnr",
        f"if({has_valid_end}, utskrtidpunkt div {DAY}, NULL) AS end_day",
    )
    cols = ("indatum", "utdatum", "sjukhus", "diagnos")
    admissions = read_register(spark, source, "par").select("lopnr", *cols)
    joined = join_as_of(
        stays,
        admissions,
        "lopnr",
        ("end_day", "indatum"),
        Direction.LATER,
        block=BLOCK_DAYS,
    )
    return joined.selectExpr(
        "vtfid_lopnr", "lopnr", *cols, "indatum - end_day days_to_admission"
    )


def unit_host_hospitals(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Infer the host hospital of each named unit, which no register records.

    A study protocol for other units needs this to choose its hospitals. Each stay votes for the
    hospital of the patient's admission that starts nearest to it, within the study's link window.
    Ties are broken by the earlier admission date, then the greatest hospital code.

    `sjukhus` is the hospital with the most votes (`n_votes` out of `n_matched`), with ties broken
    by the lowest code. It is null if the unit has no matched stays.
    """
    stays = read_register(spark, source, "sir_basdata").filter("avdnamn IS NOT NULL")
    admissions = (
        read_register(spark, source, "par")
        .select("lopnr", "indatum", "sjukhus")
        .dropna()
    )
    nearest_admissions = join_as_of(
        stays.selectExpr("avdnamn", "lopnr", _START_DAY),
        admissions,
        "lopnr",
        ("start_day", "indatum"),
        Direction.NEAREST,
        same_time=True,
        within=study.link_days,
        block=BLOCK_DAYS,
    )
    votes = aggregate(
        nearest_admissions,
        ["avdnamn", "sjukhus"],
        stays="count(*)",
        rank="-count(sjukhus)",
    )
    totals = F.expr("sum(stays) AS n_stays"), F.expr("-sum(rank) AS n_matched")
    return first_per_key(votes, ["avdnamn"], ["rank", "sjukhus"], *totals).selectExpr(
        "avdnamn",
        "sjukhus",
        "n_stays",
        "n_matched",
        "-rank AS n_votes",
        "try_divide(-rank, n_matched) AS vote_share",
    )


def frequent_care_pathways(
    spark: SparkSession, source: Source, min_count: int = 10, one_in: int = 1000
) -> DataFrame:
    """Mine frequent sequences of primary diagnosis categories from patient histories.

    Steps are admissions on different days and need not be consecutive. A `pathway` is reported if
    it occurs in at least `min_count` patients and in at least 1 / `one_in` of patients with a
    diagnosis. `confidence` is the fraction of patients matching its prefix (all but the last step)
    who also match the full pathway.
    """
    admissions = read_register(spark, source, "par").selectExpr(
        "lopnr AS history",
        "indatum AS time",
        f"{category(first_code('diagnos'))} AS item",
    )
    return mine_frequent_sequences(
        admissions.dropna(), min_count=min_count, one_in=one_in
    ).selectExpr(
        "array_join(pattern, ' ') AS pathway",
        "size(pattern) AS n_steps",
        "followers AS n_patients",
        "followers / prefix_followers AS confidence",
    )
