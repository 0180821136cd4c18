"""Link intensive-care stays to hospital admissions. The two registers have no common episode id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.diagnosis import UNCLASSIFIED, dx_rank
from wardlink.operators.groups import first_per_key
from wardlink.operators.joins import join_within_distance
from wardlink.operators.numbering import number_within
from wardlink.operators.skew import has_hot_key
from wardlink.plans.cohort.admissions import (
    INTRADAY_ORDER,
    admission_days,
    study_admissions,
    with_order_columns,
)
from wardlink.plans.cohort.diagnoses import classified_admissions
from wardlink.plans.cohort.stays import START_DAY, STAY_COLUMNS, study_unit_stays
from wardlink.sources.registers import Source, has_result
from wardlink.study import NEURO_STUDY, Study, TiePolicy

LINK_COLUMNS = (
    "vtfid_lopnr",
    "hadm_id",
    *STAY_COLUMNS[1:],
    "indatum",
    "utdatum",
    "mvo",
    "sjukhus",
)

LINKS_TABLE = "links_with_dx_groups"

# Maximum number of a stay's links that are sorted in one block.
IDS_PER_BLOCK = 65_536


def link(
    stays: DataFrame,
    admissions: DataFrame,
    study: Study,
    *,
    keys: Sequence[str] = ("lopnr",),
    crowded: bool = False,
) -> DataFrame:
    """Join each stay to its patient's admissions that start within the study's linkage window.

    The result has the columns of both inputs plus the stay's `start_day`. Set `crowded` if
    admissions per patient and day are unbounded. Stream-stream joins pass a salt in `keys` instead.
    """
    day_columns = ("indatum", "start_day")
    return join_within_distance(
        admissions,
        _with_start_day(stays),
        keys,
        day_columns,
        study.link_days,
        crowded=crowded,
    )


def find_unlinked_stays(
    stays: DataFrame, admissions: DataFrame, study: Study
) -> DataFrame:
    """Return the stays for which `link` finds no matching admission."""
    days = admissions.select("lopnr", "indatum").distinct()
    return _join_admission_days(stays, days, study, "anti")


def stay_admission_links(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return all links between study-unit stays and eligible admissions at study hospitals."""
    if has_result(source, LINKS_TABLE):
        return source[LINKS_TABLE].select(*LINK_COLUMNS)
    admissions = study_admissions(spark, source, study, with_ids=True)
    links = link(
        study_unit_stays(spark, source, study), admissions, study, crowded=True
    )
    return links.select(*LINK_COLUMNS)


def links_with_dx_groups(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return every link with its admission's code lists and diagnosis group, including OTHER.

    The source may provide a precomputed result for the same study as `LINKS_TABLE`.
    """
    if has_result(source, LINKS_TABLE):
        return source[LINKS_TABLE]
    admissions = classified_admissions(spark, source, study, with_ids=True)
    links = link(
        study_unit_stays(spark, source, study), admissions, study, crowded=True
    )
    return links.select(*LINK_COLUMNS, "diagnos", "op", "dx_group")


def ranked_links(
    spark: SparkSession, source: Source, study: Study, policy: TiePolicy
) -> DataFrame:
    """Rank each stay's links from 1 as `dx_order`, excluding group OTHER.

    Links are ordered by `policy`, then `hadm_id`. A stay with a shared patient id can link to any
    number of admissions. If a patient and linkage window form a hot key, the links are ranked in
    blocks of consecutive ids, which takes three shuffles instead of one.
    """
    links = links_with_dx_groups(spark, source, study)
    ranked = _rank_classified_admissions(links, study)
    skew_keys = ["lopnr", f"floor(indatum / {2 * study.link_days + 1:d})"]
    if has_hot_key(admission_days(spark, source, study), skew_keys):
        with_block_ids = ranked.selectExpr("*", f"hadm_id div {IDS_PER_BLOCK} AS block")
        ranked = number_within(
            with_block_ids, "vtfid_lopnr", [*policy.value, "block"], "hadm_id", "place"
        )
    else:
        window_spec = (
            f"PARTITION BY vtfid_lopnr ORDER BY {', '.join(policy.value)}, hadm_id"
        )
        ranked = ranked.selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
    return ranked.selectExpr(*links.columns, "int(place) AS dx_order")


def links_ranked_time_first(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Rank each stay's classified links by earliest admission, then by the diagnosis hierarchy."""
    return ranked_links(spark, source, study, TiePolicy.TIME_FIRST)


def links_ranked_dx_first(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Rank each stay's classified links by the diagnosis hierarchy, then by earliest admission."""
    return ranked_links(spark, source, study, TiePolicy.DX_FIRST)


def best_admission_per_day(
    classified: DataFrame, study: Study, keep: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate classified admissions to the top-ranked one per patient and day.

    Both tie policies order same-day admissions identically, so no other can be a best link.
    Linking these gives a stay at most one match per day of the window. The result has `lopnr`,
    `indatum`, `dx_rank`, `dx_group` and the columns in `keep`. Ties are broken by `hadm_id` if it
    is in `keep`, and otherwise by the sort columns that determine it.
    """
    key_columns = ["lopnr", "indatum"]
    value_columns = ["dx_rank", "dx_group", *keep]
    tie_breakers = ["hadm_id"] if "hadm_id" in keep else INTRADAY_ORDER
    required_columns = dict.fromkeys([*key_columns, *value_columns, *tie_breakers])
    candidates = with_order_columns(
        _rank_classified_admissions(classified, study), study
    ).select(*required_columns)
    return first_per_key(candidates, key_columns, ["dx_rank", *tie_breakers]).select(
        *key_columns, *value_columns
    )


def select_best_links(
    stays: DataFrame, candidates: DataFrame, study: Study
) -> DataFrame:
    """Select each stay's best link under the study's tie policy, without ranking the others.

    `candidates` is the output of `best_admission_per_day`.
    """
    links = _join_admission_days(stays, candidates, study, "inner")
    return first_per_key(links, ["vtfid_lopnr"], study.tie_policy.value)


def _join_admission_days(
    stays: DataFrame, days: DataFrame, study: Study, how: str
) -> DataFrame:
    day_columns = ("start_day", "indatum")
    max_distance = study.link_days
    joined = join_within_distance(
        _with_start_day(stays),
        days,
        ["lopnr"],
        day_columns,
        max_distance,
        how,
        crowded=True,
    )
    return joined.drop("start_day")


def _with_start_day(stays: DataFrame) -> DataFrame:
    return stays.selectExpr("*", f"{START_DAY} AS start_day")


def _rank_classified_admissions(classified: DataFrame, study: Study) -> DataFrame:
    return classified.filter(f"dx_group != '{UNCLASSIFIED}'").selectExpr(
        "*", f"{dx_rank('dx_group', study.tie_ranks)} AS dx_rank"
    )
