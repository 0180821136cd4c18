"""Select each cohort patient's index stay and admission, and build the study table from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.patients import SEX_FEMALE
from wardlink.operators.groups import first_per_key
from wardlink.operators.joins import fits_broadcast_threshold, make_approx_key_filter
from wardlink.plans.cohort.admissions import mortality_flags, with_center_name
from wardlink.plans.cohort.diagnoses import classified_admissions
from wardlink.plans.cohort.links import best_admission_per_day, link
from wardlink.plans.cohort.stays import START_DAY, STAY_COLUMNS, study_unit_stays
from wardlink.plans.icu.variables import (
    DESCRIPTIVES_TABLE,
    STAY_VARIABLES,
    required_stay_columns,
    with_stay_variables,
)
from wardlink.sources.registers import (
    Source,
    has_result,
    read_hospitals,
    read_register,
    with_tables,
)
from wardlink.sources.schemas import STAY_DETAIL_TABLES
from wardlink.study import NEURO_STUDY, Study

_STAY_ORDER = ("inskrtidpunkt", "vtfid_lopnr")
_INDEX_STAY_COLUMNS = ("lopnr", "vtfid_lopnr", "hadm_id", "sir_adm_time")
_INDEX_ADMISSION_COLUMNS = (
    "par_adm_date",
    "par_dsc_date",
    "age",
    "sex_female",
    "dx_group",
    "days_alive",
)


def select_first_stays(stays: DataFrame, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Select each patient's earliest stay, breaking ties by stay id, then by `tie_breakers`.

    A start time of exactly 0 is a placeholder. If it is the earliest value, the first stay cannot
    be determined and the patient is excluded.
    """
    dated_stays = stays.filter("lopnr IS NOT NULL AND inskrtidpunkt IS NOT NULL")
    first_stays = first_per_key(dated_stays, ["lopnr"], [*_STAY_ORDER, *tie_breakers])
    return first_stays.filter("inskrtidpunkt != 0")


def first_icu_stay_per_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Return each patient's first intensive-care stay in any unit."""
    stays = read_register(spark, source, "sir_basdata").select(*STAY_COLUMNS)
    return select_first_stays(stays).select("lopnr", "vtfid_lopnr", *STAY_COLUMNS[2:])


def cohort_patients(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    variables: Sequence[str] = (),
    *,
    with_ids: bool = False,
) -> DataFrame:
    """Return each patient's first stay that links to a classified admission, with its best link.

    The columns are those of `all_site_cohort`, followed by the requested stay `variables`.
    `hadm_id` is included only if `with_ids` is set, because it requires a sort of the whole
    register that no analysis needs.
    """
    id_columns = ["hadm_id"] if with_ids else []
    stays = read_register(spark, source, "sir_basdata").filter(study.in_study_unit())
    admissions = classified_admissions(
        spark, source, study, with_ids=with_ids, with_deaths=True
    )
    # Spark cannot prune columns through `first_per_key`, so prune them explicitly.
    stay_columns = dict.fromkeys(
        ["lopnr", *_STAY_ORDER, "avdnamn", *required_stay_columns(variables, study)]
    )
    admission_columns = [*id_columns, "utdatum", "sjukhus", "alder", "kon", "death_day"]
    links = link(
        _first_stay_per_day(stays.select(*stay_columns)),
        best_admission_per_day(admissions, study, admission_columns),
        study,
    )
    patients = select_first_stays(links, study.tie_policy.value)
    return with_stay_variables(spark, source, patients, variables, study).selectExpr(
        "lopnr",
        "vtfid_lopnr",
        *id_columns,
        "inskrtidpunkt AS sir_adm_time",
        "avdnamn",
        "sjukhus",
        "indatum AS par_adm_date",
        "utdatum AS par_dsc_date",
        "alder AS age",
        f"{SEX_FEMALE} AS sex_female",
        "dx_group",
        "double(death_day - indatum) AS days_alive",
        *(name for name in variables if name != "sir_adm_time"),
    )


def _first_stay_per_day(stays: DataFrame) -> DataFrame:
    """Deduplicate to the first stay per patient and day.

    Same-day stays have the same links, so only the first can be the index stay.
    """
    stays_with_day = stays.selectExpr("*", f"{START_DAY} AS day")
    return first_per_key(stays_with_day, ["lopnr", "day"], _STAY_ORDER).drop("day")


def cohort_index_stays(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return each patient's index stay, index admission, diagnosis group and days to death."""
    patients = cohort_patients(spark, source, study, with_ids=True)
    return patients.select(*_INDEX_STAY_COLUMNS, *_INDEX_ADMISSION_COLUMNS)


def all_site_cohort(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Apply the cohort rules to all units and hospitals, and include each patient's site."""
    patients = cohort_patients(spark, source, study.at_all_sites(), with_ids=True)
    return patients.select(
        *_INDEX_STAY_COLUMNS, "avdnamn", "sjukhus", *_INDEX_ADMISSION_COLUMNS
    )


def cohort_summary(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Build the study table: each cohort patient's admission, all stay variables and mortality.

    If the death register has several dates for a patient, the earliest is used.
    """
    source = _prefilter_detail_tables(spark, source, study)
    patients = cohort_patients(spark, source, study, STAY_VARIABLES, with_ids=True)
    return with_center_name(patients, read_hospitals(spark, source)).selectExpr(
        "lopnr",
        "vtfid_lopnr",
        "hadm_id",
        "par_tertiary_center",
        "par_adm_date",
        "par_dsc_date",
        "sex_female",
        "age",
        "dx_group",
        "1 AS dx_order",
        *STAY_VARIABLES,
        *mortality_flags(study),
        "days_alive",
    )


def _prefilter_detail_tables(
    spark: SparkSession, source: Source, study: Study
) -> Source:
    """Return a source that filters the detail tables to study-unit stays on read.

    The filter may be approximate, so rows from other units can remain.
    """
    if study.units is None:
        return source
    stay_ids = study_unit_stays(spark, source, study).select("vtfid_lopnr")
    approx_filter = (
        None
        if fits_broadcast_threshold(stay_ids, stay_ids.count())
        else make_approx_key_filter(stay_ids, "vtfid_lopnr")
    )

    def filter_to_study_stays(df: DataFrame) -> DataFrame:
        return (
            approx_filter(df)
            if approx_filter
            else df.join(F.broadcast(stay_ids), "vtfid_lopnr", "semi")
        )

    def load_detail_table(table: str) -> DataFrame:
        df = read_register(spark, source, table)
        return filter_to_study_stays(df)

    def load_descriptives() -> DataFrame:
        # Keep stays with a null id: they have no detail rows, but they do have variables.
        return filter_to_study_stays(source[DESCRIPTIVES_TABLE]).unionByName(
            source[DESCRIPTIVES_TABLE].filter("vtfid_lopnr IS NULL")
        )

    if has_result(source, DESCRIPTIVES_TABLE):
        return with_tables(spark, source, {DESCRIPTIVES_TABLE: load_descriptives})
    return with_tables(
        spark,
        source,
        {table: partial(load_detail_table, table) for table in STAY_DETAIL_TABLES},
    )
