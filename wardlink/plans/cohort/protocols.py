"""Apply a custom protocol to cohort selection and stay variables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlink.plans.cohort.admissions import with_cached_admission_ids
from wardlink.plans.cohort.diagnoses import classified_admissions
from wardlink.plans.cohort.links import best_admission_per_day, select_best_links
from wardlink.plans.cohort.selection import cohort_index_stays
from wardlink.plans.cohort.stays import study_unit_stays
from wardlink.plans.icu.descriptives import describe_stays
from wardlink.sources.registers import Source
from wardlink.study import NEURO_STUDY, Study

# Adds a group for decompressive craniectomy, broadens three rules and excludes hydrocephalus.
CRANIECTOMY_PROTOCOL = Path(__file__).parents[2] / "protocols" / "craniectomy.json"

# Flags milder abnormalities and adds markers, treatments, causes of death and a centre.
WIDER_DEFINITIONS_PROTOCOL = CRANIECTOMY_PROTOCOL.with_name("wider_definitions.json")

_SELECTION_COLUMNS = ("vtfid_lopnr", "hadm_id", "dx_group")

# Stay variables that depend on a protocol's `limits` and `markers`.
_DEFINED_FLAGS = (
    "saps_hypoxia",
    "ards",
    "saps_tachycardia",
    "saps_bradycardia",
    "saps_hypotension",
    "saps_hypertension",
    "saps_acidosis",
    "saps_hypothermia",
    "respiratory_instability_markers",
    "hemodynamic_instability_markers",
    "sofa_high_norepi_dose",
)


def own_protocol_cohort(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    protocol: str | Path = CRANIECTOMY_PROTOCOL,
) -> DataFrame:
    """Compare each patient's index stay, admission and group under a protocol file and `study`.

    Results for `study` are in the `default_*` columns. A side is null for a patient outside its
    cohort, so the result shows who enters, leaves or changes group. A malformed file raises
    `ValueError` before any register is read. The two sides share admission ids unless the file
    changes the age or period criteria, or the tertiary hospitals.
    """
    custom_study = Study.from_file(protocol)
    cached_source = with_cached_admission_ids(spark, source, study)
    custom_cohort = cohort_index_stays(
        spark,
        cached_source if custom_study.numbers_like(study) else source,
        custom_study,
    )
    default_cohort = cohort_index_stays(spark, cached_source, study).selectExpr(
        "lopnr", *(f"{name} AS default_{name}" for name in _SELECTION_COLUMNS)
    )
    return custom_cohort.select("lopnr", *_SELECTION_COLUMNS).join(
        default_cohort, "lopnr", "full"
    )


def own_definitions_stays(
    spark: SparkSession,
    source: Source,
    protocol: str | Path = WIDER_DEFINITIONS_PROTOCOL,
) -> DataFrame:
    """Return every stay's severity flags, best link and diagnosis group under a protocol file.

    Settings omitted from the file fall back to the default study. `hadm_id` and `dx_group` are null
    for a stay outside the study units or without a classified link. A malformed file raises
    `ValueError` before any register is read.
    """
    study = Study.from_file(protocol)
    classified = classified_admissions(spark, source, study, with_ids=True)
    candidates = best_admission_per_day(classified, study, ["hadm_id"])
    stays = study_unit_stays(spark, source, study).select(
        "vtfid_lopnr", "lopnr", "inskrtidpunkt"
    )
    links = select_best_links(stays, candidates, study).select(*_SELECTION_COLUMNS)
    flags = describe_stays(spark, source, *_DEFINED_FLAGS, study=study)
    return flags.join(links, "vtfid_lopnr", "left").select(
        *_SELECTION_COLUMNS, *_DEFINED_FLAGS
    )
