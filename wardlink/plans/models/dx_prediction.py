"""Predict diagnosis groups from the ICU register's diagnosis and procedure codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.codes import split_codes
from wardlink.functions.dates import year_of
from wardlink.operators.groups import union_all
from wardlink.operators.joins import lookup_join
from wardlink.operators.naive_bayes import predict_labels
from wardlink.plans.cohort.admissions import study_admissions
from wardlink.plans.cohort.diagnoses import classified_admissions
from wardlink.plans.cohort.links import (
    best_admission_per_day,
    select_best_links,
    find_unlinked_stays,
)
from wardlink.plans.cohort.stays import START_DAY, study_unit_stays
from wardlink.sources.registers import Source, read_register
from wardlink.sources.scratch import materialize
from wardlink.study import NEURO_STUDY, Study

_CODE_COLUMNS = {"sir_diagnoser": "icd10", "sir_atgarder": "kvakod"}


def dx_group_prediction(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    from_year: int = 2020,
) -> DataFrame:
    """Return a `predicted_group` for study-unit stays that are recent or have no linked admission.

    The classifier is trained on stays before `from_year`, labelled by their best link. Later stays
    are held out and keep their label as `known_group`, so the predictions can be evaluated.
    """
    stays = study_unit_stays(spark, source, study)
    candidates = best_admission_per_day(
        classified_admissions(spark, source, study), study
    )
    labelled = select_best_links(stays, candidates, study).selectExpr(
        "vtfid_lopnr",
        "dx_group AS known_group",
        f"if({year_of(START_DAY)} < {from_year:d}, dx_group, NULL) AS label",
    )
    unlinked = find_unlinked_stays(stays, study_admissions(spark, source, study), study)
    examples = materialize(union_all([labelled, unlinked.select("vtfid_lopnr")]))
    raw_codes = union_all(
        read_register(spark, source, table).selectExpr(
            "vtfid_lopnr", f"{table_index} AS kind", f"{column} AS text"
        )
        for table_index, (table, column) in enumerate(_CODE_COLUMNS.items())
    )
    codes = materialize(
        lookup_join(raw_codes, examples, ["vtfid_lopnr"], "inner")
        .selectExpr("*", f"explode({split_codes('text')}) AS code")
        .selectExpr("vtfid_lopnr", "label", "concat(kind, code) AS code")
        .distinct()
    )
    return predict_labels(examples, codes, "vtfid_lopnr").selectExpr(
        "vtfid_lopnr", "known_group", "predicted AS predicted_group"
    )
