"""Incrementally refresh a stored cohort as register deliveries add admissions, stays and deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.groups import union_all
from wardlink.operators.joins import lookup_join
from wardlink.plans.cohort.admissions import study_admissions
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.plans.cohort.stays import study_unit_stays
from wardlink.sources.registers import Source, read_register, read_registers
from wardlink.sources.schemas import PATIENT_TABLES
from wardlink.sources.store import TableStore
from wardlink.study import NEURO_STUDY, Study

COHORT = "cohort"

# Admission ids are excluded because every delivery reassigns them.
_VALUE_COLUMNS = ("vtfid_lopnr", "par_adm_date", "dx_group", "days_alive")


def refresh_cohort(
    store: TableStore,
    registers: Source,
    delivery: Source,
    delivery_name: str,
    study: Study = NEURO_STUDY,
) -> None:
    """Upsert one delivery's changes into the stored cohort, or run the initial load.

    `delivery` holds the new rows and `registers` holds all rows to date, including the new ones.
    Only patients with new rows are recomputed, each from their full history, since a late-arriving
    death record can reclassify an earlier admission. Of those, only new and changed patients are
    written. New rows never remove a patient from the cohort.

    The upsert is a single write, so an interrupted run leaves the previous cohort intact. The
    delivery is skipped if `delivery_name` has already been merged.
    """
    spark = store.spark
    merged_deliveries = store.labels(COHORT)
    if delivery_name in merged_deliveries:
        return
    if merged_deliveries:
        recomputed = cohort_patients(
            spark, _affected_patient_histories(spark, registers, delivery, study), study
        )
        values_sql = f"struct({', '.join(_VALUE_COLUMNS)})"
        stored = store.read(COHORT).selectExpr("lopnr", f"{values_sql} AS stored")
        changes = (
            recomputed.join(stored, "lopnr", "left")
            .filter(f"stored IS DISTINCT FROM {values_sql}")
            .selectExpr("*", "if(stored IS NULL, 'inserted', 'updated') AS change_kind")
        )
    else:
        changes = cohort_patients(spark, registers, study).selectExpr(
            "*", "'inserted' AS change_kind"
        )
    upserts = changes.select(
        "lopnr",
        *_VALUE_COLUMNS,
        "change_kind",
        F.lit(delivery_name).alias("changed_by"),
    )
    store.upsert(COHORT, upserts, ["lopnr"], label=delivery_name)


def read_cohort(store: TableStore) -> DataFrame:
    """Read the stored cohort. `change_kind` shows how the latest delivery affected each patient."""
    changed_by_latest = F.col("changed_by") == store.label(COHORT)
    change_kind = F.when(changed_by_latest, F.col("change_kind")).otherwise("unchanged")
    return store.read(COHORT).select(
        "lopnr", *_VALUE_COLUMNS, change_kind.alias("change_kind")
    )


def _affected_patient_histories(
    spark: SparkSession, registers: Source, delivery: Source, study: Study
) -> Source:
    """Return the full history of each patient whose delivered rows can affect the cohort."""
    delivery_dfs = [
        study_admissions(spark, delivery, study),
        study_unit_stays(spark, delivery, study),
        read_register(spark, delivery, "dors"),
    ]
    affected_patients = (
        union_all(df.select("lopnr") for df in delivery_dfs).dropna().distinct()
    )
    return {
        table: lookup_join(df, affected_patients, ["lopnr"], "semi")
        for table, df in read_registers(spark, registers, PATIENT_TABLES).items()
    }
