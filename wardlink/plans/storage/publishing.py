"""Publish the study's intermediate and final tables for analysts."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlink.operators.groups import union_all
from wardlink.plans.cohort.admissions import (
    CLASSIFIED_TABLE,
    admission_descriptives,
    numbered_admissions,
)
from wardlink.plans.cohort.diagnoses import admission_dx_groups, classified_admissions
from wardlink.plans.cohort.links import (
    LINKS_TABLE,
    links_ranked_dx_first,
    links_ranked_time_first,
    links_with_dx_groups,
    stay_admission_links,
)
from wardlink.plans.cohort.selection import cohort_summary
from wardlink.plans.icu.descriptives import icu_stay_descriptives
from wardlink.session import run_concurrently
from wardlink.sources.registers import Source, read_register
from wardlink.sources.schemas import REGISTER_TABLES
from wardlink.sources.scratch import working_tables
from wardlink.sources.store import TableStore
from wardlink.study import NEURO_STUDY, Study

STUDY_TABLES = {
    "numbered_admissions": numbered_admissions,
    "stay_admission_links": stay_admission_links,
    "admission_dx_groups": admission_dx_groups,
    "links_ranked_time_first": links_ranked_time_first,
    "links_ranked_dx_first": links_ranked_dx_first,
    "icu_stay_descriptives": icu_stay_descriptives,
    "admission_descriptives": admission_descriptives,
    "cohort_summary": cohort_summary,
}

# These depend only on the registers and supply admission ids and stay variables downstream.
_UPSTREAM_TABLES = ("numbered_admissions", "icu_stay_descriptives")

_LINK_DEPENDENT_TABLES = {
    "stay_admission_links",
    "links_ranked_time_first",
    "links_ranked_dx_first",
}
_CLASSIFICATION_DEPENDENT_TABLES = {
    *_LINK_DEPENDENT_TABLES,
    "admission_dx_groups",
    "cohort_summary",
}


def study_tables_publish(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    target: str | None = None,
    release: str = "first",
) -> DataFrame:
    """Write `STUDY_TABLES` under `target` and return their stored row, admission and stay counts.

    Admission ids are assigned once, so they are consistent across tables. Each completed table's
    manifest records the `release`, the study protocol and a fingerprint of the register data.
    A rerun writes only the missing tables, unless one of those three has changed.

    The classified admissions and their links are shared by several tables, so they are computed
    once and staged in the shared scratch directory until the last table is written.
    """
    store = TableStore(spark, target)
    inputs = {
        table: read_register(spark, source, table, further=table == "par")
        for table in (*REGISTER_TABLES, "hospitals")
    }
    label = f"{release}: {study} over {_fingerprint(inputs)}"
    pending = {table for table in STUDY_TABLES if store.label(table) != label}

    def publish_table(table: str) -> DataFrame:
        if table in pending:
            store.replace(table, STUDY_TABLES[table](spark, inputs, study), label=label)
        return store.read(table)

    published = run_concurrently(spark, publish_table, _UPSTREAM_TABLES)
    inputs["numbered_admissions"] = published["numbered_admissions"]
    inputs["icu_stay_descriptives"] = published["icu_stay_descriptives"]
    with working_tables(spark) as stage:
        if pending & _CLASSIFICATION_DEPENDENT_TABLES:
            inputs[CLASSIFIED_TABLE] = stage(
                classified_admissions(
                    spark, inputs, study, with_ids=True, with_deaths=True
                )
            )
        if pending & _LINK_DEPENDENT_TABLES:
            inputs[LINKS_TABLE] = stage(links_with_dx_groups(spark, inputs, study))
        published |= run_concurrently(
            spark, publish_table, [t for t in STUDY_TABLES if t not in published]
        )
    return union_all(_count_rows(table, published[table]) for table in STUDY_TABLES)


def _fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Return a content hash of the tables that is independent of row order and file layout."""
    checksums = union_all(
        df.selectExpr(
            f"'{table}' AS name",
            "count(*) AS n_rows",
            "sum(CAST(xxhash64(to_json(struct(*))) AS decimal(28))) AS total",
        )
        for table, df in tables.items()
    )
    return hashlib.sha256(repr(sorted(checksums.collect())).encode()).hexdigest()


def _count_rows(table: str, df: DataFrame) -> DataFrame:
    def count_distinct_sql(column: str) -> str:
        return f"count(DISTINCT {column})" if column in df.columns else "bigint(NULL)"

    return df.selectExpr(
        f"'{table}' AS table_name",
        "count(*) AS n_rows",
        f"{count_distinct_sql('hadm_id')} AS n_admissions",
        f"{count_distinct_sql('vtfid_lopnr')} AS n_stays",
    )
