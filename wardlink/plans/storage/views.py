"""Expose the study's relations as SQL views with consistent admission ids."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.diagnosis import UNCLASSIFIED
from wardlink.plans.cohort.admissions import (
    NUMBERED_TABLE,
    numbered_admissions,
    with_cached_admission_ids,
)
from wardlink.plans.cohort.diagnoses import admission_dx_groups
from wardlink.plans.cohort.links import links_ranked_time_first, stay_admission_links
from wardlink.plans.cohort.selection import cohort_index_stays
from wardlink.sources.registers import Source, with_tables
from wardlink.sources.store import TableStore
from wardlink.study import NEURO_STUDY, Study

_TRACE_RELATIONS = (
    numbered_admissions,
    admission_dx_groups,
    stay_admission_links,
    links_ranked_time_first,
    cohort_index_stays,
)

_TRACE_QUERY = f"""
    WITH links AS (SELECT hadm_id, count(*) AS n FROM stay_admission_links GROUP BY hadm_id),
    best AS (
        SELECT hadm_id, count(*) AS n FROM links_ranked_time_first WHERE dx_order = 1 GROUP BY 1
    )
    SELECT hadm_id, admissions.lopnr, groups.dx_group,
        coalesce(links.n, 0) AS n_links, coalesce(best.n, 0) AS n_best_links,
        CASE
            WHEN groups.dx_group IS NULL THEN 'other_hospital'
            WHEN links.n IS NULL THEN 'no_stay'
            WHEN groups.dx_group = '{UNCLASSIFIED}' THEN 'unclassified'
            WHEN best.n IS NULL THEN 'outranked'
            WHEN cohort.lopnr IS NULL THEN 'later_stay'
            ELSE 'index'
        END AS fate
    FROM numbered_admissions AS admissions
    LEFT JOIN admission_dx_groups AS groups USING (hadm_id)
    LEFT JOIN links USING (hadm_id)
    LEFT JOIN best USING (hadm_id)
    LEFT JOIN cohort_index_stays AS cohort USING (hadm_id)
"""


def with_published_numbering(
    spark: SparkSession, source: Source, store_root: str
) -> Source:
    """Return `source` using the numbered admissions under `store_root` instead of `par`."""
    store = TableStore(spark, store_root)
    return with_tables(
        spark, source, {NUMBERED_TABLE: partial(store.read, NUMBERED_TABLE)}
    )


def register_temp_views(
    spark: SparkSession,
    relations: Mapping[str, Callable[[SparkSession, Source], DataFrame]],
    source: Source,
    study: Study,
) -> None:
    """Register each relation as a temporary view. Admission ids are assigned at most once."""
    source = with_cached_admission_ids(spark, source, study)
    for name, relation in relations.items():
        relation(spark, source).createOrReplaceTempView(name)


def admission_trace(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Publish the numbered admissions under `target`, and trace each through cohort selection.

    `fate` is the step that excludes the admission: 'other_hospital', 'no_stay', 'unclassified',
    'outranked' (not the top-ranked link of any stay) or 'later_stay'. Each cohort patient has one
    'index' row.
    """
    store = TableStore(spark, target)
    store.replace(NUMBERED_TABLE, numbered_admissions(spark, source, study))
    return trace_admissions(
        spark, with_published_numbering(spark, source, store.root), study
    )


def trace_admissions(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Run the `admission_trace` query. Its temporary views remain available to `spark.sql`."""
    register_temp_views(
        spark,
        {job.__name__: partial(job, study=study) for job in _TRACE_RELATIONS},
        source,
        study,
    )
    return spark.sql(_TRACE_QUERY)
