"""Registry of streaming jobs and their input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlink.sources.registers import FILES_PER_BATCH, Source, stream_register
from wardlink.streaming import admissions, alerts, stays
from wardlink.streaming.sinks import read_appended, read_stored
from wardlink.study import NEURO_STUDY, Study


@dataclass(frozen=True)
class StreamSpec:
    """A job's entry point, input tables, output reader, and whether it needs static registers."""

    start: Callable[..., StreamingQuery]
    tables: tuple[str, ...]
    read: Callable[[SparkSession, str], DataFrame]
    static: bool = False
    files_per_batch: int | None = FILES_PER_BATCH

    def takes(self, option: str) -> bool:
        """Return whether the job accepts a parameter with the given name."""
        return option in inspect.signature(self.start).parameters


STREAMS = {
    "admission_intake": StreamSpec(
        admissions.take_in_admissions, ("par",), read_stored
    ),
    "bounded_intake": StreamSpec(
        admissions.take_in_with_bounded_state, ("par",), read_stored
    ),
    "dx_monthly_counts": StreamSpec(
        admissions.count_dx_groups_by_month, ("par",), read_stored, static=True
    ),
    "stay_links": StreamSpec(
        admissions.link_stays_to_admissions, ("sir_basdata", "par"), read_appended
    ),
    "worst_scores": StreamSpec(stays.track_worst_scores, ("sir_sofa",), read_stored),
    "cohort_enrolment": StreamSpec(
        stays.enrol_patients, ("sir_basdata",), read_stored, static=True
    ),
    "discharge_windows": StreamSpec(
        stays.monitor_discharges, ("sir_basdata",), read_stored
    ),
    "weekly_closing": StreamSpec(
        admissions.close_weeks,
        ("par",),
        admissions.weekly_admissions,
        files_per_batch=None,
    ),
    "overdue_saps_alerts": StreamSpec(
        alerts.alert_overdue_assessments,
        ("sir_basdata", "sir_saps3"),
        alerts.assessment_statuses,
    ),
}


def start_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    target: str,
    registers: Source | None = None,
    study: Study = NEURO_STUDY,
    **options: object,
) -> StreamingQuery:
    """Start or resume the job called `name` on the files that arrive in `<inbox>/<table>`."""
    job = STREAMS[name]
    streams = [
        stream_register(spark, f"{inbox}/{t}", t, job.files_per_batch)
        for t in job.tables
    ]
    if job.static:
        options["registers"] = registers
    if job.takes("study"):
        options["study"] = study
    return job.start(*streams, target=target, **options)
