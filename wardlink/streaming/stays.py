"""Streaming jobs for the intensive-care register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlink.functions.dates import date_of, utc_day
from wardlink.functions.severity import after_hours, night_time
from wardlink.operators.groups import aggregate, first_per_key
from wardlink.operators.joins import make_semi_join_filter
from wardlink.plans.cohort.diagnoses import classified_admissions
from wardlink.plans.cohort.links import best_admission_per_day, select_best_links
from wardlink.plans.icu.details import worst_daily_scores
from wardlink.sources.registers import Source
from wardlink.streaming.sinks import (
    merge_batch_aggregates,
    materialize_by_patient,
    upsert_to_store,
)
from wardlink.study import NEURO_STUDY, Study

WEEK_DAYS = 7
WINDOW_WEEKS = 4

_INDEX_STAY_COLUMNS = ("vtfid_lopnr", "sir_adm_time", "par_adm_date", "dx_group")


def track_worst_scores(
    assessments: DataFrame,
    target: str,
    every: str | None = None,
    study: Study = NEURO_STUDY,
) -> StreamingQuery:
    """Upsert each stay's worst consciousness scores and high-dose flag as assessments arrive."""
    return upsert_to_store(
        worst_daily_scores(assessments, study), ["vtfid_lopnr"], target, every
    )


def monitor_discharges(
    stays: DataFrame, target: str, study: Study = NEURO_STUDY, every: str | None = None
) -> StreamingQuery:
    """Count each unit's after-hours and night discharges in four-week windows that slide weekly.

    Weeks are derived from days since 1970-01-01, so the session time zone has no effect.
    """
    week_sql = f"{utc_day('utskrtidpunkt')} div {WEEK_DAYS}"
    discharges_df = stays.filter(
        "avdnamn IS NOT NULL AND utskrtidpunkt > 0"
    ).selectExpr(
        "avdnamn",
        f"{after_hours('utskrtidpunkt', study.office_hours)} AS after_hours",
        f"{night_time('utskrtidpunkt')} AS at_night",
        f"explode(sequence({week_sql} - {WINDOW_WEEKS - 1}, {week_sql})) AS first_week",
    )
    counts_df = aggregate(
        discharges_df,
        ["avdnamn", f"{date_of(f'first_week * {WEEK_DAYS}')} AS window_start"],
        n_discharges="count(*)",
        n_afterhours="sum(after_hours)",
        n_night="sum(at_night)",
    )
    return upsert_to_store(counts_df, ["avdnamn", "window_start"], target, every)


def enrol_patients(
    stays: DataFrame,
    registers: Source,
    target: str,
    study: Study = NEURO_STUDY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each patient's index stay, replacing it when an earlier stay arrives late.

    `registers` holds the static admissions and deaths. Admissions are classified once each time the
    stream starts, and each batch of stays is joined only to the admissions of its own patients.
    """
    classified_df = classified_admissions(stays.sparkSession, registers, study)
    candidates_df = materialize_by_patient(best_admission_per_day(classified_df, study))

    def select_index_stays(batch: DataFrame) -> DataFrame:
        qualifying_df = select_best_links(
            batch, make_semi_join_filter(batch, "lopnr")(candidates_df), study
        ).selectExpr(
            "lopnr",
            "vtfid_lopnr",
            "inskrtidpunkt AS sir_adm_time",
            "indatum AS par_adm_date",
            "dx_group",
        )
        stay_count = F.expr("count(*) AS n_qualifying_stays")
        earliest_df = first_per_key(
            qualifying_df, ["lopnr"], ["sir_adm_time", "vtfid_lopnr"], stay_count
        )
        return earliest_df.select("lopnr", *_INDEX_STAY_COLUMNS, "n_qualifying_stays")

    is_earlier = "array(sir_adm_time, vtfid_lopnr) < array(stored.sir_adm_time, stored.vtfid_lopnr)"
    merge_exprs = {
        name: f"if({is_earlier}, {name}, stored.{name})" for name in _INDEX_STAY_COLUMNS
    }
    merge_exprs["n_qualifying_stays"] = "n_qualifying_stays + stored.n_qualifying_stays"
    study_stays_df = stays.filter(study.in_study_unit()).select(
        "vtfid_lopnr", "lopnr", "inskrtidpunkt"
    )
    return merge_batch_aggregates(
        study_stays_df, select_index_stays, ["lopnr"], merge_exprs, target, every
    )
