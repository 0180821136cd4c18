"""Registry of batch jobs by name, for the CLI and for SQL users."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlink.plans.cohort import (
    admissions,
    deaths,
    diagnoses,
    links,
    protocols,
    selection,
    stays,
)
from wardlink.plans.estimates import sampling, sketches
from wardlink.plans.icu import descriptives, monitoring, occupancy, outcomes, transfers
from wardlink.plans.models import (
    arrival,
    calibration,
    dx_prediction,
    effects,
    multiple_imputation,
)
from wardlink.plans.pathways import comorbidity, histories, hospital_care, timelines
from wardlink.plans.quality import linkage, registers, rules
from wardlink.plans.reports import (
    associations,
    baseline,
    mortality,
    person_time,
    survival,
)
from wardlink.plans.storage import erasure, loading, publishing, stay_store, views
from wardlink.sources.registers import Source
from wardlink.study import NEURO_STUDY, Study

_JOBS = (
    deaths.death_dates,
    admissions.eligible_admissions,
    admissions.numbered_admissions,
    admissions.admission_descriptives,
    admissions.admission_codes,
    diagnoses.admission_dx_groups,
    diagnoses.dx_rule_members,
    diagnoses.asah_admissions,
    stays.study_unit_stays,
    links.stay_admission_links,
    links.links_with_dx_groups,
    links.links_ranked_time_first,
    links.links_ranked_dx_first,
    selection.first_icu_stay_per_patient,
    selection.cohort_index_stays,
    selection.all_site_cohort,
    selection.cohort_summary,
    protocols.own_protocol_cohort,
    protocols.own_definitions_stays,
    descriptives.icu_stay_descriptives,
    descriptives.stay_basics,
    descriptives.discharge_time_flags,
    descriptives.worst_consciousness_scores,
    descriptives.consciousness_flags,
    descriptives.respiratory_status,
    descriptives.saps_vital_flags,
    descriptives.instability_markers,
    outcomes.stay_outcomes,
    outcomes.after_hours_discharge_outcomes,
    outcomes.unit_mortality_ratios,
    monitoring.unit_mortality_cusum,
    outcomes.severity_score_discrimination,
    transfers.icu_transfer_chains,
    occupancy.icu_daily_occupancy,
    registers.registry_reference_audit,
    registers.patient_record_conflicts,
    registers.severity_completeness,
    registers.consciousness_scale_agreement,
    registers.duplicate_stays,
    registers.unit_name_variants,
    linkage.cohort_attrition,
    linkage.unlinked_stays,
    linkage.link_window_sensitivity,
    linkage.tie_policy_comparison,
    linkage.linked_record_clusters,
    linkage.linkage_bias,
    rules.dx_rule_overlap,
    rules.unclassified_primary_codes,
    rules.procedures_by_dx_group,
    rules.register_dx_agreement,
    rules.code_cleaning_impact,
    rules.literal_rule_impact,
    baseline.cohort_baseline_table,
    mortality.mortality_by_subgroup,
    mortality.standardised_mortality_trend,
    mortality.causes_of_death_by_dx_group,
    survival.survival_curves,
    survival.cause_specific_incidence,
    survival.survival_log_rank,
    person_time.follow_up_person_time,
    associations.diagnosis_mortality_scan,
    hospital_care.care_episodes,
    hospital_care.hospital_transfer_flows,
    hospital_care.hospital_readmissions,
    hospital_care.days_alive_out_of_hospital,
    comorbidity.comorbidity_lookback,
    comorbidity.frequent_diagnosis_sets,
    histories.last_discharge_before_stay,
    histories.next_admission_after_stay,
    histories.unit_host_hospitals,
    histories.frequent_care_pathways,
    timelines.patient_timelines,
    sketches.approx_patient_counts,
    sketches.approx_stay_length_quantiles,
    sketches.approx_frequent_codes,
    sampling.chart_review_sample,
    sampling.matched_controls,
    sampling.bootstrap_stay_length_intervals,
    effects.mortality_odds_model,
    effects.survival_hazard_model,
    effects.after_hours_weighted_effect,
    multiple_imputation.multiply_imputed_mortality_odds,
    calibration.cohort_calibration_weights,
    arrival.mortality_risk_scores,
    arrival.saps_imputation,
    arrival.physiology_clusters,
    dx_prediction.dx_group_prediction,
    loading.registry_load,
    publishing.study_tables_publish,
    views.admission_trace,
    erasure.patient_erasure,
    stay_store.icu_stay_store,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}


def takes(name: str, option: str) -> bool:
    """Check whether the named job accepts `option` as a parameter."""
    return option in inspect.signature(JOBS[name]).parameters


def run_job(
    spark: SparkSession,
    name: str,
    source: Source,
    study: Study = NEURO_STUDY,
    **options: object,
) -> DataFrame:
    """Run the named job and return its result. `study` is only passed to jobs that accept it."""
    if takes(name, "study"):
        options["study"] = study
    return JOBS[name](spark, source, **options)


def create_views(
    spark: SparkSession,
    job_names: Iterable[str],
    source: Source,
    study: Study = NEURO_STUDY,
) -> None:
    """Register the named jobs' results as temp views that share the same admission numbering."""
    view_builders = {
        name: partial(JOBS[name], study=study) if takes(name, "study") else JOBS[name]
        for name in job_names
    }
    views.register_temp_views(spark, view_builders, source, study)
