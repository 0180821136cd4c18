"""Quality of stay-to-admission linkage, and the effect of linkage settings on the cohort.

A link depends only on the patient ID and the two start days. These jobs therefore pre-aggregate
both registers to one row per patient and day. This bounds each patient's row count by the number of
calendar days and avoids materializing the individual links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.diagnosis import UNCLASSIFIED
from wardlink.operators.groups import aggregate, stack_expr, union_all
from wardlink.operators.joins import join_within_distance, lookup_join
from wardlink.plans.cohort.admissions import eligible_admissions, study_admissions
from wardlink.plans.cohort.diagnoses import classified_admissions
from wardlink.plans.cohort.links import best_admission_per_day, find_unlinked_stays
from wardlink.plans.cohort.stays import START_DAY, study_unit_stays
from wardlink.plans.icu.variables import with_stay_variables
from wardlink.sources.registers import Source, read_register
from wardlink.study import NEURO_STUDY, Study, TiePolicy

# Stay variables used to compare linked and unlinked stays.
BIAS_VARIABLES = (
    "saps_total_score",
    "sir_total_time",
    "overall_unconcious",
    "any_amv",
    "dnr",
)

_STAY_DAY_COLUMNS = ["lopnr", "day", "stays"]


def cohort_attrition(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Count stays and patients left after each of the six selection steps, for the flow chart."""
    admission_days = aggregate(
        classified_admissions(spark, source, study),
        ["lopnr", "indatum"],
        has_group=f"bool_or(dx_group != '{UNCLASSIFIED}')",
    )
    linked_days = aggregate(
        _join_nearby_admission_days(
            spark, source, study, admission_days, study.link_days
        ),
        _STAY_DAY_COLUMNS,
        has_group="bool_or(has_group)",
    )
    selection_flags = union_all(
        [
            read_register(spark, source, "sir_basdata").select(
                "lopnr",
                F.coalesce(study.in_study_unit(), F.lit(False)).alias("in_study_unit"),
            ),
            eligible_admissions(spark, source, study).selectExpr(
                "lopnr", "lopnr IS NOT NULL AS eligible"
            ),
            linked_days.drop("day"),
        ]
    )
    step_aggs = {
        "all_stays": "count(in_study_unit)",
        "study_units": "count_if(in_study_unit)",
        "eligible_patient": "if(bool_or(eligible), count_if(in_study_unit), 0)",
        "linked": "sum(stays)",
        "classified": "sum(stays) FILTER (WHERE has_group)",
        "first_stay": "bigint(bool_or(has_group))",
    }
    totals = aggregate(
        aggregate(selection_flags, ["lopnr"], **step_aggs),
        [],
        **{f"{step}_stays": f"coalesce(sum({step}), 0)" for step in step_aggs},
        **{
            f"{step}_patients": f"count(lopnr) FILTER (WHERE {step} > 0)"
            for step in step_aggs
        },
    )
    steps = list(step_aggs)
    rows = [
        (
            str(step_no),
            f"'{step}'",
            f"{step}_stays",
            f"{step}_patients",
            f"{prev_step}_stays - {step}_stays",
        )
        for step_no, (step, prev_step) in enumerate(zip(steps, [steps[0], *steps]), 1)
    ]
    return totals.selectExpr(
        stack_expr(rows, "step_no", "step_name", "n_stays", "n_patients", "n_dropped")
    )


def unlinked_stays(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return study-unit stays with no linked admission, with the first reason that applies.

    'no_patient' and 'no_start' mean that the stay lacks a patient ID or a valid start time.
    'no_admission' means that the patient is not in the hospital register, and 'no_candidate' that
    none of their admissions is both eligible and at a study hospital. For 'outside_window',
    `nearest_offset` is the days from the stay to the nearest candidate, the earlier one on a tie.
    """
    stays = study_unit_stays(spark, source, study).selectExpr(
        "*", f"{START_DAY} AS day"
    )
    # Non-candidate admissions get a null day. They only show that the patient is in the register.
    candidate_day = F.when(
        study.is_eligible() & study.at_study_hospital(), F.col("indatum")
    )
    admissions = read_register(spark, source, "par").select(
        "lopnr", candidate_day.alias("day")
    )
    daily_counts = _count_by_patient_day(stays, admissions)
    window = "PARTITION BY lopnr ORDER BY day"
    admission_day = "if(admissions > 0, day, NULL)"
    admission_offsets = daily_counts.selectExpr(
        "*",
        "max(admissions) OVER (PARTITION BY lopnr) > 0 AS known",
        f"day - max({admission_day}) OVER ({window}) AS days_since",
        f"min({admission_day}) OVER ({window} DESC) - day AS days_until",
    ).filter("stays > 0")
    return (
        lookup_join(stays, admission_offsets, ["lopnr", "day"])
        .filter(f"(least(days_since, days_until) <= {study.link_days:d}) IS NOT TRUE")
        .selectExpr(
            "vtfid_lopnr",
            "lopnr",
            """CASE
                WHEN lopnr IS NULL THEN 'no_patient'
                WHEN (inskrtidpunkt > 0) IS NOT TRUE THEN 'no_start'
                WHEN NOT known THEN 'no_admission'
                WHEN days_since IS NULL AND days_until IS NULL THEN 'no_candidate'
                ELSE 'outside_window'
            END AS reason""",
            """CASE
                WHEN inskrtidpunkt <= 0 THEN NULL
                WHEN days_since = least(days_since, days_until) THEN -days_since
                ELSE days_until
            END AS nearest_offset""",
        )
    )


def link_window_sensitivity(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY, max_days: int = 30
) -> DataFrame:
    """Count links, linked stays and stays with multiple links for windows of 0 to `max_days` days.

    The join runs once, using the widest window. All links, and each stay's first and second link,
    are counted by distance and then added to every window at least that wide.
    """
    admission_days = aggregate(
        study_admissions(spark, source, study),
        ["lopnr", "indatum"],
        admissions="count(*)",
    )
    distance_window = "PARTITION BY lopnr, day ORDER BY abs(indatum - day), indatum"
    pairs = _join_nearby_admission_days(
        spark, source, study, admission_days, max_days
    ).selectExpr(
        "*", f"sum(admissions) OVER ({distance_window}) - admissions AS closer"
    )
    counts_by_distance = aggregate(
        pairs,
        ["int(abs(indatum - day)) AS distance"],
        links="sum(stays * admissions)",
        first_links="sum(stays) FILTER (WHERE closer = 0)",
        second_links="sum(stays) FILTER (WHERE closer < 2 AND closer + admissions >= 2)",
    )
    placeholder_row = spark.sql("SELECT 0 AS distance")
    link_windows = union_all([counts_by_distance, placeholder_row]).selectExpr(
        "*", f"explode(sequence(distance, {max_days:d})) AS window_days"
    )
    return aggregate(
        link_windows,
        ["window_days"],
        n_links="coalesce(sum(links), 0)",
        n_linked_stays="coalesce(sum(first_links), 0)",
        n_ambiguous_stays="coalesce(sum(second_links), 0)",
    )


def tie_policy_comparison(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Cross-tabulate stays by the diagnosis group assigned under each tie policy.

    `mean_shift_days` is the mean number of days from the `TIME_FIRST` to the `DX_FIRST` admission.
    """
    admissions = best_admission_per_day(
        classified_admissions(spark, source, study), study
    )
    best_matches = aggregate(
        _join_nearby_admission_days(spark, source, study, admissions, study.link_days),
        _STAY_DAY_COLUMNS,
        by_time=f"min(struct({', '.join(TiePolicy.TIME_FIRST.value)}, dx_group))",
        by_dx=f"min(struct({', '.join(TiePolicy.DX_FIRST.value)}, dx_group))",
    )
    return aggregate(
        best_matches,
        ["by_time.dx_group AS time_first_group", "by_dx.dx_group AS dx_first_group"],
        n_stays="sum(stays)",
        n_patients="count(DISTINCT lopnr)",
        mean_shift_days="sum(stays * (by_dx.indatum - by_time.indatum)) / sum(stays)",
    )


def linked_record_clusters(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Assign each linked stay to a cluster: its connected component in the stay-admission graph.

    With a patient's admissions numbered in time order, each stay links to a contiguous run of them,
    and later stays link to later runs. A new cluster therefore begins exactly where a stay's run
    starts after the previous stay's run ends, so one ordered pass replaces iterative graph search.
    """
    stays = study_unit_stays(spark, source, study).selectExpr(
        "*", f"{START_DAY} AS day"
    )
    stays = stays.filter("day IS NOT NULL")
    admissions = study_admissions(spark, source, study).selectExpr(
        "lopnr", "indatum AS day"
    )
    window = "PARTITION BY lopnr ORDER BY day"
    link_days = f"{study.link_days:d}"
    link_window = (
        f"{window} RANGE BETWEEN {link_days} PRECEDING AND {link_days} FOLLOWING"
    )
    cumulative_window = (
        f"{window} RANGE BETWEEN UNBOUNDED PRECEDING AND {link_days} FOLLOWING"
    )
    by_cluster = "PARTITION BY lopnr, cluster_no"
    clusters = (
        _count_by_patient_day(stays, admissions)
        .selectExpr(
            "*",
            f"sum(admissions) OVER ({link_window}) AS run_length",
            f"sum(admissions) OVER ({cumulative_window}) AS run_end",
            f"min(if(admissions > 0, day, NULL)) OVER ({link_window}) AS run_day",
        )
        .filter("stays > 0 AND run_length > 0")
        .selectExpr("*", "run_end - run_length AS run_start")
        .selectExpr("*", f"run_start >= lag(run_end, 1, 0) OVER ({window}) AS is_new")
        .selectExpr("*", f"count_if(is_new) OVER ({window}) AS cluster_no")
        .selectExpr(
            "lopnr",
            "day",
            f"min(least_stay) OVER ({by_cluster}) AS cluster_id",
            f"sum(stays) OVER ({by_cluster}) AS n_stays",
            f"max(run_end) OVER ({by_cluster}) - min(run_start) OVER ({by_cluster}) AS n_admissions",
            f"int(min(run_day) OVER ({by_cluster})) AS first_day",
        )
    )
    return lookup_join(stays, clusters, ["lopnr", "day"], "inner").select(
        "vtfid_lopnr", "lopnr", "cluster_id", "n_stays", "n_admissions", "first_day"
    )


def linkage_bias(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Compare linked and unlinked study-unit stays on `BIAS_VARIABLES`.

    Only linked stays can enter the cohort. For each variable, `standardised_difference` is the
    difference in means in pooled standard deviations; beyond about 0.1 it suggests selection bias.
    """
    stays = read_register(spark, source, "sir_basdata").filter(study.in_study_unit())
    unlinked = find_unlinked_stays(stays, study_admissions(spark, source, study), study)
    flagged_stays = stays.join(
        unlinked.selectExpr("vtfid_lopnr", "true AS unlinked"), "vtfid_lopnr", "left"
    )
    measures = [(f"'{name}'", name) for name in BIAS_VARIABLES]
    unpivoted = with_stay_variables(
        spark, source, flagged_stays, BIAS_VARIABLES, study
    ).selectExpr(
        "unlinked IS NULL AS linked", stack_expr(measures, "variable_name", "value")
    )
    linked_sql = "(value) FILTER (WHERE linked)"
    unlinked_sql = "(value) FILTER (WHERE NOT linked)"
    pooled_std = f"sqrt((var_samp{linked_sql} + var_samp{unlinked_sql}) / 2)"
    return aggregate(
        unpivoted,
        ["variable_name"],
        n_linked=f"count{linked_sql}",
        n_unlinked=f"count{unlinked_sql}",
        mean_linked=f"avg{linked_sql}",
        mean_unlinked=f"avg{unlinked_sql}",
        standardised_difference=f"try_divide(avg{linked_sql} - avg{unlinked_sql}, {pooled_std})",
    )


def _join_nearby_admission_days(
    spark: SparkSession,
    source: Source,
    study: Study,
    admission_days: DataFrame,
    max_days: int,
) -> DataFrame:
    """Join each patient's stay counts per start `day` to their admission days within `max_days`."""
    stay_days = aggregate(
        study_unit_stays(spark, source, study),
        ["lopnr", f"{START_DAY} AS day"],
        stays="count(*)",
    )
    return join_within_distance(
        admission_days, stay_days, ["lopnr"], ("indatum", "day"), max_days
    )


def _count_by_patient_day(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Count `stays` and `admissions` per patient and `day`."""
    events = union_all([stays.select("lopnr", "day", "vtfid_lopnr"), admissions])
    return aggregate(
        events.filter("lopnr IS NOT NULL"),
        ["lopnr", "day"],
        stays="count(vtfid_lopnr)",
        least_stay="min(vtfid_lopnr)",
        admissions="count_if(vtfid_lopnr IS NULL)",
    )
