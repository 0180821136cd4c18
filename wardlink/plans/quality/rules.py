"""Data quality reports on the coverage, overlap and edge cases of the diagnosis rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.codes import NO_CODE, first_code, split_categories, split_codes
from wardlink.functions.dates import within_hours
from wardlink.functions.diagnosis import UNCLASSIFIED, dx_group, matching_groups
from wardlink.operators.groups import aggregate, stack_expr, union_all
from wardlink.operators.joins import join_within_distance
from wardlink.plans.cohort.admissions import eligible_admissions, study_admissions
from wardlink.plans.cohort.deaths import DEATH_DAY, aggregate_deaths
from wardlink.plans.cohort.diagnoses import (
    admission_evidence,
    classified_admissions,
    classify,
    with_code_evidence,
)
from wardlink.plans.cohort.links import best_admission_per_day, select_best_links
from wardlink.plans.cohort.stays import START_DAY, study_unit_stays
from wardlink.plans.icu.variables import with_stay_variables
from wardlink.sources.registers import Source, read_register
from wardlink.study import NEURO_STUDY, Study


def dx_rule_overlap(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Count admissions and patients per combination of matched rules, with the assigned group."""
    rule_matches = admission_evidence(spark, source, study).selectExpr(
        "lopnr", f"{matching_groups(study.dx_rules)} AS rules"
    )
    combinations = aggregate(
        rule_matches.filter("size(rules) > 0"),
        ["rules"],
        n_admissions="count(*)",
        n_patients="count(DISTINCT lopnr)",
    )
    return combinations.selectExpr(
        "array_join(sort_array(rules), '+') AS rule_set",
        "size(rules) AS n_rules",
        "rules[0] AS dx_group",
        "n_admissions",
        "n_patients",
    )


def unclassified_primary_codes(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY, top: int = 50
) -> DataFrame:
    """Return the `top` most frequent primary diagnoses of linked admissions that match no rule.

    `n_null_op` shows where the cause may be a null procedure list rather than a missing code.
    """
    admissions = study_admissions(spark, source, study)
    stays = study_unit_stays(spark, source, study)
    stay_days = stays.selectExpr("lopnr", f"{START_DAY} AS day").distinct()
    linked = join_within_distance(
        admissions,
        stay_days,
        ["lopnr"],
        ("indatum", "day"),
        study.link_days,
        "semi",
        crowded=True,
    )
    deaths = aggregate_deaths(
        read_register(spark, source, "dors"), study, all_causes=False
    )
    classified = classify(linked, deaths, study)
    code_counts = aggregate(
        classified.filter(f"dx_group = '{UNCLASSIFIED}'"),
        [f"coalesce({first_code('diagnos')}, '{NO_CODE}') AS primary_code"],
        n_admissions="count(*)",
        n_null_op="count_if(op IS NULL)",
        n_patients="count(DISTINCT lopnr)",
    )
    top_codes = code_counts.orderBy(F.desc("n_admissions"), "primary_code").limit(top)
    return top_codes.selectExpr(
        "row_number() OVER (ORDER BY n_admissions DESC, primary_code) AS code_rank", "*"
    )


def procedures_by_dx_group(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY, top: int = 10
) -> DataFrame:
    """Return each diagnosis group's `top` procedures and the share of its admissions with each."""
    # Add a null sentinel code to every admission. Its count is the group total, so it ranks first.
    codes_expr = f"array_union(array(NULL), coalesce({split_codes('op')}, array()))"
    procedures = classified_admissions(spark, source, study).selectExpr(
        "dx_group", f"explode({codes_expr}) AS code"
    )
    rank_window = (
        "OVER (PARTITION BY dx_group ORDER BY n_admissions DESC, code NULLS FIRST)"
    )
    return (
        aggregate(procedures, ["dx_group", "code"], n_admissions="count(*)")
        .selectExpr("*", f"row_number() {rank_window} AS place")
        .filter(f"place <= {top + 1:d}")
        .selectExpr(
            "dx_group",
            "place - 1 AS code_rank",
            "code",
            "n_admissions",
            f"n_admissions / first(n_admissions) {rank_window} AS share_of_group",
        )
        .filter("code_rank > 0")
    )


def register_dx_agreement(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Measure diagnosis agreement between ICU stays and their best linked admissions, per group.

    Codes are compared by three-character category, which also bounds the size of a stay's set.
    A stay with no codes has a Jaccard similarity of 0, even if its admission has none either.
    """
    classified = classified_admissions(spark, source, study)
    candidates = best_admission_per_day(classified, study, ["diagnos"])
    links = select_best_links(
        study_unit_stays(spark, source, study), candidates, study
    ).selectExpr(
        "vtfid_lopnr", "dx_group", f"{split_categories('diagnos')} AS hospital"
    )
    icu_categories = read_register(spark, source, "sir_diagnoser").selectExpr(
        "vtfid_lopnr", f"explode({split_categories('icd10')}) AS category"
    )
    icu_category_sets = aggregate(
        icu_categories, ["vtfid_lopnr"], icu="collect_set(category)"
    )
    jaccard_expr = (
        "size(array_intersect(hospital, icu)) / size(array_union(hospital, icu))"
    )
    return aggregate(
        links.join(icu_category_sets, "vtfid_lopnr", "left"),
        ["dx_group"],
        n_stays="count(*)",
        n_icu_coded="count(icu)",
        n_primary_found="count_if(array_contains(icu, get(hospital, 0)))",
        mean_jaccard=f"avg(if(icu IS NULL, 0, {jaccard_expr}))",
    )


def code_cleaning_impact(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Count admissions by diagnosis group before and after cleaning their code lists.

    The rules run on the raw lists. Where the two groups differ, a dot, a quote or leading
    whitespace changed the classification.
    """
    group_expr = dx_group(study.dx_rules)
    cleaned = (
        admission_evidence(spark, source, study)
        .withColumn("literal_group", F.expr(group_expr))
        .withColumns(
            {
                name: F.expr(f"array_join({split_codes(name)}, ' ')")
                for name in ("diagnos", "op")
            }
        )
    )
    return aggregate(
        with_code_evidence(cleaned, study).withColumn(
            "cleaned_group", F.expr(group_expr)
        ),
        ["literal_group", "cleaned_group"],
        n_admissions="count(*)",
        n_patients="count(DISTINCT lopnr)",
    )


def literal_rule_impact(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Count affected and total rows for each of six suspected errors in the study protocol.

    The jobs implement the protocol as written. This shows whether correcting it would matter:

    - morning_discharge: office hours exclude 08:00 to 09:59;
    - hospital_type: community hospitals are matched only by their truncated name;
    - ards_unknown: ARDS is 0 where it cannot be determined, and null where it can;
    - null_op: a null procedure list fails the rules that exclude treated aneurysms;
    - unknown_sex: a missing or unknown sex counts as female;
    - death_before_admission: a death dated before admission counts in every mortality horizon.
    """
    stays = read_register(spark, source, "sir_basdata")
    group_expr = dx_group(study.dx_rules)
    corrected = (
        admission_evidence(spark, source, study)
        .withColumn("literal_group", F.expr(group_expr))
        .withColumn("aneurysm_treated", F.expr("aneurysm_treated IS TRUE"))
    )
    admissions = eligible_admissions(spark, source, study)
    stay_violations = _count_rule_violations(
        with_stay_variables(
            spark, source, stays, ["ards", "saps_pfi", "saps_amv"], study
        ),
        morning_discharge=within_hours("utskrtidpunkt", (8, 9)),
        hospital_type="sjukhustyp = 'Länsdelssjukhus'",
        ards_unknown="if(saps_pfi IS NULL, ards = 0, ards IS NULL AND saps_amv IS NOT NULL)",
    )
    return union_all(
        [
            stay_violations,
            _count_rule_violations(
                corrected, null_op=f"op IS NULL AND literal_group != {group_expr}"
            ),
            _count_rule_violations(
                admissions, unknown_sex="(kon IN ('1', '2')) IS NOT TRUE"
            ),
            _count_deaths_before_admission(
                admissions, read_register(spark, source, "dors")
            ),
        ]
    )


def _count_rule_violations(df: DataFrame, **conditions: str) -> DataFrame:
    counts = aggregate(
        df,
        [],
        total="count(*)",
        **{rule: f"count_if({sql})" for rule, sql in conditions.items()},
    )
    stack_rows = [(f"'{rule}'", "total", rule) for rule in conditions]
    return counts.selectExpr(stack_expr(stack_rows, "slip", "n_rows", "n_affected"))


def _count_deaths_before_admission(
    admissions: DataFrame, deaths: DataFrame
) -> DataFrame:
    """Count admission-death pairs where the death is earlier, using daily counts per patient."""
    events = union_all(
        [
            admissions.selectExpr("lopnr", "indatum AS day", "false AS is_death"),
            deaths.filter("lopnr IS NOT NULL").selectExpr(
                "lopnr", f"{DEATH_DAY} AS day", "true AS is_death"
            ),
        ]
    )
    daily_counts = aggregate(
        events,
        ["lopnr", "day"],
        admitted="count_if(NOT is_death)",
        died="count_if(is_death)",
    ).selectExpr(
        "admitted",
        "sum(died) OVER (PARTITION BY lopnr) AS death_rows",
        "sum(died) OVER (PARTITION BY lopnr ORDER BY day NULLS LAST) - died AS earlier_death_rows",
    )
    return daily_counts.selectExpr(
        "'death_before_admission' AS slip",
        "coalesce(sum(admitted * greatest(death_rows, 1)), 0) AS n_rows",
        "coalesce(sum(admitted * earlier_death_rows), 0) AS n_affected",
    )
