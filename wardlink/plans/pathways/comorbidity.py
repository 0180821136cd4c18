"""Comorbidity analyses: conditions diagnosed before a stay, and co-occurring diagnosis codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.codes import split_categories, split_codes
from wardlink.operators.groups import aggregate
from wardlink.operators.itemsets import mine_frequent_itemsets
from wardlink.operators.joins import lookup_join
from wardlink.plans.cohort.stays import START_DAY, traceable_stays
from wardlink.sources.registers import Source, read_register


def match_code_lists(codes: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Join each row to the code list entries whose `code_prefix` is a prefix of its `code`.

    The join key is a hash of the first N characters, where N is the length of the shortest prefix.
    """
    n_entries, min_prefix_length = code_lists.selectExpr(
        "count(*)", "coalesce(min(length(code_prefix)), 0)"
    ).first()
    candidates = lookup_join(
        codes.selectExpr("*", f"hash(left(code, {min_prefix_length})) AS start"),
        code_lists.selectExpr(
            "*", f"hash(left(code_prefix, {min_prefix_length})) AS start"
        ),
        ["start"],
        "inner",
        counted_facts=n_entries,
    )
    return candidates.filter("startswith(code, code_prefix)").drop("start")


def comorbidity_lookback(
    spark: SparkSession, source: Source, days: int = 1825
) -> DataFrame:
    """Return each stay's `conditions` and `score` from hospital diagnoses in the preceding `days`.

    The `code_lists` table defines the conditions. Each scores the maximum points among its matches.

    Diagnoses are bucketed into periods as long as the lookback window. A window then spans the end
    of one period and the start of the next, so only a finding's first and last day in each period
    matter. This bounds a patient's history by the size of the code lists, regardless of how many
    admissions they have.
    """
    codes = (
        read_register(spark, source, "par")
        .filter("lopnr IS NOT NULL AND indatum IS NOT NULL")
        .selectExpr("lopnr", "indatum", f"explode({split_codes('diagnos')}) AS code")
    )
    findings = aggregate(
        match_code_lists(codes, read_register(spark, source, "code_lists")),
        ["lopnr", "list_name", "points", f"floor(indatum / {days:d}) AS period"],
        first_day="min(indatum)",
        last_day="max(indatum)",
    )
    histories = aggregate(
        findings,
        ["lopnr"],
        history="sort_array(collect_list(struct(list_name, points, first_day, last_day)))",
    )
    stays = traceable_stays(spark, source).selectExpr(
        "vtfid_lopnr", "lopnr", f"{START_DAY} AS day"
    )
    in_lookback = " OR ".join(
        f"day - finding.{field} BETWEEN 1 AND {days:d}"
        for field in ("first_day", "last_day")
    )
    # The history is sorted, so the last finding for each code list has the most points.
    is_last_in_list = (
        "finding.list_name IS DISTINCT FROM get(found, place + 1).list_name"
    )
    return (
        lookup_join(stays, histories, ["lopnr"])
        .selectExpr(
            "vtfid_lopnr",
            f"filter(coalesce(history, array()), finding -> {in_lookback}) AS found",
        )
        .selectExpr(
            "vtfid_lopnr",
            f"filter(found, (finding, place) -> {is_last_in_list}) AS scored",
        )
        .selectExpr(
            "vtfid_lopnr",
            "scored.list_name AS conditions",
            "aggregate(scored.points, 0L, (total, points) -> total + points) AS score",
        )
    )


def frequent_diagnosis_sets(
    spark: SparkSession,
    source: Source,
    max_size: int = 4,
    min_count: int = 10,
    one_in: int = 1000,
) -> DataFrame:
    """Mine diagnosis categories that often co-occur in an admission, as candidates for new rules.

    An itemset is reported if it occurs in at least `min_count` admissions and in at least
    1 / `one_in` of admissions with a diagnosis. `lift` is the ratio of its observed frequency to
    the frequency expected under independence.
    """
    baskets = read_register(spark, source, "par").selectExpr(
        f"sort_array({split_categories('diagnos')}) AS items"
    )
    return mine_frequent_itemsets(
        baskets, max_size=max_size, min_count=min_count, one_in=one_in
    )
