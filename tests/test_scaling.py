"""Query plan properties that determine whether the jobs scale to very large registers."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from wardlink.jobs import JOBS
from wardlink.operators import joins, skew
from wardlink.operators.groups import aggregate
from wardlink.operators.joins import (
    join_within_distance,
    lookup_join,
    lookup_join_counted,
)
from wardlink.plain_sql import plain_sql, find_statement_files
from wardlink.plans.cohort import links
from wardlink.session import session_settings
from wardlink.sources.registers import read_registers
from wardlink.sources.schemas import SCHEMAS

JOBS_WITH_SQL = [name for name in JOBS if name in find_statement_files()]

# These jobs broadcast one of the two lookup tables, which do not grow with the registers.
JOBS_WITH_LOOKUP_TABLE = {
    "admission_descriptives",
    "cohort_summary",
    "comorbidity_lookback",
    "hospital_transfer_flows",
}

# The study units' stays are counted, then broadcast to filter each of the five detail tables.
COUNTED_BROADCASTS = {"cohort_summary": 5}

# These jobs join rows of the hot-key patient that cannot be pre-aggregated.
JOBS_WITH_HOT_JOIN_KEYS = [
    "admission_descriptives",
    "cohort_summary",
    "comorbidity_lookback",
    "days_alive_out_of_hospital",
    "last_discharge_before_stay",
    "linkage_bias",
    "links_ranked_dx_first",
    "register_dx_agreement",
    "stay_outcomes",
    "unclassified_primary_codes",
]


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable auto-broadcast to plan as on a cluster, where every register is too large for it."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("name", JOBS_WITH_HOT_JOIN_KEYS)
def test_salted_joins_match_reference_sql(spark, crowded, plan_of, monkeypatch, name):
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    tables = read_registers(spark, crowded, SCHEMAS)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
        result = JOBS[name](
            spark, {table: df.repartition(3) for table, df in tables.items()}
        )
        assert "_salt" in plan_of(result)
        assert_same_table(result, run_sql(crowded, plain_sql(name)))


@pytest.mark.parametrize("name", ["matched_controls", "dx_group_prediction"])
def test_sampling_and_predictions_are_independent_of_join_strategy(
    spark, crowded, name
):
    shuffle_join_rows = collect_sorted_rows(JOBS[name](spark, crowded))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert collect_sorted_rows(JOBS[name](spark, crowded)) == shuffle_join_rows


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_mixed_type_join_keys_match_with_and_without_broadcast(spark, broadcast_limit):
    df = spark.range(60_000).selectExpr("int(if(id % 3 = 0, 7, id)) AS key", "id")
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS fact")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        expected = df.join(lookup_df, "key", "left").toArrow()
        assert_same_table(lookup_join(df, lookup_df, ["key"]), expected)


def test_hot_key_in_single_partition_is_distributed_across_tasks(spark):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    df = spark.range(0, 90_000, numPartitions=3).selectExpr(
        "greatest(id, 29999) AS key", "id"
    )
    lookup_df = spark.range(90_000).selectExpr("id + 1 AS key", "id AS fact")
    with session_settings(spark, settings):
        joined = lookup_join(df, lookup_df, ["key"])
        partition_stats = joined.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("fact")
        )
        assert max(size for _, size, _ in partition_stats.collect()) < 90_000 / 8


def test_links_are_ranked_in_blocks_only_for_hot_keys(
    spark, crowded, plan_of, monkeypatch
):
    shuffle_by_stay = "Exchange hashpartitioning(vtfid_lopnr"
    assert (
        plan_of(links.links_ranked_time_first(spark, crowded)).count(shuffle_by_stay)
        == 1
    )
    monkeypatch.setattr(links, "IDS_PER_BLOCK", 2)
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        ranked = links.links_ranked_time_first(spark, crowded)
        assert plan_of(ranked).count(shuffle_by_stay) == 3
        assert_same_table(
            ranked, run_sql(crowded, plain_sql("links_ranked_time_first"))
        )


@pytest.mark.parametrize(
    "name",
    ["standardised_mortality_trend", "code_cleaning_impact", "hospital_readmissions"],
)
def test_building_and_running_scans_admissions_twice_and_deaths_once(
    spark, crowded, plan_of, monkeypatch, name
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_collect = dataframe_cls.collect

    def record_plan_and_collect(df):
        plans.append(plan_of(df, "formatted"))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", record_plan_and_collect)
    JOBS[name](spark, crowded).collect()
    assert "".join(plans).count("/par.parquet") == 2
    assert "".join(plans).count("/dors.parquet") <= 1


def test_cohort_summary_scans_deaths_once_without_materialising_admissions(
    spark, crowded, plan_of
):
    plan = plan_of(JOBS["cohort_summary"](spark, crowded), "formatted")
    assert plan.count("/dors.parquet") == plan.count("/par.parquet") == 1


def test_analysis_scans_admissions_once_with_predicate_pushdown(
    spark, crowded, plan_of
):
    plan = plan_of(JOBS["survival_curves"](spark, crowded), "formatted")
    assert plan.count("/par.parquet") == 1 and "ExistingRDD" not in plan
    assert re.search(
        r"GreaterThanOrEqual\(alder,18\).*\(indatum,14610\).*In\(sjukhus", plan
    )
    assert "In(avdnamn" in plan


def test_stay_variables_scan_only_required_tables_once(spark, crowded, plan_of):
    plan = plan_of(JOBS["consciousness_flags"](spark, crowded), "formatted")
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [
        "vtfid_lopnr:bigint",
        "vtfid_lopnr:bigint,saps3_gcs:int,saps3_rls85:int",
        "vtfid_lopnr:bigint,rls85:int,gcs_motorik:int,gcs_ogon:int,gcs_verbal:int",
    ]
    assert plan_of(JOBS["icu_stay_descriptives"](spark, crowded)).count("Exchange") == 6


@pytest.mark.parametrize(
    "name", ["stay_outcomes", "chart_review_sample", "procedures_by_dx_group"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, crowded, plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(JOBS[name](spark, crowded)))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
@pytest.mark.parametrize("banded", [False, True])
def test_duplicate_hot_key_rows_are_distributed_across_tasks(spark, banded, hot_key):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    df = spark.range(0, 90_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "if(id % 3 = 0, 0, id % 9) AS day"
    )
    lookup_df = aggregate(spark.range(5000), ["id % 1000 AS key"], other_day="count(*)")
    with session_settings(spark, settings):
        if banded:
            joined = join_within_distance(
                df, lookup_df, ["key"], ("day", "other_day"), 14, "left", crowded=True
            )
        else:
            joined = lookup_join(df, lookup_df, ["key"])
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            df.join(lookup_df, "key", "left")
        )
        partition_stats = joined.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.max("other_day")
        )
        assert max(size for _, size, _ in partition_stats.collect()) < 90_000 / 8


@pytest.mark.parametrize(
    "name", ["cohort_summary", "icu_stay_descriptives", "dx_rule_overlap"]
)
def test_generated_methods_stay_below_jit_size_limit(spark, crowded, plan_of, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(JOBS[name](spark, crowded), "codegen")
    # The JVM does not JIT-compile methods over 8000 bytes, so they run several times slower.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_few_rows_with_large_values_are_not_broadcast(spark, plan_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    for length, is_broadcast in ((10, True), (10_000, False)):
        lookup_df = spark.range(100).selectExpr(
            "id", f"array(repeat('x', {length})) AS texts"
        )
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
            plan = plan_of(lookup_join_counted(spark.range(1000), lookup_df, ["id"]))
        assert ("Broadcast" in plan) == is_broadcast


def test_approx_key_filter_keeps_all_matches_with_few_false_positives(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1024)
    filtered = joins.make_approx_key_filter(spark.range(12_000), "id")(
        spark.range(112_000).selectExpr("int(id) id")
    )
    assert filtered.filter("id < 12000").count() == 12_000 and filtered.count() < 22_000
    assert "hashpartitioning" not in plan_of(filtered)


def test_detail_tables_are_prefiltered_when_stays_exceed_broadcast_limit(
    spark, crowded, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    summary = JOBS["cohort_summary"](spark, crowded)
    assert plan_of(summary).count("BroadcastHashJoin [_word") == 5
    assert_same_table(summary, run_sql(crowded, plain_sql("cohort_summary")))
