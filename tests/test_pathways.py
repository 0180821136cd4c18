"""Test episodes, transfers, readmissions and comorbidity against hand-calculated results."""

import re

import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_table,
    collect_by_key,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import (
    HOT_KEY_PATIENT,
    WEDNESDAY,
    make_admission,
    make_death,
    make_stay,
)
from wardlink.operators import skew
from wardlink.plain_sql import plain_sql
from wardlink.plans.pathways import comorbidity, hospital_care
from wardlink.plans.pathways.timelines import patient_timelines
from wardlink.session import session_settings
from wardlink.sources.store import TableStore

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_spell(lopnr, admission_day, discharge_day, sjukhus="11001"):
    return make_admission(
        lopnr,
        admission_day,
        sjukhus=sjukhus,
        utdatum=None if discharge_day is None else WEDNESDAY + discharge_day,
    )


def test_long_admission_merges_short_admissions_into_one_episode(spark, registers):
    spells = [
        make_spell(1, 0, 20),
        make_spell(1, 0, 20),
        make_spell(1, 2, 3, "30001"),
        make_spell(1, 21, None, None),
        make_spell(1, 23, 9),
    ]
    assert collect_sorted_rows(
        hospital_care.care_episodes(spark, registers(par=spells))
    ) == [
        (1, 1, WEDNESDAY, WEDNESDAY + 21, 3, 2),
        (1, 2, WEDNESDAY + 23, WEDNESDAY + 23, 1, 1),
    ]


@pytest.mark.parametrize("patients", [4000, 16_000])
def test_episode_partition_size_stays_bounded_as_patient_count_grows(
    spark, registers, monkeypatch, patients
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    source = registers(par=[make_spell(lopnr, 0, 3) for lopnr in range(patients)])
    partitions_df = (
        hospital_care.care_episodes(spark, source)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partitions_df.collect()]
    assert sum(sizes) == patients and max(sizes) < 750


def test_admissions_are_deduplicated_before_shuffle(spark, registers, plan_of):
    source = registers(
        par=[make_spell(1, 0, 3)] * 12_000 + [make_spell(1, 4, 5, "30001")]
    )
    episodes_df = hospital_care.care_episodes(spark, source)
    assert "HashAggregate" in plan_of(episodes_df).rpartition("Exchange")[2]
    assert collect_sorted_rows(episodes_df) == [(1, 1, WEDNESDAY, WEDNESDAY + 5, 2, 2)]


def test_transfer_flows_count_same_day_referral_to_centre_and_later_return(
    spark, registers
):
    source = registers(
        par=[
            make_spell(1, 0, 0),
            make_spell(1, 0, 0, "30001"),
            make_spell(1, 1, 99),
            make_spell(1, 100, 101, "30001"),
        ],
        hospitals=[
            {"sjukhus": "11001", "center_name": "North Centre", "care_region": "North"},
            {"sjukhus": "30001", "care_region": "West"},
        ],
    )
    assert collect_sorted_rows(
        hospital_care.hospital_transfer_flows(spark, source)
    ) == [
        ("11001", "30001", None, 1, 1, 1),
        ("30001", "11001", "North Centre", 1, 1, 1),
    ]


@pytest.mark.parametrize("within_days", [7, 30])
def test_readmission_counts_after_transfer_window_and_within_limit(
    spark, registers, within_days
):
    return_days = {
        "a": [1],
        "b": [2],
        "c": [within_days],
        "d": [within_days + 1],
        "e": [0, 1, 5],
    }
    spells = [
        make_spell(lopnr, -3, 0, hospital) for lopnr, hospital in enumerate(return_days)
    ]
    spells += [
        make_spell(n, day, None)
        for n, days in enumerate(return_days.values())
        for day in days
    ]
    rates_df = hospital_care.hospital_readmissions(
        spark, registers(par=spells), within_days
    )
    assert collect_by_key(rates_df, "sjukhus", "n_readmitted") == {
        "a": 0,
        "b": 1,
        "c": 1,
        "d": 0,
        "e": 1,
    }


@pytest.mark.parametrize(("horizon", "in_hospital"), [(30, 8), (90, 18), (365, 118)])
def test_days_in_hospital_count_once_and_stop_at_death(
    spark, registers, horizon, in_hospital
):
    history = [(0, 5, "11001"), (-400, 7, "30001"), (55, 64, None), (100, 199, "30001")]
    source = registers(
        par=[make_spell(lopnr, *spell) for lopnr in (1, 2, 3) for spell in history],
        sir_basdata=[make_stay(lopnr, lopnr) for lopnr in (1, 2, 3)],
        dors=[make_death(2, 4), make_death(3, -1)],
    )
    assert collect_sorted_rows(
        hospital_care.days_alive_out_of_hospital(spark, source, horizon=horizon)
    ) == [
        (1, "TBI", 0, in_hospital, horizon - in_hospital),
        (2, "TBI", horizon - 4, 4, 0),
        (3, "TBI", horizon, 0, 0),
    ]


def test_lookback_scores_each_code_list_once_using_highest_score(spark, registers):
    entries = [
        ("cancer", "C", 2),
        ("cancer", "C79", 5),
        ("Diabetes", "E11", 1),
        ("lung", "J44", 3),
    ]
    source = registers(
        par=[
            make_admission(day=0, diagnos="J449"),
            make_admission(day=-1, diagnos="X1 c79.3"),
            make_admission(day=-900, diagnos="C341"),
            make_admission(day=-1825, diagnos="E119"),
            make_admission(day=-1826, diagnos="J449"),
        ],
        sir_basdata=[make_stay(1), make_stay(2, lopnr=2)],
        code_lists=[
            dict(zip(("list_name", "code_prefix", "points"), entry))
            for entry in entries
        ],
    )
    five_year_df = comorbidity.comorbidity_lookback(spark, source)
    assert collect_sorted_rows(five_year_df) == [
        (1, ["Diabetes", "cancer"], 6),
        (2, [], 0),
    ]
    assert collect_sorted_rows(comorbidity.comorbidity_lookback(spark, source, days=1))[
        0
    ] == (1, ["cancer"], 5)


def test_frequent_diagnosis_sets_do_not_truncate_long_code_list(spark, registers):
    long_code_list = " ".join(
        f"{letter}{n:02d}9" for letter in "ABCDE" for n in range(100)
    )
    rows = [make_admission(diagnos="Y10 Z99")] * 9 + [
        make_admission(diagnos=f"{long_code_list} y10.1 Z991")
    ]
    itemsets_df = comorbidity.frequent_diagnosis_sets(
        spark, registers(par=rows + [make_admission()] * 10)
    )
    assert collect_sorted_rows(itemsets_df) == [("Y10 Z99", 2, 10, 2)]


def test_timeline_orders_same_day_events_by_type_and_deduplicates(spark, registers):
    source = registers(
        par=[make_admission(diagnos="s06.1 A01", op=None)] * 2 + [make_admission(None)],
        sir_basdata=[
            make_stay(7, hours=(13, 40)),
            make_stay(8, inskrtidpunkt=0, utskrtidpunkt=None),
        ],
        sir_diagnoser=[{"vtfid_lopnr": n, "icd10": "S061"} for n in (7, 8)],
        sir_atgarder=[{"vtfid_lopnr": 7, "kvakod": "dg021"}],
        dors=[make_death(day=9), make_death(day=2)],
    )
    events = collect_sorted_rows(
        patient_timelines(spark, source).drop("lopnr", "event_day")
    )
    assert events == [
        (1, "admission", "11001", None),
        (2, "icu_start", "S-NIVA", 0),
        (3, "diagnosis", "A01", 0),
        (4, "diagnosis", "S061", 0),
        (5, "procedure", "DG021", 0),
        (6, "icu_end", "S-NIVA", 1),
        (7, "death", None, 1),
        (8, "discharge", "11001", 1),
    ]


def test_timelines_shuffle_packed_codes_once_and_never_exploded_events(
    spark, crowded, plan_of, monkeypatch
):
    plans, original_replace = [], TableStore.replace

    def record_plan_and_replace(store, table, rows):
        plans.append(plan_of(rows, "formatted"))
        original_replace(store, table, rows)

    monkeypatch.setattr(TableStore, "replace", record_plan_and_replace)
    patient_timelines(spark, crowded)
    shuffled_columns = " ".join(re.findall(r"\) Exchange\nInput (.*)", *plans))
    assert (
        "detail#" not in shuffled_columns and shuffled_columns.count("diagnoses#") == 1
    )


def test_hot_key_patient_timeline_is_numbered_across_partitions(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        timelines_df = patient_timelines(spark, crowded)
    assert_same_table(timelines_df, run_sql(crowded, plain_sql("patient_timelines")))
    file_counts = (
        timelines_df.selectExpr("lopnr", "input_file_name()")
        .distinct()
        .groupBy("lopnr")
        .count()
    )
    file_counts = collect_by_key(file_counts, "lopnr", "count")
    assert file_counts[HOT_KEY_PATIENT] > 8 and min(file_counts.values()) == 1
