"""Test the bucketed stay store: round trips, shuffle-free plans, merges, recovery and skew."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from wardlink.operators.groups import aggregate
from wardlink.plain_sql import plain_sql
from wardlink.plans.icu.descriptives import icu_stay_descriptives
from wardlink.plans.storage.stay_store import (
    ICU_TABLES,
    icu_stay_store,
    merge_stay_delivery,
    with_stored_stays,
)
from wardlink.session import session_settings, create_small_dataframe
from wardlink.sources.buckets import FIRST_LOAD, BucketedStore
from wardlink.sources.registers import read_register


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def stored(spark, crowded, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("store") / "by stay")
    icu_stay_store(spark, crowded, target, "icu", buckets=5)
    return target


def test_catalog_tables_match_source_registers(spark, crowded, stored):
    for table in ICU_TABLES:
        assert collect_sorted_rows(spark.table(f"icu.{table}")) == collect_sorted_rows(
            read_register(spark, crowded, table)
        )


def test_catalog_rebuilt_from_files_reads_without_shuffle(
    spark, crowded, stored, plan_of
):
    spark.sql("DROP DATABASE icu CASCADE")
    stays_df = icu_stay_store(spark, {}, stored, "icu")
    assert "Exchange" not in plan_of(stays_df)
    assert_same_table(stays_df, run_sql(crowded, plain_sql("icu_stay_store")))


def test_downstream_jobs_join_and_aggregate_without_shuffle(
    spark, crowded, stored, plan_of
):
    assert plan_of(icu_stay_descriptives(spark, crowded)).count("Exchange") == len(
        ICU_TABLES
    )
    descriptives_df = icu_stay_descriptives(spark, with_stored_stays(spark, {}, stored))
    assert "Exchange" not in plan_of(descriptives_df)
    assert_same_table(
        descriptives_df, run_sql(crowded, plain_sql("icu_stay_descriptives"))
    )


def test_stay_id_filter_prunes_to_one_bucket(spark, stored, plan_of):
    assessments_df = spark.sql(
        "SELECT DISTINCT * FROM icu.sir_sofa WHERE vtfid_lopnr = 5"
    )
    assert "1 out of 5" in plan_of(assessments_df)


def test_rejects_bucket_count_mismatch_and_table_name_conflict(
    spark, crowded, stored, tmp_path
):
    with pytest.raises(ValueError, match="has 5 buckets"):
        icu_stay_store(spark, crowded, stored, buckets=6)
    other_store = BucketedStore(spark, str(tmp_path), "id", database="icu")
    other_store.write("sir_sofa", spark.range(3))
    with pytest.raises(ValueError, match="another table icu.sir_sofa"):
        other_store.read("sir_sofa")
    with pytest.raises(FileExistsError):
        other_store.write("sir_sofa", spark.range(3))


def test_interrupted_write_is_invisible_and_retry_adds_no_duplicates(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_, **__):
        raise InterruptedError

    store = BucketedStore(spark, str(tmp_path), "id")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "_record", interrupt)
        store.write("numbers", spark.range(10))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.write("numbers", spark.range(10))
    assert collect_sorted_rows(store.read("numbers")) == collect_sorted_rows(
        spark.range(10)
    )


def test_hot_and_null_keys_are_written_and_read_in_parallel(spark, tmp_path, plan_of):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id div 9 END AS key"
    df = spark.range(0, 120_000, numPartitions=6).selectExpr(key_expr, "id")
    store = BucketedStore(spark, str(tmp_path), "key", buckets=8)
    store.write("rows", df)
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == 120_000 and max(row_counts) < 7000

    totals_df = store.per_key({"rows": {"total": "sum(id)"}})
    plan = plan_of(totals_df)
    assert "Exchange" not in plan[: plan.index("Bucketed: true")]
    assert "Not(EqualTo(key,7))" in plan_of(totals_df, "formatted")
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        aggregate(df.dropna(), ["key"], total="sum(id)")
    )


def test_merge_upserts_deliveries_by_key(spark, tmp_path):
    rng = random.Random(5)
    expected = {"left": [], "right": []}
    store = BucketedStore(spark, str(tmp_path), "key", buckets=3)
    for delivery, size in (("first", 90), ("second", 9), ("none", 0), ("third", 9)):
        keys = [None] * 6 + list(range(40))
        batch = {
            t: [(rng.choice("ab"), rng.choice(keys)) for _ in range(size)]
            for t in expected
        }
        tables = {
            t: create_small_dataframe(spark, batch[t], "note string, key bigint")
            for t in batch
        }
        batch_keys = {key for rows in batch.values() for _, key in rows} - {None}
        for table, rows in batch.items():
            expected[table] = [
                row for row in expected[table] if row[1] not in batch_keys
            ] + rows
            if delivery == "first":
                store.write(table, tables[table])
        if delivery != "first":
            store.merge(delivery, tables)
    store.merge("second", tables)
    for table, rows in expected.items():
        assert Counter(
            collect_sorted_rows(spark.table(f"{store.database}.{table}"))
        ) == Counter(rows)
        assert store.deliveries(table) == ["second", "none", "third"]
        assert len(store.unused_folders(table)) == 3


def test_merge_deletes_rows_omitted_from_redelivered_stay(
    spark, registers, tmp_path, plan_of
):
    def make_stay_row(stay_id, unit):
        return {"vtfid_lopnr": stay_id, "avdnamn": unit}

    diagnosis_rows = [{"vtfid_lopnr": stay_id, "icd10": "I609"} for stay_id in (1, 2)]
    first_delivery = registers(
        sir_basdata=[make_stay_row(1, "A"), make_stay_row(2, "A")],
        sir_diagnoser=diagnosis_rows,
    )
    before_df = icu_stay_store(spark, first_delivery, str(tmp_path), buckets=2)
    second_delivery = registers(
        sir_basdata=[make_stay_row(2, "B"), make_stay_row(3, "B")]
    )
    merge_stay_delivery(spark, second_delivery, str(tmp_path), "second")
    after_df = icu_stay_store(spark, {}, str(tmp_path))
    columns = ("avdnamn", "diagnosis_codes")
    assert collect_sorted_rows(after_df, *columns) == [
        ("A", ["I609"]),
        ("B", []),
        ("B", []),
    ]
    assert "Exchange" not in plan_of(after_df)
    assert collect_sorted_rows(before_df, *columns) == [("A", ["I609"])] * 2


def test_reads_use_consistent_snapshot_and_support_time_travel(
    spark, registers, tmp_path, plan_of, monkeypatch
):
    def make_delivery(label):
        return registers(
            sir_basdata=[{"vtfid_lopnr": 1, "avdnamn": label}],
            sir_diagnoser=[{"vtfid_lopnr": 1, "icd10": label}],
        )

    def read_snapshot(**options):
        source = with_stored_stays(spark, {}, target, **options)
        joined_df = source["sir_basdata"].join(source["sir_diagnoser"], "vtfid_lopnr")
        assert "Exchange" not in plan_of(joined_df) and source["sir_sofa"].isEmpty()
        return collect_sorted_rows(joined_df, "avdnamn", "icd10")

    def merge_or_interrupt(store, table, *args, original_merge=BucketedStore._merge):
        if table != "sir_basdata":
            raise InterruptedError
        original_merge(store, table, *args)

    target = str(tmp_path)
    second_delivery = make_delivery("new")
    icu_stay_store(spark, make_delivery("old"), target, buckets=2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketedStore, "_merge", merge_or_interrupt)
        merge_stay_delivery(spark, second_delivery, target, "spring")
    assert read_snapshot() == [("old", "old")]
    with pytest.raises(ValueError, match="sir_diagnoser has no delivery spring"):
        read_snapshot(delivery="spring")

    merge_stay_delivery(spark, second_delivery, target, "spring")
    assert read_snapshot() == read_snapshot(delivery="spring") == [("new", "new")]
    assert read_snapshot(delivery=FIRST_LOAD) == [("old", "old")]


def test_reading_version_with_missing_directory_raises(spark, tmp_path):
    store = BucketedStore(spark, str(tmp_path), "id", buckets=2)
    store._record("numbers", folder="numbers/cleared", columns="id bigint", hot=[])
    with pytest.raises(FileNotFoundError, match="has been cleared"):
        store.read_after("numbers", FIRST_LOAD)


def test_incomplete_merge_blocks_next_delivery(spark, tmp_path):
    store = BucketedStore(spark, str(tmp_path), "id", buckets=2)
    null_key_df = create_small_dataframe(
        spark, [(None, "new")], "ID bigint, note string"
    )
    tables = {"left": null_key_df, "right": null_key_df}
    for table in tables:
        store.write(table, spark.range(1))
    store.merge("second", {"left": null_key_df})
    with pytest.raises(ValueError, match="delivery second"):
        store.merge("third", tables)
    store.merge("second", tables)
    for table in tables:
        assert collect_sorted_rows(store.read(table)) == [(None, "new"), (0, None)]
    with pytest.raises(ValueError, match="left.id is bigint"):
        store.merge("third", {"left": spark.range(1).selectExpr("int(id) AS id")})


def test_merge_avoids_shuffling_stored_rows_and_splits_old_and_new_hot_keys(
    spark, tmp_path, plan_of, monkeypatch
):
    ids_df = spark.range(0, 120_000, numPartitions=6)
    old_df = ids_df.selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE id END key", "id old"
    )
    new_df = ids_df.filter("id % 3 = 0").selectExpr(
        "if(id > 0, -3L, -2L) AS key", "id AS new"
    )
    store = BucketedStore(spark, str(tmp_path), "key", buckets=8)
    plans = []
    store.write("rows", old_df)

    def capture_plan_and_save(table, df, original_save=store._save):
        plans.append(plan_of(df, "formatted"))
        return original_save(table, df)

    monkeypatch.setattr(store, "_save", capture_plan_and_save)
    # Force one task per file so these small files are scheduled like large ones.
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        store.merge("second", {"rows": new_df})
    exchanges = [node for node in plans[0].split("\n\n")[1:] if ") Exchange" in node]
    assert len(exchanges) == 2 and not any("old#" in node for node in exchanges)
    (current_dir,) = set(tmp_path.glob("rows/*")) - set(
        map(Path, store.unused_folders("rows"))
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in current_dir.glob("*.parquet"))
        < 7000
    )
    counts_df = store.per_key({"rows": {"n": "count(*)"}})
    assert collect_sorted_rows(counts_df.filter("key < 3")) == [
        (-3, 39_999),
        (-2, 1),
        (-1, 40_000),
        (2, 1),
    ]
