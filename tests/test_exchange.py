"""Test JSON patient record export and import. Schema drift and malformed inputs are synthetic."""

import json

import pytest

from tests.compare import (
    assert_same_table,
    collect_by_key,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import HOT_KEY_PATIENT, make_admission, make_death, make_stay
from wardlink.operators import joins, skew
from wardlink.plain_sql import plain_sql
from wardlink.plans.storage import exchange
from wardlink.sources.schemas import PATIENT_TABLES


def assert_round_trip(spark, source, folder):
    exchange.export_patient_records(spark, source, f"{folder}/files")
    imported_df = exchange.import_patient_records(
        spark, f"{folder}/files", f"{folder}/target"
    )
    assert_same_table(imported_df, run_sql(source, plain_sql("patient_record_rows")))
    assert exchange.read_quarantined_documents(spark, f"{folder}/target").isEmpty()
    return imported_df


def test_round_trip_preserves_all_rows(spark, crowded, tmp_path):
    assert_round_trip(spark, crowded, tmp_path)


def test_round_trip_preserves_extreme_numbers_and_special_strings(
    spark, registers, tmp_path
):
    strings = [None, "", "null", ' "\\', "\r\n \0", "🙂", "007"]
    numbers = [5e-324, 0.1 + 0.2, 1.7976931348623157e308]
    source = registers(
        par=[make_admission(2**63 - 1, diagnos=text) for text in strings] + [{}],
        sir_basdata=[
            make_stay(-(2**63) + n, None, lengd=x) for n, x in enumerate(numbers)
        ],
        sir_diagnoser=[
            {"vtfid_lopnr": -(2**63), "icd10": text} for text in strings * 2
        ],
    )
    imported_df = assert_round_trip(spark, source, tmp_path)
    assert collect_sorted_rows(imported_df.select("lengd").dropna()) == [
        (x,) for x in numbers
    ]


def test_only_patients_exceeding_max_rows_are_split_across_documents(spark, crowded):
    size_expr = " + ".join(f"size({table})" for table in PATIENT_TABLES)
    sizes_df = exchange.patient_documents(spark, crowded, max_rows=15).selectExpr(
        "lopnr", f"{size_expr} n"
    )
    patient_stats = (
        sizes_df.toPandas().groupby("lopnr", dropna=False).n.agg(["size", "sum", "max"])
    )
    assert (
        patient_stats["max"].max() == 15 and patient_stats["size"][HOT_KEY_PATIENT] > 30
    )
    assert ((patient_stats["size"] > 1) == (patient_stats["sum"] > 15)).all()


def test_split_patient_documents_are_flagged(spark, crowded, plan_of):
    documents_df = exchange.patient_documents(spark, crowded, max_rows=15, marked=True)
    counts = collect_sorted_rows(
        documents_df.groupBy("lopnr", "one_of_several").count()
    )
    assert all(is_split == (count > 1) for _, is_split, count in counts)
    assert "/par.parquet" not in plan_of(
        documents_df.where("one_of_several"), "formatted"
    )


def test_admissions_are_scanned_twice_before_building_documents(
    spark, crowded, plans_run, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    documents_df = exchange.patient_documents(spark, crowded, max_rows=15)
    scan_plans = [plan for plan in plans_run if "/par.parquet" in plan]
    assert len(scan_plans) == 2 and "rangepartitioning" not in "".join(scan_plans)
    row_count = run_sql(crowded, plain_sql("patient_record_rows")).num_rows
    assert documents_df.rdd.getNumPartitions() == -(-row_count // 100)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_rows_are_chunked_in_order_including_duplicates_and_null_patient_ids(
    spark, registers, empty, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    source = registers(
        par=[{}] * 4
        + [make_admission(1)] * 3
        + [make_admission(2, alder=age) for age in (4, 2, 3, 1)],
        dors=[make_death(2)],
        sir_basdata=[make_stay(7, None), make_stay(7, None)],
    )
    documents_df = exchange.patient_documents(spark, source, max_rows=3)
    contents_df = documents_df.selectExpr(
        "lopnr", "size(dors)", "size(sir_basdata)", "string(par.alder)"
    )
    assert collect_sorted_rows(contents_df) == [
        (None, 0, 0, "[null, null, null]"),
        (None, 0, 0, "[null]"),
        (None, 0, 2, "[]"),
        (1, 0, 0, "[50, 50, 50]"),
        (2, 0, 0, "[2, 3, 4]"),
        (2, 1, 0, "[1]"),
    ]
    assert exchange.patient_documents(spark, source, max_rows=6).count() == 3
    assert exchange.patient_documents(spark, empty).isEmpty()


def test_export_is_compressed_by_default(spark, crowded, tmp_path):
    compressed_dir = tmp_path / "packed"
    plain_dir = tmp_path / "plain"
    exchange.export_patient_records(spark, crowded, str(compressed_dir))
    exchange.export_patient_records(spark, crowded, str(plain_dir), compression="none")
    sizes = [
        sum(file.stat().st_size for file in f.glob("part-*"))
        for f in (compressed_dir, plain_dir)
    ]
    assert sizes[0] < sizes[1] / 4
    assert collect_sorted_rows(
        spark.read.text(str(compressed_dir))
    ) == collect_sorted_rows(spark.read.text(str(plain_dir)))


def test_import_handles_schema_drift_and_quarantines_malformed_documents(
    spark, tmp_path
):
    valid_json = '{"lopnr": 9, "dors": [{"ulorsak": "I60"}]}'
    drifted = [
        {
            "lopnr": str(2**62 + 1),
            "par": [{"alder": "50", "ward": {"beds": [1]}}],
            "sender": 2,
        },
        {
            "par": None,
            "sir_basdata": [{"lengd": "1.8"}, {"lengd": 2, "icd10_codes": [None, "A"]}],
        },
    ]
    malformed = {
        valid_json[:20]: "not one whole JSON value",
        valid_json * 2: "not one whole JSON value",
        f"{valid_json},{valid_json}": "not one whole JSON value",
        '{"lopnr": 9}': "no list of rows",
        "[1]": "no list of rows",
        '{"lopnr": "nine", "par": []}': "lopnr is not bigint",
        '{"par": {"alder": 1}}': "par is not a list of rows",
        '{"dors": [{}, 3]}': "dors is not a list of rows",
        '{"dors": [{}], "par": [{"indatum": 1.5}]}': "par.indatum is not int",
        '{"par": [{"alder": 3000000000}]}': "par.alder is not int",
        '{"sir_basdata": [{"icd10_codes": "A"}]}': "sir_basdata.icd10_codes is not array<string>",
    }
    (tmp_path / "lines.json").write_text(
        "\n".join([*map(json.dumps, drifted), " ", *malformed])
    )
    imported_df = exchange.import_patient_records(
        spark, f"{tmp_path}/lines.json", f"{tmp_path}/target"
    )
    assert collect_sorted_rows(
        imported_df, "source_table", "lopnr", "alder", "lengd", "icd10_codes"
    ) == [
        ("par", 2**62 + 1, 50, None, None),
        ("sir_basdata", None, None, 1.8, []),
        ("sir_basdata", None, None, 2.0, [None, "A"]),
    ]
    quarantined_df = exchange.read_quarantined_documents(spark, f"{tmp_path}/target")
    assert collect_by_key(quarantined_df, "document", "reason") == malformed
