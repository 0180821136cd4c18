"""Tests for register and delimited file readers, the table store and shared scratch storage."""

import os
import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import make_admission
from wardlink.operators import joins
from wardlink.session import create_small_dataframe
from wardlink.sources import footers
from wardlink.sources import store as store_module
from wardlink.sources.delimited import read_delimited, write_delimited
from wardlink.sources.registers import cast_to_schema, read_register
from wardlink.sources.schemas import SchemaMismatch
from wardlink.sources.scratch import (
    new_scratch_path,
    get_checkpoint_dir,
    working_tables,
)
from wardlink.sources.store import TableStore


def test_read_ignores_column_name_case_and_extra_columns(spark, tmp_path):
    source_data = {
        "LopNr": [7],
        "Ulorsak": ["I609"],
        "DODSDAT": ["20150101"],
        "note": ["x"],
    }
    pq.write_table(pa.table(source_data), tmp_path / "dors.parquet")
    deaths = read_register(spark, str(tmp_path), "dors")
    assert [row.asDict() for row in deaths.collect()] == [
        {"lopnr": 7, "ulorsak": "I609", "dodsdat": "20150101"}
    ]


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"lopnr": ["7"], "ulorsak": ["I609"]}), tmp_path / "dors.parquet"
    )
    message = "dors: lopnr is string, not bigint; dodsdat is missing"
    with pytest.raises(SchemaMismatch, match=message):
        read_register(spark, str(tmp_path), "dors")
    with pytest.raises(SchemaMismatch, match=message):
        read_register(
            spark, {"dors": spark.read.parquet(str(tmp_path / "dors.parquet"))}, "dors"
        )


@pytest.mark.parametrize("few_files", [0, 16])
def test_schema_is_validated_for_every_file(spark, tmp_path, monkeypatch, few_files):
    monkeypatch.setattr(footers, "FEW_FILES", few_files)
    table_dir = tmp_path / "dors.parquet"
    table_dir.mkdir()
    valid_data = {
        "lopnr": [7],
        "ulorsak": pa.array([None], pa.string()),
        "dodsdat": ["20150101"],
    }
    pq.write_table(pa.table(valid_data), table_dir / "a.parquet")
    pq.write_table(pa.table(valid_data | {"Note": [1.5]}), table_dir / "c.parquet")
    deaths = read_register(spark, str(tmp_path), "dors", further=True)
    assert collect_sorted_rows(deaths, "ulorsak", "note") == [(None, None), (None, 1.5)]

    for column in ("lopnr", "ulorsak"):
        pq.write_table(
            pa.table(valid_data).drop_columns(column), table_dir / "b.parquet"
        )
        with pytest.raises(SchemaMismatch, match=f"{column} is missing in .*b.parquet"):
            read_register(spark, str(tmp_path), "dors")
    pq.write_table(pa.table(valid_data | {"lopnr": ["7"]}), table_dir / "b.parquet")
    with pytest.raises(
        SchemaMismatch, match="lopnr is string|differ in a column's type"
    ):
        read_register(spark, str(tmp_path), "dors")


def test_external_dataframe_is_cast_to_schema(spark):
    exported = spark.sql("SELECT 20150101 AS DODSDAT, '7' AS LopNr, 'I609' AS Ulorsak")
    deaths = read_register(spark, {"dors": cast_to_schema(exported, "dors")}, "dors")
    assert collect_sorted_rows(deaths) == [(7, "I609", "20150101")]


def test_delimited_files_round_trip_arbitrary_text(spark, registers, tmp_path):
    # Synthetic edge cases chosen to stress quoting, escaping and encoding.
    fragments = [
        *' ;",\\\n\r\t#\0åA0',
        "\r\n",
        '""',
        " ",
        "\ufeff",
        " ",
        "\x85",
        "NULL",
        "\\N",
        "\U0001f600",
    ]
    rng = random.Random(1)
    texts = [
        None,
        "",
        "046",
        "x" * 70_000,
        *fragments,
        *(a + b for a in fragments for b in fragments),
    ]
    texts += ["".join(rng.choices(fragments, k=5)) for _ in range(500)]
    rows = [
        make_admission(n, diagnos=text, op=rng.choice(texts), kon=text)
        for n, text in enumerate(texts)
    ]
    admissions = read_register(spark, registers(par=[{}, *rows, {}, {}]), "par")
    write_delimited(admissions.repartition(3), str(tmp_path / "files"))
    reloaded = read_delimited(spark, str(tmp_path / "files"), "par")
    assert Counter(collect_sorted_rows(reloaded)) == Counter(
        collect_sorted_rows(admissions)
    )


def test_reads_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "deaths.csv").write_bytes(
        b'lopnr;ulorsak;dodsdat\r\n1;"";20150101\r\n2;"a\nb";\r\n'
    )
    assert collect_sorted_rows(read_delimited(spark, str(tmp_path), "dors")) == [
        (1, "", "20150101"),
        (2, "a\nb", None),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("lopnr;dodsdat;ulorsak\n1;20150101;I609\n", "header does not conform"),
        ("lopnr;ulorsak;dodsdat\none;I609;20150101\n", "MALFORMED_RECORD"),
        ("lopnr;ulorsak;dodsdat\n1;I609\n", "MALFORMED_RECORD"),
    ],
)
def test_read_fails_on_invalid_header_or_malformed_row(
    spark, tmp_path, text, complaint
):
    (tmp_path / "deaths.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_delimited(spark, str(tmp_path), "dors").collect()


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.replace("numbers", spark.range(3), label="good")
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(
            "numbers",
            spark.range(9).filter("id < 8 OR raise_error('made-up failure') IS NULL"),
        )
    assert collect_sorted_rows(store.read("numbers")) == [(0,), (1,), (2,)]
    assert (
        store.labels("numbers") == ["good"]
        and len(store.unused_folders("numbers")) == 1
    )


def test_upserts_keep_latest_row_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = TableStore(spark, str(tmp_path))
    expected = {}
    for changes in [{1: 9, 2: 9}, {2: 5, 3: 5}, {2: None}, {}, {1: 0, 4: 1}, {4: 7}]:
        store.upsert(
            "totals",
            create_small_dataframe(spark, list(changes.items()), "key int, total int"),
            ["key"],
        )
        expected |= changes
        assert collect_sorted_rows(store.read("totals")) == sorted(expected.items())
    assert len(store.unused_folders("totals")) == 4


def test_small_upserts_never_rewrite_a_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = TableStore(spark, str(tmp_path))
    store.upsert(
        "totals", spark.range(100_000).selectExpr("id", "xxhash64(id) AS total"), ["id"]
    )
    base_files = set(store.read("totals").inputFiles())
    for total in range(5):
        store.upsert(
            "totals", spark.range(10).selectExpr("id", f"{total}L AS total"), ["id"]
        )
        assert base_files < set(store.read("totals").inputFiles())
    assert store.unused_folders("totals") and store.read("totals").count() == 100_000
    assert (
        collect_sorted_rows(store.read("totals").filter("id < 10"), "total")
        == [(4,)] * 10
    )


@pytest.mark.parametrize(
    ("listed", "cut"), [(10, "PushedFilters: [In(id"), (0, "LeftSemi")]
)
def test_batch_key_filter_is_applied_to_each_directory_scan(
    spark, tmp_path, monkeypatch, capsys, listed, cut
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", listed)
    store = TableStore(spark, str(tmp_path))
    for size in (50_000, 5):
        store.upsert(
            "totals", spark.range(size).selectExpr("id", f"{size} AS total"), ["id"]
        )
    filtered = store.read(
        "totals", only=joins.make_semi_join_filter(spark.range(10), "id")
    )
    filtered.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(cut) >= 3 and "SortMergeJoin LeftSemi" not in plan
    assert collect_sorted_rows(filtered, "total") == [(5,)] * 5 + [(50_000,)] * 5


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as stage:
        files = [
            file.removeprefix("file://") for file in stage(spark.range(3)).inputFiles()
        ]
        assert all(map(os.path.exists, files))
    assert files and not any(map(os.path.exists, files))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial-"
    )


def test_local_mode_defaults_to_temporary_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )
    assert os.path.isdir(checkpoint_dirs[1])


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
