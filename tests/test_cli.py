"""Test the CLI in-process using the shared test SparkSession."""

import json
import shutil

import pytest

from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.made_up import make_admission, make_stay
from wardlink import cli
from wardlink.jobs import JOBS
from wardlink.plain_sql import plain_sql
from wardlink.sources.store import TableStore


@pytest.fixture
def wardlink(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list_describes_every_job(wardlink, capsys):
    wardlink("list")
    assert capsys.readouterr().out.splitlines()[::2] == list(JOBS)


def test_run_writes_result_and_fails_if_output_exists(
    spark, wardlink, crowded, tmp_path
):
    command = (
        "run",
        "care_episodes",
        "--source",
        crowded,
        "--output",
        tmp_path / "out",
    )
    wardlink(*command)
    assert_same_table(
        spark.read.parquet(str(tmp_path / "out")),
        run_sql(crowded, plain_sql("care_episodes")),
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        wardlink(*command)


def test_sql_joins_views_with_custom_study_protocol(wardlink, registers, tmp_path):
    source = registers(
        par=[make_admission(day=-1, diagnos="I620"), make_admission(day=20)],
        sir_basdata=[make_stay(5)],
    )
    protocol_path = tmp_path / "study.json"
    protocol_path.write_text(
        json.dumps({"link_days": 20, "tie_policy": "dx_first", "units": ["S-NIVA"]})
    )
    query = """SELECT vtfid_lopnr, dx_group, diagnos
               FROM cohort_summary JOIN numbered_admissions USING (hadm_id)"""
    view_args = ("--view", "cohort_summary", "--view", "numbered_admissions")
    output_args = ("--output", tmp_path / "out", "--format", "csv")
    wardlink(
        "sql",
        query,
        *view_args,
        "--source",
        source,
        "--study",
        protocol_path,
        *output_args,
    )
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_text() == "vtfid_lopnr;dx_group;diagnos\n5;TBI;S061\n"


def test_publish_adds_version_when_source_or_release_changes(
    spark, wardlink, registers, tmp_path, capsys
):
    store = TableStore(spark, str(tmp_path))

    def publish(diagnos, *options):
        source = registers(
            par=[make_admission(diagnos=diagnos)], sir_basdata=[make_stay(5)]
        )
        wardlink(
            "run",
            "study_tables_publish",
            "--source",
            source,
            "--target",
            tmp_path,
            *options,
        )
        groups = collect_sorted_rows(store.read("cohort_summary"), "dx_group")
        return groups, len(store.labels("cohort_summary"))

    assert publish("S061") == publish("S061") == ([("TBI",)], 1)
    assert publish("I610") == ([("ICH",)], 2)
    assert publish("I610", "--release", "autumn") == ([("ICH",)], 3)

    view_args = (
        "--view",
        "admission_dx_groups",
        "--source",
        registers(),
        "--published",
        tmp_path,
    )
    wardlink("sql", "SELECT dx_group FROM admission_dx_groups", *view_args)
    assert "ICH" in capsys.readouterr().out


def test_ingest_reports_rows_per_year(wardlink, tmp_path, capsys):
    header = "lopnr;indatum;utdatum;sjukhus;alder;mvo;diagnos;op;kon"
    (tmp_path / "par.csv").write_text(f"{header}\n1;14610;;11001;50;046;I601;;1\n")
    wardlink("ingest", tmp_path / "par.csv", "--target", tmp_path / "tables")
    assert "|2010|1|" in capsys.readouterr().out.replace(" ", "")


def test_refresh_stores_initial_cohort(spark, wardlink, registers, tmp_path):
    source = registers(par=[make_admission()], sir_basdata=[make_stay(5)])
    path_args = ("--target", tmp_path / "tables", "--output", tmp_path / "out")
    wardlink("refresh", "spring", "--delivery", source, "--source", source, *path_args)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "vtfid_lopnr", "change_kind"
    ) == [(5, "inserted")]


def test_follow_processes_inbox_files(spark, wardlink, crowded, tmp_path):
    (tmp_path / "sir_basdata").mkdir()
    shutil.copy(f"{crowded}/sir_basdata.parquet", tmp_path / "sir_basdata")
    path_args = ("--target", tmp_path / "stream", "--output", tmp_path / "out")
    wardlink(
        "follow",
        "cohort_enrolment",
        "--inbox",
        tmp_path,
        "--source",
        crowded,
        *path_args,
    )
    enrolled_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_table(enrolled_df, run_sql(crowded, plain_sql("enrolled_patients")))


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run registry_load --source x", "needs --target"),
        ("run death_dates --source x --target y", "takes no --target"),
        ("run death_dates --source x --study absent.json", "is not a study protocol"),
        ("follow cohort_enrolment --inbox x --target y", "needs --source"),
        (
            "follow worst_scores --inbox x --target y --horizon today",
            "takes no --horizon",
        ),
        ("follow weekly_closing --inbox x --target y --horizon soon", "neither a date"),
    ],
)
def test_rejects_missing_or_invalid_arguments(wardlink, capsys, command, complaint):
    with pytest.raises(SystemExit):
        wardlink(*command.split())
    assert complaint in capsys.readouterr().err


def test_records_are_exported_imported_and_compared(
    spark, wardlink, registers, tmp_path, capsys
):
    source = registers(
        par=[make_admission(1), make_admission(1)], sir_basdata=[make_stay(5)]
    )
    records_dir, fixed_width_dir, store_dir = (
        tmp_path / name for name in ("records", "fixed", "stored")
    )
    wardlink("export", records_dir, "--source", source)
    wardlink(
        "import",
        records_dir,
        "--target",
        store_dir,
        "--output",
        fixed_width_dir,
        "--format",
        "fixed-width",
    )
    wardlink("ingest", fixed_width_dir, "--fixed-width", "--target", store_dir)
    TableStore(spark, str(store_dir)).read("admissions").write.parquet(
        str(tmp_path / "new")
    )
    wardlink("compare", f"{source}/par.parquet", tmp_path / "new")
    stdout = capsys.readouterr().out
    assert (
        "0 documents quarantined" in stdout and "1 added, 0 removed, 2 common" in stdout
    )


def test_run_reads_stays_from_stay_store(spark, wardlink, registers, empty, tmp_path):
    store_dir = tmp_path / "stays"
    output_dir = tmp_path / "out"
    source = registers(
        sir_basdata=[make_stay(5)], sir_begransningar=[{"vtfid_lopnr": 5}]
    )
    wardlink("run", "icu_stay_store", "--source", source, "--target", store_dir)
    wardlink(
        "run",
        "stay_basics",
        "--source",
        empty,
        "--stays",
        store_dir,
        "--output",
        output_dir,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir)), "vtfid_lopnr", "dnr"
    ) == [(5, 1)]


def test_merge_adds_delivery_to_stay_store(spark, wardlink, registers, tmp_path):
    store_dir = tmp_path / "stays"
    output_dir = tmp_path / "out"
    first_delivery, second_delivery = (
        registers(sir_basdata=[make_stay(stay_id)]) for stay_id in (5, 6)
    )
    wardlink("run", "icu_stay_store", "--source", first_delivery, "--target", store_dir)
    wardlink(
        "merge",
        "spring",
        "--delivery",
        second_delivery,
        "--target",
        store_dir,
        "--output",
        output_dir,
    )
    assert collect_sorted_rows(spark.read.parquet(str(output_dir)), "vtfid_lopnr") == [
        (5,),
        (6,),
    ]
