"""Tests for jobs that persist tables: their output, failure recovery and idempotency."""

import hmac
import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.made_up import WEDNESDAY, make_admission, make_death, make_stay
from wardlink.jobs import create_views
from wardlink.operators import joins
from wardlink.plain_sql import plain_sql
from wardlink.plans.cohort import admissions as admission_jobs
from wardlink.plans.cohort.selection import cohort_index_stays, cohort_summary
from wardlink.plans.storage import loading, publishing, refresh, release
from wardlink.sources.delimited import write_delimited
from wardlink.sources.files import SharedFileSystem
from wardlink.sources.registers import read_register, read_registers
from wardlink.sources.schemas import PATIENT_TABLES, REGISTER_TABLES, SchemaMismatch
from wardlink.sources.store import TableStore
from wardlink.study import NEURO_STUDY


def fail_before_commit(patch, table):
    """Make jobs fail after writing the data files of `table` but before committing its manifest."""
    original_create = SharedFileSystem.create

    def create_or_fail(fs, path, text):
        if f"/{table}/manifest/" in path:
            raise InterruptedError(table)
        original_create(fs, path, text)

    patch.setattr(SharedFileSystem, "create", create_or_fail)


def test_ingested_files_match_register_and_are_partitioned_by_year(
    spark, crowded, tmp_path
):
    admissions = read_register(spark, crowded, "par")
    write_delimited(admissions, str(tmp_path / "files"))
    stored = loading.ingest_admission_files(
        spark, str(tmp_path / "files"), str(tmp_path / "tables")
    )
    expected_sql = """SELECT *, DATE '1970-01-01' + indatum AS admission_date,
                   DATE '1970-01-01' + utdatum AS discharge_date,
                   year(admission_date)::INTEGER AS admission_year FROM par"""
    assert_same_table(stored, run_sql(crowded, expected_sql))
    assert list(tmp_path.glob("tables/admissions/data/*/admission_year=2015"))


def test_load_is_idempotent_and_stores_every_row_once(spark, crowded, tmp_path):
    first_result = collect_sorted_rows(
        loading.registry_load(spark, crowded, str(tmp_path))
    )
    assert (
        collect_sorted_rows(loading.registry_load(spark, crowded, str(tmp_path)))
        == first_result
    )
    for table, accepted in loading.read_accepted_registers(
        spark, str(tmp_path)
    ).items():
        quarantined = collect_sorted_rows(
            loading.read_quarantined_rows(spark, str(tmp_path), table)
        )
        assert quarantined and "accepted" not in {row[-1] for row in quarantined}
        stored = collect_sorted_rows(accepted) + [row[:-1] for row in quarantined]
        assert Counter(stored) == Counter(
            collect_sorted_rows(read_register(spark, crowded, table))
        )


def test_schema_mismatch_fails_load_before_any_write(spark, crowded, tmp_path):
    tables = read_registers(spark, crowded, REGISTER_TABLES)
    tables["sir_diagnoser"] = tables["sir_diagnoser"].drop("icd10")
    with pytest.raises(SchemaMismatch, match="icd10 is missing"):
        loading.registry_load(spark, tables, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_missing_column_in_one_file_fails_load_and_cohort_summary(
    spark, crowded, tmp_path
):
    source = tmp_path / "source"
    target = tmp_path / "target"
    (source / "par.parquet").mkdir(parents=True)
    for table_path in Path(crowded).iterdir():
        if table_path.stem != "par":
            (source / table_path.name).symlink_to(table_path)
    admissions = pq.read_table(f"{crowded}/par.parquet")
    pq.write_table(admissions[:500], source / "par.parquet" / "a.parquet")
    pq.write_table(
        admissions[500:].drop_columns("op"), source / "par.parquet" / "b.parquet"
    )
    with pytest.raises(SchemaMismatch, match="op is missing"):
        loading.registry_load(spark, str(source), str(target))
    with pytest.raises(SchemaMismatch, match="op is missing"):
        cohort_summary(spark, str(source))
    assert not target.exists()


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, registers, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    base_table = pq.read_table(registers(par=[{}]) + "/par.parquet")

    def load_delivery(name, arrow_table):
        pq.write_table(arrow_table, tmp_path / name)
        return loading.load_admission_delivery(store, str(tmp_path / name), name)

    assert load_delivery("wide", base_table.add_column(0, "Ward", pa.array(["A"]))) == [
        "ward"
    ]
    assert (
        load_delivery("plain", base_table) == load_delivery("plain", base_table) == []
    )
    with pytest.raises(SchemaMismatch, match="changes the type of ward"):
        load_delivery("other", base_table.add_column(0, "ward", pa.array([1])))
    assert collect_sorted_rows(store.read("par"), "ward") == [(None,), ("A",)]


def test_views_assign_admission_ids_once_and_only_if_needed(
    spark, crowded, monkeypatch
):
    original_fn = admission_jobs.number_in_ranges
    calls = []
    monkeypatch.setattr(
        admission_jobs,
        "number_in_ranges",
        lambda *args: calls.append(1) or original_fn(*args),
    )
    create_views(spark, ["death_dates", "dx_rule_overlap"], crowded)
    assert not calls
    create_views(spark, ["stay_admission_links", "admission_dx_groups"], crowded)
    assert len(calls) == 1


def test_release_suppresses_quasi_identifiers_until_five_patients_share_them(
    spark, registers, tmp_path
):
    # Dummy secret for testing only.
    secret = b"not a real secret"
    patients = [(0, 55, "1", "S061")] * 5 + [
        (365 * n, 61, "1", "S061") for n in range(5)
    ]
    patients += [(0, 20 + 10 * n, "2", "S061") for n in range(5)]
    patients += [(0, 55, "12"[n % 2], "I610") for n in range(5)] + [
        (0, 55, "1", "G409")
    ] * 4
    source = registers(
        par=[
            make_admission(n, d, dx, alder=age, kon=sex)
            for n, (d, age, sex, dx) in enumerate(patients)
        ],
        sir_basdata=[
            make_stay(n, n, (24 * day, 24 * day + 5))
            for n, (day, *_) in enumerate(patients)
        ],
        dors=[make_death(0, 30)],
    )
    rows = collect_sorted_rows(
        release.deidentified_cohort_release(spark, source, secret, target=str(tmp_path))
    )
    assert [row[2:7] for row in rows] == [
        *[(0, 2015, 5, 0, "TBI")] * 5,
        *[(1, None, 6, 0, "TBI")] * 5,
        *[(2, None, None, 1, "TBI")] * 5,
        *[(3, None, None, None, "ICH")] * 5,
        *[(None,) * 5] * 4,
    ]
    assert [row[7] for row in rows] == [1] + [0] * 19 + [None] * 4
    pseudonyms = [
        hmac.new(secret, b"%d" % lopnr, "sha256").hexdigest() for lopnr in range(20)
    ]
    assert [row[1] for row in rows] == pseudonyms + [None] * 4
    assert "lopnr" not in TableStore(spark, str(tmp_path)).read(release.RELEASE).columns


def test_publishing_resumes_from_uncommitted_table(
    spark, crowded, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, "admission_dx_groups")
        publishing.study_tables_publish(spark, crowded, target=store.root)
    assert store.label("admission_dx_groups") is None

    publishing.study_tables_publish(spark, crowded, target=store.root)
    for table in publishing.STUDY_TABLES:
        assert len(store.labels(table)) == 1
        assert_same_table(store.read(table), run_sql(crowded, plain_sql(table)))


def test_publishing_computes_shared_steps_once_and_only_for_missing_tables(
    spark, crowded, tmp_path, plans_run
):
    def count_plans_scanning(table):
        return sum(f"/{table}.parquet" in plan for plan in plans_run)

    publishing.study_tables_publish(spark, crowded, target=str(tmp_path))
    # Fingerprinting scans every table. Deaths are also read for diagnosis groups and mortality.
    assert count_plans_scanning("sir_sofa") == 2 and count_plans_scanning("dors") == 4
    assert sum("_band" in plan for plan in plans_run) == 2

    plans_run.clear()
    publishing.study_tables_publish(spark, crowded, target=str(tmp_path))
    assert len(plans_run) == 1


@pytest.mark.parametrize(
    ("study", "broadcast_bytes"),
    [(NEURO_STUDY, 1 << 20), (NEURO_STUDY, 0), (NEURO_STUDY.at_all_sites(), 1 << 20)],
)
def test_published_tables_match_job_output_with_null_and_duplicate_keys(
    spark, registers, tmp_path, monkeypatch, study, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    duplicate_id_stays = [
        make_stay(7, 2, lengd=1.6),
        make_stay(7, 3, lengd=1.9),
        make_stay(7, 5, avdnamn=None),
    ]
    source = registers(
        par=[
            *(make_admission(n) for n in (None, 1, 2, 3, 4, 4, 5)),
            make_admission(4, 1, None),
            {},
        ],
        dors=[
            make_death(2, 5, "I609"),
            make_death(2, 9),
            make_death(4, 3),
            make_death(4, 3),
            make_death(None),
        ],
        sir_basdata=[
            make_stay(None, 1),
            *duplicate_id_stays,
            make_stay(8, 4),
            make_stay(8, 4),
            make_stay(9, None),
        ],
        sir_saps3=[{"vtfid_lopnr": n, "saps3_gcs": 5} for n in (None, 7, 7)],
        sir_begransningar=[{"vtfid_lopnr": n} for n in (None, 8, 8)],
    )
    publishing.study_tables_publish(spark, source, study, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    for table, job in publishing.STUDY_TABLES.items():
        assert_same_table(store.read(table), job(spark, source, study).toArrow())
    summary = collect_sorted_rows(
        store.read("cohort_summary"), "lopnr", "admission_height", "saps_gcs", "dnr"
    )
    assert summary[:4] == [
        (1, None, None, 0),
        (2, 1.6, 5, 0),
        (3, 1.9, 5, 0),
        (4, None, None, 1),
    ]


def test_new_release_replaces_published_tables(spark, empty, crowded, tmp_path):
    publishing.study_tables_publish(
        spark, empty, target=str(tmp_path), release="spring"
    )
    counts = publishing.study_tables_publish(
        spark, crowded, target=str(tmp_path), release="autumn"
    )
    assert_same_table(counts, run_sql(crowded, plain_sql("study_tables_publish")))


def test_refresh_is_idempotent_and_recovers_from_failure(
    spark, registers, tmp_path, monkeypatch
):
    old_rows = {
        "par": [make_admission(lopnr, diagnos="C719") for lopnr in (1, 2, 3, 4)],
        "sir_basdata": [make_stay(lopnr, lopnr) for lopnr in (1, 2, 3, 4, 5)],
        "dors": [],
    }
    new_rows = {
        "par": [make_admission(4, day=300), make_admission(5)],
        "sir_basdata": [make_stay(30, 3, hours=(-50, 0))],
        "dors": [make_death(2, 10, "I609")],
    }
    first_delivery = registers(**old_rows)
    second_delivery = registers(**new_rows)
    full_source = registers(
        **{table: old_rows[table] + new_rows[table] for table in old_rows}
    )
    store = TableStore(spark, str(tmp_path))
    refresh.refresh_cohort(store, first_delivery, first_delivery, "first")
    initial_cohort = collect_sorted_rows(refresh.read_cohort(store))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_before_commit(patch, refresh.COHORT)
        refresh.refresh_cohort(store, full_source, second_delivery, "second")
    assert collect_sorted_rows(refresh.read_cohort(store)) == initial_cohort

    for source, delivery, name in [(full_source, second_delivery, "second")] * 2 + [
        (first_delivery, first_delivery, "first")
    ]:
        refresh.refresh_cohort(store, source, delivery, name)
        assert collect_sorted_rows(refresh.read_cohort(store)) == [
            (1, 1, WEDNESDAY, "TUM", None, "unchanged"),
            (2, 2, WEDNESDAY, "ASAH", 10, "updated"),
            (3, 30, WEDNESDAY, "TUM", None, "updated"),
            (4, 4, WEDNESDAY, "TUM", None, "unchanged"),
            (5, 5, WEDNESDAY, "TBI", None, "inserted"),
        ]


def test_incremental_refreshes_match_full_recompute(spark, crowded, tmp_path):
    def read_hash_buckets(bucket_condition):
        tables = read_registers(spark, crowded, PATIENT_TABLES)
        return {
            table: df.filter(
                f"pmod(hash({', '.join(df.columns)}), 3) {bucket_condition}"
            )
            for table, df in tables.items()
        }

    store = TableStore(spark, str(tmp_path))
    for bucket in range(3):
        refresh.refresh_cohort(
            store,
            read_hash_buckets(f"<= {bucket}"),
            read_hash_buckets(f"= {bucket}"),
            str(bucket),
        )
    stored = refresh.read_cohort(store).drop("change_kind")
    assert collect_sorted_rows(stored) == collect_sorted_rows(
        cohort_index_stays(spark, crowded), *stored.columns
    )
