"""Tests that streaming output matches batch output despite late data, restarts and replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.made_up import HOT_KEY_PATIENT, make_admission, make_stay, write_table
from wardlink.plain_sql import plain_sql
from wardlink.session import session_settings
from wardlink.sources.registers import stream_register
from wardlink.streaming import admissions, alerts, stays
from wardlink.streaming.catalogue import start_stream
from wardlink.streaming.sinks import STATE_SETTINGS, read_appended, read_stored

PARTS = 3


@pytest.fixture
def follow(spark, crowded, tmp_path):
    """Provide a helper that runs a job after each input chunk and returns its output directory.

    The last batch's commit log entry is deleted before every restart. This simulates a crash
    just after the write and forces Spark to replay that batch.
    """

    def run_with_restarts(job, tables, *static_inputs):
        target = tmp_path / "target"
        for part in range(PARTS):
            for table in tables:
                rows = pq.read_table(f"{crowded}/{table}.parquet").to_pylist()
                (tmp_path / table).mkdir(exist_ok=True)
                write_table(
                    tmp_path / table / f"{part}.parquet", table, rows[part::PARTS]
                )
            for commit_file in Path(target, "checkpoint", "commits").glob(
                f"*{part - 1}*"
            ):
                commit_file.unlink()
            streams = [
                stream_register(spark, str(tmp_path / table), table) for table in tables
            ]
            with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
                query = job(*streams, *static_inputs, str(target))
            query.awaitTermination()
            assert [batch.batchId for batch in query.recentProgress] == sorted(
                {max(part - 1, 0), part}
            )
        return str(target)

    return run_with_restarts


def test_ingestion_deduplicates_eligible_admissions(spark, crowded, follow):
    target = follow(admissions.take_in_admissions, ["par"])
    expected = run_sql(
        crowded, f"SELECT DISTINCT * FROM ({plain_sql('eligible_admissions')})"
    )
    assert_same_table(read_stored(spark, target), expected)


def test_monthly_counts_include_late_admissions(spark, crowded, follow):
    target = follow(admissions.count_dx_groups_by_month, ["par"], crowded)
    assert_same_table(
        read_stored(spark, target),
        run_sql(crowded, plain_sql("dx_group_monthly_counts")),
    )


def test_links_are_emitted_regardless_of_arrival_order(spark, crowded, follow):
    target = follow(admissions.link_stays_to_admissions, ["sir_basdata", "par"])
    assert_same_table(
        read_appended(spark, target),
        run_sql(crowded, plain_sql("links_with_day_offsets")),
    )


def test_hot_key_emerging_in_later_batch_is_distributed_across_tasks(spark, tmp_path):
    hot_key_rows = [make_admission(HOT_KEY_PATIENT, mvo=str(n)) for n in range(4000)]
    target = tmp_path / "target"
    for table in ("par", "sir_basdata"):
        (tmp_path / table).mkdir()
    write_table(
        tmp_path / "sir_basdata" / "0.parquet",
        "sir_basdata",
        [make_stay(1, HOT_KEY_PATIENT)],
    )
    for file_index, rows in enumerate([[make_admission(2)], hot_key_rows]):
        write_table(tmp_path / "par" / f"{file_index}.parquet", "par", rows)
        start_stream(spark, "stay_links", str(tmp_path), str(target)).awaitTermination()
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in target.glob("table/*.parquet")
    ]
    assert sum(rows_per_task) == len(hot_key_rows) and max(rows_per_task) < 0.6 * len(
        hot_key_rows
    )


def test_link_stream_rejects_state_with_incompatible_salts(spark, tmp_path):
    (tmp_path / "busy_patients.json").write_text("[]")
    with pytest.raises(ValueError, match="other salts"):
        admissions.link_stays_to_admissions(
            spark.range(0), spark.range(0), str(tmp_path)
        )


def test_stream_fails_on_file_with_missing_column(spark, tmp_path):
    (tmp_path / "par").mkdir()
    file = tmp_path / "par" / "0.parquet"
    write_table(file, "par", [make_admission()])
    pq.write_table(pq.read_table(file).drop_columns("alder"), file)
    with pytest.raises(StreamingQueryException, match="a declared column is missing"):
        start_stream(
            spark, "admission_intake", str(tmp_path), f"{tmp_path}/out"
        ).awaitTermination()


def test_worst_scores_cover_all_assessments(spark, crowded, follow):
    target = follow(stays.track_worst_scores, ["sir_sofa"])
    assert_same_table(
        read_stored(spark, target), run_sql(crowded, plain_sql("worst_daily_scores"))
    )


def test_discharge_windows_include_late_stays(spark, crowded, follow):
    target = follow(stays.monitor_discharges, ["sir_basdata"])
    assert_same_table(
        read_stored(spark, target), run_sql(crowded, plain_sql("discharge_windows"))
    )


def test_final_enrolment_matches_cohort_index_stays(spark, crowded, follow):
    target = follow(stays.enrol_patients, ["sir_basdata"], crowded)
    assert_same_table(
        read_stored(spark, target), run_sql(crowded, plain_sql("enrolled_patients"))
    )


def test_running_stream_updates_table_and_preserves_session_config(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "target")
    input_dir.mkdir()
    original_settings = [spark.conf.get(name, None) for name in STATE_SETTINGS]
    query = stays.track_worst_scores(
        stream_register(spark, str(input_dir), "sir_sofa"), target, "200 milliseconds"
    )
    try:
        for count, (score, worst_score) in enumerate([(3, 3), (2, 3), (7, 7)], 1):
            write_table(
                tmp_path / "draft", "sir_sofa", [{"vtfid_lopnr": 1, "rls85": score}]
            )
            (tmp_path / "draft").rename(input_dir / f"{count}.parquet")
            query.processAllAvailable()
            assert collect_sorted_rows(
                read_stored(spark, target), "n_assessments", "sofa_worst_rls85"
            ) == [(count, worst_score)]
    finally:
        query.stop()
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == original_settings


def test_alerts_match_overdue_stays_without_duplicates(
    spark, crowded, follow, monkeypatch
):
    monkeypatch.setattr(alerts, "BLOCK_NUMBERS", 8)
    # Disable no-data micro-batches, which only fire timers, so every replayed batch has rows.
    with session_settings(
        spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    ):
        target = follow(alerts.alert_overdue_assessments, ["sir_basdata", "sir_saps3"])
    input_dir = Path(target).parent
    write_table(input_dir / "sir_saps3" / "nothing.parquet", "sir_saps3", [])
    start_stream(
        spark, "overdue_saps_alerts", str(input_dir), target
    ).awaitTermination()
    expected = run_sql(crowded, plain_sql("assessment_statuses"))
    assert_same_table(alerts.assessment_statuses(spark, target), expected)
    events = collect_sorted_rows(read_stored(spark, target), "vtfid_lopnr", "event")
    alerted, withdrawn = (
        {n for n, event in events if event == e} for e in ("alert", "withdrawal")
    )
    assert (
        len(events) == len(set(events)) and len(withdrawn) > 20 and withdrawn < alerted
    )
