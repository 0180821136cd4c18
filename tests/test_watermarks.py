"""Tests for event-time streams: weekly window finalisation and timer-based alerts."""

import os
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_sorted_rows
from tests.made_up import DAY, write_table
from wardlink.session import session_settings
from wardlink.sources.registers import stream_register
from wardlink.sources.store import TableStore
from wardlink.streaming import closing
from wardlink.streaming.admissions import close_weeks, weekly_admissions
from wardlink.streaming.alerts import assessment_statuses
from wardlink.streaming.catalogue import start_stream
from wardlink.streaming.horizon import TODAY
from wardlink.streaming.sinks import get_checkpoint_location, read_stored

WEEK = 7 * DAY


@pytest.fixture(autouse=True)
def little_state(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Provide a helper that writes one input file per table and runs the named stream, if any."""

    def write_and_run(stream=None, horizon=None, **tables):
        for table, rows in tables.items():
            input_dir = tmp_path / table
            input_dir.mkdir(exist_ok=True)
            file_index = len(list(input_dir.iterdir()))
            write_table(input_dir / f"{file_index}.parquet", table, rows)
            os.utime(input_dir / f"{file_index}.parquet", (file_index, file_index))
        if stream:
            start_stream(
                spark, stream, str(tmp_path), target, horizon=horizon
            ).awaitTermination()

    return write_and_run


def make_rows_for_days(*days, sjukhus="A"):
    return [{"sjukhus": sjukhus, "indatum": day, "diagnos": " i60\n"} for day in days]


def test_closed_week_is_published_once_and_evicted_from_state(spark, deliver, target):
    invalid_rows = make_rows_for_days(0, None) + make_rows_for_days(900, sjukhus=None)
    deliver(
        "weekly_closing", par=make_rows_for_days(700, 706, 706, 707, 720) + invalid_rows
    )
    assert collect_sorted_rows(closing.read_closed_counts(spark, target)) == []
    assert len(collect_sorted_rows(closing.read_open_counts(spark, target))) == 3

    deliver(
        "weekly_closing",
        par=make_rows_for_days(728, sjukhus="B") + make_rows_for_days(700),
    )
    published = [("A", 700, 4), ("A", 707, 1)]
    assert collect_sorted_rows(closing.read_closed_counts(spark, target)) == published
    assert collect_sorted_rows(closing.read_open_counts(spark, target)) == [
        ("A", 714, 1),
        ("B", 728, 1),
    ]

    deliver("weekly_closing", par=make_rows_for_days(713, 713, 714, 1))
    assert collect_sorted_rows(closing.read_closed_counts(spark, target)) == published
    late_df = closing.read_late_rows(spark, target)
    assert collect_sorted_rows(late_df, "indatum", "diagnos") == [
        (day, " i60\n") for day in (1, 713, 713)
    ]
    assert len(late_df.columns) == 9


def test_no_data_loss_across_back_to_back_batches_and_failure(
    spark, deliver, tmp_path, target, monkeypatch
):
    rng, max_seen_day, counts = random.Random(3), 0, Counter()
    for batch_max_day in (100, 130, 2**31 - 1):
        rows = [
            (rng.choice("AaB"), rng.randint(1, min(batch_max_day, 150)))
            for _ in range(300)
        ]
        rows.append(("A", batch_max_day))
        deliver(par=[{"sjukhus": hospital, "indatum": day} for hospital, day in rows])
        counts.update(
            (h, day // 7 * 7, max_seen_day - (day // 7 * 7 + 6) > 14) for h, day in rows
        )
        max_seen_day = batch_max_day

    def run_stream():
        stream_df = stream_register(
            spark, str(tmp_path / "par"), "par", files_per_batch=1
        )
        close_weeks(stream_df, target).awaitTermination()

    def append_or_fail(store, table, rows, label, original_append=TableStore.append):
        if table == closing.LATE and '"batch": 1' in label:
            raise InterruptedError
        original_append(store, table, rows, label=label)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "append", append_or_fail)
        run_stream()
    run_stream()
    weekly_df = weekly_admissions(spark, target)
    assert collect_sorted_rows(
        weekly_df.selectExpr("sjukhus", "unix_date(week_start)", *weekly_df.columns[2:])
    ) == [
        (*week, counts[(*week, False)], counts[(*week, True)], int(week[1] < 1000))
        for week in sorted({key[:2] for key in counts})
    ]


def test_date_beyond_horizon_is_quarantined_without_closing_weeks(
    spark, deliver, target
):
    # The horizon is epoch day 730.
    deliver(
        "weekly_closing",
        "1972-01-01",
        par=make_rows_for_days(700, 721, 730, 731, 2**31 - 1),
    )
    deliver(
        "weekly_closing", TODAY, par=make_rows_for_days(700, 722, 731, 90_000, 90_000)
    )
    assert collect_sorted_rows(closing.read_closed_counts(spark, target)) == [
        ("A", 700, 1)
    ]
    assert collect_sorted_rows(closing.read_open_counts(spark, target)) == [
        ("A", 721, 2),
        ("A", 728, 2),
    ]
    late_df = closing.read_late_rows(spark, target)
    postdated_df = closing.read_postdated_rows(spark, target)
    assert collect_sorted_rows(late_df, "indatum") == [(700,)]
    assert collect_sorted_rows(postdated_df, "indatum") == [
        (731,),
        (90_000,),
        (90_000,),
        (2**31 - 1,),
    ]
    assert postdated_df.dtypes == late_df.dtypes


def test_start_time_beyond_horizon_does_not_fire_timers(spark, deliver, target):
    start_times = {1: WEEK, 2: 3 * WEEK, 3: 90_000 * DAY}
    stays = [
        {"vtfid_lopnr": n, "inskrtidpunkt": start} for n, start in start_times.items()
    ]
    deliver("overdue_saps_alerts", TODAY, sir_basdata=stays, sir_saps3=[])
    statuses = collect_sorted_rows(
        assessment_statuses(spark, target), "vtfid_lopnr", "status"
    )
    assert statuses == [(1, "overdue"), (2, "waiting"), (3, "waiting")]


def test_timer_raises_alert_and_assessment_withdraws_it(spark, deliver, target):
    seen_events = []

    def run_and_get_new_events(start_times, assessed_ids=()):
        stays = [
            {"vtfid_lopnr": n, "inskrtidpunkt": start}
            for n, start in start_times.items()
        ]
        assessments = [{"vtfid_lopnr": n} for n in assessed_ids]
        deliver("overdue_saps_alerts", sir_basdata=stays, sir_saps3=assessments)
        event_counts = Counter(
            collect_sorted_rows(read_stored(spark, target), "vtfid_lopnr", "event")
        )
        new_events = list((event_counts - Counter(seen_events)).elements())
        seen_events.extend(new_events)
        return new_events

    large_id = 2**62 + 1
    assert run_and_get_new_events(
        {large_id: WEEK, 2: 2 * WEEK, 3: WEEK, 8: 0, 9: None}, [3, 4, 8]
    ) == [
        (2, "waiting"),
        (3, "reported"),
        (large_id, "waiting"),
    ]
    assert run_and_get_new_events({5: 2 * WEEK + 1}) == [
        (5, "waiting"),
        (large_id, "alert"),
    ]
    assert run_and_get_new_events({4: 1, 6: 1}, [large_id] * 30_000) == [
        (4, "reported"),
        (6, "alert"),
        (large_id, "withdrawal"),
    ]
    assert collect_sorted_rows(
        assessment_statuses(spark, target).filter("status != 'reported'")
    ) == [
        (2, None, 3 * WEEK, "waiting"),
        (5, None, 3 * WEEK + 1, "waiting"),
        (6, None, WEEK + 1, "overdue"),
    ]
    state_df = spark.read.format("statestore").load(get_checkpoint_location(target))
    group_state_df = state_df.select("value.groupState.*")
    assert collect_sorted_rows(
        group_state_df.selectExpr("sort_array(pending.vtfid_lopnr)", "assessed")
    ) == [([2, 5, 6], [8])]
