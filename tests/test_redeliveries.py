"""Test bounded-state streaming deduplication against an in-memory set of all delivered rows."""

import os
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_sorted_rows
from tests.made_up import write_table
from wardlink.operators import joins
from wardlink.session import session_settings
from wardlink.sources.registers import stream_register
from wardlink.sources.store import TableStore
from wardlink.streaming.redeliveries import append_distinct_within
from wardlink.streaming.sinks import get_checkpoint_location, read_stored

COLUMNS = ("indatum", "diagnos", "op")


class InboxHarness:
    """Writes files to an inbox directory, runs the streaming query and tracks every row sent."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.target = str(folder / "target")
        self.sent = set()
        self.inbox.mkdir()

    def send(self, *rows):
        file_index = len(list(self.inbox.iterdir()))
        path = self.inbox / f"{file_index}.parquet"
        write_table(path, "par", [dict(zip(COLUMNS, row)) for row in rows])
        os.utime(path, (file_index, file_index))
        self.sent.update(rows)

    def send_days(self, *days):
        self.send(*((day, "I609", None) for day in days))

    def run(self, memory_days=10, **options):
        stream_df = stream_register(
            self.spark, str(self.inbox), "par", files_per_batch=1
        )
        with session_settings(self.spark, {"spark.sql.shuffle.partitions": "2"}):
            query = append_distinct_within(
                stream_df, "indatum", memory_days, self.target, **options
            )
        query.awaitTermination()

    def remembered_days(self):
        state_df = self.spark.read.format("statestore").load(
            get_checkpoint_location(self.target)
        )
        return [day for (day,) in collect_sorted_rows(state_df, "key.indatum")]

    def has_each_row_once(self):
        stored_rows = collect_sorted_rows(
            read_stored(self.spark, self.target), *COLUMNS
        )
        return Counter(stored_rows) == Counter(self.sent)


@pytest.fixture
def intake(spark, tmp_path):
    return InboxHarness(spark, tmp_path)


def test_rows_evicted_from_state_are_still_deduplicated(intake):
    intake.send()
    intake.send_days(100, 100, 104, 105, 106)
    intake.run()
    assert intake.remembered_days() == [100, 104, 105, 106]
    intake.send_days(115)
    intake.run()
    assert intake.remembered_days() == [106, 115]
    intake.send_days(99, 99, 100, 105, 106, 115)
    intake.run(memory_days=1000)
    assert intake.has_each_row_once()


def test_no_duplicates_when_redelivery_advances_watermark_after_reducing_retention(
    intake,
):
    intake.send_days(100, 120)
    intake.run(memory_days=50)
    intake.send_days(120)
    intake.run(memory_days=5)
    assert intake.remembered_days() == [120]
    intake.send_days(100, 101)
    intake.run(memory_days=5)
    assert intake.has_each_row_once()


@pytest.mark.parametrize("stored_before_the_stop", [False, True])
def test_late_and_edge_case_rows_are_stored_exactly_once_across_restart(
    intake, monkeypatch, stored_before_the_stop
):
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 5)
    # Rows that differ only in which column is null have the same hash.
    rng = random.Random(11)
    string_values = [None, "", "I609"]
    for end_day in (20, 45, 60):
        days = [None, -5, 0, *range(1, end_day)]
        intake.send(
            *((rng.choice(days), *rng.choices(string_values, k=2)) for _ in range(250))
        )

    def append_with_failure(
        store, table, rows, label, original_append=TableStore.append
    ):
        should_fail = '"batch": 1' in label
        if stored_before_the_stop or not should_fail:
            original_append(store, table, rows, label=label)
        if should_fail:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "append", append_with_failure)
        intake.run()
    intake.run()
    assert intake.has_each_row_once()
    assert min(intake.remembered_days()) == 50


def test_future_dated_row_is_deduplicated_after_horizon_advances(intake):
    intake.send_days(360, 400, 400, 2**31 - 1)
    intake.run(horizon="1970-12-31")
    assert intake.remembered_days() == [360]
    intake.send_days(400, 401, 2**31 - 1)
    intake.run(horizon="1971-12-31")
    assert intake.remembered_days() == [400, 401]
    assert intake.has_each_row_once()
