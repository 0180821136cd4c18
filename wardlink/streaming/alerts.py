"""Alerts for stays with an overdue severity assessment, triggered by event-time timeouts.

The watermark is the latest stay start time seen, so a replay produces the same alerts as the
original run. A stay is kept in state from its first row until both it and its assessment have
arrived. Consecutive stay IDs form a block with one state and one timeout, set to the earliest due
time. This bounds the state size per group and avoids a Python call for each stay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wardlink.functions.dates import DAY
from wardlink.operators.groups import aggregate, union_all
from wardlink.streaming.horizon import Horizon, beyond_horizon_sql
from wardlink.streaming.sinks import append_to_store, read_stored

# Event types. A stay's first event is one of the first three; each occurs at most once per stay.
WAITING = "waiting"
REPORTED = "reported"
ALERT = "alert"
WITHDRAWAL = "withdrawal"

# Timestamps overflow in about 290,000 years. Cap the watermark there; later timeouts never fire.
_END_OF_TIME = 9 * 10**12

# Number of stay IDs per block. Existing streaming state depends on it.
BLOCK_NUMBERS = 1024

_STAY = "vtfid_lopnr"
_FIELDS = [_STAY, "avdnamn", "due_time", "event"]
_ENTRY = f"{_STAY} bigint, avdnamn string, due_time bigint, event string"

# State schema: each unassessed stay's latest log entry, and assessed IDs with no stay row yet.
_STATE = f"pending array<struct<{_ENTRY}>>, assessed array<bigint>"


def alert_overdue_assessments(
    stays: DataFrame,
    assessments: DataFrame,
    target: str,
    due_seconds: int = 7 * DAY,
    every: str | None = None,
    horizon: Horizon = None,
) -> StreamingQuery:
    """Log an alert for each stay still unassessed `due_seconds` after its start, in event time.

    The log has `vtfid_lopnr`, `avdnamn`, `due_time` and `event`. An alert is followed by a
    withdrawal when the assessment arrives. Either side may arrive first, and late rows are never
    dropped. Stays without a valid start time, duplicate assessments and assessments of unknown
    stays log nothing. Timeouts that were about to fire when a run stopped fire with the next file,
    which may be empty. A stay that starts beyond `horizon` is tracked as usual, but does not
    advance the watermark.
    """
    stays = stays.where("inskrtidpunkt > 0")
    due_time = f"least(inskrtidpunkt, {2**63 - 1 - due_seconds:d}) + {due_seconds:d}"
    start_day = f"inskrtidpunkt div {DAY}"
    # Spark drops rows whose event time is behind the watermark. To keep late rows, advance the
    # watermark in a separate branch that emits nothing, and give the data rows no event time.
    watermark_df = (
        stays.where(f"NOT {beyond_horizon_sql(start_day, horizon)}")
        .selectExpr(f"timestamp_seconds(least(inskrtidpunkt, {_END_OF_TIME})) AS clock")
        .withWatermark("clock", "0 seconds")
        .where("unix_seconds(clock) < 0")
    )
    input_df = union_all(
        [
            watermark_df,
            stays.selectExpr(_STAY, "avdnamn", f"{due_time} AS due_time"),
            _deduplicate_within_batches(assessments).selectExpr(
                _STAY, "0L AS due_time"
            ),
        ]
    )
    blocks = input_df.selectExpr("*", f"{_STAY} div {BLOCK_NUMBERS} AS block").groupBy(
        "block"
    )
    timeout = GroupStateTimeout.EventTimeTimeout
    events = blocks.applyInPandasWithState(
        _make_stay_tracker(), _ENTRY, _STATE, "append", timeout
    )
    return append_to_store(events, target, every)


def assessment_statuses(spark: SparkSession, target: str) -> DataFrame:
    """Return each logged stay's `status`: 'reported', 'overdue' (active alert) or 'waiting'."""
    return aggregate(
        read_stored(spark, target),
        [_STAY, "avdnamn", "due_time"],
        status=f"""CASE WHEN bool_or(event IN ('{REPORTED}', '{WITHDRAWAL}')) THEN 'reported'
            WHEN bool_or(event = '{ALERT}') THEN 'overdue' ELSE 'waiting' END""",
    )


def _deduplicate_within_batches(assessments: DataFrame) -> DataFrame:
    """Deduplicate stay IDs within each Arrow batch to avoid skew from heavily duplicated rows.

    Spark does not allow a streaming aggregation before an arbitrary stateful operator.
    """
    return assessments.select(_STAY).mapInArrow(
        lambda batches: (
            pa.record_batch({_STAY: batch[_STAY].unique()}) for batch in batches
        ),
        f"{_STAY} bigint",
    )


def _make_stay_tracker() -> Callable[..., Iterator[pd.DataFrame]]:
    """Build the per-block state update function as a closure, so that it is pickled by value."""

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        stored, assessed = state.getOption or ((), ())
        pending = {stay_id: tuple(values) for stay_id, *values in stored}
        assessed = set(assessed)
        for pdf in () if state.hasTimedOut else batches:
            for stay_id, unit, due_time in zip(
                *(pdf[name].tolist() for name in _FIELDS[:3])
            ):
                if due_time:
                    pending.setdefault(
                        stay_id, (None if pd.isna(unit) else unit, due_time, None)
                    )
                else:
                    assessed.add(stay_id)

        watermark = state.getCurrentWatermarkMs() // 1000
        events = []
        still_pending = []
        for stay_id, (unit, due_time, last_event) in pending.items():
            if stay_id in assessed:
                event = WITHDRAWAL if last_event == ALERT else REPORTED
                assessed.remove(stay_id)
            else:
                event = ALERT if due_time < watermark else WAITING
                still_pending.append((stay_id, unit, due_time, event))
            if event != last_event:
                events.append((stay_id, unit, due_time, event))

        if still_pending or assessed:
            state.update((still_pending, sorted(assessed)))
        else:
            state.remove()
        if due_times := [
            due_time for *_, due_time, event in still_pending if event == WAITING
        ]:
            state.setTimeoutTimestamp(1000 * min(*due_times, _END_OF_TIME))
        yield pd.DataFrame(events, columns=_FIELDS, dtype=object)

    return update_state
