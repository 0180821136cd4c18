"""Tumbling-window counts that are emitted once, when the watermark closes the window.

The watermark trails the maximum event day seen. Spark keeps state for open windows only: a closed
window is emitted and evicted. Spark would drop any later rows for that window, so the input rows
are unioned with the counts, and the sink routes the late ones to a separate table.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlink.session import session_settings
from wardlink.sources.scratch import working_tables
from wardlink.sources.store import TableStore
from wardlink.streaming.horizon import Horizon, beyond_horizon_sql
from wardlink.streaming.sinks import get_checkpoint_location, start_writer

CLOSED = "closed_counts"
LATE = "late_rows"
POSTDATED = "postdated_rows"

# By default Spark filters late rows using the previous batch's watermark, which would keep a window
# open for one extra batch whenever two batches with data run back to back.
_SINGLE_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


@dataclass(frozen=True)
class Periods:
    """Tumbling windows of `days` days, aligned to day 0, over the positive day numbers in `column`.

    A window closes once a row arrives that is dated more than `grace_days` after its last day.
    """

    column: str
    days: int
    grace_days: int

    def __post_init__(self) -> None:
        if self.days < 1 or self.grace_days < 0:
            raise ValueError(
                "A period needs a day or more, and its grace cannot be negative."
            )

    def first_day(self) -> str:
        """Return a SQL expression for the first day of a row's window."""
        return f"({self.column} div {self.days:d} * {self.days:d})"

    def closed_by(self, latest_day: int) -> str:
        """Return a SQL predicate for whether a row's window is closed as of `latest_day`."""
        return (
            f"({self.first_day()} + {self.days + self.grace_days:d} <= {latest_day:d})"
        )


def count_until_closed(
    rows: DataFrame,
    group_cols: Sequence[str],
    periods: Periods,
    target: str,
    every: str | None = None,
    horizon: Horizon = None,
) -> StreamingQuery:
    """Write each window's counts by `group_cols` when it closes, and store late rows separately.

    Windows close between batches, so row order within a batch does not matter. Rows dated after
    `horizon` do not advance the watermark and are not counted; they go to a third table. Each table
    records the ID of the last batch written to it, so replaying a batch is idempotent.
    """
    rows = rows.selectExpr(
        "*", f"{beyond_horizon_sql(periods.column, horizon)} AS _beyond"
    )
    # Encode each day as one second of event time: a mistyped day would overflow a real timestamp.
    events_df = rows.filter("NOT _beyond").withColumn(
        "_time", F.timestamp_seconds(periods.column)
    )
    counts_df = (
        events_df.withWatermark("_time", f"{periods.grace_days:d} seconds")
        .groupBy(F.window("_time", f"{periods.days:d} seconds"), *group_cols)
        .count()
        .selectExpr(
            f"({', '.join(group_cols)}, unix_seconds(window.start) first_day, count n) _closed"
        )
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, target)
        last_commits = {
            t: json.loads(store.label(t) or "{}") for t in (CLOSED, POSTDATED, LATE)
        }
        latest_day = last_commits[LATE].get("latest_day", 0)
        row_sql = "struct(* EXCEPT (_closed, _beyond))"
        batch = batch.selectExpr(
            "_closed",
            f"if(_beyond, {row_sql}, NULL) AS _postdated",
            f"if({periods.closed_by(latest_day)} AND NOT _beyond, {row_sql}, NULL) AS _late",
            f"if(_beyond, NULL, {periods.column}) AS _day",
        )
        with working_tables(batch.sparkSession) as stage:
            # Materialize replayed batches too: state only advances when the batch is computed.
            batch = stage(batch)
            count_exprs = (
                f"count({column})" for column in ("_closed", "_postdated", "_day")
            )
            max_day, n_closed, n_postdated, n_events = batch.selectExpr(
                "max(_day)", *count_exprs
            ).first()
            label = json.dumps(
                {"batch": batch_id, "latest_day": max(latest_day, max_day or 0)}
            )
            outputs = [(POSTDATED, "_postdated", n_postdated)] if horizon else []
            outputs += [(CLOSED, "_closed", n_closed), (LATE, "_late", n_events)]
            for table, column, n_rows in outputs:
                if (
                    not last_commits[table]
                    or n_rows
                    and last_commits[table]["batch"] != batch_id
                ):
                    output_df = batch.filter(f"{column} IS NOT NULL").select(
                        f"{column}.*"
                    )
                    store.append(table, output_df, label=label)

    combined_df = counts_df.unionByName(rows, allowMissingColumns=True)
    with session_settings(rows.sparkSession, _SINGLE_WATERMARK_SETTINGS):
        return start_writer(
            rows.sparkSession,
            combined_df.writeStream.foreachBatch(write_batch),
            target,
            every,
        )


def read_closed_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read the grouping columns, `first_day` and final count `n` of the closed windows."""
    return TableStore(spark, target).read(CLOSED)


def read_open_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read open-window counts from the state store, with the columns of `read_closed_counts`."""
    state_df = spark.read.format("statestore").load(get_checkpoint_location(target))
    counts_df = state_df.selectExpr(
        "key.*", "unix_seconds(key.window.start) first_day", "value.count n"
    )
    return counts_df.drop("window")


def read_late_rows(spark: SparkSession, target: str) -> DataFrame:
    """Read the unmodified rows that arrived after their window closed."""
    return TableStore(spark, target).read(LATE)


def read_postdated_rows(spark: SparkSession, target: str) -> DataFrame:
    """Read the unmodified rows dated after the horizon, which are quarantined for correction.

    Only streams with a horizon write this table.
    """
    return TableStore(spark, target).read(POSTDATED)
