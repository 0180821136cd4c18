"""Exact deduplication of redelivered rows, keeping state for recent days only.

Most duplicates arrive soon after the original and are detected in the state store. A watermark
evicts older days. Rows for evicted days are checked against the target table, not dropped as late.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlink.operators.joins import make_semi_join_filter, lookup_join
from wardlink.sources.scratch import working_tables
from wardlink.sources.store import TableStore
from wardlink.streaming.horizon import Horizon, beyond_horizon_sql
from wardlink.streaming.sinks import TABLE, start_writer

# Days with rows that bypassed the state store because they were beyond the horizon on arrival.
_BYPASSED = "bypassed_days"


def append_distinct_within(
    rows: DataFrame,
    day_col: str,
    memory_days: int,
    target: str,
    every: str | None = None,
    horizon: Horizon = None,
) -> StreamingQuery:
    """Append each distinct row once to the table under `target`. Read it with `read_stored`.

    State is retained for rows whose day number in `day_col` is less than `memory_days` before the
    maximum seen. Older rows, rows without a positive day and rows dated after `horizon` require a
    scan of the stored rows in their day range. Both settings therefore trade state size for scans:
    they never affect the result, and can be changed after any completed run.
    """
    if memory_days < 0:
        raise ValueError("A stream cannot remember a negative number of days.")
    columns = rows.columns
    flagged_df = rows.selectExpr(
        "*", f"{beyond_horizon_sql(day_col, horizon)} AS _beyond"
    )
    # Encode each day as one second of event time. Partial aggregation combines duplicates before
    # the shuffle, and a row is new to the state if it has been seen at only one batch timestamp.
    deduped_df = (
        flagged_df.filter(f"{day_col} > 0 AND NOT _beyond")
        .withColumns(
            {"_clock": F.timestamp_seconds(day_col), "_time": F.current_timestamp()}
        )
        .withWatermark("_clock", f"{memory_days:d} seconds")
        .groupBy(*columns, "_clock")
        .agg(F.expr("min(_time) = max(_time) AS _new"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, target)
        last_commit = json.loads(store.label(TABLE) or "{}")
        watermark_day = last_commit.get("forgotten_day", 0)
        is_recent = f"(({day_col} > {watermark_day:d}) IS TRUE)"
        # Use the aggregate output for recent rows and the raw input (null `_new`) for the rest.
        row_filter = f"if(_new IS NULL, _beyond OR NOT {is_recent}, {is_recent})"
        with working_tables(batch.sparkSession) as stage:
            # Materialize replayed batches too: state only advances when the batch is computed.
            batch = stage(batch.filter(row_filter))
            max_day_sql = f"max({day_col}) FILTER (WHERE _new IS NOT NULL)"
            max_day, n_postdated, n_rows = batch.selectExpr(
                max_day_sql, "count_if(_beyond)", "count(*)"
            ).first()
            if last_commit and (last_commit["batch"] == batch_id or not n_rows):
                return
            if n_postdated:
                store.append(
                    _BYPASSED, batch.filter("_beyond").select(day_col).distinct()
                )
            batch = _flag_bypassed_days(batch, store, day_col)
            unchecked_df = batch.filter("_new IS NULL").select(*columns).distinct()
            unmatched_df = (
                _exclude_stored_rows(store.read(TABLE), stage(unchecked_df), day_col)
                if last_commit
                else unchecked_df
            )
            watermark_day = max(watermark_day, (max_day or 0) - memory_days)
            label = json.dumps({"batch": batch_id, "forgotten_day": watermark_day})
            store.append(
                TABLE,
                batch.filter("_new").select(*columns).union(unmatched_df),
                label=label,
            )

    combined_df = deduped_df.drop("_clock").unionByName(
        flagged_df, allowMissingColumns=True
    )
    writer = combined_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start_writer(rows.sparkSession, writer, target, every)


def _flag_bypassed_days(batch: DataFrame, store: TableStore, day_col: str) -> DataFrame:
    """Set `_new` to null for bypassed days, so their rows are checked against the target table.

    Once the horizon moves past such a day, the state would treat redelivered rows as new.
    """
    if store.label(_BYPASSED) is None:
        return batch
    bypassed_df = store.read(_BYPASSED).distinct().withColumn("_bypassed", F.lit(True))
    return lookup_join(batch, bypassed_df, [day_col]).withColumn(
        "_new", F.expr("if(_bypassed, NULL, _new)")
    )


def _exclude_stored_rows(
    stored_df: DataFrame, rows: DataFrame, day_col: str
) -> DataFrame:
    """Return the rows not in `stored_df`, comparing only stored rows with a matching hash."""
    min_day, max_day, n_rows, n_dated = rows.selectExpr(
        f"min({day_col})", f"max({day_col})", "count(*)", f"count({day_col})"
    ).first()
    if not n_rows:
        return rows
    day = F.col(day_col)
    row_hash = F.xxhash64(*rows.columns)
    in_day_range = day.between(min_day, max_day) | (
        day.isNull() & F.lit(n_dated < n_rows)
    )
    filter_by_hash = make_semi_join_filter(
        rows.select(row_hash.alias("_hash")), "_hash"
    )
    candidates_df = filter_by_hash(
        stored_df.filter(in_day_range).withColumn("_hash", row_hash)
    )
    return rows.subtract(candidates_df.select(*rows.columns))
