"""Streaming table sinks with exactly-once writes across restarts.

Register rows can arrive years late, so most jobs can never evict state. State is kept in RocksDB,
on executor disks and in the checkpoint, so it can grow beyond executor memory.

By default a stream processes all available data and then stops, which suits a scheduled job.
With a trigger interval in `every`, such as "10 minutes", it keeps running. In both cases,
restarting with the same `target` resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlink.operators.joins import make_semi_join_filter
from wardlink.session import session_settings
from wardlink.sources.scratch import working_tables, written_out
from wardlink.sources.store import TableStore

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition for joins instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

TABLE = "table"


def append_to_file_sink(
    rows: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream to the table under `target`. Spark's metadata log hides failed batches."""
    writer = rows.writeStream.format("parquet").option("path", f"{target}/{TABLE}")
    return start_writer(rows.sparkSession, writer, target, every)


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """Read the rows written under `target` by `append_to_file_sink`."""
    return spark.read.parquet(f"{target}/{TABLE}")


def append_distinct(
    rows: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append each distinct row to the table under `target` in the batch where it first appears.

    `dropDuplicates` would shuffle every duplicate to the task that holds the row's state. Partial
    aggregation combines duplicates before the shuffle, and a row is new if it has been seen at only
    one batch timestamp.
    """
    timestamped_df = rows.withColumn("_time", F.current_timestamp())
    deduped_df = timestamped_df.groupBy(*rows.columns).agg(
        F.expr("min(_time) = max(_time) AS _new")
    )
    writer = deduped_df.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: _append_batch(
            batch.filter("_new").drop("_new"), batch_id, target
        )
    )
    return start_writer(rows.sparkSession, writer, target, every)


def append_to_store(
    rows: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append a watermarked stream to the table under `target`. Read it with `read_stored`.

    With `append_to_file_sink`, Spark skips batches that the sink has already committed, so after a
    restart their rows would never advance the watermark.
    """
    writer = rows.writeStream.foreachBatch(partial(_append_batch, target=target))
    return start_writer(rows.sparkSession, writer, target, every)


def upsert_to_store(
    agg_df: DataFrame, key_cols: Sequence[str], target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into the table under `target`, writing changed keys only.

    Each batch contains the full new value for its keys, so replaying it is idempotent.
    """

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        TableStore(updates_df.sparkSession, target).upsert(
            TABLE, updates_df, key_cols, label=str(batch_id)
        )

    writer = agg_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return start_writer(agg_df.sparkSession, writer, target, every)


def merge_batch_aggregates(
    rows: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
    merge_exprs: Mapping[str, str],
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate each batch to one row per key and merge the result into the table under `target`.

    For existing keys, `merge_exprs` maps each non-key column to a SQL expression over the batch's
    columns and the `stored` struct. The table is the only state, and it records the last batch ID
    in the same write, so a replayed batch is skipped. Only stored rows that match the batch on the
    first key column are joined.

    This suits aggregations that join a large static table, because skewed join keys can be detected
    in a batch but not in a stream.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, target)
        last_batch_id = store.label(TABLE)
        if last_batch_id == str(batch_id):
            return
        with working_tables(batch.sparkSession) as stage:
            updates_df = aggregate_batch(batch)
            if last_batch_id is not None:
                updates_df = merge_with_stored(stage(updates_df), store)
            store.upsert(TABLE, updates_df, key_cols, label=str(batch_id))

    def merge_with_stored(updates_df: DataFrame, store: TableStore) -> DataFrame:
        stored_df = store.read(
            TABLE, only=make_semi_join_filter(updates_df, key_cols[0])
        )
        stored_df = stored_df.selectExpr(
            *key_cols, f"struct({', '.join(merge_exprs)}) AS stored"
        )
        merged_cols = {
            name: F.expr(f"if(stored IS NULL, {name}, {merge_exprs[name]})")
            for name in merge_exprs
        }
        return (
            updates_df.join(stored_df, list(key_cols), "left")
            .withColumns(merged_cols)
            .drop("stored")
        )

    return start_writer(
        rows.sparkSession, rows.writeStream.foreachBatch(write_batch), target, every
    )


def materialize_by_patient(static_df: DataFrame) -> DataFrame:
    """Materialize the static side of a stream-static join once, sorted by patient ID.

    Sorting lets each batch read only the data pages that contain its patients.
    """
    with working_tables(static_df.sparkSession) as stage:
        return written_out(stage(static_df).orderBy("lopnr"))


def read_stored(spark: SparkSession, target: str) -> DataFrame:
    """Read the current rows written under `target` by any sink except `append_to_file_sink`."""
    return TableStore(spark, target).read(TABLE)


def get_checkpoint_location(target: str) -> str:
    """Return the checkpoint directory (progress and state) of the stream writing to `target`."""
    return f"{target}/checkpoint"


def start_writer(
    spark: SparkSession, writer: DataStreamWriter, target: str, every: str | None
) -> StreamingQuery:
    """Start a stream, or resume it from the checkpoint under `target`."""
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with session_settings(spark, STATE_SETTINGS):
        return writer.option(
            "checkpointLocation", get_checkpoint_location(target)
        ).start()


def _append_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    store = TableStore(batch.sparkSession, target)
    if store.label(TABLE) == str(batch_id):
        # The batch is already written, but state only advances when the batch is computed.
        batch.write.format("noop").mode("append").save()
    else:
        store.append(TABLE, batch, label=str(batch_id))
