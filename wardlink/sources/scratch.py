"""Working space that outlives an executor: the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlink.sources.files import SharedFileSystem

Stage = Callable[[DataFrame], DataFrame]

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it if necessary.

    In local mode it defaults to a temporary directory that is deleted on exit. On a cluster,
    executors could not access such a directory, so a missing setting is an error.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_dir_lock:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured_dir or _create_temp_dir(context.master))
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that plans can reuse them without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written_out(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table, deleted on exit, and read them back.

    This has slightly more overhead than `materialize` but suits large results: it needs a third of
    the space, allows column pruning, and lets Spark plan with the actual size, not an estimate.
    """
    path = new_scratch_path(rows.sparkSession, "working-table")
    staged_df = _write_and_reread(rows, path)
    SharedFileSystem(rows.sparkSession, path).discard_at_exit(path)
    return staged_df


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function like `written_out` whose tables are deleted when the block exits."""
    path = new_scratch_path(spark, "working-tables")
    try:
        yield lambda rows: _write_and_reread(rows, f"{path}/{uuid.uuid4().hex}")
    finally:
        SharedFileSystem(spark, path).discard(path)


def _write_and_reread(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="wardlink-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
