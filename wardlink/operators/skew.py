"""Data skew utilities: task sizing, hot key detection, join salting and row replication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlink.operators.groups import aggregate
from wardlink.session import get_shuffle_partitions

# A row count small enough for any single task to handle.
FEW_ROWS = 10_000

# Register rows that one task can sort or group in memory, even with their code lists expanded.
ROWS_PER_TASK = 250_000

_BUCKETS_PER_TASK = 8


def estimate_task_count(rows: DataFrame, *, counted: int | None = None) -> int:
    """Return the task count for `rows`: one per `ROWS_PER_TASK`, and at least one per core.

    Adaptive query execution sizes tasks by compressed bytes. That makes them too large for a step
    that expands its rows or holds multiple copies, so such a step should `repartition` by this
    number. Pass a known row count as `counted` to avoid the scan.
    """
    row_count = rows.count() if counted is None else counted
    return max(
        -(-row_count // ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def ways_to_split(rows: DataFrame, keys: Sequence[str], tasks: int = 0) -> str | None:
    """Return a SQL expression for the number of splits per key, or None if no key is hot.

    Rows are counted in a fixed number of hash buckets, which scans the key columns and never
    misses a hot key. A bucket is hot if it exceeds both `FEW_ROWS` and half the average rows per
    task. Splits are the size of an average bucket, so there are never more splits than buckets.
    Pass `tasks` if the task count may exceed the session's number of shuffle partitions.
    """
    tasks = max(tasks, get_shuffle_partitions(rows.sparkSession))
    num_buckets = _BUCKETS_PER_TASK * tasks
    bucket_expr = f"pmod(hash({', '.join(keys)}), {num_buckets})"
    bucket_sizes = dict(aggregate(rows, [bucket_expr], size="count(*)").collect())
    total_rows = sum(bucket_sizes.values())
    threshold = max(total_rows / tasks / 2, FEW_ROWS)
    hot_bucket_splits = {
        bucket: size * num_buckets // total_rows
        for bucket, size in bucket_sizes.items()
        if size > threshold
    }
    if not hot_bucket_splits:
        return None
    map_entries = ", ".join(
        f"{bucket}, {num_splits}" for bucket, num_splits in hot_bucket_splits.items()
    )
    return f"if({bucket_expr} IN ({', '.join(map(str, hot_bucket_splits))}), map({map_entries})[{bucket_expr}], 1)"


def has_hot_key(rows: DataFrame, keys: Sequence[str], tasks: int = 0) -> bool:
    """Return whether any value of `keys` may be hot. There are no false negatives."""
    return ways_to_split(rows, keys, tasks) is not None


def salt_hot_keys(
    rows: DataFrame, other_rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a join and the join keys, adding `_salt` if `rows` has a hot key.

    Rows with a hot key get different salts, and matching `other_rows` are replicated once per
    salt. The salt hashes the row and its input partition id, so it splits both a key concentrated
    in one partition and duplicate rows spread across many.
    """
    # Equal values of different numeric types hash differently, so cast both sides to a common type.
    common_dtypes = rows.select(*keys).union(other_rows.select(*keys)).dtypes
    splits_expr = ways_to_split(
        rows, [f"CAST({key} AS {dtype})" for key, dtype in common_dtypes]
    )
    if splits_expr is None:
        return rows, other_rows, list(keys)
    hashable_columns = ", ".join(
        f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype
    )
    salt_expr = f"if({splits_expr} = 1, 0, pmod(hash({hashable_columns}, spark_partition_id()), {splits_expr}))"
    return (
        rows.selectExpr("*", f"{salt_expr} AS _salt"),
        other_rows.selectExpr("*", f"explode(sequence(0, {splits_expr} - 1)) AS _salt"),
        [*keys, "_salt"],
    )


def repeat_rows(
    rows: DataFrame, copies: str, *, spread: bool, chunk: int = FEW_ROWS
) -> DataFrame:
    """Replicate each row by the count in the column named by `copies`, then drop that column.

    Collapsing duplicates to a count early and expanding them last keeps large duplicate groups out
    of joins and sorts. With `spread`, the copies are shuffled in chunks so that many tasks expand
    a large group in parallel. Use `has_hot_key` to check whether that is needed.
    """
    chunks = rows.filter(f"{copies} > 0").selectExpr(
        "*", f"explode(sequence(0L, {copies} - 1, {chunk:d}L)) AS _done"
    )
    if spread:
        chunks = chunks.repartition(
            get_shuffle_partitions(rows.sparkSession), *chunks.columns
        )
    explode_expr = f"explode(sequence(1L, least({copies} - _done, {chunk:d}))) AS _copy"
    return chunks.selectExpr("*", explode_expr).drop(copies, "_done", "_copy")
