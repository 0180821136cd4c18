"""Diff two large tables without a primary key, shuffling only the ranges that differ.

Rows are assigned to a tree of ranges. The top level partitions by one column, and each lower level
subdivides by a hash of the whole row. A range's checksum is the sum of its row hashes in the new
table minus that in the old, so it is zero where they match, regardless of row order or file layout.
Each scan checksums the children of the mismatched ranges. Only rows in the final mismatched ranges
are shuffled and compared. The probability of missing a difference is about 1 in 2 ** 64 per range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join
from wardlink.sources.scratch import Stage, working_tables, written_out

# Maximum number of ranges per level, so that their IDs can be broadcast to the next scan.
LEVEL_RANGES = 1_000_000
LEAF_ROWS = 8
MAX_LEVELS = 4

# Sum the hash in 16-bit chunks, which cannot overflow at any practical table size.
_CHECKSUM_EXPRS = [
    f"sum(_side * (shiftright(_digest, {shift}) & 65535))" for shift in range(0, 64, 16)
]


@dataclass(frozen=True)
class TableDiff:
    """The distinct `rows` whose occurrence counts, `n_old` and `n_new`, differ.

    The totals include duplicates, like `exceptAll` and `intersectAll`. `n_compared` is the number
    of rows, across both tables, that had to be compared directly after a checksum mismatch.
    """

    rows: DataFrame
    n_added: int
    n_removed: int
    n_common: int
    n_compared: int


def compare_tables(
    old: DataFrame, new: DataFrame, cluster_col: str | None = None
) -> TableDiff:
    """Compare two tables with the same columns using exact, null-safe equality.

    `cluster_col` is a low-cardinality column that the files are roughly clustered by, such as a
    date. It reduces the number of ranges and checksums per task and does not affect the result.
    """
    columns = [f"`{name}`" for name in old.columns]
    # xxhash64 skips nulls, so pair each value with a null flag to capture the null positions.
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    combined_df = old.selectExpr("*", "-1 AS _side").unionByName(
        new.selectExpr("*", "1 AS _side")
    )
    combined_df = combined_df.selectExpr(
        "*",
        f"{cluster_col or 0} AS _top",
        f"xxhash64(1, {hash_inputs}) AS _place",
        f"xxhash64(2, {hash_inputs}) AS _digest",
    )
    with working_tables(old.sparkSession) as stage:
        candidates_df, n_compared, n_total = _filter_to_differing_ranges(
            combined_df, stage
        )
        count_exprs = {"n_old": "count_if(_side < 0)", "n_new": "count_if(_side > 0)"}
        changed_df, metrics = _observe_metrics(
            aggregate(candidates_df, columns, **count_exprs).filter("n_old != n_new"),
            added="sum(greatest(n_new - n_old, 0))",
            removed="sum(greatest(n_old - n_new, 0))",
        )
        diff_df = written_out(changed_df)
    n_added = metrics.get["added"]
    n_removed = metrics.get["removed"]
    # The remaining rows are common to both tables, so each was counted twice.
    return TableDiff(
        diff_df, n_added, n_removed, (n_total - n_added - n_removed) // 2, n_compared
    )


def _filter_to_differing_ranges(
    combined_df: DataFrame, stage: Stage
) -> tuple[DataFrame, int, int]:
    """Return the rows in the final mismatched ranges, their count, and the total row count."""
    candidates_df, n_buckets = combined_df, 1
    for level in range(MAX_LEVELS):
        # `n_buckets` grows by integer factors, so every range is nested in a single parent range.
        range_expr = f"xxhash64(_top, pmod(_place, {n_buckets}L)) AS _range"
        mismatch_expr = " OR ".join(
            f"{sum_expr} != 0" for sum_expr in ["sum(_side)", *_CHECKSUM_EXPRS]
        )
        ranges_df, metrics = _observe_metrics(
            aggregate(
                candidates_df, [range_expr], size="count(*)", differs=mismatch_expr
            ),
            digested="sum(size)",
            count="count_if(differs)",
            suspect="sum(if(differs, size, 0))",
            largest="max(if(differs, size, 0))",
        )
        mismatched_df = stage(ranges_df.filter("differs").select("_range"))
        n_ranges, n_candidates, max_size = (
            metrics.get[name] for name in ("count", "suspect", "largest")
        )
        if level == 0:
            n_total = metrics.get["digested"]
        if not n_ranges:
            return combined_df.limit(0), 0, n_total
        bucketed_df = combined_df.selectExpr("*", range_expr)
        candidates_df = lookup_join(
            bucketed_df, mismatched_df, ["_range"], "semi", counted_facts=n_ranges
        ).drop("_range")
        fanout = min(LEVEL_RANGES // n_ranges, max_size // LEAF_ROWS)
        if fanout < 2 or n_candidates <= 2 * LEAF_ROWS * n_ranges:
            break
        n_buckets *= fanout
    return candidates_df, n_candidates, n_total


def _observe_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates to `rows`, collected on write and 0 for empty input.

    Write the result without another shuffle, because a retried stage would double-count.
    """
    observation = Observation()
    columns = [
        F.expr(f"coalesce({sql}, 0)").alias(name) for name, sql in metric_exprs.items()
    ]
    return rows.observe(observation, *columns), observation
