"""Distributed row numbering that avoids moving a whole table or group into a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.operators import skew
from wardlink.session import get_shuffle_partitions
from wardlink.sources.scratch import written_out

# `monotonically_increasing_id` stores the row index in this many low bits, below the partition ID.
_POSITION_BITS = 33

# Initial ranges are log-scaled, each spanning about 0.1% of its positions' magnitude. This suits any
# scale and bounds the range count for 64-bit keys. Each later scan divides a budget of
# `_REFINEMENT_RANGES` subranges among the oversized ranges.
_INITIAL_RANGE_TEMPLATE = "signum({0}) * log1p(abs({0})) * 1024"
_REFINEMENT_RANGES = 32_768
MAX_SCANS = 4


def number_in_ranges(
    rows: DataFrame,
    position: str,
    order: Sequence[str],
    name: str,
    keep: Column | None = None,
) -> DataFrame:
    """Like `number_rows`, but without materializing `rows`, which must be identical on every read.

    `position` is a numeric SQL expression that is non-decreasing in `order`. A scan of its columns
    counts the rows per fixed range, and further scans split any oversized range. The row number is
    then the rank within the range plus the sizes of all preceding ranges, and a plan that does not
    use it skips the sort. Falls back to `number_rows` if too many rows share a position.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    bucketed_df = rows.selectExpr(
        "*", f"{_INITIAL_RANGE_TEMPLATE.format(position)} AS _at"
    )
    for _ in range(MAX_SCANS):
        sizes = dict(bucketed_df.groupBy(F.expr("floor(_at)")).count().collect())
        max_size = max(2 * sum(sizes.values()) / n_partitions, skew.FEW_ROWS)
        n_nulls = sizes.pop(None, 0)
        if n_nulls > max_size:
            break
        min_range_id = min(sizes, default=0)
        sizes = [
            sizes.get(range_id, 0)
            for range_id in range(min_range_id, max(sizes, default=0) + 1)
        ]
        index_expr, n_oversized = f"int(floor(_at) - {min_range_id})", sum(
            size > max_size for size in sizes
        )
        if not n_oversized:
            offset_expr = f"coalesce({_array_literal_expr(accumulate(sizes, initial=n_nulls))}[{index_expr}], 0)"
            rank_expr = f"row_number() OVER (PARTITION BY floor(_at) ORDER BY {', '.join(order)})"
            numbered_df = bucketed_df.selectExpr(
                "*", f"{offset_expr} + {rank_expr} AS {name}"
            ).drop("_at")
            return numbered_df if keep is None else numbered_df.filter(keep)
        split_counts = [
            _REFINEMENT_RANGES // n_oversized + 2 if size > max_size else min(size, 1)
            for size in sizes
        ]
        start_expr = (
            f"{_array_literal_expr(accumulate(split_counts, initial=0))}[{index_expr}]"
        )
        refined_expr = f"{start_expr} + (_at - floor(_at)) * {_array_literal_expr(split_counts)}[{index_expr}]"
        bucketed_df = bucketed_df.withColumn("_at", F.expr(refined_expr))
    return number_rows(rows, order, name, keep)


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, keep: Column | None = None
) -> DataFrame:
    """Add a global 1-based row number `name`, sorted by `order` ascending with nulls first.

    Rows are range-partitioned and sorted; the row number is the position within the partition plus
    the sizes of all preceding partitions. Partitioning on the full sort key and the input partition
    ID splits hot keys and even duplicate rows. Spark picks range boundaries by sampling, so the
    sorted rows are materialized to ensure that sizes and positions come from the same sort. This
    triggers a Spark action.

    Rows that fail the `keep` predicate consume a row number but are neither stored nor returned.
    """
    row_struct = F.struct(*rows.columns)
    sorted_df = written_out(
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .select(
            F.monotonically_increasing_id().alias("_place"),
            (row_struct if keep is None else F.when(keep, row_struct)).alias("_row"),
        )
    )
    partition_expr = f"int(shiftright(_place, {_POSITION_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_expr = f"{_array_literal_expr(offsets)}[{partition_expr}]"
    return sorted_df.filter("_row IS NOT NULL").selectExpr(
        "_row.*", f"{offset_expr} + (_place & {2**_POSITION_BITS - 1}) AS {name}"
    )


def number_within(
    rows: DataFrame, group_col: str, block_cols: Sequence[str], order: str, name: str
) -> DataFrame:
    """Add a 1-based row number `name` within each group, sorted by `block_cols`, then by `order`.

    Rows are sorted only within their block. A window over the first row of each block sums the sizes
    of the preceding blocks, and that offset is propagated to the rest of the block. Choose
    `block_cols` that bound both the block size and the number of blocks per group.
    """
    block_keys = ", ".join(block_cols)
    block_window = f"PARTITION BY {group_col}, {block_keys} ORDER BY {order}"
    full_block_window = (
        f"{block_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    offset_window = f"PARTITION BY {group_col}, if(_place = 1, NULL, hash({block_keys})) ORDER BY {block_keys}"
    return (
        rows.selectExpr(
            "*",
            f"row_number() OVER ({block_window}) AS _place",
            f"count(*) OVER ({full_block_window}) AS _size",
        )
        .selectExpr("*", f"sum(_size) OVER ({offset_window}) - _size AS _before")
        .selectExpr(
            *rows.columns, f"first(_before) OVER ({block_window}) + _place AS {name}"
        )
    )


def _array_literal_expr(values: Iterable[int]) -> str:
    """Build a SQL expression for a bigint array that parses quickly at any length."""
    return f"CAST(split('{' '.join(map(str, values))}', ' ') AS array<bigint>)"
