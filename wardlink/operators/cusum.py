"""Cumulative sum floored at zero (CUSUM), computed over groups of any size.

Each row updates the sum s to max(0, s + weight). A block of consecutive rows updates it to
max(end, s + total), where `end` is the block's result when starting from 0. Blocks are therefore
scanned independently. A prefix scan over their (end, total) pairs then gives each block's carry-in,
which is used to adjust its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardlink.operators.groups import aggregate
from wardlink.operators.numbering import number_rows

# Small enough that double-precision block sums of weights near 1 stay accurate to seven decimals.
BLOCK_ROWS = 16_384

_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_cusum(
    rows: DataFrame, group_col: str, order: Sequence[str], weight: str
) -> DataFrame:
    """Add a 1-based row number `place` and the running `cusum` of `weight`, per group by `order`.

    `weight` is a SQL expression that must evaluate to a finite number. Rows with a null `group_col`
    form their own group. Blocks come from a global sort, so skew and ties do not affect their size.
    """
    weighted_df = rows.selectExpr(
        "*", f"struct({group_col}) AS _group", f"double({weight}) AS _weight"
    )
    numbered_df = number_rows(weighted_df, [group_col, *order], "_number")
    block_window = (
        f"OVER (PARTITION BY _group, _block ORDER BY _number {_CUMULATIVE_FRAME})"
    )
    block_sums_df = (
        numbered_df.selectExpr("*", f"_number div {BLOCK_ROWS} AS _block")
        .selectExpr("*", f"sum(_weight) {block_window} AS _sum")
        .selectExpr("*", f"_sum - least(min(_sum) {block_window}, 0) AS _from_zero")
    )
    return block_sums_df.join(_entries(block_sums_df), ["_group", "_block"]).selectExpr(
        *rows.columns,
        "_number - _first + 1 AS place",
        "greatest(_from_zero, _entry + _sum) cusum",
    )


def _entries(block_sums_df: DataFrame) -> DataFrame:
    """Return each block's carry-in sum (`_entry`) and its group's first row number (`_first`).

    Group totals can be far larger than the CUSUM itself, so decimals are used to preserve precision.
    """
    blocks_df = aggregate(
        block_sums_df,
        ["_group", "_block"],
        start="min(_number)",
        total="CAST(max_by(_sum, _number) AS decimal(26, 12))",
        ending="CAST(max_by(_from_zero, _number) AS decimal(26, 12))",
    )
    group_window = "PARTITION BY _group ORDER BY _block"
    carry_in_expr = f"running - total + max(ending - running) OVER ({group_window} {_PRECEDING_FRAME})"
    return blocks_df.selectExpr(
        "*", f"sum(total) OVER ({group_window} {_CUMULATIVE_FRAME}) AS running"
    ).selectExpr(
        "_group",
        "_block",
        f"min(start) OVER ({group_window} {_CUMULATIVE_FRAME}) AS _first",
        f"coalesce(double({carry_in_expr}), 0) AS _entry",
    )
