"""Aggregating, reshaping and ordering rows in groups of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder in a grouping column that marks a rollup over all of its values.
TOTAL = "ALL"


def aggregate(rows: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute named SQL aggregates. A key may be an `expression AS name`."""
    columns = [F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()]
    return rows.groupBy(*map(F.expr, keys)).agg(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_expr(rows: Sequence[Sequence[str]], *names: str) -> str:
    """Build a `stack` expression that expands each input row into `rows`, with columns `names`."""
    values = ", ".join(expr for row in rows for expr in row)
    return f"stack({len(rows)}, {values}) AS ({', '.join(names)})"


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by the `order` columns, ascending with nulls first.

    Partial aggregation means each task shuffles one row per key, even for hot keys. Ties are broken
    by the remaining columns, never by input order. `extra_aggs` are additional per-key aggregates.
    """
    sort_cols = [
        *order,
        *(name for name in rows.columns if name not in (*keys, *order)),
    ]
    first_row = F.expr(f"min(struct({', '.join(sort_cols)})) AS _first")
    return (
        rows.groupBy(*keys)
        .agg(first_row, *extra_aggs)
        .selectExpr("*", "_first.*")
        .drop("_first")
    )


def with_previous(
    rows: DataFrame, key: str, block: str, order: Sequence[str], value: str
) -> DataFrame:
    """Add `previous`: the `value` of the preceding row with the same `key`, sorted by `order`.

    Equivalent to `lag`, but avoids sorting an entire key in one task. The `block` expression must
    be non-decreasing in `order`, such as the month of a date, and `value` must be non-null (wrap it
    in a struct). The first window applies `lag` within each block. The second links the first and
    last rows of each block across blocks, while interior rows stay partitioned by block.
    """
    order_by = f"ORDER BY {', '.join(order)}"
    block_window = f"OVER (PARTITION BY {key}, _block {order_by})"
    boundary_window = f"OVER (PARTITION BY {key}, _inside {order_by})"
    return (
        rows.selectExpr("*", f"{block} AS _block", f"{value} AS _value")
        .selectExpr(
            "*",
            f"lag(_value) {block_window} AS _before",
            f"lead(_block) {block_window} AS _after",
        )
        .selectExpr("*", "if(_before IS NULL, NULL, _after) AS _inside")
        .selectExpr(
            *rows.columns,
            f"coalesce(_before, lag(_value) {boundary_window}) AS previous",
        )
    )
