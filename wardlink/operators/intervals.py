"""Time window and interval queries that avoid a per-key cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join
from wardlink.sources.scratch import materialize

# Maximum number of intervals that a point is compared against directly.
HOT_KEY_THRESHOLD = 64


def with_count_in_window(
    df: DataFrame,
    events_df: DataFrame,
    key: str,
    *,
    opens: str,
    width: int,
    at_most: int,
    name: str,
    crowded: bool = True,
) -> DataFrame:
    """Add `name`: the number of events for the key in each row's window, capped at `at_most`.

    `events_df` has the columns `key` and `time`. The window is the integer range
    [opens, opens + width); the count is null if the `opens` expression is null. Pass
    `crowded=False` to skip hot key detection when `df` has only a few rows per key and time.

    Time is bucketed by the window width. A window then overlaps the end of one bucket and the
    start of the next, so only the first and last `at_most` events of each bucket are needed.
    """
    bucket_expr = f"floor(time / {width:d})"
    bucketed_df = events_df.filter(
        f"{key} IS NOT NULL AND time IS NOT NULL"
    ).selectExpr(
        key,
        f"stack(2, {bucket_expr}, -1, {bucket_expr} - 1, 1) AS (_bucket, _side)",
        "bigint(time) AS time",
    )
    if at_most == 1:
        times_expr = "array(max(time) FILTER (WHERE _side < 0), min(time) FILTER (WHERE _side > 0))"
    else:
        # Spark applies the limit of a rank filter both before and after the shuffle.
        rank_expr = f"row_number() OVER (PARTITION BY {key}, _bucket, _side ORDER BY _side * time)"
        bucketed_df = bucketed_df.selectExpr("*", f"{rank_expr} AS _place").filter(
            f"_place <= {at_most:d}"
        )
        times_expr = "collect_list(time)"
    # Force a sort-merge join: this can have more rows than `events_df`, which Spark's estimate misses.
    boundary_df = aggregate(bucketed_df, [key, "_bucket"], _times=times_expr).hint(
        "merge"
    )
    windows_df = df.selectExpr(
        "*", f"{opens} AS _opens", f"floor(({opens}) / {width:d}) AS _bucket"
    )
    in_window_expr = f"filter(coalesce(_times, array()), t -> t >= _opens AND t < _opens + {width:d})"
    join_keys = [key, "_bucket"]
    joined_df = (
        lookup_join(windows_df, boundary_df, join_keys)
        if crowded
        else windows_df.join(boundary_df, join_keys, "left")
    )
    return joined_df.selectExpr(
        *df.columns,
        f"if(_opens IS NULL, NULL, least(size({in_window_expr}), {at_most:d})) AS {name}",
    )


def with_max_interval_value(
    points_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    time_col: str,
    max_length: int,
    crowd_size: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add `best`: the maximum `value` among the key's intervals that contain the point's `time_col`.

    `points_df` must have no duplicate rows. `intervals_df` has the columns `key`, `opens`, `closes`
    and `value`; both bounds are inclusive and at most `max_length` apart.

    Points are joined to intervals by time block. Blocks with up to `crowd_size` intervals are
    compared directly. Hot blocks use `_dyadic_interval_candidates`, which is also exact.
    Checking for hot blocks triggers a Spark action.
    """
    levels = max_length.bit_length()
    block_keys = [key, "_block"]
    interval_blocks_df = intervals_df.filter("opens <= closes").selectExpr(
        "*",
        f"explode(sequence(shiftright(opens, {levels}), shiftright(closes, {levels}))) AS _block",
    )
    point_blocks_df = points_df.selectExpr(
        "*", f"shiftright({time_col}, {levels}) AS _block"
    )
    hot_blocks_df = materialize(
        aggregate(interval_blocks_df, block_keys, _size="count(*)")
        .filter(f"_size > {crowd_size:d}")
        .select(*block_keys)
    )
    value_expr = f"if({time_col} BETWEEN opens AND closes, value, NULL) AS value"
    n_hot_blocks = hot_blocks_df.count()

    def join_hot_blocks(df: DataFrame, how: str = "semi") -> DataFrame:
        return lookup_join(
            df, hot_blocks_df, block_keys, how, counted_facts=n_hot_blocks
        )

    sparse_df = (
        join_hot_blocks(interval_blocks_df, "anti")
        if n_hot_blocks
        else interval_blocks_df
    )
    candidates_df = lookup_join(
        point_blocks_df, sparse_df.hint("merge"), block_keys
    ).selectExpr(*points_df.columns, value_expr)
    if n_hot_blocks:
        dyadic_df = _dyadic_interval_candidates(
            join_hot_blocks(point_blocks_df),
            join_hot_blocks(interval_blocks_df),
            key,
            time_col,
            levels,
        )
        candidates_df = candidates_df.unionByName(
            dyadic_df.select(*candidates_df.columns)
        )
    return aggregate(candidates_df, points_df.columns, best="max(value)")


def _dyadic_interval_candidates(
    points_df: DataFrame, intervals_df: DataFrame, key: str, time_col: str, levels: int
) -> DataFrame:
    """Return up to one candidate `value` per point and level; the caller takes their maximum.

    Level n splits time into spans of 2**n. An interval is exactly covered by the first and last
    complete span that it contains at each level, and a point falls in one span per level. The cost
    per row therefore depends on the number of levels, not on how many intervals overlap.
    """
    level_expr = f"explode(sequence(0, {levels})) AS _level"
    span_keys = [key, "_level", "_span"]
    spans_df = (
        intervals_df.selectExpr("*", level_expr)
        .withColumn("_first", F.expr("shiftright(opens - 1, _level) + 1"))
        .withColumn("_last", F.expr("shiftright(closes + 1, _level) - 1"))
        .filter("_first <= _last")
        .selectExpr("*", "explode(array(_first, _last)) AS _span")
    )
    probes_df = points_df.selectExpr("*", level_expr).selectExpr(
        "*", f"shiftright({time_col}, _level) AS _span"
    )
    return lookup_join(
        probes_df,
        aggregate(spans_df, span_keys, value="max(value)"),
        span_keys,
        "inner",
    )
