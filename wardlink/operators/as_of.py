"""As-of join: match each row to the closest earlier or later fact with its key, at any distance.

No candidate pairs are generated. Both sides are unioned and sorted, and a running maximum fills in
the closest fact. Hot keys are first reduced to their distinct times, which are scanned in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame

from wardlink.operators.groups import aggregate, union_all
from wardlink.operators.joins import lookup_join
from wardlink.operators.skew import ways_to_split


@dataclass(frozen=True)
class _Sweep:
    """A forward or backward fill over time that writes the matched fact to the column `name`."""

    name: str
    backwards: bool

    def along(self, time_expr: str) -> str:
        """Return an ascending SQL sort key for the sweep. Unlike negation, `~` cannot overflow."""
        return f"~{time_expr}" if self.backwards else time_expr

    def last_of(self, fact: str, window: str = "") -> str:
        """Return SQL for the last fact in sweep order, breaking ties by the greatest value."""
        ranked = f"({self.along(f'{fact}._at')} AS rank, {fact} AS fact)"
        return f"(max(if({fact} IS NULL, NULL, {ranked})) {window}).fact"

    def carry(
        self, fact: str, partition_by: str, order_by: str, *, own: bool = False
    ) -> str:
        """Return SQL filling `name` with the last preceding fact; `own` includes the current row."""
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if own else '1 PRECEDING'}"
        window = f"OVER (PARTITION BY {partition_by} ORDER BY {self.along(order_by)} {frame})"
        return f"{self.last_of(fact, window)} AS {self.name}"


_FROM_BEFORE = _Sweep("_before", backwards=False)
_FROM_AFTER = _Sweep("_after", backwards=True)


class Direction(Enum):
    """Search direction for an as-of join. `NEAREST` breaks ties in favour of the earlier fact."""

    EARLIER = (_FROM_BEFORE,)
    LATER = (_FROM_AFTER,)
    NEAREST = (_FROM_BEFORE, _FROM_AFTER)


def join_as_of(
    df: DataFrame,
    facts: DataFrame,
    key: str,
    time_columns: tuple[str, str],
    direction: Direction = Direction.EARLIER,
    *,
    same_time: bool = False,
    within: int | None = None,
    block: int = 1 << 16,
) -> DataFrame:
    """Left-join each row of `df` to the fact closest in time with the same join `key`.

    `time_columns` names an integer column in `df` and one in `facts`. `same_time` allows exact time
    matches, and `within` sets the maximum time distance. Ties between facts at the same time go to
    the greatest, compared column by column with nulls lowest. Every row is returned exactly once,
    with null fact columns if its key or time is null or no fact matches. Raises `ValueError` if
    the inputs share a column name other than `key`.

    `block` is the width of the time buckets in which a hot key's distinct times are sorted.
    """
    row_time, fact_time = time_columns
    fact_columns = [
        fact_time,
        *(name for name in facts.columns if name not in (key, fact_time)),
    ]
    if conflicts := {*map(str.lower, fact_columns)}.intersection(
        map(str.lower, df.columns)
    ):
        raise ValueError(f"Rows and facts both have {', '.join(sorted(conflicts))}.")
    is_joinable = "_key IS NOT NULL AND _time IS NOT NULL"
    fact_struct = f"struct(bigint({fact_time}) AS _at, {', '.join(f'`{name}`' for name in fact_columns)}) AS _fact"
    left = df.selectExpr(
        f"{key} AS _key", f"bigint({row_time}) AS _time", "struct(*) AS _row"
    )
    right = facts.selectExpr(
        f"{key} AS _key", f"bigint({fact_time}) AS _time", fact_struct
    )
    events = union_all([left, right]).filter(is_joinable)
    num_splits_expr = ways_to_split(events, ["_key"])
    results = [left.filter(f"NOT ({is_joinable})")]
    if num_splits_expr is not None:
        results.append(
            _sweep_by_block(
                events.filter(f"{num_splits_expr} > 1"), direction, same_time, block
            )
        )
        events = events.filter(f"{num_splits_expr} <= 1")
    results.append(_sweep_by_key(events, direction, same_time))
    joined = union_all(results).selectExpr(
        "_row", "_time", f"{_closest_match_expr(direction)} AS _fact"
    )
    if within is not None:
        joined = joined.selectExpr(
            "_row",
            f"if({_time_distance_expr('_fact')} <= {within:d}, _fact, NULL) _fact",
        )
    return joined.select("_row.*", *(f"_fact.`{name}`" for name in fact_columns))


def _sweep_by_key(
    events: DataFrame, direction: Direction, same_time: bool
) -> DataFrame:
    """Return each row with its match from each sweep, using a single shuffle on the join key."""
    order_by = f"_time, _row IS {'NOT NULL' if same_time else 'NULL'}"
    match_exprs = (sweep.carry("_fact", "_key", order_by) for sweep in direction.value)
    return events.selectExpr("_row", "_time", *match_exprs).filter("_row IS NOT NULL")


def _sweep_by_block(
    events: DataFrame, direction: Direction, same_time: bool, block: int
) -> DataFrame:
    """Match hot keys per time block, seeding each with the last preceding fact in sweep order."""
    sweeps = direction.value
    block_expr = f"floor(_time / {block:d}) AS _block"
    fact_aggs = {sweep.name: "max(_fact)" for sweep in sweeps}
    distinct_times = aggregate(events, ["_key", block_expr, "_time"], **fact_aggs)
    block_ends = aggregate(
        distinct_times,
        ["_key", "_block"],
        **{s.name: s.last_of(s.name) for s in sweeps},
    )
    block_starts = block_ends.selectExpr(
        "_key", "_block", *(s.carry(s.name, "_key", "_block") for s in sweeps)
    )
    match_exprs = (
        s.carry(s.name, "_key, _block", "_time NULLS FIRST", own=same_time)
        for s in sweeps
    )
    matches = union_all([distinct_times, block_starts]).selectExpr(
        "_key", "_time", *match_exprs
    )
    return lookup_join(
        events.filter("_row IS NOT NULL").drop("_fact"), matches, ["_key", "_time"]
    )


def _closest_match_expr(direction: Direction) -> str:
    before = direction.value[0].name
    after = direction.value[-1].name
    if before == after:
        return before
    return f"if({_time_distance_expr(after)} < {_time_distance_expr(before)}, {after}, coalesce({before}, {after}))"


def _time_distance_expr(fact: str) -> str:
    """Return SQL for the absolute time difference as a decimal, since it can overflow a long."""
    return f"abs(CAST(_time AS decimal(20)) - {fact}._at)"
