"""Sequential pattern mining by prefix projection (PrefixSpan; Pei et al., 2001), one join per step.

A pattern's projection has one row per history that contains it, with the earliest time at which
the pattern completes. Any item that occurs later in that history extends the pattern.
Histories are never collected into a single row or task, so they can be any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlink.operators.groups import aggregate, union_all
from wardlink.operators.joins import lookup_join, lookup_join_counted
from wardlink.sources.scratch import working_tables, written_out

# Width of the time blocks used to group an item's event times within a history.
BLOCK_TIMES = 1024


def mine_frequent_sequences(
    events: DataFrame, *, min_count: int, one_in: int
) -> DataFrame:
    """Find frequent patterns of two or more items that occur at strictly increasing times.

    `events` has the non-null columns `history`, `time` (an integer) and `item`. Other events may
    occur between a pattern's items, and items may repeat. A pattern is frequent if it occurs in at
    least `min_count` histories and at least 1 / `one_in` of all histories.

    Returns the `pattern` as an array, its support count (`followers`), and the support count without
    its last item (`prefix_followers`). Patterns are extended until none is frequent.
    """
    if min_count < 1:
        raise ValueError("A frequent pattern needs at least one follower.")
    with working_tables(events.sparkSession) as stage:
        blocks_df = stage(_build_time_blocks(events))
        (n_histories,) = blocks_df.selectExpr("count(DISTINCT history)").first()
        support_filter = f"followers >= {max(min_count, -(-n_histories // one_in))}"
        first_blocks_df = blocks_df.filter("since IS NULL")
        projected_df = first_blocks_df.selectExpr(
            "history", "array(item) AS pattern", "times[0] AS reached"
        )
        frequent_df = stage(
            aggregate(projected_df, ["pattern"], followers="count(*)").filter(
                support_filter
            )
        )
        results = []
        while not results or not frequent_df.isEmpty():
            projected_df = stage(
                _extend_projections(projected_df, blocks_df, frequent_df)
            )
            counts_df = aggregate(
                projected_df, ["pattern", "prefix_followers"], followers="count(*)"
            )
            frequent_df = stage(counts_df.filter(support_filter))
            results.append(frequent_df)
        return written_out(
            union_all(results).select("pattern", "followers", "prefix_followers")
        )


def _build_time_blocks(events: DataFrame) -> DataFrame:
    """Collect sorted `times` per history, item and block, with the item's previous time as `since`."""
    block_expr = f"floor(time / {BLOCK_TIMES}) AS block"
    blocks_df = aggregate(
        events, ["history", "item", block_expr], times="sort_array(collect_set(time))"
    )
    previous_time_expr = (
        "lag(array_max(times)) OVER (PARTITION BY history, item ORDER BY block)"
    )
    return blocks_df.selectExpr(
        "history", "item", "times", f"{previous_time_expr} AS since"
    )


def _extend_projections(
    projected_df: DataFrame, blocks_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    """Extend the patterns in `frequent_df` by one item and return their projections.

    Exactly one block holds an item's next occurrence, so no history is counted twice for a pattern.
    A pattern can only be frequent if its suffix without the first item is also frequent, which
    prunes most candidates early.
    """
    prefixes_df = frequent_df.selectExpr("pattern", "followers AS prefix_followers")
    prefix_matches_df = lookup_join_counted(
        projected_df.drop("prefix_followers"), prefixes_df, ["pattern"], "inner"
    )
    last_items_df = frequent_df.selectExpr("element_at(pattern, -1) AS item").distinct()
    candidate_blocks_df = lookup_join_counted(
        blocks_df, last_items_df, ["item"], "semi"
    )
    extensions_df = (
        lookup_join(prefix_matches_df, candidate_blocks_df, ["history"], "inner")
        .filter(
            "reached < element_at(times, -1) AND (since IS NULL OR since <= reached)"
        )
        .selectExpr("*", "array_append(slice(pattern, 2, size(pattern)), item) AS tail")
    )
    suffixes_df = frequent_df.selectExpr("pattern AS tail")
    return lookup_join_counted(extensions_df, suffixes_df, ["tail"], "semi").selectExpr(
        "history",
        "array_append(pattern, item) AS pattern",
        "prefix_followers",
        "filter(times, time -> time > reached)[0] AS reached",
    )
