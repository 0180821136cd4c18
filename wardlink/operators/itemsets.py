"""Frequent itemset mining up to a maximum size, using Apriori (Agrawal and Srikant, 1994).

Spark's built-in FP-growth cannot limit itemset size, so it would enumerate every subset of a large
basket that occurs often enough.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from wardlink.functions.codes import is_one_of, quoted
from wardlink.functions.vectors import constant
from wardlink.operators.groups import aggregate, union_all
from wardlink.operators.joins import lookup_join
from wardlink.session import create_small_dataframe
from wardlink.sources.scratch import materialize

_RESULT_SCHEMA = "item_set string, set_size int, n_baskets bigint, lift double"

_Level = tuple[DataFrame, int]
"""The frequent itemsets of one size, and their row count."""


def mine_frequent_itemsets(
    baskets_df: DataFrame, *, max_size: int, min_count: int, one_in: int
) -> DataFrame:
    """Return the frequent itemsets of 2 to `max_size` items.

    An itemset is frequent if it occurs in at least `min_count` baskets and at least 1 / `one_in` of
    all baskets. Its `lift` is its support divided by the product of its items' supports.

    `baskets_df` has a column `items`, a sorted array of distinct strings; empty baskets are ignored.
    The item vocabulary must be bounded, because per-item counts are collected to the driver.

    To avoid enumerating every subset of a basket, items that were in no frequent itemset at the
    previous level are pruned, and only frequent itemsets are extended.
    """
    distinct_df = materialize(aggregate(baskets_df, ["items"], weight="count(*)"))
    baskets_df = distinct_df.filter("size(items) > 0")
    # Append a null sentinel to every basket to get the basket count in the same pass.
    item_counts = _count_items(baskets_df, "array_append(items, NULL)", "sum(weight)")
    n_baskets = item_counts.pop(None, 0)
    threshold = max(min_count, -(-n_baskets // one_in))
    supports = {
        item: count / n_baskets
        for item, count in item_counts.items()
        if count >= threshold
    }

    results = [create_small_dataframe(baskets_df.sparkSession, [], _RESULT_SCHEMA)]
    frequent_by_size: dict[int, _Level] = {}
    active_items: Collection[str] = supports
    for size in range(2, max_size + 1):
        if len(active_items) < size:
            break
        candidates_df = _generate_candidates(
            baskets_df, size, active_items, frequent_by_size
        )
        counts_df = aggregate(candidates_df, _item_column_names(size), n="sum(weight)")
        itemsets_df = materialize(counts_df.filter(f"n >= {threshold}"))
        occurrences = _count_items(
            itemsets_df, f"array({', '.join(_item_column_names(size))})", "count(*)"
        )
        if occurrences:
            results.append(
                _format_itemsets(
                    itemsets_df,
                    size,
                    {item: supports[item] for item in occurrences},
                    n_baskets,
                )
            )
        frequent_by_size[size] = (itemsets_df, sum(occurrences.values()) // size)
        active_items = occurrences
    return union_all(results)


def _generate_candidates(
    baskets_df: DataFrame,
    size: int,
    active_items: Collection[str],
    frequent_by_size: Mapping[int, _Level],
) -> DataFrame:
    """Generate each basket's itemsets of `size` items whose proper prefixes are all frequent."""
    pruned_expr = f"filter(items, item -> {is_one_of('item', active_items)})"
    candidates_df = baskets_df.selectExpr(
        "weight", f"{pruned_expr} AS items", "-1 AS place"
    )
    for prefix_len in range(size):
        # Leave enough trailing items to complete the itemset.
        next_items_expr = f"slice(items, place + 2, greatest(size(items) - place - {size - prefix_len}, 0))"
        item_cols = _item_column_names(prefix_len + 1)
        candidates_df = candidates_df.selectExpr(
            "*", f"posexplode({next_items_expr}) AS (step, {item_cols[-1]})"
        ).selectExpr("weight", "items", "place + step + 1 AS place", *item_cols)
        if len(item_cols) in frequent_by_size:
            itemsets_df, count = frequent_by_size[len(item_cols)]
            candidates_df = lookup_join(
                candidates_df, itemsets_df, item_cols, "semi", counted_facts=count
            )
    return candidates_df


def _format_itemsets(
    itemsets_df: DataFrame, size: int, supports: Mapping[str, float], n_baskets: int
) -> DataFrame:
    map_entries = ", ".join(
        f"{quoted(item)}, {constant(support)}" for item, support in supports.items()
    )
    items_expr = f"array({', '.join(_item_column_names(size))})"
    return itemsets_df.selectExpr(
        f"array_join({items_expr}, ' ') AS item_set",
        f"{size} AS set_size",
        "n AS n_baskets",
        f"aggregate({items_expr}, n / {n_baskets}, (lift, item) -> lift / map({map_entries})[item]) AS lift",
    )


def _count_items(
    df: DataFrame, items_expr: str, count_expr: str
) -> dict[str | None, int]:
    exploded_df = df.selectExpr("*", f"explode({items_expr}) AS item")
    return dict(aggregate(exploded_df, ["item"], n=count_expr).collect())


def _item_column_names(size: int) -> list[str]:
    return [f"item_{index}" for index in range(size)]
