"""Skew-resistant joins that avoid sending a hot key to a single task."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.operators.groups import aggregate
from wardlink.operators.skew import salt_hot_keys
from wardlink.session import fits_broadcast
from wardlink.sources.scratch import written_out

MAX_BROADCAST_BYTES = 64 << 20

# Per-row hash table overhead, excluding the values.
_ROW_BYTES = 48

# Maximum number of keys to inline in an IN filter, which lets a scan skip files and pages.
MAX_LISTED_KEYS = 500

# Bloom filter size in 64-bit words. At one row per word, it stays within the broadcast limit.
SIEVE_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    counted_facts: int | None = None,
) -> DataFrame:
    """Join `rows`, which may have hot keys, to `lookup_df`, which has few rows per key.

    A small `lookup_df` is broadcast, which makes skew irrelevant. Its size comes from Spark's
    estimate, or from its row width and row count if the caller passes that as `counted_facts`.
    Otherwise `rows` is first scanned for hot keys, which are then salted.

    Adaptive query execution is not enough: it does not split a join that shares its shuffle with an
    aggregate, and it misses skew from duplicate rows, which compress to almost nothing.
    """
    if counted_facts is not None and fits_broadcast_threshold(lookup_df, counted_facts):
        lookup_df = F.broadcast(lookup_df)
    elif not fits_broadcast(lookup_df):
        rows, lookup_df, keys = salt_hot_keys(rows, lookup_df, keys)
    return rows.join(lookup_df, list(keys), how).drop("_salt")


def lookup_join_counted(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, but measure the row count and variable-length columns of `lookup_df`.

    Intended for a materialized `lookup_df`, which is cheap to count.
    """
    variable_cols = [
        name
        for name, dtype in lookup_df.dtypes
        if re.search("string|binary|array|map", dtype)
    ]
    # An array element that takes three bytes as a string can need up to eight in memory.
    bytes_expr = " + ".join(
        [
            "0L",
            *(f"3 * nvl(octet_length(string(`{name}`)), 0)" for name in variable_cols),
        ]
    )
    count, variable_bytes = lookup_df.selectExpr(
        "count(*)", f"nvl(sum({bytes_expr}), 0)"
    ).first()
    if fits_broadcast_threshold(lookup_df, count, variable_bytes):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    rows, lookup_df, keys = salt_hot_keys(rows, lookup_df, keys)
    # Force a sort-merge join: Spark estimates from compressed file sizes and might broadcast either side.
    return rows.join(lookup_df.hint("merge"), keys, how).drop("_salt")


def make_semi_join_filter(
    batch: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the rows whose `key` occurs in `batch`.

    Unless the batch is also very large, the table is filtered at scan time without a shuffle.
    """
    keys_df = batch.select(key).dropna().distinct()
    key_values = [value for (value,) in keys_df.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return lambda df: df.filter(F.col(key).isin(key_values))
    count = keys_df.count()
    return lambda df: lookup_join(df, keys_df, [key], "semi", counted_facts=count)


def make_approx_key_filter(
    keys: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops most rows whose `key` is not in `keys`, using a Bloom filter.

    The function never drops a matching row and needs no shuffle. `keys` can be any size, but the
    filter size is fixed, so the false positive rate grows with the key count: 10% at 12 million.
    """
    key_expr = f"CAST({key} AS {dict(keys.dtypes)[key]})"
    word_expr = f"pmod(xxhash64({key_expr}), {SIEVE_WORDS}) AS _word"
    mask_expr = " | ".join(
        f"shiftleft(1L, hash({key_expr}, {seed}))" for seed in range(3)
    )
    bloom_df = F.broadcast(
        written_out(aggregate(keys, [word_expr], _bits=f"bit_or({mask_expr})"))
    )

    def apply_bloom_filter(df: DataFrame) -> DataFrame:
        joined_df = df.selectExpr("*", word_expr).join(bloom_df, "_word")
        return joined_df.filter(f"(({mask_expr}) & ~_bits) = 0").drop("_word", "_bits")

    return apply_bloom_filter


def join_within_distance(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    position_cols: tuple[str, str],
    max_distance: int,
    how: str = "inner",
    *,
    crowded: bool = False,
) -> DataFrame:
    """Join rows with equal `keys` whose integer positions are at most `max_distance` apart.

    `position_cols` names the column in `rows` and the one in `right_df`. Positions are bucketed into
    bands as wide as the window, and the band is added to the join key. This spreads a hot key across
    its bands and compares only nearby rows. Each `right_df` row overlaps up to two bands and is
    shuffled once for each. Set `crowded` if `rows` can have an unbounded number of rows per key and
    position; hot bands are then salted as in `lookup_join`.

    Supports inner, left, semi and anti joins, as well as stream-stream inner joins.
    """
    left_col, right_col = position_cols
    width = 2 * max_distance + 1
    first_band, last_band = (
        f"floor((bigint({right_col}) + {offset:d}) / {width})"
        for offset in (-max_distance, max_distance)
    )
    rows = rows.selectExpr("*", f"floor({left_col} / {width}) AS _band")
    right_df = right_df.selectExpr(
        "*", f"explode(sequence({first_band}, {last_band})) AS _band"
    )
    keys = [*keys, "_band"]
    if crowded and not fits_broadcast(right_df):
        rows, right_df, keys = salt_hot_keys(rows, right_df, keys)
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    conditions.append(f"abs(bigint({left_col}) - {right_col}) <= {max_distance:d}")
    joined_df = rows.join(
        right_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined_df.drop("_band", "_salt", *key_aliases.values())


def fits_broadcast_threshold(
    rows: DataFrame, count: int, variable_bytes: int = 0
) -> bool:
    """Return whether `count` rows of this schema, plus their variable-length data, can be broadcast."""
    fixed_bytes = count * (rows._jdf.schema().defaultSize() + _ROW_BYTES)
    return fixed_bytes + variable_bytes <= MAX_BROADCAST_BYTES
