"""Test operators against brute-force references, with thresholds lowered to cover every path."""

import random
from collections import Counter
from itertools import combinations, product
from math import prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_by_key, collect_sorted_rows
from wardlink.operators import chains, clustering, itemsets, joins, skew
from wardlink.operators.bootstrap import bootstrap_means
from wardlink.operators.clustering import assign_clusters
from wardlink.operators.groups import first_per_key, with_previous
from wardlink.operators.intervals import with_max_interval_value, with_count_in_window
from wardlink.operators.joins import join_within_distance
from wardlink.operators.numbering import number_in_ranges, number_rows, number_within
from wardlink.operators.skew import has_hot_key, repeat_rows
from wardlink.session import session_settings, create_small_dataframe


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Prevent Spark from coalescing the small test DataFrames into one partition."""
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def random_timed_rows(seed, count):
    """Generate (id, key, time) rows with duplicate and null keys and times, and negative times."""
    rng = random.Random(seed)
    return [
        (n, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(-60, 60)]))
        for n in range(count)
    ]


def nulls_first(row):
    return [(value is not None, value) for value in row]


def test_number_rows_matches_global_sort(spark):
    rows = [row[1:] for row in random_timed_rows(1, 400)] + [(1, 5)] * 200
    df = create_small_dataframe(spark, rows, "key int, time int").repartition(5)
    expected = [(n, *row) for n, row in enumerate(sorted(rows, key=nulls_first), 1)]
    assert (
        collect_sorted_rows(number_rows(df, ["key", "time"], "n"), "n", "key", "time")
        == expected
    )
    filtered_df = number_rows(df, ["key", "time"], "n", keep=F.expr("time = 7"))
    assert collect_sorted_rows(filtered_df, "n", "key", "time") == [
        row for row in expected if row[2] == 7
    ]


@pytest.mark.parametrize(("shift", "copies"), [(-2, 0), (10**6, 0), (10**6, 400)])
def test_number_in_ranges_matches_global_sort(spark, monkeypatch, shift, copies):
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    rows = [row[1:] for row in random_timed_rows(1, 400)] + [(1, 5)] * copies
    position_expr = f"{shift} + key + (nvl(time, -61) + 61) / 200"
    df = create_small_dataframe(spark, rows, "key int, time int")
    numbered_df = number_in_ranges(df, position_expr, ["key", "time"], "n")
    expected = [(n, *row) for n, row in enumerate(sorted(rows, key=nulls_first), 1)]
    assert collect_sorted_rows(numbered_df, "n", "key", "time") == expected
    assert bool(numbered_df.inputFiles()) == bool(copies)


def test_number_rows_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 7000, numPartitions=14).selectExpr("1 AS key")
    numbered_df = number_rows(duplicates_df, ["key"], "n")
    assert collect_sorted_rows(numbered_df, "n") == [(n,) for n in range(1, 7001)]
    assert (
        max(
            count
            for _, count in numbered_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 2000
    )


def test_number_within_matches_row_number_window(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 3 AS owner", "id * 7 % 5 AS day", "id div 16 AS block"
    )
    numbered_df = number_within(df, "owner", ["day", "block"], "id", "n")
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY owner ORDER BY day, id)"
    )
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(expected_df)


def test_first_per_key_breaks_ties_on_remaining_columns(spark):
    df = create_small_dataframe(
        spark,
        [(1, 5, "b"), (1, 5, "a"), (2, 3, "a"), (2, None, "z")],
        "k int, t int, v string",
    )
    assert collect_sorted_rows(first_per_key(df, ["k"], ["t"], F.count("*"))) == [
        (1, 2, 5, "a"),
        (2, 2, None, "z"),
    ]


def test_with_previous_matches_lag(spark):
    df = create_small_dataframe(
        spark, random_timed_rows(2, 300), "id int, key int, time int"
    ).dropna()
    lagged_df = with_previous(df, "key", "floor(time / 9)", ["time", "id"], "id")
    assert collect_sorted_rows(lagged_df) == collect_sorted_rows(
        df.selectExpr("*", "lag(id) OVER (PARTITION BY key ORDER BY time, id)")
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    counts = {"none": 0, "one": 1, "chunk": 10, "over": 11, "many": 995}
    df = create_small_dataframe(
        spark, list(counts.items()), "name string, copies bigint"
    )
    repeated_rows = collect_sorted_rows(
        repeat_rows(df, "copies", spread=True, chunk=10).select(
            "*", F.spark_partition_id()
        )
    )
    assert Counter(name for name, _ in repeated_rows) == Counter(counts)
    assert len({partition for name, partition in repeated_rows if name == "many"}) > 4


def test_has_hot_key_detects_null_hot_key(spark):
    keys_df = spark.range(900_000).selectExpr(
        "id % 3000 AS even", "if(id % 3 = 0, NULL, id) AS hot"
    )
    assert has_hot_key(keys_df, ["hot"])
    assert not has_hot_key(keys_df, ["even"])


@pytest.mark.parametrize("reach", [0, 3, 14])
def test_join_within_distance_matches_brute_force(spark, reach):
    left_rows = random_timed_rows(3, 80)
    right_rows = random_timed_rows(4, 40)
    expected_pairs = [
        (a, b)
        for a, left_key, left_time in left_rows
        for b, right_key, right_time in right_rows
        if None not in (left_key, left_time, right_time)
        and left_key == right_key
        and abs(left_time - right_time) <= reach
    ]
    left_df = create_small_dataframe(spark, left_rows, "a int, key int, a_time int")
    right_df = create_small_dataframe(spark, right_rows, "b int, key int, b_time int")
    assert (
        collect_sorted_rows(
            join_within_distance(
                left_df, right_df, ["key"], ("a_time", "b_time"), reach
            ),
            "a",
            "b",
        )
        == expected_pairs
    )
    unmatched_df = join_within_distance(
        left_df, right_df, ["key"], ("a_time", "b_time"), reach, "anti"
    )
    assert collect_sorted_rows(unmatched_df) == [
        row for row in left_rows if row[0] not in dict(expected_pairs)
    ]


@pytest.mark.parametrize(("width", "at_most"), [(1, 1), (7, 1), (7, 2), (20, 5)])
def test_count_in_window_matches_brute_force(spark, width, at_most):
    windows = random_timed_rows(5, 200)
    events = random_timed_rows(6, 90)
    counts_df = with_count_in_window(
        create_small_dataframe(spark, windows, "id int, key int, first int"),
        create_small_dataframe(spark, events, "id int, key int, time int"),
        "key",
        opens="first",
        width=width,
        at_most=at_most,
        name="n",
    )

    def count_events(key, start):
        times = [time for _, k, time in events if k == key and None not in (k, time)]
        return min(sum(start <= time < start + width for time in times), at_most)

    assert collect_by_key(counts_df, "id", "n") == {
        n: None if t is None else count_events(key, t) for n, key, t in windows
    }


@pytest.mark.parametrize("crowd_size", [0, 12, 1000])
def test_max_interval_value_matches_brute_force(spark, crowd_size):
    rng = random.Random(8)
    points = random_timed_rows(7, 250)
    intervals = [
        (n, key, t, t + rng.randint(-2, 21))
        for n, key, t in random_timed_rows(8, 110)
        if t is not None
    ]
    result_df = with_max_interval_value(
        create_small_dataframe(spark, points, "id int, key int, time bigint"),
        create_small_dataframe(
            spark, intervals, "value int, key int, opens bigint, closes bigint"
        ),
        "key",
        "time",
        max_length=21,
        crowd_size=crowd_size,
    )

    def find_max_value(key, time):
        return max(
            (
                value
                for value, k, start, end in intervals
                if k == key and start <= time <= end
            ),
            default=None,
        )

    assert collect_by_key(result_df, "id", "best") == {
        n: None if None in (k, t) else find_max_value(k, t) for n, k, t in points
    }


def test_trace_to_roots_traverses_deep_forest(spark):
    rng = random.Random(9)
    parents = {
        node: node - rng.randint(1, 3) for node in range(300) if rng.random() < 0.98
    }

    def trace(node, depth=0):
        return trace(parents[node], depth + 1) if node in parents else (node, depth)

    roots_df = chains.trace_to_roots(
        create_small_dataframe(
            spark, list(parents.items()), "node bigint, parent bigint"
        )
    )
    assert collect_sorted_rows(roots_df, "node", "root", "depth") == [
        (node, *trace(node)) for node in parents
    ]


def test_trace_to_roots_raises_on_cycle(spark, monkeypatch):
    monkeypatch.setattr(chains, "MAX_PASSES", 3)
    with pytest.raises(ValueError, match="cycle"):
        chains.trace_to_roots(
            create_small_dataframe(
                spark, [(1, 2), (2, 1)], "node bigint, parent bigint"
            )
        )


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(10)
    items = ["A", "A1", "B", "B'", "C", "D", "E", "F", "G", "H"]
    baskets = [
        sorted(set(rng.choices(items, range(10, 0, -1), k=rng.randrange(9))))
        for _ in range(300)
    ]
    baskets += [items] * 3
    support_counts = Counter(
        s
        for basket in baskets
        for size in range(1, 5)
        for s in combinations(basket, size)
    )
    total = sum(map(bool, baskets))
    expected = {
        " ".join(s): n / total / prod(support_counts[item,] / total for item in s)
        for s, n in support_counts.items()
        if len(s) > 1 and n * 20 >= total
    }
    df = create_small_dataframe(
        spark, [(basket,) for basket in baskets] + [(None,)], "items array<string>"
    )
    itemsets_df = itemsets.mine_frequent_itemsets(
        df, max_size=4, min_count=2, one_in=20
    )
    assert any(name.count(" ") == 3 for name in expected)
    assert collect_by_key(itemsets_df, "item_set", "lift") == pytest.approx(expected)


def test_bootstrap_means_match_exact_resampling_distribution(spark):
    values = [1, 1, 7, 90_000]
    df = create_small_dataframe(
        spark, [(1, value) for value in values] + [(2, -5)], "owner int, value int"
    )
    mixed_row, singleton_row = collect_sorted_rows(
        bootstrap_means(df, "owner", "value", resamples=20_000, seed=1)
    )
    assert singleton_row == (2, 1, -5, [-5] * 20_000) and mixed_row[:3] == (
        1,
        4,
        np.mean(values),
    )
    exact_counts = Counter(np.mean(resample) for resample in product(values, repeat=4))
    frequencies = {
        mean: count / 20_000 for mean, count in Counter(mixed_row[3]).items()
    }
    assert frequencies == pytest.approx(
        {mean: count / 4**4 for mean, count in exact_counts.items()}, abs=0.008
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 6])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, distinct_points):
    points = [(0.1, 0.7)] * 500 + [
        (0.1 + n / 1000, 0.7) for n in range(distinct_points)
    ]
    clusters_pdf = assign_clusters(
        create_small_dataframe(spark, points, "x double, y double"),
        ["x", "y"],
        5,
        seed=1,
    ).toPandas()
    assert set(clusters_pdf.cluster_no) == set(range(1, min(distinct_points, 5) + 1))
    offsets = clusters_pdf[["x", "y"]] - clusters_pdf.groupby("cluster_no")[
        ["x", "y"]
    ].transform("mean")
    assert np.allclose(
        clusters_pdf.distance, np.hypot(offsets.x, offsets.y), atol=1e-12
    )


def test_clustering_is_partition_independent_and_raises_if_not_converged(
    spark, monkeypatch
):
    points_df = create_small_dataframe(
        spark, np.random.default_rng(1).random((300, 2)), "x double, y double"
    )
    results = [
        assign_clusters(points_df.repartition(n), ["x", "y"], 4, seed=1) for n in (2, 7)
    ]
    assert collect_sorted_rows(results[0], "x", "cluster_no") == collect_sorted_rows(
        results[1], "x", "cluster_no"
    )
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        assign_clusters(points_df, ["x", "y"], 4, seed=1)
