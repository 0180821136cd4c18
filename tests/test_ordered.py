"""Test the as-of join, CUSUM and frequent sequence mining against pure-Python references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from wardlink.operators import cusum, sequences, skew
from wardlink.operators.as_of import Direction, join_as_of
from wardlink.session import session_settings, create_small_dataframe

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
EVENTS_SCHEMA = "history bigint, time int, item string"


def max_partition_size(df):
    partitions_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in partitions_df.collect())


@pytest.mark.parametrize(
    ("direction", "same_time", "within"),
    [*product(Direction, [False, True], [None]), (Direction.NEAREST, False, 3)],
)
@pytest.mark.parametrize("few_rows", [0, 10_000], ids=["hot", "even"])
def test_as_of_join_matches_brute_force(
    spark, monkeypatch, direction, same_time, within, few_rows
):
    monkeypatch.setattr(skew, "FEW_ROWS", few_rows)
    rng = random.Random(1)

    def make_event():
        key = rng.choice(
            [7, 7, rng.randrange(60), rng.randrange(60), rng.randrange(60), None]
        )
        return key, rng.choice([None, *range(-20, 20), *range(90, 100)])

    left_rows = [(n // 2, *make_event()) for n in range(500)] + [(0, 7, 5)] * 3
    right_rows = [(*make_event(), rng.choice([None, "", "a", "B"])) for _ in range(400)]

    def is_eligible(offset):
        in_direction = {Direction.EARLIER: offset < 0, Direction.LATER: offset > 0}.get(
            direction, True
        )
        return (in_direction if offset else same_time) and (
            within is None or abs(offset) <= within
        )

    def find_closest_match(key, time):
        candidates = [
            r[1:] for r in right_rows if None not in (key, time, r[1]) and r[0] == key
        ]
        return max(
            (candidate for candidate in candidates if is_eligible(candidate[0] - time)),
            key=lambda r: (-abs(r[0] - time), -r[0], r[1] is not None, r[1]),
            default=(None, None),
        )

    joined_df = join_as_of(
        create_small_dataframe(spark, left_rows, "id int, key bigint, time bigint"),
        create_small_dataframe(spark, right_rows, "key int, day int, note string"),
        "key",
        ("time", "day"),
        direction,
        same_time=same_time,
        within=within,
        block=4,
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        (*row, *find_closest_match(*row[1:])) for row in left_rows
    )


def test_as_of_join_avoids_physical_join_and_splits_hot_key(spark, plan_of):
    uniform_df = spark.range(60_000).selectExpr("id div 3 AS key", "id AS time")
    skewed_df = uniform_df.selectExpr("if(time % 3 = 0, -1, key) AS key", "time")
    with session_settings(spark, MANY_PARTITIONS_CONF):
        plan = plan_of(
            join_as_of(
                uniform_df, uniform_df.toDF("key", "day"), "key", ("time", "day")
            )
        )
        assert plan.count("Exchange") == 1 and "Join" not in plan
        joined_df = join_as_of(
            skewed_df, skewed_df.toDF("key", "day"), "key", ("time", "day"), block=1000
        )
        assert max_partition_size(joined_df) < 60_000 / 10
        assert joined_df.filter("key = -1 AND time - day = 3").count() == 19_999


def test_nearest_as_of_join_shuffles_once_and_handles_full_bigint_range(spark, plan_of):
    min_time, max_time = -(2**63), 2**63 - 1
    left = create_small_dataframe(
        spark, [(1, min_time), (2, max_time), (3, 0)], "key int, time bigint"
    )
    right = [
        (1, max_time, "a"),
        (2, min_time, "b"),
        (3, min_time, "c"),
        (3, max_time, "d"),
    ]
    right = create_small_dataframe(spark, right, "key int, day bigint, `a note` string")
    with session_settings(spark, MANY_PARTITIONS_CONF):
        joined_df = join_as_of(left, right, "key", ("time", "day"), Direction.NEAREST)
        assert plan_of(joined_df).count("Exchange") == 1
        assert collect_sorted_rows(joined_df, "key", "a note") == [
            (1, "a"),
            (2, "b"),
            (3, "d"),
        ]


def test_as_of_join_rejects_duplicate_column_names(spark):
    df = spark.range(3).selectExpr("id", "id AS time")
    with pytest.raises(ValueError, match="both have time"):
        join_as_of(df, df, "id", ("time", "time"))


def reference_cusum(rows):
    sums, positions = defaultdict(float), Counter()
    for group, _, row_id, weight in sorted(rows, key=lambda row: row[1:3]):
        sums[group] = max(0.0, sums[group] + weight)
        positions[group] += 1
        yield row_id, positions[group], pytest.approx(sums[group], abs=1e-7)


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_cusum_matches_sequential_reference(spark, monkeypatch, block_rows):
    monkeypatch.setattr(cusum, "BLOCK_ROWS", block_rows)
    rng = random.Random(2)
    drifts = {"rises": 0.2, "wanders": 0, "falls": -0.3, None: 0}
    units = [*rng.choices(list(drifts), k=1500), "alone"]
    rows = [
        (u, rng.randrange(9), n, rng.gauss(drifts.get(u, 0), 1))
        for n, u in enumerate(units)
    ]
    df = create_small_dataframe(
        spark, rows, "unit string, day int, id int, weight double"
    ).repartition(3)
    cusum_df = cusum.with_cusum(df, "unit", ["day", "id"], "weight")
    assert collect_sorted_rows(cusum_df, "id", "place", "cusum") == sorted(
        reference_cusum(rows)
    )


def test_cusum_splits_large_group_and_keeps_precision_after_negative_drift(
    spark, monkeypatch
):
    monkeypatch.setattr(cusum, "BLOCK_ROWS", 1000)
    df = spark.range(60_000).selectExpr(
        "*", "1 unit", "if(id < 49999, -1e8 / 3, 0.001D) weight"
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        cusum_df = cusum.with_cusum(df, "unit", ["id"], "weight")
        assert max_partition_size(cusum_df) < 60_000 / 6
        assert cusum_df.filter("place = 60000").first().cusum == pytest.approx(
            10.001, abs=1e-9
        )


@pytest.mark.parametrize("block_times", [2, 1024])
def test_frequent_sequences_match_brute_force(spark, monkeypatch, block_times):
    monkeypatch.setattr(sequences, "BLOCK_TIMES", block_times)
    rng = random.Random(3)
    histories = [
        sorted(
            (rng.randint(-4, 6), rng.choice("aaabbcde"))
            for _ in range(rng.randint(1, 8))
        )
        for _ in range(201)
    ]
    support_counts = Counter(
        pattern
        for events in histories
        for pattern in {
            tuple(item for _, item in subsequence)
            for length in range(1, len(events) + 1)
            for subsequence in combinations(events, length)
            if all(a[0] < b[0] for a, b in pairwise(subsequence))
        }
    )
    events = [(n, *event) for n, history in enumerate(histories) for event in history]
    patterns_df = sequences.mine_frequent_sequences(
        create_small_dataframe(spark, events, EVENTS_SCHEMA), min_count=3, one_in=40
    )
    expected = [
        ([*p], n, support_counts[p[:-1]])
        for p, n in support_counts.items()
        if len(p) > 1 and n >= 6
    ]
    assert len(expected) > 40 and collect_sorted_rows(patterns_df) == sorted(expected)


def test_frequent_sequences_do_not_truncate_long_history(spark):
    events_df = spark.range(50_000).selectExpr(
        "0L AS history", "int(id) AS time", "'a' AS item"
    )
    extra_events = [
        (0, 50_000, "z"),
        (1, 1, "a"),
        (1, 2, "z"),
        (2, 1, "z"),
        (2, 1, "a"),
    ]
    events_df = events_df.union(
        create_small_dataframe(spark, extra_events, EVENTS_SCHEMA)
    )
    patterns_df = sequences.mine_frequent_sequences(events_df, min_count=2, one_in=1000)
    assert collect_sorted_rows(patterns_df) == [(["a", "z"], 2, 3)]
