"""Test the hash-tree table diff against Spark's built-in set operations."""

import random

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import make_admission
from wardlink.operators import differences
from wardlink.operators.differences import compare_tables
from wardlink.operators.skew import repeat_rows
from wardlink.plans.storage.comparing import delivery_differences
from wardlink.session import create_small_dataframe


@pytest.mark.parametrize(
    ("stored_by", "level_ranges"), [(None, 6), ("day", 50), ("day", 10**6)]
)
def test_added_removed_and_common_rows_match_spark_set_operations(
    spark, monkeypatch, stored_by, level_ranges
):
    monkeypatch.setattr(differences, "LEVEL_RANGES", level_ranges)
    rng = random.Random(1)
    texts = [None, "", " ", "a", "A", "é", "é"]
    rows = [
        (rng.choice([None, *range(20)]), *rng.choices(texts, k=2)) for _ in range(4000)
    ]
    changed_rows = [(day, b, a) for day, a, b in rows[:8]] + [
        (1, None, "x"),
        (1, "ab", "c"),
    ]
    schema = "day int, a string, `b c` string"
    old_df = create_small_dataframe(
        spark, [*rows, (1, "x", None), (1, "a", "bc")], schema
    )
    new_df = create_small_dataframe(
        spark, changed_rows + rows[8:] + rows[-1:] * 2, schema
    ).repartition(5)

    diff = compare_tables(old_df, new_df, stored_by)
    for delta_expr, expected_df, total in (
        ("n_new - n_old", new_df.exceptAll(old_df), diff.n_added),
        ("n_old - n_new", old_df.exceptAll(new_df), diff.n_removed),
    ):
        delta_df = diff.rows.selectExpr(
            "* EXCEPT (n_old, n_new)", f"{delta_expr} AS copies"
        )
        assert collect_sorted_rows(
            repeat_rows(delta_df, "copies", spread=False)
        ) == collect_sorted_rows(expected_df)
        assert total == expected_df.count() > 2
    assert diff.n_common == old_df.intersectAll(new_df).count()


def test_compares_only_rows_in_changed_ranges(spark):
    old_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "key div 9000 AS day"
    )
    new_df = old_df.filter("key NOT IN (5, 200000)").union(old_df.filter("key = 70000"))
    diff = compare_tables(old_df, new_df, "day")
    assert collect_sorted_rows(diff.rows) == [
        (5, 0, 1, 0),
        (70_000, 7, 1, 2),
        (200_000, 22, 1, 0),
    ]
    assert diff.n_compared < 100 and diff.n_common == 299_998

    empty_diff = compare_tables(old_df, old_df.repartition(3), "day")
    assert (empty_diff.rows.count(), empty_diff.n_compared, empty_diff.n_common) == (
        0,
        0,
        300_000,
    )


def test_updated_admission_yields_one_removed_and_one_added_row(spark, registers):
    old_path, new_path, empty_path = (
        registers(par=rows) + "/par.parquet"
        for rows in (
            [make_admission(1), make_admission(2)],
            [make_admission(2), make_admission(1, op=None)],
            [],
        )
    )
    columns = ("lopnr", "op", "n_old", "n_new", "n_common_total")
    changes_df = delivery_differences(spark, old_path, new_path)
    assert collect_sorted_rows(changes_df, *columns) == [
        (1, None, 0, 1, 1),
        (1, "", 1, 0, 1),
    ]
    assert (
        collect_sorted_rows(
            delivery_differences(spark, old_path, empty_path), *columns[2:]
        )
        == [(1, 0, 0)] * 2
    )


def test_totals_require_no_extra_table_scan(spark, plans_run):
    old_df = spark.range(1000).selectExpr("id", "id div 500 AS day")
    diff = compare_tables(old_df, old_df.filter("id != 7"), "day")
    assert (diff.n_added, diff.n_removed, diff.n_common) == (0, 1, 999)
    # Three queries: hash each day, hash the changed day's ranges, then diff one range's rows.
    assert len(plans_run) == 3


@pytest.mark.parametrize(
    ("old", "new", "added_removed_common"),
    [
        ([], [], (0, 0, 0)),
        ([], [(1, "a")] * 2, (2, 0, 0)),
        ([(None, None)] * 3, [], (0, 3, 0)),
        ([(None, None)] * 3, [(None, None)] * 3, (0, 0, 3)),
        (
            [(None, None)] * 50 + [(1, "")],
            [(None, None)] * 20 + [(1, None)] * 2,
            (2, 31, 20),
        ),
    ],
)
def test_totals_handle_empty_tables_nulls_and_duplicates(
    spark, old, new, added_removed_common
):
    tables = (
        create_small_dataframe(spark, rows, "day int, text string")
        for rows in (old, new)
    )
    diff = compare_tables(*tables, "day")
    assert (diff.n_added, diff.n_removed, diff.n_common) == added_removed_common
