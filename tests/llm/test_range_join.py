"""Test the range join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.made_up import reference_components
from wardlink.llm import range_join
from wardlink.llm.queries import embedding_duplicates
from wardlink.llm.range_join import choose_pivots, find_near_duplicate_vectors
from wardlink.plain_sql import plain_sql
from wardlink.session import create_small_dataframe

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "block_rows"),
    [(3, 0.98, 25), (24, 0.6, 25), (8, 0.9, 1000)],
)
def test_matches_across_cells_blocks_and_strips_are_counted_once(
    spark, monkeypatch, dimensions, min_cosine, block_rows
):
    monkeypatch.setattr(range_join, "ROWS_PER_PIVOT", 20)
    monkeypatch.setattr(
        range_join, "choose_pivots", lambda sample, *_: (sample[::16], 0)
    )
    monkeypatch.setattr(range_join, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(range_join, "STRIP_COSINES", 300)
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(700, dimensions))
    vectors[:200] = vectors[0] + 0.1 * rng.normal(size=(200, dimensions))
    vectors[200:260] = vectors[199]
    vectors = rng.permutation(vectors)
    labels = rng.choice([0, 0, 0, 1, 2], len(vectors))

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels == labels[:, None]
    )
    component_ids = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, component, component == n)
        for n, component in component_ids.items()
    ]

    vectors_df = create_small_dataframe(
        spark, list(zip(range(700), vectors.tolist(), labels.tolist())), VECTORS_SCHEMA
    )
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(vectors_df, min_cosine, within="label")
        )
        == expected
    )


def test_invalid_vectors_are_unmatched_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(n, 0, n, True) for n, *_ in rows]
    rows += [
        (None, [1.0, 0.0], 1),
        (30, [1e300, 0.0], 1),
        *[(31, [1e-300, 0.0], 1)] * 2,
    ]
    vectors_df = create_small_dataframe(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 id", "2 point", "3 n_links"
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(vectors_df, within="label")
    ) == [
        (None, 0, None, True),
        *expected_singletons,
        (30, 2, 30, True),
        *[(31, 2, 30, False)] * 2,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_small_dataframe(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("count", [50_000, 500_000])
@pytest.mark.parametrize(("dimensions", "block_rows"), [(64, 8192), (768, 2605)])
def test_pivot_partitioning_shuffles_no_more_than_block_partitioning(
    dimensions, block_rows, count
):
    rng = np.random.default_rng(1)
    baseline_replication = math.ceil(count / block_rows)
    isotropic_vectors = units(rng.normal(size=(count // 256, dimensions)))
    assert (
        choose_pivots(isotropic_vectors, count, 0.2, block_rows)[1]
        <= baseline_replication
    )
    low_rank_vectors = units(
        rng.normal(size=(len(isotropic_vectors), 8)) @ isotropic_vectors[:8]
    )
    pivots, replication = choose_pivots(low_rank_vectors, count, 0.2, block_rows)
    assert len(pivots) > 10 and replication < 5


def test_query_matches_only_pairs_above_cosine_threshold(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = units(rng.normal(size=(2400, 16)))
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    cosines = np.resize([0.98 + 1e-9, 0.98 - 1e-9], (len(vectors), 1))
    vectors = np.r_[
        vectors, 3 * (cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal)
    ]
    columns = {
        "vec_id": range(4800),
        "embedding": vectors.tolist(),
        "label": [1] * 4800,
    }
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    expected = run_sql(tmp_path, plain_sql("embedding_duplicates"))
    assert sum(expected["n_links"].to_pylist()) == 2400
    assert_same_table(embedding_duplicates(spark, str(tmp_path)), expected)


def test_cosine_threshold_is_inclusive_for_high_dimensional_vectors(spark):
    zeros = [0.0] * 100_000
    rows = [(1, [1.0, 0.0, 0.0, 0.0, *zeros], 1), (2, [1.0, 1.0, 1.0, 1.0, *zeros], 1)]
    duplicates_df = find_near_duplicate_vectors(
        create_small_dataframe(spark, rows, VECTORS_SCHEMA), 0.5
    )
    assert collect_sorted_rows(duplicates_df) == [(1, 1, 1, True), (2, 1, 1, False)]
