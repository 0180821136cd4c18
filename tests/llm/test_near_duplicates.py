"""Test near-duplicate groups and connected components against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    reference_components,
    random_words,
)
from wardlink.llm import components, near_duplicates
from wardlink.llm.batches import to_matrix
from wardlink.llm.minhash import TensoredMinHash
from wardlink.session import create_small_dataframe


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force_duplicates(texts):
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2)
        if set_a and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
    ]
    component_ids = reference_components(range(len(texts)), edges)
    return [
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in range(len(texts))
    ]


def compute_signatures(texts):
    batch = pa.record_batch(
        {"node": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return pa.Table.from_batches(TensoredMinHash().describe([batch]))


def test_groups_match_brute_force_with_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1500)
    rng = random.Random(1)
    original = random_words(rng, 150)
    passage = random_words(rng, 60)
    long_doc = random_words(rng, 60_000)
    texts = [replace_random_words(rng, original, rng.randrange(12)) for _ in range(150)]
    texts += [passage + random_words(rng, rng.randrange(40)) for _ in range(80)]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 300),
        *(random_words(rng, 30) for _ in range(40)),
    ]
    # Add a transitive chain with disjoint endpoints, and pairs at and just below the Jaccard threshold.
    texts += [long_doc[start : start + 100] for start in range(0, 400, 10)]
    texts += [
        long_doc[1000:1104],
        long_doc[1000:1079],
        long_doc[2000:2104],
        long_doc[2000:2078],
    ]
    texts = [" ".join(text) for text in texts]
    texts += [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a\x1cb",
        "a\xa0b",
    ]
    rng.shuffle(texts)
    docs = create_small_dataframe(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    assert collect_sorted_rows(
        near_duplicates.near_duplicates(docs)
    ) == brute_force_duplicates(texts)


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark):
    rows = [
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (1, "A B"),
        (5, "c"),
        (5, "d"),
        (7, "d"),
    ]
    docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 node", "2 size", "3 kept"
    )
    assert collect_sorted_rows(
        near_duplicates.near_duplicates(docs), "doc_id", "component_id", "kept"
    ) == [
        (None, None, True),
        (1, 1, True),
        (3, 1, False),
        (3, 1, False),
        (5, 5, True),
        (5, 5, True),
        (7, 5, False),
    ]


def test_row_kept_for_duplicate_id_is_independent_of_input_order(spark):
    def deduplicate(rows):
        docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
            "*", "map(1, 2) row", "3 id"
        )
        deduplicated_df = near_duplicates.drop_near_duplicates(docs.coalesce(1))
        assert deduplicated_df.dtypes == docs.dtypes
        return collect_sorted_rows(deduplicated_df, "doc_id", "text")

    rows = [(None, "a"), (5, "a"), (5, "b"), (5, None), (7, "b")]
    result = deduplicate(rows)
    assert [doc_id for doc_id, _ in result] == [None, 5] and deduplicate(
        rows[::-1]
    ) == result


def test_blank_texts_have_no_shingles_or_lsh_keys():
    signatures = compute_signatures([None, "", " "])
    assert signatures["size"].to_pylist() == [0, 0, 0] and signatures[
        "halves"
    ].to_pylist() == [[], [], []]


@pytest.mark.parametrize("shared", [30, 50, 75])
def test_lsh_collision_rate_matches_theoretical_recall(shared):
    rng = random.Random(shared)
    texts = [random_words(rng, 104) for _ in range(3000)]
    full_signatures, prefix_signatures = (
        to_matrix(
            compute_signatures([" ".join(text[: size + 4]) for text in texts])["halves"]
        )
        for size in (100, shared)
    )
    expected = TensoredMinHash().recall(shared / 100)
    tolerance = 4 * np.sqrt(expected * (1 - expected) / len(texts))
    assert np.mean(
        (full_signatures == prefix_signatures).sum(axis=1) >= 2
    ) == pytest.approx(expected, abs=tolerance)


def test_connected_components_when_graph_exceeds_task_edge_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "TASK_EDGES", 150)
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(900, 1200)]
    edges += [(rng.randrange(-600, -1), rng.randrange(-600, -1)) for _ in range(300)]
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    edges_df = create_small_dataframe(
        spark, [*edges, (None, 5), (5000, 5000)], "a bigint, b bigint"
    )
    expected = reference_components(
        {node for edge in non_loop_edges for node in edge}, non_loop_edges
    )
    assert (
        collect_by_key(components.connected_components(edges_df), "node", "component")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.near_duplicates(
            create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )


def test_dense_cluster_of_short_texts_is_split_into_small_blocks(spark):
    nodes = spark.range(5000).selectExpr("id AS node", "3 AS size", "0L AS leader")
    cells = near_duplicates._assign_leader_cells(nodes).groupBy("cell")
    cell_sizes = collect_sorted_rows(
        cells.agg({"node": "min", "*": "count"}), "min(node)", "count(1)"
    )
    assert len(cell_sizes) == 20 and all(
        leader == 0 and size < 330 for leader, size in cell_sizes
    )
