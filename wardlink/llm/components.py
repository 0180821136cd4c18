"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join
from wardlink.sources.scratch import working_tables, written_out

# A single task processes this many edges in about one second, using about 200 MB.
TASK_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with its `component`.

    The component id is the smallest reachable node. Each round contracts every node into the
    neighbour with the smallest hash, shrinking the graph by a constant factor regardless of its
    topology. The remaining graph is resolved in a single task only once its edge count is at most
    `TASK_EDGES`. Each round is materialized to shared storage. Edges with a null endpoint are
    ignored.
    """
    with working_tables(edges.sparkSession) as stage:
        edges = stage(edges.filter("a != b").select("a", "b"))
        hubs_by_round: list[DataFrame] = []
        while edges.count() > TASK_EDGES:
            hubs_by_round.append(stage(_choose_hubs(edges, seed=len(hubs_by_round))))
            edges = stage(_contract_edges(edges, hubs_by_round[-1]))
        labels = edges.coalesce(1).mapInArrow(
            _resolve_components, "node bigint, component bigint"
        )
        for hubs in reversed(hubs_by_round):
            joined = lookup_join(
                hubs, stage(labels).withColumnRenamed("node", "hub"), ["hub"]
            )
            labels = joined.selectExpr("node", "coalesce(component, hub) AS component")
        return written_out(
            _relabel_by_min_node(stage(labels)) if hubs_by_round else labels
        )


def local_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return component labels for an in-memory graph with nodes 0 to `count` - 1."""
    root = np.arange(count)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return root


def _choose_hubs(edges: DataFrame, seed: int) -> DataFrame:
    hub_sql = f"least({', '.join(f'(xxhash64({seed}, {n}) AS draw, {n} AS hub)' for n in 'ab')})"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{hub_sql} AS choice"
    )
    return aggregate(candidates, ["node"], hub="min_by(choice.hub, choice.draw)")


def _contract_edges(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = lookup_join(
            edges, hubs.toDF(endpoint, f"hub_{endpoint}"), [endpoint], "inner"
        )
    normalized = edges.selectExpr(
        "least(hub_a, hub_b) AS a", "greatest(hub_a, hub_b) AS b"
    )
    return normalized.filter("a != b").distinct()


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = aggregate(labels, ["component"], smallest="min(node)")
    return lookup_join(labels, min_nodes, ["component"]).selectExpr(
        "node", "smallest AS component"
    )


def _resolve_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        root = local_connected_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[root]})
