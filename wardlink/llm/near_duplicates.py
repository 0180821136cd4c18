"""Near-duplicate clustering using MinHash LSH with tensored banding, verified on full shingle sets.

No step enumerates all pairs in a bucket, so a cluster can cover any fraction of the corpus:

1. Deduplicate identical shingle sets into one node. Bucket keys are built from pairs of half keys.
   Half keys unique to one node are dropped first because they cannot produce a collision.
2. Assign each node a leader: the most representative node it shares a bucket with. Followers are
   verified in bounded blocks, with the leader replicated to each. This connects a dense cluster in
   linear time.
3. Resolve buckets that still span multiple components exactly. A node is pruned if too few of its
   shingles occur in other components, e.g. when it shares only one passage. The remaining nodes
   are compared block by block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.batches import limit_arrow_batch_size
from wardlink.llm.components import connected_components
from wardlink.llm.minhash import TensoredMinHash
from wardlink.operators.groups import aggregate, union_all
from wardlink.operators.joins import (
    fits_broadcast_threshold,
    lookup_join,
    lookup_join_counted,
)
from wardlink.sources.scratch import Stage, working_tables, written_out

# Approximate number of shingles per block. A task compares at most two blocks at a time.
BLOCK_SHINGLES = 1_000_000

# Approximate row limits per block. Followers only need to be compared with their leader, so their
# blocks are small. The remaining nodes are compared in block pairs, which favours large blocks.
FOLLOWER_ROWS = 256
BLOCK_ROWS = 8192

_SIGNATURE_COLUMN_TYPES = {
    "node": "bigint",
    "size": "bigint",
    "digest": "binary",
    "halves": "array<bigint>",
    "shingles": "array<bigint>",
}


def near_duplicates(
    docs: DataFrame,
    minhash: TensoredMinHash = TensoredMinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, `n_shingles`, `component_id` and `kept` flag for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. Text is lower-cased (A-Z only) and split on ASCII whitespace. A text shorter
    than one shingle uses all its words as a single shingle. Texts are never truncated, and shingles
    are represented as 64-bit hashes.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing;
    they are kept and have no component. Rows with the same id are all returned but treated as one
    document. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        docs[id_column].cast("long").alias("node"), docs[text_column].alias("text")
    )
    with working_tables(docs.sparkSession) as stage:
        signatures = stage(
            _compute_signatures(texts, minhash, "node", "size", "digest", "halves")
        )
        valid_rows = signatures.filter("size > 0 AND node IS NOT NULL")
        nodes = stage(
            aggregate(valid_rows, ["digest"], node="min(node)", halves="first(halves)")
        )
        exact_edges = lookup_join(
            valid_rows.selectExpr("digest", "node AS a"),
            nodes.selectExpr("digest", "node AS b"),
            ["digest"],
        )
        fuzzy_edges = _verified_edges(
            texts, _candidate_buckets(nodes, stage), minhash, stage
        )
        components = connected_components(
            union_all([exact_edges.drop("digest"), fuzzy_edges])
        )
        sizes = written_out(signatures.select("node", "size"))
    component = F.coalesce("component", "node")
    return sizes.join(components, "node", "left").select(
        F.col("node").alias(id_column),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: TensoredMinHash = TensoredMinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per near-duplicate cluster and all rows with a null id, preserving all columns.

    The row with the cluster's smallest id is kept. Ties are broken by a hash of the row's values,
    so the result is deterministic across reruns and task retries. All other rows avoid a shuffle
    as long as the set of excluded ids is small enough to broadcast.
    """
    clusters = near_duplicates(
        docs, minhash, id_column=id_column, text_column=text_column
    )
    ids = aggregate(
        clusters, [f"`{id_column}` AS id"], kept="bool_and(kept)", copies="count(*)"
    )
    duplicate_ids = written_out(
        ids.filter("id IS NOT NULL AND (NOT kept OR copies > 1)")
    )
    rows = docs.select(
        docs[id_column].cast("long").alias("id"), F.struct("*").alias("row")
    )
    deduped = lookup_join_counted(rows, duplicate_ids.select("id"), ["id"], "anti")
    tied_ids = duplicate_ids.filter("kept").select("id")
    if not tied_ids.isEmpty():
        tied_rows = lookup_join_counted(rows, tied_ids, ["id"], "semi")
        deduped = deduped.union(
            aggregate(tied_rows, ["id"], row="min_by(row, xxhash64(string(row)))")
        )
    return deduped.select("row.*")


def _compute_signatures(
    texts: DataFrame, minhash: TensoredMinHash, *columns: str
) -> DataFrame:
    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(
        lambda batches: (batch.select(columns) for batch in minhash.describe(batches)),
        ", ".join(f"{name} {_SIGNATURE_COLUMN_TYPES[name]}" for name in columns),
    )


def _candidate_buckets(nodes: DataFrame, stage: Stage) -> DataFrame:
    """Return each `node` of every multi-node `bucket`, with the most popular one as `best`."""
    half_keys = nodes.selectExpr("node", "explode(halves) AS half")
    shared_keys = stage(
        aggregate(half_keys, ["half"], holders="count(*)").filter("holders > 1")
    )
    keys_by_node = aggregate(
        lookup_join_counted(half_keys, shared_keys, ["half"], "inner"),
        ["node"],
        halves="sort_array(collect_list(half))",
        popularity="sum(holders)",
    )
    entries = stage(keys_by_node.filter("size(halves) > 1")).selectExpr(
        "node",
        "popularity",
        """explode(flatten(transform(halves, (half, place) ->
            transform(slice(halves, 1, place), other -> xxhash64(other, half))))) AS bucket""",
    )
    buckets = aggregate(
        entries, ["bucket"], best="max((popularity, node))", entries="count(*)"
    )
    buckets = stage(buckets.filter("entries > 1").drop("entries"))
    return stage(lookup_join(entries.drop("popularity"), buckets, ["bucket"], "inner"))


def _verified_edges(
    texts: DataFrame, buckets: DataFrame, minhash: TensoredMinHash, stage: Stage
) -> DataFrame:
    """Return edges (`a`, `b`) that put any two similar nodes sharing a bucket in one component."""
    leaders = stage(aggregate(buckets, ["node"], leader="max(best).node"))
    texts = lookup_join_counted(texts, leaders.select("node"), ["node"], "semi")
    shingle_sets = stage(
        _compute_signatures(
            texts.distinct(), minhash, "node", "size", "halves", "shingles"
        )
    )
    nodes = stage(shingle_sets.select("node", "size").join(leaders, "node"))

    def verify_cells(assignments: DataFrame) -> DataFrame:
        cells = _join_by_node(shingle_sets.drop("size"), stage(assignments)).groupBy(
            "cell"
        )
        return cells.applyInArrow(
            lambda cell: minhash.verify(cell), "a bigint, b bigint"
        )

    components = connected_components(verify_cells(_assign_leader_cells(nodes)))
    remaining = _assign_remaining_cells(
        buckets, nodes, shingle_sets, components, minhash.percent, stage
    )
    return union_all([components.toDF("a", "b"), verify_cells(remaining)])


def _join_by_node(rows: DataFrame, staged: DataFrame) -> DataFrame:
    """Join on `node`, broadcasting `staged` if it is small enough to avoid shuffling `rows`.

    The join key is never skewed in `rows`.
    """
    can_broadcast = fits_broadcast_threshold(staged, staged.count())
    return rows.join(F.broadcast(staged) if can_broadcast else staged, "node")


def _assign_blocks(nodes: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Add a `block` id that hash-partitions nodes with equal `keys` into blocks of bounded size."""
    block_count_expr = (
        f"ceil(greatest(sum(size) / {BLOCK_SHINGLES}, count(*) / {rows}))"
    )
    block_counts = aggregate(nodes, keys, parts=block_count_expr)
    block_expr = f"xxhash64({', '.join(keys)}, pmod(xxhash64(node), parts)) AS block"
    return lookup_join(nodes, block_counts, keys).selectExpr(*nodes.columns, block_expr)


def _assign_leader_cells(nodes: DataFrame) -> DataFrame:
    """Assign each `node` to its block's `cell` and replicate leaders to their followers' cells."""
    blocks = _assign_blocks(nodes, ["leader"], FOLLOWER_ROWS)
    assignments = blocks.selectExpr(
        "explode(array(node, leader)) AS node", "block AS cell"
    ).distinct()
    return assignments.selectExpr("*", "node AS component")


def _assign_remaining_cells(
    buckets: DataFrame,
    nodes: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    threshold_pct: int,
    stage: Stage,
) -> DataFrame:
    """Assign each `node` a comparison `cell` for every block that may still contain a new match."""
    nodes = lookup_join(
        nodes.join(components, "node", "left"),
        components.toDF("leader", "led"),
        ["leader"],
    )
    nodes = stage(
        nodes.selectExpr(
            "node",
            "size",
            "leader",
            "coalesce(component, node) AS component",
            "coalesce(component = led, false) AS with_leader",
        )
    )
    members = buckets.select("bucket", "node")
    bucket_flags = aggregate(
        _join_by_node(members, nodes),
        ["bucket"],
        mixed="min(component) < max(component)",
    )
    members = stage(
        lookup_join_counted(
            members, stage(bucket_flags.filter("mixed")), ["bucket"], "semi"
        )
    )
    candidates = stage(
        _with_max_match_size(
            stage(nodes.join(members, "node", "semi")),
            shingle_sets,
            threshold_pct,
            stage,
        )
    )
    # Few nodes are outside their leader's component, so grouping them keeps them in few blocks.
    blocks = _assign_blocks(candidates, ["leader", "with_leader"], BLOCK_ROWS)
    members = stage(members.join(blocks, "node"))
    block_stats = aggregate(
        members,
        ["bucket", "block AS other"],
        first_component="min(component)",
        last_component="max(component)",
        least_size="min(size)",
        most_reach="max(reach)",
    )
    comparisons = lookup_join(members, block_stats, ["bucket"], "inner").filter(
        """NOT (component = first_component AND component = last_component)
        AND least_size <= reach AND size <= most_reach"""
    )
    cell_expr = "xxhash64(least(block, other), greatest(block, other)) AS cell"
    return comparisons.selectExpr("node", "component", cell_expr).distinct()


def _with_max_match_size(
    nodes: DataFrame, shingle_sets: DataFrame, threshold_pct: int, stage: Stage
) -> DataFrame:
    """Keep nodes that could match another component and add `reach`, the maximum size of a match.

    The overlap of such a match can only contain shingles that occur in more than one component.
    """
    shingle_sets = stage(
        _join_by_node(
            shingle_sets.select("node", "shingles"), nodes.select("node", "component")
        )
    )
    shingles = shingle_sets.selectExpr(
        "node", "component", "explode(shingles) AS shingle"
    )
    shingle_flags = aggregate(
        shingles, ["shingle"], spread="min(component) < max(component)"
    )
    shared_shingles = lookup_join(
        shingles.drop("component"),
        stage(shingle_flags.filter("spread")),
        ["shingle"],
        "semi",
    )
    return (
        nodes.join(aggregate(shared_shingles, ["node"], overlap="count(*)"), "node")
        .filter(f"100 * overlap >= {threshold_pct} * size")
        .selectExpr(
            *nodes.columns,
            f"{100 + threshold_pct} * overlap div {threshold_pct} - size AS reach",
        )
    )
