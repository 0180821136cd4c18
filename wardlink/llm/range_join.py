"""Near-duplicate vector detection using an exact range join with pivot-based partitioning.

For unit vectors, a minimum cosine similarity is equivalent to a maximum Euclidean distance, the
radius. Each vector's home is the Voronoi cell of its nearest pivot. For two linked vectors in
different cells, define each one's excess distance as its distance to the other's pivot minus the
distance to its own. By the triangle inequality, the two excess distances sum to at most twice the
radius. It is therefore enough to replicate each vector to the cells within an excess distance of
one radius (its `visits`), after which the cells can be joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.batches import to_list_array, to_matrix, flatten_lists
from wardlink.llm.components import connected_components, local_connected_components
from wardlink.operators.groups import aggregate, union_all
from wardlink.operators.joins import lookup_join, lookup_join_counted
from wardlink.sources.scratch import Stage, working_tables, written_out

# Use at most one pivot per ROWS_PER_PIVOT vectors, up to MAX_PIVOT_ELEMENTS elements in total.
# Smaller cells have more boundaries, and shuffling a replica costs as much as a thousand cosines.
ROWS_PER_PIVOT = 1024
MAX_PIVOT_ELEMENTS = 2_000_000

# Each candidate pivot count is evaluated on up to PROBE_SAMPLE_SIZE non-pivot vectors of a space.
# The lowest replication factor is preferred, but up to ACCEPTABLE_REPLICATION_FACTOR the extra
# shuffle is worthwhile if it saves comparisons.
PROBE_SAMPLE_SIZE = 256
ACCEPTABLE_REPLICATION_FACTOR = 3

# Large cells are split into blocks of about BLOCK_ROWS vectors, or fewer if a block would exceed
# BLOCK_NUMBERS elements. Each task gets two blocks and computes their similarities in row chunks.
BLOCK_ROWS = 8192
BLOCK_NUMBERS = 2_000_000
STRIP_COSINES = 500_000

# Ensures that rounding errors can only add replicas, never drop them.
_DISTANCE_TOLERANCE = 1e-6

_VALID_ROW_CONDITION = """id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""


def find_near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = 0.98,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Return each row's integer id, `n_links`, `component_id` and `kept`.

    Rows are linked if their double-precision cosine similarity is at least `min_cosine` and they
    match on the `within` column, if given. `n_links` counts a row's direct links, `component_id`
    is the smallest id in its connected component, and `kept` is true if that is the row's own id.
    Links are counted within each task and never materialised, and identical vectors are
    deduplicated before comparison.

    A row has no links if its id or `within` value is null, or if its vector is null, empty, zero
    or has a null or non-finite element. A row with a null id is kept and has no component. Vectors
    of different lengths never link. Duplicate rows are all returned and link to each other, and
    rows with the same id share a component. Other columns are ignored. Empty input returns no rows.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"{min_cosine} is not a cosine.")
    rows = rows.select(
        rows[id_column].cast("long").alias("id"),
        rows[vector_column].alias("vector"),
        (rows[within] if within else F.lit(0)).alias("label"),
    )
    digest = "(xxhash64(1, label, vector) AS high, xxhash64(2, label, vector) AS low)"
    rows = rows.selectExpr(
        "id",
        "vector",
        "xxhash64(label, size(vector)) AS space",
        f"if({_VALID_ROW_CONDITION}, {digest}, NULL) AS point",
    )
    with working_tables(rows.sparkSession) as stage:
        points = stage(
            aggregate(
                rows.filter("point IS NOT NULL"),
                ["point", "space"],
                node="min(id)",
                copies="count(*)",
                vector="first(vector)",
            )
        )
        count, max_dim = points.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        radius = math.sqrt(2 - 2 * min_cosine)
        block_rows = min(BLOCK_ROWS, math.ceil(BLOCK_NUMBERS / max_dim))
        pivots = _select_pivots(
            points, count, MAX_PIVOT_ELEMENTS // max_dim, radius, block_rows
        )
        matches = stage(
            _replicate_to_tiles(
                stage(_placed(points, pivots, radius)), block_rows, stage
            )
            .groupBy("space", "cell", "tile")
            .applyInArrow(
                lambda tile: _join_tile(tile, min_cosine),
                "point struct<high bigint, low bigint>, links bigint, a bigint, b bigint",
            )
        )
        totals = points.join(
            aggregate(matches, ["point"], links="sum(links)"), "point", "left"
        )
        totals = totals.selectExpr(
            "point", "node", "coalesce(links, 0) + copies - 1 AS n_links"
        )
        link_counts = written_out(
            lookup_join(rows.select("id", "point"), totals, ["point"]).drop("point")
        )
        components = connected_components(
            union_all(
                [
                    matches.select("a", "b"),
                    link_counts.selectExpr("id AS a", "node AS b"),
                ]
            )
        )
    component = F.coalesce("component", "id")
    return link_counts.join(components.toDF("id", "component"), "id", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def choose_pivots(
    sample: np.ndarray, count: float, radius: float, block_rows: int
) -> tuple[np.ndarray, float]:
    """Return pivots and the estimated replication factor for `count` unit vectors, given a sample.

    Pivots prune well on low-dimensional or clustered data. On unclustered high-dimensional data
    every cell borders every other, so a single cell split into blocks is cheapest.
    """
    max_pivots = max(min(int(count / ROWS_PER_PIVOT), len(sample) // 2), 1)
    probes = sample[max_pivots:][:PROBE_SAMPLE_SIZE]
    candidates = []
    for n_cells in {max_pivots >> shift for shift in range(max_pivots.bit_length())}:
        avg_replicas = _assign_cells(probes, sample[:n_cells], radius)[1].sum() / max(
            len(probes), 1
        )
        cell_size = count / n_cells
        home_blocks, replica_blocks = (
            max(math.ceil(cell_size * n / block_rows), 1) for n in (1, avg_replicas)
        )
        replication = home_blocks + replica_blocks - 1 + avg_replicas * home_blocks
        candidates.append(
            (
                max(replication, ACCEPTABLE_REPLICATION_FACTOR),
                cell_size * (0.5 + avg_replicas),
                n_cells,
                replication,
            )
        )
    *_, n_cells, replication = min(candidates)
    return sample[:n_cells], replication


def _select_pivots(
    points: DataFrame, count: int, max_pivots: int, radius: float, block_rows: int
) -> dict[int, np.ndarray]:
    """Select pivots from a hash-based sample for each vector `space` that benefits from them."""
    sample_size = min(2 * max_pivots, 16 * (count // ROWS_PER_PIVOT))
    # Pre-filter by hash so the number of rows reaching the global limit stays close to that limit.
    candidates = points.filter(f"pmod(point.low, {max(count, 1)}) < {2 * sample_size}")
    sampled = (
        candidates.orderBy("point")
        .limit(sample_size)
        .select("space", "vector")
        .toArrow()
    )
    pivots_by_space = {}
    for space, indices in _group_by_space(sampled):
        vectors = _l2_normalise(sampled["vector"].take(indices))
        fraction = len(indices) / len(sampled)
        pivots_by_space[space], _ = choose_pivots(
            vectors, count * fraction, radius, block_rows
        )
    return {
        space: pivots for space, pivots in pivots_by_space.items() if len(pivots) > 1
    }


def _placed(
    points: DataFrame, pivots_by_space: dict[int, np.ndarray], radius: float
) -> DataFrame:
    """Add each point's `home` cell and `visits`, the other cells it is replicated to."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots_by_space)

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            has_pivots = np.isin(
                batch["space"].to_numpy(), list(broadcast_pivots.value)
            )
            single_cell = batch.filter(~has_pivots)
            batch = batch.filter(has_pivots)
            yield _with_cells(
                single_cell,
                np.zeros(len(single_cell), int),
                np.zeros((len(single_cell), 1), bool),
            )
            for space, indices in _group_by_space(batch):
                pivots = broadcast_pivots.value[space]
                for chunk in np.array_split(
                    indices, math.ceil(len(indices) * len(pivots) / MAX_PIVOT_ELEMENTS)
                ):
                    sub_batch = batch.take(chunk)
                    yield _with_cells(
                        sub_batch,
                        *_assign_cells(
                            _l2_normalise(sub_batch["vector"]), pivots, radius
                        ),
                    )

    output_template = points.selectExpr(
        "*", "bigint(NULL) AS home", "array(bigint(NULL)) AS visits"
    )
    return points.mapInArrow(add_cell_columns, output_template.schema)


def _assign_cells(
    vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest pivot index and a mask of the other cells to replicate it to."""
    cosines = vectors @ pivots.T
    home = cosines.argmax(axis=1)
    max_cosine = cosines.max(axis=1, keepdims=True)
    replica_mask = (
        _cosine_to_euclidean(cosines) - _cosine_to_euclidean(max_cosine)
        <= radius + _DISTANCE_TOLERANCE
    )
    # The segment between two linked vectors crosses their cell boundary, so one of them is within
    # half the radius of it. That vector passes both checks, so the other need not be replicated.
    replica_mask &= (
        max_cosine - cosines
        <= radius / 2 * _cosine_to_euclidean(pivots[home] @ pivots.T)
        + _DISTANCE_TOLERANCE
    )
    replica_mask[np.arange(len(home)), home] = False
    return home, replica_mask


def _with_cells(
    batch: pa.RecordBatch, home: np.ndarray, replica_mask: np.ndarray
) -> pa.RecordBatch:
    columns = [
        *batch.columns,
        home,
        to_list_array(np.nonzero(replica_mask)[1], replica_mask.sum(axis=1)),
    ]
    return pa.record_batch(columns, [*batch.schema.names, "home", "visits"])


def _replicate_to_tiles(
    assigned_points: DataFrame, block_rows: int, stage: Stage
) -> DataFrame:
    """Emit one row per point and `tile`, which pairs a cell's home block with any of its blocks.

    The last replica block is merged into the tiles that self-join a home block. A cell with one
    home block and one replica block is therefore a single tile, and its members are shuffled once.
    """
    members = assigned_points.selectExpr(
        "*", "explode(array_prepend(visits, home)) AS cell"
    )
    block_counts = aggregate(
        members,
        ["space", "cell"],
        resident=f"ceil(count_if(cell = home) / {block_rows})",
        visiting=f"greatest(ceil(count_if(cell != home) / {block_rows}), 1)",
    )
    block = "if(cell = home, pmod(point.high, resident), resident + pmod(point.high, visiting))"
    last_block = "resident + visiting - 1"
    return (
        lookup_join_counted(
            members,
            stage(block_counts.filter("resident > 0")),
            ["space", "cell"],
            "inner",
        )
        .selectExpr(
            "*",
            f"{block} AS block",
            f"explode(sequence(0, if(cell = home, {last_block}, resident) - 1)) AS other",
        )
        .selectExpr(
            *members.drop("visits").columns,
            "if(cell = home, filter(visits, visit -> visit < cell), array()) AS lower_visits",
            "block",
            f"array_sort(array(if(block = {last_block}, other, block), other)) AS tile",
        )
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each matched point's `links` count and an edge (`a`, `b`) to its local root node."""
    copies = tile["copies"].to_numpy()
    nodes = tile["node"]
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _iter_similar_pairs(tile, min_cosine):
        np.add.at(link_counts, np.r_[left, right], copies[np.r_[right, left]])
        roots = local_connected_components(len(tile), roots[left], roots[right])[roots]
    columns = {
        "point": tile["point"],
        "links": link_counts,
        "a": nodes,
        "b": nodes.take(roots),
    }
    return pa.table(columns).filter(link_counts > 0)


def _iter_similar_pairs(
    tile: pa.Table, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the similar pairs this tile counts, chunking its first block."""
    (left_block, right_block), block_ids = (
        tile["tile"][0].as_py(),
        tile["block"].to_numpy(),
    )
    left_rows = np.flatnonzero(block_ids == left_block)
    right_rows = np.flatnonzero(block_ids != left_block)
    if left_block == right_block:
        right_rows = np.r_[left_rows, right_rows]
    vectors = _l2_normalise(tile["vector"])
    home = tile["home"].to_numpy()
    right_vectors = vectors[right_rows]
    replica_cells, lengths = flatten_lists(tile["lower_visits"])
    replica_keys = replica_cells * len(tile) + np.repeat(np.arange(len(tile)), lengths)

    chunk_size = math.ceil(STRIP_COSINES / len(tile))
    for left_start in range(0, len(left_rows), chunk_size):
        right_start = left_start if left_block == right_block else 0
        is_similar = (
            vectors[left_rows[left_start : left_start + chunk_size]]
            @ right_vectors[right_start:].T
            >= min_cosine
        )
        row, column = np.divmod(np.flatnonzero(is_similar), is_similar.shape[1])
        left = left_rows[left_start + row]
        right = right_rows[right_start + column]
        # Points replicated to each other's cells match twice. Count only the lower-numbered cell.
        keep_mask = ~np.isin(home[right] * len(tile) + left, replica_keys)
        keep_mask &= (left_block != right_block) | (row < column)
        yield left[keep_mask], right[keep_mask]


def _group_by_space(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray]]:
    spaces = rows["space"].to_numpy()
    order = np.argsort(spaces, kind="stable")
    unique_spaces, group_starts = np.unique(spaces[order], return_index=True)
    return zip(unique_spaces.tolist(), np.split(order, group_starts[1:]))


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = to_matrix(vectors).astype(np.float64)
    # Scale first so that squaring extreme values does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
