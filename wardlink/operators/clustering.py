"""K-means clustering with no empty clusters, including each row's distance to its centroid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.functions.vectors import constant, vector
from wardlink.operators.groups import aggregate

Point = Sequence[float]

# K-means has converged when no centre moves further than this, in standard deviations.
CONVERGENCE_TOLERANCE = 0.02
MAX_ITERATIONS = 1000

# Number of random initialisations; the model with the lowest training cost is kept.
NUM_INITIALISATIONS = 2

_POINTS_PER_TASK = 1_000_000


def standardise_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1. Constant columns become 0."""
    stats = rows.selectExpr(
        *(f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))" for c in columns)
    ).first()
    scaled = {
        column: F.expr(
            f"({column} - {constant(mean)}) / {constant(stddev)}"
            if has_variance
            else "0D"
        )
        for column, (mean, stddev, has_variance) in zip(columns, stats)
    }
    return rows.withColumns(scaled)


def assign_clusters(
    rows: DataFrame, columns: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Add a 1-based `cluster_no` and the `distance` to the cluster's centroid.

    `rows` is scanned repeatedly, so checkpoint it first. Produces `k` clusters unless there are
    fewer distinct points. An empty cluster is reseeded with the point furthest from all centres.
    """
    if rows.isEmpty():
        return rows.selectExpr(
            "*", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        )
    point_expr = vector(columns)
    centres = _fit_k_means(rows.selectExpr(f"{point_expr} AS point"), k, seed)
    while True:
        assigned = rows.selectExpr(
            "*", f"{_nearest_centre_expr(columns, centres)} AS nearest"
        )
        mean_expr = vector(f"avg({column})" for column in columns)
        means = dict(aggregate(assigned, ["nearest.number"], mean=mean_expr).collect())
        if len(means) < len(centres):
            centres = [centres[i] for i in sorted(means)]
            continue
        if len(centres) == k:
            break
        max_squared_distance, furthest_point = assigned.selectExpr(
            f"max(struct(nearest.gap, {point_expr}))"
        ).first()[0]
        if max_squared_distance == 0:
            break
        centres = [*centres, furthest_point]
    distances = vector(
        f"sqrt({_squared_distance_expr(columns, means[i])})" for i in sorted(means)
    )
    return assigned.selectExpr(
        *rows.columns,
        "nearest.number + 1 AS cluster_no",
        f"{distances}[nearest.number] AS distance",
    )


def _fit_k_means(points: DataFrame, k: int, seed: int) -> list[Point]:
    # Initial centres are sampled by position, so partition and sort by value for determinism.
    num_partitions = points.count() // _POINTS_PER_TASK + 1
    sorted_points = points.repartition(num_partitions, "point").sortWithinPartitions(
        "point"
    )
    features = sorted_points.select(array_to_vector("point").alias("features"))
    # Use random initialisation: the default favours outliers, which here are mostly placeholders.
    # Only the row solver handles duplicate initial centres.
    k_means = KMeans(
        k=k,
        initMode="random",
        solver="row",
        tol=CONVERGENCE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    models = [
        k_means.setSeed(seed + run).fit(features) for run in range(NUM_INITIALISATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(f"K-means did not settle in {MAX_ITERATIONS} iterations.")
    return best_model.clusterCenters()


def _nearest_centre_expr(columns: Sequence[str], centres: Sequence[Point]) -> str:
    candidates = (
        f"struct({_squared_distance_expr(columns, centre)} AS gap, {i} AS number)"
        for i, centre in enumerate(centres)
    )
    return f"array_min(array({', '.join(candidates)}))"


def _squared_distance_expr(columns: Sequence[str], centre: Point) -> str:
    return " + ".join(
        f"pow({column} - {constant(coord)}, 2)"
        for column, coord in zip(columns, centre)
    )
