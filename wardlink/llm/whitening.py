"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

Fitting never forms the covariance matrix, because that would square the condition number and lose
the small variances that whitening amplifies most. Instead it uses tall-skinny QR (TSQR): each task
reduces its centred rows, block by block, to an upper triangular R factor. These are tree-reduced to
a single R factor, and `bidiagonal` computes its singular values and vectors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.batches import (
    to_list_array,
    to_matrix,
    flatten_lists,
    limit_arrow_batch_size,
)
from wardlink.llm.bidiagonal import truncated_svd
from wardlink.operators.groups import aggregate
from wardlink.sources.scratch import working_tables
from wardlink.sources.store import TableStore

# An R factor of this dimension takes 134 MB. Tasks, the driver and a broadcast hold a few matrices
# of that size.
MAX_DIMENSIONS = 4096

# Each merge combines about MERGE_NUMBERS matrix elements, but at least MERGE_FAN_IN R factors.
MERGE_NUMBERS = 1 << 20
MERGE_FAN_IN = 3

# Singular values below this fraction of the data's Frobenius norm are treated as rounding error.
_RANK_TOLERANCE = 1e-11

_TABLE = "whitening"


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A PCA whitening model fitted on `count` vectors.

    `directions` holds the principal components as unit columns, in descending order of
    `deviations`, their population standard deviations. `explained` is the explained variance ratio
    of each component. The mean is `origin` plus `offset`, stored separately because a single double
    is not precise enough when the vectors are tightly clustered far from zero. `triangle` is the R
    factor of the centred vectors, which allows incremental updates without rereading them.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    triangle: np.ndarray

    def covers(self, vector: Column) -> Column:
        """Return whether a vector matches the model's dimension and has only finite elements."""
        return _is_valid_vector(vector) & (F.size(vector) == len(self.origin))


def fit_whitening(
    rows: DataFrame, components: int | None = None, vector_column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model with the top `components` principal components (all by default).

    Vectors that are null, empty or contain a null or non-finite element are skipped. If dimensions
    differ, only the most frequent is fitted, with ties going to the largest. Duplicate rows are
    all counted. Components with equal variance form an arbitrary orthonormal basis of their
    subspace. Zero-variance components cannot be whitened and are dropped, so empty or constant
    input yields no components. Other columns are ignored. Raises `ValueError` if the dimension
    exceeds `MAX_DIMENSIONS`.
    """
    return _solve_whitening(*_compute_sufficient_stats(rows, vector_column), components)


def extend_whitening(
    model: WhiteningModel,
    rows: DataFrame,
    components: int | None = None,
    vector_column: str = "embedding",
) -> WhiteningModel:
    """Return the model incrementally updated with `rows`, without rereading earlier data.

    The result matches a full refit up to rounding, however few components the previous model kept.
    The components rotate, so previously whitened vectors must be recomputed. Vectors that fail
    `model.covers` are skipped, and empty input has no effect. An empty model is fitted from scratch.
    """
    if not model.count:
        return fit_whitening(rows, components, vector_column)
    vectors = rows.select(rows[vector_column].alias("vector"))
    new_r = _tree_reduce_qr(vectors.filter(model.covers(F.col("vector"))), model.origin)
    previous_r = np.pad(model.triangle, ((1, 0), (1, 0)))
    previous_r[0] = model.count**0.5 * np.append(1, model.offset)
    # The first column corresponds to the column of ones, so its squared norm is the row count.
    count = model.count + round(float(new_r[0, 0]) ** 2)
    return _solve_whitening(
        count,
        model.origin,
        _compute_r_factor([previous_r, new_r], len(new_r)),
        components,
    )


def with_whitened(
    rows: DataFrame, model: WhiteningModel, vector_column: str = "embedding"
) -> DataFrame:
    """Add or replace the `whitened` column: each vector's scaled projection onto the components.

    The value is null for vectors that fail `model.covers`. Rows are transformed independently, so
    duplicates are preserved and unseen rows can be whitened too. Empty input gives empty output.
    """
    limit_arrow_batch_size(rows.sparkSession)
    whitening_matrix = model.directions / model.deviations
    broadcast_params = rows.sparkSession.sparkContext.broadcast(
        (model.origin, model.offset, whitening_matrix)
    )

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        origin, offset, projection = broadcast_params.value
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix = vectors.flatten().to_numpy().reshape(is_valid.sum(), len(origin))
        whitened = _matrix_to_list_array((matrix - origin - offset) @ projection)
        return whitened.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    vector = rows[vector_column]
    return rows.withColumn("whitened", whiten(F.when(model.covers(vector), vector)))


def write_whitening(model: WhiteningModel, store: TableStore) -> None:
    """Save the model as a table with one row per dimension, overwriting any previous model.

    Vectors are only comparable if whitened by the same model, so it must round-trip bit for bit.
    """
    columns = {
        "place": np.arange(len(model.origin)),
        "origin": model.origin,
        "offset": model.offset,
        "directions": _matrix_to_list_array(model.directions),
        "triangle": _matrix_to_list_array(model.triangle),
    }
    component_stats = {
        "deviations": model.deviations.tolist(),
        "explained": model.explained.tolist(),
    }
    label = json.dumps({"count": model.count, **component_stats})
    store.replace(_TABLE, store.spark.createDataFrame(pa.table(columns)), label=label)


def read_whitening(store: TableStore) -> WhiteningModel:
    """Load the model most recently saved by `write_whitening`."""
    table = store.read(_TABLE).toArrow().sort_by("place")
    metadata = json.loads(store.label(_TABLE))
    origin, offset = (table[name].to_numpy() for name in ("origin", "offset"))
    deviations, explained = (
        np.array(metadata[name]) for name in ("deviations", "explained")
    )
    directions = flatten_lists(table["directions"])[0].reshape(
        len(origin), len(deviations)
    )
    r_factor = flatten_lists(table["triangle"])[0].reshape(len(origin), len(origin))
    return WhiteningModel(
        metadata["count"], origin, offset, directions, deviations, explained, r_factor
    )


def identity_error(rows: DataFrame, vector_column: str = "whitened") -> float:
    """Return the largest absolute element of (covariance - identity), or 0 without any vectors."""
    count, _, r_factor = _compute_sufficient_stats(rows, vector_column)
    centred_r = r_factor[1:, 1:]
    return float(
        np.abs(centred_r.T @ centred_r / count - np.eye(len(centred_r))).max(initial=0)
    )


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vector.isNotNull() & (F.size(vector) > 0) & all_finite


def _solve_whitening(
    count: int, origin: np.ndarray, triangle: np.ndarray, num_components: int | None
) -> WhiteningModel:
    offset = triangle[0, 1:] / triangle[0, 0]
    centred_r = triangle[1:, 1:]
    total_norm, centred_norm = (
        math.hypot(*block.ravel()) for block in (triangle[:, 1:], centred_r)
    )
    singular_values, directions = truncated_svd(
        centred_r, num_components, _RANK_TOLERANCE * total_norm
    )
    deviations = singular_values / count**0.5
    explained = (singular_values / centred_norm) ** 2
    return WhiteningModel(
        count, origin, offset, directions, deviations, explained, centred_r
    )


def _compute_sufficient_stats(
    rows: DataFrame, vector_column: str
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the vector count, approximate mean and R factor of the rows (1, vector - mean).

    The column of ones absorbs the error in the approximate mean: the first row of R holds that
    residual, and the remaining rows are the R factor of the exactly centred vectors.
    """
    vectors = rows.select(rows[vector_column].alias("vector")).filter(
        _is_valid_vector(F.col("vector"))
    )
    exploded = vectors.selectExpr(
        "size(vector) AS length", "posexplode(vector) AS (place, entry)"
    )
    means = aggregate(exploded, ["length", "place"], n="count(*)", mean="avg(entry)")
    mean_rows = means.orderBy(F.desc("n"), F.desc("length"), "place").take(
        MAX_DIMENSIONS
    )
    if not mean_rows:
        return 0, np.zeros(0), np.ones((1, 1))
    count = mean_rows[0]["n"]
    dim = mean_rows[0]["length"]
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSIONS} dimensions, and these have {dim}."
        )
    origin = np.array([row["mean"] for row in mean_rows[:dim]])
    return (
        count,
        origin,
        _tree_reduce_qr(vectors.filter(F.size("vector") == dim), origin),
    )


def _tree_reduce_qr(vectors: DataFrame, origin: np.ndarray) -> np.ndarray:
    """Compute the square R factor of the rows (1, `vector` - origin) by tree reduction."""
    limit_arrow_batch_size(vectors.sparkSession)
    width = len(origin) + 1

    def reduce_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            np.insert(block - origin, 0, 1, axis=1)
            for block in _iter_matrix_blocks(batches)
        )
        yield pa.record_batch(
            {"vector": _matrix_to_list_array(_compute_r_factor(blocks, width))}
        )

    def merge_r_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "vector": _matrix_to_list_array(
                    _compute_r_factor(_iter_matrix_blocks(batches), width)
                )
            }
        )

    schema = "vector array<double>"
    rows_per_merge = max(MERGE_NUMBERS // width, MERGE_FAN_IN * width)
    with working_tables(vectors.sparkSession) as stage:
        stacked = stage(vectors.mapInArrow(reduce_vectors, schema))
        while (num_partitions := math.ceil(stacked.count() / rows_per_merge)) > 1:
            stacked = stage(
                stacked.coalesce(num_partitions).mapInArrow(merge_r_factors, schema)
            )
        r_factor = _compute_r_factor(
            _iter_matrix_blocks(stacked.toArrow().to_batches()), width
        )
    return np.pad(r_factor, ((0, width - len(r_factor)), (0, 0)))


def _iter_matrix_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (to_matrix(batch["vector"]) for batch in batches if len(batch))


def _compute_r_factor(blocks: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Compute the R factor of the vertically stacked blocks without holding them all in memory."""
    buffer = [np.zeros((0, width))]
    for block in blocks:
        buffer.append(block)
        if sum(map(len, buffer)) >= 2 * width:
            buffer = [np.linalg.qr(np.vstack(buffer), mode="r")]
    return np.linalg.qr(np.vstack(buffer), mode="r")


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
