"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep chunks small: intermediate arrays are many times larger than the input text.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `CHUNK_BYTES`, unless a size is already configured.

    Spark's default 64 MB batch is held in several off-heap copies. The setting is read at
    execution time, so it is left set on the session. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, CHUNK_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Needs a session, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of about `CHUNK_BYTES` that cover all texts without splitting any."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), CHUNK_BYTES
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous slices covering all items, each with a total size of about `target_size`."""
    _, chunk_starts = np.unique(start_offsets(sizes) // target_size, return_index=True)
    return (slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(sizes)]))


def to_record_batches(
    rows: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group (row, estimated size in bytes) pairs into record batches of about `CHUNK_BYTES`."""
    batch, batch_bytes = [], 0
    for row, row_bytes in rows:
        batch.append(row)
        batch_bytes += row_bytes
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, i.e. the exclusive prefix sum of `lengths`."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array of values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(
        lists
    ).to_numpy().astype(int)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack one or more equal-length lists as the rows of a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
