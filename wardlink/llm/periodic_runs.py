"""Detect consecutively repeated word sequences, such as the output of a model stuck in a loop.

A run with period q is a span in which words recur q positions later. Any sufficiently long run must
contain a point on a grid whose spacing grows with q, so the grids for all periods total about
n log n points. One forward and one backward longest common extension query from each point find
the run's boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.batches import (
    arrow_schema,
    to_list_array,
    chunk_by_size,
    limit_arrow_batch_size,
    concat_ranges,
    start_offsets,
    text_chunks,
)
from wardlink.llm.extensions import CommonExtensionIndex
from wardlink.llm.words import split_words

# Approximate number of grid points that a task processes per batch.
GRID_POINTS = 1 << 18

_RESULT_SCHEMA = (
    "runs array<struct<start bigint, length bigint, period bigint>>, collapsed string"
)

_WORD_END_PATTERN = re.compile(r"(?<=\S)(?=\s)", re.ASCII)

_Grid = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class RunLimits:
    """Detection thresholds: a run must span at least `min_words` words and `min_repeats` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run has its period at least twice.")


def with_periodic_runs(
    docs: DataFrame,
    limits: RunLimits = RunLimits(),
    text_column: str = "text",
    *,
    keep_spacing: bool = False,
) -> DataFrame:
    """Add `runs` and `collapsed` columns, replacing any columns with those names.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal
    and has a `start`, `length` and smallest `period`, all measured in words. Runs may overlap or
    nest, and are sorted by start, then period. `collapsed` is the text with all words after each
    run's first period removed and the remaining words joined by single spaces.

    Each row is processed independently and in full, so there is no shuffle and duplicate rows are
    preserved. Null or blank texts have no runs and collapse to an empty string. Empty input
    produces empty output.

    Use `keep_spacing` for training data. It removes only the whitespace preceding each dropped
    word, preserving other line breaks and indentation. Texts without runs are then returned
    unchanged, including null or blank ones.
    """
    limit_arrow_batch_size(docs.sparkSession)
    result_type = pa.struct(arrow_schema(_RESULT_SCHEMA))

    @F.arrow_udf(_RESULT_SCHEMA)
    def detect(texts: pa.Array) -> pa.Array:
        parts = (
            _detect_runs(texts[chunk], limits, keep_spacing)
            for chunk in text_chunks(texts)
        )
        return pa.concat_arrays(
            [pa.array([], result_type), *(part.cast(result_type) for part in parts)]
        )

    result = detect(docs[text_column])
    return docs.withColumns({name: result[name] for name in result_type.names})


def _detect_runs(
    texts: pa.Array, limits: RunLimits, keep_spacing: bool
) -> pa.StructArray:
    """Detect and collapse runs using one shared index for all texts.

    A unique sentinel after each text prevents runs from crossing text boundaries.
    """
    vocabulary, word_ids, row_ids = split_words(texts)
    word_counts = np.bincount(row_ids, minlength=len(texts))
    offsets = start_offsets(word_counts + 1)
    positions = np.arange(len(word_ids)) + row_ids
    symbols = np.empty(len(word_ids) + len(texts), np.int32)
    symbols[positions], symbols[offsets + word_counts] = word_ids, len(
        vocabulary
    ) + np.arange(len(texts))

    start, length, period = _find_runs(
        symbols, _iter_grid_batches(offsets, word_counts, limits)
    )
    run_row_ids = np.searchsorted(offsets, start, "right") - 1
    runs = pa.StructArray.from_arrays(
        [start - offsets[run_row_ids], length, period], ["start", "length", "period"]
    )
    start_counts, end_counts = (
        np.bincount(start + shift, minlength=len(symbols)) for shift in (period, length)
    )
    kept = np.cumsum(start_counts - end_counts)[positions] == 0
    n_runs = np.bincount(run_row_ids, minlength=len(texts))
    if keep_spacing:
        collapsed = _remove_repeated_words(texts, n_runs > 0, kept, word_counts)
    else:
        words = to_list_array(
            vocabulary.take(word_ids[kept]),
            np.bincount(row_ids[kept], minlength=len(texts)),
        )
        collapsed = pc.binary_join(words, pa.scalar(" ", vocabulary.type))
    return pa.StructArray.from_arrays(
        [to_list_array(runs, n_runs), collapsed], ["runs", "collapsed"]
    )


def _remove_repeated_words(
    texts: pa.Array, has_runs: np.ndarray, kept: np.ndarray, word_counts: np.ndarray
) -> pa.Array:
    """Filter each text's words by the `kept` mask. Only texts flagged in `has_runs` are split."""
    collapsed = []
    offsets = start_offsets(word_counts)
    for row in np.flatnonzero(has_runs):
        # Trailing whitespace produces one extra segment after the last word.
        keep_mask = np.append(
            kept[offsets[row] : offsets[row] + word_counts[row]], True
        )
        collapsed.append(
            "".join(compress(_WORD_END_PATTERN.split(texts[row].as_py()), keep_mask))
        )
    return pc.replace_with_mask(texts, has_runs, pa.array(collapsed, texts.type))


def _iter_grid_batches(
    offsets: np.ndarray, word_counts: np.ndarray, limits: RunLimits
) -> _Grid:
    """Yield the position, period and spacing of the grid points of all texts in bounded batches.

    The spacing is the minimum number of positions in a run whose word recurs one period later.
    """
    max_periods = word_counts // limits.min_repeats
    periods = concat_ranges(np.ones_like(max_periods), max_periods)
    offsets, word_counts = np.repeat(offsets, max_periods), np.repeat(
        word_counts, max_periods
    )
    spacings = np.maximum(limits.min_words, limits.min_repeats * periods) - periods
    point_counts = (word_counts - periods) // spacings
    for batch in chunk_by_size(point_counts, GRID_POINTS):
        n_points = point_counts[batch]
        offset, period, spacing = (
            v[batch].repeat(n_points) for v in (offsets, periods, spacings)
        )
        yield offset + concat_ranges(
            np.ones_like(n_points), n_points
        ) * spacing - 1, period, spacing


def _find_runs(symbols: np.ndarray, grid: _Grid) -> np.ndarray:
    """Return starts, lengths and periods of runs that hit the grid, sorted by start and period."""
    forward_index = CommonExtensionIndex(symbols)
    backward_index = CommonExtensionIndex(symbols[::-1])
    run_batches = [np.empty((3, 0), np.int64)]
    for position, period, spacing in grid:
        matches = np.flatnonzero(symbols[position] == symbols[position + period])
        position = position[matches]
        period = period[matches]
        spacing = spacing[matches]
        right_len = forward_index.lengths(position, position + period)
        left_len = backward_index.lengths(
            len(symbols) - position, len(symbols) - position - period
        )
        # Emit each run only from its first grid point to avoid duplicates.
        emit_mask = (left_len + right_len >= spacing) & (left_len < spacing)
        run_batches.append(
            np.array([position - left_len, left_len + right_len + period, period])[
                :, emit_mask
            ]
        )
    runs = np.concatenate(run_batches, axis=1)
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    # Deduplicate, since multiples of a run's period yield the same span (Fine and Wilf, 1965).
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
