"""Resample a corpus to meet token targets using entropy balancing.

Among the sampling rates that meet the targets, the solution with minimum KL divergence from
sampling every token once gives each document the rate exp(sum of its groups' Lagrange multipliers),
capped at the maximum number of copies. The multipliers minimise a convex dual. Spark aggregates its
gradient and Hessian for each Newton step, and the rates are then rounded to integer copy counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join
from wardlink.session import create_small_dataframe
from wardlink.sources.scratch import Stage, working_tables, written_out

# Target token counts by column and value, e.g. {"source": {"web": 5e9}, "lang": {...}}.
Targets = Mapping[str, Mapping[Hashable, float]]

# Maximum number of targets, or target combinations across columns, that a Newton step solves for.
MAX_GROUPS = 1_000_000

MAX_STEPS = 100

# Rounding inspects individual documents in only one hash bucket (`lot`) per cell. A bucket holds
# about this many documents, or the square root of the cell's document count if that is larger.
LOT_ROWS = 1024

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Mixture:
    """A sampling plan with one rule per cell (a stratum of documents with equal group values)."""

    rules: DataFrame
    columns: tuple[str, ...]
    id_column: str
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add `rate` and `copies` to the planned rows, replacing any columns with those names."""
        return self._decided(docs, docs.drop("rate", "copies")).select(
            "row.*", "rate", "copies"
        )

    def mixed(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each planned row, with a 1-based `copy` column."""
        sampled = self._decided(docs, docs.drop("copy")).filter("copies > 0")
        return sampled.selectExpr("row.*", "explode(sequence(1, copies)) AS copy")

    def _decided(self, docs: DataFrame, kept: DataFrame) -> DataFrame:
        keys = _cell_and_draw(docs, self.columns, self.id_column, self.seed)
        rows = docs.select(F.struct(kept["*"]).alias("row"), *keys)
        return lookup_join(rows, self.rules, ["cell"]).selectExpr(
            "row",
            "rate",
            "whole + if(draw < cut OR array_contains(picks, draw), 1, 0) AS copies",
        )


def plan_mixture(
    docs: DataFrame,
    targets: Targets,
    *,
    max_copies: int = 2,
    id_column: str = "doc_id",
    size_column: str = "size",
    seed: int = 0,
) -> Mixture:
    """Compute a sampling plan that brings every group close to its token target.

    Each document gets floor(rate) copies, and possibly one more based on a hash of its id. Each
    cell (documents with equal group values) misses its token allocation by at most half the size of
    one of its documents. The result is independent of row order and partitioning. Raises
    `ValueError` if the targets conflict or require more than `max_copies` copies.

    Null is treated as a regular group, and groups without a target are unconstrained. A null size
    counts as 0. Rows in a cell with the same id, or with null ids, are sampled together. Other
    columns are ignored, and empty input produces an empty mixture.
    """
    if not targets or math.prod(map(len, targets.values())) > MAX_GROUPS:
        raise ValueError(
            f"Needs a column with targets, and at most {MAX_GROUPS} combinations."
        )
    columns = tuple(targets)
    size = F.coalesce(docs[size_column].cast("long"), F.lit(0)).alias("size")
    with working_tables(docs.sparkSession) as stage:
        rows = stage(docs.select(size, *_cell_and_draw(docs, columns, id_column, seed)))
        cells = aggregate(rows, ["cell"], tokens="sum(size)", documents="count(*)")
        cells = _with_rates(cells, targets, max_copies, stage).selectExpr(
            "*",
            f"int(rate * {1 + 2 * _TOLERANCE}D) AS whole",
            f"ceil(documents / greatest({LOT_ROWS}, sqrt(documents))) AS lots",
        )
        rules = cells.join(_extra_copies(rows, cells, stage), "cell", "left")
        rules = written_out(rules.select("cell", "rate", "whole", "cut", "picks"))
    return Mixture(rules, columns, id_column, seed)


def group_sizes(
    docs: DataFrame, column: str, size_column: str = "size"
) -> dict[Hashable, int]:
    """Return the token count per column value. Raises `ValueError` above `MAX_GROUPS` values."""
    totals = docs.groupBy(column).agg(F.coalesce(F.sum(size_column), F.lit(0)))
    sizes = dict(totals.limit(MAX_GROUPS + 1).collect())
    if len(sizes) > MAX_GROUPS:
        raise ValueError(
            f"{column} has more than {MAX_GROUPS} values; mix by a coarser column."
        )
    return sizes


def capped_targets(
    sizes: Mapping[Hashable, int],
    weights: Mapping[Hashable, float],
    total: float,
    max_copies: int,
) -> dict[Hashable, float]:
    """Allocate `total` tokens by weight, redistributing any excess over a group's capacity."""
    targets = dict.fromkeys(sizes, 0.0)
    active_groups = [group for group in sizes if weights[group] > 0]
    remaining_weight = sum(weights[group] for group in active_groups)
    for group in sorted(
        active_groups, key=lambda group: (sizes[group] / weights[group], repr(group))
    ):
        targets[group] = min(
            total * weights[group] / remaining_weight, float(max_copies * sizes[group])
        )
        total -= targets[group]
        remaining_weight -= weights[group]
    return targets


def _cell_and_draw(
    docs: DataFrame, columns: tuple[str, ...], id_column: str, seed: int
) -> tuple[Column, Column]:
    cell = F.struct(*(docs[name].alias(f"group{i}") for i, name in enumerate(columns)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_column]), 11) / 2**53
    return cell.alias("cell"), draw.alias("draw")


def _with_rates(
    cells: DataFrame, targets: Targets, max_copies: int, stage: Stage
) -> DataFrame:
    """Add each cell's sampling `rate` by solving the dual with Newton's method."""
    cells, target_tokens = _with_constraints(cells, targets)
    cells = stage(cells)
    # Groups with a zero target start, and stay, at a multiplier that makes their rate exactly zero.
    multipliers = np.where(target_tokens > 0, 0.0, -1e6)
    for _ in range(MAX_STEPS):
        multipliers_col = F.from_json(
            F.lit(json.dumps(multipliers.tolist())), "array<double>"
        )
        log_rate = F.aggregate(
            "constraints", F.lit(0.0), lambda total, i: total + multipliers_col[i]
        )
        cell_rates = cells.withColumn(
            "rate", F.least(F.exp(log_rate), F.lit(float(max_copies)))
        )
        sums = aggregate(
            cell_rates.selectExpr(
                "*", "explode(constraints) AS one", "explode(constraints) AS other"
            ),
            ["one", "other"],
            taken="sum(rate * tokens)",
            curvature=f"sum(if(rate < {max_copies}, rate * tokens, 0))",
        ).toArrow()
        row_idx, col_idx, sampled_tokens, hessian = (
            column.to_numpy() for column in sums.columns
        )
        gradient = (
            np.bincount(
                row_idx, sampled_tokens * (row_idx == col_idx), len(target_tokens)
            )
            - target_tokens
        )
        if np.all(np.abs(gradient) <= _TOLERANCE * target_tokens):
            return cell_rates
        # Gradient-based damping limits early step sizes and vanishes near the solution.
        damping = np.abs(gradient) + _TOLERANCE * (target_tokens + 1)
        multipliers -= _solve_conjugate_gradient(
            row_idx, col_idx, hessian, damping, gradient
        )
    raise ValueError(f"The targets cannot all be met with at most {max_copies} copies.")


def _with_constraints(
    cells: DataFrame, targets: Targets
) -> tuple[DataFrame, np.ndarray]:
    """Index the targets and add `constraints`, the indices of those that apply to each cell."""
    target_tokens: list[float] = []
    cells = cells.selectExpr("*", "CAST(array() AS array<int>) AS constraints")
    for field, column_targets in zip(cells.schema["cell"].dataType, targets.values()):
        indexed_values = [
            (value, len(target_tokens) + i) for i, value in enumerate(column_targets)
        ]
        target_tokens += column_targets.values()
        schema = f"value {field.dataType.simpleString()}, number int"
        lookup = F.broadcast(
            create_small_dataframe(cells.sparkSession, indexed_values, schema)
        )
        cells = cells.join(lookup, F.expr(f"cell.{field.name} <=> value"), "left")
        constraints = F.array_compact(F.array_append("constraints", F.col("number")))
        cells = cells.withColumn("constraints", constraints).drop("value", "number")
    return cells, np.array(target_tokens, float)


def _solve_conjugate_gradient(
    one: np.ndarray,
    other: np.ndarray,
    entries: np.ndarray,
    damping: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Solve (A + diag(`damping`)) x = `right` with preconditioned conjugate gradients.

    A is symmetric and in COO format: row indices `one`, column indices `other`, values `entries`.
    """
    diagonal = np.bincount(one, entries * (one == other), len(right)) + damping
    solution = np.zeros(len(right))
    residual = right
    direction = right / diagonal
    error = initial_error = residual @ direction
    for _ in range(2 * len(right)):
        matvec = (
            np.bincount(one, entries * direction[other], len(right))
            + damping * direction
        )
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, previous_error = residual @ (residual / diagonal), error
        if error <= 1e-16 * initial_error:
            break
        direction = residual / diagonal + error / previous_error * direction
    return solution


def _extra_copies(rows: DataFrame, cells: DataFrame, stage: Stage) -> DataFrame:
    """Select the draws in each `cell` that get an extra copy: those below `cut` or in `picks`.

    Documents are selected in draw order until the token budget from the fractional part of the rate
    is exhausted. Running totals over buckets of adjacent draws locate the bucket where that
    happens, so no task has to sort an entire cell.
    """
    cells = cells.selectExpr("cell", "lots", "(rate - whole) * tokens AS room").filter(
        "room > 0"
    )
    rows = lookup_join(rows, stage(cells), ["cell"], "inner")
    rows = rows.selectExpr("*", "floor(draw * lots) AS lot")
    preceding_tokens = "sum(tokens) OVER (PARTITION BY cell ORDER BY lot) - tokens"
    buckets = aggregate(rows, ["cell", "room", "lot"], tokens="sum(size)")
    eligible = buckets.selectExpr(
        "cell", "lot", f"room - ({preceding_tokens}) AS room"
    ).filter("room >= 0")
    boundary_buckets = stage(
        aggregate(eligible, ["cell"], lot="max(lot)", room="min(room)")
    )
    boundary_rows = rows.drop("room").join(boundary_buckets, ["cell", "lot"])
    return (
        aggregate(boundary_rows, ["cell", "room", "draw"], size="sum(size)")
        .groupBy("cell")
        .applyInArrow(
            _greedy_fill,
            f"cell {dict(rows.dtypes)['cell']}, cut double, picks array<double>",
        )
    )


def _greedy_fill(lot: pa.Table) -> pa.Table:
    """Fill the budget greedily, then add the smallest skipped document if it reduces the error."""
    lot = lot.sort_by("draw")
    draws = lot["draw"].to_numpy()
    sizes = lot["size"].to_numpy()
    budget = lot["room"][0].as_py()
    selected = np.zeros(len(lot), bool)
    for i, size in enumerate(sizes.tolist()):
        if size <= budget:
            selected[i] = True
            budget -= size
    smallest_idx = np.where(selected, np.inf, sizes).argmin()
    selected[smallest_idx] |= sizes[smallest_idx] < 2 * budget
    cutoff = draws[~selected].min(initial=np.nextafter(draws[-1], 1))
    extra_draws = pa.array([draws[selected & (draws > cutoff)]], pa.list_(pa.float64()))
    return pa.table({"cell": lot["cell"][:1], "cut": [cutoff], "picks": extra_draws})
