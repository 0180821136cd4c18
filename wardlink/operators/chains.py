"""Resolve the root of each node in a parent-child hierarchy of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlink.operators.joins import lookup_join
from wardlink.sources.scratch import working_tables, written_out

# Each pass doubles the distance covered, so exceeding this limit implies a cycle.
MAX_PASSES = 48


def trace_to_roots(links: DataFrame) -> DataFrame:
    """Add `root` and `depth` to `links`, which has one row per `node` that has a `parent`.

    The root is the first ancestor without a parent, and the depth is the number of links to it.
    Uses pointer jumping, so the number of passes is logarithmic in the length of the longest
    chain. Each pass is materialised in the shared folder.
    """
    with working_tables(links.sparkSession) as stage:
        state = stage(links).selectExpr(
            "*", "parent AS root", "1L AS depth", "false AS _done"
        )
        for _ in range(MAX_PASSES):
            ancestors = state.selectExpr(
                "node AS root", "struct(root, depth, _done) AS _ahead"
            )
            updated = lookup_join(
                state.filter("NOT _done"), ancestors, ["root"]
            ).selectExpr(
                *links.columns,
                "coalesce(_ahead.root, root) AS root",
                "depth + coalesce(_ahead.depth, 0) AS depth",
                "coalesce(_ahead._done, true) AS _done",
            )
            state = stage(state.filter("_done").unionByName(updated))
            if state.filter("NOT _done").isEmpty():
                return written_out(state.drop("_done"))
    raise ValueError("The parent links contain a cycle.")
