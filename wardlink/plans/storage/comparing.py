"""Row-level diffs between two full deliveries of a register."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlink.operators.differences import TableDiff, compare_tables
from wardlink.sources.registers import read_files

# Register rows are stored in arrival order, so they are roughly clustered by these dates.
_CLUSTERING_KEYS = {
    "par": "utdatum",
    "sir_basdata": "utskrtidpunkt div 86400",
    "dors": "dodsdat",
}


def compare_deliveries(
    spark: SparkSession, old_path: str, new_path: str, table: str = "par"
) -> TableDiff:
    """Return the rows added or removed between two Parquet directories, with total counts."""
    old_df, new_df = (read_files(spark, path, table) for path in (old_path, new_path))
    return compare_tables(old_df, new_df, _CLUSTERING_KEYS.get(table))


def delivery_differences(
    spark: SparkSession, old_path: str, new_path: str, table: str = "par"
) -> DataFrame:
    """Return each distinct row whose occurrence count differs between the old and new deliveries.

    The register has no row ID, so an update appears as one removed and one added row. `n_old` and
    `n_new` count occurrences, and `n_common_total` counts all rows common to both deliveries. The
    three totals are also logged, since identical deliveries produce an empty result.
    """
    diff = compare_deliveries(spark, old_path, new_path, table)
    logging.getLogger(__name__).info(
        "%s: %d rows added, %d removed, %d common.",
        table,
        diff.n_added,
        diff.n_removed,
        diff.n_common,
    )
    return diff.rows.selectExpr("*", f"{diff.n_common:d}L AS n_common_total")
