"""Bootstrap the mean (Efron, 1979) of an integer column from its histogram.

Sampling n rows of a group with replacement is a multinomial draw over its histogram. That draw can
be split into two stages: first the number of rows from each value range, then the values within
each range. Ranges can therefore be resampled in parallel with no approximation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlink.functions.draws import random_sort_key
from wardlink.operators.groups import aggregate

VALUES_PER_RANGE = 4096


def bootstrap_means(
    df: DataFrame, group_column: str, value_column: str, *, resamples: int, seed: int
) -> DataFrame:
    """Return each group's `size`, the `mean` of `value_column` and the sorted `resampled_means`.

    The result, including floating-point rounding, depends only on the input rows and the seed.
    """
    histogram = aggregate(
        df, [group_column, f"bigint({value_column}) AS value"], n="count(*)"
    )
    ranges = aggregate(
        histogram,
        [group_column, f"floor(value / {VALUES_PER_RANGE}) AS range"],
        cells="sort_array(collect_list(array(value, n)))",
        size="sum(n)",
        total="sum(value * n)",
    )
    ordered_window = f"PARTITION BY {group_column} ORDER BY range"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    seeded_ranges = ranges.selectExpr(
        "*",
        f"row_number() OVER ({ordered_window}) - 1 AS place",
        f"collect_list(size) OVER ({unbounded_window}) AS sizes",
        f"shiftrightunsigned({random_sort_key(seed, group_column)}, 1) AS seed",
    ).repartition(
        df.sparkSession.sparkContext.defaultParallelism, group_column, "range"
    )

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = []
            for row in batch.to_pylist():
                sizes, (values, counts) = (
                    np.array(row["sizes"]),
                    np.array(row["cells"]).T,
                )
                # All ranges in a group share a seed, so their first-stage draws are identical.
                group_rng = np.random.default_rng(row["seed"])
                range_rng = np.random.default_rng([row["seed"], row["place"] + 1])
                draws = group_rng.multinomial(
                    sizes.sum(), sizes / sizes.sum(), resamples
                )
                totals.append(
                    range_rng.multinomial(draws[:, row["place"]], counts / counts.sum())
                    @ values
                )
            yield batch.select([group_column, "size", "total"]).append_column(
                "totals", pa.array(totals)
            )

    schema = seeded_ranges.selectExpr(
        group_column, "size", "total", "array(total) AS totals"
    ).schema.toNullable()
    resampled_totals = seeded_ranges.mapInArrow(resample, schema).selectExpr(
        "*", "posexplode(totals) AS (resample, drawn)"
    )
    means = aggregate(
        resampled_totals,
        [group_column, "resample"],
        size="sum(size)",
        mean="sum(total) / sum(size)",
        resampled="sum(drawn) / sum(size)",
    )
    return aggregate(
        means,
        [group_column, "size", "mean"],
        resampled_means="sort_array(collect_list(resampled))",
    )
