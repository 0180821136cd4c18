"""Read and write register tables as fixed-width text, the exchange format of legacy systems."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from wardlink.operators.groups import aggregate
from wardlink.sources.files import SharedFileSystem
from wardlink.sources.fixed_width_source import LAYOUT_FILE, FixedWidthSource, Layout
from wardlink.sources.schemas import SCHEMAS

_END_MARK = "|"


def read_fixed_width(
    spark: SparkSession,
    folder: str,
    table: str,
    where: str | None = None,
    **options: object,
) -> DataFrame:
    """Read one register table recursively from `folder`; see `fixed_width_source`.

    A truncated file, a missing field or a malformed value fails the job. Fields that are not in
    the table's schema are skipped. Simple predicates in `where` are pushed down to the reader.
    Passing `where` also enables filter pushdown for Python data sources on the session.
    """
    spark.dataSource.register(FixedWidthSource)
    reader = (
        spark.read.format(FixedWidthSource.name())
        .schema(SCHEMAS[table])
        .options(**options)
    )
    df = reader.load(
        SharedFileSystem(spark, folder).uri(folder), push_filters=where is not None
    )
    if where is None:
        return df
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    # Later filters must not reach the reader. A nondeterministic predicate blocks their pushdown.
    return df.filter(where).filter("spark_partition_id() >= 0")


def write_fixed_width(df: DataFrame, folder: str) -> None:
    """Write string and numeric columns to a new folder in a lossless fixed-width format.

    Values are never truncated. To keep one very long code list from widening every record, rows
    are partitioned by length, rounded up to a power of two, and each partition has its own field
    widths. The layout files are written last, so a partially written folder cannot be read.
    """
    aliases = {name: f"_{index}" for index, name in enumerate(df.columns)}
    encoded = df.selectExpr(
        *(
            f"nvl(string(`{name}`) || '{_END_MARK}', ' ') AS {alias}"
            for name, alias in aliases.items()
        )
    )
    length_sql = " + ".join(f"octet_length({alias})" for alias in aliases.values())
    encoded = encoded.selectExpr(
        "*", f"shiftleft(1L, int(ceil(log2({length_sql})))) AS up_to"
    )
    max_width_exprs = {
        alias: f"max(octet_length({alias}))" for alias in aliases.values()
    }
    layouts = {
        max_length: Layout(dict(zip(aliases, widths)), _END_MARK)
        for max_length, *widths in aggregate(
            encoded, ["up_to"], **max_width_exprs
        ).collect()
    }

    def pad_field_sql(name: str) -> str:
        width_entries = "".join(
            f", {max_length}L, {layout.widths[name]}"
            for max_length, layout in layouts.items()
        )
        return f"{aliases[name]}, space(map(0L, 0{width_entries})[up_to] - octet_length({aliases[name]}))"

    records = encoded.selectExpr(
        "up_to", f"concat({', '.join(map(pad_field_sql, aliases))})"
    )
    records.write.partitionBy("up_to").text(folder, compression="none")
    fs = SharedFileSystem(df.sparkSession, folder)
    for max_length, layout in layouts.items():
        fs.create(
            f"{folder}/up_to={max_length}/{LAYOUT_FILE}", json.dumps(asdict(layout))
        )
