"""Batch and streaming readers that load register tables with their declared schemas."""

from __future__ import annotations

from collections import UserDict
from collections.abc import Callable, Iterable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlink.sources.footers import (
    check_files,
    missing_column_sql,
    schema_with_sentinels,
)
from wardlink.sources.schemas import SCHEMAS, check_schema

Source = str | Mapping[str, DataFrame]
"""A directory with `<table>.parquet` for each table, or a mapping of table names to DataFrames."""

FILES_PER_BATCH = 1000


def read_register(
    spark: SparkSession, source: Source, table: str, *, further: bool = False
) -> DataFrame:
    """Read a table's declared columns and, with `further`, its extra ones under lowercase names.

    Raises `SchemaMismatch` if a declared column is missing or has a different type in any file.
    """
    if not isinstance(source, Mapping):
        return read_files(spark, f"{source}/{table}.parquet", table, further=further)
    df, declared = source[table], SCHEMAS[table].names
    check_schema(table, df.schema)
    extra_cols = [
        name for name in map(str.lower, df.columns) if further and name not in declared
    ]
    return df.select(*declared, *extra_cols)


def read_files(
    spark: SparkSession, path: str, table: str, *, further: bool = False
) -> DataFrame:
    """Read a table like `read_register`, but from Parquet files at an arbitrary path."""
    df = spark.read.schema(SCHEMAS[table]).parquet(path)
    extra_fields = check_files(spark, path, df.inputFiles(), table)
    if further and extra_fields:
        return spark.read.schema(StructType([*SCHEMAS[table], *extra_fields])).parquet(
            path
        )
    return df


def read_registers(
    spark: SparkSession, source: Source, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables into a dict by name, which can be modified and used as any job's source."""
    return {table: read_register(spark, source, table) for table in tables}


def with_tables(
    spark: SparkSession, source: Source, tables: Mapping[str, Callable[[], DataFrame]]
) -> Source:
    """Return the source with `tables` added or overridden. Each is loaded once, on first access."""
    if isinstance(source, Mapping):
        loaders = {table: partial(source.__getitem__, table) for table in source}
    else:
        loaders = {
            t: partial(read_register, spark, source, t, further=True) for t in SCHEMAS
        }
    return _LazyTables(
        {table: cache(loader) for table, loader in {**loaders, **tables}.items()}
    )


def has_result(source: Source, name: str) -> bool:
    """Return whether the source includes the named precomputed result besides its registers."""
    return isinstance(source, Mapping) and name in source


class _LazyTables(UserDict):
    def __getitem__(self, table: str) -> DataFrame:
        return self.data[table]()


def read_hospitals(spark: SparkSession, source: Source) -> DataFrame:
    """Read hospitals with a broadcast hint. Unique five-digit codes cap them at 100,000 rows."""
    return F.broadcast(read_register(spark, source, "hospitals"))


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast `df` to a table's schema, e.g. when a source database stores codes as numbers."""
    columns = [
        df[field.name].cast(field.dataType).alias(field.name)
        for field in SCHEMAS[table]
    ]
    return df.select(*columns)


def stream_register(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream `table` from the Parquet files that arrive in `input_dir`.

    If `files_per_batch` is None, a micro-batch includes all available files. A file that is missing
    a declared column fails the query before its batch is committed.
    """
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    df = (
        spark.readStream.schema(schema_with_sentinels(table))
        .options(**options)
        .parquet(input_dir)
    )
    error_sql = f"raise_error('{table}: a declared column is missing in ' || _metadata.file_path)"
    return cast_to_schema(
        df.filter(f"if({missing_column_sql(table)}, {error_sql}, true)"), table
    )
