"""Validate every Parquet file of a table against the declared schema.

Spark reads a column that is absent from a file as null, which looks like missing data. If the
column has a default, Spark uses that instead, so sentinel defaults that never occur in a register
identify such files.
"""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wardlink.sources.schemas import SCHEMAS, SchemaMismatch, check_schema

# Reading up to this many local footers directly is faster than starting a Spark job.
FEW_FILES = 16

# These lie outside the range of any real column, so file statistics rule them out without a scan.
_SENTINELS = {
    "integer": "-2147483641",
    "long": "-9223372036854775801L",
    "double": "-1.79E308D",
    "string": "'\U0010ffff absent'",
}


def schema_with_sentinels(table: str) -> StructType:
    """Return the declared schema with sentinel defaults for columns missing from a file."""
    schema = StructType()
    for field in SCHEMAS[table]:
        schema.add(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": _get_sentinel(field)},
        )
    return schema


def missing_column_sql(table: str) -> str:
    """Return SQL that detects a missing column in rows read with `schema_with_sentinels`."""
    return " OR ".join(
        f"{field.name} = {_get_sentinel(field)}" for field in SCHEMAS[table]
    )


def check_files(
    spark: SparkSession, path: str, files: list[str], table: str
) -> list[StructField]:
    """Validate `files` under `path` and return their extra columns, or raise `SchemaMismatch`."""
    if len(files) <= FEW_FILES and all(
        _is_local_with_exact_schema(file, table) for file in files
    ):
        return []
    merged_schema = _read_merged_schema(spark, path, table)
    # Spark infers the types of partition columns unless they are declared.
    partition_fields = [
        field for field in SCHEMAS[table] if f"/{field.name}=" in files[0].lower()
    ]
    check_schema(table, StructType([*merged_schema, *partition_fields]))
    invalid_df = (
        spark.read.schema(schema_with_sentinels(table))
        .parquet(path)
        .where(missing_column_sql(table))
    )
    if file := invalid_df.selectExpr("min(_metadata.file_path)").first()[0]:
        check_schema(
            table,
            StructType([*spark.read.parquet(unquote(file)).schema, *partition_fields]),
            file,
        )
    fields = {field.name.lower(): field.dataType for field in merged_schema}
    return [
        StructField(*field)
        for field in fields.items()
        if field[0] not in SCHEMAS[table].names
    ]


def _get_sentinel(field: StructField) -> str:
    return _SENTINELS[field.dataType.typeName()]


def _read_merged_schema(spark: SparkSession, path: str, table: str) -> StructType:
    try:
        return spark.read.parquet(path, mergeSchema=True).schema
    except Py4JJavaError as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        raise SchemaMismatch(
            f"{table}: the files in {path} differ in a column's type"
        ) from exc


def _is_local_with_exact_schema(file: str, table: str) -> bool:
    return file.startswith("file:") and pq.read_schema(file) == to_arrow_schema(
        SCHEMAS[table]
    )
