"""Read and write register tables as semicolon-delimited UTF-8 text with a header row.

An unquoted empty field is null and a quoted one is an empty string; the diagnosis rules distinguish
the two. Quotes inside a field are escaped by doubling, and a quoted field may span lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wardlink.sources.schemas import SCHEMAS

_CSV_OPTIONS = {
    "sep": ";",
    "encoding": "UTF-8",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder in a format that round-trips through `read_delimited`."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_delimited(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the files of one register table. A header mismatch or a malformed row fails the job.

    Multiline CSV files are not splittable, so deliver a large table as many files.
    """
    # Spark reads any field equal to `nullValue` as null, by default including a quoted empty one.
    # With a sentinel that never occurs in the data, only unquoted empty fields become null.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        SCHEMAS[table],
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
    )
