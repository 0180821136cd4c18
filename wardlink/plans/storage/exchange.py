"""Export and import the linked registers as nested patient records in JSON Lines format.

    {"lopnr": 7, "par": [{"indatum": 16589, ...}], "dors": [],
     "sir_basdata": [{"vtfid_lopnr": 12, ..., "icd10_codes": ["I601"]}]}

Other systems format these documents differently. The import parses each line as a VARIANT, which
needs no schema, and extracts the fields declared in the register schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlink.operators.groups import aggregate, union_all
from wardlink.operators.joins import lookup_join_counted
from wardlink.operators.numbering import number_rows
from wardlink.operators.skew import estimate_task_count
from wardlink.session import session_settings
from wardlink.sources.registers import Source, read_register
from wardlink.sources.schemas import PATIENT_TABLES, SCHEMAS
from wardlink.sources.scratch import written_out
from wardlink.sources.store import TableStore

MAX_ROWS_PER_DOCUMENT = 1000

# Every entry repeats its field names, so uncompressed files are several times larger.
COMPRESSION = "gzip"

_TABLE = "patient_records"
_CODES_COLUMN = "icd10_codes"

# Allow more concurrent writers than `verdict` values so tasks skip sorting by the partition column.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

# Field names and types of the entries in each of a document's arrays.
_FIELDS = {
    table: {
        f.name: f.dataType.simpleString() for f in SCHEMAS[table] if f.name != "lopnr"
    }
    for table in PATIENT_TABLES
}
_FIELDS["sir_basdata"][_CODES_COLUMN] = "array<string>"


def patient_documents(
    spark: SparkSession,
    source: Source,
    max_rows: int = MAX_ROWS_PER_DOCUMENT,
    *,
    marked: bool = False,
) -> DataFrame:
    """Nest rows by `lopnr`, including null, into the sorted arrays `par`, `dors` and `sir_basdata`.

    Each stay includes its `icd10_codes`, with duplicates. Patients with more than `max_rows` rows
    are split across documents using a distributed sort. If `marked` is set, the `one_of_several`
    column flags these documents, and filtering on it avoids building the others.
    """
    tables = {table: read_register(spark, source, table) for table in PATIENT_TABLES}
    patient_keys = union_all(
        df.selectExpr("struct(lopnr) AS patient") for df in tables.values()
    )
    sizes = aggregate(patient_keys, ["patient"], size="count(*)")
    metrics = Observation()
    sizes = sizes.observe(
        metrics, F.sum("size").alias("rows"), F.max("size").alias("largest")
    )
    hot_keys = written_out(
        sizes.filter(f"size > {max_rows:d}").selectExpr("patient", "true AS large")
    )
    has_hot_keys = (metrics.get["largest"] or 0) > max_rows
    num_partitions = estimate_task_count(patient_keys, counted=metrics.get["rows"] or 0)

    stays = _with_codes(spark, source, tables["sir_basdata"])
    tables["sir_basdata"] = written_out(stays) if has_hot_keys else stays
    entries = union_all(
        df.selectExpr(
            "struct(lopnr) AS patient", f"struct({', '.join(_FIELDS[table])}) {table}"
        )
        for table, df in tables.items()
    )
    entries = lookup_join_counted(entries, hot_keys, ["patient"])
    parts = [
        entries.filter("large IS NULL").selectExpr(
            "patient", *PATIENT_TABLES, "0L AS number"
        )
    ]
    if has_hot_keys:
        # The sort scans its input twice, so materialise these rows first. Duplicate rows compress
        # into a few files; adding `origin` to the sort key still distributes them across tasks.
        sort_keys = ["patient", *PATIENT_TABLES]
        hot_rows = entries.filter("large").selectExpr(
            *sort_keys, "spark_partition_id() AS origin"
        )
        parts.append(
            number_rows(written_out(hot_rows), [*sort_keys, "origin"], "number")
        )
    arrays = {table: f"sort_array(collect_list({table}))" for table in PATIENT_TABLES}
    keys = [
        "patient.lopnr AS lopnr",
        f"if(number > 0, number div {max_rows:d}, NULL) AS part",
    ]
    # Repartition before aggregating: partially aggregated arrays shuffle more data than raw rows.
    keyed = union_all(parts).selectExpr(*keys, *PATIENT_TABLES)
    keyed = keyed.repartition(num_partitions, "lopnr", "part")
    split_flag = ["part IS NOT NULL AS one_of_several"] if marked else []
    return aggregate(keyed, ["lopnr", "part"], **arrays).selectExpr(
        "lopnr", *arrays, *split_flag
    )


def export_patient_records(
    spark: SparkSession, source: Source, path: str, compression: str = COMPRESSION
) -> None:
    """Write `patient_documents` to a new directory as JSON Lines, including null fields.

    `compression` is a Spark text compression codec or "none". The import supports both.
    """
    documents = patient_documents(spark, source)
    documents.write.json(path, compression=compression, ignoreNullFields=False)


def import_patient_records(
    spark: SparkSession, path: str, target: str | None = None
) -> DataFrame:
    """Load a directory of JSON Lines documents into `target` and return their flattened rows.

    Numeric strings, omitted null fields or empty arrays, and unknown fields are all accepted.
    A malformed document, or one with a type mismatch, yields no rows; it is quarantined with a
    reason (see `read_quarantined_documents`). Blank lines are skipped. Accepted and quarantined
    documents are stored in a single write, so they always belong to the same import.

    Each row includes its `source_table` and is null in the columns of the other two tables.
    """
    store = TableStore(spark, target)
    lines = spark.read.text(path).filter(r"value RLIKE r'\S'")
    documents = _parse_documents(
        lines.selectExpr("value AS document", "_metadata.file_path AS file")
    )
    with session_settings(spark, _CONCURRENT_WRITER_CONF):
        store.replace(_TABLE, documents, partition_by=["verdict"])
    accepted = store.read(_TABLE).filter("verdict = 'accepted'")
    return union_all(
        accepted.selectExpr(f"'{table}' AS source_table", "lopnr", f"inline({table})")
        for table in PATIENT_TABLES
    )


def read_quarantined_documents(spark: SparkSession, target: str) -> DataFrame:
    """Return the source `file`, raw `document` and rejection `reason` of quarantined documents."""
    quarantined = (
        TableStore(spark, target).read(_TABLE).filter("verdict = 'quarantined'")
    )
    return quarantined.select("file", "document", "reason")


def _with_codes(spark: SparkSession, source: Source, stays: DataFrame) -> DataFrame:
    """Add each stay's sorted ICD-10 codes, pre-aggregating duplicates to reduce shuffle size."""
    codes = read_register(spark, source, "sir_diagnoser")
    counts = aggregate(codes, ["vtfid_lopnr", "icd10"], copies="int(count(*))")
    arrays = aggregate(
        counts, ["vtfid_lopnr"], counts="sort_array(collect_list((icd10, copies)))"
    )
    codes_expr = (
        "flatten(transform(counts, code -> array_repeat(code.icd10, code.copies)))"
    )
    joined = stays.join(arrays, "vtfid_lopnr", "left")
    return joined.selectExpr(
        *stays.columns, f"coalesce({codes_expr}, array()) AS {_CODES_COLUMN}"
    )


def _parse_documents(lines: DataFrame) -> DataFrame:
    """Return each document's `verdict`, with typed arrays if valid, else its text and `reason`."""
    # The parser ignores trailing content. Wrapping in an array makes it an error or extra element.
    parsed = lines.selectExpr("*", "try_parse_json('[' || document || ']') AS line")
    # Extract as strings first: an integer cast rejects the string "1.5" but truncates a VARIANT.
    extracted = parsed.selectExpr(
        "*",
        "try_variant_get(line, '$[0].lopnr', 'string') AS lopnr",
        *(
            f"try_variant_get(line, '$[0].{t}', '{_string_schema_ddl(t)}') AS {t}"
            for t in PATIENT_TABLES
        ),
    )
    error_conditions = {
        "not one whole JSON value": f"line IS NULL OR {_is_present_expr('$[1]')}",
        "no list of rows": f"NOT ({' OR '.join(_is_present_expr(f'$[0].{t}') for t in PATIENT_TABLES)})",
        "lopnr is not bigint": _cast_fails_expr("lopnr", "bigint"),
    }
    for table, fields in _FIELDS.items():
        is_invalid = f"nvl(exists({table}, entry -> entry IS NULL), {_is_present_expr(f'$[0].{table}')})"
        error_conditions[f"{table} is not a list of rows"] = is_invalid
        for name, dtype in fields.items():
            if dtype != "string":
                cast_fails = f"exists({table}, entry -> {_cast_fails_expr(f'entry.{name}', dtype)})"
                error_conditions[f"{table}.{name} is not {dtype}"] = cast_fails
    branches = " ".join(
        f"WHEN {sql} THEN '{reason}'" for reason, sql in error_conditions.items()
    )
    return extracted.selectExpr("*", f"CASE {branches} END AS reason").selectExpr(
        "if(reason IS NULL, 'accepted', 'quarantined') AS verdict",
        "try_cast(lopnr AS bigint) AS lopnr",
        *(
            f"if(reason IS NULL, {_cast_fields_expr(table)}, NULL) AS {table}"
            for table in PATIENT_TABLES
        ),
        *(
            f"if(reason IS NULL, NULL, {name}) AS {name}"
            for name in ("file", "document")
        ),
        "reason",
    )


def _string_schema_ddl(table: str) -> str:
    fields = (
        f"{name} {'variant' if name == _CODES_COLUMN else 'string'}"
        for name in _FIELDS[table]
    )
    return f"array<struct<{', '.join(fields)}>>"


def _cast_fields_expr(table: str) -> str:
    casts = {
        name: f"try_cast(entry.{name} AS {dtype})"
        for name, dtype in _FIELDS[table].items()
    }
    if _CODES_COLUMN in casts:
        casts[_CODES_COLUMN] = f"coalesce({casts[_CODES_COLUMN]}, array())"
    fields = ", ".join(f"{sql} AS {name}" for name, sql in casts.items())
    return f"transform({table}, entry -> struct({fields}))"


def _is_present_expr(path: str) -> str:
    value = f"try_variant_get(line, '{path}')"
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def _cast_fails_expr(value: str, dtype: str) -> str:
    return f"(string({value}) IS NOT NULL AND try_cast({value} AS {dtype}) IS NULL)"
