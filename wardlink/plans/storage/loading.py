"""Ingest register deliveries: convert text files, validate tables and quarantine invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.dates import parse_compact_date, date_of, year_of
from wardlink.operators.groups import aggregate, stack_expr, union_all
from wardlink.operators.joins import lookup_join
from wardlink.operators.skew import has_hot_key, repeat_rows
from wardlink.session import run_concurrently
from wardlink.sources.delimited import read_delimited
from wardlink.sources.fixed_width import read_fixed_width
from wardlink.sources.registers import Source, read_files, read_register
from wardlink.sources.schemas import (
    PATIENT_TABLES,
    REGISTER_TABLES,
    SCHEMAS,
    SchemaMismatch,
)
from wardlink.sources.store import TableStore

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

_INVALID_DATE_CONDITIONS = {
    "par": "indatum IS NULL OR utdatum < indatum",
    "dors": f"{parse_compact_date('dodsdat')} IS NULL",
    "sir_basdata": "coalesce(inskrtidpunkt, 0) <= 0 OR utskrtidpunkt < inskrtidpunkt",
}

# Tables where identical rows are redelivered duplicates rather than separate observations. Each
# maps to a few columns that are cheap to read and nearly unique, used to detect hot keys.
_DEDUP_KEYS = {
    "par": ["lopnr", "indatum"],
    "dors": ["lopnr"],
    "sir_saps3": ["vtfid_lopnr"],
}


def ingest_admission_files(
    spark: SparkSession,
    path: str,
    target: str | None = None,
    *,
    fixed_width: bool = False,
) -> DataFrame:
    """Load delimited or fixed-width files into the typed "admissions" table, partitioned by year.

    All values and rows are preserved. Returns the stored rows, including the derived columns
    `admission_date`, `discharge_date` and `admission_year`.
    """
    reader = read_fixed_width if fixed_width else read_delimited
    admissions = reader(spark, path, "par").selectExpr(
        "*",
        f"{date_of('indatum')} AS admission_date",
        f"{date_of('utdatum')} AS discharge_date",
        f"{year_of('indatum')} AS admission_year",
    )
    # Rebalance by year to produce evenly sized files and split skewed partitions.
    rebalanced = admissions.hint("rebalance", "admission_year")
    store = TableStore(spark, target)
    store.replace("admissions", rebalanced, partition_by=["admission_year"])
    return store.read("admissions")


def load_admission_delivery(store: TableStore, path: str, label: str) -> list[str]:
    """Append a Parquet delivery to the stored "par" table and return the names of new columns.

    Columns are matched by name, ignoring order and case. Undeclared columns keep their types
    and are null for deliveries without them. A missing declared column, or a type that differs
    from the declared or stored schema, raises `SchemaMismatch` before anything is written. The
    load is idempotent: a delivery whose `label` has already been loaded is skipped.
    """
    loaded_labels = store.labels("par")
    if label in loaded_labels:
        return []
    df = read_files(store.spark, path, "par", further=True)
    existing = store.read("par") if loaded_labels else df.select(*SCHEMAS["par"].names)
    if conflicts := [
        c for c, dtype in df.dtypes if dict(existing.dtypes).get(c, dtype) != dtype
    ]:
        raise SchemaMismatch(f"par: {label} changes the type of {', '.join(conflicts)}")
    store.append("par", union_all([existing.limit(0), df]), label=label)
    return [column for column in df.columns if column not in existing.columns]


def registry_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Validate the eight register tables, store them under `target`, and count the stored rows.

    A missing column or type mismatch in any file fails the load before anything is written.
    Undeclared columns are kept. Each row gets the first status that applies: 'missing_key',
    'bad_date', 'orphan' (references an unknown stay), 'repeat' (a duplicate row), otherwise
    'accepted'. A table's accepted and quarantined rows are partitions of a single write, so a rerun
    replaces both together.
    """
    raw_tables = run_concurrently(
        spark,
        lambda table: read_register(spark, source, table, further=True),
        REGISTER_TABLES,
    )
    store = TableStore(spark, target)

    def load_table(table: str) -> DataFrame:
        df = with_validation_status(
            table, raw_tables[table], raw_tables["sir_basdata"]
        ).selectExpr("*", f"if(status = '{ACCEPTED}', status, '{QUARANTINE}') AS zone")
        store.replace(table, df, partition_by=["zone", "status"])
        return store.read(table).selectExpr(f"'{table}' AS table_name", "status")

    statuses = run_concurrently(spark, load_table, REGISTER_TABLES)
    return aggregate(
        union_all(statuses.values()), ["table_name", "status"], n_rows="count(*)"
    )


def with_validation_status(table: str, df: DataFrame, stays: DataFrame) -> DataFrame:
    """Add a validation `status` to each register row. `stays` provides the known stay IDs."""
    if table not in _DEDUP_KEYS:
        return _apply_validation_rules(table, df, stays)
    deduped = _apply_validation_rules(
        table, aggregate(df, df.columns, copies="count(*)"), stays
    )
    original = ("status", "1L")
    duplicates = (f"if(status = '{ACCEPTED}', 'repeat', status)", "copies - 1")
    counts = deduped.selectExpr(
        *df.columns, stack_expr([original, duplicates], "status", "copies")
    )
    return repeat_rows(counts, "copies", spread=has_hot_key(df, _DEDUP_KEYS[table]))


def _apply_validation_rules(table: str, df: DataFrame, stays: DataFrame) -> DataFrame:
    if table in PATIENT_TABLES:
        key = "lopnr"
        is_invalid = _INVALID_DATE_CONDITIONS[table]
        reason = "bad_date"
    else:
        key = "vtfid_lopnr"
        is_invalid = "is_known IS NULL"
        reason = "orphan"
        df = lookup_join(
            df, stays.selectExpr(key, "true AS is_known").distinct(), [key]
        )
    status = f"CASE WHEN {key} IS NULL THEN 'missing_key' WHEN {is_invalid} THEN '{reason}' END"
    return df.selectExpr("*", f"coalesce({status}, '{ACCEPTED}') AS status").drop(
        "is_known"
    )


def read_accepted_registers(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Return the accepted rows of a completed load by table name, for use as a job's source."""
    store = TableStore(spark, target)
    return {
        table: store.read(table)
        .filter(F.col("zone") == ACCEPTED)
        .drop("zone", "status")
        for table in REGISTER_TABLES
    }


def read_quarantined_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Return a table's quarantined rows from a completed load, with their `status`."""
    return (
        TableStore(spark, target)
        .read(table)
        .filter(F.col("zone") == QUARANTINE)
        .drop("zone")
    )
