"""Store the ICU register bucketed by stay, so one shuffle serves all later analyses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlink.session import run_concurrently
from wardlink.sources.buckets import BucketedStore
from wardlink.sources.registers import Source, read_register, with_tables
from wardlink.sources.schemas import STAY_DETAIL_TABLES

STAY_KEY = "vtfid_lopnr"
ICU_TABLES = ("sir_basdata", *STAY_DETAIL_TABLES)

# Per-stay aggregate expressions for each table.
_AGGREGATIONS_BY_TABLE = {
    "sir_basdata": {
        "is_registered": "max(1)",
        "lopnr": "max(lopnr)",
        "avdnamn": "max(avdnamn)",
    },
    "sir_saps3": {"saps3_score": "max(saps3_score)", "n_saps3": "count(*)"},
    "sir_sofa": {"n_sofa": "count(*)"},
    "sir_begransningar": {"n_limitations": "count(*)"},
    "sir_atgarder": {
        "n_procedures": "count(*)",
        "procedure_codes": "collect_set(kvakod)",
    },
    "sir_diagnoser": {
        "n_diagnoses": "count(*)",
        "diagnosis_codes": "collect_set(icd10)",
    },
}
_COUNT_COLUMNS = ("n_saps3", "n_sofa", "n_limitations", "n_procedures", "n_diagnoses")
_CODE_COLUMNS = ("procedure_codes", "diagnosis_codes")


def icu_stay_store(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the six ICU tables bucketed by stay, and return a summary of each stay.

    Tables that already exist under `target` are not reloaded, so an interrupted run resumes and a
    rerun reads only the store. Use `merge_stay_delivery` to ingest later deliveries. The tables are
    registered in `database` for SQL, and `with_stored_stays` makes them available to any job.

    The result has one row per stay id found in any table, with its row counts and distinct raw
    codes. `is_registered` is 0 if the stay appears only in detail tables.
    """
    store = BucketedStore(spark, target, STAY_KEY, buckets=buckets, database=database)

    def write_table(table: str) -> None:
        store.write(table, read_register(spark, source, table, further=True))

    run_concurrently(
        spark, write_table, [table for table in ICU_TABLES if not store.has(table)]
    )
    return store.per_key(_AGGREGATIONS_BY_TABLE).selectExpr(
        STAY_KEY,
        "coalesce(is_registered, 0) AS is_registered",
        "lopnr",
        "avdnamn",
        "saps3_score",
        *(f"coalesce({name}, 0) AS {name}" for name in _COUNT_COLUMNS),
        *(
            f"coalesce(sort_array({name}), array())::array<string> AS {name}"
            for name in _CODE_COLUMNS
        ),
    )


def merge_stay_delivery(
    spark: SparkSession,
    delivery: Source,
    target: str,
    delivery_name: str,
    database: str | None = None,
) -> None:
    """Upsert a delivery of new and changed stays into the store under `target`.

    The delivery must contain all six tables, with the complete current data for each of its stays.
    A previously open or miscoded stay is therefore replaced in full, while all other stays are
    retained without a shuffle. The merge is idempotent per `delivery_name`, so an interrupted run
    can resume. It is not atomic across tables: SQL queries can see a mix of old and new table
    versions mid-merge, whereas `with_stored_stays` always returns a consistent snapshot.
    """
    tables = {
        table: read_register(spark, delivery, table, further=True)
        for table in ICU_TABLES
    }
    BucketedStore(spark, target, STAY_KEY, database=database).merge(
        delivery_name, tables
    )


def with_stored_stays(
    spark: SparkSession,
    source: Source,
    target: str,
    database: str | None = None,
    *,
    delivery: str | None = None,
) -> Source:
    """Return `source` with its ICU tables read from the store under `target`.

    All six are read as of the same `delivery`, by default the latest one merged into all of them.
    A concurrent, interrupted or later merge therefore cannot expose a mix of old and new rows for
    a stay. Pass an earlier delivery, or `FIRST_LOAD`, to reproduce an analysis on that snapshot.

    Jobs read each bucket in a single task. If a faulty delivery has made one stay a hot key,
    aggregate with `BucketedStore.per_key`, which distributes that stay across tasks.
    """
    store = BucketedStore(spark, target, STAY_KEY, database=database)
    delivery = store.last_complete(ICU_TABLES) if delivery is None else delivery
    tables = {table: partial(store.read_after, table, delivery) for table in ICU_TABLES}
    return with_tables(spark, source, tables)
