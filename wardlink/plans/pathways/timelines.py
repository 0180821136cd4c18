"""Chronological event timelines per patient, built from all three registers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.codes import split_codes
from wardlink.functions.dates import utc_day
from wardlink.operators.groups import aggregate, stack_expr, union_all
from wardlink.operators.skew import estimate_task_count, ways_to_split
from wardlink.plans.cohort.deaths import first_deaths
from wardlink.sources.registers import Source, read_registers
from wardlink.sources.schemas import PATIENT_TABLES
from wardlink.sources.store import TableStore

# Sort order for events on the same day.
EVENT_KINDS = (
    "admission",
    "icu_start",
    "diagnosis",
    "procedure",
    "icu_end",
    "discharge",
    "death",
)

_EVENT_KIND_CODES = {kind: str(index) for index, kind in enumerate(EVENT_KINDS)}
_CODE_TABLES = ("sir_diagnoser", "sir_atgarder")


def patient_timelines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return each patient's distinct events, numbered by day, kind and detail.

    `detail` is the hospital, the unit or one normalised code. `gap_days` is the number of days
    since the previous event. Events without a patient ID or a day are dropped.

    Admissions and stays are shuffled by patient before their codes are exploded, and are expanded
    into events in the task that numbers and writes them. Only hot patient keys are also partitioned
    by day, so that no single task sorts all of their events.
    """
    tables = read_registers(spark, source, (*PATIENT_TABLES, *_CODE_TABLES))
    patients = union_all(
        tables[table].select("lopnr") for table in PATIENT_TABLES
    ).dropna()
    n_partitions = estimate_task_count(patients)
    spells = _build_spells(tables).filter("lopnr IS NOT NULL")
    event_dfs = []
    if n_splits_expr := ways_to_split(patients, ["lopnr"], n_partitions):
        event_dfs.append(
            _number_events_by_day(
                _spells_to_events(spells.filter(f"{n_splits_expr} > 1"))
            )
        )
        spells = spells.filter(f"{n_splits_expr} <= 1")
    event_dfs.append(
        _number_events_by_patient(
            _spells_to_events(spells.repartition(n_partitions, "lopnr"))
        )
    )
    kind_expr = f"array{EVENT_KINDS}[kind] AS event_kind"
    columns = ("lopnr", "event_no", "event_day", kind_expr, "detail", "gap_days")
    store = TableStore(spark, target)
    store.replace("patient_timelines", union_all(event_dfs).selectExpr(*columns))
    return store.read("patient_timelines")


def _build_spells(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per admission, stay and first death, with the `kind` of its start event."""
    start_day, end_day = (
        f"if({time_col} > 0, try_cast({utc_day(time_col)} AS int), NULL)"
        for time_col in ("inskrtidpunkt", "utskrtidpunkt")
    )
    admissions = tables["par"].selectExpr(
        "lopnr",
        f"{_EVENT_KIND_CODES['admission']} AS kind",
        "indatum AS first_day",
        "utdatum AS last_day",
        "sjukhus AS site",
        "diagnos AS diagnoses",
        "op AS procedures",
    )
    stay_codes = aggregate(
        union_all(tables[table] for table in _CODE_TABLES),
        ["vtfid_lopnr"],
        diagnoses="concat_ws(' ', collect_set(icd10))",
        procedures="concat_ws(' ', collect_set(kvakod))",
    )
    stays = tables["sir_basdata"].join(stay_codes.hint("merge"), "vtfid_lopnr", "left")
    stays = stays.selectExpr(
        "lopnr",
        f"{_EVENT_KIND_CODES['icu_start']} AS kind",
        f"{start_day} AS first_day",
        f"{end_day} AS last_day",
        "avdnamn AS site",
        "diagnoses",
        "procedures",
    )
    deaths = first_deaths(tables["dors"]).selectExpr(
        "lopnr", f"{_EVENT_KIND_CODES['death']} AS kind", "int(death_day) AS first_day"
    )
    return union_all([admissions, stays, deaths])


def _spells_to_events(spells: DataFrame) -> DataFrame:
    """Explode `spells` into dated events. The result may contain duplicates."""
    end_kind = f"if(kind = {_EVENT_KIND_CODES['admission']}, {_EVENT_KIND_CODES['discharge']}, {_EVENT_KIND_CODES['icu_end']})"
    events = [
        ("first_day", "kind", "array(site)"),
        ("first_day", _EVENT_KIND_CODES["diagnosis"], split_codes("diagnoses")),
        ("first_day", _EVENT_KIND_CODES["procedure"], split_codes("procedures")),
        ("last_day", end_kind, "array(site)"),
    ]
    return (
        spells.selectExpr("lopnr", stack_expr(events, "event_day", "kind", "details"))
        .filter("event_day IS NOT NULL")
        .selectExpr("lopnr", "event_day", "kind", "explode(details) AS detail")
    )


def _number_events_by_patient(events: DataFrame) -> DataFrame:
    """Deduplicate and number events in one sort per patient, keeping the first occurrence."""
    window = "OVER (PARTITION BY lopnr ORDER BY event_day, kind, detail)"
    numbered = events.selectExpr(
        "*",
        f"bigint(dense_rank() {window}) AS event_no",
        f"try_subtract(event_day, lag(event_day) {window}) AS gap_days",
        f"rank() {window} = row_number() {window} AS is_first",
    )
    return numbered.filter("is_first").drop("is_first")


def _number_events_by_day(events: DataFrame) -> DataFrame:
    """Number events like `_number_events_by_patient`, but sort within each patient and day.

    Cumulative daily event counts provide the offset for each day's row numbers.
    """
    events = events.distinct()
    day_keys = ["lopnr", "event_day"]
    window = "OVER (PARTITION BY lopnr ORDER BY event_day)"
    row_number = "row_number() OVER (PARTITION BY lopnr, event_day ORDER BY kind, detail) AS place"
    day_offsets = aggregate(events, day_keys, n="count(*)").selectExpr(
        *day_keys,
        f"sum(n) {window} - n AS earlier",
        f"try_subtract(event_day, lag(event_day) {window}) AS gap",
    )
    numbered = events.selectExpr("*", row_number).join(day_offsets, day_keys)
    return numbered.selectExpr(
        *events.columns,
        "earlier + place AS event_no",
        "if(place = 1, gap, 0) AS gap_days",
    )
