"""Declared schemas of the register tables.

`lopnr` is the patient ID and `vtfid_lopnr` is the ICU stay ID.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    # Hospital admissions. Dates are days since 1970-01-01; diagnos and op are packed code lists.
    "par": _build_schema(
        lopnr=BIGINT,
        indatum=INT,
        utdatum=INT,
        sjukhus=TEXT,
        alder=INT,
        mvo=TEXT,
        diagnos=TEXT,
        op=TEXT,
        kon=TEXT,
    ),
    # Deaths: underlying cause, and the date as YYYYMMDD.
    "dors": _build_schema(lopnr=BIGINT, ulorsak=TEXT, dodsdat=TEXT),
    # ICU stays, one row per stay. Times are seconds since 1970-01-01 UTC.
    "sir_basdata": _build_schema(
        vtfid_lopnr=BIGINT,
        lopnr=BIGINT,
        inskrtidpunkt=BIGINT,
        utskrtidpunkt=BIGINT,
        avdnamn=TEXT,
        sjukhustyp=TEXT,
        vardtidminuter=INT,
        lengd=DOUBLE,
        ankivavikt=DOUBLE,
    ),
    # Severity at ICU admission. Multiple rows for the same stay are duplicates.
    "sir_saps3": _build_schema(
        vtfid_lopnr=BIGINT,
        saps3_gcs=INT,
        saps3_gcs_motorik=INT,
        saps3_rls85=INT,
        saps3_ventilator=TEXT,
        saps3_pao2=DOUBLE,
        saps3_fio2=DOUBLE,
        saps3_systbtmin=INT,
        saps3_hjartfrekvmax=INT,
        saps3_score=INT,
        saps3_phmin=DOUBLE,
        saps3_kroppstempmax=DOUBLE,
    ),
    # Daily assessments of consciousness and noradrenaline dose.
    "sir_sofa": _build_schema(
        vtfid_lopnr=BIGINT,
        rls85=INT,
        gcs_motorik=INT,
        gcs_ogon=INT,
        gcs_verbal=INT,
        noradrenalin=TEXT,
    ),
    # Treatment limitation orders.
    "sir_begransningar": _build_schema(vtfid_lopnr=BIGINT),
    # ICU procedures and diagnoses, one code per row.
    "sir_atgarder": _build_schema(vtfid_lopnr=BIGINT, kvakod=TEXT),
    "sir_diagnoser": _build_schema(vtfid_lopnr=BIGINT, icd10=TEXT),
    # Lookup tables, which do not grow with the registers.
    "hospitals": _build_schema(sjukhus=TEXT, center_name=TEXT, care_region=TEXT),
    "code_lists": _build_schema(list_name=TEXT, code_prefix=TEXT, points=INT),
}

PATIENT_TABLES = ("par", "dors", "sir_basdata")
STAY_DETAIL_TABLES = (
    "sir_saps3",
    "sir_sofa",
    "sir_begransningar",
    "sir_atgarder",
    "sir_diagnoser",
)
REGISTER_TABLES = (*PATIENT_TABLES, *STAY_DETAIL_TABLES)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input table or has a different type."""


def check_schema(
    table: str, actual_schema: StructType, file: str | None = None
) -> None:
    """Raise `SchemaMismatch` unless `actual_schema` has the columns and types declared for `table`.

    Names are compared case-insensitively, as in Spark. Extra columns are allowed.
    """
    types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in types:
            errors.append(f"{field.name} is missing")
        elif types[field.name] != field.dataType:
            actual = types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch(
            f"{table}: {'; '.join(errors)}" + (f" in {file}" if file else "")
        )
