"""Synthetic register rows for tests. All patients, hospitals and records are fictitious."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardlink.sources.schemas import SCHEMAS

HOUR, DAY = 3600, 86400

# 2015-06-03, a Wednesday, in days since the Unix epoch.
WEDNESDAY = 16589

HOT_KEY_PATIENT = 9_999_999_999


def make_admission(lopnr=1, day=0, diagnos="S061", **overrides):
    """Build an eligible study-hospital admission dated `day` days after `WEDNESDAY`."""
    defaults = {"sjukhus": "11001", "alder": 50, "mvo": "331", "op": "", "kon": "1"}
    dates = {"indatum": WEDNESDAY + day, "utdatum": WEDNESDAY + day + 3}
    return {"lopnr": lopnr, "diagnos": diagnos, **dates, **defaults, **overrides}


def make_stay(vtfid_lopnr, lopnr=1, hours=(13, 40), **overrides):
    """Build a study-unit stay, with `hours` as (start, end) offsets from 00:00 on `WEDNESDAY`."""
    start, end = (None if h is None else WEDNESDAY * DAY + int(h * HOUR) for h in hours)
    timestamps = {"inskrtidpunkt": start, "utskrtidpunkt": end}
    return {
        "vtfid_lopnr": vtfid_lopnr,
        "lopnr": lopnr,
        "avdnamn": "S-NIVA",
        **timestamps,
        **overrides,
    }


def make_death(lopnr=1, day=0, ulorsak="C719"):
    """Build a death record dated `day` days after `WEDNESDAY`."""
    date = datetime.date(1970, 1, 1) + datetime.timedelta(WEDNESDAY + day)
    return {"lopnr": lopnr, "ulorsak": ulorsak, "dodsdat": f"{date:%Y%m%d}"}


def write_table(path, table, rows):
    """Write dict rows to a single Parquet file. Missing columns are null."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_registers(folder, **tables):
    """Write every register table to `folder` and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.pop(table, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


_DIAGNOSES = """
    I601 I608 I671 I610 S061 S020 S021 S028 S029 S071 S040 S120 S130 S140 I631 I636 G009 A390 G061
    G039 G089 I676 O225 O873 G040 G051 B004 B020 A841 G409 G419 Q282 I620 G919 D430 C719 C793 D330
    E112 E119 I109 I489 J449 i601 s06.5 I60.1 ı601 ſ061 XS06 I6 C
""".split()
_PROCEDURES = (
    "AAC00 AAL00 aal00 XAAC00Y AAD05 AAD10 AAF00 DG021 AA.C00 GAA10 ÅAB1 ZXA00".split()
)
_ICU_DIAGNOSES = """
    J960 j809 I460 I490 I491 I472 I219 R570 I710 I441 I442 I443 I269 I319 I420 I509 I49.0 ı460
    I601 S061 G409 E119 I610,S066
""".split()
_ICU_PROCEDURES = """
    DG021 DG023 dg021 GAA10 TGA35 TGA30 UGC12 SQ351 SS199 DF025 DF027 DF028 FPE96 TFE00 DG0210
    XS007 XS008 XS009 AF034 AF035 AF036
""".split()
_SEPARATORS = [" ", " ", " ", " ", ",", ";", "\n", "\r\n", "\u00a0", "", '" "']
_MALFORMED_DATES = [
    None,
    "",
    "2015",
    "20150400",
    "20151301",
    "20150631",
    "2015-06-03",
    " 20150603",
    "20150715x",
]


def generate_dense_registers(seed):
    """Generate random rows from few patients, days and codes, so ties and edge cases are common."""
    rng = random.Random(seed)
    admissions = [_random_admission(rng) for _ in range(900)]
    stays = [
        _random_stay(rng, 20_000_000_000 + 3 * n) for n in rng.sample(range(600), 600)
    ]
    assessments = [
        _random_assessment(rng, row["vtfid_lopnr"]) for row in rng.sample(stays, 480)
    ]

    def sample_stay_id():
        return rng.choice(
            [
                stays[0]["vtfid_lopnr"],
                5,
                *(rng.choice(stays)["vtfid_lopnr"] for _ in range(8)),
            ]
        )

    def generate_code_rows(column, values):
        return [
            {"vtfid_lopnr": sample_stay_id(), column: rng.choice([None, "", *values])}
            for _ in range(900)
        ]

    return {
        "par": _with_duplicates(rng, admissions),
        "dors": _with_duplicates(rng, [_random_death(rng) for _ in range(70)]),
        "sir_basdata": stays,
        "sir_saps3": _with_duplicates(rng, [*assessments, _random_assessment(rng, 5)]),
        "sir_sofa": _with_duplicates(
            rng, [_random_daily_scores(rng, sample_stay_id()) for _ in range(900)]
        ),
        "sir_begransningar": [
            {"vtfid_lopnr": _maybe_null(rng, sample_stay_id())} for _ in range(150)
        ],
        "sir_atgarder": generate_code_rows("kvakod", [" DG021", *_ICU_PROCEDURES]),
        "sir_diagnoser": generate_code_rows("icd10", [" J960", *_ICU_DIAGNOSES]),
        "hospitals": [
            {"sjukhus": "11001", "center_name": "North Centre", "care_region": "North"},
            {"sjukhus": "11003", "center_name": "North Centre", "care_region": "North"},
            {"sjukhus": "51001", "center_name": "West Centre", "care_region": "West"},
            {"sjukhus": "10001", "center_name": None, "care_region": "North"},
            {"sjukhus": "30001", "center_name": None, "care_region": "West"},
        ],
        "code_lists": [
            {"list_name": name, "code_prefix": prefix, "points": points}
            for name, prefix, points in [
                ("cancer", "C", 2),
                ("cancer", "C79", 5),
                ("diabetes", "E11", 3),
                ("diabetes", "E112", 1),
                ("Kidney", "E112", 2),
                ("stroke", "I6", 1),
            ]
        ],
    }


def _maybe_null(rng, value, null_rate=0.04):
    return None if rng.random() < null_rate else value


def _with_nulls(rng, null_rate, **values):
    return {name: _maybe_null(rng, value, null_rate) for name, value in values.items()}


def _with_duplicates(rng, rows):
    all_rows = [*rows, *rng.choices(rows, k=len(rows) // 8), *[rows[0]] * 15]
    return rng.sample(all_rows, len(all_rows))


def _random_patient(rng):
    return HOT_KEY_PATIENT if rng.random() < 1 / 3 else rng.randrange(-2, 90)


def _random_day(rng):
    return rng.choice([WEDNESDAY] * 6 + [14610, WEDNESDAY - 1825, 20080]) + rng.randint(
        -45, 45
    )


def _random_code_list(rng, codes, lengths):
    return rng.choice(["", "", "", "", "", "", " "]) + rng.choice(_SEPARATORS).join(
        rng.choices(codes, k=rng.choice(lengths))
    )


def _random_admission(rng):
    day = _random_day(rng)
    return _with_nulls(
        rng,
        0.04,
        lopnr=_random_patient(rng),
        indatum=day,
        utdatum=day + rng.choice([-2, 0, 0, 0, 1, 1, 1, 2, 3, 5, 9, 70]),
        sjukhus=rng.choice(
            ["11001"] * 6
            + ["11003"] * 3
            + ["51001", "10001", "30001", " 11001", "X7", ""]
        ),
        alder=rng.choice([-1, 17, 18, 49, 50, 50, 51, 64, 65, 79, 80, 120, 999]),
        mvo=rng.choice(["", "046", "331"]),
        diagnos=_random_code_list(
            rng, _DIAGNOSES, [0, 1, 1, 1, 1, 2, 2, 2, 3, 3, 5, 25]
        ),
        op=_maybe_null(
            rng, _random_code_list(rng, _PROCEDURES, [0, 0, 0, 1, 1, 3]), 0.2
        ),
        kon=rng.choice(["1", "1", "1", "2", "2", "9", "", " 1"]),
    )


def _random_death(rng):
    row = make_death(
        rng.choice([HOT_KEY_PATIENT, *range(0, 110, 2)]),
        _random_day(rng) - WEDNESDAY + rng.choice([0, 40, 200]),
    )
    return row | {
        "ulorsak": rng.choice(
            ["I609", "i60.9", " I609", "C719", "S06.5", "", "?", None]
        ),
        "dodsdat": (
            rng.choice(_MALFORMED_DATES) if rng.random() < 0.25 else row["dodsdat"]
        ),
    }


def _random_stay(rng, stay_id):
    patient_id = _random_patient(rng)
    in_peak_week = patient_id == HOT_KEY_PATIENT and rng.random() < 0.7
    day = WEDNESDAY + rng.randrange(6) if in_peak_week else _random_day(rng)
    start = day * DAY + rng.randrange(24) * HOUR + rng.choice([0, 0, 0, 1, -1])
    duration_seconds = (
        rng.choice([-80, -9, -4, -2, 0, 1, 2, 3, 5, 8, 24, 24, 30, 200]) * HOUR
    )
    return {"vtfid_lopnr": stay_id} | _with_nulls(
        rng,
        0.04,
        lopnr=patient_id if rng.random() < 0.95 else rng.randrange(200, 210),
        inskrtidpunkt=start if rng.random() < 0.99 else 0,
        utskrtidpunkt=start + duration_seconds,
        avdnamn=rng.choice(
            ["S-CIVA", "S-CIVA", "S-NIVA", "S-NIVA", "s-niva", "S-NIVA ", "Östra IVA"]
        ),
        sjukhustyp=rng.choice(
            [
                "Regionsjukhus",
                "Länssjukhus",
                "Länsdelssjukhu",
                "Länsdelssjukhus",
                "La\u0308nssjukhus",
                "",
            ]
        ),
        vardtidminuter=duration_seconds // 60 + rng.randrange(3),
        lengd=rng.choice([0.0, 1.62, 1.8, 175.0]),
        ankivavikt=rng.choice([0.0, 61.5, 90.0, 999.0]),
    )


def _random_assessment(rng, stay_id):
    return {"vtfid_lopnr": stay_id} | _with_nulls(
        rng,
        0.15,
        saps3_gcs=rng.choice([0, *range(2, 16), 15, 15, 99, None, None]),
        saps3_gcs_motorik=rng.randint(1, 6),
        saps3_rls85=rng.choice([*range(10), 1, 1, None, None]),
        saps3_ventilator=rng.choice(["Ja", "Ja", "Nej", "ja", "Ja ", ""]),
        saps3_pao2=rng.choice([0.0, 7.9, 8.0, 13.3, 26.6, 90.0]),
        saps3_fio2=rng.choice([0.0, 0.4, 21.0, 50.0, 100.0]),
        saps3_systbtmin=rng.choice([0, 89, 90, 120, 180, 181]),
        saps3_hjartfrekvmax=rng.choice([0, 49, 50, 80, 110, 111]),
        saps3_score=rng.randint(-3, 95),
        saps3_phmin=rng.choice([7.1, 7.24, 7.25, 7.4]),
        saps3_kroppstempmax=rng.choice([34.9, 35.0, 37.2, 39.5]),
    )


def _random_daily_scores(rng, stay_id):
    return {"vtfid_lopnr": stay_id} | _with_nulls(
        rng,
        0.3,
        rls85=rng.choice([0, 1, 1, 1, 2, 3, 4, 8, 9]),
        gcs_motorik=rng.choice([0, 2, 5, 6, 6, 6, 9]),
        gcs_ogon=rng.choice([1, 3, 4, 4]),
        gcs_verbal=rng.choice([1, 3, 5, 5]),
        noradrenalin=rng.choice(["Nej", "<= 0,1", "> 0,1", ">0,1", "> 0.1", ""]),
    )
