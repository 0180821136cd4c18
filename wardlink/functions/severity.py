"""Clinical scales, thresholds and code lists for ICU stays.

Functions take column names, or any SQL expressions, and return a SQL expression.
Flags are integers (1 or 0), and are nullable where "unknown" is a meaningful value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from wardlink.functions.codes import validate_codes, quoted
from wardlink.functions.dates import is_weekend, utc_day, within_hours

# English names of the hospital types. The second key is truncated in the register.
HOSPITAL_TYPES = {
    "Länssjukhus": "Regional Hospital",
    "Länsdelssjukhu": "Community Hospital",
    "Regionsjukhus": "University Hospital",
}

# Levels of consciousness, best first, with their ranges on the RLS85 and on the GCS.
CONSCIOUSNESS_LEVELS = {
    "I (GCS ≥13)": ((1, 2), (13, 15)),
    "II (GCS 7-12)": ((3, 4), (7, 12)),
    "III (GCS 6)": ((5, 5), (6, 6)),
    "IV (GCS 5)": ((6, 6), (5, 5)),
    "V (GCS ≤4)": ((7, 8), (3, 4)),
}
OFF_SCALE_LEVEL = "0"

# Procedure codes for ventilation.
INVASIVE_VENTILATION = "DG021"
NON_INVASIVE_VENTILATION = "DG023"

# ICD-10 prefixes and procedure codes that indicate respiratory or circulatory instability.
RESPIRATORY_DIAGNOSES = ("J96", "J80")
RESPIRATORY_PROCEDURES = ("GAA10", "TGA35", "TGA30", "UGC12")
CIRCULATORY_DIAGNOSES = tuple(
    "I46 I490 I47 I21 R57 I71 I441 I442 I26 I31 I42 I50".split()
)
CIRCULATORY_PROCEDURES = ("SQ351", "SS199", "DF025", "DF027", "DF028", "FPE96", "TFE00")

# Raw register values for "ventilated" and for the highest noradrenaline dose band.
VENTILATED = "Ja"
HIGH_NORADRENALINE_DOSE = "> 0,1"

# Start and end hour of the night, both inclusive.
NIGHT_HOURS = (22, 6)


@dataclass(frozen=True)
class SeverityLimits:
    """Thresholds for the arrival assessment flags. A value equal to a threshold is not flagged.

    Attributes:
        hypoxia: PaO2 in kPa below this.
        ards: PaO2/FiO2 in kPa below this, under ventilation.
        tachycardia, bradycardia: maximum heart rate above or below this, respectively.
        hypotension, hypertension: minimum systolic pressure below or above this, respectively.
        acidosis: minimum pH below this.
        hypothermia: maximum temperature in °C below this.
    """

    hypoxia: float = 8
    ards: float = 26.6
    tachycardia: float = 110
    bradycardia: float = 50
    hypotension: float = 90
    hypertension: float = 180
    acidosis: float = 7.25
    hypothermia: float = 35

    def __post_init__(self) -> None:
        for threshold in astuple(self):
            if type(threshold) not in (int, float) or not math.isfinite(threshold):
                raise ValueError(f"the limit {threshold!r} is not a number")


@dataclass(frozen=True)
class InstabilityMarkers:
    """Diagnosis prefixes, procedures and dose bands for respiratory or circulatory instability."""

    respiratory_diagnoses: tuple[str, ...] = RESPIRATORY_DIAGNOSES
    respiratory_procedures: tuple[str, ...] = RESPIRATORY_PROCEDURES
    circulatory_diagnoses: tuple[str, ...] = CIRCULATORY_DIAGNOSES
    circulatory_procedures: tuple[str, ...] = CIRCULATORY_PROCEDURES
    high_doses: tuple[str, ...] = (HIGH_NORADRENALINE_DOSE,)

    def __post_init__(self) -> None:
        *code_lists, doses = astuple(self)
        validate_codes(*code_lists)
        if not isinstance(doses, tuple) or not all(
            isinstance(dose, str) for dose in doses
        ):
            raise ValueError(f"{doses!r} is not a list of dose bands")


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return f"int(({condition}) IS TRUE)"


def flag_if_known(*conditions: str) -> str:
    """Return 1 if any condition is true, null if all are null, and 0 otherwise."""
    flags = [f"int({condition})" for condition in conditions]
    return flags[0] if len(flags) == 1 else f"greatest({', '.join(flags)})"


def hospital_type(name: str) -> str:
    """Map a hospital type to its English name; null for unrecognized spellings."""
    entries = ", ".join(
        quoted(text) for pair in HOSPITAL_TYPES.items() for text in pair
    )
    return f"map({entries})[{name}]"


def obtunded(gcs: Sequence[str] = (), rls: Sequence[str] = ()) -> str:
    """Flag any score other than fully awake."""
    return flag_if_known(
        *(f"{score} != 15" for score in gcs), *(f"{score} != 1" for score in rls)
    )


def unconscious(gcs: Sequence[str] = (), rls: Sequence[str] = ()) -> str:
    """Flag any score in the comatose range."""
    return flag_if_known(
        *(f"{score} < 9" for score in gcs), *(f"{score} > 3" for score in rls)
    )


def consciousness_level(gcs: str, rls: str) -> str:
    """Return the better of the GCS and RLS85 consciousness levels; null if both scores are null."""
    rls_ranges, gcs_ranges = zip(*CONSCIOUSNESS_LEVELS.values())
    best_index = (
        f"least({_range_index(rls, rls_ranges)}, {_range_index(gcs, gcs_ranges)})"
    )
    level = f"get(array({', '.join(map(quoted, CONSCIOUSNESS_LEVELS))}), {best_index})"
    return f"if({gcs} IS NULL AND {rls} IS NULL, NULL, coalesce({level}, '{OFF_SCALE_LEVEL}'))"


def _range_index(score: str, ranges: Sequence[tuple[int, int]]) -> str:
    entries = (
        f"{value}, {index}"
        for index, (low, high) in enumerate(ranges)
        for value in range(low, high + 1)
    )
    return f"map({', '.join(entries)})[{score}]"


def ards(ratio: str, ventilated: str, threshold: float) -> str:
    """Flag a low oxygenation ratio under ventilation.

    The protocol assigns 0 only where ventilation status is known and the ratio is null or zero.
    All other negative cases are null. `literal_rule_impact` counts the affected stays.
    """
    return (
        f"CASE WHEN {ventilated} AND {ratio} < {threshold}D THEN 1 "
        f"WHEN {ventilated} IS NOT NULL AND coalesce({ratio}, 0) = 0 THEN 0 END"
    )


def daytime(epoch_seconds: str, office_hours: tuple[int, int]) -> str:
    """Flag timestamps within office hours, on any day of the week."""
    return flag(within_hours(epoch_seconds, office_hours))


def night_time(epoch_seconds: str) -> str:
    """Flag timestamps within `NIGHT_HOURS`."""
    return flag(within_hours(epoch_seconds, NIGHT_HOURS))


def after_hours(epoch_seconds: str, office_hours: tuple[int, int]) -> str:
    """Flag timestamps outside office hours or on a weekend."""
    return flag(
        f"NOT {within_hours(epoch_seconds, office_hours)} OR {is_weekend(utc_day(epoch_seconds))}"
    )
