"""Model terms for the arrival measurements, which have many missing values and some outliers."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

Ranges = Mapping[str, tuple[float, float]]

GCS_RANGE = (3, 15)
RLS_RANGE = (1, 8)

# Plausible bounds for each measurement. Out-of-range values are placeholders or use another unit.
PLAUSIBLE_RANGES = {
    "saps3_score": (0, 120),
    "saps3_gcs": GCS_RANGE,
    "saps3_gcs_motorik": (1, 6),
    "saps3_rls85": RLS_RANGE,
    "int(ventilated)": (0, 1),
    "saps3_pao2": (2, 40),
    "saps3_fio2": (21, 100),
    "saps3_systbtmin": (20, 260),
    "saps3_hjartfrekvmax": (10, 220),
    "saps3_phmin": (6.7, 7.8),
    "saps3_kroppstempmax": (30, 43),
}

# Both high and low values are abnormal, so these also get quadratic terms.
VITAL_SIGNS = (
    "saps3_systbtmin",
    "saps3_hjartfrekvmax",
    "saps3_phmin",
    "saps3_kroppstempmax",
)

# Each plausible range is rescaled to +/- this value. That gives every measurement a standard
# deviation near 1, so the ridge penalty applies evenly.
_SCALED_HALF_WIDTH = 4


class Term(NamedTuple):
    """A model term's SQL expression and the single measurement it is derived from."""

    measurement: str
    sql: str


def value_and_missing_indicator(
    measurement: str, bounds: tuple[float, float]
) -> tuple[str, str]:
    """Return two non-null terms: the scaled value (or 0) and a missing-or-implausible indicator."""
    low, high = bounds
    in_range = f"({measurement} >= {low} AND {measurement} <= {high})"
    midpoint = (low + high) / 2
    scale = 2 * _SCALED_HALF_WIDTH / (high - low)
    scaled = f"(coalesce({measurement}, 0) - {midpoint}D) * {scale}D"
    return f"if({in_range}, {scaled}, 0D)", f"if({in_range}, 0D, 1D)"


def clip_to_range(measurement: str, ranges: Ranges) -> str:
    """Return SQL that clips a measurement to its plausible range. Nulls become the lower bound."""
    low, high = ranges[measurement]
    return f"least(greatest({measurement}, {low}D), {high}D)"


def arrival_terms(ranges: Ranges) -> list[Term]:
    """Build all model terms for an arrival assessment."""
    terms = []
    for measurement, bounds in ranges.items():
        value, missing_indicator = value_and_missing_indicator(measurement, bounds)
        quadratic_terms = [f"pow({value}, 2)"] if measurement in VITAL_SIGNS else []
        terms += [
            Term(measurement, sql)
            for sql in (value, missing_indicator, *quadratic_terms)
        ]
    return terms
