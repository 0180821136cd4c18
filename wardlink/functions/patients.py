"""Patient attributes derived from an admission: sex, age and mortality within a time horizon.

Constants and function results are SQL expressions.
"""

from __future__ import annotations

# The protocol treats every admission not coded male as female, including those with a null code.
SEX_FEMALE = "int(kon IS DISTINCT FROM '1')"

# Ages above this are sentinel values for an unknown age.
MAX_PLAUSIBLE_AGE = 120

# Lower bound of each age band after the youngest: under 50, 50-64, 65-79, 80 or more.
AGE_BAND_STARTS = (50, 65, 80)


def age_band(age: str) -> str:
    """Return the zero-based index of the age band."""
    return "(" + " + ".join(f"int({age} >= {start})" for start in AGE_BAND_STARTS) + ")"


def died_within(days_to_death: str, horizon_days: int) -> str:
    """Return 1 if `days_to_death` <= `horizon_days`, even if negative; otherwise 0, never null."""
    return f"int((({days_to_death}) <= {horizon_days:d}) IS TRUE)"
