"""Test person-time and the diagnosis mortality scan against hand-calculated results."""

import math

import pytest

from tests.compare import collect_sorted_rows
from tests.made_up import make_admission, make_death, make_stay
from wardlink.plans.reports.associations import diagnosis_mortality_scan, fdr_threshold
from wardlink.plans.reports.person_time import follow_up_person_time


def test_person_time_is_split_by_period_calendar_year_and_age_band(spark, registers):
    source = registers(
        par=[
            make_admission(1, alder=59),
            make_admission(2, alder=50),
            make_admission(3),
            make_admission(4, alder=999),
        ],
        sir_basdata=[make_stay(n, n) for n in range(1, 5)],
        dors=[make_death(1, 400), make_death(2, 0), make_death(3, -1)],
    )
    person_time_df = follow_up_person_time(spark, source)
    assert collect_sorted_rows(person_time_df.drop("dx_group", "death_rate")) == [
        (2015, 5, 0, 2, 9, 1),
        (2015, 5, 8, 1, 23, 0),
        (2015, 5, 31, 1, 60, 0),
        (2015, 5, 91, 1, 121, 0),
        (2016, 5, 91, 1, 154, 0),
        (2016, 6, 366, 1, 35, 1),
    ]


def test_single_stratum_gives_crude_odds_ratio(spark, registers):
    deceased_ids = [*range(15), *range(20, 25)]
    admissions = [make_admission(n, -1825, "x1 i21.0 I219") for n in range(20)]
    admissions += [
        make_admission(n, day, "C34") for n in range(20) for day in (0, -1826)
    ]
    admissions += [
        make_admission(n, -1, "X1 Z00" if n < 29 else "X1") for n in range(20, 40)
    ]
    source = registers(
        par=admissions,
        sir_basdata=[make_stay(n, n) for n in range(40)],
        sir_saps3=[{"vtfid_lopnr": n, "saps3_score": 50 + n % 5} for n in range(40)],
        dors=[make_death(n, 30) for n in deceased_ids],
    )
    assert collect_sorted_rows(diagnosis_mortality_scan(spark, source)) == [
        ("I21", 20, 15, pytest.approx(9), pytest.approx(39 * 200**2 / 20**4), 1),
        ("X1", 40, 20, None, None, 0),
    ]


def test_fdr_threshold_uses_step_up_procedure():
    # The p-values are 0.03, 0.04 and 0.32. The first misses its own cutoff but is selected if the second passes.
    assert fdr_threshold([4.709, 4.218], 0.05) == 4.218
    assert (
        fdr_threshold([4.709, 4.218, 1.0], 0.05) == fdr_threshold([], 0.05) == math.inf
    )
