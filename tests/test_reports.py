"""Test report tables on small cohorts against published or hand-calculated results."""

import pytest

from tests.compare import collect_by_key, collect_sorted_rows
from tests.made_up import WEDNESDAY, make_admission, make_death, make_stay
from wardlink import NEURO_STUDY
from wardlink.plans.reports import baseline, survival

# Remission times from the Freireich et al. (1963) trial, a textbook example. Used here as
# days to death for synthetic patients; a negative time marks a censored observation.
TREATED = [
    6,
    6,
    6,
    7,
    10,
    13,
    16,
    22,
    23,
    -6,
    -9,
    -10,
    -11,
    -17,
    -19,
    -20,
    -25,
    -32,
    -32,
    -34,
    -35,
]
PLACEBO = [1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23]


def make_follow_up_registers(registers, patients):
    """Build registers with one cohort patient per (diagnosis, time, cause of death) tuple."""
    tables = {"par": [], "sir_basdata": [], "dors": []}
    for lopnr, (diagnos, time, cause) in enumerate(patients):
        admission_day = NEURO_STUDY.last_day - WEDNESDAY - abs(time)
        tables["par"].append(make_admission(lopnr, admission_day, diagnos))
        tables["sir_basdata"].append(
            make_stay(lopnr, lopnr, (admission_day * 24, None))
        )
        if time > 0:
            tables["dors"].append(make_death(lopnr, admission_day + time, cause))
    return registers(**tables)


@pytest.fixture
def trial(registers):
    arms = {"S061": TREATED, "I610": PLACEBO}
    return make_follow_up_registers(
        registers, [(code, time, "J189") for code in arms for time in arms[code]]
    )


def test_survival_curve_matches_published_estimates(spark, trial):
    curves_df = survival.survival_curves(spark, trial)
    published = {
        6: 0.857,
        7: 0.807,
        10: 0.753,
        13: 0.690,
        16: 0.627,
        22: 0.538,
        23: 0.448,
    }
    treated = collect_by_key(
        curves_df.filter("dx_group = 'TBI'"), "time_days", "survival"
    )
    assert treated == pytest.approx(published, abs=5e-4)
    assert (
        collect_by_key(curves_df.filter("dx_group = 'ICH'"), "time_days", "survival")[
            23
        ]
        == 0
    )


def test_log_rank_matches_published_statistic(spark, trial):
    placebo, treated = collect_sorted_rows(survival.survival_log_rank(spark, trial))
    assert placebo[1:] == pytest.approx((21, 21, 10.75, 16.79**0.5), abs=5e-3)
    assert treated[1:] == pytest.approx((21, 9, 19.25, -(16.79**0.5)), abs=5e-3)


def test_cumulative_incidence_splits_mortality_between_competing_risks(
    spark, registers
):
    patients = [(1, "S065"), (-2, None), (3, None), (4, "g93.1"), (-9, None)]
    source = make_follow_up_registers(
        registers, [("S061", time, cause) for time, cause in patients]
    )
    incidence_df = survival.cause_specific_incidence(spark, source)
    assert collect_by_key(incidence_df, "time_days", "other_risk") == pytest.approx(
        {1: 0, 3: 4 / 15, 4: 4 / 15}
    )
    assert collect_by_key(incidence_df, "time_days", "neurological_risk")[
        4
    ] == pytest.approx(1 / 5 + 4 / 15)


def test_baseline_table_ignores_sentinel_values_and_interpolates_quantiles(
    spark, registers
):
    patients = list(
        enumerate([(40, 10, 30), (60, 21, 41), (999, -5, 50), (999, None, 90)])
    )
    source = registers(
        par=[make_admission(n, alder=age) for n, (age, _, _) in patients],
        sir_basdata=[
            make_stay(n, n, vardtidminuter=minutes) for n, (_, minutes, _) in patients
        ],
        sir_saps3=[
            {"vtfid_lopnr": n, "saps3_score": score} for n, (_, _, score) in patients
        ],
    )
    expected_stats = (
        4,
        50,
        pytest.approx(200**0.5),
        38.25,
        45.5,
        60,
        15.5,
        0,
        None,
        0,
        0,
    )
    baseline_df = baseline.cohort_baseline_table(spark, source)
    assert collect_sorted_rows(baseline_df) == [
        ("ALL", *expected_stats),
        ("TBI", *expected_stats),
    ]
