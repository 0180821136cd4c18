"""Test ICU stay descriptives, outcomes, transfers and occupancy against hand-computed results."""

from tests.compare import collect_by_key, collect_sorted_rows
from tests.made_up import DAY, HOUR, make_stay
from wardlink.plans.icu import descriptives, occupancy, outcomes, transfers

SECOND = 1.5 / HOUR


def make_assessed_stays(registers, columns, cases):
    """Create one stay per case (IDs from 0), filling SAPS 3 `columns` from its leading values."""
    return registers(
        sir_basdata=[make_stay(n) for n in range(len(cases))],
        sir_saps3=[
            {"vtfid_lopnr": n, **dict(zip(columns, case))}
            for n, case in enumerate(cases)
        ],
    )


def test_ards_is_null_when_pf_ratio_is_known_but_criteria_are_not_met(spark, registers):
    cases = [
        (10.0, 50.0, "Ja", 1),
        (0.0, 50.0, "Ja", 1),
        (26.6, 100.0, "Ja", None),
        (15.0, 50.0, "Nej", None),
        (10.0, 50.0, None, None),
        (None, 50.0, None, None),
        (None, 50.0, "Ja", 0),
        (10.0, 0.0, "Ja", 0),
        (0.0, 50.0, "Nej", 0),
    ]
    source = make_assessed_stays(
        registers, ("saps3_pao2", "saps3_fio2", "saps3_ventilator"), cases
    )
    actual = collect_by_key(
        descriptives.respiratory_status(spark, source), "vtfid_lopnr", "ards"
    )
    assert actual == {n: case[-1] for n, case in enumerate(cases)}


def test_consciousness_level_uses_best_score_and_flags_use_worst(spark, registers):
    cases = [
        (14, 4, "I (GCS ≥13)", 1, 1),
        (15, None, "I (GCS ≥13)", 0, 0),
        (None, 2, "I (GCS ≥13)", 1, 0),
        (None, 8, "V (GCS ≤4)", 1, 1),
        (6, None, "III (GCS 6)", 1, 1),
        (2, None, "0", 1, 1),
        (None, None, None, None, None),
    ]
    flags_df = descriptives.consciousness_flags(
        spark, make_assessed_stays(registers, ("saps3_gcs", "saps3_rls85"), cases)
    )
    actual = collect_sorted_rows(
        flags_df,
        "vtfid_lopnr",
        "sir_consciousness_level",
        "saps_obtunded",
        "saps_unconcious",
    )
    assert actual == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_discharge_flags_at_time_boundaries(spark, registers):
    saturday_noon = 3 * 24 + 12
    cases = [
        (6.99, 0, 1, 1),
        (9.99, 0, 0, 1),
        (10, 1, 0, 0),
        (16.99, 1, 0, 0),
        (17, 0, 0, 1),
        (22, 0, 1, 1),
        (saturday_noon, 1, 0, 1),
        (None, 0, 0, 0),
    ]
    source = registers(
        sir_basdata=[make_stay(n, hours=(0, case[0])) for n, case in enumerate(cases)]
    )
    actual = collect_sorted_rows(descriptives.discharge_time_flags(spark, source))
    assert actual == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_stays_fan_out_only_on_duplicate_saps3_assessments(spark, registers):
    source = registers(
        sir_basdata=[make_stay(1), make_stay(2), make_stay(3)],
        sir_saps3=[{"vtfid_lopnr": 1}] * 3 + [{"vtfid_lopnr": 2}, {"vtfid_lopnr": 4}],
        sir_begransningar=[{"vtfid_lopnr": stay_id} for stay_id in (2, 2, None)],
    )
    actual = collect_sorted_rows(
        descriptives.icu_stay_descriptives(spark, source), "vtfid_lopnr", "dnr"
    )
    assert actual == [(1, 0), (1, 0), (1, 0), (2, 1), (3, 0)]


def test_readmission_requires_gap_over_4_and_at_most_72_hours(spark, registers):
    gaps = {1: 4, 2: 4 + SECOND, 3: 72, 4: 72 + SECOND}
    stays = [make_stay(lopnr, lopnr, (-9, 0)) for lopnr in gaps]
    stays += [make_stay(10 + lopnr, lopnr, (gap, None)) for lopnr, gap in gaps.items()]
    actual = collect_by_key(
        outcomes.stay_outcomes(spark, registers(sir_basdata=stays)),
        "vtfid_lopnr",
        "returned_72h",
    )
    assert actual == {1: 0, 2: 1, 3: 1, 4: 0, 11: None, 12: None, 13: None, 14: None}


def test_negative_duration_stay_is_not_its_own_readmission(spark, registers):
    stays = [
        make_stay(1, 1, (10, 0)),
        make_stay(2, 2, (10, 0)),
        make_stay(3, 2, (10, 500)),
    ]
    actual = collect_by_key(
        outcomes.stay_outcomes(spark, registers(sir_basdata=stays)),
        "vtfid_lopnr",
        "returned_72h",
    )
    assert actual == {1: 0, 2: 1, 3: 0}


def test_long_transfer_chain_resolves_to_first_unit(spark, registers):
    stays = [
        make_stay(100 - n, hours=(10 * n, 10 * n + 9), avdnamn=f"unit {n}")
        for n in range(40)
    ]
    chains_df = transfers.icu_transfer_chains(spark, registers(sir_basdata=stays))
    assert collect_sorted_rows(chains_df) == sorted(
        (100 - n, 101 - n if n else None, 100, "unit 0", n) for n in range(40)
    )


def test_occupancy_handles_adjacent_stays_and_forward_fills_days_without_events(
    spark, registers
):
    stays = [
        make_stay(1, hours=(12, 24)),
        make_stay(2, hours=(24, 78)),
        make_stay(3, hours=(75, 96)),
        make_stay(4, hours=(130, 131)),
    ]
    occupancy_df = occupancy.icu_daily_occupancy(spark, registers(sir_basdata=stays))
    assert [
        (date.day, *metrics) for _, date, *metrics in collect_sorted_rows(occupancy_df)
    ] == [
        (3, 1, 12 * HOUR, 1),
        (4, 1, DAY, 1),
        (5, 1, DAY, 1),
        (6, 2, 27 * HOUR, 2),
        (8, 1, HOUR, 1),
    ]


def test_multi_year_stay_counts_toward_occupancy_every_day(spark, registers):
    source = registers(sir_basdata=[make_stay(1, hours=(0, 1100 * 24))])
    actual = collect_by_key(
        occupancy.icu_daily_occupancy(spark, source), "census_date", "bed_seconds"
    )
    assert list(actual.values()) == [DAY] * 1100
