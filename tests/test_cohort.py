"""Test the study protocol's rules on individual rows with hand-computed expected results."""

import datetime
from dataclasses import replace

import pytest

from tests.compare import collect_by_key, collect_sorted_rows
from tests.made_up import WEDNESDAY, make_admission, make_death, make_stay
from wardlink import NEURO_STUDY, Study, TiePolicy
from wardlink.functions.diagnosis import DX_RULES
from wardlink.plans.cohort import admissions, deaths, diagnoses, links, selection
from wardlink.sources.registers import read_registers
from wardlink.sources.schemas import SCHEMAS


def test_age_and_period_bounds_are_inclusive(spark, registers):
    source = registers(
        par=[
            make_admission(1, alder=17),
            make_admission(2, alder=18),
            make_admission(3, alder=None),
            make_admission(4, indatum=14609),
            make_admission(5, indatum=14610),
            make_admission(6, indatum=None),
        ]
    )
    assert collect_sorted_rows(
        admissions.eligible_admissions(spark, source), "lopnr"
    ) == [(2,), (5,)]


def test_admission_ids_order_nulls_first_and_tertiary_centres_last(spark, registers):
    ordered_rows = [
        make_admission(None, day=9),
        make_admission(1, sjukhus="11001", utdatum=None),
        make_admission(1, sjukhus="99999"),
        make_admission(1, sjukhus=None),
        make_admission(1, sjukhus="11001", diagnos="Z000"),
        make_admission(1, sjukhus="11001", diagnos="a000"),
        make_admission(1, sjukhus="11001", diagnos="\uffee"),
        make_admission(1, sjukhus="11001", diagnos="\U0001f600"),
    ]
    numbered_df = admissions.numbered_admissions(
        spark, registers(par=ordered_rows[::-1])
    )
    actual = [row.asDict() for row in numbered_df.orderBy("hadm_id").collect()]
    assert actual == [row | {"hadm_id": n} for n, row in enumerate(ordered_rows, 1)]


def test_death_date_parsing_handles_rollover_and_invalid_values(spark, registers):
    expected = {
        "20150430": (datetime.date(2015, 4, 30), "valid"),
        "20160229 ca": (datetime.date(2016, 2, 29), "valid"),
        "20150431": (datetime.date(2015, 5, 1), "rolled_over"),
        "20150230": (datetime.date(2015, 3, 2), "rolled_over"),
        None: (None, "missing"),
        "": (None, "missing"),
    }
    invalid_dates = [
        "20150400",
        "20151301",
        "20150432",
        "2015",
        "2015040x",
        "2015-04-03",
        " 20150403",
        "２０１５０４０３",
    ]
    expected |= dict.fromkeys(invalid_dates, (None, "invalid"))
    source = registers(dors=[{"lopnr": 1, "dodsdat": text} for text in expected])
    parsed_rows = collect_sorted_rows(
        deaths.death_dates(spark, source), "dodsdat", "death_date", "date_status"
    )
    assert {text: (date, status) for text, date, status in parsed_rows} == expected


def test_code_lists_split_on_everything_but_ascii_letters_digits_and_dots(
    spark, registers
):
    source = registers(
        par=[
            make_admission(diagnos=" i60.1,S066 ı60;ßX", op="a1\n\na1."),
            make_admission(diagnos=None),
        ]
    )
    assert collect_sorted_rows(
        admissions.admission_codes(spark, source), "code_kind", "code_no", "code"
    ) == [
        ("diagnosis", 1, "I601"),
        ("diagnosis", 2, "S066"),
        ("diagnosis", 3, "60"),
        ("diagnosis", 4, "X"),
        ("procedure", 1, "A1"),
        ("procedure", 2, "A1"),
    ]


def test_diagnosis_groups(spark, registers):
    cases = [
        ("I61", None, "OTHER"),
        ("I61", "", "ICH"),
        ("i61", "xaac00", "ASAH"),
        ("I601 S061", None, "OTHER"),
        ("I601 S061", "AAL00", "ASAH"),
        ("I671 S061", "AAL00", "OTHER"),
        ("S061 X", "", "TBI"),
        ("S021 S061", "", "TBI"),
        ("S021", "", "OTHER"),
        ("S120", None, "CFX"),
        ("S120 S061", None, "TBI"),
        ("I631", "", "AIS"),
        ("I636", "", "CVT"),
        ("I63.6", "", "AIS"),
        ("I636 I609", "", "OTHER"),
        (" I601", "", "OTHER"),
        ("ı601", "", "OTHER"),
        ("G009", "AAC00", "ASAH"),
        ("", "AAC00", "ASAH"),
        (None, "AAC00", "OTHER"),
    ]
    source = registers(
        par=[
            make_admission(n, diagnos=dx, op=op) for n, (dx, op, _) in enumerate(cases)
        ]
    )
    groups = collect_by_key(
        diagnoses.admission_dx_groups(spark, source), "lopnr", "dx_group"
    )
    assert groups == {n: group for n, (_, _, group) in enumerate(cases)}


def test_early_death_from_haemorrhage_reclassifies_admission(spark, registers):
    source = registers(
        par=[make_admission(lopnr, diagnos="C719") for lopnr in range(1, 6)],
        dors=[
            make_death(1, 30, "I609"),
            make_death(2, 31, "I609"),
            make_death(3, -400, "i60"),
            make_death(4, 5, "C719"),
            make_death(4, 90, "I609"),
            make_death(5, 90, "I609"),
            make_death(5, 9, "I609"),
        ],
    )
    groups = collect_by_key(
        diagnoses.admission_dx_groups(spark, source), "lopnr", "dx_group"
    )
    assert groups == {1: "ASAH", 2: "TUM", 3: "ASAH", 4: "TUM", 5: "ASAH"}


def test_single_rule_filter_matches_dx_rule_members(spark, crowded):
    source = read_registers(spark, crowded, SCHEMAS)
    source["numbered_admissions"] = admissions.numbered_admissions(spark, source)
    members = collect_sorted_rows(
        diagnoses.dx_rule_members(spark, crowded), "dx_rule", "hadm_id"
    )
    for group in DX_RULES:
        matches = collect_sorted_rows(
            diagnoses.admissions_matching_rule(spark, source, group), "hadm_id"
        )
        assert matches and matches == [
            (hadm_id,) for rule, hadm_id in members if rule == group
        ]


def test_link_window_uses_calendar_days_and_inclusive_bounds(spark, registers):
    source = registers(
        par=[make_admission(day=day) for day in (-15, -14, 0, 14, 15)],
        sir_basdata=[
            make_stay(1, hours=(0, 5)),
            make_stay(2, hours=(23.99, 30)),
            make_stay(3, hours=(None, 30)),
        ],
    )
    actual = collect_sorted_rows(
        links.stay_admission_links(spark, source), "vtfid_lopnr", "indatum"
    )
    assert actual == [
        (stay_id, WEDNESDAY + day) for stay_id in (1, 2) for day in (-14, 0, 14)
    ]


@pytest.mark.parametrize(
    ("policy", "group"), [(TiePolicy.TIME_FIRST, "SDH"), (TiePolicy.DX_FIRST, "TBI")]
)
def test_tie_policy_determines_cohort_group(spark, registers, policy, group):
    source = registers(
        par=[
            make_admission(day=-2, diagnos="J189"),
            make_admission(day=-1, diagnos="I620"),
            make_admission(diagnos="S065"),
        ],
        sir_basdata=[make_stay(1)],
    )
    cohort_df = selection.cohort_index_stays(spark, source, Study(tie_policy=policy))
    assert collect_sorted_rows(cohort_df, "dx_group") == [(group,)]


def test_placeholder_start_time_excludes_patient(spark, registers):
    start_times = {
        1: (50, 10),
        2: (0, 5),
        3: (None,),
        4: (None, 7),
        5: (-3, 0),
        None: (4,),
    }
    rows = [(lopnr, start) for lopnr, times in start_times.items() for start in times]
    source = registers(
        sir_basdata=[
            make_stay(n, lopnr, inskrtidpunkt=t) for n, (lopnr, t) in enumerate(rows)
        ]
    )
    first_stays_df = selection.first_icu_stay_per_patient(spark, source)
    assert collect_by_key(first_stays_df, "lopnr", "inskrtidpunkt") == {
        1: 10,
        4: 7,
        5: -3,
    }


def test_mortality_counts_deaths_before_admission_and_ignores_unknown_dates(
    spark, registers
):
    source = registers(
        par=[make_admission(lopnr) for lopnr in range(1, 7)],
        sir_basdata=[make_stay(lopnr, lopnr) for lopnr in range(1, 7)],
        dors=[
            make_death(2) | {"dodsdat": "20150600"},
            make_death(3, -5),
            make_death(4, 7),
            make_death(5, 8),
            make_death(6, 400),
            make_death(6, 90),
        ],
    )
    assert collect_sorted_rows(
        selection.cohort_summary(spark, source),
        "lopnr",
        "d7",
        "d30",
        "d90",
        "days_alive",
    ) == [
        (1, 0, 0, 0, None),
        (2, 0, 0, 0, None),
        (3, 1, 1, 1, -5),
        (4, 1, 1, 1, 7),
        (5, 0, 1, 1, 8),
        (6, 0, 0, 1, 90),
    ]


def test_cohort_is_identical_with_and_without_admission_ids(spark, crowded):
    study = NEURO_STUDY.at_all_sites()
    with_ids_df = selection.cohort_patients(spark, crowded, study, with_ids=True)
    assert collect_sorted_rows(with_ids_df.drop("hadm_id")) == collect_sorted_rows(
        selection.cohort_patients(spark, crowded, study)
    )


def test_custom_study_overrides_sites_link_window_and_mortality_horizons(
    spark, registers
):
    source = registers(
        par=[make_admission(1, day=-20, sjukhus="30001", alder=9), make_admission(2)],
        sir_basdata=[
            make_stay(1, 1, avdnamn="St Mary's", hours=(1, 8)),
            make_stay(2, 2),
        ],
        dors=[make_death(1, 100)],
    )
    study = replace(
        NEURO_STUDY,
        min_age=0,
        units=("St Mary's",),
        hospitals=("30001",),
        link_days=20,
        mortality_days=(100, 180),
        office_hours=(8, 16),
    )
    summary_df = selection.cohort_summary(spark, source, study)
    columns = ("lopnr", "par_tertiary_center", "icu_discharge_daytime", "d100", "d180")
    assert collect_sorted_rows(summary_df, *columns) == [(1, "30001", 1, 0, 1)]


def test_rejects_negative_link_window():
    with pytest.raises(ValueError, match="link_days"):
        Study(link_days=-1)
