"""Test every protocol code, threshold and rank against values restated independently here."""

import json

import pytest

from tests.compare import collect_by_key, collect_sorted_rows
from tests.made_up import make_admission, make_death, make_stay
from wardlink import NEURO_STUDY, Study
from wardlink.plans.cohort import diagnoses, links
from wardlink.plans.cohort.protocols import own_definitions_stays, own_protocol_cohort
from wardlink.plans.icu import descriptives

PRIMARY_CODES = {
    "ASAH": "I60 I671",
    "ICH": "I61",
    "TBI": "S06",
    "AIS": "I63",
    "ABM": "G00 A390 G06 G039",
    "CVT": "G08 I676 I636 O225 O873",
    "ENC": "G04 G05 B004 B020 A841",
    "SEP": "G40 G41",
    "AVM": "Q28",
    "CFX": "S12 S13 S14",
    "SDH": "I62",
    "HC": "G91",
    "TUM": "D43 C71 C793 D33",
}
GROUPS_REQUIRING_PROCEDURE_LIST = "ICH AIS CVT AVM SDH HC TUM".split()
WITH_HEAD_INJURY = {
    "I60": "OTHER",
    "I671": "OTHER",
    "I62": "OTHER",
    "S13": "OTHER",
    "S14": "OTHER",
}
BEFORE_HEAD_INJURY = "S020 S021 S028 S029 S071 S04 S12".split()
GROUPS_BY_RANK = "TBI ASAH AIS ICH ABM CFX ENC TUM SEP HC".split()


def test_each_code_prefix_maps_to_its_group_unless_excluded(spark, registers):
    head_injury_groups = WITH_HEAD_INJURY | dict.fromkeys(BEFORE_HEAD_INJURY, "TBI")
    cases = [(f"{code} S06", "", group) for code, group in head_injury_groups.items()]
    for group, codes in PRIMARY_CODES.items():
        for code in codes.split():
            cases += [
                (code, "", group),
                (code[:-1], "", "AIS" if code == "I636" else "OTHER"),
                (f"Z00 {code}", "", "OTHER"),
                (
                    code,
                    None,
                    "OTHER" if group in GROUPS_REQUIRING_PROCEDURE_LIST else group,
                ),
                (f"{code} S06", "", head_injury_groups.get(code, group)),
                (f"{code} I60", "", "OTHER" if group == "CVT" else group),
                *[
                    (code, op, "TBI" if code == "S06" else "ASAH")
                    for op in ("AAC00", "AAL00")
                ],
            ]
    source = registers(
        par=[
            make_admission(n, diagnos=dx, op=op) for n, (dx, op, _) in enumerate(cases)
        ]
    )
    groups = collect_by_key(
        diagnoses.admission_dx_groups(spark, source), "lopnr", "dx_group"
    )
    assert [(*case[:2], groups[n]) for n, case in enumerate(cases)] == cases


def test_haemorrhage_death_counts_as_asah_unless_explained_by_another_code(
    spark, registers
):
    diagnosis_lists = ["J189", "J189 S06", "J189 Q28", "I671 Q28", None]
    source = registers(
        par=[
            make_admission(n, diagnos=codes, alder=40 + n)
            for n, codes in enumerate(diagnosis_lists)
        ],
        dors=[make_death(n, 30, "I609") for n in range(5)],
    )
    assert collect_sorted_rows(diagnoses.asah_admissions(spark, source)) == [
        (1, 0, 40),
        (4, 3, 43),
    ]


def test_ties_break_by_rank_then_by_admission_id_for_last_three_groups(
    spark, registers
):
    groups = ["SDH", "AVM", "CVT", *reversed(GROUPS_BY_RANK)]
    same_day_admissions = [
        make_admission(diagnos=PRIMARY_CODES[group].split()[0], alder=20 + n)
        for n, group in enumerate(groups)
    ]
    earlier_admissions = [
        make_admission(day=-1, diagnos="G91"),
        make_admission(day=-2, diagnos="J189"),
    ]
    source = registers(
        par=same_day_admissions + earlier_admissions, sir_basdata=[make_stay(1)]
    )

    def collect_groups(job, order_col):
        return [
            group
            for _, group in collect_sorted_rows(
                job(spark, source), order_col, "dx_group"
            )
        ]

    assert collect_groups(links.links_with_dx_groups, "hadm_id") == [
        "OTHER",
        "HC",
        *groups,
    ]
    assert collect_groups(links.links_ranked_time_first, "dx_order") == [
        "HC",
        *GROUPS_BY_RANK,
        *groups[:3],
    ]
    assert collect_groups(links.links_ranked_dx_first, "dx_order") == [
        *GROUPS_BY_RANK,
        "HC",
        *groups[:3],
    ]


def test_vital_sign_thresholds_are_exclusive(spark, registers):
    boundary_cases = {
        "saps_tachycardia": ("saps3_hjartfrekvmax", 110, 111),
        "saps_bradycardia": ("saps3_hjartfrekvmax", 50, 49),
        "saps_hypotension": ("saps3_systbtmin", 90, 89),
        "saps_hypertension": ("saps3_systbtmin", 180, 181),
        "saps_acidosis": ("saps3_phmin", 7.25, 7.2499),
        "saps_hypothermia": ("saps3_kroppstempmax", 35, 34.999),
        "saps_hypoxia": ("saps3_pao2", 8, 7.999),
    }
    values = [
        {column: value}
        for column, *readings in boundary_cases.values()
        for value in (*readings, None)
    ]
    source = registers(
        sir_basdata=[make_stay(n) for n in range(len(values))],
        sir_saps3=[{"vtfid_lopnr": n, **value} for n, value in enumerate(values)],
    )
    flags_df = descriptives.saps_vital_flags(spark, source)
    respiratory_df = descriptives.respiratory_status(spark, source)
    rows = sorted(flags_df.join(respiratory_df, "vtfid_lopnr").collect())
    for index, flag in enumerate(boundary_cases):
        assert [row[flag] for row in rows[3 * index : 3 * index + 3]] == [0, 1, None]


def test_each_marker_code_sets_only_its_own_flag(spark, registers):
    respiratory = (1, 0, 0)
    hemodynamic = (0, 1, 0)
    high_dose = (0, 0, 1)
    no_flags = (0, 0, 0)
    marker_codes = [
        ("icd10", "J96 J80 j801", respiratory),
        ("kvakod", "GAA10 TGA35 TGA30 UGC12", respiratory),
        ("icd10", "I46 I490 I47 I21 R57 I71 I441 I442 I26 I31 I42 I50", hemodynamic),
        ("kvakod", "SQ351 SS199 DF025 DF027 DF028 FPE96 TFE00", hemodynamic),
        ("icd10", "J9 J81 I491 I49.0 I440 I443 XI46", no_flags),
        ("kvakod", "gaa10 GAA100 DF026 DG021", no_flags),
    ]
    cases = [
        (column, code, flags)
        for column, codes, flags in marker_codes
        for code in codes.split()
    ]
    cases += [("noradrenalin", "> 0,1", high_dose), ("noradrenalin", "> 0.1", no_flags)]
    rows = [
        {"vtfid_lopnr": n, column: code} for n, (column, code, _) in enumerate(cases)
    ]
    detail_tables = dict.fromkeys(["sir_diagnoser", "sir_atgarder", "sir_sofa"], rows)
    source = registers(
        sir_basdata=[make_stay(n) for n in range(len(cases))], **detail_tables
    )
    markers = collect_sorted_rows(descriptives.instability_markers(spark, source))
    assert [
        (*case[:2], row[1:]) for case, row in zip(cases, markers, strict=True)
    ] == cases


def test_protocol_file_adds_removes_and_reclassifies_patients(
    spark, registers, tmp_path
):
    rules = {"CUT": [{"procedures": ["AAK80"]}], "TBI": [{"primary": ["S06", "S09"]}]}
    protocol_path = tmp_path / "protocol.json"
    protocol_path.write_text(json.dumps({"dx_rules": rules, "tie_ranks": {"CUT": 1}}))
    codes = [(1, "S099", None), (2, "G919", ""), (3, "S061", ""), (3, "Z000", "aak80")]
    source = registers(
        par=[
            make_admission(lopnr, diagnos=diagnos, op=op)
            for lopnr, diagnos, op in codes
        ],
        sir_basdata=[make_stay(10 * lopnr, lopnr) for lopnr in (1, 2, 3)],
    )
    assert collect_sorted_rows(
        own_protocol_cohort(spark, source, protocol=protocol_path)
    ) == [
        (1, 10, 1, "TBI", None, None, None),
        (2, None, None, None, 20, 2, "HC"),
        (3, 30, 4, "CUT", 30, 3, "TBI"),
    ]
    assert Study.from_dict({}) == NEURO_STUDY


@pytest.mark.parametrize(
    "changes",
    [
        {"dx_rules": {}},
        {"dx_rules": ["TBI"]},
        {"dx_rules": {"TBI": [{}]}},
        {"dx_rules": {"TBI": [{"primary": "S06"}]}},
        {"dx_rules": {"TBI": [{"primary": ["s06"]}]}},
        {"dx_rules": {"TBI": [{"first": ["S06"]}]}},
        {"dx_rules": {"T'BI": [{"primary": ["S06"]}]}},
        {"tie_ranks": {"UNKNOWN": 1}},
        {"tie_ranks": {"TBI": "1"}},
    ],
)
def test_malformed_protocol_is_rejected_before_reading_registers(tmp_path, changes):
    protocol_path = tmp_path / "protocol.json"
    protocol_path.write_text(json.dumps(changes))
    with pytest.raises(ValueError, match="is not a study protocol"):
        own_protocol_cohort(None, "nowhere", protocol=protocol_path)


def test_protocol_file_overrides_only_specified_settings(spark, registers, tmp_path):
    source = registers(
        par=[
            make_admission(1, diagnos="I610", op="aac40"),
            make_admission(1, diagnos="Z000", sjukhus="71110"),
            make_admission(2, diagnos="G409"),
        ],
        dors=[make_death(2, 3, "I619")],
        sir_basdata=[make_stay(1, 1), make_stay(2, 2)],
        sir_saps3=[{"vtfid_lopnr": 1, "saps3_pao2": 8.5, "saps3_phmin": 7.27}] * 2,
        sir_sofa=[{"vtfid_lopnr": 1, "noradrenalin": ">0,1"}],
        sir_diagnoser=[
            {"vtfid_lopnr": 1, "icd10": "j690"},
            {"vtfid_lopnr": 2, "icd10": "I509"},
        ],
    )
    columns = (
        """vtfid_lopnr hadm_id dx_group saps_hypoxia saps_acidosis sofa_high_norepi_dose
        respiratory_instability_markers hemodynamic_instability_markers""".split()
    )
    assert collect_sorted_rows(own_definitions_stays(spark, source), *columns) == [
        (1, 1, "ASAH", 1, 1, 1, 1, 0),
        (2, 3, "ASAH", None, None, 0, 0, 0),
    ]
    protocol_path = tmp_path / "protocol.json"
    overrides = {
        "limits": {"hypoxia": 9},
        "markers": {"high_doses": []},
        "bleed_causes": [],
    }
    protocol_path.write_text(json.dumps(overrides))
    assert collect_sorted_rows(
        own_definitions_stays(spark, source, protocol_path), *columns
    ) == [
        (1, 2, "ICH", 1, 0, 0, 0, 0),
        (2, 3, "SEP", None, None, 0, 0, 1),
    ]


@pytest.mark.parametrize(
    "changes",
    [
        {"limits": {"hypoxia": "9"}},
        {"limits": {"hypoxia": True}},
        {"limits": {"hypoxia": float("nan")}},
        {"limits": {"fever": 38}},
        {"limits": [9]},
        {"markers": {"respiratory_diagnoses": "J96"}},
        {"markers": {"circulatory_procedures": ["x') OR true"]}},
        {"markers": {"high_doses": [1]}},
        {"aneurysm_procedures": None},
        {"tertiary_hospitals": [11001]},
    ],
)
def test_malformed_definitions_are_rejected_before_reading_registers(
    spark, tmp_path, changes
):
    protocol_path = tmp_path / "protocol.json"
    protocol_path.write_text(json.dumps(changes))
    with pytest.raises(ValueError, match="not a study protocol"):
        own_definitions_stays(spark, str(tmp_path / "nowhere"), protocol_path)
