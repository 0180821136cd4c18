"""Test sketches against exact results, and random sampling against its expected properties."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import collect_sorted_rows, run_sql, run_reference_sql
from wardlink.functions.draws import normal, uniform
from wardlink.plans.estimates import sampling, sketches
from wardlink.sources.registers import read_registers
from wardlink.sources.schemas import SCHEMAS
from wardlink.sources.store import TableStore


@pytest.fixture(params=["sample", "crowded"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_patient_counts_are_within_tolerance_for_all_cube_cells(spark, folder):
    exact = run_sql(
        folder,
        """SELECT coalesce(sjukhus, 'ALL') AS sjukhus, coalesce(y::TEXT, 'ALL') AS adm_year,
               count(*) AS n_admissions, count(DISTINCT lopnr) AS patients
           FROM (SELECT *, year(DATE '1970-01-01' + indatum) AS y FROM par)
           JOIN hospitals USING (sjukhus)
           WHERE lopnr IS NOT NULL AND alder >= 18 AND y >= 2010 GROUP BY CUBE (sjukhus, y)""",
    ).to_pandas()
    merged = (
        sketches.approx_patient_counts(spark, folder)
        .toPandas()
        .merge(exact, how="outer", validate="1:1")
    )
    assert (
        (merged.approx_patients - merged.patients).abs()
        <= np.maximum(0.03 * merged.patients, 1)
    ).all()


def test_persisted_sketches_can_be_filtered_and_reaggregated(spark, crowded, tmp_path):
    sketches.approx_patient_counts(spark, crowded, target=str(tmp_path))
    sketches_df = TableStore(spark, str(tmp_path)).read(sketches.PATIENT_SKETCHES)
    totals_df = sketches.count_patients(sketches_df.where("sjukhus LIKE '110%'")).where(
        "sjukhus = adm_year"
    )
    patient_ids = run_reference_sql(crowded, "study_admissions").lopnr.dropna()
    assert collect_sorted_rows(totals_df) == [
        ("ALL", "ALL", len(patient_ids), patient_ids.nunique())
    ]


def test_stay_length_quantiles_are_within_rank_error(spark, folder):
    stays = run_sql(
        folder, "FROM sir_basdata WHERE avdnamn IS NOT NULL AND vardtidminuter >= 0"
    ).to_pandas()
    durations = {
        unit: group.vardtidminuter.to_numpy()
        for unit, group in stays.groupby("avdnamn")
    }
    rows = collect_sorted_rows(sketches.approx_stay_length_quantiles(spark, folder))
    assert [row[:2] for row in rows] == [
        (unit, pct) for unit in sorted(durations) for pct in (25, 50, 75, 90, 99)
    ]
    for unit, pct, n, minutes in rows:
        assert n == len(durations[unit]) and minutes in durations[unit]
        assert (durations[unit] < minutes).sum() <= (pct / 100 + 0.001) * n + 1
        assert (durations[unit] <= minutes).sum() >= (pct / 100 - 0.001) * n - 1


def assert_dominant_codes(spark, folder):
    codes = run_reference_sql(folder, "admission_codes")
    actual = sketches.approx_frequent_codes(spark, folder).toPandas()
    for kind, occurrences in codes.groupby("code_kind"):
        frequencies = occurrences.code.value_counts(normalize=True)
        reported = actual[actual.code_kind == kind].set_index("code")
        assert (
            set(frequencies.index[frequencies >= 0.005])
            <= set(reported.index)
            <= set(frequencies.index[frequencies >= 0.004])
        )
        assert set(reported.n_total) == {len(occurrences)}
        assert (
            reported.approx_count / len(occurrences) - frequencies
        ).abs().max() <= 0.001


def test_frequent_codes_respect_frequency_threshold(spark, folder):
    assert_dominant_codes(spark, folder)


def test_frequent_codes_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, registers
):
    rows = [
        {
            "diagnos": " ".join(
                [*(f"R{n}X{i}" for i in range(97)), "I601", f"S{n % 2}", f"T{n % 3}"]
            )
        }
        for n in range(900)
    ]
    assert_dominant_codes(spark, registers(par=rows))


def test_chart_review_samples_up_to_twenty_admissions_per_group(spark, folder):
    admissions = run_reference_sql(folder, "admission_dx_groups")
    sampled = sampling.chart_review_sample(spark, folder).toPandas()
    assert len(sampled.merge(admissions, validate="1:1")) == len(sampled)
    for group, size in admissions.dx_group.value_counts().items():
        stratum = sampled[sampled.dx_group == group]
        assert sorted(stratum.draw_no) == list(range(1, min(size, 20) + 1))
        assert set(stratum.group_size) == {
            size
        } and stratum.sampling_weight.sum() == pytest.approx(size)
    ranked = admissions.assign(
        place=admissions.groupby("dx_group").hadm_id.rank(pct=True)
    )
    assert sampled.merge(ranked).place.mean() == pytest.approx(0.5, abs=0.08)


def test_controls_are_assigned_round_robin_within_strata(spark, folder):
    def group_by_stratum(lopnr, is_female, age, epoch_day):
        year = pd.to_datetime(epoch_day, unit="D").dt.year
        return {
            key: sorted(patient_ids)
            for key, patient_ids in lopnr.groupby(
                [is_female.astype(int), age // 10, year]
            )
        }

    cohort = run_reference_sql(folder, "cohort_index_stays")
    cases = group_by_stratum(
        cohort.lopnr, cohort.sex_female, cohort.age, cohort.par_adm_date
    )
    candidates = (
        run_reference_sql(folder, "numbered_admissions")
        .sort_values("hadm_id")
        .dropna(subset="lopnr")
        .drop_duplicates("lopnr")
    )
    candidates = candidates[
        ~candidates.lopnr.isin(run_sql(folder, "FROM sir_basdata")["lopnr"].to_pylist())
    ]
    controls = group_by_stratum(
        candidates.lopnr, candidates.kon != "1", candidates.alder, candidates.indatum
    )
    expected = [
        (case_ids[i % len(case_ids)], i // len(case_ids) + 1, *stratum)
        for stratum, case_ids in cases.items()
        for i in range(min(3 * len(case_ids), len(controls.get(stratum, []))))
    ]
    matches = collect_sorted_rows(sampling.matched_controls(spark, folder))
    assert [
        (case, control_no, *stratum) for case, control_no, _, *stratum in matches
    ] == sorted(expected)
    assert all(
        control in controls[tuple(stratum)] for _, _, control, *stratum in matches
    )
    assert len({match[2] for match in matches}) == len(matches)


def test_bootstrap_matches_analytic_standard_error_of_mean(spark, folder):
    patients = run_reference_sql(folder, "cohort_summary").query("sir_total_time >= 0")
    durations = {
        dx_group: group.sir_total_time
        for dx_group, group in patients.groupby("dx_group")
    }
    rows = collect_sorted_rows(sampling.bootstrap_stay_length_intervals(spark, folder))
    assert [row[0] for row in rows] == sorted(durations)
    for dx_group, n, mean, std_error, ci_low, ci_high in rows:
        minutes = durations[dx_group]
        assert (n, mean) == pytest.approx((len(minutes), minutes.mean()))
        assert minutes.min() <= ci_low <= ci_high <= minutes.max()
        if n >= 30:
            expected = minutes.std(ddof=0) / np.sqrt(n)
            assert std_error == pytest.approx(expected, rel=0.15)
            assert (
                ci_low < mean < ci_high
                and 3 * expected < ci_high - ci_low < 4.6 * expected
            )


@pytest.mark.parametrize(
    "job",
    [
        sampling.chart_review_sample,
        sampling.matched_controls,
        sampling.bootstrap_stay_length_intervals,
    ],
)
def test_sampling_depends_on_seed_but_not_row_order(spark, sample, job):
    shuffled_tables = {
        name: df.repartition(3)
        for name, df in read_registers(spark, sample, SCHEMAS).items()
    }
    baseline = collect_sorted_rows(job(spark, sample))
    assert collect_sorted_rows(job(spark, shuffled_tables)) == baseline
    assert collect_sorted_rows(job(spark, sample, seed=2)) != baseline


def test_hash_based_random_values_have_expected_mean_and_variance(spark):
    random_df = spark.range(200_000).selectExpr(
        f"{uniform(1, 'id')} AS u", f"{normal(1, 'id')} AS z"
    )
    samples = random_df.toPandas()
    assert list(samples.mean()) == pytest.approx([0.5, 0], abs=0.01)
    assert list(samples.var()) == pytest.approx([1 / 12, 1], rel=0.02)
