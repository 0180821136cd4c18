"""Test fitted models against a reference optimiser, and predictions against held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    collect_by_key,
    collect_sorted_rows,
    run_sql,
    run_reference_sql,
)
from tests.made_up import make_admission, make_stay
from wardlink.operators.cox import fit_cox
from wardlink.operators.regression import Fit, fit_logistic
from wardlink.plans.models import (
    arrival,
    calibration,
    dx_prediction,
    effects,
    multiple_imputation,
)
from wardlink.session import create_small_dataframe
from wardlink.sources.registers import read_registers
from wardlink.sources.schemas import SCHEMAS

START_OF_2020 = 1577836800


@pytest.fixture(params=["sample", "crowded"])
def folder(request):
    return request.getfixturevalue(request.param)


def minimize_convex(loss, num_params):
    """Return the minimiser of a convex loss using Newton's method with complex-step gradients."""
    axes = np.eye(num_params)

    def gradient(params):
        return np.array([loss(params + 1e-20j * axis).imag * 1e20 for axis in axes])

    params = np.zeros(num_params)
    for _ in range(12):
        hessian = [
            (gradient(params + 1e-5 * axis) - gradient(params - 1e-5 * axis)) / 2e-5
            for axis in axes
        ]
        params = params - np.linalg.solve(hessian, gradient(params))
    assert np.abs(gradient(params)).max() < 1e-7
    return params


def fit_reference_logistic(features, labels):
    x = np.column_stack([np.ones(len(features)), features.to_numpy(float)])
    y = labels.to_numpy(float)
    coefficients = minimize_convex(
        lambda b: (np.log(1 + np.exp(x @ b)) - y * (x @ b)).sum() + b[1:] @ b[1:] / 2,
        x.shape[1],
    )
    return coefficients[1:], 1 / (1 + np.exp(-x @ coefficients))


def case_mix_features(patients):
    return pd.DataFrame(
        {
            "age_10": patients.age / 10,
            "sex_female": patients.sex_female,
            "saps_10": patients.saps_total_score / 10,
            "any_amv": patients.any_amv,
        }
    )


def complete_cases(folder):
    return run_reference_sql(folder, "cohort_summary").query(
        "saps_total_score.notna() and age <= 120"
    )


def area_under_curve(scores, labels):
    n_positive = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labels) - n_positive)
    )


def test_odds_ratios_minimise_the_penalised_loss(spark, folder):
    patients = complete_cases(folder)
    features = (
        case_mix_features(patients)
        .join(pd.get_dummies(patients.dx_group, prefix="dx"))
        .drop(columns="dx_TBI", errors="ignore")
    )
    coefficients, _ = fit_reference_logistic(features, patients.d30)
    model_df = effects.mortality_odds_model(spark, folder)
    assert collect_by_key(model_df, "term", "odds_ratio") == pytest.approx(
        dict(zip(features, np.exp(coefficients))), rel=1e-8
    )
    assert set(collect_sorted_rows(model_df, "n_patients", "n_deaths")) == {
        (len(patients), patients.d30.sum())
    }


def test_hazard_ratios_minimise_the_penalised_cox_loss(spark, folder):
    patients = complete_cases(folder).merge(run_reference_sql(folder, "follow_up"))
    features = case_mix_features(patients).assign(dnr=patients.dnr)
    x = features.to_numpy(float)
    died = patients.died.to_numpy()
    strata = patients.dx_group.to_numpy()
    time = patients.time_days.to_numpy()
    at_risk = (strata[died, None] == strata) & (time[died, None] <= time)
    coefficients = minimize_convex(
        lambda b: (np.log(at_risk @ np.exp(x @ b)) - x[died] @ b).sum() + b @ b / 2, 5
    )
    model_df = effects.survival_hazard_model(spark, folder)
    assert collect_by_key(model_df, "term", "hazard_ratio") == pytest.approx(
        dict(zip(features, np.exp(coefficients))), rel=1e-8
    )
    assert set(collect_sorted_rows(model_df, "n_patients", "n_deaths")) == {
        (len(patients), died.sum())
    }


def test_overlap_weights_balance_the_discharge_groups(spark, folder):
    stays = run_reference_sql(folder, "live_discharges").query(
        "saps_total_score.notna()"
    )
    flags = stays.filter(regex="any_amv|dnr|_instability_markers")
    coefficients, propensity = fit_reference_logistic(
        flags.assign(saps=stays.saps_total_score / 10), stays.icu_discharge_afterhours
    )
    stays = stays.assign(
        weight=np.where(stays.icu_discharge_afterhours == 1, 1 - propensity, propensity)
    )
    expected = [
        (afterhours, len(group), group.weight.sum(), group.returned_72h.mean())
        + tuple(
            np.average(
                group[["returned_72h", "saps_total_score"]],
                axis=0,
                weights=group.weight,
            )
        )
        for afterhours, group in stays.groupby("icu_discharge_afterhours")
    ]
    actual = collect_sorted_rows(effects.after_hours_weighted_effect(spark, folder))
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-8)
    # An unpenalised fit would balance perfectly; the L2 penalty leaves exactly this imbalance.
    assert actual[1][-1] - actual[0][-1] == pytest.approx(
        10 * coefficients[-1] / actual[0][2], rel=1e-4
    )


def test_models_return_no_rows_for_single_class_outcome(spark, registers):
    source = registers(
        par=[make_admission(lopnr) for lopnr in (1, 2)],
        sir_basdata=[make_stay(lopnr, lopnr) for lopnr in (1, 2)],
        sir_saps3=[
            {"vtfid_lopnr": lopnr, "saps3_score": 40 + lopnr} for lopnr in (1, 2)
        ],
    )
    assert effects.mortality_odds_model(spark, source).isEmpty()
    assert effects.survival_hazard_model(spark, source).isEmpty()
    assert effects.after_hours_weighted_effect(spark, source).isEmpty()
    assert multiple_imputation.multiply_imputed_mortality_odds(spark, source).isEmpty()


def test_fits_handle_perfect_separation_constant_features_and_outliers(spark):
    rows = [(float(x), 3.0, int(x > 5), 20 - x) for x in range(10)] + [
        (900.0, 3.0, 1, 1)
    ]
    df = create_small_dataframe(spark, rows, "x double, fixed double, y int, t int")
    (logistic,) = fit_logistic(df, ["x", "fixed"], "y")
    cox = fit_cox(df, ["x", "fixed"], stratum="'all'", time="t", event="y")
    for x_coef, fixed_coef in (logistic.coefficients[1:], cox.coefficients):
        assert 0.5 < x_coef < 3 and fixed_coef == pytest.approx(0, abs=1e-7)


def test_calibration_weights_match_patient_level_raking(spark, folder):
    def load_patients(query_name):
        patients = run_reference_sql(folder, query_name)
        return patients.assign(band=np.digitize(patients.age, [50, 65, 80]), weight=1.0)

    patients = load_patients("cohort_index_stays")
    population = load_patients("all_site_cohort")
    margins = ["sex_female", "band", "dx_group"]
    for margin in margins:
        population = population[population[margin].isin(patients[margin])]
    for margin in margins * 25:
        target = patients[margin].map(population[margin].value_counts())
        patients["weight"] *= (
            target / patients.groupby(margin).weight.transform("sum")
        ).fillna(0)
    actual = collect_by_key(
        calibration.cohort_calibration_weights(spark, folder), "lopnr", "weight"
    )
    assert actual == pytest.approx(dict(zip(patients.lopnr, patients.weight)))


def test_raking_assigns_zero_weight_to_categories_missing_from_population():
    weights = calibration.rake(
        {(0, "A"): 2, (1, "B"): 1}, {(0, "A"): 6, (1, "C"): 50}, sweeps=3
    )
    assert weights == {(0, "A"): 3.0, (1, "B"): 0.0}


def test_risk_scores_are_calibrated_and_beat_saps3_auc_on_holdout(spark, sample):
    holdout = run_reference_sql(sample, "stay_outcomes").merge(
        run_reference_sql(sample, "stays_on_arrival"), on="vtfid_lopnr"
    )
    holdout = holdout.query("start_year >= 2020 and saps3_score.notna()")
    scored = arrival.mortality_risk_scores(spark, sample).toPandas()
    stays = scored.merge(holdout, on=["vtfid_lopnr", "died_30d"], validate="1:1")
    assert len(stays) == len(scored) == len(holdout) and stays.risk.between(0, 1).all()
    assert stays.risk.mean() == pytest.approx(stays.died_30d.mean(), abs=0.03)
    assert area_under_curve(stays.risk, stays.died_30d) > area_under_curve(
        stays.saps3_score, stays.died_30d
    )


def test_risk_scores_have_no_label_leakage(spark, crowded):
    tables = read_registers(spark, crowded, SCHEMAS)
    is_holdout = F.expr(f"inskrtidpunkt >= {START_OF_2020} AND lopnr IS NOT NULL")
    masked_patient_id = F.when(is_holdout, -77).otherwise(F.col("lopnr"))
    tables["sir_basdata"] = tables["sir_basdata"].withColumn("lopnr", masked_patient_id)
    baseline_df, no_deaths_df = (
        arrival.mortality_risk_scores(spark, source) for source in (crowded, tables)
    )
    assert collect_sorted_rows(baseline_df, "died_30d") != collect_sorted_rows(
        no_deaths_df, "died_30d"
    )
    assert collect_by_key(baseline_df, "vtfid_lopnr", "risk") == pytest.approx(
        collect_by_key(no_deaths_df, "vtfid_lopnr", "risk")
    )


def test_risk_defaults_to_one_half_without_training_data(spark, registers):
    source = registers(
        sir_basdata=[make_stay(1, inskrtidpunkt=START_OF_2020)],
        sir_saps3=[{"vtfid_lopnr": 1, "saps3_score": 50}],
    )
    assert collect_sorted_rows(arrival.mortality_risk_scores(spark, source)) == [
        (1, 0, 0.5)
    ]


def test_imputation_beats_mean_baseline_on_masked_values(spark, sample):
    assessments_df = read_registers(spark, sample, ["sir_saps3"])["sir_saps3"]
    ground_truth = (
        assessments_df.distinct()
        .toPandas()
        .melt("vtfid_lopnr", arrival.VITAL_SIGNS, "variable_name", "truth")
    )
    mask_exprs = [
        f"if(pmod(hash(vtfid_lopnr), 8) = {n}, NULL, {column}) AS {column}"
        for n, column in enumerate(arrival.VITAL_SIGNS)
    ]
    masked_df = assessments_df.selectExpr(
        *assessments_df.drop(*arrival.VITAL_SIGNS).columns, *mask_exprs
    )
    imputed = (
        arrival.saps_imputation(spark, {"sir_saps3": masked_df})
        .toPandas()
        .merge(ground_truth, validate="1:1")
    )
    assert len(imputed) == len(ground_truth) and imputed.filled.equals(
        imputed.observed.fillna(imputed.predicted)
    )
    normalised_rmses = []
    for _, group in imputed.groupby("variable_name"):
        assert group.predicted.between(group.observed.min(), group.observed.max()).all()
        holdout = group.query("observed.isna() and truth.notna()")
        normalised_rmses.append(
            np.sqrt(((holdout.predicted - holdout.truth) ** 2).mean())
            / holdout.truth.std(ddof=0)
        )
    assert np.mean(normalised_rmses) < 0.95


def test_imputation_excludes_target_from_features_and_leaves_unobserved_vitals_null(
    spark, registers
):
    rows = [
        {"vtfid_lopnr": n, "saps3_score": 50, "saps3_systbtmin": sbp}
        for n, sbp in enumerate([80, 140, None])
    ]
    imputed_df = arrival.saps_imputation(spark, registers(sir_saps3=rows))
    sbp_df = imputed_df.where("variable_name = 'saps3_systbtmin'")
    assert collect_by_key(sbp_df, "vtfid_lopnr", "predicted") == pytest.approx(
        {0: 110, 1: 110, 2: 110}
    )
    assert collect_sorted_rows(imputed_df.subtract(sbp_df), "filled") == [(None,)] * 9


def test_clustering_converges_with_low_within_cluster_variance(spark, sample):
    feature_cols = [*arrival.VITAL_SIGNS, "saps3_score"]
    complete_assessments = (
        run_sql(sample, "SELECT DISTINCT * FROM sir_saps3")
        .to_pandas()
        .dropna(subset=feature_cols)
    )
    stays = (
        arrival.physiology_clusters(spark, sample)
        .toPandas()
        .merge(complete_assessments, how="outer", validate="1:1")
    )
    z_scores = (stays[feature_cols] - stays[feature_cols].mean()) / stays[
        feature_cols
    ].std(ddof=0)
    centroids = z_scores.groupby(stays.cluster_no).mean()
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(
        stays.distance, distances[stays.index, stays.cluster_no - 1], atol=1e-9
    )
    assert (distances.argmin(axis=1) == stays.cluster_no - 1).mean() > 0.97
    assert (stays.distance**2).sum() < 0.6 * (z_scores**2).sum().sum()


def test_single_stay_forms_singleton_cluster(spark, registers):
    complete_row = {"vtfid_lopnr": 1, "saps3_score": 50} | dict.fromkeys(
        arrival.VITAL_SIGNS, 40
    )
    source = registers(
        sir_saps3=[complete_row, complete_row, {"vtfid_lopnr": 2, "saps3_score": 50}]
    )
    assert collect_sorted_rows(arrival.physiology_clusters(spark, source)) == [
        (1, 1, 0)
    ]


def test_dx_group_prediction_meets_accuracy_threshold_on_holdout(spark, sample):
    holdout = run_reference_sql(sample, "links_ranked_time_first").query(
        f"dx_order == 1 and inskrtidpunkt >= {START_OF_2020}"
    )
    expected = dict(zip(holdout.vtfid_lopnr, holdout.dx_group)) | dict.fromkeys(
        run_reference_sql(sample, "unlinked_stays").vtfid_lopnr
    )
    rows = collect_sorted_rows(dx_prediction.dx_group_prediction(spark, sample))
    assert [row[:2] for row in rows] == sorted(expected.items())
    assert all(predicted for _, _, predicted in rows)
    assert np.mean([label == predicted for _, label, predicted in rows if label]) > 0.65


def test_prediction_trains_on_earlier_labels_and_ignores_code_order_and_duplicates(
    spark, registers
):
    day_in_2021 = 2100
    codes = {
        1: ["I601"],
        2: ["S061"],
        3: ["S065"],
        4: ["i60.1", "I601", "NEW"],
        5: ["NEW I601"],
        6: [],
    }
    source = registers(
        par=[
            make_admission(1, diagnos="I601"),
            make_admission(2),
            make_admission(3),
            make_admission(4, day_in_2021, "G409"),
        ],
        sir_basdata=[
            make_stay(n, n, (day_in_2021 * 24 if n == 4 else 0, None)) for n in codes
        ],
        sir_diagnoser=[
            {"vtfid_lopnr": n, "icd10": code} for n in codes for code in codes[n]
        ],
    )
    actual = collect_sorted_rows(dx_prediction.dx_group_prediction(spark, source))
    assert actual == [(4, "SEP", "ASAH"), (5, None, "ASAH"), (6, None, "TBI")]


def test_pooled_confidence_intervals_contain_complete_data_odds_ratios(spark, sample):
    tables = read_registers(spark, sample, SCHEMAS)
    baseline_odds_ratios = collect_by_key(
        effects.mortality_odds_model(spark, tables), "term", "odds_ratio"
    )
    scores_df = tables["sir_saps3"].withColumnRenamed("saps3_score", "score")
    tables["sir_saps3"] = scores_df.selectExpr(
        "*", "if(hash(vtfid_lopnr) % 3 = 0, NULL, score) AS saps3_score"
    )
    model_df = multiple_imputation.multiply_imputed_mortality_odds(spark, tables)
    pooled = model_df.toPandas().set_index("term")
    assert (
        pd.Series(baseline_odds_ratios)[pooled.index]
        .between(pooled.ci_low, pooled.ci_high)
        .all()
    )
    assert pooled.missing_information.idxmax() == "saps_10"
    assert set(pooled.n_patients) == {
        len(run_reference_sql(sample, "cohort_index_stays").query("age <= 120"))
    }
    assert pooled.n_imputed.min() > pooled.n_patients.min() / 3


def test_imputed_values_match_regression_mean_and_residual_variance(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=3000)
    y = 10 + 4 * x + rng.normal(scale=2, size=3000)
    rows = [(n, x[n], None if x[n] > 0.5 else y[n]) for n in range(3000)]
    df = create_small_dataframe(spark, rows, "lopnr bigint, x double, y double")
    imputations = multiple_imputation.generate_imputations(
        df, "y", ["x"], 5, seed=1
    ).toPandas()
    observed = imputations.query("x <= 0.5")
    imputed = imputations.query("x > 0.5")
    assert len(imputations) == 15000 and (observed.y == y[observed.lopnr]).all()
    residuals = imputed.y - 10 - 4 * imputed.x
    assert (residuals.mean(), residuals.std()) == pytest.approx((0, 2), abs=0.3)


def test_pooling_includes_between_imputation_variance():
    fits = [Fit(np.array([b, 2.0]), np.diag([0.0, 4.0]), 0, 0) for b in (-1, 1) * 5]
    only_between, only_within = multiple_imputation.pool_estimates(fits)
    std_error = np.sqrt(1.1 * 10 / 9)
    assert only_between == pytest.approx(
        [0, std_error, 2.262157 * std_error, 1], rel=2e-4
    )
    assert only_within == pytest.approx([2, 2, 2 * 1.959964, 0])
