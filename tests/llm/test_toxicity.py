"""Test the ordinal model's fit against known parameters and its predictions against held-out labels."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex

from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm.made_up import DOCUMENTS_SCHEMA, random_words
from wardlink.llm import toxicity
from wardlink.llm.ordinal import SparseMatrix, fit_ordinal
from wardlink.llm.queries import document_severity, read_table, train_severity_model
from wardlink.llm.toxicity import (
    SeverityModel,
    TrainingConfig,
    drop_toxic,
    fit_severity,
    with_severity,
)
from wardlink.session import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2, 0, 1, 3, 0.5])
    thresholds = np.array([0.5, 1.5, 4])
    features = rng.poisson(0.3, (30_000, 5)).astype(float)
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        SparseMatrix(*features.nonzero(), features[features != 0]),
        5,
        levels,
        penalty=0.1,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.r_[weights, thresholds], abs=0.08
    )


def test_model_trained_on_capped_sample_predicts_held_out_grades(spark):
    # The toxic terms are synthetic.
    rng = random.Random(2)
    toxic_terms = ["Grok!", "ZARB,", "flümp"]
    rows = []
    for doc_id in range(900):
        grade = rng.choice([0, 0, 0, 1, 2, 5])
        words = random_words(rng, 60, 300) + rng.choices(toxic_terms, k=2 * grade**2)
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), grade))
    docs = create_small_dataframe(spark, rows, f"{DOCUMENTS_SCHEMA}, truth int")
    labels = docs.where("doc_id < 600")
    model = fit_severity(
        docs, labels, TrainingConfig(max_examples=400), grade_column="truth"
    )
    predictions = with_severity(docs.where("doc_id >= 600"), model).toPandas()
    assert model.grades == (0, 1, 2, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert (predictions.grade == predictions.truth).mean() > 0.95
    assert (predictions.severity - predictions.truth).abs().mean() < 0.1
    assert (predictions.toxic == (predictions.truth > 0)).all()


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_folder
):
    docs, labels = (
        read_table(spark, f"{data_folder}/sf0.1", t) for t in ("documents", "labels")
    )
    model = train_severity_model(docs, labels.where("doc_id % 4 != 0"))
    held_out = labels.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth")
    predictions = (
        with_severity(docs.join(held_out, "doc_id"), model).drop("text").toPandas()
    )
    assert model.grades == (0, 1, 2)
    assert (
        predictions.toxic[predictions.truth].mean() > 0.85
        and predictions.toxic[~predictions.truth].mean() < 0.01
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark):
    model = SeverityModel((0, 1), (3.0,), {"grok": 200.0})
    rows = [(1, None), (2, ""), (None, "?"), (3, "grok"), (3, "grok")]
    rows.append((4, "a " * 1_500_000 + "GROK"))
    docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 AS toxic"
    )
    assert collect_sorted_rows(with_severity(docs, model).where("toxic"), "doc_id") == [
        (3,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(drop_toxic(docs, model)) == [
        (None, "?", 7),
        (1, None, 7),
        (2, "", 7),
    ]
    assert with_severity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "grade"),
    [([], 0), ([(1, 0), (1, 2), (2, None), (None, 1), (3, 1), (9, 1)], 2)],
)
def test_fits_constant_model_with_fewer_than_two_valid_grades(spark, labels, grade):
    docs = create_small_dataframe(
        spark, [(1, "a"), (2, "b"), (3, None)], DOCUMENTS_SCHEMA
    )
    predictions = with_severity(
        docs, fit_severity(docs, create_small_dataframe(spark, labels, LABELS_SCHEMA))
    )
    assert (
        collect_sorted_rows(predictions, "severity", "toxic")
        == [(grade, grade > 0)] * 3
    )


def reference_features(text):
    tokens = re.findall(r"[^ \t-\r]+", text or "")
    normalized_words = regex.findall(r"[\p{L}\p{N}\p{M}]+", " ".join(tokens).lower())
    term_counts = Counter(
        f"{word[:n]}*" for word in normalized_words for n in (4, 6) if len(word) >= n
    )
    term_counts.update(normalized_words)
    return {
        term: math.sqrt(count) / len(tokens) ** 0.25
        for term, count in term_counts.items()
    }


def test_query_severity_matches_reference_expected_grade(spark, sample):
    docs, labels = (
        read_table(spark, sample, table) for table in ("documents", "labels")
    )
    model = train_severity_model(docs, labels)

    def compute_expected_grade(text):
        score = sum(
            model.weights.get(term, 0) * x
            for term, x in reference_features(text).items()
        )
        cdf = [
            0,
            *(1 / (1 + math.exp(score - threshold)) for threshold in model.thresholds),
            1,
        ]
        return np.diff(cdf) @ model.grades

    expected = {
        n: compute_expected_grade(text)
        for n, text in collect_by_key(docs, "doc_id", "text").items()
    }
    actual = collect_by_key(document_severity(spark, sample), "doc_id", "severity")
    assert actual == pytest.approx(expected, abs=1e-9) and max(actual.values()) > 1


def test_fit_is_local_maximum_of_penalized_log_likelihood():
    rng = np.random.default_rng(3)
    features = rng.poisson(0.5, (500, 3)).astype(float)
    levels = np.searchsorted(
        [0, 2], features @ [2, -1, 1] + rng.logistic(size=len(features))
    )

    def compute_objective(params):
        thresholds = np.r_[-np.inf, params[3:], np.inf]
        cdf = 1 / (1 + np.exp((features @ params[:3])[:, None] - thresholds))
        return (
            np.log(np.diff(cdf)[range(len(levels)), levels]).sum()
            - 2 * params[:3].sum()
        )

    fitted_params = np.concatenate(
        fit_ordinal(
            SparseMatrix(*features.nonzero(), features[features != 0]), 3, levels, 2
        )
    )
    perturbed_params = [
        params
        for params in fitted_params + 0.03 * np.r_[np.eye(5), -np.eye(5)]
        if min(params[:3]) >= 0
    ]
    assert fitted_params[1] == 0 and compute_objective(fitted_params) > max(
        map(compute_objective, perturbed_params)
    )


@pytest.mark.parametrize("max_entries", [2_000_000, 500_000])
def test_max_entries_downsamples_examples_without_dropping_terms(
    spark, monkeypatch, max_entries
):
    # The toxic terms are synthetic.
    toxic_terms = [f"x{n}" for n in range(21_000)]
    rows = [
        (n, " ".join([f"d{n}", *toxic_terms * (n < 30)]), int(n < 30))
        for n in range(150)
    ]
    docs = create_small_dataframe(spark, rows, f"{DOCUMENTS_SCHEMA}, grade int")
    captured_sizes = []

    def fake_fit_ordinal(features, n_features, levels, penalty):
        captured_sizes.extend((len(features.values), n_features, len(levels)))
        return np.ones(n_features), np.ones(1)

    monkeypatch.setattr(toxicity, "fit_ordinal", fake_fit_ordinal)
    model = fit_severity(docs, docs, TrainingConfig(max_entries=max_entries))
    n_entries, _, n_examples = captured_sizes
    assert set(model.weights) == set(reference_features(" ".join(toxic_terms)))
    assert n_entries <= max_entries and (n_examples == len(rows)) == (
        max_entries == 2_000_000
    )


def test_score_at_threshold_gets_lower_grade(spark):
    model = SeverityModel((0, 1), (3.0,), {"ugh": 3.0})
    predictions = with_severity(
        create_small_dataframe(spark, [(1, "ugh")], DOCUMENTS_SCHEMA), model
    )
    assert collect_sorted_rows(predictions, "severity", "grade", "toxic") == [
        (0.5, 0, False)
    ]
