"""Test the dqds solver and whitening against dense linear algebra and exact arithmetic."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.compare import collect_sorted_rows
from wardlink.llm import whitening
from wardlink.llm.bidiagonal import bidiagonalise, dqds, truncated_svd
from wardlink.llm.digests import whitened_components
from wardlink.llm.whitening import fit_whitening, identity_error, with_whitened
from wardlink.session import create_small_dataframe
from wardlink.sources.store import TableStore

SPECTRA = {
    "even": np.linspace(2, 1, 40),
    "graded": np.logspace(0, -9, 40),
    "all equal": np.ones(40),
    "ties": np.repeat([5.0, 3.0, 1e-3, 0.0], 10),
    "near ties": np.repeat([2.0, 1.0], 20) + np.tile(np.logspace(-5, -17, 20), 2),
}


def random_orthogonal_matrix(rng, size):
    return np.linalg.qr(rng.normal(size=(size, size)))[0]


def table(spark, vectors, element_type="double"):
    return create_small_dataframe(
        spark,
        list(enumerate(vectors)),
        f"vec_id bigint, embedding array<{element_type}>",
    )


def assert_valid_svd(matrix):
    expected = np.linalg.svd(matrix, compute_uv=False)
    values, vectors = truncated_svd(matrix, floor=1e-11 * expected[0])
    tolerance = {"abs": 1e-11 * max(expected[0], expected[0] ** 2)}
    assert values == pytest.approx(
        expected[expected > 1e-11 * expected[0]], **tolerance
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-12)
    assert matrix.T @ (matrix @ vectors) == pytest.approx(
        vectors * values**2, **tolerance
    )


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_svd_handles_ill_conditioned_and_clustered_spectra(spectrum):
    rng = np.random.default_rng(1)
    assert_valid_svd(np.diag(SPECTRA[spectrum]))
    for _ in range(5):
        assert_valid_svd(
            random_orthogonal_matrix(rng, 40)
            * SPECTRA[spectrum]
            @ random_orthogonal_matrix(rng, 40)
        )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 7).flatmap(
        lambda n: arrays(int, (n, n), elements=st.integers(-2, 2))
    )
)
def test_svd_handles_small_integer_matrices_with_zeros_and_ties(matrix):
    assert_valid_svd(matrix.astype(float))


def test_bidiagonalisation_preserves_gram_matrix():
    matrix = np.random.default_rng(2).normal(size=(9, 9))
    diagonal, superdiagonal, right_transform = bidiagonalise(matrix)
    reconstructed = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ right_transform.T
    assert reconstructed.T @ reconstructed == pytest.approx(matrix.T @ matrix)


def test_dqds_computes_tiny_eigenvalues_to_high_relative_accuracy():
    rng = np.random.default_rng(3)
    q = 10 ** rng.uniform(-40, 0, 12)
    e = 10 ** rng.uniform(-40, 0, 11)

    def count_eigenvalues_below(shift):
        """Count the negative pivots of the shifted matrix using exact arithmetic."""
        pivots = [Fraction(q[0]) - Fraction(shift)]
        for q_prev, e_prev, q_curr in zip(
            *(map(Fraction, entries) for entries in (q, e, q[1:]))
        ):
            pivots.append(
                q_curr + e_prev - Fraction(shift) - q_prev * e_prev / pivots[-1]
            )
        return sum(pivot < 0 for pivot in pivots)

    eigenvalues = dqds(q, e)[::-1]
    assert eigenvalues[0] < 1e-40 * eigenvalues[-1]
    for i, value in enumerate(eigenvalues):
        assert [
            count_eigenvalues_below(value * (1 + sign * 1e-13)) for sign in (-1, 1)
        ] == [i, i + 1]


def test_tree_merge_preserves_low_variance_components_with_large_mean(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "MERGE_NUMBERS", 1)
    rng = np.random.default_rng(4)
    vectors = (
        rng.normal(size=(900, 8))
        * np.logspace(3, -6, 8)
        @ random_orthogonal_matrix(rng, 8)
        + 1e4
    )
    df = table(spark, vectors.tolist()).repartition(12)
    model = fit_whitening(df)
    centred = vectors - 1e4 - (vectors - 1e4).mean(axis=0)
    assert model.deviations == pytest.approx(np.linalg.svd(centred)[1] / 30, rel=1e-6)
    whitened_df = with_whitened(df, model)
    covariance = np.cov(
        [row.whitened for row in whitened_df.collect()], rowvar=False, bias=True
    )
    error = np.abs(covariance - np.eye(8)).max()
    assert error < 1e-5 and identity_error(whitened_df) == pytest.approx(
        error, abs=1e-7
    )


def test_components_match_covariance_eigendecomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 40)) * np.linspace(5, 30, 40)).astype(
        int
    ) + 1_000_000
    vectors[:100] = vectors[0]
    result = whitened_components(table(spark, vectors.tolist(), "bigint"))
    assert result.dtypes[1:4] == [
        ("component", "int"),
        ("n", "bigint"),
        ("deviation", "bigint"),
    ]
    result = result.toPandas().sort_values(["vec_id", "component"])

    scaled_centred = 300 * vectors - vectors.sum(axis=0)
    variances, axes = (
        array[..., ::-1]
        for array in np.linalg.eigh(scaled_centred.T @ scaled_centred / 300**3)
    )
    expected = (scaled_centred / 300 @ axes / np.sqrt(variances))[:, :32]
    whitened = result.whitened.to_numpy().reshape(300, 32)
    assert whitened == pytest.approx(
        expected * np.sign(expected[0] * whitened[0]), abs=1e-10
    )
    assert list(result.component[:32]) == list(range(1, 33)) and set(result.n) == {300}
    assert list(result.deviation[::32]) == list((scaled_centred**2).sum(axis=1))
    assert list(result.explained[:32]) == pytest.approx(
        variances[:32] / variances.sum(), rel=1e-12
    )
    assert result.identity_error.nunique() == 1 and result.identity_error.max() < 1e-12


def test_skips_invalid_vectors_and_replaces_conflicting_columns(spark):
    valid_vectors = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0] * 20_000,
    ]
    df = table(spark, valid_vectors + invalid_vectors).selectExpr(
        "*", "1 whitened", "2 vector", "3 place"
    )
    model = fit_whitening(df)
    assert model.count == 4 and model.explained == pytest.approx([0.5, 0.5])
    whitened = [
        vector
        for _, vector in collect_sorted_rows(
            with_whitened(df, model), "vec_id", "whitened"
        )
    ]
    assert np.linalg.norm(whitened[:4], axis=1) == pytest.approx(math.sqrt(2))
    assert whitened[4:] == [None] * len(invalid_vectors)
    with pytest.raises(ValueError, match="these have 20000"):
        fit_whitening(table(spark, invalid_vectors))


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([None], 0),
        ([[7, 1, 2]] * 3, 0),
        ([[n, 2 * n, 5] for n in range(9)], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    components_df = whitened_components(table(spark, vectors, "bigint"))
    assert components_df.count() == components * len(vectors)


@pytest.mark.parametrize("count", [0, 1, 40])
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, count):
    vectors = (1e6 + np.random.default_rng(7).normal(size=(count + 3, 6))).tolist()
    model = fit_whitening(table(spark, vectors[:count]), 4)
    new_df = table(spark, vectors[count:])
    whitening.write_whitening(model, TableStore(spark, str(tmp_path)))
    loaded_model = whitening.read_whitening(TableStore(spark, str(tmp_path)))
    assert all(
        np.array_equal(vars(loaded_model)[name], value)
        for name, value in vars(model).items()
    )
    assert collect_sorted_rows(
        with_whitened(new_df, loaded_model)
    ) == collect_sorted_rows(with_whitened(new_df, model))


@pytest.mark.parametrize("known", [0, 1, 150])
def test_incremental_fit_matches_full_fit(spark, known):
    rng = np.random.default_rng(8)
    vectors = (
        rng.normal(size=(200, 6))
        * np.logspace(2, -3, 6)
        @ random_orthogonal_matrix(rng, 6)
        + 1e6
    )
    vectors[150:] += 40
    invalid_vectors = [None, [], [1.0] * 5, [math.nan] * 6]
    initial_model = fit_whitening(table(spark, vectors[:known].tolist()), components=2)
    extended_model = whitening.extend_whitening(
        initial_model, table(spark, vectors[known:].tolist() + invalid_vectors)
    )
    centred = vectors - 1e6 - (vectors - 1e6).mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred)
    for model in (
        extended_model,
        whitening.extend_whitening(extended_model, table(spark, [])),
    ):
        assert model.count == 200
        assert model.origin + model.offset == pytest.approx(
            vectors.mean(axis=0), rel=1e-14
        )
        assert model.deviations == pytest.approx(singular_values / 200**0.5, rel=1e-9)
        assert np.abs(axes @ model.directions) == pytest.approx(np.eye(6), abs=1e-9)
