"""Singular values and right singular vectors of a small square matrix, using the qd algorithm.

Householder reflections reduce the matrix to bidiagonal form. The dqds iteration computes its
squared singular values to high relative accuracy (Fernando and Parlett, 1994). A twisted
factorisation then gives each singular vector in linear time (Dhillon and Parlett, 2004).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

MAX_SWEEPS_PER_VALUE = 500

_EPSILON = float(np.finfo(float).eps)

# Relative safety margin that keeps a shift from coinciding with an eigenvalue.
_MARGIN = 1e-13


def truncated_svd(
    matrix: np.ndarray, k: int | None = None, floor: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` singular values above `floor`, descending, and their vectors as columns.

    Repeated values get an orthonormal basis of their subspace. Signs are chosen so that each
    vector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    diag, superdiag, right_basis = bidiagonalise(matrix / scale)
    eigvals = dqds(diag**2, superdiag**2)
    eigvals = eigvals[np.sqrt(eigvals) > floor / scale][:k]
    vectors = right_basis @ twisted_vectors(diag, superdiag, eigvals)
    signs = np.array([np.sign(max(vector, key=abs)) for vector in vectors.T])
    return scale * np.sqrt(eigvals), vectors * signs


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the diagonal and superdiagonal of U' @ matrix @ V, and V. U and V are orthogonal."""
    work = matrix.astype(float)
    right_basis = np.eye(len(matrix))
    for i in range(len(work) - 1):
        left_block = work[i:, i:]
        right_block = work[i:, i + 1 :]
        basis_block = right_basis[:, i + 1 :]
        reflector = _householder_vector(left_block[:, 0])
        left_block -= 2 * np.outer(reflector, reflector @ left_block)
        reflector = _householder_vector(right_block[0])
        right_block -= 2 * np.outer(right_block @ reflector, reflector)
        basis_block -= 2 * np.outer(basis_block @ reflector, reflector)
    return np.diag(work), np.diag(work, 1), right_basis


def dqds(squared_diag: np.ndarray, squared_superdiag: np.ndarray) -> np.ndarray:
    """Compute a bidiagonal matrix's squared singular values, descending, from its squared entries.

    Each sweep subtracts a shift from all values and moves the smallest towards the last row. When
    a superdiagonal entry becomes negligible, the matrix splits into two independent blocks.
    """
    eigvals, n_sweeps = [], 0
    blocks = [(squared_diag.tolist(), squared_superdiag.tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        if len(q) <= 1:
            eigvals += [total_shift + value for value in q]
            continue
        scales = [total_shift] * (len(e) - 1) + [total_shift + q[-1]]
        split_indices = [
            i for i, scale in enumerate(scales) if e[i] <= _EPSILON**2 * scale
        ]
        if split_indices:
            k = split_indices[-1]
            blocks += [
                (q[: k + 1], e[:k], total_shift),
                (q[k + 1 :], e[k + 1 :], total_shift),
            ]
            continue
        if (n_sweeps := n_sweeps + 1) > MAX_SWEEPS_PER_VALUE * len(squared_diag):
            raise ArithmeticError("The dqds iteration did not settle.")
        lower_bound = _min_value_lower_bound(q, e)
        # Rounding can make the bound too large, but a zero-shift sweep cannot fail.
        for shift in (lower_bound * (1 - _MARGIN), lower_bound / 2, 0.0):
            if transformed := _dqds_sweep(q, e, shift):
                blocks.append((*transformed, total_shift + shift))
                break
        else:
            raise ArithmeticError("The matrix has entries that are not finite.")
    return np.sort(eigvals)[::-1]


def twisted_vectors(
    diag: np.ndarray, superdiag: np.ndarray, eigvals: np.ndarray
) -> np.ndarray:
    """Compute orthonormal right singular vectors of bidiagonal B for given eigenvalues of B'B."""
    vectors = np.zeros((len(eigvals), len(diag)))
    for i, eigval in enumerate(eigvals.tolist()):
        column = next(_inverse_columns(diag, superdiag, eigval))
        vector = _orthogonalise(vectors[:i], column)
        # Numerically equal eigenvalues give the same vector, so try the other twist indices.
        if np.linalg.norm(vector) < 0.9 * np.linalg.norm(column):
            columns = np.array(
                [*_inverse_columns(diag, superdiag, eigval * (1 + _MARGIN))]
            )
            vector = max(_orthogonalise(vectors[:i], columns), key=np.linalg.norm)
        vectors[i] = vector / np.linalg.norm(vector)
    return vectors.T


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal reflecting `vector` onto the first axis; zeros if already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += math.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds transform. Return None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_i, q_next in zip(e, q[1:]):
        if not pivot >= 0:
            return None
        new_q.append(pivot + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        pivot = q_next * (pivot / new_q[-1]) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None


def _min_value_lower_bound(q: list[float], e: list[float]) -> float:
    """Return a lower bound on the smallest eigenvalue.

    The bound uses the sum of the eigenvalues' inverse squares and converges cubically.
    """
    if not all(q):
        return 0.0
    total = diag_term = cross_term = 0.0
    for q_i, e_prev in zip(q, [0.0, *e]):
        diag_term, cross_term = (1 + e_prev * diag_term) / q_i, e_prev / q_i * (
            cross_term + diag_term * diag_term
        )
        total += diag_term * diag_term + 2 * cross_term
    return total**-0.5 if 0 < total < math.inf else 0.0


def _orthogonalise(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthogonalise `vectors` against the rows of `basis`. A second pass removes rounding error."""
    for _ in range(2):
        vectors = vectors - vectors @ basis.T @ basis
    return vectors


def _inverse_columns(
    diag: np.ndarray, superdiag: np.ndarray, shift: float
) -> Iterator[np.ndarray]:
    """Yield the columns of inv(B'B - shift * I), up to sign, best eigenvector estimate first.

    The matrix is factorised top-down and bottom-up in differential form, which avoids computing
    B'B. Combining the two at a twist index gives the corresponding column using only products.
    """
    q, e = (diag**2).tolist(), (superdiag**2).tolist()
    top_pivots, top_aux = _factorise(q, e, -shift, shift)
    bottom_pivots, bottom_aux = _factorise(e[::-1], q[-2::-1], q[-1] - shift, shift)
    twist_pivots = np.abs(np.add(top_aux, bottom_aux[::-1]) + shift)
    l_factors, u_factors = (
        -diag[:-1] * superdiag / pivots for pivots in (top_pivots, bottom_pivots[::-1])
    )
    for twist in np.argsort(twist_pivots):
        before = np.cumprod(l_factors[:twist][::-1])[::-1]
        after = np.cumprod(u_factors[twist:])
        yield np.concatenate([before, [1], after]) / max(
            twist_pivots[twist], _EPSILON * shift
        )


def _factorise(
    terms: list[float], factors: list[float], initial_aux: float, shift: float
) -> tuple[list[float], list[float]]:
    """Return the pivots and auxiliary values of a shifted qd transform in either direction."""
    pivots, aux = [], [initial_aux]
    for term, factor in zip(terms, factors):
        pivots.append(term + aux[-1] or _EPSILON * (term or shift))
        aux.append(factor * (aux[-1] / pivots[-1] if term else 1) - shift)
    return pivots, aux
