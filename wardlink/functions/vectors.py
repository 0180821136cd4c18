"""Short numeric vectors as SQL arrays of doubles. Functions return a SQL expression."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from numpy.typing import ArrayLike


def vector(terms: Iterable[str]) -> str:
    """Build an array of doubles from the given expressions."""
    return "array(" + ", ".join(f"double({term})" for term in terms) + ")"


def constant(values: ArrayLike) -> str:
    """Format a scalar, vector or matrix as a full-precision SQL literal."""
    array = np.asarray(values, dtype=float)
    if not np.isfinite(array).all():
        raise ArithmeticError(f"A computed value overflowed: {array}")
    if array.ndim == 0:
        return f"{array.item()!r}D"
    return "array(" + ", ".join(map(constant, array)) + ")"


def dot(left: str, right: str) -> str:
    """Compute the dot product of two vectors."""
    products = f"zip_with({left}, {right}, (a, b) -> a * b)"
    return f"aggregate({products}, 0D, (total, product) -> total + product)"


def linear_predictor(coefficients: ArrayLike, terms: Iterable[str]) -> str:
    """Compute the intercept (the first coefficient) plus the weighted sum of the terms."""
    pairs = zip(coefficients, ["1", *terms], strict=True)
    return " + ".join(
        f"{constant(coefficient)} * ({term})" for coefficient, term in pairs
    )


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability with the logistic function."""
    return f"(1 / (1 + exp(-({log_odds}))))"
