"""Deterministic pseudorandom numbers generated by hashing a row's key columns.

Unlike `rand`, they do not depend on partitioning or row order, so task retries and reruns on the
same rows produce the same values. Functions take SQL expressions and return a SQL expression.
"""

from __future__ import annotations


def random_sort_key(seed: int, *key_cols: str) -> str:
    """Hash the key columns to a 64-bit value for sorting rows in pseudorandom order."""
    return f"xxhash64({seed:d}L, {', '.join(key_cols)})"


def uniform(seed: int, *key_cols: str) -> str:
    """Sample from the uniform distribution on the open interval (0, 1)."""
    return f"((shiftrightunsigned({random_sort_key(seed, *key_cols)}, 12) + 0.5D) / {2**52}D)"


def normal(seed: int, *key_cols: str) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    u1, u2 = (uniform(seed, *key_cols, salt) for salt in ("0", "1"))
    return f"(sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2}))"
