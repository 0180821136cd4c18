"""Longest common extension (LCE) queries using a difference cover sample of suffixes.

Only suffixes whose start position modulo `MODULUS` is in `DIFFERENCE_COVER` are sorted. Any two
positions reach sampled suffixes after the same small offset, so a query compares those few symbols
directly and then takes the minimum longest common prefix (LCP) between the two samples' ranks
(Burkhardt and Kärkkäinen, 2003).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference cover: every residue is the difference of two of its elements.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_IS_SAMPLE_AFTER = np.isin(
    np.add.outer(range(MODULUS), range(MODULUS)) % MODULUS, DIFFERENCE_COVER
)

# For each pair of residues, the smallest offset that puts both in the cover.
STEPS_TO_SAMPLES = (_IS_SAMPLE_AFTER[:, None] & _IS_SAMPLE_AFTER).argmax(axis=2)


class CommonExtensionIndex:
    """An index over an integer sequence for vectorized LCE queries."""

    def __init__(self, symbols: np.ndarray) -> None:
        # Unique sentinels terminate every comparison, so no bounds checks are needed.
        sentinels = symbols.max(initial=0) + 1 + np.arange(2 * MODULUS)
        self._symbols = np.concatenate([symbols, sentinels], dtype=np.int32)
        positions = np.add.outer(
            np.arange(0, len(symbols) + 1, MODULUS), DIFFERENCE_COVER
        ).ravel()
        prefixes = sliding_window_view(self._symbols, MODULUS)[positions]
        ranks_by_level = _rank_by_doubling(prefixes)
        self._ranks = ranks_by_level[-1]
        self._minima = _build_sparse_table(_lcp_array(prefixes, ranks_by_level))

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions, up to the sequence length."""
        steps = STEPS_TO_SAMPLES[left % MODULUS, right % MODULUS]
        lce, active = np.zeros(len(left), np.int64), np.flatnonzero(steps)
        while len(active):
            left_symbols, right_symbols = (
                self._symbols[side[active] + lce[active]] for side in (left, right)
            )
            active = active[left_symbols == right_symbols]
            lce[active] += 1
            active = active[lce[active] < steps[active]]

        at_sample = np.flatnonzero(lce == steps)
        ranks = [
            self._rank(side[at_sample] + steps[at_sample]) for side in (left, right)
        ]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        lce[at_sample] += np.minimum(
            self._minima[level, low], self._minima[level, high - 2**level]
        )
        return lce

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        blocks, residues = np.divmod(positions, MODULUS)
        return self._ranks[
            blocks * len(DIFFERENCE_COVER) + np.searchsorted(DIFFERENCE_COVER, residues)
        ]


def _rank_by_doubling(prefixes: np.ndarray) -> list[np.ndarray]:
    """Rank sampled suffixes by prefix doubling until all ranks are unique, returning every level.

    Level k ranks by the first 2 ** k * `MODULUS` symbols. The position `MODULUS` symbols after a
    sample is also sampled, so no other suffix needs to be ranked.
    """
    keys = prefixes.view(f"S{prefixes.itemsize * MODULUS}").ravel()
    ranks_by_level = []
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        shift = len(DIFFERENCE_COVER) << len(ranks_by_level)
        ranks_by_level.append(ranks)
        if len(unique_keys) == len(keys):
            return ranks_by_level
        keys = ranks * len(ranks) + np.roll(ranks, -shift)


def _lcp_array(prefixes: np.ndarray, ranks_by_level: list[np.ndarray]) -> np.ndarray:
    """Return the LCP length of each pair of sampled suffixes that are adjacent in sorted order."""
    order = np.argsort(ranks_by_level[-1])
    left = order[:-1]
    right = order[1:]
    blocks = np.zeros(len(order) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level[:-1]))):
        matched = (ranks[left] == ranks[right]) * 2**level
        left = left + matched * len(DIFFERENCE_COVER)
        right = right + matched * len(DIFFERENCE_COVER)
        blocks = blocks + matched
    return blocks * MODULUS + (prefixes[left] != prefixes[right]).argmax(axis=1)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries.

    Entry [k, i] is the minimum of the 2 ** k values starting at i, if that range is in bounds.
    """
    table = np.zeros((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    return table
