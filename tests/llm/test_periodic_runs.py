"""Test longest common extensions and periodic runs against naive word-by-word comparison."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.made_up import DOCUMENTS_SCHEMA, random_words
from wardlink.llm import periodic_runs
from wardlink.llm.digests import compute_run_digests
from wardlink.llm.extensions import (
    DIFFERENCE_COVER,
    MODULUS,
    STEPS_TO_SAMPLES,
    CommonExtensionIndex,
)
from wardlink.llm.periodic_runs import RunLimits, with_periodic_runs
from wardlink.session import create_small_dataframe


def reference_runs(text, limits=RunLimits()):
    """Return all periodic runs, found by brute force, and the collapsed text."""
    words = [word.decode() for word in (text or "").encode().split()]
    symbols = np.unique(words, return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // limits.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(symbols[period:] == symbols[:-period], prepend=0, append=0)
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            run_words = words[start : stop + period] if stop - start >= period else []
            if len(run_words) >= max(limits.min_words, limits.min_repeats * period):
                if all(
                    run_words[shift:] != run_words[:-shift]
                    for shift in range(1, period)
                ):
                    runs.append((start, len(run_words), period))
    dropped_positions = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    collapsed = " ".join(
        word for n, word in enumerate(words) if n not in dropped_positions
    )
    return sorted(runs, key=lambda run: (run[0], run[2])), collapsed


def reference_digests(text):
    """Return the expected `compute_run_digests` row, excluding the ID column."""
    runs, collapsed = reference_runs(text)
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    return (
        len(runs),
        *longest_stats,
        *(sha256(t.encode()).hexdigest() for t in (serialized_runs, collapsed)),
    )


def random_nested_repeats(rng, depth):
    if depth == 0:
        return random_words(rng, rng.randint(1, 4), 3)
    parts = (
        random_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 2, 4, 5])
        for _ in range(2)
    )
    return [word for part in parts for word in part][: rng.randint(20, 700)]


def test_every_position_pair_shifts_into_difference_cover():
    for left, right in product(range(MODULUS), repeat=2):
        offset = STEPS_TO_SAMPLES[left, right]
        assert (left + offset) % MODULUS in DIFFERENCE_COVER and (
            right + offset
        ) % MODULUS in DIFFERENCE_COVER


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 256]), max_size=4), st.integers(1, 90)
        )
    )
)
def test_extension_lengths_match_dynamic_programming_reference(repeats):
    symbols = np.array(
        [symbol for pattern, count in repeats for symbol in pattern * count][:500], int
    )
    expected = np.zeros((len(symbols) + 1,) * 2, int)
    for left in reversed(range(len(symbols))):
        expected[left, :-1] = (symbols == symbols[left]) * (1 + expected[left + 1, 1:])
    left, right = np.nonzero(1 - np.eye(len(expected)))
    assert np.array_equal(
        CommonExtensionIndex(symbols).lengths(left, right), expected[left, right]
    )


@pytest.mark.parametrize("limits", [RunLimits(), RunLimits(1, 2), RunLimits(15, 3)])
def test_overlapping_and_nested_runs_match_reference(spark, monkeypatch, limits):
    monkeypatch.setattr(periodic_runs, "GRID_POINTS", 500)
    rng = random.Random(limits.min_words)
    texts = [random_nested_repeats(rng, rng.randrange(5)) for _ in range(300)]
    texts += [random_words(rng, 300, 2) for _ in range(20)] + [
        ["a"] * n for n in range(17)
    ]
    texts = [rng.choice(" \t\n\v\f\r").join(text) for text in texts]
    runs_df = with_periodic_runs(
        create_small_dataframe(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA), limits
    )
    expected = [reference_runs(text, limits) for text in texts]
    assert [(row.runs, row.collapsed) for row in sorted(runs_df.collect())] == expected
    assert sum(len(runs) > 3 for runs, _ in expected) > 50


def test_digests_handle_edge_case_texts_ties_duplicate_rows_and_column_collisions(
    spark,
):
    texts = [
        None,
        "",
        " \n",
        "a " * 5,
        "a\xa0" * 9,
        "a A " * 4,
        "é " * 6 + "🙂 " * 6,
        "x y z " * 4,
    ]
    rows = [(None, "a a a a a a"), *enumerate(texts), (7, texts[7])]
    docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 runs", "2 collapsed", "3 longest"
    )
    assert collect_sorted_rows(compute_run_digests(docs)) == [
        (doc_id, *reference_digests(text)) for doc_id, text in rows
    ]
    assert with_periodic_runs(docs).columns == docs.columns
    assert compute_run_digests(docs.limit(0)).collect() == []


def test_very_long_texts_are_not_truncated(spark):
    pattern = [f"w{n}" for n in range(70_000)]
    texts = ["a " * 600_000, " ".join(["start", *pattern * 4, "w0", "end", *"b" * 6])]
    runs_df = with_periodic_runs(
        create_small_dataframe(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    )
    assert [(row.runs, row.collapsed) for row in sorted(runs_df.collect())] == [
        ([(0, 600_000, 1)], "a"),
        (
            [(1, 280_001, 70_000), (280_003, 6, 1)],
            " ".join(["start", *pattern, "end", "b"]),
        ),
    ]


def test_keep_spacing_preserves_whitespace_when_collapsing_runs(spark):
    rng = random.Random(4)
    unchanged_texts = [None, "", " \n", " a\xa0a\x1ca  b\r\n"]
    known_cases = {
        "\tIntro\n\n" + "  é ha\n" * 4 + "End ": "\tIntro\n\n  é ha\nEnd ",
        "x\v" * 6: "x\v",
    }
    separators = [" ", "\n\n", "\t ", "\f", "\xa0\x1c "]
    periodic_texts = [random_nested_repeats(rng, 2) for _ in range(60)]
    periodic_texts = [
        "".join(word + rng.choice(separators) for word in text) + "end"
        for text in periodic_texts
    ]
    docs = create_small_dataframe(
        spark,
        list(enumerate([*unchanged_texts, *known_cases, *periodic_texts])),
        DOCUMENTS_SCHEMA,
    )
    collapsed = [
        row.collapsed
        for row in sorted(with_periodic_runs(docs, keep_spacing=True).collect())
    ]
    assert collapsed[:6] == [*unchanged_texts, *known_cases.values()]
    normalized = [b" ".join(text.encode().split()).decode() for text in collapsed[6:]]
    assert (
        normalized == [reference_runs(text)[1] for text in periodic_texts]
        and collapsed[6:] != periodic_texts
    )


def test_run_limits_reject_min_repeats_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RunLimits(min_repeats=1)
