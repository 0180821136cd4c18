"""Test the quality policy funnel against a reference that applies the rules sequentially."""

import random

import pytest

from tests.compare import collect_sorted_rows
from wardlink.llm.quality_ledger import Ledger
from wardlink.llm.quality_rules import BASE_POLICY, CURRENT_POLICY, RULES, QualityPolicy
from wardlink.session import create_small_dataframe

WARNINGS_ONLY_POLICY = QualityPolicy(
    "lenient", fatal=(), warnings=tuple(RULES), tolerance=2
)


@pytest.mark.parametrize("policy", [BASE_POLICY, CURRENT_POLICY, WARNINGS_ONLY_POLICY])
def test_funnel_counts_match_sequential_filtering(spark, policy):
    rng = random.Random(2)
    remaining = [
        (n_words, {rule for rule in RULES if rng.random() < 0.15})
        for n_words in range(400)
    ]
    entries = [
        (n, n, sum(1 << [*RULES].index(rule) for rule in failed))
        for n, failed in remaining
    ]
    entries = create_small_dataframe(
        spark, entries, "doc_id bigint, n_words bigint, failed_bits bigint"
    )

    def passes_step(rule, failed):
        return (
            rule not in failed
            if rule
            else len(failed & {*policy.warnings}) <= policy.tolerance
        )

    expected = []
    for step, rule in enumerate([*policy.fatal, None], 1):
        n_before, remaining = len(remaining), [
            (n, failed) for n, failed in remaining if passes_step(rule, failed)
        ]
        expected.append(
            (
                step,
                rule,
                n_before - len(remaining),
                len(remaining),
                sum(n for n, _ in remaining),
            )
        )
    assert collect_sorted_rows(Ledger(entries, RULES).funnel(policy)) == expected
    assert collect_sorted_rows(Ledger(entries.limit(0), RULES).funnel(policy)) == []
