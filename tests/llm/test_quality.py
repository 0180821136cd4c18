"""Test the quality ledger's metrics and verdicts against a pure Python reference."""

import random
import re
from collections import Counter
from dataclasses import replace

import pytest

from tests.compare import collect_by_key, collect_sorted_rows
from tests.llm.made_up import DOCUMENTS_SCHEMA, random_words
from wardlink.llm.quality_ledger import extend_ledger, read_ledger, write_ledger
from wardlink.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    STRICT_POLICY,
    compute_quality_metrics,
)
from wardlink.llm.queries import document_quality, quality_rule_ablations, read_table
from wardlink.operators import joins
from wardlink.session import create_small_dataframe
from wardlink.sources.store import TableStore

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_base_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_prose(n_lines=10, line="the {} and {} of {} {}.", word="word{}"):
    """Generate text from templates. The default output has no repeated phrases and passes every rule."""
    return "\n".join(
        line.format(*(word.format(4 * n + k) for k in range(4))) for n in range(n_lines)
    )


SINGLE_FAILURE_TEXTS = {
    "too_short": make_prose(7),
    "repeated_phrases": make_prose(line="the same old story and {} {}."),
    "too_long": make_prose(15_000),
    "short_words": make_prose(line="a {} y {} of {} {}.", word="w{}"),
    "long_words": make_prose(word="extraordinarily{}"),
    "many_symbols": make_prose(word="#tag{}"),
    "repeated_lines": make_prose()
    + "\nAgain.\nThus.\nWell.\nWell.\nThus.\nAgain.\nThus.\nThus.\nWell.",
    "bullet_lines": make_prose(line=" • the {} and {} of {} {}."),
    "ellipsis_lines": make_prose(line="the {} and {} of {} {}... "),
    "few_letter_words": make_prose(word="100{}"),
    "few_function_words": make_prose(15, line="{} {} {} {}."),
    "few_ended_lines": make_prose(line="the {} and {} of {} {}"),
    "damaged_encoding": make_prose(word="w�rd{}"),
}


def keeps(policy, failed_rules):
    n_warnings = sum(rule in failed_rules for rule in policy.warnings)
    return (
        not set(policy.fatal).intersection(failed_rules)
        and n_warnings <= policy.tolerance
    )


@pytest.fixture(scope="module")
def ledger(spark):
    """Build a ledger from texts that fail various combinations of rules."""
    rng = random.Random(1)
    line_formats = [
        "the {} and {} of {} {}.",
        "{} {} {} {}",
        "- {} {} {} {}...",
        "{} so it is and so on",
    ]
    word_formats = ["word{}", "word{}", "w{}", "extraordinarily{}", "<{}>"]
    texts = [
        make_prose(rng.randrange(25), *map(rng.choice, (line_formats, word_formats)))
        for _ in range(300)
    ]
    return write_ledger(
        create_small_dataframe(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(2)
    alphabet = [
        *"ab" * 6,
        *" " * 9,
        *"\n" * 4,
        *"\t\v\f\r#|>é🙂\xa0\x85 \x1c",
        "A",
        "\r\n",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(400)]
    texts += [
        None,
        "",
        " \n \n ",
        "a",
        "a a a",
        "a a a a",
        "a b c a b c",
        "ab c d a bc d",
    ]
    texts += [" ".join(random_words(rng, 300_000, 90)), "x\n" * 300_000]
    metrics_df = compute_quality_metrics(
        create_small_dataframe(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *BASE_METRICS) == [
        (n, *reference_base_metrics(t)) for n, t in enumerate(texts)
    ]


def test_each_rule_sets_distinct_bit_and_boundary_values_pass(spark):
    texts = {
        "clean": make_prose(),
        "fifty words, five symbols": make_prose(7) + " #####",
        **SINGLE_FAILURE_TEXTS,
    }
    docs = create_small_dataframe(
        spark, list(texts.items()), "name string, body string"
    )
    verdicts = write_ledger(docs, id_column="name", text_column="body").verdicts()
    rule_masks = {name: 1 << bit for bit, name in enumerate(RULES)}
    assert collect_sorted_rows(
        verdicts, "name", "failed_bits", "failed_rules", "kept"
    ) == sorted(
        (
            name,
            rule_masks.get(name, 0),
            [name] * (name in rule_masks),
            name not in CURRENT_POLICY.fatal,
        )
        for name in texts
    )


@pytest.mark.parametrize("policy", [BASE_POLICY, STRICT_POLICY, CURRENT_POLICY])
def test_ablations_match_policy_with_each_rule_removed(ledger, policy):
    entries = ledger.verdicts(policy).collect()
    expected = []
    assert all(entry.kept == keeps(policy, entry.failed_rules) for entry in entries)
    for bit, rule in enumerate(RULES):
        fatal, warnings = (
            tuple(set(rules) - {rule}) for rules in (policy.fatal, policy.warnings)
        )
        ablated_policy = replace(policy, fatal=fatal, warnings=warnings)
        failed_entries = [entry for entry in entries if rule in entry.failed_rules]
        recovered_lengths = [
            e.n_words
            for e in entries
            if keeps(ablated_policy, e.failed_rules) and not e.kept
        ]
        implied_rules = [
            r
            for r in RULES
            if r != rule and all(r in e.failed_rules for e in failed_entries)
        ]
        n_rejected = sum(not entry.kept for entry in failed_entries)
        expected.append(
            (
                rule,
                bit,
                len(failed_entries),
                n_rejected,
                len(recovered_lengths),
                sum(recovered_lengths),
                implied_rules,
            )
        )
    assert collect_sorted_rows(ledger.ablations(policy)) == sorted(
        row for row in expected if row[2]
    )


def test_compares_policies_from_ledger_alone(ledger):
    entries = ledger.verdicts().collect()
    transitions = Counter(
        (keeps(STRICT_POLICY, entry.failed_rules), entry.kept) for entry in entries
    )
    changes = ledger.changes(STRICT_POLICY, CURRENT_POLICY)
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(changes)
    } == transitions and transitions[False, True] > 0


def test_stored_ledger_preserves_rules_and_supports_new_thresholds(spark, tmp_path):
    docs = create_small_dataframe(spark, [(1, "a b"), (2, "a b c")], DOCUMENTS_SCHEMA)
    rules = {"empty": "n_words = 0", "tiny": "n_words < 3"}
    write_ledger(docs, rules, TableStore(spark, str(tmp_path)))
    stored = read_ledger(TableStore(spark, str(tmp_path)))
    assert collect_by_key(stored.entries, "doc_id", "failed_bits") == {
        1: stored.mask(["tiny"]),
        2: 0,
    }
    with pytest.raises(ValueError, match="no bit for repeated_phrases, too_short"):
        stored.verdicts(BASE_POLICY)
    relaxed = stored.under({**RULES, "too_short": "n_words < 3"})
    assert collect_by_key(relaxed.verdicts(BASE_POLICY), "doc_id", "kept") == {
        1: False,
        2: True,
    }


def test_extend_ledger_uses_stored_rules_and_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rules = {"tiny": "n_words < 3"}
    write_ledger(
        create_small_dataframe(spark, [(2**40, "a b")], DOCUMENTS_SCHEMA), rules, store
    )
    batch_df = create_small_dataframe(
        spark, [("a b c", 2), (None, 3)], "text string, doc_id int"
    )
    for batch_name, docs in (
        ("later", batch_df),
        ("none", batch_df.limit(0)),
        ("later", batch_df),
    ):
        extended = extend_ledger(docs, store, batch_name)
    assert collect_by_key(extended.entries, "doc_id", "failed_bits") == {
        2**40: 1,
        2: 0,
        3: 1,
    }
    assert extended.rules == rules


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_drop_rejected_filters_source_documents(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    retained_rows = [(None, ""), (1, make_prose()), (1, make_prose())]
    dropped_rows = [(2, None), (3, make_prose()), (3, "a")]
    ledger = write_ledger(
        create_small_dataframe(spark, retained_rows + dropped_rows, DOCUMENTS_SCHEMA)
    )
    docs = create_small_dataframe(
        spark, [*retained_rows, *dropped_rows, (4, "unknown")], DOCUMENTS_SCHEMA
    )
    docs = docs.selectExpr("*", "7 AS id", "8 AS row", "9 AS _salt")
    expected = [(*row, 7, 8, 9) for row in (*retained_rows, (4, "unknown"))]
    assert collect_sorted_rows(ledger.drop_rejected(docs)) == expected


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [(None, make_prose()), (1, None), (2, make_prose()), (2, make_prose())]
    docs = create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 id", "2 words", "3 failed_bits"
    )
    verdicts = collect_sorted_rows(write_ledger(docs).verdicts(), "doc_id", "kept")
    assert verdicts == [(None, True), (1, False), (2, True), (2, True)]
    empty_ledger = write_ledger(docs.limit(0))
    assert empty_ledger.verdicts().collect() == empty_ledger.ablations().collect() == []


def test_metrics_plan_splits_text_once_without_shuffles_or_python_udfs(
    spark, sample, capsys
):
    compute_quality_metrics(read_table(spark, sample, "documents")).explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == plan.count("split(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_quality_and_ablation_queries_match_reference_on_sample_data(spark, sample):
    texts = collect_by_key(read_table(spark, sample, "documents"), "doc_id", "text")
    quality_rows = document_quality(spark, sample).collect()
    assert {row.doc_id: row[1:6] for row in quality_rows} == {
        n: reference_base_metrics(t) for n, t in texts.items()
    }
    for row in quality_rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert (
            row.kept
            == keeps(CURRENT_POLICY, row.failed_rules.split())
            <= (not row.base_failed)
        )
    failure_counts = Counter(
        rule for row in quality_rows for rule in row.failed_rules.split()
    )
    assert (
        collect_by_key(quality_rule_ablations(spark, sample), "rule", "n_failed")
        == failure_counts
    )
