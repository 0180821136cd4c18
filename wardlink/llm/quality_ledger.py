"""A persisted ledger of the quality rules each document fails, stored as one bit per rule.

Texts are scanned once, when the ledger is written. Applying a policy, comparing policies and
measuring each rule's impact are then bitwise operations on a table with a few bytes per document.
No Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlink.functions.codes import quoted
from wardlink.llm.quality_rules import (
    CURRENT_POLICY,
    MEASUREMENTS,
    RULES,
    QualityPolicy,
    Rules,
    compute_quality_metrics,
)
from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join_counted
from wardlink.sources.scratch import written_out
from wardlink.sources.store import TableStore

# Number of bits in a long, excluding the sign bit.
MAX_RULES = 63

_TABLE = "quality_ledger"


@dataclass(frozen=True)
class Ledger:
    """Results of evaluating `rules`. `entries` has each document's id, metrics and `failed_bits`."""

    entries: DataFrame
    rules: Rules

    def mask(self, names: Iterable[str]) -> int:
        """Return the bitmask for the named rules. Raises `ValueError` if any was not evaluated."""
        bit_positions, names = {name: bit for bit, name in enumerate(self.rules)}, set(
            names
        )
        if unknown := names.difference(bit_positions):
            raise ValueError(f"The ledger has no bit for {', '.join(sorted(unknown))}.")
        return sum(1 << bit_positions[name] for name in names)

    def keeps(self, policy: QualityPolicy, bits_expr: str = "failed_bits") -> str:
        """Return a SQL predicate that is true for entries the policy keeps."""
        fatal, warnings = (
            f"({bits_expr}) & {self.mask(r)}L" for r in (policy.fatal, policy.warnings)
        )
        return f"(({fatal}) = 0 AND bit_count({warnings}) <= {policy.tolerance:d})"

    def verdicts(self, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
        """Apply a policy to the entries, adding `kept`, `policy_version` and `failed_rules`."""
        return self.entries.selectExpr(
            "*",
            f"{self.keeps(policy)} AS kept",
            f"{quoted(policy.version)} AS policy_version",
            f"{self._named('failed_bits')} AS failed_rules",
        )

    def drop_rejected(
        self, docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
    ) -> DataFrame:
        """Filter out documents whose id the policy rejects, preserving all columns.

        Metrics are not recomputed. Rows with the same id are all dropped if any entry for that id
        is rejected. Rows whose id is null or missing from the ledger are kept.
        """
        id_expr = f"`{self.entries.columns[0]}` AS id"
        rejected_ids = (
            self.entries.filter(f"NOT {self.keeps(policy)}")
            .selectExpr(id_expr)
            .distinct()
        )
        rows = docs.selectExpr(id_expr, "struct(*) AS row")
        return lookup_join_counted(
            rows, written_out(rejected_ids), ["id"], "anti"
        ).select("row.*")

    def ablations(self, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
        """Report the effect of removing each `rule` from a policy, for rules with any failures.

        Of the `n_failed` documents that fail the rule, the policy rejects `n_rejected`. Without the
        rule it would keep `n_rescued` of those, totalling `rescued_words` words. `implies` lists
        the other rules that all failing documents also fail, which make this rule redundant.
        """
        explode_rules = (
            f"posexplode(array({', '.join(map(quoted, self.rules))})) AS (bit, rule)"
        )
        by_rule = self._patterns().selectExpr("*", explode_rules)
        other_bits = "failed_bits ^ shiftleft(1L, bit)"
        is_rejected = f"NOT {self.keeps(policy)}"
        is_recovered = f"{is_rejected} AND {self.keeps(policy, other_bits)}"
        totals = aggregate(
            by_rule.filter("getbit(failed_bits, bit) = 1"),
            ["rule", "bit"],
            n_failed="sum(n_documents)",
            n_rejected=f"sum(if({is_rejected}, n_documents, 0))",
            n_rescued=f"sum(if({is_recovered}, n_documents, 0))",
            rescued_words=f"sum(if({is_recovered}, n_words, 0))",
            common=f"bit_and({other_bits})",
        )
        return totals.selectExpr(
            "* EXCEPT (common)", f"{self._named('common')} AS implies"
        )

    def funnel(self, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
        """Report the drop-off at each `step` if a policy's fatal rules were applied sequentially.

        A document counts towards `n_removed` for the first `rule` it fails. `n_left` and
        `words_left` count the documents and words remaining after each step. The final step has a
        null rule and applies the warning limit, leaving the documents that the policy keeps. An
        empty ledger produces no rows.
        """
        fail_conditions = [
            f"(failed_bits & {self.mask([name])}L) != 0" for name in policy.fatal
        ]
        fail_conditions += [f"NOT {self.keeps(policy)}", "true"]
        exit_step = f"array_position(array({', '.join(fail_conditions)}), true)"
        exit_counts = aggregate(
            self.entries, [f"{exit_step} AS stop"], n="count(*)", words="sum(n_words)"
        )
        rule_names = ", ".join([*map(quoted, policy.fatal), "string(NULL)"])
        return aggregate(
            exit_counts.selectExpr(
                "*", f"posexplode(array({rule_names})) AS (place, rule)"
            ),
            ["place + 1 AS step", "rule"],
            n_removed="sum(if(stop = place + 1, n, 0))",
            n_left="sum(if(stop > place + 1, n, 0))",
            words_left="sum(if(stop > place + 1, words, 0))",
        )

    def changes(
        self, old_policy: QualityPolicy, new_policy: QualityPolicy
    ) -> DataFrame:
        """Return `n_documents` and `n_words` grouped by `kept_before` and `kept_after`."""
        return aggregate(
            self._patterns(),
            [
                f"{self.keeps(old_policy)} AS kept_before",
                f"{self.keeps(new_policy)} AS kept_after",
            ],
            n_documents="sum(n_documents)",
            n_words="sum(n_words)",
        )

    def under(self, rules: Rules) -> Ledger:
        """Return a ledger that evaluates `rules` on the existing metrics, without reading texts."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"A ledger has between 1 and {MAX_RULES} rules.")
        bits_expr = " | ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(rules.values())
        )
        metrics = self.entries.drop("failed_bits")
        return Ledger(
            metrics.selectExpr("*", f"{bits_expr} AS failed_bits"), dict(rules)
        )

    def _patterns(self) -> DataFrame:
        """Count documents and words per bitmask. Rows are combined map-side before the shuffle."""
        aggregations = {"n_documents": "count(*)", "n_words": "sum(n_words)"}
        return aggregate(self.entries, ["failed_bits"], **aggregations)

    def _named(self, bits_expr: str) -> str:
        rule_names = ", ".join(map(quoted, self.rules))
        return f"filter(array({rule_names}), (name, place) -> getbit({bits_expr}, place) = 1)"


def write_ledger(
    docs: DataFrame,
    rules: Rules = RULES,
    store: TableStore | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Ledger:
    """Compute quality metrics for every text, evaluate each rule once and persist the results.

    If `store` is given, the ledger overwrites the previous one and is saved with its rules, so its
    bitmasks stay valid when the rules change in code. Otherwise it lasts only for the current run.

    Every row gets an entry, including duplicates and rows with a null id. Null or blank texts have
    no words and fail as too short, and long texts are not truncated. A text exactly at a threshold
    passes. Other columns are ignored regardless of name, and empty input produces an empty ledger.
    """
    if id_column in (*MEASUREMENTS, "failed_bits"):
        raise ValueError(f"The ledger has a column {id_column} of its own.")
    ledger = Ledger(compute_quality_metrics(docs, id_column, text_column), {}).under(
        rules
    )
    if store is None:
        return Ledger(written_out(ledger.entries), ledger.rules)
    store.replace(
        _TABLE, ledger.entries, label=json.dumps({"rules": ledger.rules, "batches": []})
    )
    return read_ledger(store)


def extend_ledger(
    docs: DataFrame, store: TableStore, batch_id: str, *, text_column: str = "text"
) -> Ledger:
    """Append documents to a stored ledger using its saved rules, and return the full ledger.

    Only the new texts are read, and they are handled as in `write_ledger`. The append is idempotent:
    a `batch_id` that is already recorded is skipped, so an interrupted run can be retried safely.
    """
    existing = read_ledger(store)
    metadata = json.loads(store.label(_TABLE))
    if batch_id in metadata["batches"]:
        return existing
    batch_ledger = Ledger(
        compute_quality_metrics(docs, existing.entries.columns[0], text_column), {}
    ).under(existing.rules)
    label = json.dumps({**metadata, "batches": [*metadata["batches"], batch_id]})
    store.append(_TABLE, batch_ledger.entries.to(existing.entries.schema), label=label)
    return read_ledger(store)


def read_ledger(store: TableStore) -> Ledger:
    """Load the latest ledger saved by `write_ledger`, including any batches appended since."""
    return Ledger(store.read(_TABLE), json.loads(store.label(_TABLE))["rules"])
