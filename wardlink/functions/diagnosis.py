"""Rules that classify admissions by their codes into thirteen neurological diagnosis groups.

The expressions read `diagnos`, `op` and three columns from `plans.cohort.diagnoses.with_evidence`:

- `dx_text`: the delimited diagnosis list in upper case, primary diagnosis first; never null;
- `aneurysm_treated`: whether an aneurysm was clipped or coiled; null without a procedure list;
- `died_of_bleed`: whether the patient had an early death from subarachnoid haemorrhage.

Rules match the raw list without trimming or splitting, so dotted or padded codes may not match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from wardlink.functions.codes import (
    ascii_upper,
    validate_codes,
    contains_any,
    starts_with_any,
)

UNCLASSIFIED = "OTHER"

# Procedure codes for clipping and coiling of an intracranial aneurysm.
ANEURYSM_PROCEDURES = ("AAC00", "AAL00")

# ICD-10 prefixes for subarachnoid haemorrhage as a cause of death.
BLEED_CAUSES = ("I60",)


@dataclass(frozen=True)
class Criteria:
    """Conditions that must all hold for an admission to match a group. Unset ones are ignored.

    Attributes:
        primary: the diagnosis list starts with one of these.
        not_primary: the diagnosis list starts with none of these.
        has: the diagnosis list contains at least one of these.
        lacks: the diagnosis list contains none of these.
        procedures: the procedure list contains at least one of these.
        aneurysm_treated: the required value. A null procedure list matches neither true nor false.
        died_of_bleed: an early death from subarachnoid haemorrhage is required.
    """

    primary: tuple[str, ...] = ()
    not_primary: tuple[str, ...] = ()
    has: tuple[str, ...] = ()
    lacks: tuple[str, ...] = ()
    procedures: tuple[str, ...] = ()
    aneurysm_treated: bool | None = None
    died_of_bleed: bool = False

    def __post_init__(self) -> None:
        validate_codes(
            self.primary, self.not_primary, self.has, self.lacks, self.procedures
        )
        flags = (self.aneurysm_treated, self.died_of_bleed)
        if not all(isinstance(flag, bool | None) for flag in flags):
            raise ValueError("aneurysm_treated and died_of_bleed must be true or false")
        if not any((self.primary, self.has, self.procedures, *flags)):
            raise ValueError("criteria must require a code, a treatment or a death")

    def condition(self) -> str:
        """Combine the criteria into a single SQL predicate."""
        if self.primary:
            predicates = [starts_with_any("dx_text", self.primary)]
        else:
            predicates = ["diagnos IS NOT NULL"]
        if self.died_of_bleed:
            predicates.append("died_of_bleed")
        if self.aneurysm_treated is not None:
            predicates.append(f"aneurysm_treated <=> {self.aneurysm_treated}")
        if self.not_primary:
            predicates.append("NOT " + starts_with_any("dx_text", self.not_primary))
        if self.has:
            predicates.append(contains_any("dx_text", self.has))
        if self.procedures:
            predicates.append(
                f"{contains_any(ascii_upper('op'), self.procedures)} IS TRUE"
            )
        if self.lacks:
            predicates.append("NOT " + contains_any("dx_text", self.lacks))
        return "(" + " AND ".join(predicates) + ")"


Rules = Mapping[str, Sequence[Criteria]]

# The protocol's ICD-10 definitions, in order of precedence. A group's criteria sets are ORed.
DX_RULES: Rules = {
    # Aneurysmal subarachnoid haemorrhage. With a head injury, both code and treatment are required.
    "ASAH": [
        Criteria(primary=("I60", "I671"), lacks=("S06",)),
        Criteria(aneurysm_treated=True, lacks=("S06",)),
        Criteria(primary=("I60",), aneurysm_treated=True),
        Criteria(died_of_bleed=True, not_primary=("I671",), lacks=("S06", "Q28")),
    ],
    # Intracerebral haemorrhage.
    "ICH": [Criteria(primary=("I61",), aneurysm_treated=False)],
    # Traumatic brain injury, also when coded secondary to a skull, cranial nerve or neck injury.
    "TBI": [
        Criteria(primary=("S06",)),
        Criteria(
            primary=("S020", "S021", "S028", "S029", "S071", "S04", "S12"), has=("S06",)
        ),
    ],
    # Acute ischaemic stroke, unless venous.
    "AIS": [Criteria(primary=("I63",), not_primary=("I636",), aneurysm_treated=False)],
    # Acute bacterial meningitis or abscess.
    "ABM": [Criteria(primary=("G00", "A390", "G06", "G039"))],
    # Cerebral venous thrombosis.
    "CVT": [
        Criteria(
            primary=("G08", "I676", "I636", "O225", "O873"),
            lacks=("I60",),
            aneurysm_treated=False,
        )
    ],
    # Encephalitis.
    "ENC": [Criteria(primary=("G04", "G05", "B004", "B020", "A841"))],
    # Epilepsy and status epilepticus.
    "SEP": [Criteria(primary=("G40", "G41"))],
    # Arteriovenous malformation.
    "AVM": [Criteria(primary=("Q28",), aneurysm_treated=False)],
    # Injury of the cervical spine without brain injury.
    "CFX": [Criteria(primary=("S12", "S13", "S14"), lacks=("S06",))],
    # Non-traumatic subdural haemorrhage.
    "SDH": [Criteria(primary=("I62",), lacks=("S06",), aneurysm_treated=False)],
    # Hydrocephalus.
    "HC": [Criteria(primary=("G91",), aneurysm_treated=False)],
    # Brain tumour.
    "TUM": [Criteria(primary=("D43", "C71", "C793", "D33"), aneurysm_treated=False)],
}

# Group priority when a stay links to several admissions. Unlisted groups tie for the last rank.
DX_HIERARCHY = ("TBI", "ASAH", "AIS", "ICH", "ABM", "CFX", "ENC", "TUM", "SEP", "HC")
TIE_BREAK_RANKS = {group: rank for rank, group in enumerate(DX_HIERARCHY, 1)}


def meets_rule(rule: Sequence[Criteria]) -> str:
    """Check whether an admission matches one group's rule, regardless of precedence."""
    return "(" + " OR ".join(criteria.condition() for criteria in rule) + ")"


def dx_group(rules: Rules) -> str:
    """Return the first group that an admission matches, or OTHER."""
    branches = " ".join(
        f"WHEN {meets_rule(rule)} THEN '{group}'" for group, rule in rules.items()
    )
    return f"CASE {branches} ELSE '{UNCLASSIFIED}' END"


def matching_groups(rules: Rules) -> str:
    """Return an array of all groups that an admission matches, in order of precedence."""
    names = ", ".join(
        f"if({meets_rule(rule)}, '{group}', '')" for group, rule in rules.items()
    )
    return f"array_remove(array({names}), '')"


def dx_rank(group: str, ranks: Mapping[str, int]) -> str:
    """Look up the rank of a group. Groups missing from `ranks` rank last."""
    branches = " ".join(f"WHEN '{name}' THEN {rank:d}" for name, rank in ranks.items())
    return (
        f"CASE {group} {branches} ELSE {max(ranks.values()) + 1:d} END"
        if ranks
        else "1"
    )
