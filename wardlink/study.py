"""Study configuration: eligibility criteria, sites and time windows."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum
from operator import attrgetter
from pathlib import Path
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlink.functions.codes import validate_codes
from wardlink.functions.diagnosis import (
    ANEURYSM_PROCEDURES,
    BLEED_CAUSES,
    DX_RULES,
    TIE_BREAK_RANKS,
    UNCLASSIFIED,
    Criteria,
    Rules,
)
from wardlink.functions.severity import InstabilityMarkers, SeverityLimits

# Hospital codes of the tertiary centres.
TERTIARY_HOSPITALS = (
    "11001",
    "11003",
    "51001",
    "12001",
    "21001",
    "64001",
    "41001",
    "41002",
)


class TiePolicy(Enum):
    """Tie-breaking policy for a stay linked to several admissions. Values are the sort columns."""

    TIME_FIRST = ("indatum", "dx_rank")
    DX_FIRST = ("dx_rank", "indatum")


@dataclass(frozen=True)
class Study:
    """A study protocol. The defaults describe adult neuro-intensive care at one centre.

    Days are counted from 1970-01-01, as in the registers.

    Attributes:
        min_age: minimum age at hospital admission.
        first_day: earliest eligible admission day; 14610 is 2010-01-01.
        last_day: end of follow-up in the death register; 20088 is 2024-12-31.
        units: the intensive-care units that enrol patients; None means all.
        hospitals: the hospitals whose admissions are classified and linked; None means all.
        link_days: a stay is linked to admissions starting up to this many days before or after it.
        tie_policy: how to choose among the admissions linked to one stay.
        bleed_death_days: a death from subarachnoid haemorrhage up to this many days after an
            admission classifies that admission as a subarachnoid haemorrhage.
        mortality_days: follow-up periods for the crude mortality flags, each named like `d30`.
        office_hours: first and last UTC hour of a daytime discharge.
        dx_rules: each diagnosis group's alternative criteria, in order of precedence.
        tie_ranks: tie-break rank per diagnosis group, lowest first; unlisted groups all rank last.
        aneurysm_procedures: the procedures that count as treatment of an aneurysm, in every rule.
        bleed_causes: cause-of-death code prefixes that count as subarachnoid haemorrhage.
        tertiary_hospitals: hospitals whose admissions are numbered last when dates are tied.
        limits: thresholds for the severity flags of the arrival assessment.
        markers: the codes and doses that indicate respiratory or circulatory instability.
    """

    min_age: int = 18
    first_day: int = 14610
    last_day: int = 20088
    units: tuple[str, ...] | None = ("S-CIVA", "S-NIVA")
    hospitals: tuple[str, ...] | None = ("11001", "11003")
    link_days: int = 14
    tie_policy: TiePolicy = TiePolicy.TIME_FIRST
    bleed_death_days: int = 30
    mortality_days: tuple[int, ...] = (7, 30, 90, 365)
    office_hours: tuple[int, int] = (10, 16)
    dx_rules: Rules = field(default_factory=lambda: DX_RULES, hash=False)
    tie_ranks: Mapping[str, int] = field(
        default_factory=lambda: TIE_BREAK_RANKS, hash=False
    )
    aneurysm_procedures: tuple[str, ...] = ANEURYSM_PROCEDURES
    bleed_causes: tuple[str, ...] = BLEED_CAUSES
    tertiary_hospitals: tuple[str, ...] = TERTIARY_HOSPITALS
    limits: SeverityLimits = SeverityLimits()
    markers: InstabilityMarkers = InstabilityMarkers()

    def __post_init__(self) -> None:
        validate_codes(
            self.aneurysm_procedures, self.bleed_causes, self.tertiary_hospitals
        )
        if self.link_days < 0:
            raise ValueError(f"link_days must not be negative, got {self.link_days}")
        for group, rule in self.dx_rules.items():
            if (
                not re.fullmatch(r"\w+", group, re.ASCII)
                or group == UNCLASSIFIED
                or not rule
            ):
                raise ValueError(
                    f"the group {group!r} needs a plain name of its own and criteria"
                )
        for group, rank in self.tie_ranks.items():
            if group not in self.dx_rules or type(rank) is not int:
                raise ValueError(
                    f"the tie rank of {group!r} needs a rule and a whole number"
                )
        if not self.dx_rules:
            raise ValueError("a study needs at least one diagnosis rule")

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Any]) -> Study:
        """Build a protocol from the defaults and `overrides` parsed from JSON.

        `tie_policy` is given by name. `dx_rules` replaces all rules, and groups keep their default
        ranks unless `tie_ranks` is set. Omitted `limits` and `markers` fields keep their defaults.
        """
        kwargs = _lists_to_tuples(overrides)
        for name, config_cls in (
            ("limits", SeverityLimits),
            ("markers", InstabilityMarkers),
        ):
            if name in kwargs:
                kwargs[name] = config_cls(**_lists_to_tuples(kwargs[name]))
        if "tie_policy" in kwargs:
            kwargs["tie_policy"] = TiePolicy[kwargs["tie_policy"].upper()]
        if "dx_rules" in kwargs:
            rules = kwargs["dx_rules"] = {
                group: [Criteria(**_lists_to_tuples(criteria)) for criteria in rule]
                for group, rule in kwargs["dx_rules"].items()
            }
            kwargs.setdefault(
                "tie_ranks",
                {g: rank for g, rank in TIE_BREAK_RANKS.items() if g in rules},
            )
        return cls(**kwargs)

    @classmethod
    def from_file(cls, path: str | Path) -> Study:
        """Load a protocol from a JSON file. Raises `ValueError` if unreadable or malformed."""
        try:
            return cls.from_dict(json.loads(Path(path).read_text("utf-8")))
        except (OSError, AttributeError, KeyError, TypeError, ValueError) as exc:
            raise ValueError(f"{path} is not a study protocol: {exc}") from exc

    def at_all_sites(self) -> Study:
        """Return a copy of the protocol without the unit and hospital filters."""
        return replace(self, units=None, hospitals=None)

    def numbers_like(self, other: Study) -> bool:
        """Return whether both protocols assign the same ID to every admission."""
        get_id_settings = attrgetter("min_age", "first_day", "tertiary_hospitals")
        return get_id_settings(self) == get_id_settings(other)

    def is_eligible(self) -> Column:
        """Return a predicate for admissions that meet the minimum age and start date."""
        return F.expr(f"alder >= {self.min_age:d} AND indatum >= {self.first_day:d}")

    def at_study_hospital(self) -> Column:
        """Return a predicate for admissions at a study hospital, matched by exact code."""
        return _optional_isin("sjukhus", self.hospitals)

    def in_study_unit(self) -> Column:
        """Return a predicate for stays in a study unit, matched by exact name."""
        return _optional_isin("avdnamn", self.units)


def _lists_to_tuples(values: Mapping[str, Any]) -> dict[str, Any]:
    return {name: tuple(v) if isinstance(v, list) else v for name, v in values.items()}


def _optional_isin(column: str, values: tuple[str, ...] | None) -> Column:
    return F.lit(True) if values is None else F.col(column).isin(*values)


NEURO_STUDY = Study()
