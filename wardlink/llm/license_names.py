"""Extract explicit licence references from text: SPDX tags, and mentions by name and version.

Versions of the same licence share most of their wording, as do the GNU licences. Cosine similarity
identifies the lineage, but only explicit references can distinguish the licences within it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

# Marks a licence file, version or SPDX id with no template. Overrides ancestor licence files.
UNRECOGNISED = "NOASSERTION"

_ID_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?"
_OPERATOR_PATTERN = "(?:AND|OR|WITH|and|or|with)"
_SPDX_TAG_PATTERN = re.compile(
    rf"SPDX-License-Identifier:([ \t(]*{_ID_PATTERN}(?:[ )]+{_OPERATOR_PATTERN}[ (]+{_ID_PATTERN})*[ )]*)"
)
_SUFFIX_PATTERN = re.compile(r"(-only|-or-later|\+)?$")

# Name patterns for versioned licences, keyed by SPDX id prefix.
_FAMILIES = {
    "LGPL": "(?:lesser|library) general public licen[cs]e",
    "AGPL": "affero general public licen[cs]e",
    "GPL": "general public licen[cs]e",
    "GFDL": "free documentation licen[cs]e",
    "MPL": "mozilla public licen[cs]e",
    "Apache": "apache (?:software )?licen[cs]e",
    "CC": "cc by|creative commons attribution",
}
_GNU_FAMILIES = {"GPL", "LGPL", "AGPL", "GFDL"}

# A family abbreviation matches only if a version directly follows, as in GPLv3 or Apache-2.0.
_FAMILY_PATTERN = "|".join(
    rf"(?P<{family}>{pattern}|\b{family}(?=\W?v?\d))"
    for family, pattern in _FAMILIES.items()
)
_MENTION_PATTERN = re.compile(_FAMILY_PATTERN.replace(" ", r"[\W_]+"), re.IGNORECASE)
_VERSION_PATTERN = re.compile(
    r"(?i)(?:version\W*|\bv\W*|(?<=pl)v|(?=\d\.\d))(\d(?:\.\d)?)\b"
)

# Number of characters after a licence name to search for its version.
_MAX_VERSION_DISTANCE = 120


def extract_spdx_expression(text: str, known_ids: Mapping[str, str]) -> str | None:
    """Return the normalised expression from a text's SPDX tags, or None if there are none.

    `known_ids` maps lowercase ids to canonical ids. Each id is looked up separately and keeps any
    suffix such as `-or-later`. Multiple tags are combined with AND.
    """

    def normalize_token(match: re.Match) -> str:
        token = match[0]
        if re.fullmatch(_OPERATOR_PATTERN, token.split()[0]):
            return token[:4].upper() + token[4:]
        base_id = token[: _SUFFIX_PATTERN.search(token).start()]
        return (
            known_ids[base_id.lower()] + token[len(base_id) :]
            if base_id.lower() in known_ids
            else UNRECOGNISED
        )

    tags = (" ".join(tag.split()) for tag in _SPDX_TAG_PATTERN.findall(text))
    balanced_tags = (tag if "(" in tag else tag.rstrip(" )") for tag in tags)
    expressions = dict.fromkeys(
        re.sub(rf"(?:WITH |with )?{_ID_PATTERN}", normalize_token, tag)
        for tag in balanced_tags
    )
    if len(expressions) > 1:
        return " AND ".join(
            f"({expr})" if " OR " in expr else expr for expr in expressions
        )
    return next(iter(expressions), None)


def find_license_mentions(text: str) -> list[tuple[str, float]]:
    """Return (family, version) for each licence mentioned with a version, in order of appearance."""
    mentions = []
    for name_match in _MENTION_PATTERN.finditer(text):
        if version_match := _VERSION_PATTERN.search(
            text, name_match.end(), name_match.end() + _MAX_VERSION_DISTANCE
        ):
            mentions.append((name_match.lastgroup, float(version_match[1])))
    return mentions


def matches_first_mention(spdx_id: str, mentions: list[tuple[str, float]]) -> bool:
    """Check whether an id matches the first mention of its lineage.

    Always true for ids without a known family or a version. Only the first mention counts because
    a licence states its own name first and may refer to related licences later.
    """
    family = spdx_id.partition("-")[0]
    version_match = re.search(r"\d+\.\d+", spdx_id)
    if family not in _FAMILIES or not version_match:
        return True
    lineage_mentions = (
        mention
        for mention in mentions
        if license_lineage(mention[0]) == license_lineage(spdx_id)
    )
    return next(lineage_mentions, None) == (family, float(version_match[0]))


def license_lineage(spdx_id: str) -> str:
    """Return the grouping key shared by all versions and close variants of a licence."""
    family = spdx_id.partition("-")[0]
    return "GNU" if family in _GNU_FAMILIES else family
