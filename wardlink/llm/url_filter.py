"""URL filtering with allow and block globs, matched simultaneously by a bit-parallel automaton.

A glob must match the whole canonical URL: the lower-cased host followed by the path. `*` matches
any sequence of characters, `?` matches one, and a backslash escapes the next character. Wildcards
before a glob's first `/` match only within the host.

Canonicalisation strips the userinfo, port and trailing dot from the host. It also replaces an empty
path with `/`, decodes percent-encoded letters, digits and `-._~`, and resolves `.` and `..`
segments, so these variants cannot bypass a rule.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.batches import start_offsets
from wardlink.llm.words import ascii_lower

ALLOW, BLOCK = "allow", "block"

# The masks use 64 bytes per state, i.e. per glob character.
MAX_STATES = 2_000_000

# URLs are matched in chunks whose combined state fits in this many 64-bit words.
_STATE_WORDS = 1 << 18

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_USERINFO_AND_PORT_PATTERN = r"(?s)^.*@|\.?(:\d*)?\z"
_PRESERVED_PERCENT_PATTERN = r"(?i)%(?!2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"
_DOT_SEGMENT_PATTERN = r"/\.\.?(/|$)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs that match any of the globs, in canonical form or raw if `as_written`."""

    name: str
    verdict: str
    globs: tuple[str, ...]
    as_written: bool = False


def glob_rules(verdict: str, globs: Iterable[str]) -> list[UrlRule]:
    """Build one rule per glob, using the glob as the rule name."""
    return [UrlRule(glob, verdict, (glob,)) for glob in globs]


def site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path) that match a path prefix on a host and its subdomains.

    Rules are sorted so that the longest host and path takes precedence, with ties going to block
    rules. They match the raw host and path, except that the host is case-insensitive.
    """
    rules = []
    for verdict, host, path in sites:
        escaped_site = re.sub(r"[\\*?]", r"\\\g<0>", host.lower() + path)
        globs = [f"{escaped_site}*"] if path else [escaped_site, f"{escaped_site}/*"]
        globs += [f"*.{glob}" for glob in globs]
        rules.append(UrlRule(host + path, verdict, tuple(globs), as_written=True))
    return sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )


def with_verdicts(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict`, replacing any columns with those names.

    The host runs from the first `://` to `/`, `?`, `#` or the end, and the path from there to `?`,
    `#` or the end. Both are empty if the URL is null or has no `://`. The first matching rule sets
    `rule` and `verdict`; if none matches, `rule` is null and `verdict` is `default`. Each row is
    evaluated independently, and URLs are never truncated. Empty input returns no rows.
    """
    outcomes = [(rule.name, rule.verdict) for rule in rules] + [(None, default)]
    outcomes = pa.array(
        outcomes, pa.struct({"rule": pa.string(), "verdict": pa.string()})
    )
    automata = [_build_automaton(rules, as_written) for as_written in (True, False)]
    broadcast_rules = pages.sparkSession.sparkContext.broadcast((automata, outcomes))

    @F.arrow_udf("rule string, verdict string")
    def match_rules(raw_urls: pa.Array, canonical_urls: pa.Array) -> pa.Array:
        automata, outcomes = broadcast_rules.value
        first_matches = np.empty((len(automata), len(raw_urls)), int)
        url_forms = (raw_urls, _remove_dot_segments(canonical_urls))
        for form_matches, urls, (masks, rule_indices) in zip(
            first_matches, url_forms, automata
        ):
            chunk_size = max(_STATE_WORDS // masks[0].shape[1], 1)
            for start in range(0, len(urls), chunk_size):
                chunk = slice(start, start + chunk_size)
                form_matches[chunk] = rule_indices[
                    _find_first_match(urls[chunk], *masks)
                ]
        return outcomes.take(first_matches.min(axis=0))

    def extract_url_part(group: int) -> Column:
        return F.regexp_extract(
            F.coalesce(pages[url_column], F.lit("")), _HOST_AND_PATH_PATTERN, group
        )

    host = ascii_lower(extract_url_part(1))
    path = extract_url_part(2)
    outcome = match_rules(
        F.concat(host, path).cast("binary"),
        _canonicalise_url(host, path).cast("binary"),
    )
    return pages.withColumns(
        {
            "host": host,
            "path": path,
            "rule": outcome["rule"],
            "verdict": outcome["verdict"],
        }
    )


def _canonicalise_url(host: Column, path: Column) -> Column:
    # Only unreserved characters should be decoded, so first escape `+` and every other `%`.
    escaped_path = F.replace(
        F.regexp_replace(path, _PRESERVED_PERCENT_PATTERN, "%25"),
        F.lit("+"),
        F.lit("%2B"),
    )
    path = F.when(path == "", "/").otherwise(
        F.coalesce(F.try_url_decode(escaped_path), path)
    )
    return F.concat(F.regexp_replace(host, _USERINFO_AND_PORT_PATTERN, ""), path)


def _remove_dot_segments(urls: pa.Array) -> pa.Array:
    """Remove dot segments as in RFC 3986, section 5.2.4. `..` never removes the host."""
    has_dot_segment = pc.match_substring_regex(urls, _DOT_SEGMENT_PATTERN)
    resolved = []
    for url in urls.filter(has_dot_segment).to_pylist():
        (host, *segments), stack = url.split(b"/"), []
        for segment in segments:
            if segment == b"..":
                del stack[-1:]
            elif segment != b".":
                stack.append(segment)
        needs_trailing_slash = segments[-1] in (b".", b"..")
        resolved.append(b"/".join([host, *stack]) + b"/" * needs_trailing_slash)
    return pc.replace_with_mask(urls, has_dot_segment, pa.array(resolved, urls.type))


def _build_automaton(
    rules: Sequence[UrlRule], as_written: bool
) -> tuple[tuple, np.ndarray]:
    """Compile the rules for one URL form, returning the masks and each glob's rule index."""
    globs_by_rule = {
        i: rule.globs for i, rule in enumerate(rules) if rule.as_written == as_written
    }
    rule_indices = [i for i, globs in globs_by_rule.items() for _ in globs]
    return _build_shift_and_masks(list(chain(*globs_by_rule.values()))), np.array(
        [*rule_indices, len(rules)]
    )


def _build_shift_and_masks(
    globs: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build the Shift-And automaton for all globs, packing one bit per state into 64-bit words.

    Returns the per-byte masks for forward transitions and for self-loops, the start state mask,
    and the index of each glob's final state.
    """
    n_states = sum(len(glob.encode()) + 1 for glob in globs)
    if n_states > MAX_STATES:
        raise ValueError(
            f"The globs need {n_states} states, and at most {MAX_STATES} are broadcast."
        )
    forward_masks, loop_masks = np.zeros((2, 256, n_states // 64 + 1), np.uint64)
    start_mask, final_states, state = np.zeros_like(forward_masks[:1]), [], -1
    all_bytes = np.arange(256)
    # UTF-8 continuation bytes have the form 10xxxxxx.
    is_continuation = all_bytes >> 6 == 2

    def set_state_bit(masks: np.ndarray, rows: int | np.ndarray) -> None:
        masks[rows, state // 64] |= np.uint64(1 << state % 64)

    for glob in globs:
        state += 1
        set_state_bit(start_mask, 0)
        matches_wildcard = all_bytes != ord("/")
        for symbol in re.findall(r"\\?.", glob, re.DOTALL):
            if symbol == "*":
                set_state_bit(loop_masks, matches_wildcard)
            elif symbol == "?":
                state += 1
                set_state_bit(forward_masks, matches_wildcard & ~is_continuation)
                set_state_bit(loop_masks, is_continuation)
            else:
                matches_wildcard[ord("/")] |= symbol[-1] == "/"
                for byte in symbol[-1].encode():
                    state += 1
                    set_state_bit(forward_masks, byte)
        final_states.append(state)
    return forward_masks, loop_masks, start_mask, np.array(final_states, int)


def _find_first_match(
    urls: pa.Array,
    forward_masks: np.ndarray,
    loop_masks: np.ndarray,
    start_mask: np.ndarray,
    final_states: np.ndarray,
) -> np.ndarray:
    """Return the index of each URL's first matching glob, or the glob count if none matches."""
    data = np.frombuffer(b"".join(urls.to_pylist()), np.uint8)
    lengths = pc.binary_length(urls).to_numpy().astype(int)
    # Sort by descending length so that URLs with bytes remaining are always the leading rows.
    order = np.argsort(-lengths)
    offsets = start_offsets(lengths)[order]
    states = np.repeat(start_mask, len(urls), axis=0)
    for position, n_active in enumerate(
        len(urls) - np.cumsum(np.bincount(lengths))[:-1]
    ):
        active = states[:n_active]
        byte = data[offsets[:n_active] + position]
        shifted = active << np.uint64(1)
        shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
        active[:] = shifted & forward_masks[byte] | active & loop_masks[byte]
    matched = np.ones((len(urls), len(final_states) + 1), bool)
    bits = np.unpackbits(states.astype("<u8").view(np.uint8), axis=1, bitorder="little")
    matched[order, :-1] = bits[:, final_states]
    return matched.argmax(axis=1)
