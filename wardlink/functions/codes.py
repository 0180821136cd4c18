"""Parsing and matching of diagnosis and procedure codes, as single values or delimited lists.

Functions take a column name, or any SQL expression, and return a SQL expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

CATEGORY_LENGTH = 3
NO_CODE = "(none)"

_CODE_PATTERN = "[A-Z0-9]+"
_LISTED_CODE_PATTERN = re.compile("[A-Z0-9.]+")


def quoted(text: str) -> str:
    """Escape and quote a Python string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ascii_upper(text: str) -> str:
    """Convert only ASCII letters to upper case.

    `upper` maps characters such as the dotless i to ASCII, which would create spurious codes. Most
    values have no lower-case letters, and checking for them is cheaper than calling `translate`.
    """
    translated = f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"if({text} RLIKE '[a-z]', {translated}, {text})"


def starts_with_any(text: str, prefixes: Iterable[str]) -> str:
    """Check whether `text` starts with any of the prefixes; null for null input."""
    return _any_of(
        text, [f"startswith({text}, {quoted(prefix)})" for prefix in prefixes]
    )


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether `text` contains any of the substrings; null for null input."""
    return _any_of(
        text, [f"contains({text}, {quoted(substring)})" for substring in substrings]
    )


def is_one_of(text: str, values: Iterable[str]) -> str:
    """Check whether `text` equals any of the values; null for null input."""
    literals = ", ".join(map(quoted, values))
    return _any_of(text, [f"{text} IN ({literals})"] if literals else [])


def validate_codes(*code_lists: object) -> None:
    """Raise `ValueError` unless each argument is a tuple of upper-case codes or code prefixes."""
    for codes in code_lists:
        if not isinstance(codes, tuple) or not all(
            map(_LISTED_CODE_PATTERN.fullmatch, codes)
        ):
            raise ValueError(f"{codes!r} is not a list of upper-case codes")


def split_codes(text: str) -> str:
    """Split a delimited list into an array of upper-case codes without dots, preserving order.

    Any character other than an ASCII letter, a digit or a dot is a delimiter.
    """
    return f"regexp_extract_all({_normalize_codes(text)}, '{_CODE_PATTERN}', 0)"


def first_code(text: str) -> str:
    """Extract the first code of a list, normalized as in `split_codes`; null if there is none."""
    return f"regexp_substr({_normalize_codes(text)}, '{_CODE_PATTERN}')"


def category(code: str) -> str:
    """Return the category of a normalized code, e.g. I60 for I601."""
    return f"left({code}, {CATEGORY_LENGTH})"


def split_categories(text: str) -> str:
    """Return an array of the distinct categories in a code list, in order of first appearance."""
    pattern = f"([A-Z0-9]{{1,{CATEGORY_LENGTH}}})[A-Z0-9]*"
    return (
        f"array_distinct(regexp_extract_all({_normalize_codes(text)}, '{pattern}', 1))"
    )


def _any_of(text: str, predicates: list[str]) -> str:
    return (
        f"({' OR '.join(predicates)})"
        if predicates
        else f"if({text} IS NULL, NULL, false)"
    )


def _normalize_codes(text: str) -> str:
    return f"replace({ascii_upper(text)}, '.', '')"
