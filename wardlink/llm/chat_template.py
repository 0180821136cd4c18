"""Lossless encoding and decoding of conversation turns as tokens."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path
from urllib.parse import quote, unquote

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that byte-level BPE uses to split text before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The lookahead above overflows the stack on very long whitespace runs. Those runs are split out
# first, at the same boundaries the pre-tokenizer would use.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_CHARS = 10_000
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_CHARS},}})(?={_WHITESPACE_PATTERN}|\Z)"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opens`, the percent-encoded role, a newline, the text, then `closes`.

    Both delimiters and the `reserved` control strings of other formats are escaped in text by
    inserting a backslash after their first character. Already escaped occurrences get an extra
    backslash, so escaping is reversible. Only text from `learned_roles` is in the loss mask.
    """

    opens: str = "<s>"
    closes: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)
    _patterns: dict[str, re.Pattern] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        well_formed = all(
            re.fullmatch(r"[<\[][^<\[\\]+", control) for control in self.controls
        )
        if not well_formed or self.opens == self.closes:
            raise ValueError(
                "Control strings must differ, start with < or [ and hold no other."
            )
        opens, first, rest = map(
            re.escape, (self.opens, self.closes[0], self.closes[1:])
        )
        text_pattern = f"[^{first}]*(?:{first}(?!{rest})[^{first}]*)*"
        self._patterns.update(
            control=re.compile(self._openings("")),
            escaped=re.compile(self._openings(r"\\")),
            turn=re.compile(f"{opens}(.*)\n({text_pattern}){first}{rest}"),
        )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that are escaped in text."""
        return (self.opens, self.closes, *self.reserved)

    def escape(self, text: str) -> str:
        """Escape every control string in `text`."""
        return self._patterns["control"].sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` to restore the original text."""
        return (
            self._patterns["escaped"].sub(lambda m: m[0][0], text)
            if "\\" in text
            else text
        )

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into (role, text) pairs."""
        matches = self._patterns["turn"].findall(formatted)
        return [(unquote(role), self.unescape(text)) for role, text in matches]

    def _openings(self, suffix: str) -> str:
        return "|".join(
            rf"{re.escape(control[0])}{suffix}(?=\\*{re.escape(control[1:])})"
            for control in self.controls
        )


class TurnCodec:
    """Tokenizer for a template and vocabulary. The two delimiters get the next free token ids."""

    def __init__(self, template: ChatTemplate, ranks: dict[bytes, int]) -> None:
        self._template, self._ranks = template, ranks
        self._opens = max(ranks.values()) + 1
        control_ids = {template.opens: self._opens, template.closes: self._opens + 1}
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=control_ids,
        )
        self._role = lru_cache(
            lambda role: self._encoding.encode_ordinary(f"{quote(role)}\n")
        )

    def encode(self, role: str, text: str) -> tuple[list[int], slice]:
        """Return a turn's token ids and the slice of them covered by the loss mask."""
        tokens = [self._opens, *self._role(role)]
        header_len = len(tokens)
        text = self._template.escape(text)
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) > _LONG_WHITESPACE_CHARS
            else [text]
        )
        for i, part in enumerate(parts):
            tokens += (self._spaces if i % 2 else self._encoding).encode_ordinary(part)
        loss_span = slice(
            header_len,
            len(tokens) if role in self._template.learned_roles else header_len,
        )
        return [*tokens, self._opens + 1], loss_span

    def decode(self, tokens: list[int]) -> str:
        """Decode token ids into formatted text."""
        return self._encoding.decode(tokens, errors="strict")

    @cached_property
    def _spaces(self) -> tiktoken.Encoding:
        ranks = self._ranks
        return tiktoken.Encoding(
            "spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}
        )


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a byte-level BPE vocabulary from a rank file, by default the one in `$TOKENIZER_DIR`."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a rank file, or set TOKENIZER_DIR to find {DEFAULT_VOCABULARY}."
        )
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}
