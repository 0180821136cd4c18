"""ASCII whitespace tokenisation for Spark expressions and Arrow batches."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so that results do not depend on Unicode case tables."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts and return the vocabulary, plus each token's vocabulary index and row index.

    Dictionary encoding lets callers process each distinct word once. Null texts yield no tokens.
    """
    words, row_indices = flatten_non_empty(pc.ascii_split_whitespace(texts))
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and return the non-empty strings with their parent list indices."""
    strings = pc.list_flatten(lists)
    non_empty = pc.not_equal(pc.binary_length(strings), 0)
    return (
        strings.filter(non_empty),
        pc.list_parent_indices(lists).filter(non_empty).to_numpy(),
    )
