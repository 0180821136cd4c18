"""Heuristic text quality metrics, rules and filtering policies.

All expressions are row-level Spark SQL. Most thresholds come from Rae et al. (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlink.llm.words import WORD_PATTERN

PHRASE_WORDS = 3

# Common stop words in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the be to of and that have with a in is it for on as "
    "der die das und zu den von mit ist des auf ein nicht "
    "le la les de et un une du en que qui pour dans "
    "el los las y del se por con para una es"
).split()

# Intermediate columns shared by the metrics. Each is computed once per text and may reference
# earlier ones.
_INTERMEDIATE_EXPRS = {
    "words": f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)",
    "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
    "phrases": f"""transform(slice(words, 1, greatest(size(words) - {PHRASE_WORDS - 1}, 0)),
        (word, place) -> concat_ws(' ', slice(words, place + 1, {PHRASE_WORDS})))""",
    # Sorting makes duplicate n-grams adjacent in O(n log n). The hash only speeds up comparisons.
    "ordered": """if(size(array_distinct(phrases)) = size(phrases), array(), sort_array(
        transform(phrases, (phrase, place) -> struct(hash(phrase), phrase, place))))""",
    "repeats": """filter(ordered, (own, n) ->
        own.phrase IN (get(ordered, n - 1).phrase, get(ordered, n + 1).phrase)).place""",
}

MEASUREMENTS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": f"""size(array_distinct(flatten(
        transform(repeats, place -> sequence(place, place + {PHRASE_WORDS - 1})))))""",
    "n_lines": "size(lines)",
    "n_bullet_lines": r"size(filter(lines, line -> left(ltrim(line), 1) IN ('-', '*', '•')))",
    "n_ellipsis_lines": r"size(filter(lines, line -> right(line, 8) RLIKE r'(\.\.\.|…)\s*$'))",
    "n_ended_lines": r"""size(filter(lines, line -> right(line, 8) RLIKE r'[.!?"”»。]\s*$'))""",
    "n_letter_words": r"size(filter(words, word -> word RLIKE r'\p{L}'))",
    "n_function_words": f"size(array_intersect(words, array{tuple(_FUNCTION_WORDS)}))",
    "n_damaged_chars": r"regexp_count(text, r'[\x{FFFD}\x00-\x08\x0E-\x1F]')",
}

Rules = Mapping[str, str]
"""Maps rule names to SQL failure conditions on the metrics. Rule order determines bit position."""

RULES: Rules = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_lines": "100 * n_bullet_lines > 90 * n_lines",
    "ellipsis_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_letter_words": "100 * n_letter_words < 80 * n_words",
    "few_function_words": "n_function_words < 2",
    "few_ended_lines": "100 * n_ended_lines < 12 * n_lines",
    "damaged_encoding": "100 * n_damaged_chars > word_chars",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A policy that keeps texts failing no `fatal` rules and at most `tolerance` `warnings`."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerance: int = 0


# Results are recorded by policy version, so any change to a policy requires a new version.
BASE_POLICY = QualityPolicy("1", fatal=("too_short", "repeated_phrases"))
STRICT_POLICY = QualityPolicy("2", fatal=tuple(RULES))

# Allow one warning: books, other languages and poetry each trigger one despite being good text.
CURRENT_POLICY = QualityPolicy(
    "3",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "repeated_lines",
        "few_letter_words",
        "damaged_encoding",
    ),
    warnings=(
        "too_long",
        "short_words",
        "long_words",
        "bullet_lines",
        "ellipsis_lines",
        "few_function_words",
        "few_ended_lines",
    ),
    tolerance=1,
)


def compute_quality_metrics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id and the `MEASUREMENTS` of its full text, with metrics cast to long.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored.
    `word_chars` counts code points, `n_dup_lines` counts lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by any repeated word trigram. `n_function_words` counts
    distinct function words. All metrics are 0 for null or blank text.
    """
    rows = docs.select(id_column, text_column).toDF("id", "text").fillna({"text": ""})
    for name, expr in _INTERMEDIATE_EXPRS.items():
        rows = rows.selectExpr("*", f"{expr} AS {name}")
    metric_exprs = (f"bigint({expr}) AS {name}" for name, expr in MEASUREMENTS.items())
    return rows.selectExpr(f"id AS `{id_column}`", *metric_exprs)
