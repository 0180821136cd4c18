"""Detect each file's licence from its own notice, falling back to the nearest ancestor licence file.

Notices are matched by cosine similarity of sparse TF-IDF vectors of unigrams and bigrams. Each
passage containing a legal keyword is scored separately, since scoring the whole file would dilute
its header. A match must also agree with the licence family and version mentioned in the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.llm.batches import limit_arrow_batch_size
from wardlink.llm.license_names import (
    UNRECOGNISED,
    matches_first_mention,
    license_lineage,
    find_license_mentions,
    extract_spdx_expression,
)
from wardlink.llm.license_texts import ALL_RIGHTS_RESERVED, TEMPLATES
from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join_counted
from wardlink.sources.scratch import written_out

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][^/]*|\.(txt|md|rst|lesser|lib))?$"
)
_LEGAL_KEYWORD_PATTERN = (
    "licen[cs]|copyright|rights reserved|permission|redistribut|warrant|public domain|"
    "creative commons|cc[ -]by|cc0"
)

# Maximum distance between lines with legal keywords for them to be grouped into one header.
_HEADER_GAP = 4


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.6,
    *,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `path`, `license`, `cosine`, `origin` and `license_path` for each file.

    `origin` is 'own' if the file has a notice or is a licence file, and 'inherited' if its licence
    comes from the file at `license_path`. That is the best match in the nearest directory with a
    licence file, with ties broken by path order. Otherwise `origin` is 'none' and the licence
    columns are null. Paths are `/`-separated and should start with the repository name. SPDX tags
    are trusted and returned as full expressions. A licence or version without a template is
    `UNRECOGNISED`.

    Texts are searched in full, regardless of length. Null or blank texts have no notice, and null
    paths are excluded from inheritance. Duplicate rows are preserved, other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(files.sparkSession)
    matcher = _Matcher(templates, min_cosine)

    @F.arrow_udf("license string, cosine double")
    def detect_notice(texts: pa.Array) -> pa.Array:
        keyword_hits = pc.match_substring_regex(
            texts, _LEGAL_KEYWORD_PATTERN, ignore_case=True
        ).to_pylist()
        matches = [
            matcher.best(texts[i].as_py()) if hit else None
            for i, hit in enumerate(keyword_hits)
        ]
        return pa.array(
            matches, pa.struct({"license": pa.string(), "cosine": pa.float64()})
        )

    path_parts = F.filter(
        F.split(files[path_column], "/"), lambda part: ~part.isin("", ".")
    )
    scanned_df = written_out(
        files.select(
            files[id_column].alias("id"),
            files[path_column].alias("path"),
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
                "directory"
            ),
            F.try_element_at(path_parts, F.lit(-1))
            .rlike(_LICENSE_FILE_PATTERN)
            .alias("is_license_file"),
            detect_notice(files[text_column]).alias("notice"),
        )
    )
    own_license_expr = (
        f"(nvl(notice.license, '{UNRECOGNISED}') AS license, notice.cosine, path)"
    )
    scanned_df = scanned_df.selectExpr(
        "*",
        f"if(is_license_file OR notice.license IS NOT NULL, {own_license_expr}, NULL) AS own",
    )
    return lookup_join_counted(
        scanned_df, written_out(_resolve_inherited_licenses(scanned_df)), ["directory"]
    ).selectExpr(
        f"id AS `{id_column}`",
        "path",
        "nvl(own, inherited).license AS license",
        "nvl(own, inherited).cosine AS cosine",
        "nvl2(own, 'own', nvl2(inherited, 'inherited', 'none')) AS origin",
        "nvl(own, inherited).path AS license_path",
    )


def _resolve_inherited_licenses(scanned_df: DataFrame) -> DataFrame:
    """Resolve the `inherited` licence per `directory` by joining its ancestors to licence files."""
    sort_key = f"(own.cosine IS NULL, own.license = '{ALL_RIGHTS_RESERVED}', -own.cosine, path)"
    declared_df = aggregate(
        scanned_df.filter("is_license_file"),
        ["directory AS ancestor"],
        declared=f"min_by(own, {sort_key})",
    )
    ancestors_expr = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories_df = (
        scanned_df.select("directory").filter("directory IS NOT NULL").distinct()
    )
    ancestors_df = written_out(directories_df).selectExpr(
        "*", f"explode({ancestors_expr}) AS ancestor"
    )
    return aggregate(
        lookup_join_counted(
            ancestors_df, written_out(declared_df), ["ancestor"], "inner"
        ),
        ["directory"],
        inherited="max_by(declared, size(ancestor))",
    )


class _Match(NamedTuple):
    """A template match for a passage. Better matches compare greater."""

    grants: bool
    evidence: float
    cosine: float
    name: str


class _Matcher:
    """An inverted index of the templates' L2-normalised TF-IDF vectors."""

    def __init__(
        self, templates: Mapping[str, Sequence[str]], min_cosine: float
    ) -> None:
        self._min_cosine = min_cosine
        self._ids = {name.lower(): name for name in templates}
        # Count document frequency per licence, so IDF is independent of how many templates it has.
        vocabularies = [
            set().union(*map(_terms, texts)) for texts in templates.values()
        ]
        doc_freqs = Counter(term for vocabulary in vocabularies for term in vocabulary)
        self._rarest = math.log(1 + len(templates))
        self._idf = {
            term: math.log(1 + len(templates) / freq)
            for term, freq in doc_freqs.items()
        }
        flat_templates = [
            (name, text) for name, texts in templates.items() for text in texts
        ]
        self._names = [name for name, _ in flat_templates]
        self._norms = []
        postings = defaultdict(list)
        for template_idx, (_, text) in enumerate(flat_templates):
            vector = self._vector(text)
            self._norms.append(math.hypot(*vector.values()))
            for term, weight in vector.items():
                postings[term].append((template_idx, weight / self._norms[-1]))
        self._postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def best(self, text: str) -> tuple[str, float | None] | None:
        """Return the licence and cosine similarity of the passage matching the most template text."""
        if spdx_expression := extract_spdx_expression(text, self._ids):
            return spdx_expression, None if UNRECOGNISED in spdx_expression else 1.0
        matches = []
        for passage in set(_candidate_passages(text)):
            vector = self._vector(passage)
            dot_products = np.zeros(len(self._names))
            for term, weight in vector.items():
                if term in self._postings:
                    template_indices, template_weights = self._postings[term]
                    dot_products[template_indices] += weight * template_weights
            cosines = dot_products / (math.hypot(*vector.values()) or 1)
            closest_idx = cosines.argmax()
            # Keep all candidates in the closest template's lineage, as the text may name one of them.
            for template_idx in np.flatnonzero(cosines >= self._min_cosine):
                name = self._names[template_idx]
                evidence = cosines[closest_idx] * self._norms[closest_idx]
                if license_lineage(name) == license_lineage(self._names[closest_idx]):
                    cosine = round(float(cosines[template_idx]), 6)
                    matches.append(
                        _Match(name != ALL_RIGHTS_RESERVED, evidence, cosine, name)
                    )
        if not matches:
            return None
        mentions = find_license_mentions(text)
        best_lineage = license_lineage(max(matches).name)
        for match in sorted(matches, reverse=True):
            if license_lineage(match.name) == best_lineage and matches_first_mention(
                match.name, mentions
            ):
                return match.name, match.cosine
        return UNRECOGNISED, None

    def _vector(self, text: str) -> dict[str, float]:
        return {
            term: (1 + math.log(count)) * self._idf.get(term, self._rarest)
            for term, count in Counter(_terms(text)).items()
        }


def _terms(text: str) -> list[str]:
    words = re.findall(
        r"[^\W\d_]+|\d+(?:\.\d+)*", text.lower().replace("licence", "license")
    )
    words = [word.removesuffix(".0") for word in words]
    return words + [" ".join(bigram) for bigram in pairwise(words)]


def _candidate_passages(text: str) -> Iterator[str]:
    """Yield each sentence, line, paragraph and run of nearby lines containing a legal keyword."""
    has_legal_keyword = re.compile(_LEGAL_KEYWORD_PATTERN, re.IGNORECASE).search
    lines = text.splitlines()
    runs: list[list[int]] = []
    for i, line in enumerate(lines):
        if has_legal_keyword(line):
            yield line
            yield from filter(has_legal_keyword, re.split(r"(?<=[.!?])\s+", line))
            if not runs or i - runs[-1][-1] > _HEADER_GAP:
                runs.append([])
            runs[-1].append(i)
    for run in runs:
        yield " ".join(lines[run[0] : run[-1] + 1])
    yield from filter(has_legal_keyword, re.split(r"\n[^\w\n]*\n", text))
