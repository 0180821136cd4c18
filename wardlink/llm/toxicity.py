"""Toxicity severity scoring using cumulative-link ordinal regression on sparse text features.

A text's terms are its lower-cased words and their prefixes, which let rare inflections share a
weight. The weighted sum of the terms is compared with a threshold per grade, giving the probability
of reaching each grade and the expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlink.llm.batches import (
    to_list_array,
    flatten_lists,
    limit_arrow_batch_size,
    concat_ranges,
    start_offsets,
    text_chunks,
)
from wardlink.llm.ordinal import SparseMatrix, fit_ordinal
from wardlink.llm.words import flatten_non_empty, split_words
from wardlink.operators.groups import aggregate
from wardlink.sources.scratch import Stage, working_tables

_SAMPLING_HASH_RANGE = 1 << 40
_STEM_LENGTHS = (4, 6)
_NON_WORD_PATTERN = r"[^\pL\pN\pM]+"


@dataclass(frozen=True)
class TrainingConfig:
    """Limits and hyperparameters for training, which runs in memory on features built by Spark.

    Both limits apply to the hash-based sample of labelled rows: it has at most `max_examples` ids,
    and fewer if the feature matrix would exceed `max_entries` non-zero entries. Every term
    significantly associated with high grades in that sample is a candidate feature. `penalty` is
    the L1 regularisation strength, in log-likelihood per unit of weight.

    Binary labels give a single threshold. If `split_top_grade` is above 1, examples in the top
    grade are ranked by toxic term density and split into that many equal-sized grades.
    """

    max_examples: int = 40_000
    max_entries: int = 2_000_000
    penalty: float = 0.03
    split_top_grade: int = 1


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: ascending `grades`, the `thresholds` between them, and term `weights`."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: dict[str, float]

    def score(self, text: Column) -> Column:
        """Return the weighted sum of a text's terms, or 0 for null or blank text."""
        terms = list(self.weights)
        weights = np.array(list(self.weights.values()), float)

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            vocabulary = pa.array(terms, pa.string())
            scores = np.zeros(len(texts))
            for chunk in text_chunks(texts):
                _, (rows, columns, values) = _vectorise_texts(texts[chunk], vocabulary)
                np.add.at(scores[chunk], rows, values * weights[columns])
            return pa.array(scores)

        return score_texts(text)


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> SeverityModel:
    """Fit a model on `labels`, which assigns integer grades (0 is non-toxic) to some ids in `docs`.

    Labels with a null id or grade, or no matching text, are dropped. Duplicate ids and texts are
    deduplicated, keeping the highest grade. If there is only one grade, the model predicts it for
    every text; with no labels or documents, that grade is 0. When the top grade is split, an
    example exactly on a cut point gets the lower grade. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labels = labels.select(labels[id_column], labels[grade_column].cast("long")).toDF(
        "id", "grade"
    )
    texts = (
        docs.select(id_column, text_column)
        .toDF("id", "text")
        .filter("text IS NOT NULL")
    )
    doc_labels = aggregate(labels.dropna(), ["id"], grade="max(grade)")
    doc_labels = doc_labels.join(docs.select(docs[id_column].alias("id")), "id", "semi")
    sampled_labels = doc_labels.orderBy(F.xxhash64("id"), "id").limit(
        config.max_examples
    )
    with working_tables(docs.sparkSession) as stage:
        examples = texts.join(F.broadcast(sampled_labels), "id")
        examples = stage(aggregate(examples, ["text"], grade="max(grade)"))
        examples, terms = _sample_within_budget(examples, config.max_entries, stage)
        features, grades = _build_design_matrix(examples, terms)

    def fit(grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        levels = np.unique(grades, return_inverse=True)[1]
        return fit_ordinal(features, len(terms), levels, config.penalty)

    weights, thresholds = fit(grades)
    if config.split_top_grade > 1 and weights.any():
        features = SparseMatrix(
            *(array[weights[features.columns] > 0] for array in features)
        )
        rows, columns, values = features
        density = np.bincount(rows, values * weights[columns], len(grades))
        is_top_grade = grades == grades.max()
        n_bins = config.split_top_grade
        cut_points = np.quantile(density[is_top_grade], np.arange(1, n_bins) / n_bins)
        grades = grades + is_top_grade * np.searchsorted(cut_points, density)
        weights, thresholds = fit(grades)
    return SeverityModel(
        grades=tuple(np.unique(grades).tolist()) or (0,),
        thresholds=tuple(thresholds.tolist()),
        weights={
            term: w for term, w in zip(terms.to_pylist(), weights.tolist()) if w > 0
        },
    )


def with_severity(
    docs: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Add `severity`, `grade`, `p_toxic` and `toxic`, replacing any columns with those names.

    `severity` is the expected grade and `grade` is the median. `p_toxic` is the probability of a
    grade above 0, and `toxic` is true if it exceeds 0.5. Each row is scored independently on its
    full text. Null or blank text has no terms, so it gets the lowest severity. A score exactly on
    a threshold gets the lower grade. Empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumns(_build_severity_columns(model, docs[text_column]))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Drop the rows that `with_severity` flags as toxic, leaving the columns unchanged."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(~_build_severity_columns(model, docs[text_column])["toxic"])


def _build_severity_columns(model: SeverityModel, text: Column) -> dict[str, Column]:
    score = model.score(text)
    min_grade = model.grades[0]
    severity = F.lit(float(min_grade))
    grade = F.lit(min_grade)
    p_toxic = F.lit(float(min_grade > 0))
    for (lower, upper), threshold in zip(pairwise(model.grades), model.thresholds):
        probability = 1 / (1 + F.exp(threshold - score))
        severity += (upper - lower) * probability
        grade += (upper - lower) * (probability > 0.5).cast("int")
        if lower <= 0 < upper:
            p_toxic = probability
    return {
        "severity": severity,
        "grade": grade,
        "p_toxic": p_toxic,
        "toxic": p_toxic > 0.5,
    }


def _sample_within_budget(
    examples: DataFrame, max_entries: int, stage: Stage
) -> tuple[DataFrame, pa.Array]:
    """Downsample until the features fit in `max_entries`; return the sample and selected terms."""
    sample, fraction = examples, 1.0
    while True:
        terms = stage(_select_informative_terms(sample))
        (n_entries,) = terms.selectExpr("coalesce(sum(texts), 0)").first()
        if n_entries <= max(max_entries, 0):
            return (
                sample,
                terms.select("term").toArrow()["term"].combine_chunks().sort(),
            )
        fraction *= min(max_entries / n_entries, 0.95)
        sample = examples.filter(
            f"pmod(xxhash64(text), {_SAMPLING_HASH_RANGE}) < {int(fraction * _SAMPLING_HASH_RANGE)}"
        )


def _select_informative_terms(examples: DataFrame) -> DataFrame:
    """Return each `term` whose mean grade has a z-score above 3, with its frequency in `texts`."""

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                terms, (rows, columns, _) = _vectorise_texts(batch["text"][chunk])
                grade_sums = np.bincount(
                    columns, batch["grade"].to_numpy()[chunk][rows]
                ).astype(float)
                doc_freqs = np.bincount(columns)
                yield pa.record_batch(
                    {"term": terms, "texts": doc_freqs, "grades": grade_sums}
                )

    mean, stddev = examples.selectExpr("avg(grade)", "stddev_pop(grade)").first()
    partial_stats = examples.mapInArrow(
        compute_term_stats, "term string, texts bigint, grades double"
    )
    term_stats = aggregate(
        partial_stats, ["term"], texts="sum(texts)", grades="sum(grades)"
    )
    z_score = f"round((grades - {mean}D * texts) / sqrt(texts) / {stddev}D, 6)"
    return term_stats.filter(
        f"texts > 1 AND {z_score} > 3" if stddev else "false"
    ).drop("grades")


def _build_design_matrix(
    examples: DataFrame, terms: pa.Array
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the feature matrix and grades in a row order that is independent of partitioning."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                sub_batch = batch[chunk]
                _, (rows, columns, values) = _vectorise_texts(sub_batch["text"], terms)
                lengths = np.bincount(rows, minlength=len(sub_batch))
                entries = [to_list_array(array, lengths) for array in (columns, values)]
                names = ["draw", "grade", "columns", "values"]
                yield pa.record_batch(
                    [sub_batch["draw"], sub_batch["grade"], *entries], names
                )

    features = examples.selectExpr("*", "xxhash64(text) AS draw").mapInArrow(
        extract_features,
        "draw bigint, grade bigint, columns array<bigint>, values array<double>",
    )
    design = features.toArrow().sort_by("draw")
    (columns, lengths), (values, _) = flatten_lists(design["columns"]), flatten_lists(
        design["values"]
    )
    rows = np.repeat(np.arange(len(design)), lengths)
    return SparseMatrix(rows, columns, values), design["grade"].to_numpy()


def _vectorise_texts(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, SparseMatrix]:
    """Return the vocabulary (`terms`, or all observed terms) and a sparse document-term matrix.

    Values grow with term frequency and decay slowly with text length, so a toxic term has more
    weight in a short text but still contributes in a long one.
    """
    tokens, token_ids, rows = split_words(texts)
    words, parent_ids = flatten_non_empty(
        pc.split_pattern_regex(pc.utf8_lower(tokens), _NON_WORD_PATTERN)
    )
    forms, form_parent_ids = [words], [parent_ids]
    for stem_length in _STEM_LENGTHS:
        long_enough = pc.utf8_length(words).to_numpy() >= stem_length
        forms.append(
            pc.utf8_replace_slice(
                words.filter(long_enough), stem_length, 2**31 - 1, "*"
            )
        )
        form_parent_ids.append(parent_ids[long_enough])
    forms = pa.concat_arrays(forms)
    parent_ids = np.concatenate(form_parent_ids)
    terms = pc.unique(forms) if terms is None else terms
    columns = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    parent_ids = parent_ids[columns >= 0]
    columns = columns[columns >= 0]

    terms_per_token = np.bincount(parent_ids, minlength=len(tokens))
    columns = columns[np.argsort(parent_ids)][
        concat_ranges(
            start_offsets(terms_per_token)[token_ids], terms_per_token[token_ids]
        )
    ]
    flat_indices = np.repeat(rows, terms_per_token[token_ids]) * len(terms) + columns
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    entry_rows, entry_columns = np.divmod(flat_indices, max(len(terms), 1))
    values = np.sqrt(counts) / np.bincount(rows)[entry_rows] ** 0.25
    return terms, SparseMatrix(entry_rows, entry_columns, values)
