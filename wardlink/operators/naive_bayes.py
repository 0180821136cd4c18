"""A naive Bayes classifier over sets of codes, built from counts and joins.

The vocabulary stays in a DataFrame, so it can be any size and needs no feature hashing or indexing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from wardlink.functions.codes import quoted
from wardlink.functions.vectors import constant
from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join
from wardlink.sources.scratch import materialize

# Additive smoothing, so that a code never seen with a label does not give it zero probability.
SMOOTHING = 0.1

# Log probabilities are summed as fixed-point integers. This makes the sums order-independent, so
# examples with the same codes get the same prediction.
_FIXED_POINT_SCALE = 1_000_000


def predict_labels(examples_df: DataFrame, codes_df: DataFrame, key: str) -> DataFrame:
    """Return the examples whose `label` is null, with the most probable label as `predicted`.

    `examples_df` has one row per `key`. Its labelled rows are the training set, and `label` must
    have low cardinality. `codes_df` has one row per example and distinct code, with the columns
    `key`, `label` and `code`. Both inputs are read several times. An example with no known code
    gets the most frequent label, or null if there are no labels.
    """
    unlabelled_df = examples_df.filter("label IS NULL")
    label_counts = dict(
        sorted(
            examples_df.filter("label IS NOT NULL").groupBy("label").count().collect()
        )
    )
    if not label_counts:
        return unlabelled_df.selectExpr("*", "string(NULL) AS predicted")
    label_by_col = {f"label_{index}": label for index, label in enumerate(label_counts)}
    count_exprs = {
        column: f"count_if(label = {quoted(label)}) + {constant(SMOOTHING)}"
        for column, label in label_by_col.items()
    }
    vocab_df = materialize(
        aggregate(codes_df.filter("label IS NOT NULL"), ["code"], **count_exprs)
    )
    total_exprs = [f"coalesce(sum({column}), 1)" for column in label_by_col]
    vocab_size, *totals = vocab_df.selectExpr("count(*)", *total_exprs).first()
    log_likelihood_exprs = {
        column: f"sum(bigint({_FIXED_POINT_SCALE} * ln({column} / {constant(total)})))"
        for column, total in zip(label_by_col, totals)
    }
    unlabelled_codes_df = codes_df.filter("label IS NULL")
    known_codes_df = lookup_join(
        unlabelled_codes_df, vocab_df, ["code"], "inner", counted_facts=vocab_size
    )
    log_likelihoods_df = aggregate(known_codes_df, [key], **log_likelihood_exprs)
    scores = ", ".join(
        f"struct(coalesce({column}, 0) + {int(_FIXED_POINT_SCALE * math.log(label_counts[label]))} AS score, "
        f"{quoted(label)} AS label)"
        for column, label in label_by_col.items()
    )
    return unlabelled_df.join(log_likelihoods_df, key, "left").selectExpr(
        *unlabelled_df.columns, f"array_max(array({scores})).label AS predicted"
    )
