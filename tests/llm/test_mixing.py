"""Test mixtures against worked examples, iterative proportional fitting and rounding bounds."""

import random

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from wardlink.llm import mixing
from wardlink.llm.mixing import capped_targets, plan_mixture
from wardlink.llm.queries import read_table, source_mixture
from wardlink.session import create_small_dataframe

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, lang string, size bigint"


def test_capped_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 10, "b": 100, None: 90, "c": 0}
    weights = {"a": 5, "b": 2, None: 1, "c": 5}
    assert capped_targets(sizes, weights, 290, 2) == {
        "a": 20,
        "b": 180,
        None: 90,
        "c": 0,
    }
    assert capped_targets(sizes, weights, 350, 2) == {
        "a": 20,
        "b": 200,
        None: 130,
        "c": 0,
    }


def test_rates_for_two_marginals_match_ipf_with_bounded_rounding_error(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "LOT_ROWS", 30)
    rng = random.Random(1)
    rows = [
        (n, rng.choice("aaabc"), rng.choice("xxy"), rng.randrange(200))
        for n in range(3000)
    ]
    docs_df = create_small_dataframe(spark, rows, SIZED_DOCS_SCHEMA)
    targets = {"source": {"a": 1e5, "b": 9e4, "c": 3e4}, "lang": {"x": 1.2e5, "y": 1e5}}
    planned_df = plan_mixture(docs_df, targets, max_copies=4).with_copies(docs_df)
    mix_pdf = planned_df.toPandas()

    expected_rates = mix_pdf["size"] * 0 + 1.0
    for column in list(targets) * 50:
        marginal_totals = (
            (expected_rates * mix_pdf["size"]).groupby(mix_pdf[column]).transform("sum")
        )
        expected_rates *= mix_pdf[column].map(targets[column]) / marginal_totals
    assert np.allclose(mix_pdf.rate, expected_rates, rtol=1e-6)
    assert ((mix_pdf.copies - np.floor(mix_pdf.rate)).isin([0, 1])).all()
    rounding_errors = (
        ((mix_pdf.copies - mix_pdf.rate) * mix_pdf["size"])
        .groupby([mix_pdf.source, mix_pdf.lang])
        .sum()
    )
    assert rounding_errors.abs().max() <= 100

    replanned_df = plan_mixture(
        docs_df.repartition(7), targets, max_copies=4
    ).with_copies(docs_df)
    assert collect_sorted_rows(replanned_df, "doc_id", "copies") == collect_sorted_rows(
        planned_df, "doc_id", "copies"
    )


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "x", 5),
        (1, None, "x", 5),
        (None, None, "x", 10),
        (2, None, "x", None),
    ]
    rows += [(3, "unwanted", "x", 7), (4, "unsteered", "x", 10**12)]
    docs_df = create_small_dataframe(spark, rows, SIZED_DOCS_SCHEMA).selectExpr(
        "*", "'mine' cell", "0 draw", "9 copy"
    )
    mix_df = plan_mixture(
        docs_df, {"source": {None: 40, "unwanted": 0, "absent": 0}}
    ).mixed(docs_df)
    assert (
        mix_df.columns == docs_df.columns
        and collect_sorted_rows(mix_df, "cell") == [("mine",)] * 9
    )
    upsampled_rows = [(doc_id, copy) for doc_id in (None, 1, 1, 2) for copy in (1, 2)]
    assert sorted(collect_sorted_rows(mix_df, "doc_id", "copy"), key=str) == sorted(
        [*upsampled_rows, (4, 1)], key=str
    )


def test_rejects_infeasible_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_STEPS", 8)
    with pytest.raises(ValueError, match="cannot all be met"):
        plan_mixture(
            create_small_dataframe(spark, [(1, "a", "x", 5)], SIZED_DOCS_SCHEMA),
            {"source": {"a": 11}},
        )


def test_sample_sources_meet_targets_within_tolerance(spark, sample):
    texts = dict(
        collect_sorted_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    mix_pdf = source_mixture(spark, sample).toPandas()
    expected_sizes = {
        doc_id: len(text.encode().split()) for doc_id, text in texts.items()
    }
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == expected_sizes
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    source_totals = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    assert source_totals.target.sum() == pytest.approx(
        1.5 * source_totals["size"].sum()
    )
    assert np.allclose(source_totals.taken, source_totals.target, rtol=0.02)
    target_per_weight = source_totals.target / np.resize([5, 2, 1], len(source_totals))
    assert np.allclose(
        target_per_weight[source_totals.target < 2 * source_totals["size"]],
        target_per_weight.max(),
    )


def test_source_mixture_handles_null_texts_null_sources_and_empty_input(
    spark, tmp_path
):
    rows = [
        (1, None, "a"),
        (2, "one two", "a"),
        (3, "one two three four", None),
        (4, " ", None),
    ]
    docs_df = create_small_dataframe(
        spark, rows, "doc_id bigint, text string, source string"
    )
    docs_df.selectExpr("*", "1 size", "2 copies").write.parquet(
        f"{tmp_path}/odd/documents.parquet"
    )
    docs_df.limit(0).write.parquet(f"{tmp_path}/no/documents.parquet")
    mix_df = source_mixture(spark, f"{tmp_path}/odd")
    assert collect_sorted_rows(
        mix_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (1, 0, 2, 4.0, 0),
        (2, 2, 2, 4.0, 4),
        (3, 4, 4, 5.0, 4),
        (4, 0, 4, 5.0, 0),
    ]
    assert source_mixture(spark, f"{tmp_path}/no").collect() == []


def test_overwrites_existing_rate_and_copies_columns(spark):
    docs_df = create_small_dataframe(
        spark, [(1, "a", "x", 10)], SIZED_DOCS_SCHEMA
    ).selectExpr("*", "'r' rate", "'c' copies")
    planned_df = plan_mixture(docs_df, {"source": {"a": 20}}).with_copies(docs_df)
    assert planned_df.columns == docs_df.columns and collect_sorted_rows(
        planned_df, "copies"
    ) == [(2,)]
