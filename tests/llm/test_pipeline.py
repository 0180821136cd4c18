"""Test the pipeline stages on a corpus with known toxic, duplicate and contaminated documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.made_up import replace_random_words, random_words
from wardlink.session import create_small_dataframe
from wardlink.sources.scratch import written_out

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, source string, toxic int, doc int, row int, cell int",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        create_small_dataframe(spark, tables.get(name, []), schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [random_words(rng, 80) for _ in range(300)]
    benchmark_item = random_words(rng, 30)
    for n in range(40):
        # "grok" is a synthetic toxic term.
        texts[n] += ["grok"] * rng.randint(2, 6)
    texts[101], texts[102] = texts[100], replace_random_words(rng, texts[100], 1)
    texts[110] += benchmark_item[5:15]
    texts[111] += benchmark_item[5:14]
    texts[112] = random_words(rng, 50_000) + benchmark_item
    rows = [(n, " ".join(text), f"s{n % 2}") for n, text in enumerate(texts)]
    rows += [rows[120], (None, "no id", None)]
    rows += [(300, None, None), (301, "", "s0"), (302, None, "s1")]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[(*row, 1, 2, 3, 4) for row in rows],
        labels=[(n, int(n < 40)) for n in range(0, 300, 2)],
        benchmark=[(1, " ".join(benchmark_item))],
    )

    docs = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filter_stages, [range(40), [101, 102, 120], [110, 112]], strict=True
    ):
        counts_before, docs = Counter(collect_sorted_rows(docs)), written_out(
            stage(spark, docs, corpus_dir)
        )
        assert docs.dtypes == input_df.dtypes
        assert Counter(collect_sorted_rows(docs)) == counts_before - Counter(
            (*rows[n], 1, 2, 3, 4) for n in removed_ids
        )

    mixed_df = mix_stage(spark, docs, corpus_dir)
    assert mixed_df.columns == [*input_df.columns, "copy"]
    filtered_counts, mixed_counts = (
        Counter(collect_sorted_rows(df.filter("text > ''"), "source"))
        for df in (docs, mixed_df)
    )
    assert (
        mixed_counts["s0",] == 2 * filtered_counts["s0",] and mixed_counts[None,] == 2
    )
    assert mixed_counts["s1",] == pytest.approx(
        1.5 * filtered_counts["s1",] - 0.5 * filtered_counts["s0",], abs=1
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(mixed_df)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
