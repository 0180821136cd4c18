"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, resample.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/wardlink corpus_pipeline.py CORPUS OUTPUT

CORPUS is a directory with the `documents`, `labels` and `benchmark` Parquet tables. Each stage is
materialized to shared storage, so losing an executor recomputes at most part of one stage.

Null or blank texts have no words, so they pass all three filters and have zero size in the mix.
Long texts are not truncated. A null source is treated as a separate source. The second stage
removes duplicate rows but leaves rows with a null id unchanged. Extra columns pass through, except
for one named `copy`. Empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from wardlink.llm.decontamination import drop_contaminated
from wardlink.llm.near_duplicates import drop_near_duplicates
from wardlink.llm.queries import (
    compute_document_sizes,
    plan_source_mixture,
    read_table,
    train_severity_model,
)
from wardlink.llm.toxicity import drop_toxic
from wardlink.session import build_session
from wardlink.sources.scratch import working_tables, written_out


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a severity model on the labelled documents and drop documents predicted to be toxic.

    Null or blank texts are kept, as are texts with a toxicity probability of exactly 0.5.
    Duplicate rows get the same prediction. The model needs at least two label classes to
    distinguish documents.
    """
    return drop_toxic(
        docs, train_severity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    The similarity threshold is inclusive. Null or blank texts and rows with a null id are kept.
    Rows that share an id are deduplicated, using a hash of their values as the tie-breaker.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match any word window of a benchmark item.

    Null or blank texts are kept, and null or blank benchmark items match nothing.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to meet per-source targets; `copy` numbers the copies.

    Ties are broken deterministically by a hash of the id. A null source is a separate source.
    """
    mixture, _ = plan_source_mixture(compute_document_sizes(docs))
    return mixture.mixed(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_transform) = STAGES
    with working_tables(spark) as materialize:
        for _, transform in filter_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return written_out(final_transform(spark, docs, sf_dir))


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(build_session(), corpus).write.parquet(output)
