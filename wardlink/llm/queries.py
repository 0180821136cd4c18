"""Corpus queries that run the operators with production settings on a folder of Parquet tables.

The folder has `documents`, `labels`, `benchmark`, `embeddings` and `pages`, each as <name>.parquet.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.llm.decontamination import find_contamination
from wardlink.llm.html_text import with_main_text
from wardlink.llm.mixing import Mixture, capped_targets, group_sizes, plan_mixture
from wardlink.llm.near_duplicates import near_duplicates
from wardlink.llm.quality_ledger import write_ledger
from wardlink.llm.quality_rules import BASE_POLICY
from wardlink.llm.range_join import find_near_duplicate_vectors
from wardlink.llm.toxicity import (
    SeverityModel,
    TrainingConfig,
    fit_severity,
    with_severity,
)
from wardlink.llm.url_filter import ALLOW, BLOCK, glob_rules, site_rules, with_verdicts
from wardlink.llm.warc import read_warc, write_warc
from wardlink.llm.words import word_count
from wardlink.session import create_small_dataframe
from wardlink.sources.files import SharedFileSystem
from wardlink.sources.scratch import new_scratch_path, written_out

# Weights are assigned round-robin to sources sorted by name. MIX_SHARE is the target size of the
# mixture as a multiple of the corpus word count.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2

SITE_RULES = site_rules(
    [
        (ALLOW, "com", "/"),
        (BLOCK, "example.com", "/en/"),
        (ALLOW, "www.example.com", "/en/"),
        (BLOCK, "net", "/es/"),
        (BLOCK, "net", "/fr/"),
    ]
)

# Applied when no site rule matches. Blocks gambling, adult and spam hosts, and non-text pages.
URL_BLOCKLIST_RULES = glob_rules(
    BLOCK,
    "*casino*/* *-bets.*/* *porn*/* adult-*/* *.adult-*/* *.xxx/* *-pills.*/* *spam-*/* "
    "ads.*/* ads-*/* *.ads-*/* */wp-admin/* */wp-login.php */*.exe */*.zip".split(),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity (0 to 2) and whether it is rejected as toxic."""
    docs = read_table(spark, folder, "documents")
    model = train_severity_model(docs, read_table(spark, folder, "labels"))
    return with_severity(docs, model).select(
        "doc_id", "severity", "grade", "p_toxic", "toxic"
    )


def train_severity_model(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Train a three-grade model on `toxic` flags, splitting positives at median toxic density."""
    return fit_severity(
        docs, labels, TrainingConfig(split_top_grade=2), grade_column="toxic"
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 75% of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and cluster, at cosine similarity >= 0.98 within a label."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), 0.98, within="label"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap, as matched words and matched items."""
    contamination = find_contamination(
        *(read_table(spark, folder, t) for t in ("documents", "benchmark"))
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the training mix, with its source's size and target."""
    doc_sizes = compute_document_sizes(read_table(spark, folder, "documents"))
    mixture, sources = plan_source_mixture(doc_sizes)
    planned = mixture.with_copies(doc_sizes).join(
        F.broadcast(sources), F.expr("source <=> name")
    )
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise each document's `doc_id`, `source` and `size` so words are counted only once."""
    return written_out(
        docs.select("doc_id", "source", word_count(docs["text"]).alias("size"))
    )


def plan_source_mixture(doc_sizes: DataFrame) -> tuple[Mixture, DataFrame]:
    """Return the `SOURCE_WEIGHTS` mixture and each source's `name`, `source_size` and `target`."""
    sizes = group_sizes(doc_sizes, "source")
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle(SOURCE_WEIGHTS)))
    targets = capped_targets(
        sizes, weights, MIX_SHARE * sum(sizes.values()), MAX_COPIES
    )
    sources = [(name, sizes[name], targets[name]) for name in names]
    return (
        plan_mixture(doc_sizes, {"source": targets}, max_copies=MAX_COPIES),
        create_small_dataframe(
            doc_sizes.sparkSession,
            sources,
            "name string, source_size bigint, target double",
        ),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's URL verdict from a site `rule`, falling back to a blocklist `pattern`."""
    verdicts = with_verdicts(
        read_table(spark, folder, "pages"), SITE_RULES + URL_BLOCKLIST_RULES
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("pattern"),
    )


def archived_pages(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read back and return the record metadata.

    Without a `target`, the archive is written to the shared scratch folder and deleted at exit.
    """
    archive_path = target or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), archive_path)
    if target is None:
        SharedFileSystem(spark, archive_path).discard_at_exit(archive_path)
    records = read_warc(spark, archive_path, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics, failed rules and current policy verdict.

    `base_failed` marks documents that even the base policy rejects as too short or too repetitive.
    """
    ledger = write_ledger(read_table(spark, folder, "documents"))
    return ledger.verdicts().selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"NOT {ledger.keeps(BASE_POLICY)} AS base_failed",
        "kept",
        "failed_bits",
        "array_join(failed_rules, ' ') AS failed_rules",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and words rejected solely by each rule of the current quality policy."""
    return write_ledger(read_table(spark, folder, "documents")).ablations()
