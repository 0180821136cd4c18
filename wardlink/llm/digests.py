"""Flat summaries of the operators' nested results, for reporting and for comparing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlink.functions.vectors import constant
from wardlink.llm.periodic_runs import with_periodic_runs
from wardlink.llm.whitening import fit_whitening, identity_error, with_whitened
from wardlink.operators.groups import aggregate
from wardlink.sources.scratch import written_out


def compute_run_digests(docs: DataFrame) -> DataFrame:
    """Return `n_runs`, the longest periodic run and two SHA-256 digests per (`doc_id`, `text`) row.

    Ties for the longest run go to the earliest, and its four columns are null if there are no runs.
    `exponent_milli` is its length in thousandths of its period. `runs_sha256` hashes one
    `start,length,period` line per run, and `collapsed_sha256` hashes the collapsed text.
    """
    ranked_sql = (
        "transform(runs, run -> (-run.length AS rank, run.start, run.period, run))"
    )
    lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        with_periodic_runs(docs.select("doc_id", "text"))
        .selectExpr("*", f"array_min({ranked_sql}).run AS longest")
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) AS n_runs",
            "longest.*",
            "1000 * longest.length div longest.period AS exponent_milli",
            f"sha2(array_join({lines_sql}, ''), 256) AS runs_sha256",
            "sha2(collapsed, 256) AS collapsed_sha256",
        )
    )


def whitened_components(vectors: DataFrame, n_components: int = 32) -> DataFrame:
    """Whiten each integer `embedding` and return one row per `vec_id` and one-based `component`.

    `whitened` is the vector's value for the component, and `explained` is the component's explained
    variance ratio. `n` is the number of fitted vectors. `deviation` is the exact squared distance
    from their mean times n squared, or null on bigint overflow. `identity_error` is computed on the
    materialized result. Vectors excluded by `fit_whitening` and zero-variance components are
    omitted.
    """
    # The generator blocks predicate pushdown, which would recompute a derived vector per predicate.
    vectors = vectors.selectExpr("vec_id", "explode(array(embedding)) AS embedding")
    whitening = fit_whitening(vectors, n_components)
    vectors = vectors.filter(whitening.covers(F.col("embedding")))
    entries = vectors.selectExpr("posexplode(embedding) AS (place, entry)")
    dimension_sums = sorted(aggregate(entries, ["place"], total="sum(entry)").collect())
    totals = ", ".join(str(total) for _, total in dimension_sums)
    diffs_sql = f"""zip_with(embedding, CAST(array({totals}) AS array<bigint>),
        (entry, total) -> try_subtract(try_multiply({whitening.count}L, entry), total))"""
    deviation_sql = f"aggregate({diffs_sql}, 0L, (total, gap) -> try_add(total, try_multiply(gap, gap)))"
    whitened = written_out(
        with_whitened(vectors, whitening).selectExpr(
            "vec_id", "whitened", f"{deviation_sql} deviation"
        )
    )
    return whitened.selectExpr(
        "*", "posexplode(whitened) AS (place, value)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{whitening.count}L AS n",
        "deviation",
        "value AS whitened",
        f"double({constant(whitening.explained)}[place]) AS explained",
        f"{constant(identity_error(whitened))} AS identity_error",
    )
