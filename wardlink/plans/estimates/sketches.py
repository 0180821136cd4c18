"""Approximate aggregations using bounded-size sketches, built in a single pass over a register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.dates import year_of
from wardlink.operators.groups import TOTAL, aggregate, stack_expr
from wardlink.plans.cohort.admissions import admission_codes, eligible_admissions
from wardlink.sources.registers import Source, read_hospitals, read_register
from wardlink.sources.store import TableStore
from wardlink.study import NEURO_STUDY, Study

PATIENT_SKETCHES = "patient_sketches"

# 2**15 HyperLogLog buckets: at most 32 KB per sketch and a standard error of 0.6%.
HLL_BUCKET_BITS = 15

STAY_LENGTH_PERCENTILES = (25, 50, 75, 90, 99)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# With this many counters, the count error is below 0.04% of all occurrences. A reporting threshold
# of 0.45% therefore includes every code with a share of at least 0.5% and none below 0.4%.
TRACKED_CODES = 10_000
FREQUENT_CODE_SHARE = 0.0045

# Pre-aggregate top-k sketches into this many groups to avoid merging them all in one task.
MERGE_GROUPS = 256


def patient_sketches(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Count eligible admissions and build an HLL patient sketch per listed hospital and year."""
    admissions = eligible_admissions(spark, source, study).filter("lopnr IS NOT NULL")
    return aggregate(
        admissions.join(read_hospitals(spark, source), "sjukhus", "semi"),
        ["sjukhus", f"string({year_of('indatum')}) AS adm_year"],
        admissions="count(*)",
        patients=f"hll_sketch_agg(lopnr, {HLL_BUCKET_BITS})",
    )


def count_patients(sketches: DataFrame) -> DataFrame:
    """Sum admissions and estimate distinct patients over a hospital-by-year cube of `sketches`."""
    dimensions = ["sjukhus", "adm_year"]
    totals = sketches.cube(*dimensions).agg(
        F.expr("sum(admissions) AS n_admissions"),
        F.expr("hll_sketch_estimate(hll_union_agg(patients)) AS approx_patients"),
    )
    return totals.fillna(TOTAL, dimensions)


def approx_patient_counts(
    spark: SparkSession,
    source: Source,
    study: Study = NEURO_STUDY,
    target: str | None = None,
) -> DataFrame:
    """Write `patient_sketches` under `target` and estimate patient counts from the stored table.

    Later queries, such as the patient count for three hospitals over five years, can pass a subset
    of the stored table to `count_patients` without rescanning the register.
    """
    store = TableStore(spark, target)
    store.replace(PATIENT_SKETCHES, patient_sketches(spark, source, study))
    return count_patients(store.read(PATIENT_SKETCHES))


def approx_stay_length_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return approximate length-of-stay percentiles for each unit, in minutes."""
    stays = read_register(spark, source, "sir_basdata")
    probabilities = ", ".join(str(pct / 100) for pct in STAY_LENGTH_PERCENTILES)
    unit_stats = aggregate(
        stays.filter("avdnamn IS NOT NULL AND vardtidminuter >= 0"),
        ["avdnamn"],
        stays="count(*)",
        minutes=f"approx_percentile(vardtidminuter, array({probabilities}), {QUANTILE_ACCURACY})",
    )
    percentile_rows = [
        (str(pct), "stays", f"minutes[{i}]")
        for i, pct in enumerate(STAY_LENGTH_PERCENTILES)
    ]
    return unit_stats.selectExpr(
        "avdnamn", stack_expr(percentile_rows, "pct", "n_stays", "approx_minutes")
    )


def approx_frequent_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Return diagnosis and procedure codes that make up about 0.5% or more of their `code_kind`."""
    codes = admission_codes(spark, source).selectExpr(
        "code_kind", "code", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group"
    )
    partial_sketches = aggregate(
        codes,
        ["code_kind", "merge_group"],
        occurrences="count(*)",
        sketch=f"approx_top_k_accumulate(code, {TRACKED_CODES})",
    )
    merged_sketches = aggregate(
        partial_sketches,
        ["code_kind"],
        n_total="sum(occurrences)",
        sketch=f"approx_top_k_combine(sketch, {TRACKED_CODES})",
    )
    top_k = int(1 / FREQUENT_CODE_SHARE) * 2
    return (
        merged_sketches.selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count >= {FREQUENT_CODE_SHARE} * n_total")
        .selectExpr("code_kind", "item AS code", "count AS approx_count", "n_total")
    )
