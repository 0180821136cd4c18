"""Release a pseudonymized, k-anonymous cohort to external researchers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.dates import year_of
from wardlink.functions.patients import died_within
from wardlink.operators.groups import aggregate
from wardlink.operators.joins import lookup_join
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.sources.registers import Source
from wardlink.sources.scratch import working_tables
from wardlink.sources.store import TableStore
from wardlink.study import NEURO_STUDY, Study

RELEASE, KEY = "cohort_release", "pseudonym_key"

# Attributes that could identify a patient in combination, in suppression order.
QUASI_IDENTIFIERS = {
    "adm_year": year_of("par_adm_date"),
    "age_decade": "int(floor(age / 10))",
    "sex_female": "sex_female",
    "dx_group": "dx_group",
}


def deidentified_cohort_release(
    spark: SparkSession,
    source: Source,
    secret: bytes,
    study: Study = NEURO_STUDY,
    target: str | None = None,
    min_group_size: int = 5,
) -> DataFrame:
    """Write the pseudonymized cohort and its key table; return the key left-joined to the release.

    A patient is released in the first round in which at least `min_group_size` unreleased patients
    share their `QUASI_IDENTIFIERS` values. Each successive round suppresses one more of them. Any
    remaining patients are withheld and have a null pseudonym in the key table. Only the `RELEASE`
    table may be shared outside the study.

    A pseudonym is the HMAC-SHA-256 of the patient id. The `secret` is embedded in the query plan,
    so protect the session's event logs as strictly as the key table.
    """
    if len(secret) < 16:
        raise ValueError("The secret must have at least 16 bytes.")
    patients = cohort_patients(spark, source, study).selectExpr(
        "lopnr",
        f"({', '.join(f'{sql} AS {name}' for name, sql in QUASI_IDENTIFIERS.items())}) AS traits",
        f"{died_within('days_alive', 30)} AS d30",
    )
    suppression_exprs = [
        f"if(release_round <= {index}, traits.{name}, NULL) AS {name}"
        for index, name in enumerate(QUASI_IDENTIFIERS)
    ]
    pseudonym_sql = f"if(release_round IS NULL, NULL, {_hmac_sha256_sql(secret, 'lopnr')}) AS pseudonym"
    store = TableStore(spark, target)
    with working_tables(spark) as stage:
        patients = stage(patients)
        release_rounds = stage(_assign_release_rounds(patients, min_group_size))
        with_pseudonyms = lookup_join(patients, release_rounds, ["traits"]).selectExpr(
            "*", pseudonym_sql
        )
        release = with_pseudonyms.dropna(subset="release_round").selectExpr(
            "pseudonym", "release_round", *suppression_exprs, "d30"
        )
        if (
            not release.groupBy(*QUASI_IDENTIFIERS)
            .count()
            .filter(f"count < {min_group_size:d}")
            .isEmpty()
        ):
            raise ValueError(
                f"Fewer than {min_group_size} patients share their released values."
            )
        store.replace(KEY, with_pseudonyms.select("lopnr", "pseudonym"))
        # Repartition and sort by pseudonym so that row order does not leak patient id order.
        store.replace(
            RELEASE, release.repartition("pseudonym").sortWithinPartitions("pseudonym")
        )
    pseudonym_key = store.read(KEY).withColumnRenamed("pseudonym", "assigned")
    return pseudonym_key.join(
        store.read(RELEASE), F.expr("assigned = pseudonym"), "left"
    ).drop("assigned")


def _assign_release_rounds(patients: DataFrame, min_group_size: int) -> DataFrame:
    """Assign a `release_round` to each `traits` combination. There are only a few thousand."""
    columns = [f"traits.{name}" for name in QUASI_IDENTIFIERS]
    groups = aggregate(patients, ["traits"], n="count(*)").selectExpr(
        "*", "int(NULL) release_round"
    )
    for n_suppressed in range(len(columns) + 1):
        group_size_sql = f"sum(n) OVER (PARTITION BY {', '.join(['release_round', *columns[n_suppressed:]])})"
        round_sql = f"coalesce(release_round, if({group_size_sql} >= {min_group_size:d}, {n_suppressed}, NULL))"
        groups = groups.withColumn("release_round", F.expr(round_sql))
    return groups.drop("n")


def _hmac_sha256_sql(secret: bytes, column: str) -> str:
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        f"X'{bytes(byte ^ pad for byte in key).hex()}'" for pad in (0x36, 0x5C)
    )
    return f"sha2({outer_key} || unhex(sha2({inner_key} || binary(string({column})), 256)), 256)"
