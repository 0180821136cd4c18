"""Streaming jobs on hospital admissions. Read inputs with `sources.registers.stream_register`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlink.functions.dates import date_of
from wardlink.functions.patients import died_within
from wardlink.operators.groups import aggregate, union_all
from wardlink.operators.joins import make_semi_join_filter
from wardlink.plans.cohort.deaths import aggregate_deaths
from wardlink.plans.cohort.diagnoses import classify
from wardlink.plans.cohort.links import link
from wardlink.sources.files import SharedFileSystem
from wardlink.sources.registers import Source, read_register
from wardlink.streaming import closing
from wardlink.streaming.horizon import TODAY, Horizon
from wardlink.streaming.redeliveries import append_distinct_within
from wardlink.streaming.sinks import (
    merge_batch_aggregates,
    append_distinct,
    append_to_file_sink,
    materialize_by_patient,
)
from wardlink.study import NEURO_STUDY, Study

# Number of salt buckets per patient in the join key. Existing streaming state depends on it.
SALTS = 8

ADMISSION_WEEKS = closing.Periods("indatum", days=7, grace_days=14)


def take_in_admissions(
    admissions: DataFrame,
    target: str,
    study: Study = NEURO_STUDY,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest eligible admissions, dropping duplicates no matter how late they arrive."""
    return append_distinct(admissions.filter(study.is_eligible()), target, every)


def take_in_with_bounded_state(
    admissions: DataFrame,
    target: str,
    study: Study = NEURO_STUDY,
    every: str | None = None,
    horizon: Horizon = TODAY,
    memory_days: int = 365,
) -> StreamingQuery:
    """Ingest like `take_in_admissions`, retaining only the last `memory_days` days in state.

    Older admissions are deduplicated against the stored table instead. This suits a stream that
    runs for years, whose state would otherwise be a second copy of the register.
    """
    eligible = admissions.filter(study.is_eligible())
    return append_distinct_within(
        eligible, "indatum", memory_days, target, every, horizon
    )


def count_dx_groups_by_month(
    admissions: DataFrame,
    registers: Source,
    target: str,
    study: Study = NEURO_STUDY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain admission and 30-day death counts at study hospitals by month and diagnosis group.

    `registers` provides the static death register. It is aggregated to one row per patient each
    time the query starts, and each micro-batch joins only the rows for its own patients.
    """
    deaths = read_register(admissions.sparkSession, registers, "dors")
    deaths = materialize_by_patient(aggregate_deaths(deaths, study, all_causes=True))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return aggregate(
            classify(batch_df, make_semi_join_filter(batch_df, "lopnr")(deaths), study),
            [f"trunc({date_of('indatum')}, 'month') AS adm_month", "dx_group"],
            n_admissions="count(*)",
            n_died_30d=f"sum({died_within('death_day - indatum', 30)})",
        )

    eligible = admissions.filter(study.is_eligible() & study.at_study_hospital())
    merge_exprs = {
        name: f"{name} + stored.{name}" for name in ("n_admissions", "n_died_30d")
    }
    return merge_batch_aggregates(
        eligible, aggregate_batch, ["adm_month", "dx_group"], merge_exprs, target, every
    )


def link_stays_to_admissions(
    stays: DataFrame,
    admissions: DataFrame,
    target: str,
    study: Study = NEURO_STUDY,
    every: str | None = None,
) -> StreamingQuery:
    """Join the stay and admission streams, appending each link as soon as both sides arrive.

    Spark cannot split a key once it holds state, and skewed patient IDs are not known in advance.
    Every admission is therefore salted with a row hash, and the much smaller stays side is
    replicated across all salt values.
    """
    # This file marks a stream that salted only listed patients. Its state would miss new links.
    if "busy_patients.json" in SharedFileSystem(stays.sparkSession, target).names(
        target
    ):
        raise ValueError(
            f"{target} holds state with other salts; start on a new target."
        )
    salt = f"pmod(hash({', '.join(admissions.columns)}, spark_partition_id()), {SALTS}) AS salt"
    eligible = admissions.filter(study.is_eligible() & study.at_study_hospital())
    salted_admissions = eligible.selectExpr("*", salt)
    exploded_salts = f"explode(sequence(0, {SALTS - 1})) AS salt"
    salted_stays = stays.filter(study.in_study_unit()).selectExpr("*", exploded_salts)
    links = link(
        salted_stays, salted_admissions, study, keys=("lopnr", "salt")
    ).selectExpr(
        "vtfid_lopnr",
        "lopnr",
        "inskrtidpunkt",
        "avdnamn",
        "indatum",
        "utdatum",
        "sjukhus",
        "int(indatum - start_day) AS day_offset",
    )
    return append_to_file_sink(links, target, every)


def close_weeks(
    admissions: DataFrame,
    target: str,
    every: str | None = None,
    horizon: Horizon = None,
) -> StreamingQuery:
    """Emit each hospital's weekly admission count once, when the week closes.

    A week closes when any hospital reports an admission dated more than 14 days after its end.
    Late admissions for a closed week go to a side table. Each micro-batch is treated as one
    delivery, so read the stream without a file limit. Rows without a hospital or a valid date are
    dropped. Rows dated beyond `horizon` never close a week; see `closing.read_postdated_rows`.
    """
    valid = admissions.filter("sjukhus IS NOT NULL AND indatum > 0")
    return closing.count_until_closed(
        valid, ["sjukhus"], ADMISSION_WEEKS, target, every, horizon
    )


def weekly_admissions(spark: SparkSession, target: str) -> DataFrame:
    """Return the current on-time and late counts from `close_weeks` by hospital and week."""
    on_time_exprs = ("sjukhus", "first_day", "n AS on_time")
    late_exprs = ("sjukhus", f"{ADMISSION_WEEKS.first_day()} AS first_day", "1 AS late")
    dfs = [
        closing.read_closed_counts(spark, target).selectExpr(*on_time_exprs),
        closing.read_open_counts(spark, target).selectExpr(*on_time_exprs, "1 AS open"),
        closing.read_late_rows(spark, target).selectExpr(*late_exprs),
    ]
    return aggregate(
        union_all(dfs),
        ["sjukhus", f"{date_of('first_day')} AS week_start"],
        n_on_time="coalesce(sum(on_time), 0)",
        n_late="count(late)",
        is_closed="int(count(open) = 0)",
    )
