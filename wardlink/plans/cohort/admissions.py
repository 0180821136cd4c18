"""Hospital admissions: eligibility, admission ids, codes and crude outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.codes import is_one_of, split_codes
from wardlink.functions.patients import SEX_FEMALE, died_within
from wardlink.operators.groups import aggregate, stack_expr
from wardlink.operators.joins import lookup_join
from wardlink.operators.numbering import number_in_ranges
from wardlink.operators.skew import has_hot_key, repeat_rows
from wardlink.plans.cohort.deaths import DEATH_DAY
from wardlink.sources.registers import (
    Source,
    has_result,
    read_hospitals,
    read_register,
    with_tables,
)
from wardlink.sources.schemas import SCHEMAS
from wardlink.sources.scratch import written_out
from wardlink.study import NEURO_STUDY, Study

# Sort order for admission ids. When two admissions have the same dates, the one at a tertiary
# centre sorts last, as after a referral. The other columns are deterministic tie-breakers.
_DETAILS = ("alder", "mvo", "diagnos", "op", "kon")
INTRADAY_ORDER = ("utdatum", "at_center", "sjukhus", *_DETAILS)
ADMISSION_ORDER = ("lopnr", "indatum", *INTRADAY_ORDER)

# Encode patient and day as one range key, so that rows sharing a patient id can be split by day.
_RANGE_KEY_EXPR = "(lopnr + least(greatest(indatum, 0), 65535) / 65536)"

NUMBERED_TABLE = "numbered_admissions"
CLASSIFIED_TABLE = "classified_admissions"


def eligible_admissions(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return admissions at any hospital that meet the study's age and period criteria."""
    return read_register(spark, source, "par").filter(study.is_eligible())


def with_order_columns(admissions: DataFrame, study: Study) -> DataFrame:
    """Add `at_center`, the only `ADMISSION_ORDER` column that is not in the register."""
    at_center = f"{is_one_of('sjukhus', study.tertiary_hospitals)} IS NOT FALSE"
    return admissions.selectExpr("*", f"{at_center} AS at_center")


def numbered_admissions(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return eligible admissions with `hadm_id`, numbered from 1 in `ADMISSION_ORDER`.

    The register has no row id. This surrogate key depends only on the data, so it is stable across
    runs. Assigning it sorts the whole register; jobs skip that sort if the source already contains
    this result as "numbered_admissions". Register columns outside the declared schema are passed
    through and do not affect the order.
    """
    if _is_numbered(source):
        return source[NUMBERED_TABLE]
    admissions = read_register(spark, source, "par", further=True).filter(
        study.is_eligible()
    )
    return _with_ids(admissions, study)


def with_cached_admission_ids(
    spark: SparkSession, source: Source, study: Study
) -> Source:
    """Return a source that materialises admission ids on first use and reuses them across jobs."""
    if _is_numbered(source):
        return source
    table_loaders = {
        NUMBERED_TABLE: lambda: written_out(numbered_admissions(spark, source, study))
    }
    return with_tables(spark, source, table_loaders)


def study_admissions(
    spark: SparkSession, source: Source, study: Study, *, with_ids: bool = False
) -> DataFrame:
    """Return eligible admissions at the study hospitals, with `hadm_id` if `with_ids` is set.

    Without ids this is a filtered scan. With ids, admissions at other hospitals must be sorted
    too. They only need to be counted, so their code lists are set to null before the sort.
    """
    in_study = study.at_study_hospital()
    if not with_ids:
        return eligible_admissions(spark, source, study).filter(in_study)
    if _is_numbered(source):
        numbered = source[
            CLASSIFIED_TABLE if has_result(source, CLASSIFIED_TABLE) else NUMBERED_TABLE
        ]
        return numbered.filter(in_study).select(*SCHEMAS["par"].names, "hadm_id")
    pruned_admissions = eligible_admissions(spark, source, study).withColumns(
        {name: F.when(in_study, F.col(name)) for name in _DETAILS}
    )
    return _with_ids(pruned_admissions, study, keep=in_study)


def admission_days(spark: SparkSession, source: Source, study: Study) -> DataFrame:
    """Return each study admission's patient and day, using the same input as jobs that need ids."""
    admissions = study_admissions(spark, source, study, with_ids=_is_numbered(source))
    return admissions.select("lopnr", "indatum")


def admission_descriptives(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return age, sex, centre, survival time and crude mortality for every eligible admission.

    An admission appears once per death record for its patient, or once if there is none, so that
    conflicting death dates stay visible.
    """
    death_records = read_register(spark, source, "dors")
    death_counts = aggregate(
        death_records, ["lopnr", f"bigint({DEATH_DAY}) AS death_day"], copies="count(*)"
    )
    admissions = numbered_admissions(spark, source, study).select(
        "hadm_id", "lopnr", "indatum", "alder", "sjukhus", "kon"
    )
    outcomes = lookup_join(admissions, death_counts, ["lopnr"]).selectExpr(
        "hadm_id",
        "alder AS age",
        "sjukhus",
        f"{SEX_FEMALE} AS sex_female",
        "double(death_day - indatum) AS days_alive",
        "coalesce(copies, 1) AS copies",
    )
    outcomes = repeat_rows(
        outcomes, "copies", spread=has_hot_key(death_records, ["lopnr"])
    )
    return with_center_name(outcomes, read_hospitals(spark, source)).selectExpr(
        "hadm_id",
        "age",
        "par_tertiary_center",
        "sex_female",
        *mortality_flags(study),
        "days_alive",
    )


def with_center_name(admissions: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Add `par_tertiary_center`: the hospital's centre name, falling back to the hospital code."""
    return (
        admissions.join(hospitals.select("sjukhus", "center_name"), "sjukhus", "left")
        .selectExpr("*", "coalesce(center_name, sjukhus) AS par_tertiary_center")
        .drop("center_name")
    )


def mortality_flags(study: Study) -> list[str]:
    """Return aliased SQL expressions that derive the study's mortality flags from `days_alive`."""
    return [
        f"{died_within('days_alive', days)} AS d{days}" for days in study.mortality_days
    ]


def admission_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each admission into one row per normalised diagnosis or procedure code.

    `code_no` is the code's 1-based position in its list; diagnosis 1 is the primary diagnosis.
    """
    admission_columns = ("lopnr", "indatum", "sjukhus")
    unpivot_expr = stack_expr(
        [("'diagnosis'", "diagnos"), ("'procedure'", "op")], "code_kind", "list"
    )
    return (
        read_register(spark, source, "par")
        .selectExpr(*admission_columns, unpivot_expr)
        .selectExpr(
            *admission_columns,
            "code_kind",
            f"posexplode({split_codes('list')}) AS (place, code)",
        )
        .selectExpr(*admission_columns, "code_kind", "place + 1 AS code_no", "code")
    )


def _with_ids(
    admissions: DataFrame, study: Study, keep: Column | None = None
) -> DataFrame:
    with_sort_keys = with_order_columns(admissions, study)
    return number_in_ranges(
        with_sort_keys, _RANGE_KEY_EXPR, ADMISSION_ORDER, "hadm_id", keep
    ).drop("at_center")


def _is_numbered(source: Source) -> bool:
    return has_result(source, NUMBERED_TABLE)
