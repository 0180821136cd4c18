"""Load the intensive-care stays used as job inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.dates import utc_day
from wardlink.sources.registers import Source, read_register
from wardlink.study import NEURO_STUDY, Study

START_DAY = utc_day("inskrtidpunkt")

STAY_COLUMNS = ("vtfid_lopnr", "lopnr", "inskrtidpunkt", "utskrtidpunkt", "avdnamn")


def study_unit_stays(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY
) -> DataFrame:
    """Return the stay id, patient id, start and end times and unit of every study-unit stay."""
    stays = read_register(spark, source, "sir_basdata")
    return stays.filter(study.in_study_unit()).select(*STAY_COLUMNS)


def traceable_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return stays that have a patient id and a valid start time, so can be tracked over time."""
    stays = read_register(spark, source, "sir_basdata")
    return stays.filter("lopnr IS NOT NULL AND inskrtidpunkt > 0")
