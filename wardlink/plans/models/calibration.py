"""Calibration weights that make the study-unit cohort representative of patients at all sites."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlink.functions.patients import age_band
from wardlink.plans.cohort.selection import cohort_patients
from wardlink.session import create_small_dataframe
from wardlink.sources.registers import Source
from wardlink.sources.scratch import materialize
from wardlink.study import NEURO_STUDY, Study

_RAKING_COLUMNS = ["sex_female", "age_band", "dx_group"]


def cohort_calibration_weights(
    spark: SparkSession, source: Source, study: Study = NEURO_STUDY, sweeps: int = 25
) -> DataFrame:
    """Return cohort patient weights, raked to the all-site cohort's sex, age and diagnosis totals.

    Patients with the same values for all three share a weight, so both cohorts are aggregated into
    at most 2 x 4 x 13 cells. The cells are raked on the driver, and their weights are
    broadcast-joined to the patients.
    """
    patients = materialize(
        _select_raking_columns(cohort_patients(spark, source, study))
    )
    population = _select_raking_columns(
        cohort_patients(spark, source, study.at_all_sites())
    )
    weights = rake(_count_cells(patients), _count_cells(population), sweeps)
    cell_weights = create_small_dataframe(
        spark,
        [(*cell, weight) for cell, weight in weights.items()],
        "sex_female int, age_band int, dx_group string, weight double",
    )
    return patients.join(F.broadcast(cell_weights), _RAKING_COLUMNS).select(
        "lopnr", "weight"
    )


def rake(
    sample: Mapping[tuple, int], population: Mapping[tuple, int], sweeps: int
) -> dict[tuple, float]:
    """Compute cell weights by iterative proportional fitting, adjusting one variable at a time.

    Population cells with a level missing from the sample cannot be represented and are excluded.
    """
    sample_levels = [set(column) for column in zip(*sample)]
    covered_population = {
        cell: count
        for cell, count in population.items()
        if all(value in levels for value, levels in zip(cell, sample_levels))
    }
    weights = dict.fromkeys(sorted(sample), 1.0)
    for _ in range(sweeps):
        for axis in range(len(sample_levels)):
            target = _marginal_totals(covered_population, axis)
            current = _marginal_totals(
                {cell: sample[cell] * weight for cell, weight in weights.items()}, axis
            )
            for cell in weights:
                if current[cell[axis]]:
                    weights[cell] *= target[cell[axis]] / current[cell[axis]]
    return weights


def _marginal_totals(cell_counts: Mapping[tuple, float], axis: int) -> Counter:
    totals: Counter = Counter()
    for cell, count in cell_counts.items():
        totals[cell[axis]] += count
    return totals


def _select_raking_columns(patients: DataFrame) -> DataFrame:
    return patients.selectExpr(
        "lopnr", "sex_female", f"{age_band('age')} AS age_band", "dx_group"
    )


def _count_cells(patients: DataFrame) -> dict[tuple, int]:
    return {
        tuple(cell): count
        for *cell, count in patients.groupBy(*_RAKING_COLUMNS).count().collect()
    }
