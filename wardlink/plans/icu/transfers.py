"""Link ICU stays into transfer chains. The register starts a new stay at every change of unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlink.functions.dates import HOUR
from wardlink.operators.chains import trace_to_roots
from wardlink.operators.intervals import with_max_interval_value
from wardlink.operators.joins import lookup_join
from wardlink.plans.cohort.stays import traceable_stays
from wardlink.plans.icu.outcomes import TRANSFER_SECONDS
from wardlink.sources.registers import Source

# The receiving unit may admit a patient up to this long before the sending unit discharges them.
OVERLAP_SECONDS = 1 * HOUR


def icu_transfer_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stay's predecessor, its chain's first stay and unit, and its transfer count.

    A predecessor is a stay of the same patient that started earlier and ended between four hours
    before and one hour after this stay's start. If several match, the one with the latest start is
    selected, with ties broken by the highest stay ID.
    """
    stays = traceable_stays(spark, source)
    # For each stay, the interval in which another stay must start to count as a transfer from it.
    transfer_windows = stays.filter(
        f"utskrtidpunkt > inskrtidpunkt - {TRANSFER_SECONDS}"
    ).selectExpr(
        "lopnr",
        f"greatest(utskrtidpunkt - {OVERLAP_SECONDS}, try_add(inskrtidpunkt, 1)) AS opens",
        f"try_add(utskrtidpunkt, {TRANSFER_SECONDS}) AS closes",
        "struct(inskrtidpunkt, vtfid_lopnr) AS value",
    )
    arrivals = stays.select("vtfid_lopnr", "lopnr", "inskrtidpunkt")
    transfers = (
        with_max_interval_value(
            arrivals,
            transfer_windows,
            "lopnr",
            "inskrtidpunkt",
            OVERLAP_SECONDS + TRANSFER_SECONDS,
        )
        .filter("best IS NOT NULL")
        .selectExpr("vtfid_lopnr AS node", "best.vtfid_lopnr AS parent")
    )
    chains = trace_to_roots(transfers).withColumnRenamed("node", "vtfid_lopnr")
    root_units = stays.selectExpr("vtfid_lopnr AS root", "avdnamn AS root_unit")
    chains_with_units = lookup_join(chains, root_units, ["root"], "inner")
    return stays.join(chains_with_units, "vtfid_lopnr", "left").selectExpr(
        "vtfid_lopnr",
        "parent AS previous_stay",
        "coalesce(root, vtfid_lopnr) AS first_stay",
        "if(root IS NULL, avdnamn, root_unit) AS first_unit",
        "int(coalesce(depth, 0)) AS n_transfers",
    )
