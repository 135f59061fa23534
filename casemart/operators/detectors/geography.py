"""Detectors for patient, prescriber and ship-to locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.normalize import normalize_address
from casemart.operators.detectors.base import (
    GroupDetector,
    Identifier,
    RowDetector,
    Threshold,
)
from casemart.operators.skew import lookup_join

SHIP_TO = "rx_facility_to_address"


def ship_to() -> Identifier:
    """Return an identifier keyed on the raw ship-to address."""
    return Identifier("ship_to", {SHIP_TO: F.col(SHIP_TO)}, F.isnotnull(SHIP_TO))


def state_mismatch() -> RowDetector:
    """Detect rows where the prescriber and patient states differ, compared without normalization."""
    return RowDetector(
        "state_mismatch",
        F.col("md_state") != F.col("addr_state"),
        columns=["case_id", "md_state", "addr_state", SHIP_TO],
        evidence={"prescriber_state": "md_state", "state": "addr_state"},
    )


def zip_state_mismatch(active: DataFrame, zip_states: DataFrame) -> DataFrame:
    """Return rows whose state is not listed for their ZIP in the lookup table. Unknown ZIPs are ignored.

    Spark broadcasts the lookup table if its runtime size allows, and uses a shuffle join otherwise.
    """
    states_by_zip = (
        zip_states.filter("zip IS NOT NULL AND state IS NOT NULL")
        .groupBy(F.col("zip").alias("addr_zip"))
        .agg(F.collect_set("state").alias("states"))
    )
    addresses = active.select("case_id", "patient_id", "addr_zip", "addr_state")
    return (
        lookup_join(addresses, states_by_zip, ["addr_zip"])
        .filter("NOT array_contains(states, addr_state)")
        .drop("states")
    )


def ship_to_clusters(min_patients: Threshold = 5) -> GroupDetector:
    """Detect ship-to addresses shared by at least ``min_patients`` patients."""
    measures = ["distinct_patients", "cases"]
    return GroupDetector(
        "ship_to_clusters", ship_to(), measures, min_patients, largest_first=True
    )


def ship_to_mismatch() -> RowDetector:
    """Detect ship-to addresses that differ from the patient's home address. Blank addresses are ignored."""
    home_norm = normalize_address("addr1")
    ship_to_norm = normalize_address(SHIP_TO)
    is_mismatch = (home_norm != ship_to_norm) & (home_norm != "") & (ship_to_norm != "")
    return RowDetector(
        "ship_to_mismatch",
        # Compare the raw addresses first: they are identical on most rows, which then skip normalization.
        F.when(F.col("addr1") != F.col(SHIP_TO), is_mismatch),
        columns=["case_id", "patient_id", "addr1", SHIP_TO],
        evidence={"address": "addr1", "ship_to": SHIP_TO},
    )
