"""Detectors for prescribers and their offices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions.normalize import (
    is_placeholder_address,
    normalize_address,
    normalize_name,
)
from casemart.operators.detectors.base import (
    GroupDetector,
    Identifier,
    RowDetector,
    Threshold,
)
from casemart.sources.scratch import materialize

# Case count and percent rank thresholds at which a prescriber is considered an outlier.
OUTLIER_CASES = 50
OUTLIER_RANK = 0.99


def prescriber() -> Identifier:
    """Return an identifier keyed on the prescriber's raw NPI."""
    return Identifier("prescriber", {"md_npi": F.col("md_npi")}, F.isnotnull("md_npi"))


def office_contact() -> Identifier:
    """Return an identifier keyed on the office contact's normalized name. Only the last name is required."""
    first_name = normalize_name("office_contact_first_name")
    last_name = normalize_name("office_contact_last_name")
    has_last_name = F.isnotnull("office_contact_last_name")
    return Identifier(
        "office_contact", {"oc_first": first_name, "oc_last": last_name}, has_last_name
    )


def prescriber_outliers(
    active: DataFrame,
    min_cases: Threshold = OUTLIER_CASES,
    min_rank: float = OUTLIER_RANK,
    also_count: Sequence[str] = ("patients",),
) -> DataFrame:
    """Return prescribers with at least ``min_cases`` cases or a percent rank (``pctl``) of at least ``min_rank``."""
    volumes = materialize(prescriber().count(active, ["cases", *also_count]))
    is_outlier = (F.col("cases") >= F.lit(min_cases)) | (F.col("pctl") >= min_rank)
    return (
        with_percent_rank(volumes, "cases", "pctl")
        .filter(is_outlier)
        .select(*volumes.columns, "pctl")
    )


def with_percent_rank(groups: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add each group's exact percent rank by ``count_col``, without sorting all groups in a single partition.

    Only the histogram of row counts is ranked. With n rows in total there are at most sqrt(2n) + 1 distinct
    counts, so even for a trillion rows the histogram is small enough to rank in one task and broadcast.
    """
    histogram = groups.groupBy(count_col).agg(F.count("*").alias("tied"))
    window = Window.orderBy(count_col)
    groups_below = F.sum("tied").over(window) - F.col("tied")
    total_groups = F.sum("tied").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranks = histogram.select(
        count_col,
        F.zeroifnull(F.try_divide(groups_below, total_groups - 1)).alias(rank_col),
    )
    return groups.join(F.broadcast(ranks), count_col)


def prescriber_velocity(
    active: DataFrame, window_days: int = 30, min_cases: Threshold = 10
) -> DataFrame:
    """Return prescribers with at least ``min_cases`` new cases in a rolling window, and their first peak's end date.

    This detects short bursts that the totals in ``prescriber_outliers`` miss. Cases count on their first receipt date.
    Counts are pre-aggregated by day, so each prescriber's window partition has at most one row per day.
    """
    valid_rows = active.dropna(subset=["md_npi", "case_id", "file_receipt_date_time"])
    first_receipts = valid_rows.groupBy("md_npi", "case_id").agg(
        F.min(F.to_date("file_receipt_date_time")).alias("day")
    )
    rolling_window = (
        Window.partitionBy("md_npi")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    first_peak_end = F.min_by("day", F.struct(-F.col("recent"), "day"))
    return (
        first_receipts.groupBy("md_npi", "day")
        .count()
        .withColumn("recent", F.sum("count").over(rolling_window))
        .groupBy("md_npi")
        .agg(
            F.max("recent").alias("peak_cases"),
            first_peak_end.alias("peak_end"),
            F.sum("count").alias("cases"),
        )
        .filter(F.col("peak_cases") >= F.lit(min_cases))
    )


def office_contact_reuse(min_prescribers: Threshold = 5) -> GroupDetector:
    """Detect office contacts shared by many prescribers, a sign of a broker or a fake practice."""
    measures = ["distinct_prescribers", "cases"]
    return GroupDetector(
        "office_contact_reuse",
        office_contact(),
        measures,
        min_prescribers,
        largest_first=True,
    )


def prescriber_state_spread(min_states: Threshold = 5) -> GroupDetector:
    """Detect prescribers with patients in at least ``min_states`` states."""
    return GroupDetector(
        "prescriber_state_spread", prescriber(), ["patient_states", "cases"], min_states
    )


def prescriber_address_collision(match_zip: bool = False) -> RowDetector:
    """Detect prescriber addresses that match the patient's home address. ``match_zip`` also requires the same ZIP."""
    is_same_address = normalize_address("md_address_1") == normalize_address("addr1")
    return RowDetector(
        "prescriber_address_collision",
        is_same_address & F.expr("md_zip = addr_zip") if match_zip else is_same_address,
        columns=["case_id", "md_npi", "md_zip", "addr_zip"],
        evidence={
            "prescriber": "md_npi",
            "prescriber_address": "md_address_1",
            "address": "addr1",
        },
    )


def prescriber_ship_to_collision() -> RowDetector:
    """Detect shipments to the prescriber's own address, a drug diversion risk. Placeholder addresses are ignored."""
    office_address = normalize_address("md_address_1")
    return RowDetector(
        "prescriber_ship_to_collision",
        (office_address == normalize_address("rx_facility_to_address"))
        & ~is_placeholder_address(office_address),
        columns=["case_id", "md_npi", "md_address_1", "rx_facility_to_address"],
        evidence={
            "prescriber": "md_npi",
            "prescriber_address": "md_address_1",
            "ship_to": "rx_facility_to_address",
        },
    )
