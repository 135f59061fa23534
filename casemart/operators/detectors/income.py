"""Detectors for income, household size and assets. FPL is income as a percentage of the federal poverty level."""

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.detectors.base import RowDetector, Threshold

# FPL eligibility cutoff for this program, and the cutoffs commonly used by similar programs.
FPL_CUTOFF = 400
USUAL_CUTOFFS = (250, 400, 500)

# Maximum allowed patient net worth.
NET_WORTH_LIMIT = 250_000

# Maximum allowed ratio of validated to reported income.
INCOME_RATIO = Decimal("1.25")

_FPL_EVIDENCE = {
    "fpl_reported": "patient_fpl_reported",
    "fpl_validated": "patient_fpl_validated",
}
_ASSET_EVIDENCE = {
    "net_worth": "patient_net_worth_reported",
    "over_limit": "overnetworth",
}
_INCOME_EVIDENCE = {
    **_FPL_EVIDENCE,
    "income_reported": "patient_income_reported",
    "income_validated": "patient_income_validated",
    "household_reported": "patient_household_size_reported",
    "household_validated": "patient_household_size_validated",
}


def fpl_gap(gap: Threshold = 50) -> RowDetector:
    """Detect rows where the validated FPL exceeds the reported FPL by more than ``gap`` points."""
    condition = F.expr("patient_fpl_validated - patient_fpl_reported") > F.lit(gap)
    return RowDetector(
        "fpl_gap",
        condition,
        ["case_id", "patient_id", *_FPL_EVIDENCE.values()],
        _FPL_EVIDENCE,
    )


def income_divergence(
    gap: Threshold = 50, ratio: Threshold = INCOME_RATIO
) -> RowDetector:
    """Detect an ``fpl_gap``, an overstated household size, or validated income above ``ratio`` times reported income.

    Rows missing either FPL value are treated as unvalidated and are never flagged.
    """
    is_validated = F.expr(
        "patient_fpl_reported IS NOT NULL AND patient_fpl_validated IS NOT NULL"
    )
    household_overstated = F.expr(
        "patient_household_size_reported > patient_household_size_validated"
    )
    income_understated = F.col("patient_income_validated") > F.col(
        "patient_income_reported"
    ) * F.lit(ratio)
    condition = is_validated & (
        fpl_gap(gap).condition | household_overstated | income_understated
    )
    return RowDetector(
        "income_divergence",
        condition,
        ["case_id", "patient_id", *_INCOME_EVIDENCE.values()],
        _INCOME_EVIDENCE,
    )


def qualifies_on_reported_only(cutoff: Threshold = FPL_CUTOFF) -> RowDetector:
    """Detect rows where the reported FPL is within ``cutoff`` but the validated FPL exceeds it by any amount."""
    max_fpl = F.lit(cutoff)
    condition = (F.col("patient_fpl_reported") <= max_fpl) & (
        F.col("patient_fpl_validated") > max_fpl
    )
    return RowDetector(
        "qualifies_on_reported_only",
        condition,
        ["case_id", "patient_id", *_FPL_EVIDENCE.values()],
        _FPL_EVIDENCE,
    )


def net_worth_conflict(
    limit: Threshold = NET_WORTH_LIMIT, cutoff: Threshold = FPL_CUTOFF
) -> RowDetector:
    """Detect rows with a qualifying reported income whose net worth is marked as too high or exceeds ``limit``."""
    return RowDetector(
        "net_worth_conflict",
        (F.col("patient_fpl_reported") <= F.lit(cutoff)) & _exceeds_net_worth(limit),
        columns=[
            "case_id",
            "patient_id",
            "patient_income_reported",
            *_ASSET_EVIDENCE.values(),
            "lis_received",
        ],
        evidence={
            "fpl_reported": "patient_fpl_reported",
            **_ASSET_EVIDENCE,
            "subsidy": "lis_received",
        },
    )


def subsidy_asset_conflict(limit: Threshold = NET_WORTH_LIMIT) -> RowDetector:
    """Detect low-income subsidy recipients whose net worth is marked as too high or exceeds ``limit``."""
    condition = F.col("lis_received") & _exceeds_net_worth(limit)
    return RowDetector(
        "subsidy_asset_conflict",
        condition,
        ["case_id", "patient_id", *_ASSET_EVIDENCE.values()],
        _ASSET_EVIDENCE,
    )


def fpl_bunching(
    active: DataFrame, cutoffs: Sequence[Threshold] = USUAL_CUTOFFS, band: int = 10
) -> DataFrame:
    """Count rows with a reported FPL within ``band`` points below and above each cutoff, and compute their ``ratio``.

    Accurately reported incomes should be evenly distributed around a cutoff. All bands are counted in a single scan.
    """
    cutoff_aggs = [
        F.struct(F.lit(cutoff).alias("cutoff"), *_band_counts(cutoff, band))
        for cutoff in cutoffs
    ]
    counts = active.agg(F.array(*cutoff_aggs).alias("lines")).select(F.inline("lines"))
    return counts.withColumn("ratio", F.try_divide("just_below", "just_above"))


def fpl_bunching_cases(
    active: DataFrame,
    cutoff: Threshold = FPL_CUTOFF,
    band: int = 10,
    min_ratio: Threshold = 2,
) -> DataFrame:
    """Return the rows at or just below ``cutoff`` if their count is at least ``min_ratio`` times that just above."""
    near_cutoff = filter_near_cutoffs(active, [cutoff], band)
    band_counts = near_cutoff.agg(F.struct(*_band_counts(cutoff, band))).scalar()
    return (
        near_cutoff.filter(F.col("patient_fpl_reported") <= F.lit(cutoff))
        .withColumn("bands", band_counts)
        .select("case_id", "patient_id", "patient_fpl_reported", "bands.*")
        .filter(F.col("just_below") >= F.col("just_above") * F.lit(min_ratio))
    )


def filter_near_cutoffs(
    active: DataFrame, cutoffs: Sequence[Threshold], band: int = 10
) -> DataFrame:
    """Select the input for bunching checks: the ids and reported FPL of rows within ``band`` points of any cutoff."""
    conditions = [
        F.col("patient_fpl_reported").between(
            F.lit(cutoff - band), F.lit(cutoff + band)
        )
        for cutoff in cutoffs
    ]
    return active.filter(reduce(operator.or_, conditions)).select(
        "case_id", "patient_id", "patient_fpl_reported"
    )


def _exceeds_net_worth(limit: Threshold) -> Column:
    return F.col("overnetworth") | (F.col("patient_net_worth_reported") > F.lit(limit))


def _band_counts(cutoff: Threshold, band: int) -> list[Column]:
    """Build the count expressions for both bands. An FPL equal to ``cutoff`` qualifies, so it is in the lower band."""
    offset = F.col("patient_fpl_reported") - F.lit(cutoff)
    return [
        F.count_if(offset.between(-band, 0)).alias("just_below"),
        F.count_if((offset > 0) & (offset <= band)).alias("just_above"),
    ]
