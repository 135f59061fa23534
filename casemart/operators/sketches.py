"""Approximate distinct counts using HyperLogLog sketches, which shuffle a few KB per group instead of every id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.operators.forecast import truncate_to_month, reportable_cases
from casemart.sources.scratch import materialize

# 2^14 registers: a standard error of about 0.8%, and near-exact counts for small groups.
_PRECISION = 14


def monthly_application_sketches(cases: DataFrame) -> DataFrame:
    """Build a ``sketch`` of the cases received per vendor and ``month_start``."""
    return (
        reportable_cases(cases)
        .filter("case_id IS NOT NULL AND file_receipt_date_time IS NOT NULL")
        .groupBy(
            "vendor", truncate_to_month("file_receipt_date_time").alias("month_start")
        )
        .agg(_build_sketch("case_id").alias("sketch"))
    )


def applications_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cases per vendor and month (2026-03), quarter (2026Q1) and year (2026).

    Longer periods union the monthly sketches, so a case received in two months counts once. A case in two
    sketches for the same month also counts once, so sketches from a later extract can simply be appended.
    """
    periods = F.array(
        *[F.date_format("month_start", fmt) for fmt in ("yyyy-MM", "yyyy'Q'Q", "yyyy")]
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("vendor", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "approx_applications"
            )
        )
    )


def screen_prescribers(active_cases: DataFrame, min_cases: int = 50) -> DataFrame:
    """Estimate each prescriber's distinct cases and patients, and flag volume outliers.

    An outlier has at least ``min_cases`` cases, or more than the approximate 99th percentile, ``p99_cases``.
    """
    volumes = materialize(
        active_cases.filter("md_npi IS NOT NULL")
        .groupBy("md_npi")
        .agg(
            F.hll_sketch_estimate(_build_sketch("case_id")).alias("approx_cases"),
            F.hll_sketch_estimate(_build_sketch("patient_id")).alias("approx_patients"),
        )
    )
    p99_cases = volumes.agg(F.percentile_approx("approx_cases", 0.99, 10_000)).scalar()
    approx_cases = F.col("approx_cases")
    return volumes.withColumn("p99_cases", p99_cases).withColumn(
        "is_outlier", (approx_cases >= min_cases) | (approx_cases > F.col("p99_cases"))
    )


def _build_sketch(column: str) -> Column:
    """Aggregate non-null ids into an HLL sketch. Ids are hashed first because the sketch would skip empty strings."""
    return F.hll_sketch_agg(F.when(F.isnotnull(column), F.xxhash64(column)), _PRECISION)
