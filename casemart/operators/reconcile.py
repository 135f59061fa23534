"""Reconciliation checks that explain why a year's application total differs between counting methods.

There are three causes: a case received under several keys counts once per key; the report repeats a key's
actuals for every forecast published for it (fan-out); and the report cleans drug labels, while a recount may not.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.forecast import (
    REPORT_KEY,
    case_events,
    truncate_to_month,
    monthly_applications,
    reportable_cases,
)
from casemart.sources.scratch import materialize


def filter_applications_by_year(cases: DataFrame, year: int) -> DataFrame:
    """Return the case id and report key of the reportable rows received in ``year``, with raw drug labels."""
    received = reportable_cases(filter_received_in_year(cases, year), clean_drug=False)
    return received.select(
        "case_id",
        truncate_to_month("file_receipt_date_time").alias("month_start"),
        "drug",
        "vendor",
    )


def filter_received_in_year(cases: DataFrame, year: int) -> DataFrame:
    """Return the case rows received in ``year``."""
    return cases.filter(_in_year("file_receipt_date_time", year, "TIMESTAMP_NTZ"))


def filter_received_or_enrolled_in_year(cases: DataFrame, year: int) -> DataFrame:
    """Return the case rows whose receipt date or eligibility start date is in ``year``."""
    received_in_year = _in_year("file_receipt_date_time", year, "TIMESTAMP_NTZ")
    return cases.filter(
        received_in_year | _in_year("eligibility_start_date", year, "DATE")
    )


def deduplicate_applications(cases: DataFrame, year: int) -> DataFrame:
    """Reduce ``cases``, in one scan, to a small set of narrow rows that give the same application counts for ``year``.

    Events are deduplicated by case and report key. Enrollment counts are no longer accurate, but every enrollment
    key is retained because it determines whether the report has any row to sum.
    """
    events = case_events(
        filter_received_or_enrolled_in_year(cases, year), clean_drug=False
    ).filter(_in_year("month_start", year, "DATE"))
    return materialize(events.distinct()).selectExpr(
        "case_id",
        "drug",
        "vendor AS external_source",
        "string(NULL) AS case_sub_status",
        "if(is_enrollment, NULL, cast(month_start AS timestamp_ntz)) AS file_receipt_date_time",
        "if(is_enrollment, month_start, NULL) AS eligibility_start_date",
    )


def distinct_applications(cases: DataFrame, year: int) -> DataFrame:
    """Return one row with the year's distinct case count and the number of those cases with a null-drug row."""
    per_case = (
        filter_applications_by_year(cases, year)
        .filter("case_id IS NOT NULL")
        .groupBy("case_id")
        .agg(F.bool_or(F.isnull("drug")).alias("without_drug"))
    )
    return per_case.agg(
        F.count("*").alias("distinct_applications"),
        F.count_if("without_drug").alias("null_drug_applications"),
    )


def regrouped_applications(cases: DataFrame, year: int) -> DataFrame:
    """Return one row with the sum of the year's distinct case counts per report key, using raw drug labels."""
    per_key = monthly_applications(
        filter_received_in_year(cases, year), clean_drug=False
    )
    return per_key.agg(F.sum("actual_application").alias("regrouped_applications"))


def reported_applications(report: DataFrame, year: int) -> DataFrame:
    """Return one row with the sum of the report's applications for the year, including fan-out duplicates."""
    return _filter_report_by_year(report, year).agg(
        F.sum("actual_application").alias("reported_applications")
    )


def application_totals(cases: DataFrame, report: DataFrame, year: int) -> DataFrame:
    """Return one row with the year's distinct, reported, regrouped and null-drug application totals."""
    totals = (
        distinct_applications(cases, year)
        .unionByName(reported_applications(report, year), allowMissingColumns=True)
        .unionByName(regrouped_applications(cases, year), allowMissingColumns=True)
    )
    total_cols = [
        f"{prefix}_applications"
        for prefix in ("distinct", "reported", "regrouped", "null_drug")
    ]
    return totals.agg(*[F.max(name).alias(name) for name in total_cols])


def collapse_fanout(report: DataFrame, year: int) -> DataFrame:
    """Return one row per report key in ``year`` with its row count, applications and fan-out ``overcount``."""
    return (
        _filter_report_by_year(report, year)
        .groupBy(*REPORT_KEY)
        .agg(
            F.count("*").alias("report_rows"),
            F.max("actual_application").alias("actual_application"),
        )
        .withColumn("overcount", F.expr("actual_application * (report_rows - 1)"))
    )


def application_diff(
    cases: DataFrame, report: DataFrame, year: int, clean_drug: bool = False
) -> DataFrame:
    """Return the keys whose recounted applications differ from the report's, ordered by ``diff`` descending.

    By default the recount uses raw drug labels, so each label changed by cleaning appears as two offsetting rows.
    With ``clean_drug``, a correct report has no differences.
    """
    recounted = monthly_applications(
        filter_received_in_year(cases, year), clean_drug
    ).toDF(*REPORT_KEY, "standalone_count")
    reported = collapse_fanout(report, year).select(
        *REPORT_KEY, F.col("actual_application").alias("view_count")
    )
    return (
        recounted.join(reported, REPORT_KEY, "full")
        .withColumn(
            "diff", F.zeroifnull("standalone_count") - F.zeroifnull("view_count")
        )
        .filter("diff <> 0")
        .orderBy(F.desc("diff"))
    )


def multi_counted_cases(cases: DataFrame, year: int) -> DataFrame:
    """Return the year's cases counted under multiple keys, with their distinct month, drug and vendor counts.

    A null drug counts as a distinct value.
    """
    case_keys = (
        filter_applications_by_year(cases, year)
        .filter("case_id IS NOT NULL")
        .distinct()
    )
    # The number of report keys bounds each window partition. Most cases have one key and skip the distinct counts.
    with_key_count = case_keys.withColumn(
        "key_count", F.count("*").over(Window.partitionBy("case_id"))
    )
    return (
        with_key_count.filter("key_count > 1")
        .groupBy("case_id", "key_count")
        .agg(
            F.count_distinct("month_start").alias("month_count"),
            F.count_distinct(F.struct("drug")).alias("drug_count"),
            F.count_distinct("vendor").alias("vendor_count"),
        )
    )


def _filter_report_by_year(report: DataFrame, year: int) -> DataFrame:
    return report.filter(_in_year("month_start", year, "DATE"))


def _in_year(column: str, year: int, sql_type: str) -> Column:
    """Build a range predicate for ``year``. Unlike ``year(column)``, it is pushed down to the Parquet scan."""
    return F.expr(
        f"{column} >= {sql_type} '{year:04d}-01-01' AND {column} < {sql_type} '{year + 1:04d}-01-01'"
    )
