"""Deduplicate and aggregate daily call-centre reports, which vendors may restate or resend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.schemas import VENDOR_CALLS

CALL_KEY = ["vendor", "call_date"]


def split_by_key_presence(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reports into those with both ``vendor`` and ``call_date`` and those missing either."""
    has_key = F.isnotnull("vendor") & F.isnotnull("call_date")
    return reports.filter(has_key), reports.filter(~has_key)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report by ``load_time`` for each vendor and date, breaking ties by highest ``id``.

    Uses an aggregate rather than a ranking window so that most superseded reports are dropped before the shuffle.
    """
    latest_report = F.max_by(F.struct(*VENDOR_CALLS.names), F.struct("load_time", "id"))
    return (
        reports.groupBy(*CALL_KEY).agg(latest_report.alias("report")).select("report.*")
    )


def monthly_call_performance(calls: DataFrame) -> DataFrame:
    """Aggregate the output of ``get_latest_reports`` into monthly call volumes and service levels per vendor.

    Daily averages are weighted by inbound calls so that low-volume days do not distort the result.
    """
    return calls.groupBy(
        "vendor", F.trunc("call_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("days_reported"),
        *[
            F.sum(column).alias(column)
            for column in ("inbound_calls", "outbound_calls")
        ],
        *[
            _call_weighted_mean(column)
            for column in ("asa_time", "abandonment_rate_pct", "avg_handle_talk_time")
        ],
        F.max("max_hold_time").alias("max_hold_time"),
    )


def call_report_gaps(calls: DataFrame) -> DataFrame:
    """Find the missing date ranges between each vendor's first and last report.

    The window sorts only a vendor's distinct dates, so each partition has at most one row per calendar day.
    """
    previous_date = F.lag("call_date").over(
        Window.partitionBy("vendor").orderBy("call_date")
    )
    report_dates = calls.select(*CALL_KEY).distinct()
    gaps = report_dates.select(
        "vendor",
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("call_date", 1).alias("gap_end"),
        (F.datediff("call_date", previous_date) - 1).alias("missing_days"),
    )
    return gaps.filter("missing_days > 0")


def _call_weighted_mean(column: str) -> Column:
    """Average ``column`` weighted by inbound calls, to four decimal places, ignoring days where either is null."""
    weight = F.when(F.isnotnull(column), F.col("inbound_calls"))
    return F.round(F.try_divide(F.sum(F.col(column) * weight), F.sum(weight)), 4).alias(
        column
    )
