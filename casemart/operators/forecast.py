"""Forecast versus actual applications and enrollments, by month, drug and vendor.

All case versions are included, even superseded ones, unless the case was created in error. Applications are
distinct cases counted by receipt month; enrollments are rows counted by eligibility start month.
With ``clean_drug=False``, drug labels are not normalized, and a null drug never matches in joins.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.normalize import clean_label

REPORT_KEY = ["month_start", "drug", "vendor"]
ACTUAL_COLUMNS = ["actual_application", "actual_enrollment"]

# Cases with this status are excluded from all reports.
VOID_STATUS = "Case Created in Error"


def reportable_cases(cases: DataFrame, clean_drug: bool = True) -> DataFrame:
    """Return non-void case rows with their ``drug`` and ``vendor`` labels, receipt time and eligibility start."""
    return cases.filter(~F.col("case_sub_status").eqNullSafe(VOID_STATUS)).select(
        "case_id",
        _drug_column(clean_drug),
        clean_label("external_source").alias("vendor"),
        "file_receipt_date_time",
        "eligibility_start_date",
    )


def normalize_forecast(forecasts: DataFrame, clean_drug: bool = True) -> DataFrame:
    """Normalize forecast rows to the report key. ``month_start`` is null unless the label is a valid YYYY-MM."""
    month_start = F.concat("month", F.lit("-01")).try_cast("date")
    return forecasts.select(
        F.when(
            F.col("month").rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}\z"), month_start
        ).alias("month_start"),
        F.col("month").alias("month_label"),
        _drug_column(clean_drug),
        clean_label("vendor").alias("vendor"),
        "published_quarter",
        "forecasted_application",
        "forecasted_enrollment",
    )


def case_events(cases: DataFrame, clean_drug: bool = True) -> DataFrame:
    """Unpivot each case row into up to two events, application and enrollment, each with the report key.

    Enrollments are counted by row, so their ``case_id`` is null and partial aggregation combines them before
    the first shuffle.
    """
    events = F.expr(
        """stack(2,
        trunc(to_date(file_receipt_date_time), 'month'), false, case_id,
        trunc(eligibility_start_date, 'month'), true, NULL) AS (month_start, is_enrollment, case_id)"""
    )
    return (
        reportable_cases(cases, clean_drug)
        .select("drug", "vendor", events)
        .filter("month_start IS NOT NULL")
    )


def monthly_actuals(cases: DataFrame, clean_drug: bool = True) -> DataFrame:
    """Count applications and enrollments per report key in one scan of the cases.

    Null join keys never match, so a null drug's applications and enrollments are reported in separate rows.
    """
    null_drug_group = F.when(F.isnull("drug"), F.col("is_enrollment")).alias("side")
    return (
        case_events(cases, clean_drug)
        .groupBy(*REPORT_KEY, null_drug_group)
        .agg(
            F.count_distinct("case_id").alias("actual_application"),
            F.count_if("is_enrollment").alias("actual_enrollment"),
        )
        .drop("side")
    )


def monthly_applications(cases: DataFrame, clean_drug: bool = True) -> DataFrame:
    """Count distinct cases received per report key, omitting keys with no receipts."""
    received = _with_month_start(
        reportable_cases(cases, clean_drug), "file_receipt_date_time"
    )
    return received.groupBy(*REPORT_KEY).agg(
        F.count_distinct("case_id").alias("actual_application")
    )


def monthly_enrollments(cases: DataFrame, clean_drug: bool = True) -> DataFrame:
    """Count case rows per report key by eligibility start month, omitting keys with no enrollments."""
    enrolled = _with_month_start(
        reportable_cases(cases, clean_drug), "eligibility_start_date"
    )
    return enrolled.groupBy(*REPORT_KEY).agg(F.count("*").alias("actual_enrollment"))


def align_with_forecast(
    forecasts: DataFrame, actuals: DataFrame, clean_drug: bool = True
) -> DataFrame:
    """Full outer join forecasts to ``monthly_actuals``: one row per forecast, plus actuals without a forecast.

    Several quarters forecast the same month, so actuals repeat: use ``latest_forecast_variance`` for totals.
    """
    measures = [
        "actual_application",
        "forecasted_application",
        "actual_enrollment",
        "forecasted_enrollment",
    ]
    return (
        normalize_forecast(forecasts, clean_drug)
        .join(actuals, REPORT_KEY, "full")
        .select(
            "month_start",
            F.coalesce("month_label", F.date_format("month_start", "yyyy-MM")).alias(
                "month_label"
            ),
            "drug",
            "vendor",
            "published_quarter",
            *[F.coalesce(measure, F.lit(0)).alias(measure) for measure in measures],
        )
    )


def forecast_vs_actual(
    forecasts: DataFrame, cases: DataFrame, clean_drug: bool = True
) -> DataFrame:
    """Build the forecast report, aggregating cases by report key before joining them to the forecasts."""
    return align_with_forecast(
        forecasts, monthly_actuals(cases, clean_drug), clean_drug
    )


def latest_forecast_variance(report: DataFrame) -> DataFrame:
    """Return the latest published forecast per report key, with its variance (actual minus forecast).

    Ties within a quarter are broken by the larger forecast. Rows without a valid month are excluded.
    """
    sort_key = F.struct(
        "published_quarter",
        "forecasted_application",
        "forecasted_enrollment",
        *ACTUAL_COLUMNS,
    )
    latest = (
        report.filter("month_start IS NOT NULL")
        .groupBy(*REPORT_KEY)
        .agg(F.max(sort_key).alias("latest"))
    )
    return latest.select(*REPORT_KEY, "latest.*").selectExpr(
        *REPORT_KEY,
        "published_quarter",
        "actual_application",
        "forecasted_application",
        "actual_application - forecasted_application AS application_variance",
        "actual_enrollment",
        "forecasted_enrollment",
        "actual_enrollment - forecasted_enrollment AS enrollment_variance",
    )


def forecast_accuracy(
    forecasts: DataFrame, cases: DataFrame, last_month: date
) -> DataFrame:
    """Compute forecast error and bias through ``last_month``, by drug, vendor, measure and ``lead_quarters``.

    Lead time is the number of quarters from publication to the forecast month. Forecasts with an invalid month,
    an invalid quarter or a null value are excluded, and a month without cases has actuals of 0. Both rates are
    relative to total actuals, so they are null when that total is 0.
    """
    valid_forecasts = normalize_forecast(forecasts).filter(
        (F.col("month_start") <= last_month)
        & F.col("published_quarter").rlike(r"\A[0-9]{4}Q[1-4]\z")
    )
    published_quarter_index = (
        "4 * int(left(published_quarter, 4)) + int(right(published_quarter, 1))"
    )
    unpivoted = valid_forecasts.join(
        monthly_actuals(cases), REPORT_KEY, "left"
    ).selectExpr(
        "drug",
        "vendor",
        f"4 * year(month_start) + quarter(month_start) - ({published_quarter_index}) AS lead_quarters",
        """stack(2, 'application', forecasted_application, coalesce(actual_application, 0),
            'enrollment', forecasted_enrollment, coalesce(actual_enrollment, 0)) AS (measure, forecast, actual)""",
    )
    return (
        unpivoted.filter("forecast IS NOT NULL")
        .groupBy("drug", "vendor", "measure", "lead_quarters")
        .agg(
            F.count("*").alias("forecast_count"),
            F.sum("forecast").alias("forecast_total"),
            F.sum("actual").alias("actual_total"),
            F.expr("sum(abs(forecast - actual)) AS absolute_error"),
        )
        .withColumn("error_rate", F.expr("try_divide(absolute_error, actual_total)"))
        .withColumn(
            "bias", F.expr("try_divide(forecast_total - actual_total, actual_total)")
        )
    )


def restated_actuals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the report keys whose actuals differ between two case table snapshots, with the counts from both."""
    old_actuals = monthly_actuals(before).toDF(
        *REPORT_KEY, "applications_before", "enrollments_before"
    )
    new_actuals = monthly_actuals(after).toDF(
        *REPORT_KEY, "applications_after", "enrollments_after"
    )
    return (
        old_actuals.join(new_actuals, REPORT_KEY, "full")
        .fillna(0)
        .filter(
            "applications_before <> applications_after OR enrollments_before <> enrollments_after"
        )
        .select(
            *REPORT_KEY,
            "applications_before",
            "applications_after",
            "enrollments_before",
            "enrollments_after",
        )
    )


def truncate_to_month(column: str) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return F.trunc(F.to_date(column), "month")


def _with_month_start(cases: DataFrame, column: str) -> DataFrame:
    return cases.filter(F.isnotnull(column)).withColumn(
        "month_start", truncate_to_month(column)
    )


def _drug_column(clean_drug: bool) -> Column:
    return (clean_label("drug") if clean_drug else F.col("drug")).alias("drug")
