"""The forecast report and reconciliation checks for its totals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.operators import forecast, reconcile, sketches
from casemart.sources.store import TableStore
from casemart.sources.tables import read_table, read_tables

REPORT_YEAR = 2026


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual applications and enrollments, and register the temp view ``forecast_vs_actual``."""
    report = _build_report(spark, data_dir)
    report.createOrReplaceTempView("forecast_vs_actual")
    return report


def forecast_vs_actual_raw_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast report without normalizing drug labels."""
    return _build_report(spark, data_dir, clean_drug=False)


def monthly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications and enrollments by month, drug and vendor."""
    return forecast.monthly_actuals(_read_cases(spark, data_dir))


def monthly_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cases by month of receipt, drug and vendor."""
    return forecast.monthly_applications(_read_cases(spark, data_dir))


def monthly_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case rows by month of eligibility start, drug and vendor."""
    return forecast.monthly_enrollments(_read_cases(spark, data_dir))


def latest_forecast_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actuals with only the latest published forecast, so rows can be summed without double counting."""
    return forecast.latest_forecast_variance(_build_report(spark, data_dir))


def forecast_accuracy(
    spark: SparkSession, data_dir: str, last_month: date = date(REPORT_YEAR, 12, 1)
) -> DataFrame:
    """Compute the error and bias of all published forecasts for complete months, by lead time in quarters."""
    return forecast.forecast_accuracy(
        *read_tables(spark, data_dir, "forecasts", "case_extract"), last_month
    )


def application_totals_check(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's distinct, reported and regrouped application totals, and the count with a null drug."""
    return reconcile.application_totals(
        *_applications_and_report(spark, data_dir, year), year
    )


def application_diff(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's keys whose recomputed application count differs from the report."""
    return reconcile.application_diff(
        *_applications_and_report(spark, data_dir, year), year
    )


def collapse_fanout(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Aggregate the year's report to one row per key, with the application overcount caused by join fan-out."""
    return reconcile.collapse_fanout(_build_report(spark, data_dir, year), year)


def multi_counted_cases(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's cases that are counted under more than one month, drug or vendor."""
    return reconcile.multi_counted_cases(_read_cases(spark, data_dir), year)


def approx_application_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applications per vendor by month, quarter and year, from stored monthly sketches."""
    with TableStore.temporary(spark).change() as transaction:
        monthly_sketches = sketches.monthly_application_sketches(
            _read_cases(spark, data_dir)
        )
        stored_sketches = transaction.append("application_sketches", monthly_sketches)
    return sketches.applications_by_period(stored_sketches)


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_extract")


def _applications_and_report(
    spark: SparkSession, data_dir: str, year: int
) -> tuple[DataFrame, DataFrame]:
    cases = reconcile.deduplicate_applications(_read_cases(spark, data_dir), year)
    return cases, forecast.forecast_vs_actual(
        read_table(spark, data_dir, "forecasts"), cases
    )


def _build_report(
    spark: SparkSession, data_dir: str, year: int | None = None, clean_drug: bool = True
) -> DataFrame:
    """Build the forecast report.

    If ``year`` is given, filter the cases first, because predicates are not pushed down through a full outer join.
    """
    forecasts, cases = read_tables(spark, data_dir, "forecasts", "case_extract")
    return forecast.forecast_vs_actual(
        forecasts,
        reconcile.filter_received_or_enrolled_in_year(cases, year) if year else cases,
        clean_drug,
    )
