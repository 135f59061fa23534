"""Tests for the forecast report and its reconciliation against hand-calculated results."""

from datetime import date, datetime

import pytest

from casemart.operators import forecast, reconcile
from casemart.operators.bounded import create_local_df
from casemart.schemas import FORECASTS
from tests.support import assert_same_rows, cases

JAN, FEB, MAR = (date(2026, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def extract(spark):
    columns = (
        "case_id",
        "file_receipt_date_time",
        "drug",
        "external_source",
        "case_sub_status",
    )
    rows = [
        ("C1", datetime(2026, 1, 5), "A", "X", None, FEB),
        ("C1", datetime(2026, 1, 31, 23, 59), "A", "X", None, FEB),
        ("C1", datetime(2026, 2, 1), "A", "X", None, None),
        ("C2", datetime(2026, 1, 9), "A", " X ", "Approved", None),
        ("C3", datetime(2026, 1, 10), None, "", None, date(2026, 1, 15)),
        (
            "C4",
            datetime(2026, 1, 11),
            "A",
            "X",
            "Case Created in Error",
            date(2026, 1, 12),
        ),
    ]
    return cases(
        spark,
        *[
            dict(zip([*columns, "eligibility_start_date"], row, strict=True))
            for row in rows
        ]
    )


@pytest.fixture(scope="module")
def forecasts(spark):
    rows = [
        ("2026-01", "A", "X", "2025Q4", 10, 5),
        ("2026-01", "A", "X", "2026Q1", 12, 6),
        ("2026-03", "A", "X", "2026Q1", 7, None),
        ("Jan-26", "A", "X", "2026Q1", 1, 1),
    ]
    return create_local_df(spark, rows, FORECASTS)


@pytest.fixture(scope="module")
def report(forecasts, extract):
    return forecast.forecast_vs_actual(forecasts, extract)


def test_report_repeats_actuals_per_forecast_and_keeps_unmatched_rows(report):
    expected = [
        (JAN, "2026-01", "A", "X", "2025Q4", 2, 10, 0, 5),
        (JAN, "2026-01", "A", "X", "2026Q1", 2, 12, 0, 6),
        (JAN, "2026-01", "unknown", "unknown", None, 1, 0, 1, 0),
        (FEB, "2026-02", "A", "X", None, 1, 0, 2, 0),
        (MAR, "2026-03", "A", "X", "2026Q1", 0, 7, 0, 0),
        (None, "Jan-26", "A", "X", "2026Q1", 0, 1, 0, 1),
    ]
    assert_same_rows(report, expected)


def test_null_drug_join_keys_do_not_match_without_cleaning(forecasts, extract):
    raw_report_df = forecast.forecast_vs_actual(forecasts, extract, clean_drug=False)
    assert_same_rows(
        raw_report_df.filter("drug IS NULL").select(*forecast.ACTUAL_COLUMNS),
        [(1, 0), (0, 1)],
    )


def test_month_start_is_null_for_invalid_month_labels(spark):
    labels = [
        "2026-02",
        "2026-13",
        "2026-2",
        " 2026-02",
        "2026-02\n",
        "2026-02-01",
        "0000-01",
        "",
        None,
    ]
    forecasts_df = create_local_df(
        spark, [(label, None, None, None, 1, 1) for label in labels], FORECASTS
    )
    valid_df = forecast.normalize_forecast(forecasts_df).filter(
        "month_start IS NOT NULL"
    )
    assert_same_rows(valid_df.select("month_label", "month_start"), [("2026-02", FEB)])


def test_application_totals_differ_by_counting_method(extract, report):
    assert_same_rows(
        reconcile.application_totals(extract, report, 2026), [(3, 6, 4, 1)]
    )


def test_totals_for_empty_year_have_zero_counts_and_null_sums(extract, report):
    assert_same_rows(
        reconcile.application_totals(extract, report, 1999), [(0, None, None, 0)]
    )


def test_diff_shows_cleaned_labels_as_offsetting_rows_largest_first(extract, report):
    rows = [
        tuple(row)
        for row in reconcile.application_diff(extract, report, 2026).collect()
    ]
    assert rows == [
        (JAN, None, "unknown", 1, None, 1),
        (JAN, "unknown", "unknown", None, 1, -1),
    ]
    assert reconcile.application_diff(extract, report, 2026, clean_drug=True).isEmpty()


def test_fanout_and_multi_counted_cases_reconcile_totals(extract, report):
    assert (
        reconcile.collapse_fanout(report, 2026).groupBy().sum("overcount").first()[0]
        == 6 - 4
    )
    assert_same_rows(reconcile.multi_counted_cases(extract, 2026), [("C1", 2, 2, 1, 1)])


def test_variance_uses_latest_forecast(report):
    january_df = forecast.latest_forecast_variance(report).filter(
        "month_start = '2026-01-01' AND drug = 'A'"
    )
    assert_same_rows(january_df, [(JAN, "A", "X", "2026Q1", 2, 12, -10, 0, 6, -6)])
