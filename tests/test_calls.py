"""Tests for call-centre summaries, with hand-computed expected results."""

from datetime import date, datetime

from casemart.operators import calls
from casemart.schemas import VENDOR_CALLS
from tests.support import assert_same_rows, make_df


def make_call_reports(spark, *reports):
    """Build February call reports from (day, metrics) pairs with increasing load times. Vendor defaults to A."""
    rows = [
        {
            "id": n,
            "vendor": "A",
            "call_date": date(2026, 2, day),
            "load_time": datetime(2026, 3, 1, n),
            **metrics,
        }
        for n, (day, metrics) in enumerate(reports)
    ]
    return make_df(spark, VENDOR_CALLS, rows)


def test_averages_are_weighted_by_call_volume_and_ignore_nulls(spark):
    reports_df = make_call_reports(
        spark,
        (1, {"inbound_calls": 999, "asa_time": 999.0}),
        (1, {"inbound_calls": 30, "asa_time": 10.0}),
        (2, {"inbound_calls": 10, "asa_time": 50.0}),
        (3, {"inbound_calls": 60}),
        (4, {"inbound_calls": 0, "abandonment_rate_pct": 5.0}),
    )
    monthly_df = calls.monthly_call_performance(calls.get_latest_reports(reports_df))
    actual_df = monthly_df[
        "days_reported", "inbound_calls", "asa_time", "abandonment_rate_pct"
    ]
    assert_same_rows(actual_df, [(4, 100, 20.0, None)])


def test_report_gaps_are_detected_per_call_centre(spark):
    reports_df = make_call_reports(
        spark, (2, {}), (3, {}), (3, {}), (7, {}), (9, {}), (5, {"vendor": "B"})
    )
    expected = [
        ("A", date(2026, 2, 4), date(2026, 2, 6), 3),
        ("A", date(2026, 2, 8), date(2026, 2, 8), 1),
    ]
    assert_same_rows(calls.call_report_gaps(reports_df), expected)
