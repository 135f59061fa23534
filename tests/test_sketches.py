"""Tests for approximate distinct counts against exact counts."""

import pytest

from casemart.operators import sketches
from casemart.queries import detectors, reports
from casemart.queries.reports_sql import label
from tests.support import cases, run_sql


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_application_estimates_by_month_quarter_and_year(spark, tables):
    exact_counts_sql = f"""
        SELECT vendor, period, count(DISTINCT case_id) FROM (
            SELECT {label("external_source")} AS vendor, case_id, file_receipt_date_time AS t,
                unnest([strftime(t, '%Y-%m'), year(t) || 'Q' || quarter(t), year(t)::VARCHAR]) AS period
            FROM case_extract WHERE case_sub_status IS DISTINCT FROM 'Case Created in Error')
        WHERE case_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL"""
    rows = reports.approx_application_counts(spark, tables).collect()
    estimates = {(vendor, period): n for vendor, period, n in rows}
    assert estimates == {
        (vendor, period): about(n)
        for vendor, period, n in run_sql(exact_counts_sql, tables)[1]
    }


def test_large_sketches_merge_without_double_counting(spark):
    cases_df = spark.range(600_000).selectExpr(
        "string(id % 300000) AS case_id",
        "make_timestamp_ntz(2026, 1 + int(id div 200000), 1, 0, 0, 0) AS file_receipt_date_time",
        *[
            f"NULL AS {name}"
            for name in (
                "drug",
                "external_source",
                "case_sub_status",
                "eligibility_start_date",
            )
        ],
    )
    monthly_df = sketches.monthly_application_sketches(cases_df)
    estimates = dict(
        sketches.applications_by_period(monthly_df.union(monthly_df))
        .drop("vendor")
        .collect()
    )
    expected_monthly = {f"2026-0{month}": about(200_000) for month in (1, 2, 3)}
    assert estimates == {
        **expected_monthly,
        "2026Q1": about(300_000),
        "2026": about(300_000),
    }


def test_prescriber_screen_estimates_counts_and_flags_outliers(spark, tables):
    exact_counts_sql = """
        SELECT md_npi, count(DISTINCT case_id), count(DISTINCT patient_id) FROM case_extract
        WHERE is_latest IS NOT FALSE AND md_npi IS NOT NULL GROUP BY md_npi"""
    result_pdf = detectors.approx_prescriber_outliers(spark, tables).toPandas()
    estimates = {
        row.md_npi: (row.approx_cases, row.approx_patients)
        for row in result_pdf.itertuples()
    }
    assert estimates == {
        npi: (about(num_cases), about(num_patients))
        for npi, num_cases, num_patients in run_sql(exact_counts_sql, tables)[1]
    }
    (p99,) = set(result_pdf.p99_cases)
    assert p99 in set(result_pdf.approx_cases)
    assert (result_pdf.approx_cases <= p99).mean() >= 0.985 and (
        result_pdf.approx_cases < p99
    ).mean() <= 0.995
    assert (
        result_pdf.is_outlier
        == ((result_pdf.approx_cases >= 50) | (result_pdf.approx_cases > p99))
    ).all()


def test_counts_exclude_null_ids_but_include_empty_strings(spark):
    cases_df = cases(spark, {"md_npi": "1", "case_id": None, "patient_id": ""})
    assert sketches.screen_prescribers(cases_df).collect() == [("1", 0, 1, 0, False)]
