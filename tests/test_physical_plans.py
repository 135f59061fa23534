"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest

from casemart.cli import QUERIES
from casemart.operators import findings, flags
from casemart.operators.rules import DEFAULT_SETTINGS
from casemart.session import session_settings
from casemart.sources import extracts
from casemart.sources.deliveries import Inbox
from casemart.sources.tables import read_table, read_tables
from tests.support import executed_plan, work_done
from tests.vendor_files import deliver, encode_record


@pytest.fixture(autouse=True)
def full_descriptions(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_report_scans_extract_once_and_prunes_to_six_columns(spark, data_dir):
    plan = executed_plan(QUERIES["forecast_vs_actual"](spark, data_dir))
    (read_schema,) = re.findall(r"case_extract.*ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 6


def test_year_and_active_filters_are_pushed_down(spark, data_dir):
    year_filter_plan = executed_plan(QUERIES["multi_counted_cases"](spark, data_dir))
    assert "GreaterThanOrEqual(file_receipt_date_time,2026-01-01" in year_filter_plan
    assert "Or(IsNull(is_latest),EqualTo(is_latest,true))" in executed_plan(
        QUERIES["state_mismatch"](spark, data_dir)
    )


def test_row_rules_share_one_scan_without_shuffle(spark, data_dir):
    extract_df = read_table(spark, data_dir, "case_extract")
    plan = executed_plan(
        findings.row_findings(extract_df, flags.row_rules(DEFAULT_SETTINGS))
    )
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("score_extract", 2),
        ("recalibration_cycle", 2),
        ("trial_risk_cycle", 2),
        ("application_totals_check", 1),
        ("application_diff", 1),
    ],
)
def test_job_scans_extract_expected_number_of_times(spark, messy_dir, name, scans):
    with work_done(spark) as metrics:
        QUERIES[name](spark, messy_dir).collect()
    assert sum("case_extract" in files for files in metrics.files) == scans


def test_records_are_parsed_once_without_shuffle(spark, data_dir):
    deliveries_df, records_df = read_tables(
        spark, data_dir, "deliveries", "delivery_records"
    )
    plan = executed_plan(
        extracts.malformed_records(
            extracts.parse_records(extracts.read_headers(deliveries_df), records_df)
        )
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange hashpartitioning" not in plan


def test_quoted_newline_does_not_shuffle_single_line_records(spark, tmp_path):
    deliver(
        tmp_path,
        "batch",
        [encode_record({"addr1": "one line"}), encode_record({"addr1": "two\nlines"})],
    )
    inbox = Inbox(spark, tmp_path)
    plan = executed_plan(inbox.read(inbox.announced().waiting).records)
    single_line_plan = plan[: plan.index("Scan ExistingRDD")]
    assert "Union" in single_line_plan
    assert "Exchange" not in single_line_plan


@pytest.mark.parametrize(
    "name",
    [
        "application_totals_check",
        "fpl_bunching_cases",
        "evidence_threshold_backtest",
        "similar_names",
        "hits_to_cases",
    ],
)
def test_query_avoids_cross_joins_and_python_udfs(spark, messy_dir, name):
    plan = executed_plan(QUERIES[name](spark, messy_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
