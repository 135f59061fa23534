from datetime import date
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from casemart.operators.loads import Load
from casemart.operators.quality import QualityRule, apply_qc_rules
from casemart.plans.exception_report import (
    REPORT_TABLES,
    export_exception_report,
    publish_exception_report,
)
from casemart.schemas import STAGED_CASES
from casemart.sources.store import TableStore
from tests.support import assert_same_rows, to_multiset, sorted_column_values, make_df

RULES = [QualityRule("12A", "Surname is missing", "lname IS NULL")]
DECEMBER = Load("A", date(2026, 12, 29), "12290001")
JANUARY = Load("A", date(2027, 1, 5), "01050001")


def make_staged_cases(spark, load, failing_ids):
    rows = [{"case_id": str(case_id)} for case_id in failing_ids] + [
        {"case_id": "clean", "lname": "X"}
    ]
    return make_df(spark, STAGED_CASES, [row | load._asdict() for row in rows])


def test_standard_rules_ignore_nulls_tabs_and_equal_values(spark):
    day = date(2026, 1, 1)
    valid_row = {
        "dob": day,
        "drug": "\t",
        "eligibility_start_date": day,
        "eligibility_end_date": day,
    }
    invalid_row = {
        "drug": "  ",
        "patient_household_size_reported": 2,
        "patient_household_size_validated": 1,
    }
    checked_df = apply_qc_rules(make_df(spark, STAGED_CASES, [valid_row, invalid_row]))
    assert_same_rows(
        checked_df.select("qc_passed", "broken_rules"),
        [("Y", []), ("N", ["1", "2", "3A"])],
    )


def test_rejects_duplicate_rule_numbers(spark):
    with pytest.raises(ValueError):
        apply_qc_rules(make_staged_cases(spark, JANUARY, []), RULES * 2)


def test_report_compares_with_previous_load_and_republish_overwrites_only_same_load(
    spark, store, tmp_path
):
    def read_report(table, load):
        return store.snapshot().read(table, keys=[load])

    publish_exception_report(
        store, make_staged_cases(spark, DECEMBER, range(65)), RULES
    )
    december_reports = [
        to_multiset(read_report(table, DECEMBER)) for table in REPORT_TABLES
    ]
    publish_exception_report(
        store, make_staged_cases(spark, JANUARY, range(32, 66)), RULES
    )
    count_columns = ["qc_rule_no", "count", "last_load_count", "difference"]
    assert_same_rows(
        read_report("exception_counts", JANUARY).select(*count_columns),
        [("12A", 34, 65, -31)],
    )
    assert sorted_column_values(read_report("new_exceptions", JANUARY)) == ["65"]

    export_exception_report(store, JANUARY, str(tmp_path / "csv"))
    exported_counts = [
        spark.read.csv(str(tmp_path / "csv" / table), header=True).count()
        for table in REPORT_TABLES
    ]
    assert exported_counts == [34, 1, 1]
    with pytest.raises(ValueError, match="no report"):
        export_exception_report(
            store, JANUARY._replace(vendor="mistyped"), str(tmp_path / "none")
        )

    publish_exception_report(store, make_staged_cases(spark, JANUARY, []), RULES)
    assert_same_rows(
        read_report("exception_counts", JANUARY).select(*count_columns),
        [("12A", 0, 65, -65)],
    )
    assert (
        read_report("exception_detail", JANUARY).isEmpty()
        and read_report("new_exceptions", JANUARY).isEmpty()
    )
    assert [
        to_multiset(read_report(table, DECEMBER)) for table in REPORT_TABLES
    ] == december_reports


def test_reports_are_independent_of_publish_order(spark, store, tmp_path):
    same_day_load = JANUARY._replace(batch_id="01050002")
    latest_load = Load("A", date(2027, 1, 12), "01120001")
    failing_ids_by_load = {
        latest_load: range(3, 8),
        same_day_load: range(5),
        DECEMBER: range(2),
        JANUARY: range(1, 10),
    }
    staged_dfs = [
        make_staged_cases(spark, *item) for item in failing_ids_by_load.items()
    ]
    single_run_store = TableStore(spark, str(tmp_path / "at once"))
    publish_exception_report(
        single_run_store, reduce(DataFrame.union, staged_dfs), RULES
    )
    for staged_df in staged_dfs:
        publish_exception_report(store, staged_df, RULES)
    for table in REPORT_TABLES:
        assert_same_rows(store.read(table), single_run_store.read(table))
    assert sorted_column_values(store.read("exception_counts"), "difference") == [
        -4,
        0,
        2,
        7,
    ]
