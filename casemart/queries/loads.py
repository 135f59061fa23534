"""Queries over staged loads: QC rules, exception reports, dimension, fact and history tables, and call reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart.operators import calls, fact, forecast, loads, quality
from casemart.operators.loads import LOAD_KEY
from casemart.operators.quality import STANDARD_RULES
from casemart.plans import call_reports, exception_report, fact_load
from casemart.schemas import CASE_FACT
from casemart.sources.store import TableStore
from casemart.sources.tables import read_table, read_tables


def apply_qc_rules(
    spark: SparkSession, data_dir: str, rules: quality.Rules = STANDARD_RULES
) -> DataFrame:
    """Write the staged rows to the passed and failed tables, and return each row's QC result."""
    store = TableStore.temporary(spark)
    exception_report.check_quality(store, _read_staged_cases(spark, data_dir), rules)
    qc_results = store.read("qc_passed").union(store.read("qc_failed"))
    return qc_results.select(
        *LOAD_KEY, "case_id", "patient_id", "qc_passed", "broken_rules"
    )


def qc_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exception counts per load and rule, with each load's row count."""
    return quality.qc_rule_history(_check_staged_cases(spark, data_dir), STANDARD_RULES)


def qc_exception_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every QC exception with the IDs, demographics and financials needed to fix it."""
    return quality.qc_exception_detail(_check_staged_cases(spark, data_dir))


def qc_new_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's failing cases that had no exception in the vendor's previous load."""
    qc_results = _check_staged_cases(spark, data_dir)
    return quality.qc_new_exceptions(
        quality.qc_exception_detail(qc_results), loads.number_loads(qc_results)
    )


def qc_remediation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the previous load's exceptions that were remediated, still fail, or are missing from the extract."""
    return quality.qc_remediation(_check_staged_cases(spark, data_dir), STANDARD_RULES)


def weekly_exception_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each load's exception report, and return its per-rule counts compared with the previous load."""
    store = TableStore.temporary(spark)
    exception_report.publish_exception_report(
        store, _read_staged_cases(spark, data_dir)
    )
    return store.read("exception_counts")


def load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases added, changed or dropped in each full extract."""
    return loads.load_changes(_read_staged_cases(spark, data_dir))


def merge_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's incoming fact rows, including QC failures, with the load date and batch ID."""
    return fact.merge_fact(
        _check_staged_cases(spark, data_dir), "load_date", "batch_id"
    )


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that each vendor's next load must retain."""
    staged, current_fact, history = read_tables(
        spark, data_dir, "staged_cases", "case_fact", "case_history"
    )
    next_load_by_vendor = {
        load.vendor: load for load in reversed(loads.list_pending_loads(staged))
    }
    return fact.carry_forward(
        current_fact,
        loads.filter_by_loads(staged, next_load_by_vendor.values()),
        history,
        list(next_load_by_vendor),
    )


def rebuild_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged loads, and return the fact table."""
    return _build_loaded_store(spark, data_dir).read("case_fact", CASE_FACT)


def archive_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged loads, and return the history table."""
    return _build_loaded_store(spark, data_dir).read("case_history")


def fact_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged loads, and return every fact row version with the loads that opened and closed it."""
    return (
        _build_loaded_store(spark, data_dir, keep_versions=True)
        .read("case_fact_versions")
        .drop("from_load_no", "to_load_no")
    )


def completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged loads, and reconcile every case ever received with the fact and history tables, per vendor."""
    initial_tables = read_tables(spark, data_dir, "case_fact", "case_history")
    received_keys = [_read_staged_cases(spark, data_dir).select("vendor", "case_id")]
    received_keys += [
        table.select("external_source", "case_id") for table in initial_tables
    ]
    mart = _build_loaded_store(spark, data_dir).snapshot()
    return fact.completeness_audit(
        reduce(DataFrame.union, received_keys),
        mart.read("case_fact"),
        mart.read("case_history"),
    )


def case_custody(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged loads, and return each delivered case's lineage: its load dates and row counts per table."""
    mart = _build_loaded_store(spark, data_dir).snapshot()
    return fact.case_custody(
        _read_staged_cases(spark, data_dir),
        mart.read("case_fact"),
        mart.read("case_history"),
    )


def report_after_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged loads, and return the monthly actuals that they restate."""
    initial_fact = read_table(spark, data_dir, "case_fact")
    return forecast.restated_actuals(
        initial_fact, _build_loaded_store(spark, data_dir).read("case_fact")
    )


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the staged patients to the dimension, and return it with the staged row count per surrogate key."""
    store = TableStore.temporary(spark)
    fact_load.initialize_dimension(store, read_table(spark, data_dir, "case_fact"))
    keyed_cases = fact_load.load_dimension(store, _read_staged_cases(spark, data_dir))
    row_counts = keyed_cases.groupBy("patient_key").agg(
        F.count("*").alias("staged_rows")
    )
    patient_dim = store.read("patients")
    return (
        patient_dim.join(row_counts, "patient_key", "left")
        .select(*patient_dim.columns, "staged_rows")
        .fillna(0)
    )


def upsert_vendor_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all call-centre reports, and return the table: one row per vendor and day."""
    return call_reports.upsert_vendor_calls(
        TableStore.temporary(spark), read_table(spark, data_dir, "vendor_calls")
    )


def monthly_call_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call centre's monthly volumes and service levels, after restatements."""
    return calls.monthly_call_performance(
        calls.get_latest_reports(_read_keyed_calls(spark, data_dir))
    )


def call_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges with missing reports for each call centre."""
    return calls.call_report_gaps(_read_keyed_calls(spark, data_dir))


def _read_keyed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed_calls, _ = calls.split_by_key_presence(
        read_table(spark, data_dir, "vendor_calls")
    )
    return keyed_calls


def _read_staged_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_cases")


def _check_staged_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.apply_qc_rules(_read_staged_cases(spark, data_dir))


def _build_loaded_store(
    spark: SparkSession, data_dir: str, keep_versions: bool = False
) -> TableStore:
    store = TableStore.temporary(spark)
    fact_load.initialize_fact(
        store, *read_tables(spark, data_dir, "case_fact", "case_history")
    )
    if keep_versions:
        fact_load.initialize_fact_versions(store)
    fact_load.rebuild_fact(store, _read_staged_cases(spark, data_dir))
    return store
