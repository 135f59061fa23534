"""Queries that run each streaming job to completion over an input table and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casemart.schemas import VENDOR_CALLS
from casemart.sources.store import Snapshot, TableStore
from casemart.sources.tables import read_table, stream_table
from casemart.streaming import loads, reports, risk


def stream_vendor_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all vendor call reports and restatements, and return the daily call table."""
    return _run_stream_to_completion(
        spark, data_dir, "vendor_calls", loads.track_vendor_calls
    ).read("vendor_calls", VENDOR_CALLS)


def stream_qc_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged rows and return the QC exception counts per load and rule."""
    return loads.RULE_COUNTS.read(
        _run_stream_to_completion(
            spark, data_dir, "staged_cases", loads.track_rule_counts
        )
    )


def stream_forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all case rows and return the forecast vs. actual report."""
    snapshot = _run_stream_to_completion(
        spark, data_dir, "case_extract", reports.track_monthly_actuals
    )
    return reports.live_forecast_report(
        snapshot, read_table(spark, data_dir, "forecasts")
    )


def stream_timeline_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all case rows and return flags for invalid timelines or rapid shipments, one per case and rule."""
    snapshot = _run_stream_to_completion(
        spark, data_dir, "case_extract", risk.track_timeline_flags
    )
    return risk.TIMELINE_FLAGS.read(snapshot).select("case_id", "rule_id", "points")


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all past flags and return each case's risk score and tier."""
    return risk.SCORECARD.read(
        _run_stream_to_completion(spark, data_dir, "past_flags", risk.track_scorecard)
    )


def stream_ship_to_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all case rows and return the ship-to addresses shared by enough patients to be flagged."""
    return risk.collection_points(
        _run_stream_to_completion(
            spark, data_dir, "case_extract", risk.track_ship_to_counts
        )
    )


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: str,
    track: Callable[[TableStore, DataFrame], StreamingQuery],
) -> Snapshot:
    store = TableStore.temporary(spark)
    track(store, stream_table(spark, data_dir, table)).awaitTermination()
    return store.snapshot()
