"""Queries that standardize, validate and stage archived vendor files."""

from pyspark.sql import DataFrame, SparkSession

from casemart.plans import staging
from casemart.sources import extracts
from casemart.sources.deliveries import DeliveryArchive
from casemart.sources.scratch import scratch_folder
from casemart.sources.store import TableStore
from casemart.sources.tables import read_tables


def standardize_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivery as UTF-8 text with normalized column names, and return the lines."""
    return staging.standardize_deliveries(
        *_read_delivery_tables(spark, data_dir), scratch_folder(spark, "standardized")
    )


def source_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each file, excluding the header, without parsing it."""
    return extracts.source_record_counts(*_read_delivery_tables(spark, data_dir))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record that causes its delivery to be rejected, and return the reason for each."""
    deliveries_df, records_df = _read_delivery_tables(spark, data_dir)
    parsed_df = extracts.parse_records(extracts.read_headers(deliveries_df), records_df)
    with TableStore.temporary(spark).change() as txn:
        return txn.append("quarantine", extracts.malformed_records(parsed_df)).drop(
            "record_bytes"
        )


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all deliveries and return the rows of each vendor's latest accepted delivery."""
    return staging.read_staging(_build_staged_store(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all deliveries and return their source and staged counts, recording an alert for each mismatch."""
    return (
        _build_staged_store(spark, data_dir)
        .read("staging_log", staging.STAGING_LOG)
        .drop("stg_status", "problem")
    )


def _read_delivery_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "deliveries", "delivery_records")


def _build_staged_store(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore.temporary(spark)
    staging.load_staging(
        store, DeliveryArchive(*_read_delivery_tables(spark, data_dir))
    )
    return store
