"""Upsert daily call-centre reports.

Tables: ``vendor_calls`` (unique on vendor and day, partitioned by quarter) and ``rejected_calls``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.bounded import collect_small
from casemart.operators.calls import get_latest_reports, split_by_key_presence
from casemart.schemas import VENDOR_CALLS
from casemart.session import run_concurrently
from casemart.sources.store import Transaction, TableStore


def upsert_vendor_calls(store: TableStore, reports: DataFrame) -> DataFrame:
    """Upsert a delivery of reports into ``vendor_calls`` and return the updated table.

    The upsert is idempotent and independent of delivery order.
    """
    with store.change() as txn:
        write_calls(txn, reports)
    return txn.read("vendor_calls")


def write_calls(change: Transaction, reports: DataFrame) -> None:
    """Rewrite only the quarter partitions affected by ``reports``, and quarantine reports missing a vendor or day."""
    valid_df, rejected_df = split_by_key_presence(reports.select(*VENDOR_CALLS.names))
    quarter = F.trunc("call_date", "quarter").cast("string")

    def upsert_valid() -> None:
        quarters = collect_small(valid_df.select(quarter).distinct(), "quarters")
        existing_df = change.read("vendor_calls", VENDOR_CALLS, quarters)
        change.replace_parts(
            "vendor_calls",
            get_latest_reports(existing_df.union(valid_df)),
            [quarter],
            quarters,
        )

    def quarantine_rejected() -> None:
        if not rejected_df.isEmpty():
            existing_ids = change.read("rejected_calls", VENDOR_CALLS).select("id")
            change.append(
                "rejected_calls", rejected_df.join(existing_ids, "id", "left_anti")
            )

    run_concurrently(change.spark, upsert_valid, quarantine_rejected)
