"""Staging: parse each delivery, accept or reject it as a whole, and reconcile its record counts.

An accepted delivery overwrites the vendor's previous one.

Tables: ``staging`` (partitioned by vendor), ``quarantine`` (malformed records with their raw bytes),
``staging_log``, ``count_alerts`` and ``rejected_manifests``.
"""

from collections.abc import Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.operators.bounded import broadcast_if_small, create_local_df
from casemart.schemas import BOOLEAN, LONG, STAGING, TEXT, schema
from casemart.session import run_concurrently
from casemart.sources import extracts
from casemart.sources.deliveries import DeliverySource, Manifest
from casemart.sources.scratch import materialize_as_table
from casemart.sources.store import Transaction, Snapshot, TableStore

SUCCESS, FAILED = "SUCCESS", "FAILED"

_PARSED_TABLE = "parsed_deliveries"
_MALFORMED_TABLE = "malformed_records"

_DELIVERY_ID_SCHEMA = schema(batch_id=TEXT, vendor=TEXT)
COUNT_ALERTS = schema(_DELIVERY_ID_SCHEMA, src_count=LONG, stg_count=LONG)
STAGING_LOG = schema(COUNT_ALERTS, matches=BOOLEAN, stg_status=TEXT, problem=TEXT)
REJECTED_MANIFESTS = schema(manifest_file=TEXT, problem=TEXT)


class StagingResult(NamedTuple):
    """The result of staging one delivery. ``problem`` is the rejection reason, or None if it was accepted."""

    batch_id: str
    vendor: str
    src_count: int
    stg_count: int
    problem: str | None

    @property
    def stg_status(self) -> str:
        return FAILED if self.problem else SUCCESS

    @property
    def matches(self) -> bool:
        return self.src_count == self.stg_count


def load_staging(
    store: TableStore, source: DeliverySource, record_schema: StructType = STAGING
) -> DataFrame:
    """Stage all pending deliveries and return the accepted rows."""
    with store.change() as txn:
        pending = list_pending_deliveries(txn, source)
        if not pending:
            return create_local_df(
                store.spark, [], schema(_DELIVERY_ID_SCHEMA, record_schema)
            )
        parse_deliveries(txn, source, pending, record_schema)
        accepted_df, _ = stage_deliveries(txn, pending, record_schema)
    return accepted_df


def read_staging(store: TableStore, record_schema: StructType = STAGING) -> DataFrame:
    """Return the rows of each vendor's latest accepted delivery."""
    return store.read("staging", schema(_DELIVERY_ID_SCHEMA, record_schema))


def staged_batches(snapshot: Snapshot) -> list[str]:
    """Return the batch ids of all deliveries accepted or rejected so far, in processing order."""
    return snapshot.notes.get("staged_batches", [])


def list_pending_deliveries(txn: Transaction, source: DeliverySource) -> list[Manifest]:
    """Return the pending deliveries in order. Invalid manifests are recorded once and do not block the others."""
    pending, rejected = source.announced(staged_batches(txn))
    if rejected:
        recorded_df = txn.read("rejected_manifests", REJECTED_MANIFESTS)
        new_rejections_df = create_local_df(
            txn.spark, rejected, REJECTED_MANIFESTS
        ).subtract(recorded_df)
        if not new_rejections_df.isEmpty():
            txn.append("rejected_manifests", new_rejections_df)
    return pending


def parse_deliveries(
    txn: Transaction,
    source: DeliverySource,
    manifests: Sequence[Manifest],
    record_schema: StructType = STAGING,
) -> None:
    """Parse deliveries in parallel into ``parsed_deliveries``, where they remain until they are staged.

    Records are parsed only once: they are written directly to the table and counted from the written data.
    """
    delivery_data = source.read(manifests)
    headers_df = extracts.read_headers(delivery_data.deliveries, record_schema)
    parsed_df = extracts.parse_records(headers_df, delivery_data.records, record_schema)
    written_df = txn.replace_parts(
        _PARSED_TABLE,
        parsed_df,
        ["batch_id"],
        _partition_keys(manifests),
        clustered=True,
    )

    errors = dict(headers_df.select("batch_id", "problem").collect())
    batch_counts = (
        written_df.groupBy("batch_id").agg(F.count("*"), F.count("reason")).collect()
    )
    errors.update(
        {
            batch_id: _MALFORMED_TABLE
            for batch_id, _, malformed_count in batch_counts
            if malformed_count
        }
    )
    stg_counts = {
        batch_id: row_count
        for batch_id, row_count, malformed_count in batch_counts
        if not malformed_count
    }
    for batch_id, vendor, *_ in manifests:
        counts = delivery_data.source_counts[batch_id], stg_counts.get(batch_id, 0)
        txn.notes.setdefault(_PARSED_TABLE, {})[batch_id] = StagingResult(
            batch_id, vendor, *counts, errors[batch_id]
        )


def stage_deliveries(
    txn: Transaction, manifests: Sequence[Manifest], record_schema: StructType = STAGING
) -> tuple[DataFrame, list[StagingResult]]:
    """Accept or reject parsed deliveries in order; return all accepted rows and each delivery's result."""
    results = [
        StagingResult(*txn.notes[_PARSED_TABLE].pop(manifest.batch_id))
        for manifest in manifests
    ]
    reports = {"staging_log": _results_to_dataframe(txn, results, STAGING_LOG)}
    if mismatches := [result for result in results if not result.matches]:
        reports["count_alerts"] = _results_to_dataframe(txn, mismatches, COUNT_ALERTS)
    if malformed := [
        result for result in results if result.problem == _MALFORMED_TABLE
    ]:
        reports["quarantine"] = extracts.malformed_records(
            txn.read(_PARSED_TABLE, keys=_partition_keys(malformed))
        )
    run_concurrently(
        txn.spark, *[partial(txn.append, table, df) for table, df in reports.items()]
    )

    accepted = [result for result in results if not result.problem]
    accepted_df = txn.read(
        _PARSED_TABLE,
        schema(_DELIVERY_ID_SCHEMA, record_schema),
        _partition_keys(accepted),
    )
    for result in accepted:
        txn.share_part(_PARSED_TABLE, (result.batch_id,), "staging", (result.vendor,))
    txn.drop_parts(_PARSED_TABLE, _partition_keys(results))
    txn.notes.setdefault("staged_batches", []).extend(
        result.batch_id for result in results
    )
    return accepted_df, results


def standardize_deliveries(
    deliveries_df: DataFrame, records_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write the deliveries to a new ``output_dir`` as UTF-8 text with normalized headers, and return their lines.

    Each delivery is written to ``text/batch_id=.../``; concatenating its part files in name order gives the full
    file. A file is a full extract, so it is written completely or not at all: ``rejected/`` lists the deliveries
    with a ``colliding_names`` or ``encoding`` error, and ``undecodable/`` lists the lines that failed to decode.
    """
    headers_df = extracts.read_headers(deliveries_df)
    lines_df = extracts.standardize(headers_df, records_df)
    undecodable_df = materialize_as_table(lines_df.filter("line IS NULL").drop("line"))
    colliding_df = headers_df.filter("problem = 'colliding_names'").select(
        "batch_id", "problem"
    )
    rejected_df = broadcast_if_small(
        colliding_df.union(
            undecodable_df.select("batch_id", F.lit("encoding")).distinct()
        )
    )
    sort_keys = ["batch_id", "record_no"]
    text_df = (
        lines_df.join(rejected_df, "batch_id", "left_anti")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    run_concurrently(
        deliveries_df.sparkSession,
        lambda: text_df.drop("record_no")
        .write.partitionBy("batch_id")
        .text(f"{output_dir}/text"),
        lambda: rejected_df.write.parquet(f"{output_dir}/rejected"),
        lambda: undecodable_df.write.parquet(f"{output_dir}/undecodable"),
    )
    return lines_df


def _results_to_dataframe(
    txn: Transaction, results: Sequence[StagingResult], output_schema: StructType
) -> DataFrame:
    return create_local_df(
        txn.spark, map(attrgetter(*output_schema.names), results), output_schema
    ).coalesce(1)


def _partition_keys(deliveries: Sequence[Manifest | StagingResult]) -> list[tuple[str]]:
    return [(delivery.batch_id,) for delivery in deliveries]
