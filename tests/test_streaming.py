"""Streaming results match batch results regardless of micro-batch boundaries and after crash recovery."""

import random
import re
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from casemart.plans.call_reports import upsert_vendor_calls
from casemart.queries import streams_sql
from casemart.schemas import VENDOR_CALLS
from casemart.sources.store import TableStore
from casemart.sources.tables import read_table, stream_table
from casemart.streaming import loads, reports, risk
from tests.messy_tables import generate_messy_tables, write_table
from tests.support import assert_matches_sql, assert_same_rows, make_df

TABLES = generate_messy_tables(seed=1)

# Stream name -> (input table, streaming job, result reader, SQL for the expected result).
STREAMS = {
    "calls": (
        "vendor_calls",
        loads.track_vendor_calls,
        lambda snapshot, _: snapshot.read("vendor_calls"),
        streams_sql.STREAM_VENDOR_CALLS,
    ),
    "rule counts": (
        "staged_cases",
        loads.track_rule_counts,
        lambda snapshot, _: loads.RULE_COUNTS.read(snapshot),
        streams_sql.STREAM_QC_RULE_HISTORY,
    ),
    "report": (
        "case_extract",
        reports.track_monthly_actuals,
        lambda snapshot, data_dir: reports.live_forecast_report(
            snapshot, read_table(snapshot.spark, data_dir, "forecasts")
        ),
        streams_sql.STREAM_FORECAST_VS_ACTUAL,
    ),
    "timeline flags": (
        "case_extract",
        risk.track_timeline_flags,
        lambda snapshot, _: risk.TIMELINE_FLAGS.read(snapshot)
        .filter("evidence LIKE '{_%}'")
        .drop("evidence", "scored_at"),
        streams_sql.STREAM_TIMELINE_FLAGS,
    ),
    "scorecard": (
        "past_flags",
        risk.track_scorecard,
        lambda snapshot, _: risk.SCORECARD.read(snapshot),
        streams_sql.STREAM_SCORECARD,
    ),
    "ship-to": (
        "case_extract",
        risk.track_ship_to_counts,
        lambda snapshot, _: risk.collection_points(snapshot),
        streams_sql.STREAM_SHIP_TO_CLUSTERS,
    ),
}


class CrashingStore(TableStore):
    """Store that fails after committing its write, but before Spark commits the micro-batch to the checkpoint."""

    @contextmanager
    def change(self):
        with super().change() as transaction:
            yield transaction
        raise OSError("power cut")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_shuffled_micro_batches_and_crash(
    spark, store, messy_dir, tmp_path, name
):
    table, start_stream, read_result, expected_sql = STREAMS[name]
    rows = random.Random(2).sample(TABLES[table], len(TABLES[table]))

    def write_input_file(index):
        write_table(
            tmp_path / f"{table}.parquet/{index}.parquet", table, rows[index::3]
        )

    def run_stream(target_store):
        start_stream(
            target_store, stream_table(spark, str(tmp_path), table, files_per_batch=1)
        ).awaitTermination()

    write_input_file(0)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_stream(CrashingStore(spark, store.folder.root))
    write_input_file(1)
    write_input_file(2)
    run_stream(store)
    assert_matches_sql(
        read_result(store.snapshot(), messy_dir), expected_sql, messy_dir
    )


def test_distinct_count_deduplicates_across_batches_with_same_timestamp(
    spark, store, tmp_path
):
    def run_stream(target_store, file_index):
        write_table(
            tmp_path / f"case_extract.parquet/{file_index}.parquet",
            "case_extract",
            TABLES["case_extract"],
        )
        risk.track_ship_to_counts(
            target_store, stream_table(spark, str(tmp_path), "case_extract")
        ).awaitTermination()
        return risk.SHIP_TO_COUNTS.read(store.snapshot())

    class UnreachableStore(TableStore):
        def change(self):
            raise OSError("no connection")

    initial_counts_df = run_stream(store, 0)
    with pytest.raises(StreamingQueryException, match="no connection"):
        run_stream(UnreachableStore(spark, store.folder.root), 1)

    # The second batch is planned but has not run. Give it the first batch's timestamp to simulate a clock rollback.
    offsets_dir = Path(tmp_path, "store/streams", risk.SHIP_TO_COUNTS.name, "offsets")
    timestamp_pattern = re.compile(r'"batchTimestampMs":\d+')
    first_entry, second_entry = ((offsets_dir / name).read_text() for name in "01")
    (offsets_dir / "1").write_text(
        timestamp_pattern.sub(timestamp_pattern.search(first_entry)[0], second_entry)
    )
    (offsets_dir / ".1.crc").unlink()
    assert_same_rows(run_stream(store, 2), initial_counts_df)


def test_compacting_increments_preserves_totals(spark, store):
    table = replace(risk.SHIP_TO_COUNTS, fan_in=2)
    for count in range(1, 8):
        with store.change() as transaction:
            table.add(
                transaction,
                make_df(spark, table.schema, [{"distinct_patients": 1, "cases": 2}]),
            )
        assert len(store.snapshot().folders(table.name)) == count.bit_count()
    assert_same_rows(table.read(store.snapshot()), [(None, 7, 14)])


def test_vendor_call_upsert_is_idempotent_for_overlapping_and_repeated_batches(
    spark, store, messy_dir
):
    reports = TABLES["vendor_calls"]
    for batch in (reports[80:], reports[:120], reports[:3]):
        calls_df = upsert_vendor_calls(store, make_df(spark, VENDOR_CALLS, batch))
    assert_matches_sql(calls_df, streams_sql.STREAM_VENDOR_CALLS, messy_dir)
    null_key_ids = [
        (report["id"],)
        for report in reports
        if None in (report["vendor"], report["call_date"])
    ]
    assert_same_rows(store.read("rejected_calls").select("id"), null_key_ids)
