"""End-to-end tests of the audited load from inbox to fact table, with hand-computed expected results."""

from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from casemart.plans import audited_load
from casemart.plans.audited_load import run_audited_load
from casemart.sources.deliveries import Inbox
from casemart.streaming.loads import watch_inbox
from tests.support import assert_same_rows, sorted_column_values
from tests.vendor_files import deliver, encode_record

SUCCESS_STATUSES = ("SUCCESS",) * 3
STEPS = ["staging", "quality", "dimension", "fact"]


def case(case_id, **fields):
    return encode_record(
        {
            "case_id": case_id,
            "patient_id": f"P{case_id}",
            "dob": "1980-01-01",
            "drug": "X",
            **fields,
        }
    )


# Batch IDs do not sort chronologically. Case 2 is updated, then missing from the last extract.
# Case 3 goes missing without an update and is carried forward.
FILES = {
    "1229": ("2026-12-29T08:00:00", [case("1"), case("2", drug=None), case("3")]),
    "0105": ("2027-01-05T08:00:00", [case("1"), b"cut short"]),
    "0106": ("2027-01-06T08:00:00", [case("1", addr1="up\nstairs"), case("2")]),
    "0112": (
        "2027-01-12T08:00:00",
        [case("1", addr1="up\nstairs"), case("4", dob=None)],
    ),
}


def deliver_batches(inbox_dir, *batch_ids):
    for batch_id in batch_ids:
        deliver(inbox_dir, batch_id, FILES[batch_id][1], received_at=FILES[batch_id][0])


def assert_all_loaded(store):
    expected_log = [
        ("1229", "A", 3, "SUCCESS", 3, True, *SUCCESS_STATUSES, 1, 3, 0),
        ("0105", "A", 2, "FAILED", 0, False, None, None, None, 0, 3, 0),
        ("0106", "A", 3, "SUCCESS", 2, False, *SUCCESS_STATUSES, 0, 3, 2),
        ("0112", "A", 3, "SUCCESS", 2, False, *SUCCESS_STATUSES, 1, 3, 3),
    ]
    log_df = store.read("process_log").filter("stg_start_dt <= stg_end_dt")
    assert_same_rows(log_df.drop("stg_start_dt", "stg_end_dt"), expected_log)
    assert_same_rows(
        store.read("case_fact")["case_id", "qc_passed"],
        [("1", "Y"), ("3", "Y"), ("4", "N")],
    )
    history_df = store.read("case_history")["case_id", "archived_batch_id"]
    assert_same_rows(history_df, [("1", "0106"), ("2", "0106"), ("2", "0112")])
    row_counts = {
        "1229": [3, 1, 3, 0],
        "0105": [0],
        "0106": [2, 0, 0, 2],
        "0112": [2, 1, 1, 1],
    }
    expected_steps = [
        (
            batch_id,
            step,
            "A",
            load_no,
            "FAILED" if batch_id == "0105" else "SUCCESS",
            row_count,
        )
        for load_no, batch_id in enumerate(row_counts, start=1)
        for step, row_count in zip(STEPS, row_counts[batch_id], strict=False)
    ]
    assert_same_rows(
        store.read("load_steps").drop("started_at", "ended_at"), expected_steps
    )
    assert store.read("parsed_deliveries").isEmpty()
    assert sorted_column_values(store.read("staging")) == ["1", "4"]
    assert sorted_column_values(store.read("count_alerts"), "batch_id") == [
        "0105",
        "0106",
        "0112",
    ]
    assert sorted_column_values(store.read("quarantine"), "record_bytes") == [
        b"cut short"
    ]
    assert sorted_column_values(store.read("patients"), "patient_id") == [
        "P1",
        "P2",
        "P3",
        "P4",
    ]
    assert (
        store.read("case_fact")
        .join(store.read("patients"), ["patient_id", "patient_key"])
        .count()
        == 3
    )
    assert (
        sorted_column_values(store.read("qc_failed"))
        == sorted_column_values(store.read("new_exceptions"))
        == ["2", "4"]
    )
    assert store.read("qc_passed").count() == 5
    missing_drug_df = store.read("exception_counts").filter("qc_rule_no = '2'")[
        "batch_id", "difference"
    ]
    assert_same_rows(missing_drug_df, [("1229", 1), ("0106", -1), ("0112", 0)])


def test_backlog_load_is_idempotent(spark, store, tmp_path):
    deliver_batches(tmp_path, *FILES)
    run_audited_load(store, Inbox(spark, tmp_path))
    version = store.latest_version()
    assert store.snapshot(version - 1).tables.keys() == {"parsed_deliveries"}
    run_audited_load(store, Inbox(spark, tmp_path))
    assert store.latest_version() == version
    assert set(store.unused_folders()).isdisjoint(store.snapshot().folders("staging"))
    assert_all_loaded(store)


def test_header_only_file_loads_zero_rows(spark, store, tmp_path):
    deliver(tmp_path, "empty", [])
    log_df = run_audited_load(store, Inbox(spark, tmp_path))
    assert_same_rows(
        log_df.drop("stg_start_dt", "stg_end_dt"),
        [("empty", "A", 0, "SUCCESS", 0, True, *SUCCESS_STATUSES, 0, 0, 0)],
    )
    assert sorted_column_values(store.read("exception_counts"), "count") == [0] * 4


def test_conflicting_concurrent_run_fails_without_committing(spark, store, tmp_path):
    class RacingInbox(Inbox):
        def announced(self, finished=()):
            run_audited_load(store, Inbox(spark, tmp_path))
            return super().announced(finished)

    deliver_batches(tmp_path, "0105")
    with pytest.raises(RuntimeError, match="in the meantime"):
        run_audited_load(store, RacingInbox(spark, tmp_path))
    assert sorted_column_values(store.read("process_log"), "src_count") == [2]
    assert store.read("quarantine").count() == 1


def test_watcher_recovers_from_failure_and_loads_each_file_exactly_once(
    spark, store, tmp_path, monkeypatch
):
    inbox = Inbox(spark, tmp_path)
    watch_inbox(store, inbox).awaitTermination()
    deliver_batches(tmp_path, "0106", "0105", "1229")
    original_write_fact = audited_load.write_fact

    def fail_on_third_file(transaction, checked_df, loads):
        sizes = original_write_fact(transaction, checked_df, loads)
        if loads[0].batch_id == "0106":
            raise OSError("disk full")
        return sizes

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(audited_load, "write_fact", fail_on_third_file)
        watch_inbox(store, inbox).awaitTermination()
    status_df = store.read("process_log")["batch_id", "stage_dimtofact"]
    assert_same_rows(
        status_df, [("1229", "SUCCESS"), ("0105", None), ("0106", "FAILED")]
    )
    assert store.read("case_history").isEmpty()

    deliver_batches(tmp_path, "0112")
    watch_inbox(store, inbox).awaitTermination()
    assert_all_loaded(store)

    step_log = sorted(
        store.read("load_steps").collect(),
        key=lambda row: (row.load_no, STEPS.index(row.step)),
    )
    assert all(row.started_at < row.ended_at for row in step_log)
    for previous, current in pairwise(step_log):
        assert previous.ended_at < current.ended_at
        assert current.step == "staging" or previous.ended_at <= current.started_at


def test_invalid_manifests_are_logged_once_and_do_not_block_other_files(
    spark, store, tmp_path
):
    inbox = Inbox(spark, tmp_path)
    manifest_dir = tmp_path / "manifests"
    deliver_batches(tmp_path, "1229")
    # These manifests are intentionally invalid.
    (manifest_dir / "cut.json").write_text('{"batch_id": "x", "vend')
    (manifest_dir / "empty.json").touch()
    deliver(tmp_path, "undated", [case("9")], received_at="yesterday")
    watch_inbox(store, inbox).awaitTermination()

    (manifest_dir / "again.json").write_text((manifest_dir / "1229.json").read_text())
    (manifest_dir / "clash.json").write_text(
        (manifest_dir / "1229.json").read_text().replace('"A"', '"B"')
    )
    deliver_batches(tmp_path, "0112")
    watch_inbox(store, inbox).awaitTermination()
    assert sorted_column_values(store.read("process_log"), "batch_id") == [
        "0112",
        "1229",
    ]
    rejections = [
        ("cut.json", "unreadable"),
        ("undated.json", "incomplete"),
        ("clash.json", "duplicate_batch_id"),
    ]
    assert_same_rows(
        store.read("rejected_manifests"), [*rejections, ("empty.json", "unreadable")]
    )
