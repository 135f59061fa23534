"""Tests for vendor file ingestion. The corrupt records are synthetic."""

import gzip
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from casemart.operators.bounded import create_local_df
from casemart.plans import staging
from casemart.schemas import DELIVERIES, DELIVERY_RECORDS, STAGING
from casemart.session import session_settings
from casemart.sources import deliveries, extracts
from casemart.sources.deliveries import Inbox
from tests.support import assert_same_rows, sorted_column_values
from tests.vendor_files import HEADER, deliver, encode_record


def archive(spark, lines, encoding="UTF-8", header=HEADER):
    delivery = ("b", "A", "file", datetime(2026, 1, 6), encoding, header)
    records = [("b", record_no, line) for record_no, line in enumerate(lines)]
    return create_local_df(spark, [delivery], DELIVERIES), create_local_df(
        spark, records, DELIVERY_RECORDS
    )


def parse(spark, lines, **options):
    deliveries_df, records_df = archive(spark, lines, **options)
    return (
        extracts.parse_records(extracts.read_headers(deliveries_df), records_df)
        .orderBy("record_no")
        .collect()
    )


def make_edge_case_rows(count):
    rng = random.Random(11)

    def random_text():
        return "".join(
            rng.choices(
                ['"', '""', "\t", "\n", "\r", "\\", " ", "é", "$1", "word"],
                k=rng.randrange(6),
            )
        )

    typed_fields = {
        "dob": date(1900, 1, 1),
        "file_receipt_date_time": datetime(2026, 3, 8, 2, 30),
        "patient_income_reported": Decimal("-12.50"),
        "patient_household_size_reported": 0,
    }
    rows = [
        {
            "case_id": random_text(),
            "fname": random_text(),
            "addr1": random_text(),
            **(typed_fields if n % 2 else {}),
        }
        for n in range(count)
    ]
    return rows + [{"addr1": "line\n" * 2000}, {"addr1": '"\t' * 20_000}, {}]


def test_malformed_records_report_first_failure_reason(spark):
    expected_errors = {
        b'\xff"': ("encoding", None),
        b'a\t"open': ("quote", None),
        b"": ("field_count", None),
        encode_record({}) + b"\t": ("field_count", None),
        b"two\nlines" + encode_record({}): ("field_count", None),
        encode_record({"dob": "2026-02-30", "patient_income_reported": "x"}): (
            "value",
            "dob",
        ),
        encode_record({"dob": "2026-2-3"}): ("value", "dob"),
        encode_record({"dob": ""}): ("value", "dob"),
        encode_record({"file_receipt_date_time": "2026-01-01"}): (
            "value",
            "file_receipt_date_time",
        ),
        encode_record({"file_receipt_date_time": "2026-01-01 24:00:00"}): (
            "value",
            "file_receipt_date_time",
        ),
        encode_record({"patient_income_reported": "1e3"}): (
            "value",
            "patient_income_reported",
        ),
        encode_record({"patient_income_reported": "1" * 13}): (
            "value",
            "patient_income_reported",
        ),
        encode_record({"patient_household_size_reported": " 2"}): (
            "value",
            "patient_household_size_reported",
        ),
        encode_record({"patient_household_size_reported": 2**31}): (
            "value",
            "patient_household_size_reported",
        ),
        encode_record({}): (None, None),
    }
    parsed_rows = parse(spark, list(expected_errors))
    assert [(row.reason, row.bad_column) for row in parsed_rows] == list(
        expected_errors.values()
    )
    assert [row.record_bytes for row in parsed_rows] == [
        *list(expected_errors)[:-1],
        None,
    ]


def test_parser_accepts_any_column_order_and_reports_leftmost_invalid_column(spark):
    columns = STAGING.names[::-1]
    header = "\ufeff" + "\t".join(
        f" {name.upper().replace('_', ' (')})" for name in columns
    )
    lines = [
        encode_record({"case_id": "C"}, names=columns),
        encode_record({"dob": "x", "patient_income_reported": "x"}, names=columns),
    ]
    valid_row, invalid_row = parse(spark, lines, header=header.encode())
    assert (valid_row.case_id, invalid_row.bad_column) == (
        "C",
        "patient_income_reported",
    )


@pytest.mark.parametrize(
    ("encoding", "expected"),
    [
        ("latin1", ["\x80é", "\x81"]),
        ("Windows-1252", ["€é", None]),
        ("US-ASCII", [None] * 2),
        ("utf8", [None] * 2),
    ],
)
def test_bytes_are_decoded_strictly(spark, encoding, expected):
    lines = [raw + encode_record({}) for raw in (b"\x80\xe9", b"\x81")]
    assert [row.case_id for row in parse(spark, lines, encoding=encoding)] == expected


def test_standardization_writes_utf8_preserves_order_and_is_idempotent(spark, tmp_path):
    lines = [
        encode_record({"case_id": n, "lname": "Muñoz\n"}, "latin-1") for n in range(50)
    ]
    staging.standardize_deliveries(
        *archive(spark, lines, "ISO-8859-1"), str(tmp_path / "out")
    )
    output_bytes = b"".join(
        part.read_bytes()
        for part in sorted(tmp_path.glob("out/text/batch_id=b/part-*"))
    )
    header = "\t".join(STAGING.names)
    records = [line.decode("latin-1") for line in lines]
    assert output_bytes.decode() == "\n".join([header, *records, ""])
    rerun_inputs = archive(
        spark, [line.encode() for line in records], header=header.encode()
    )
    assert sorted_column_values(
        staging.standardize_deliveries(*rerun_inputs, str(tmp_path / "again")), "line"
    ) == sorted([header, *records])


def test_standardization_rejects_delivery_with_undecodable_record(spark, tmp_path):
    lines_df = staging.standardize_deliveries(
        *archive(spark, [encode_record({}), b"\xff", encode_record({})]), str(tmp_path)
    )
    assert lines_df.count() == 4 and not list(tmp_path.glob("text/batch_id=*"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/rejected"), [("b", "encoding")])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/undecodable"), [("b", 1)])


@pytest.mark.parametrize("split_bytes", ["1500", "128m"])
def test_rows_round_trip_regardless_of_input_split_size(
    spark, store, tmp_path, split_bytes
):
    rows = make_edge_case_rows(300)
    files = {
        batch_id: [encode_record(row, batch_id) for row in rows]
        for batch_id in ("UTF-8", "ISO-8859-1")
    }
    for batch_id, records in files.items():
        deliver(tmp_path, batch_id, records, encoding=batch_id)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        accepted_df = staging.load_staging(store, Inbox(spark, tmp_path))
    assert_same_rows(
        accepted_df,
        [
            (batch_id, "A", *map(row.get, STAGING.names))
            for batch_id in files
            for row in rows
        ],
    )
    newline_count = b"\n".join([HEADER, *files["UTF-8"]]).count(b"\n")
    assert_same_rows(
        store.read("count_alerts"),
        [(batch_id, "A", newline_count, len(rows)) for batch_id in files],
    )


def test_reads_multipart_and_compressed_deliveries(spark, store, tmp_path):
    deliver(tmp_path, "parts", None)
    parts_dir = tmp_path / "extract [parts].txt"
    parts_dir.mkdir()
    first_line, second_line = encode_record({"case_id": "split\nhere"}).split(b"\n")
    (parts_dir / "1.txt").write_bytes(HEADER + b"\n" + first_line + b"\n")
    (parts_dir / "2.txt.gz").write_bytes(gzip.compress(second_line + b"\n"))
    assert sorted_column_values(
        staging.load_staging(store, Inbox(spark, tmp_path))
    ) == ["split\nhere"]


def test_line_terminator_is_inferred_from_header(spark, store, tmp_path):
    deliver(
        tmp_path,
        "crlf",
        [encode_record({"case_id": "in\r\nside"}) + b"\r", b""],
        header=HEADER + b"\r",
    )
    assert sorted_column_values(
        staging.load_staging(store, Inbox(spark, tmp_path))
    ) == ["in\r\nside"]


def test_missing_inbox_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Inbox(spark, tmp_path / "missing")


def test_file_with_stray_quotes_is_rejected_without_merging_lines(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "MAX_RECORD_BYTES", 200)
    valid_records = [encode_record({"case_id": n}) for n in range(30)]
    deliver(tmp_path, "never closed", [valid_records[0], b'"stray', *valid_records])
    deliver(
        tmp_path,
        "closed far on",
        [b'a\t"stray', *valid_records, b'stray"' + encode_record({})],
    )
    deliver(
        tmp_path,
        "two strays",
        [b'"' + valid_records[0], valid_records[1], b'"' + valid_records[2]],
    )
    assert staging.load_staging(store, Inbox(spark, tmp_path)).isEmpty()
    invalid_lines = {
        "never closed": [2],
        "closed far on": [1, 32],
        "two strays": [1, 3],
    }
    expected = [
        (batch_id, line_no, "quote")
        for batch_id in invalid_lines
        for line_no in invalid_lines[batch_id]
    ]
    assert_same_rows(
        store.read("quarantine").select("batch_id", "record_no", "reason"), expected
    )


def test_oversized_record_fails_job_and_leaves_file_pending(
    spark, store, tmp_path, monkeypatch
):
    address = "a\tb\n" * 1000
    deliver(tmp_path, "long", [encode_record({"addr1": address})])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="line 1 is too long"
    ):
        patch.setattr(deliveries, "MAX_RECORD_BYTES", 200)
        staging.load_staging(store, Inbox(spark, tmp_path))
    assert sorted_column_values(
        staging.load_staging(store, Inbox(spark, tmp_path)), "addr1"
    ) == [address]


def test_pending_deliveries_are_ordered_by_receipt_time_then_batch_id(spark, tmp_path):
    for batch_id, time in [
        ("1", "08:00:00.000002"),
        ("3", "08:00:00.000001"),
        ("2", "08:00:00.000001"),
    ]:
        deliver(tmp_path, batch_id, [], received_at=f"2026-01-06T{time}")
    inbox = Inbox(spark, tmp_path)
    assert [manifest.batch_id for manifest in inbox.announced().waiting] == [
        "2",
        "3",
        "1",
    ]
    deliver(tmp_path, "4", [], vendor=None)
    pending, rejected = inbox.announced(finished=["3", "4"])
    assert ([manifest.batch_id for manifest in pending], rejected) == (
        ["2", "1"],
        [("4.json", "incomplete")],
    )


def test_staging_keeps_latest_accepted_delivery_per_vendor(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path)
    assert staging.load_staging(store, inbox).isEmpty()
    for batch_id, vendor in [("1", "A"), ("2", "a"), ("3", "B")]:
        deliver(
            tmp_path, batch_id, [encode_record({"case_id": f"old {vendor}"})], vendor
        )
    staging.load_staging(store, inbox)
    deliver(tmp_path, "4", [encode_record({"case_id": "new A"})] * 2, "A")
    deliver(tmp_path, "5", [encode_record({"case_id": "good"}), b"bad"], "a")
    deliver(tmp_path, "6", [], "B")
    deliver(tmp_path, "7", None, "A")
    deliver(tmp_path, "8", [], "A", header=HEADER + b"\tCASE-ID")
    for _ in range(2):
        staging.load_staging(store, inbox)
        assert sorted_column_values(staging.read_staging(store)) == [
            "new A",
            "new A",
            "old a",
        ]
    log_df = (
        store.read("staging_log")
        .filter("batch_id > '3'")
        .select("batch_id", "stg_status", "stg_count", "problem")
    )
    rejected = [
        ("5", "malformed_records"),
        ("7", "no_header"),
        ("8", "colliding_names"),
    ]
    expected = [
        ("4", "SUCCESS", 2, None),
        ("6", "SUCCESS", 0, None),
        *[(b, "FAILED", 0, err) for b, err in rejected],
    ]
    assert_same_rows(log_df, expected)
