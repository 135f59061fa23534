"""Generate small input tables from a few edge-case values, so nulls, ties, duplicates and hot keys occur together.

All names, addresses, phone numbers and email addresses are synthetic.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from casemart.operators.rules import DEFAULT_POINTS
from casemart.schemas import CASE_EXTRACT, FORECASTS, INPUT_TABLES, STAGING
from tests.vendor_files import HEADER, encode_record

SURNAMES = [
    "Smith",
    " smyth ",
    "SMITHE",
    "Schmidt",
    "Weiß",
    "Weiss",
    "Müller",
    "Muller",
    "Éloi",
    "O'Hara",
    "",
    " ",
]
STREETS = [
    "Main St",
    "MAIN ST.",
    "Main Street",
    "Mäin St",
    "County Jail",
    "Prison Rd\tRear",
    "Long Meadow Lane",
]
QUARTERS = ["2025Q4", "2026q2"]
ADDRESSES = [f"{number} {street}" for number in (1, 12, 120) for street in STREETS] + [
    "-",
    "",
    "?",
]
PHONES = [
    "777-777-7777",
    "77777777777",
    "123-456-7890",
    "1098765432",
    "n/a",
    "",
    "(555) 010-0001",
    "5550100001",
]
DAYS = [
    date(2025, 12, 30) + timedelta(days)
    for days in (0, 1, 2, 3, 4, 33, 34, 70, 200, 366, 367)
]
FPLS = [
    Decimal(value)
    for value in "250 260 349.99 350 389.99 390 395 400 400 400.01 410.01 450 450.01".split()
]
AMOUNTS = [Decimal(value) for value in "100 125 125.01 250000 250000.01".split()]
VENDORS = ["A", "a", " A", "", "B"]
EVIDENCE = [
    '{"fpl_reported": 100.1, "fpl_validated": 150.1}',
    '{"fpl_reported": 100, "fpl_validated": 150.01}',
    '{"fpl_validated": 3e2, "fpl_reported": 1}',
    '{"fpl_reported": "1", "fpl_validated": "900"}',
    '{"fpl_reported": null}',
    "{broken",
    "",
]

VALUES = {
    "case_id": [f"C{n}" for n in range(150)] + ["C0"] * 70 + [""],
    "patient_id": [f"P{n}" for n in range(120)] + ["P7"] * 50 + ["", "é"],
    "drug": ["X", " X ", "x", "\t", "", "unknown"],
    "external_source": VENDORS,
    "case_sub_status": ["Approved"] * 5
    + ["Case Created in Error", "case created in error"],
    "dob": [date(1900, 1, 1)] * 20
    + [date(1980, 1, 1) + timedelta(days) for days in range(40)],
    "fname": ["Ann", "Anne", "Smith", "Jo Ann", "-"],
    "lname": SURNAMES,
    "email_addr": [
        "a@example.org",
        " A@example.org ",
        " ",
        *[f"p{n}@example.org" for n in range(300)],
    ],
    "phone_preferred": PHONES * 8 + [f"555-01{n:05d}" for n in range(300)],
    "phone_alternate": PHONES,
    "addr_zip": ["00001", "00002", "00001-1", ""],
    "addr_state": ["AA", "aa", "BB", "CC", "DD", "EE", ""],
    "md_npi": [str(n) for n in range(30)] + ["1"] * 15,
    "md_state": ["AA", "BB"],
    "office_contact_first_name": ["Al", " al", ""],
    "office_contact_last_name": SURNAMES,
    "medical_insurance_primary_status": ["Active", "ACTIVE", "active"],
    "qc_passed": ["Y", "N"],
    **dict.fromkeys(["addr1", "md_address_1", "rx_facility_to_address"], ADDRESSES),
}
VALUES_BY_TYPE = {
    "string": ["text", ""],
    "boolean": [True, True, False],
    "int": [1, 2],
    "bigint": [0, 3, 7],
    "double": [0.5, 12.25],
    "date": DAYS,
    "timestamp_ntz": [
        datetime(day.year, day.month, day.day, hour, 59)
        for day in DAYS
        for hour in (0, 23)
    ],
    "decimal(9,2)": FPLS,
    "decimal(14,2)": AMOUNTS,
}


def generate_messy_tables(seed):
    """Return a mapping from each input table name to its generated rows, as dicts."""
    rng = random.Random(seed)

    def sample_nullable(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def make_row(schema, **overrides):
        random_fields = [field for field in schema if field.name not in overrides]
        return {
            f.name: sample_nullable(
                VALUES.get(f.name) or VALUES_BY_TYPE[f.dataType.simpleString()]
            )
            for f in random_fields
        } | overrides

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    # Use few versions per case so that loads resend, update, delete and reinsert the same rows.
    versions = [
        make_row(STAGING, case_id=sample_nullable([f"S{n}" for n in range(40)]))
        for _ in range(60)
    ]
    loads = [
        (vendor, load_date, batch_id)
        for vendor in VENDORS[:4]
        for load_date in DAYS[:3]
        for batch_id in ("12", "01")
    ]
    staged_rows = [
        {**version, "vendor": vendor, "load_date": load_date, "batch_id": batch_id}
        for vendor, load_date, batch_id in rng.sample(loads, 11)
        for version in rng.sample(versions, rng.choice([1, 30, 50]))
    ]

    def make_fact_row():
        return {
            **rng.choice(versions),
            "external_source": sample_nullable(VENDORS),
            "qc_passed": rng.choice("YN"),
        }

    file_specs = {
        "good": ("A", "UTF-8", b"\xef\xbb\xbf" + HEADER, []),
        "latin": ("a", "ISO-8859-1", HEADER, []),
        "bad": (
            "A",
            "UTF-8",
            HEADER,
            [
                b"\xff",
                b'"open',
                b"",
                encode_record({"dob": "2026-02-30"}),
                encode_record({"dob": ""}),
            ],
        ),
        "collide": ("B", "UTF-8", HEADER + b"\tCASE-ID", []),
        "short": ("B", "UTF-8", b"case_id", []),
        "unknown": ("B", "KLINGON", HEADER, []),
        "broken line": (
            "",
            "UTF-8",
            HEADER,
            [encode_record({"addr1": 'up\n"stairs"\n'})],
        ),
    }
    deliveries, records = [], []
    for batch_id, (vendor, encoding, header, extra_lines) in file_specs.items():
        metadata = {
            "vendor": vendor,
            "file_encoding": encoding,
            "header_bytes": header,
            "file_name": f"{batch_id}.txt",
        }
        deliveries.append(
            {
                "batch_id": batch_id,
                "received_at": datetime(2026, 1, rng.choice([1, 2])),
                **metadata,
            }
        )
        charset = "latin-1" if batch_id == "latin" else "utf-8"
        lines = [
            encode_record(version, charset) for version in rng.choices(versions, k=25)
        ] + extra_lines
        records += [
            {"batch_id": batch_id, "record_no": 3 * n + 1, "record_bytes": line}
            for n, line in enumerate(lines)
        ]
    records.append({"batch_id": "unlisted", "record_no": 1, "record_bytes": b"x"})

    rule_ids = [*DEFAULT_POINTS, "R-120", "R-120", "R-120", "r-120", "X"]
    thresholds = {
        "R-121": ["400", "450"],
        "R-122": ["125"],
        "R-120": ["50.01"],
        "R-100": ["0", "1.5", "3"],
    }
    months = [
        "2026-01",
        "2026-02",
        "2025-12",
        "2026-13",
        "2026-1",
        "2026-01\n",
        "Jan-26",
        "",
    ]
    return {
        "case_extract": add_duplicates([make_row(CASE_EXTRACT) for _ in range(500)]),
        "forecasts": add_duplicates(
            [
                make_row(
                    FORECASTS,
                    month=sample_nullable(months),
                    vendor=sample_nullable(VENDORS),
                    published_quarter=sample_nullable(QUARTERS),
                )
                for _ in range(120)
            ]
        ),
        "deliveries": deliveries,
        "delivery_records": records,
        "staged_cases": add_duplicates(staged_rows),
        "case_fact": add_duplicates([make_fact_row() for _ in range(80)]),
        "case_history": [
            {**make_fact_row(), "archived_batch_id": "00"} for _ in range(8)
        ],
        "vendor_calls": [
            make_row(
                INPUT_TABLES["vendor_calls"],
                id=n,
                vendor=sample_nullable(VENDORS),
                load_time=datetime(2027, 1, 1 + n % 2),
            )
            for n in range(200)
        ],
        "rule_config": [
            {
                "rule_id": rule_id,
                "config_name": config_name,
                "points": sample_nullable([-5, 10, 15, 25]),
                "threshold": sample_nullable(
                    [
                        Decimal(value)
                        for value in thresholds.get(rule_id, ["2", "3.5", "6"])
                    ]
                ),
            }
            for config_name in ("v1", "trial")
            for rule_id in rng.sample(list(DEFAULT_POINTS), 18)
        ],
        "past_flags": add_duplicates(
            [
                {
                    "case_id": sample_nullable(VALUES["case_id"]),
                    "rule_id": rng.choice(rule_ids),
                    "points": rng.choice([0, 1, 10, 19, 20]),
                    "evidence": sample_nullable(EVIDENCE),
                    "scored_at": datetime(2026, 1, 1, tzinfo=timezone.utc),
                }
                for _ in range(500)
            ]
        ),
        "outcomes": [
            make_row(INPUT_TABLES["outcomes"], case_id=f"C{rng.randrange(200)}")
            for _ in range(200)
        ],
        "zip_states": [
            {"zip": zip_code, "state": state}
            for zip_code, state in [
                ("00001", "AA"),
                ("00001", "AA"),
                ("00001", "BB"),
                ("00002", None),
                ("", "CC"),
            ]
        ],
    }


def write_table(path, table_name, rows):
    """Write row dicts to a single Parquet file using the schema of the given input table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name])), path
    )


def write_tables(output_dir, tables):
    for table_name, rows in tables.items():
        write_table(f"{output_dir}/{table_name}.parquet", table_name, rows)
    return str(output_dir)
