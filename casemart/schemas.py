"""Explicit schemas for the input tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(14, 2)
PERCENT = DecimalType(9, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per case version. FPL is income as a percentage of the federal poverty level; an NPI identifies a prescriber.
CASE_EXTRACT = schema(
    case_id=TEXT,
    patient_id=TEXT,
    vendor_id=TEXT,
    is_latest=BOOLEAN,
    qc_passed=TEXT,
    drug=TEXT,
    external_source=TEXT,
    case_sub_status=TEXT,
    file_receipt_date_time=TIMESTAMP_NTZ,
    case_determination_date=DATE,
    last_ship_date=DATE,
    eligibility_start_date=DATE,
    eligibility_end_date=DATE,
    dob=DATE,
    fname=TEXT,
    lname=TEXT,
    email_addr=TEXT,
    phone_preferred=TEXT,
    phone_alternate=TEXT,
    addr1=TEXT,
    addr_zip=TEXT,
    addr_state=TEXT,
    patient_fpl_reported=PERCENT,
    patient_fpl_validated=PERCENT,
    patient_income_reported=MONEY,
    patient_income_validated=MONEY,
    patient_household_size_reported=INT,
    patient_household_size_validated=INT,
    patient_net_worth_reported=MONEY,
    overnetworth=BOOLEAN,
    lis_received=BOOLEAN,
    md_npi=TEXT,
    md_address_1=TEXT,
    md_zip=TEXT,
    md_state=TEXT,
    office_contact_first_name=TEXT,
    office_contact_last_name=TEXT,
    rx_facility_to_address=TEXT,
    primary_medical_insurance_payer_or_insurer=TEXT,
    medical_insurance_primary_status=TEXT,
    primary_medical_insurance_start_date=DATE,
    primary_medical_insurance_end_date=DATE,
    insurance_used_for_determination=BOOLEAN,
)

FORECASTS = schema(
    month=TEXT,
    drug=TEXT,
    vendor=TEXT,
    published_quarter=TEXT,
    forecasted_application=LONG,
    forecasted_enrollment=LONG,
)

# The columns of a vendor's extract file.
STAGING = schema(
    case_id=TEXT,
    patient_id=TEXT,
    vendor_id=TEXT,
    drug=TEXT,
    case_sub_status=TEXT,
    file_receipt_date_time=TIMESTAMP_NTZ,
    eligibility_start_date=DATE,
    eligibility_end_date=DATE,
    dob=DATE,
    fname=TEXT,
    lname=TEXT,
    addr1=TEXT,
    md_npi=TEXT,
    patient_income_reported=MONEY,
    patient_household_size_reported=INT,
    patient_household_size_validated=INT,
)

# A load is one full extract from one vendor.
LOAD = schema(vendor=TEXT, load_date=DATE, batch_id=TEXT)
STAGED_CASES = schema(LOAD, STAGING)
CASE_FACT = schema(STAGING, external_source=TEXT, qc_passed=TEXT)
CASE_HISTORY = schema(CASE_FACT, archived_batch_id=TEXT)

# A manifest holds a delivered file's metadata; a delivery adds the file's header line.
MANIFEST = schema(
    batch_id=TEXT,
    vendor=TEXT,
    file_name=TEXT,
    received_at=TIMESTAMP_NTZ,
    file_encoding=TEXT,
)
DELIVERIES = schema(MANIFEST, header_bytes=BYTES)
DELIVERY_RECORDS = schema(batch_id=TEXT, record_no=LONG, record_bytes=BYTES)

# Durations are in seconds.
VENDOR_CALLS = schema(
    id=LONG,
    vendor=TEXT,
    call_date=DATE,
    outbound_calls=LONG,
    inbound_calls=LONG,
    asa_time=DOUBLE,
    abandonment_rate_pct=DOUBLE,
    avg_handle_talk_time=DOUBLE,
    max_hold_time=DOUBLE,
    load_time=TIMESTAMP_NTZ,
)

RULE_CONFIG = schema(rule_id=TEXT, config_name=TEXT, points=INT, threshold=MONEY)
FLAGS = schema(
    case_id=TEXT, rule_id=TEXT, points=INT, evidence=TEXT, scored_at=TIMESTAMP
)
OUTCOMES = schema(case_id=TEXT, confirmed=BOOLEAN, decided_on=DATE)
ZIP_STATES = schema(zip=TEXT, state=TEXT)

INPUT_TABLES = {
    "case_extract": CASE_EXTRACT,
    "forecasts": FORECASTS,
    "deliveries": DELIVERIES,
    "delivery_records": DELIVERY_RECORDS,
    "staged_cases": STAGED_CASES,
    "case_fact": CASE_FACT,
    "case_history": CASE_HISTORY,
    "vendor_calls": VENDOR_CALLS,
    "rule_config": RULE_CONFIG,
    "past_flags": FLAGS,
    "outcomes": OUTCOMES,
    "zip_states": ZIP_STATES,
}
