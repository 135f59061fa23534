"""Detectors for shared, institutional or fabricated home addresses, phone numbers and emails."""

import math
import operator
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.functions.literals import matching_labels
from casemart.functions.normalize import (
    is_placeholder_address,
    is_placeholder_email,
    is_placeholder_phone,
    normalize_address,
    normalize_email,
    normalize_phone,
)
from casemart.operators.detectors.base import (
    GroupDetector,
    Identifier,
    RowDetector,
    Threshold,
    explode_identifiers,
)

# Keywords that identify an address as a correctional facility.
FACILITY_KEYWORDS = ("JAIL", "PRISON", "CORRECTIONAL")

# Minimum distinct patients per email address, and surnames per phone number, for it to count as shared.
SHARED_EMAIL_PATIENTS = 3
SHARED_PHONE_SURNAMES = 2

_RING_MEASURES = ("distinct_surnames", "distinct_patients", "cases")


def home_address(keep_blank: bool = False) -> Identifier:
    """Return an identifier keyed on normalized address and ZIP. A null ZIP is treated as a separate value."""
    address = normalize_address("addr1")
    keys = {"addr_norm": address, "addr_zip": F.col("addr_zip")}
    return Identifier(
        "home_address", keys, F.isnotnull("addr1") if keep_blank else address != ""
    )


def phone() -> Identifier:
    """Return an identifier keyed on the preferred phone's digits, excluding values with no digits."""
    digits = normalize_phone("phone_preferred")
    return Identifier("phone", {"phone_norm": digits}, digits != "")


def email() -> Identifier:
    """Return an identifier keyed on the normalized email address, excluding blanks."""
    address = normalize_email("email_addr")
    return Identifier("email", {"email_norm": address}, address != "")


def genuine(contact: Identifier) -> Identifier:
    """Exclude placeholders from a home address, phone or email identifier, since unrelated patients share them."""
    predicates = {
        "home_address": is_placeholder_address,
        "phone": is_placeholder_phone,
        "email": is_placeholder_email,
    }
    value, *_ = contact.keys.values()
    return replace(contact, present=contact.present & ~predicates[contact.name](value))


def address_clusters(more_than: Threshold = 5) -> GroupDetector:
    """Detect home addresses whose case count exceeds ``more_than``."""
    return GroupDetector(
        "address_clusters", home_address(), ["cases"], math.floor(more_than) + 1
    )


def phone_clusters(more_than: Threshold = 5) -> GroupDetector:
    """Detect phone numbers whose case count exceeds ``more_than``."""
    return GroupDetector(
        "phone_clusters", phone(), ["cases"], math.floor(more_than) + 1
    )


def shared_emails(min_patients: Threshold = SHARED_EMAIL_PATIENTS) -> GroupDetector:
    """Detect email addresses shared by at least ``min_patients`` patients, a sign of synthetic identities."""
    return GroupDetector(
        "shared_emails", email(), ["distinct_patients", "cases"], min_patients
    )


def shared_phones(min_surnames: Threshold = SHARED_PHONE_SURNAMES) -> GroupDetector:
    """Detect phone numbers used under different surnames."""
    return GroupDetector("shared_phones", phone(), _RING_MEASURES, min_surnames)


def address_rings(min_surnames: Threshold = 4) -> GroupDetector:
    """Detect addresses with many distinct surnames. Unlike a case count, this avoids flagging large families."""
    identifier = home_address(keep_blank=True)
    return GroupDetector(
        "address_rings", identifier, _RING_MEASURES, min_surnames, largest_first=True
    )


def phone_rings(min_surnames: Threshold = 4) -> GroupDetector:
    """Detect phone numbers with at least ``min_surnames`` distinct surnames."""
    return GroupDetector("phone_rings", phone(), _RING_MEASURES, min_surnames)


def email_rings(min_surnames: Threshold = 4) -> GroupDetector:
    """Detect email addresses with at least ``min_surnames`` distinct surnames."""
    return GroupDetector("email_rings", email(), _RING_MEASURES, min_surnames)


def contact_rings(active: DataFrame, min_surnames: Threshold = 4) -> DataFrame:
    """Return phone and email rings in a single DataFrame, keyed by ``kind`` and ``identifier``."""
    contacts = explode_identifiers(
        active, [phone(), email()], "case_id", "patient_id", "lname"
    )
    identifier = Identifier(
        "contact",
        {"kind": F.col("identifier"), "identifier": F.col("key")},
        F.lit(True),
    )
    return GroupDetector("contact_rings", identifier, _RING_MEASURES, min_surnames)(
        contacts
    )


def facility_keyword_match(keywords: Iterable[str] = FACILITY_KEYWORDS) -> RowDetector:
    """Detect home addresses that contain any of the ``keywords`` (case-insensitive)."""
    conditions = {
        word: F.upper("addr1").contains(word)
        for word in sorted({keyword.upper() for keyword in keywords})
    }
    matched_keywords = matching_labels(conditions)
    return RowDetector(
        "facility_keyword_match",
        reduce(operator.or_, conditions.values(), F.lit(False)),
        columns=["case_id", "patient_id", "addr1", matched_keywords.alias("keywords")],
        evidence={"address": "addr1", "keywords": matched_keywords},
    )


def degenerate_phones() -> RowDetector:
    """Detect preferred phone numbers that are placeholders or have the same digits as the alternate number."""
    digits = normalize_phone("phone_preferred")
    return RowDetector(
        "degenerate_phones",
        is_placeholder_phone(digits) | (digits == normalize_phone("phone_alternate")),
        columns=["case_id", "phone_preferred", "phone_alternate"],
        evidence={"phone": "phone_preferred", "alternate": "phone_alternate"},
    )


def sequential_phones() -> RowDetector:
    """Detect phone numbers made of ten consecutive ascending or descending digits, wrapping between 9 and 0."""
    sequences = [
        "".join(str((start + step * i) % 10) for i in range(10))
        for start in range(10)
        for step in (1, -1)
    ]
    return RowDetector(
        "sequential_phones",
        normalize_phone("phone_preferred").isin(sequences),
        columns=["case_id", "patient_id", "phone_preferred"],
        evidence={"phone": "phone_preferred"},
    )
