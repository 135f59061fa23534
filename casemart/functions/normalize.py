"""Normalizers that strip formatting noise from labels and identifiers before they are compared.

Trimming removes spaces only: tabs and non-breaking spaces are preserved. Nulls propagate, except in ``clean_label``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL templates with `{0}` as the input, so that the DataFrame and SQL interfaces share one definition.
DEFINITIONS = {
    "clean_label": "CASE WHEN trim({0}) <> '' THEN trim({0}) ELSE 'unknown' END",
    "normalize_address": "regexp_replace(upper({0}), '[^A-Z0-9]+', '')",
    "normalize_phone": "regexp_replace({0}, '[^0-9]+', '')",
    "normalize_email": "lower(trim({0}))",
    "normalize_name": "upper(trim({0}))",
}

# Normalized placeholder values that clerks enter when an address is missing.
PLACEHOLDER_ADDRESSES = (
    "",
    "NA",
    "NONE",
    "NULL",
    "TBD",
    "UNK",
    "UNKNOWN",
    "HOMELESS",
    "NOTAVAILABLE",
)


def clean_label(column: str) -> Column:
    """Trim a drug or vendor label, preserving case. Return ``unknown`` if it is null or blank."""
    return _apply_definition("clean_label", column)


def normalize_address(column: str) -> Column:
    """Uppercase an address and keep only A-Z and 0-9. Abbreviations are not expanded."""
    return _apply_definition("normalize_address", column)


def normalize_phone(column: str) -> Column:
    """Keep only the digits of a phone number, including any country code and extension."""
    return _apply_definition("normalize_phone", column)


def normalize_email(column: str) -> Column:
    """Trim and lowercase an email address."""
    return _apply_definition("normalize_email", column)


def normalize_name(column: str) -> Column:
    """Trim and uppercase a name, preserving accents."""
    return _apply_definition("normalize_name", column)


def is_placeholder_phone(digits: Column) -> Column:
    """Check whether a normalized phone number consists of exactly ten identical digits."""
    return digits.isin([str(digit) * 10 for digit in range(10)])


def is_placeholder_address(address: Column) -> Column:
    """Check whether a normalized address is blank or a known placeholder."""
    return address.isin(*PLACEHOLDER_ADDRESSES)


def is_placeholder_email(address: Column) -> Column:
    """Check whether a normalized email address lacks an ``@`` with text on both sides."""
    return ~address.like("_%@_%")


def _apply_definition(name: str, column: str) -> Column:
    return F.expr(DEFINITIONS[name].format(f"`{column}`"))
