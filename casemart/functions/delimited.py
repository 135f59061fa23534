"""Decode and split the records of a tab-separated vendor file.

Spark's CSV reader is unsuitable for these files: it cannot split a file with multiline fields, it silently replaces
undecodable bytes, and it does not report why a record is malformed. The functions here take column
names and build SQL expressions that address all three limitations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Accepted string format for each type. Spark's own casts are more lenient: they accept padding and partial dates.
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = "[+-]?[0-9]+"
_PLAIN_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
_TYPE_PATTERNS = {
    DateType: _DATE,
    TimestampNTZType: _DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
    IntegerType: _INTEGER,
    LongType: _INTEGER,
    DecimalType: _PLAIN_DECIMAL,
    DoubleType: _PLAIN_DECIMAL,
    BooleanType: "(?i)(t|true|y|yes|1|f|false|n|no|0)",
}

_CHARSETS = {
    "UTF-8": ["UTF8"],
    "ISO-8859-1": ["ISO88591", "LATIN1"],
    "US-ASCII": ["USASCII", "ASCII"],
    "Windows-1252": ["WINDOWS1252", "CP1252"],
}

# Windows-1252 is ISO-8859-1 with printable characters in place of most of the control codes 0x80 to 0x9F.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") for code in range(0x80, 0xA0)
}


def charset(encoding: str) -> Column:
    """Return an encoding's canonical name, ignoring case and separators, or null if it is unknown."""
    map_entries = ", ".join(
        f"'{alias}', '{name}'"
        for name, aliases in _CHARSETS.items()
        for alias in aliases
    )
    return F.expr(
        f"try_element_at(map({map_entries}), upper(translate({encoding}, '-_ ', '')))"
    )


def decode(raw: str, charset: str) -> Column:
    """Decode the binary column ``raw``. Return null if ``charset`` is null or the bytes are invalid in it."""
    latin1_text = f"decode({raw}, 'ISO-8859-1')"
    assigned = "".join(code for code, character in _WINDOWS_1252.items() if character)
    unassigned = "".join(
        code for code, character in _WINDOWS_1252.items() if not character
    )
    cp1252_text = (
        f"translate({latin1_text}, '{assigned}', '{''.join(_WINDOWS_1252.values())}')"
    )
    return F.expr(rf"""CASE {charset}
        WHEN 'UTF-8' THEN try_validate_utf8(cast({raw} AS string))
        WHEN 'ISO-8859-1' THEN {latin1_text}
        WHEN 'US-ASCII' THEN if({latin1_text} RLIKE r'\P{{ASCII}}', NULL, {latin1_text})
        WHEN 'Windows-1252' THEN if({latin1_text} RLIKE '[{unassigned}]', NULL, {cp1252_text})
        END""")


def normalize_header(header: str) -> Column:
    """Split a header line into snake_case names, in order. A byte order mark is stripped like punctuation."""
    snake_case_name = "btrim(regexp_replace(name, '[^a-z0-9]+', '_'), '_')"
    return F.expr(
        rf"transform(split(lower({header}), '\t', -1), name -> {snake_case_name})"
    )


def count_byte(raw: str, character: str) -> Column:
    """Count the occurrences of an ASCII ``character`` in a binary column, regardless of its encoding."""
    text = f"decode({raw}, 'ISO-8859-1')"
    return F.expr(
        f"octet_length({text}) - octet_length(replace({text}, chr({ord(character)})))"
    )


def has_open_quote(raw: str) -> Column:
    """Check whether a binary value ends inside double quotes. Escaped (doubled) quotes do not affect the result."""
    return F.expr(f"contains({raw}, binary('\"'))") & (count_byte(raw, '"') % 2 == 1)


def ends_quoted_field(raw: str) -> Column:
    """Check whether a binary value that starts inside double quotes closes them at a field boundary."""
    return F.expr(
        rf"""decode({raw}, 'ISO-8859-1') RLIKE r'\A(?:[^"]++|"{{2}})*+"(?:\t|\r?\z)'"""
    )


def count_unquoted_tabs(raw: str, starts_in_quotes: str) -> Column:
    """Count the tabs outside double quotes in a binary value, given whether it starts inside quotes."""
    text = f"""if({starts_in_quotes}, '"', '') || decode({raw}, 'ISO-8859-1')"""
    return F.expr(rf"""length(regexp_replace({text}, r'"[^"]*+"?|[^"\t]++', ''))""")


def split_fields(line: str) -> Column:
    """Split a record into fields, preserving their quotes. Tabs inside double quotes are not delimiters."""
    return F.expr(rf"""CASE WHEN contains({line}, '"')
        THEN regexp_extract_all({line} || '\t', r'\G((?:[^\t"]++|"[^"]*+")*+)\t', 1)
        ELSE split({line}, '\t', -1) END""")


def has_bare_line_feed(line: str) -> Column:
    """Check whether a record contains an unquoted line feed, which would split it into two records in a file."""
    return F.expr(
        rf"""contains({line}, '\n') AND {line} RLIKE r'\A(?:[^"\n]++|"[^"]*+")*+\n'"""
    )


def extract_fields(fields: str, indices: str) -> Column:
    """Extract and unquote the ``fields`` at the given zero-based ``indices``.

    An empty or missing field becomes null, and a quoted empty field an empty string. Doubled quotes are unescaped.
    """
    unquoted = """CASE WHEN contains(field, '"')
        THEN replace(regexp_replace(field, '"((?:[^"]++|"{2})*+)"', '$1'), repeat('"', 2), '"')
        WHEN field <> '' THEN field END"""
    # Loop over the array: one expression per column would make the generated method too long for the JIT.
    return F.expr(
        f"transform(transform({indices}, place -> get({fields}, place)), field -> {unquoted})"
    )


def parse_value(text: str, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null if it is not a valid value in that type's accepted format."""
    if isinstance(data_type, StringType):
        return F.expr(text)
    if type(data_type) not in _TYPE_PATTERNS:
        raise TypeError(
            f"vendor files cannot hold values of type {data_type.simpleString()}"
        )
    well_formed = rf"{text} RLIKE r'\A{_TYPE_PATTERNS[type(data_type)]}\z'"
    return F.expr(
        f"CASE WHEN {well_formed} THEN try_cast({text} AS {data_type.simpleString()}) END"
    )
