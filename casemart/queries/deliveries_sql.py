"""DuckDB reference SQL for ``deliveries``. Assumes UTF-8 or ISO-8859-1 files where quotes enclose whole fields."""

from casemart.schemas import STAGING

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPES = {
    "string": ("VARCHAR", "(?s).*"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp_ntz": ("TIMESTAMP", _DATE_PATTERN + r" ([01]\d|2[0-3]):\d\d:\d\d"),
    "int": ("INTEGER", r"[+-]?\d+"),
    "decimal(14,2)": ("DECIMAL(14,2)", r"[+-]?(\d+\.?\d*|\.\d+)"),
}


def _decode_sql(bytes_col: str) -> str:
    latin1_sql = f"array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex({bytes_col}), '..')], '')"
    return f"CASE file_encoding WHEN 'UTF-8' THEN try(decode({bytes_col})) WHEN 'ISO-8859-1' THEN {latin1_sql} END"


def _field_text_sql(name: str) -> str:
    return f"texts[list_position(names, '{name}')]"


def _cast_field_sql(name: str) -> str:
    sql_type, pattern = _TYPES[STAGING[name].dataType.simpleString()]
    return f"if(regexp_full_match({_field_text_sql(name)}, '{pattern}'), try_cast({_field_text_sql(name)} AS {sql_type}), NULL) AS {name}"


def _invalid_field_position_sql(name: str) -> str:
    return f"if({name} IS NULL AND {_field_text_sql(name)} IS NOT NULL, list_position(names, '{name}'), NULL)"


# Shared CTEs: `headers`, `lines`, `parsed`, and `verdicts` (one row per delivery, with its status and counts).
PARSING_CTES = f"""
    headers AS (
        SELECT *, [trim(regexp_replace(name, '[^a-z0-9]+', '_', 'g'), '_')
            FOR name IN string_split(lower({_decode_sql("header_bytes")}), chr(9))] AS names,
            ifnull(list_sort(names) = {sorted(STAGING.names)}, false) AS sound
        FROM deliveries),
    lines AS (SELECT *, {_decode_sql("record_bytes")} AS line FROM headers JOIN delivery_records USING (batch_id)),
    split AS (
        SELECT *, [if(field LIKE '"%', replace(field[2:-2], '""', '"'), nullif(field, ''))
            FOR field IN regexp_extract_all(line || chr(9), '((?:"[^"]*")+|[^\\t]*)\\t', 1)] AS texts
        FROM lines WHERE sound),
    typed AS (SELECT *, {", ".join(map(_cast_field_sql, STAGING.names))} FROM split),
    parsed AS (
        SELECT *, least({", ".join(map(_invalid_field_position_sql, STAGING.names))}) AS bad_place,
            CASE WHEN line IS NULL THEN 'encoding'
                WHEN len(string_split(line, '"')) % 2 = 0 THEN 'quote'
                WHEN len(texts) <> len(names) THEN 'field_count'
                WHEN bad_place IS NOT NULL THEN 'value' END AS reason
        FROM typed),
    verdicts AS (
        SELECT batch_id, vendor, file_name, received_at,
            sound AND batch_id NOT IN (SELECT batch_id FROM parsed WHERE reason IS NOT NULL) AS accepted,
            (SELECT ifnull(sum(1 + len([b FOR b IN regexp_extract_all(hex(record_bytes), '..') IF b = '0A'])), 0)
                FROM delivery_records r WHERE r.batch_id = h.batch_id)::BIGINT AS src_count,
            (SELECT count(*) FROM delivery_records r WHERE r.batch_id = h.batch_id) AS records
        FROM headers h)"""

STANDARDIZE_EXTRACT = f"""
    WITH {PARSING_CTES}
    SELECT batch_id, record_no, line FROM (
        SELECT batch_id, names, NULL::BIGINT AS record_no, array_to_string(names, chr(9)) AS line FROM headers
        UNION ALL SELECT batch_id, names, record_no, line FROM lines)
    WHERE names IS NULL OR list_unique(names) = len(names)"""

SOURCE_RECORD_COUNT = (
    f"WITH {PARSING_CTES} SELECT batch_id, vendor, file_name, src_count FROM verdicts"
)

MALFORMED_RECORDS = f"""
    WITH {PARSING_CTES}
    SELECT batch_id, record_no, reason, if(reason = 'value', names[bad_place], NULL) AS bad_column
    FROM parsed WHERE reason IS NOT NULL"""

LOAD_STAGING = f"""
    WITH {PARSING_CTES}
    SELECT batch_id, vendor, {", ".join(STAGING.names)} FROM parsed
    WHERE batch_id IN (
        SELECT last(batch_id ORDER BY received_at, batch_id) FROM verdicts WHERE accepted GROUP BY vendor)"""

RECONCILE_COUNTS = f"""
    WITH {PARSING_CTES}
    SELECT batch_id, vendor, src_count, if(accepted, records, 0) AS stg_count, src_count = stg_count AS matches
    FROM verdicts"""
