"""DuckDB SQL equivalents of the ``detectors`` queries. They use all-pairs comparisons, so only suit small tables."""

from casemart.functions.normalize import PLACEHOLDER_ADDRESSES


def _upper_sql(column: str) -> str:
    return f"upper(replace({column}, 'ß', 'SS'))"


def _normalize_name_sql(column: str) -> str:
    return _upper_sql(f"trim({column}, ' ')")


def _keep_characters_sql(characters: str, text: str) -> str:
    return f"regexp_replace({text}, '[^{characters}]', '', 'g')"


def _soundex_sql(name: str) -> str:
    letters = f"regexp_replace({name}[1] || translate({name}[2:], 'HW', ''), '[^A-Z]', 'A', 'g')"
    codes = f"translate({letters}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202')"
    runs = f"regexp_extract_all({codes}, '0+|1+|2+|3+|4+|5+|6+')"
    digits = f"array_to_string([run[1] FOR run IN {runs}[2:] IF run[1] <> '0'], '')"
    return f"if({name}[1] BETWEEN 'A' AND 'Z', ({name}[1] || {digits} || '000')[:4], {name})"


def _normalize_text_sql(text: str) -> str:
    return rf"lower(array_to_string(regexp_extract_all({text}, '[\p{{L}}\p{{Nd}}]+'), ' '))"


_TRIGRAMS = """list_distinct(flatten([
    [('  ' || word || ' ')[i:i + 2] FOR i IN range(1, length(word) + 2)] FOR word IN string_split(form, ' ')]))"""


def _similar_pairs_sql(table: str, threshold: float) -> str:
    """Build a subquery of trigram-similar pairs in ``table`` (block, form), in both directions and with self-pairs."""
    return f"""(
        WITH sets AS (SELECT DISTINCT block, form, {_TRIGRAMS} AS grams FROM {table} WHERE form <> ''),
        grams AS (SELECT block, form, len(grams) AS size, unnest(grams) AS gram FROM sets)
        SELECT block, x.form, y.form AS matched_form, count(*) / (x.size + y.size - count(*)) AS similarity
        FROM grams x JOIN grams y USING (block, gram)
        GROUP BY block, x.form, y.form, x.size, y.size HAVING similarity >= {threshold})"""


def _connected_components_sql(edges: str) -> str:
    """Build a subquery that maps each patient to the lowest patient ID in its connected component.

    ``edges`` must return each edge (a, b) in both directions.
    """
    return f"""(
        WITH RECURSIVE links AS MATERIALIZED ({edges}),
        reach AS (SELECT a, a AS root FROM links UNION SELECT b, root FROM reach JOIN links USING (a) WHERE root < b)
        SELECT a AS patient_id, min(root) AS root FROM reach GROUP BY a)"""


ACTIVE_CASES = "FROM case_extract WHERE is_latest IS NOT FALSE"

# Active rows with normalized identifiers and short aliases for the date columns.
ACTIVE = f"""(
    SELECT *, {_keep_characters_sql("A-Z0-9", _upper_sql("addr1"))} AS addr_norm,
        {_keep_characters_sql("A-Z0-9", _upper_sql("md_address_1"))} AS office_norm,
        {_keep_characters_sql("A-Z0-9", _upper_sql("rx_facility_to_address"))} AS ship_norm,
        {_keep_characters_sql("0-9", "phone_preferred")} AS phone_norm, {_keep_characters_sql("0-9", "phone_alternate")} AS alternate_norm,
        lower(trim(email_addr, ' ')) AS email_norm, {_normalize_name_sql("fname")} AS fname_norm, {_normalize_name_sql("lname")} AS lname_norm,
        {_normalize_name_sql("office_contact_first_name")} AS oc_first, {_normalize_name_sql("office_contact_last_name")} AS oc_last,
        CAST(file_receipt_date_time AS DATE) AS received,
        eligibility_start_date AS first_day, eligibility_end_date AS last_day
    {ACTIVE_CASES})"""

_CASE_COUNT = "count(DISTINCT case_id) AS cases"
_PATIENT_COUNTS = f"count(DISTINCT patient_id) AS distinct_patients, {_CASE_COUNT}"
_SURNAME_COUNTS = f"count(DISTINCT lname_norm) AS distinct_surnames, {_PATIENT_COUNTS}"


def _rows(columns: str, condition: str) -> str:
    return f"SELECT {columns} FROM {ACTIVE} WHERE {condition}"


def _group_counts_sql(keys: str, counts: str, where: str, having: str) -> str:
    return f"SELECT {keys}, {counts} FROM {ACTIVE} WHERE {where} GROUP BY {keys} HAVING {having}"


def build_tunable_queries(**overrides: str) -> dict[str, str]:
    """Build the configurable detector queries, replacing defaults with the SQL expressions in ``overrides``."""

    def resolve_param(name: str, default: object) -> str:
        return (
            f"ifnull({overrides[name]}, {default})"
            if name in overrides
            else str(default)
        )

    def contact_rings_sql(kind: str) -> str:
        rings = _group_counts_sql(
            f"{kind}_norm",
            _SURNAME_COUNTS,
            f"{kind}_norm <> ''",
            f"distinct_surnames >= {resolve_param('R110', 4)}",
        )
        return f"SELECT '{kind}' AS kind, * RENAME ({kind}_norm AS identifier) FROM ({rings})"

    financial_columns = [
        f"patient_{measure}_{source}"
        for measure in ("fpl", "income", "household_size")
        for source in ("reported", "validated")
    ]
    cutoff_offset = f"patient_fpl_reported - {resolve_param('R121', 400)}"
    return {
        "address_clusters": _group_counts_sql(
            "addr_norm, addr_zip",
            _CASE_COUNT,
            "addr_norm <> ''",
            f"cases > {resolve_param('B001', 5)}",
        ),
        "phone_clusters": _group_counts_sql(
            "phone_norm",
            _CASE_COUNT,
            "phone_norm <> ''",
            f"cases > {resolve_param('B002', 5)}",
        ),
        "facility_keyword_match": _rows(
            f"""case_id, patient_id, addr1,
            [word FOR word IN {resolve_param("keywords", ["CORRECTIONAL", "JAIL", "PRISON"])} IF contains(upper(addr1), word)]
                AS keywords""",
            "len(keywords) > 0",
        ),
        "shared_emails": _group_counts_sql(
            "email_norm",
            _PATIENT_COUNTS,
            "email_norm <> ''",
            f"distinct_patients >= {resolve_param('email', 3)}",
        ),
        "shared_phones": _group_counts_sql(
            "phone_norm",
            _SURNAME_COUNTS,
            "phone_norm <> ''",
            f"distinct_surnames >= {resolve_param('phone', 2)}",
        ),
        "lookalike_rows": f"""
            WITH named AS MATERIALIZED (SELECT *, {_soundex_sql("lname_norm")} AS sound FROM {ACTIVE})
            SELECT x.case_id, y.case_id AS matched_case_id, dob, x.lname_norm AS lname,
                y.lname_norm AS matched_lname,
                -- levenshtein counts bytes, so both names are first spelt in a one-byte alphabet.
                [levenshtein(translate(x.lname_norm, seen, code), translate(y.lname_norm, seen, code))
                    FOR code IN [array_to_string([chr(i::INT) FOR i IN range(1, 128)], '')]][1]::INT AS lname_dist,
                x.phone_norm = y.phone_norm AS phone_match, x.email_norm = y.email_norm AS email_match,
                x.patient_id AS a, y.patient_id AS b,
                [if(email_match AND contains(x.email_norm[2:-2], '@'), 'email', NULL),
                    if(phone_match AND x.phone_norm NOT IN ('', repeat(x.phone_norm[1], 10)), 'phone', NULL),
                    if(x.addr_norm = y.addr_norm AND x.addr_norm NOT IN {PLACEHOLDER_ADDRESSES}
                        AND x.addr_zip IS NOT DISTINCT FROM y.addr_zip, 'home_address', NULL)] AS kinds
            FROM named x JOIN named y USING (dob, sound),
                LATERAL (SELECT array_to_string(list_distinct(split(x.lname_norm || y.lname_norm, '')), '') AS seen)
            WHERE a < b AND lname_dist <= {resolve_param("R100", 2)}""",
        "address_rings": _group_counts_sql(
            "addr_norm, addr_zip",
            _SURNAME_COUNTS,
            "addr_norm IS NOT NULL",
            f"distinct_surnames >= {resolve_param('R110', 4)}",
        ),
        "contact_rings": f"{contact_rings_sql('phone')} UNION ALL {contact_rings_sql('email')}",
        "income_divergence": _rows(
            f"case_id, patient_id, {', '.join(financial_columns)}",
            f"""CASE patient_fpl_validated > patient_fpl_reported + {resolve_param("R120", 50)} WHEN true THEN true
                WHEN false THEN patient_household_size_validated < patient_household_size_reported
                    OR patient_income_validated > {resolve_param("ratio", 1.25)} * patient_income_reported END""",
        ),
        "fpl_bunching_cases": f"""
            SELECT case_id, patient_id, patient_fpl_reported,
                count(*) FILTER ({cutoff_offset} <= 0) OVER () AS just_below,
                count(*) FILTER ({cutoff_offset} > 0) OVER () AS just_above
            FROM {ACTIVE} WHERE abs({cutoff_offset}) <= 10
            QUALIFY {cutoff_offset} <= 0 AND just_below >= 2 * just_above""",
        "net_worth_conflict": _rows(
            "case_id, patient_id, patient_income_reported, patient_net_worth_reported, overnetworth, lis_received",
            f"""patient_fpl_reported <= {resolve_param("cutoff", 400)}
                AND (overnetworth OR patient_net_worth_reported > {resolve_param("R122", 250000)})""",
        ),
        "prescriber_outliers": f"""
            SELECT *, percent_rank() OVER (ORDER BY cases) AS pctl
            FROM ({_group_counts_sql("md_npi", f"{_CASE_COUNT}, count(DISTINCT patient_id) AS patients", "true", "md_npi NOTNULL")})
            QUALIFY pctl >= 0.99 OR cases >= {resolve_param("R200", 50)}""",
        "office_contact_reuse": _group_counts_sql(
            "oc_first, oc_last",
            f"count(DISTINCT md_npi) AS distinct_prescribers, {_CASE_COUNT}",
            "oc_last IS NOT NULL",
            f"distinct_prescribers >= {resolve_param('R210', 5)}",
        ),
        "prescriber_state_spread": _group_counts_sql(
            "md_npi",
            f"count(DISTINCT addr_state) AS patient_states, {_CASE_COUNT}",
            "md_npi IS NOT NULL",
            f"patient_states >= {resolve_param('R300', 5)}",
        ),
        "ship_to_clusters": _group_counts_sql(
            "rx_facility_to_address",
            _PATIENT_COUNTS,
            "ship_norm IS NOT NULL",
            f"distinct_patients >= {resolve_param('R310', 5)}",
        ),
        "rapid_ship": _rows(
            "case_id, patient_id, file_receipt_date_time, last_ship_date",
            f"date_diff('day', received, last_ship_date) < {resolve_param('R402', 2)}",
        ),
    }


_DEFAULT_QUERIES = build_tunable_queries()

ADDRESS_CLUSTERS = _DEFAULT_QUERIES["address_clusters"]
PHONE_CLUSTERS = _DEFAULT_QUERIES["phone_clusters"]
ADDRESS_RINGS = _DEFAULT_QUERIES["address_rings"]
CONTACT_RINGS = _DEFAULT_QUERIES["contact_rings"]
INCOME_DIVERGENCE = _DEFAULT_QUERIES["income_divergence"]
FPL_BUNCHING_CASES = _DEFAULT_QUERIES["fpl_bunching_cases"]
NET_WORTH_CONFLICT = _DEFAULT_QUERIES["net_worth_conflict"]
PRESCRIBER_OUTLIERS = _DEFAULT_QUERIES["prescriber_outliers"]
OFFICE_CONTACT_REUSE = _DEFAULT_QUERIES["office_contact_reuse"]
PRESCRIBER_STATE_SPREAD = _DEFAULT_QUERIES["prescriber_state_spread"]
SHIP_TO_CLUSTERS = _DEFAULT_QUERIES["ship_to_clusters"]
RAPID_SHIP = _DEFAULT_QUERIES["rapid_ship"]
FACILITY_KEYWORD_MATCH = _DEFAULT_QUERIES["facility_keyword_match"]
SHARED_EMAILS = _DEFAULT_QUERIES["shared_emails"]
SHARED_PHONES = _DEFAULT_QUERIES["shared_phones"]

PRESCRIBER_VELOCITY = f"""
    WITH received AS (
        SELECT md_npi, case_id, min(file_receipt_date_time)::DATE AS day FROM ({ACTIVE_CASES})
        WHERE case_id IS NOT NULL AND file_receipt_date_time IS NOT NULL GROUP BY ALL),
    periods AS (
        SELECT md_npi, count(*) FILTER (day BETWEEN peak_end - 29 AND peak_end) AS peak_cases, peak_end,
            count(*) AS cases
        FROM (SELECT DISTINCT md_npi, day AS peak_end FROM received) JOIN received USING (md_npi) GROUP BY ALL)
    FROM periods WHERE peak_cases >= 10
    QUALIFY 1 = row_number() OVER (PARTITION BY md_npi ORDER BY peak_cases DESC, peak_end)"""

NORMALIZE_IDENTIFIERS = _rows(
    "case_id, patient_id, addr_norm AS addr1_norm, phone_norm, email_norm, fname_norm, lname_norm",
    "true",
)

DEGENERATE_PHONES = _rows(
    "case_id, phone_preferred, phone_alternate",
    "phone_norm = alternate_norm OR (phone_norm <> '' AND phone_norm = repeat(phone_norm[1], 10))",
)

SEQUENTIAL_PHONES = _rows(
    "case_id, patient_id, phone_preferred",
    "length(phone_norm) = 10 AND contains('0123456789012345678 9876543210987654321', phone_norm)",
)

IDENTITY_PAIRS = (
    f"SELECT * EXCLUDE (a, b, kinds) FROM ({_DEFAULT_QUERIES['lookalike_rows']})"
)

CORROBORATED_IDENTITIES = f"""
    SELECT case_id, patient_id, list_sort(list_distinct(flatten(list(kinds)))) AS shared
    FROM (SELECT unnest([case_id, matched_case_id]) AS case_id, unnest([a, b]) AS patient_id, kinds
        FROM ({_DEFAULT_QUERIES["lookalike_rows"]}))
    WHERE case_id IS NOT NULL GROUP BY ALL HAVING shared <> []"""

IDENTITY_MATCH_EVIDENCE = f"""
    WITH pairs AS MATERIALIZED ({_DEFAULT_QUERIES["lookalike_rows"]}),
    directed AS (
        SELECT case_id, a AS patient_id, dob, lname, b AS matched_patient_id, matched_case_id, matched_lname, lname_dist
        FROM pairs
        UNION ALL SELECT matched_case_id, b, dob, matched_lname, a, case_id, lname, lname_dist FROM pairs)
    SELECT *, count(DISTINCT matched_patient_id) OVER (PARTITION BY case_id) AS matched_patients
    FROM directed WHERE case_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY case_id
        ORDER BY lname_dist, matched_patient_id, matched_case_id NULLS LAST, matched_lname, patient_id, lname, dob)"""

STANDARDIZE_ADDRESSES = f"""
    WITH folded AS (
        SELECT *, count(DISTINCT lname_norm) OVER (PARTITION BY addr_standard, addr_zip, addr_norm) AS alone
        FROM (
            SELECT *, array_to_string([
                CASE word WHEN 'STREET' THEN 'ST' WHEN 'ROAD' THEN 'RD' WHEN 'AVENUE' THEN 'AVE' WHEN 'LANE' THEN 'LN'
                    WHEN 'DRIVE' THEN 'DR' WHEN 'COURT' THEN 'CT' WHEN 'APARTMENT' THEN 'APT' WHEN 'SUITE' THEN 'STE'
                    ELSE word END
                FOR word IN regexp_extract_all({_upper_sql("addr1")}, '[A-Z0-9]+')], '') AS addr_standard
            FROM {ACTIVE}))
    SELECT addr_standard, addr_zip, count(DISTINCT addr_norm) AS spellings, {_SURNAME_COUNTS},
        distinct_surnames >= 4 AS is_ring, is_ring AND max(alone) < 4 AS hidden_ring
    FROM folded WHERE addr_standard <> '' GROUP BY addr_standard, addr_zip"""

IDENTITY_CLUSTERS = f"""
    SELECT patient_id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size
    FROM {_connected_components_sql(f"SELECT unnest([a, b]) AS a, unnest([b, a]) AS b FROM ({_DEFAULT_QUERIES['lookalike_rows']})")}"""

STITCHED_DOUBLE_ENROLLMENT = f"""
    WITH windows AS MATERIALIZED (
        SELECT cluster_id, patient_id, case_id, first_day, last_day
        FROM {ACTIVE} JOIN ({IDENTITY_CLUSTERS}) USING (patient_id)
        WHERE case_id IS NOT NULL AND first_day <= last_day)
    SELECT cluster_id, x.patient_id, x.case_id, count(DISTINCT y.case_id) AS overlapping_cases
    FROM windows x JOIN windows y USING (cluster_id)
    WHERE x.patient_id <> y.patient_id AND x.first_day <= y.last_day AND y.first_day <= x.last_day
    GROUP BY ALL"""

_PATIENT_LINKS = f"""
    WITH held AS (
        SELECT DISTINCT patient_id, unnest([
            'address ' || nullif(addr_norm, '') || ' ' || addr_zip,
            'phone ' || nullif(phone_norm, repeat(phone_norm[1], 10)),
            'email ' || nullif(email_norm, '')]) AS identifier
        FROM {ACTIVE})
    SELECT x.patient_id AS a, y.patient_id AS b FROM held x JOIN held y USING (identifier) WHERE a <> b"""

ENROLLMENT_RINGS = f"""
    SELECT DISTINCT patient_id, root AS ring_id, count(DISTINCT patient_id) OVER ring AS ring_patients,
        count(DISTINCT lname_norm) OVER ring AS ring_surnames
    FROM {_connected_components_sql(_PATIENT_LINKS)} JOIN {ACTIVE} USING (patient_id)
    WINDOW ring AS (PARTITION BY root) QUALIFY ring_surnames >= 4"""

SIMILAR_NAMES = f"""
    WITH named AS (SELECT patient_id, dob AS block, {_normalize_text_sql("concat(fname, ' ', lname)")} AS form {ACTIVE_CASES})
    SELECT x.patient_id, y.patient_id AS matched_patient_id, max(similarity) AS similarity
    FROM named x JOIN {_similar_pairs_sql("named", 0.5)} pairs USING (block, form)
        JOIN named y ON y.block = pairs.block AND y.form = matched_form
    WHERE x.patient_id < y.patient_id GROUP BY ALL"""

SIMILAR_ADDRESSES = f"""
    WITH homes AS (SELECT addr_zip AS block, {_normalize_text_sql("addr1")} AS form {ACTIVE_CASES})
    SELECT block AS addr_zip, form AS address, matched_form AS matched_address, similarity
    FROM {_similar_pairs_sql("homes", 0.6)} WHERE form < matched_form"""

SIMILAR_SHIP_TO_ADDRESSES = f"""
    WITH places AS (SELECT 0 AS block, {_normalize_text_sql("rx_facility_to_address")} AS form {ACTIVE_CASES})
    SELECT form AS address, matched_form AS matched_address, similarity
    FROM {_similar_pairs_sql("places", 0.8)} WHERE form < matched_form"""

QUALIFIES_ON_REPORTED_ONLY = _rows(
    "case_id, patient_id, patient_fpl_reported, patient_fpl_validated",
    "patient_fpl_reported <= 400 AND 400 < patient_fpl_validated",
)

SUBSIDY_ASSET_CONFLICT = _rows(
    "case_id, patient_id, patient_net_worth_reported, overnetworth",
    "lis_received AND (patient_net_worth_reported > 250000 OR overnetworth)",
)

FPL_BUNCHING = f"""
    SELECT cutoff, count(*) FILTER (patient_fpl_reported <= cutoff) AS just_below,
        count(*) FILTER (patient_fpl_reported > cutoff) AS just_above, just_below / nullif(just_above, 0) AS ratio
    FROM unnest([250, 400, 500]) lines(cutoff) LEFT JOIN {ACTIVE} ON abs(patient_fpl_reported - cutoff) <= 10
    GROUP BY cutoff"""

PRESCRIBER_ADDRESS_COLLISION = _rows(
    "case_id, md_npi, md_zip, addr_zip", "office_norm = addr_norm"
)

PRESCRIBER_SHIP_TO_COLLISION = _rows(
    "case_id, md_npi, md_address_1, rx_facility_to_address",
    f"office_norm = ship_norm AND ship_norm NOT IN {PLACEHOLDER_ADDRESSES}",
)

STATE_MISMATCH = _rows(
    "case_id, md_state, addr_state, rx_facility_to_address", "md_state <> addr_state"
)

ZIP_STATE_MISMATCH = f"""
    SELECT case_id, patient_id, addr_zip, addr_state FROM {ACTIVE}
        SEMI JOIN zip_states other ON other.zip = addr_zip AND other.state <> addr_state
        ANTI JOIN zip_states same ON same.zip = addr_zip AND same.state = addr_state"""

SHIP_TO_MISMATCH = _rows(
    "case_id, patient_id, addr1, rx_facility_to_address",
    "nullif(ship_norm, '') <> nullif(addr_norm, '')",
)

TIMELINE_CHECKS = _rows(
    """case_id, patient_id, received > case_determination_date AS determ_before_receipt,
    last_ship_date <= received + 1 AS rapid_ship, last_day < last_ship_date AS ship_after_elig,
    first_day > last_day AS inverted_window""",
    "true",
)

DETERMINED_BEFORE_RECEIPT = _rows(
    "case_id, patient_id, file_receipt_date_time, case_determination_date",
    "received > case_determination_date",
)

SHIP_AFTER_ELIGIBILITY = _rows(
    "case_id, patient_id, last_ship_date, eligibility_end_date",
    "last_day < last_ship_date",
)

INVERTED_ELIGIBILITY = _rows(
    "case_id, patient_id, eligibility_start_date, eligibility_end_date",
    "first_day > last_day",
)

ELIGIBILITY_OVERLAPS = f"""
    SELECT patient_id, case_id, eligibility_start_date, lag(last_day) OVER in_order AS prev_end
    FROM {ACTIVE} WHERE first_day IS NOT NULL
    WINDOW in_order AS (PARTITION BY patient_id ORDER BY first_day, last_day NULLS LAST, case_id NULLS LAST)
    QUALIFY prev_end >= first_day"""

ELIGIBILITY_SPANS = f"""
    WITH windows AS (SELECT patient_id, case_id, first_day, last_day FROM {ACTIVE} WHERE first_day <= last_day),
    openings AS (
        SELECT DISTINCT x.patient_id, x.first_day AS span_start FROM windows x
        ANTI JOIN windows y
            ON x.patient_id = y.patient_id AND y.first_day < x.first_day AND x.first_day <= y.last_day)
    SELECT w.patient_id, span_start, max(last_day) AS span_end, {_CASE_COUNT}
    FROM windows w ASOF JOIN openings o ON w.patient_id = o.patient_id AND first_day >= span_start
    GROUP BY ALL HAVING cases >= 2"""

INSURANCE_OVERLAP = _rows(
    "case_id, patient_id, primary_medical_insurance_payer_or_insurer, medical_insurance_primary_status",
    """list_contains(['Active', 'ACTIVE'], medical_insurance_primary_status)
    AND last_day >= primary_medical_insurance_start_date
    AND first_day <= ifnull(primary_medical_insurance_end_date, 'infinity')""",
)

PAYER_FLAG_CONFLICT = _rows(
    "case_id, patient_id, primary_medical_insurance_payer_or_insurer, insurance_used_for_determination",
    "insurance_used_for_determination = (primary_medical_insurance_payer_or_insurer IS NULL)",
)
