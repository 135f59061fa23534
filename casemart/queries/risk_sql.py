"""DuckDB SQL equivalents of the ``risk`` queries."""

from casemart.operators.rules import DEFAULT_POINTS
from casemart.queries import detectors_sql as detectors

_TUNABLE_RULES = (
    "B-001 B-002 R-100 R-110 R-120 R-121 R-122 R-200 R-210 R-300 R-310 R-402".split()
)


def _tier(score_col: str) -> str:
    return f"['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'][1 + len([low FOR low IN [20, 40, 60] IF {score_col} >= low])]"


def _group_members_sql(groups_sql: str, *join_keys: str, size: str = "0") -> str:
    """Build a query for the active cases in each group, using a null-safe join on ``join_keys``."""
    join_condition = " AND ".join(
        f"a.{key} IS NOT DISTINCT FROM g.{key}" for key in join_keys
    )
    return f"SELECT case_id, {size} AS size FROM {detectors.ACTIVE} a JOIN ({groups_sql}) g ON {join_condition}"


def _contact_ring_members_sql(rings_sql: str, kind: str) -> str:
    return _group_members_sql(
        f"SELECT identifier AS {kind}_norm FROM ({rings_sql}) WHERE kind = '{kind}'",
        f"{kind}_norm",
    )


def _hit_queries_by_rule(tunable_sql: dict[str, str]) -> dict[str, list[str]]:
    """Map each rule ID to the queries that select its matching cases."""
    return {
        "B-001": [
            _group_members_sql(tunable_sql["address_clusters"], "addr_norm", "addr_zip")
        ],
        "B-002": [_group_members_sql(tunable_sql["phone_clusters"], "phone_norm")],
        "B-003": [tunable_sql["facility_keyword_match"]],
        "R-100": [
            f"SELECT unnest([case_id, matched_case_id]) AS case_id FROM ({tunable_sql['lookalike_rows']})",
            _group_members_sql(tunable_sql["shared_emails"], "email_norm"),
            _group_members_sql(tunable_sql["shared_phones"], "phone_norm"),
        ],
        "R-110": [
            _group_members_sql(tunable_sql["address_rings"], "addr_norm", "addr_zip"),
            _contact_ring_members_sql(tunable_sql["contact_rings"], "phone"),
            _contact_ring_members_sql(tunable_sql["contact_rings"], "email"),
        ],
        "R-120": [tunable_sql["income_divergence"]],
        "R-121": [tunable_sql["fpl_bunching_cases"]],
        "R-122": [tunable_sql["net_worth_conflict"]],
        "R-200": [_group_members_sql(tunable_sql["prescriber_outliers"], "md_npi")],
        "R-210": [
            _group_members_sql(
                tunable_sql["office_contact_reuse"], "oc_first", "oc_last"
            )
        ],
        "R-220": [detectors.PRESCRIBER_ADDRESS_COLLISION],
        "R-300": [
            detectors.STATE_MISMATCH,
            detectors.ZIP_STATE_MISMATCH,
            _group_members_sql(tunable_sql["prescriber_state_spread"], "md_npi"),
        ],
        "R-310": [
            detectors.SHIP_TO_MISMATCH,
            _group_members_sql(
                tunable_sql["ship_to_clusters"], "rx_facility_to_address"
            ),
        ],
        "R-401": [detectors.DETERMINED_BEFORE_RECEIPT],
        "R-402": [tunable_sql["rapid_ship"]],
        "R-403": [detectors.SHIP_AFTER_ELIGIBILITY],
        "R-404": [detectors.INVERTED_ELIGIBILITY],
        "R-410": [detectors.ELIGIBILITY_OVERLAPS],
        "R-500": [detectors.INSURANCE_OVERLAP, detectors.PAYER_FLAG_CONFLICT],
        "R-510": [detectors.DEGENERATE_PHONES, detectors.SEQUENTIAL_PHONES],
    }


def _flags_sql(config_name: str, **limits: str) -> str:
    """Build the flags query for a config and optional ``limits`` overrides, omitting evidence and run timestamp."""
    config_clause = f"FROM rule_config WHERE config_name = '{config_name}'"
    thresholds = {
        rule.replace(
            "-", ""
        ): f"(SELECT threshold {config_clause} AND rule_id = '{rule}')"
        for rule in _TUNABLE_RULES
    }
    hits_sql = " UNION ".join(
        f"SELECT case_id, '{rule}' AS rule_id FROM ({query})"
        for rule, queries in _hit_queries_by_rule(
            detectors.build_tunable_queries(**thresholds, **limits)
        ).items()
        for query in queries
    )
    return f"""
    SELECT case_id, rule_id, ifnull(points, 0) AS points FROM ({hits_sql}) LEFT JOIN ({config_clause}) USING (rule_id)
    WHERE case_id IS NOT NULL"""


FLAGGED_RULES = _flags_sql("v1")

IDENTITY_MATCH_EVIDENCE = detectors.IDENTITY_MATCH_EVIDENCE


def _scores_sql(flags_relation: str) -> str:
    return f"""(
        SELECT *, (risk_score * if(families >= 3, 1.3, 1))::DECIMAL(20,1) AS adjusted_score,
            {_tier("risk_score")} AS tier, {_tier("adjusted_score")} AS adjusted_tier
        FROM (
            SELECT case_id, sum(points)::BIGINT AS risk_score, count(*) AS rules_fired,
                list_sort(list(DISTINCT rule_id)) AS rules, count(DISTINCT rule_id[:3]) AS families
            FROM {flags_relation} GROUP BY case_id))"""


SCORE_EXTRACT = f"FROM {_scores_sql(f'({FLAGGED_RULES})')}"

_GROUP_MEMBERS = {
    "R-110": _group_members_sql(
        detectors.ADDRESS_RINGS, "addr_norm", "addr_zip", size="distinct_surnames"
    ),
    "R-200": _group_members_sql(detectors.PRESCRIBER_OUTLIERS, "md_npi", size="cases"),
    "R-210": _group_members_sql(
        detectors.OFFICE_CONTACT_REUSE,
        "oc_first",
        "oc_last",
        size="distinct_prescribers",
    ),
    "R-300": _group_members_sql(
        detectors.PRESCRIBER_STATE_SPREAD, "md_npi", size="patient_states"
    ),
    "R-310": _group_members_sql(
        detectors.SHIP_TO_CLUSTERS, "rx_facility_to_address", size="distinct_patients"
    ),
}

HITS_TO_CASES = " UNION ALL ".join(
    f"SELECT case_id, '{rule}' AS rule_id, max(size) AS group_size FROM ({members_sql}) WHERE case_id NOTNULL GROUP BY 1"
    for rule, members_sql in _GROUP_MEMBERS.items()
)

_CONFIG_THRESHOLD_QUERIES = detectors.build_tunable_queries(
    R120="c.threshold", R122="c.threshold", R402="c.threshold"
)

APPLY_RULE_CONFIG = " UNION ".join(
    f"""SELECT config_name, rule_id, case_id, ifnull(points, 0) AS points
    FROM rule_config c, LATERAL ({_CONFIG_THRESHOLD_QUERIES[detector]}) WHERE rule_id = '{rule}' AND case_id IS NOT NULL"""
    for rule, detector in [
        ("R-120", "income_divergence"),
        ("R-122", "net_worth_conflict"),
        ("R-402", "rapid_ship"),
    ]
)

SCORECARD = f"SELECT case_id, risk_score, rules_fired, rules, tier FROM {_scores_sql('past_flags')}"

CORROBORATED_SCORECARD = f"""
    SELECT case_id, risk_score, families, adjusted_score, adjusted_tier AS tier FROM {_scores_sql("past_flags")}"""

AUDIT_QUEUE = f"SELECT case_id, risk_score, tier, rules FROM ({SCORECARD}) WHERE case_id NOTNULL AND risk_score >= 40"

_LABELS = "(SELECT case_id, max(confirmed) AS label FROM outcomes GROUP BY case_id)"

_PRECISION_METRICS = """
    count(DISTINCT case_id) AS flagged_cases, count(DISTINCT case_id) FILTER (label NOTNULL) AS labelled_cases,
    count(DISTINCT case_id) FILTER (label) AS confirmed_cases,
    confirmed_cases / nullif(labelled_cases, 0) AS rule_precision"""

FALSE_POSITIVE_RATE = f"""
    SELECT tier, count(*) AS cases, count(label) AS reviewed, count(*) FILTER (NOT label) AS false_positives,
        false_positives / nullif(reviewed, 0) AS false_positive_rate
    FROM ({SCORECARD}) LEFT JOIN {_LABELS} USING (case_id) WHERE case_id IS NOT NULL GROUP BY tier"""

RULE_PRECISION = f"SELECT rule_id, {_PRECISION_METRICS} FROM past_flags LEFT JOIN {_LABELS} USING (case_id) GROUP BY rule_id"

RULE_CONTRIBUTION = f"""
    WITH trials AS (
        SELECT case_id, retired, sum(points) >= 40 AS audited,
            audited AND sum(if(rule_id = retired, 0, points)) < 40 AS decisive
        FROM (SELECT DISTINCT case_id, rule_id AS retired FROM past_flags) JOIN past_flags USING (case_id)
        GROUP BY case_id, retired)
    SELECT retired AS rule_id, count(*) FILTER (audited) AS audited_cases, count(*) FILTER (decisive) AS decisive_cases,
        count(*) FILTER (decisive AND label) AS decisive_confirmed,
        count(*) FILTER (decisive AND NOT label) AS decisive_cleared
    FROM trials LEFT JOIN {_LABELS} USING (case_id) GROUP BY retired"""

EVIDENCE_THRESHOLD_BACKTEST = f"""
    WITH gaps AS (
        SELECT case_id, try(json_extract(evidence, 'fpl_validated')::VARCHAR::DECIMAL(30,10)
            - json_extract(evidence, 'fpl_reported')::VARCHAR::DECIMAL(30,10)) AS gap
        FROM past_flags WHERE rule_id = 'R-120')
    SELECT min_gap, {_PRECISION_METRICS}
    FROM unnest([0, 25, 50, 75, 100, 150]) candidates(min_gap) LEFT JOIN gaps ON gap > min_gap
        LEFT JOIN {_LABELS} USING (case_id)
    GROUP BY min_gap"""


def _calibrated_weights_sql(flags_relation: str) -> str:
    return f"""
    WITH tested AS (
        SELECT *, confirmed_cases * sum(labelled_cases) OVER () AS gain,
            nullif(labelled_cases * sum(confirmed_cases) OVER (), 0) AS base
        FROM (SELECT rule_id, {_PRECISION_METRICS} FROM {flags_relation} LEFT JOIN {_LABELS} USING (case_id) GROUP BY rule_id))
    SELECT rule_id, ifnull(labelled_cases, 0) AS labelled_cases, ifnull(confirmed_cases, 0) AS confirmed_cases,
        rule_precision, ifnull(points, 0) AS old_points,
        ifnull(sign(old_points) * ((2 * abs(old_points) * gain + base) // (2 * base)), old_points)::INT AS new_points
    FROM rule_config LEFT JOIN tested USING (rule_id) WHERE config_name = 'v1'"""


CALIBRATE_WEIGHTS = _calibrated_weights_sql("past_flags")

RECALIBRATION_CYCLE = f"""
    WITH first AS MATERIALIZED ({FLAGGED_RULES}),
    history AS (SELECT case_id, rule_id FROM past_flags UNION ALL SELECT case_id, rule_id FROM first),
    second AS (
        SELECT case_id, rule_id, ifnull(new_points, 0) AS points
        FROM first LEFT JOIN ({_calibrated_weights_sql("history")}) USING (rule_id))
    SELECT case_id, a.adjusted_score AS old_score, a.adjusted_tier AS old_tier, b.adjusted_score AS new_score,
        b.adjusted_tier AS new_tier, b.rules_fired + kept AS history_flags
    FROM {_scores_sql("first")} a JOIN {_scores_sql("second")} b USING (case_id)
        JOIN (SELECT case_id, count(*) AS kept FROM history GROUP BY case_id) USING (case_id)"""

_TRIAL_FLAGS = _flags_sql(
    "trial",
    cutoff="500",
    ratio="1.5",
    email="4",
    phone="3",
    keywords="['JAIL', 'PRISON', 'CORRECTIONAL CENTER']",
)

TRIAL_RISK_CYCLE = f"""
    WITH live AS ({FLAGGED_RULES}), trial AS ({_TRIAL_FLAGS})
    SELECT case_id, a.adjusted_score AS live_score, a.adjusted_tier AS live_tier,
        b.adjusted_score AS trial_score, b.adjusted_tier AS trial_tier,
        [id FOR id IN ifnull(b.rules, []) IF list_contains(a.rules, id) IS NOT TRUE] AS rules_gained,
        [id FOR id IN ifnull(a.rules, []) IF list_contains(b.rules, id) IS NOT TRUE] AS rules_lost
    FROM {_scores_sql("live")} a FULL JOIN {_scores_sql("trial")} b USING (case_id)"""

TIER_SHIFT = f"""
    WITH rescored AS (
        SELECT case_id, sum(points) AS before, sum(ifnull(new_points, points)) AS after
        FROM past_flags LEFT JOIN ({CALIBRATE_WEIGHTS}) USING (rule_id) WHERE case_id IS NOT NULL GROUP BY case_id)
    SELECT {_tier("before")} AS old_tier, {_tier("after")} AS new_tier, count(*) AS cases,
        count(*) FILTER (label) AS confirmed_cases
    FROM rescored LEFT JOIN {_LABELS} USING (case_id) GROUP BY ALL"""

_FEATURES = ", ".join(
    f"(count(*) FILTER (rule_id = '{rule}') > 0)::INT AS {rule.lower().replace('-', '_')}"
    for rule in DEFAULT_POINTS
)

FLAG_FEATURES = f"""
    WITH closed AS (
        SELECT case_id FROM past_flags WHERE case_id IS NOT NULL
        UNION (SELECT case_id FROM outcomes EXCEPT SELECT case_id FROM case_extract))
    SELECT case_id, {_FEATURES}, label
    FROM closed LEFT JOIN past_flags USING (case_id) LEFT JOIN {_LABELS} USING (case_id) GROUP BY case_id, label"""
