"""DuckDB SQL equivalents of the ``loads`` queries."""

from casemart.queries.reports_sql import actuals_sql
from casemart.schemas import STAGING

STAGING_COLUMNS = ", ".join(STAGING.names)
FACT_COLUMNS = f"{STAGING_COLUMNS}, external_source, qc_passed"

BROKEN_RULES = """list_filter([
    if(dob IS NULL, '1', NULL),
    if(regexp_full_match(ifnull(drug, ''), ' *'), '2', NULL),
    if(eligibility_start_date > eligibility_end_date, '3', NULL),
    if(patient_household_size_validated < patient_household_size_reported, '3A', NULL)
    ], lambda rule: rule IS NOT NULL)"""

# Recursive CTE that applies `loads` and their `checked` rows one load at a time, in `step` order. Each step of
# `mart` is a full snapshot of the fact table (rows with a null `archived_batch_id`) and the history table.
MART_CTES = f"""
    mart AS (
        (SELECT 0::BIGINT AS step, {FACT_COLUMNS}, NULL::VARCHAR AS archived_batch_id FROM case_fact
            UNION ALL SELECT 0, {FACT_COLUMNS}, archived_batch_id FROM case_history)
        UNION ALL (
            WITH due AS (FROM loads WHERE step - 1 IN (SELECT step FROM mart)),
            old_fact AS (SELECT {FACT_COLUMNS} FROM mart WHERE archived_batch_id IS NULL),
            history AS (SELECT * EXCLUDE step FROM mart WHERE archived_batch_id IS NOT NULL),
            delivered AS (SELECT {STAGING_COLUMNS}, vendor, qc_passed FROM checked SEMI JOIN due USING (step)),
            known AS (SELECT case_id FROM delivered UNION SELECT case_id FROM history),
            new_fact AS (
                FROM old_fact
                WHERE (external_source IN (SELECT vendor FROM due) AND case_id IN (FROM known)) IS NOT TRUE
                UNION ALL FROM delivered)
            SELECT (SELECT step FROM due), * FROM (
                SELECT *, NULL::VARCHAR FROM new_fact
                UNION ALL FROM history
                UNION ALL SELECT *, (SELECT batch_id FROM due) FROM (FROM old_fact EXCEPT ALL FROM new_fact))
            WHERE EXISTS (FROM due))),
    final AS (FROM mart WHERE step = (SELECT max(step) FROM mart)),
    final_fact AS (SELECT {FACT_COLUMNS} FROM final WHERE archived_batch_id IS NULL),
    final_history AS (SELECT * EXCLUDE step FROM final WHERE archived_batch_id IS NOT NULL)"""

_LOAD_KEY = "vendor, load_date, batch_id"

_BASE_CTES = f"""
    WITH RECURSIVE loads AS (
        SELECT *, row_number() OVER (ORDER BY load_date, batch_id, vendor) AS step,
            row_number() OVER (PARTITION BY vendor ORDER BY load_date, batch_id) AS load_no
        FROM (SELECT DISTINCT {_LOAD_KEY} FROM staged_cases)),
    checked AS (
        SELECT *, {BROKEN_RULES} AS broken_rules, if(broken_rules = [], 'Y', 'N') AS qc_passed
        FROM staged_cases JOIN loads USING ({_LOAD_KEY})),
    exceptions AS (SELECT *, unnest(broken_rules) AS qc_rule_no FROM checked),
    load_rules AS (
        SELECT *, unnest(['1', '2', '3', '3A']) AS qc_rule_no,
            unnest(['Date of birth is missing', 'Drug is missing or blank', 'Eligibility ends before it starts',
                'Reported household is larger than validated']) AS qc_rule
        FROM loads)"""

APPLY_QC_RULES = f"{_BASE_CTES} SELECT {_LOAD_KEY}, case_id, patient_id, qc_passed, broken_rules FROM checked"

QC_RULE_HISTORY = f"""{_BASE_CTES}
    SELECT {_LOAD_KEY}, qc_rule_no, qc_rule, count(*) FILTER (qc_rule_no IN broken_rules) AS count,
        count(*) AS staged_rows
    FROM load_rules JOIN checked USING ({_LOAD_KEY}) GROUP BY ALL"""

QC_EXCEPTION_DETAIL = f"""{_BASE_CTES}
    SELECT {_LOAD_KEY}, qc_rule_no, vendor_id, patient_id, case_id, fname, lname, dob, addr1,
        patient_income_reported, patient_household_size_reported, patient_household_size_validated
    FROM exceptions"""

QC_NEW_EXCEPTIONS = f"""{_BASE_CTES}
    SELECT {_LOAD_KEY}, case_id, list_sort(list(DISTINCT qc_rule_no)) AS broken_rules
    FROM exceptions
        ANTI JOIN (SELECT vendor, case_id, load_no + 1 AS load_no FROM exceptions) USING (vendor, case_id, load_no)
    WHERE case_id IS NOT NULL GROUP BY ALL"""

QC_REMEDIATION = f"""{_BASE_CTES},
    prior AS (SELECT DISTINCT vendor, load_no + 1 AS load_no, qc_rule_no, case_id FROM exceptions),
    present AS (SELECT vendor, load_no, case_id, flatten(list(broken_rules)) AS broken FROM checked GROUP BY ALL)
    SELECT {_LOAD_KEY}, qc_rule_no, count(case_id) AS prior_cases,
        count(case_id) FILTER (list_contains(broken, qc_rule_no)) AS still_failing,
        count(case_id) FILTER (NOT list_contains(broken, qc_rule_no)) AS remediated,
        count(case_id) FILTER (broken IS NULL) AS vanished
    FROM load_rules LEFT JOIN prior USING (vendor, load_no, qc_rule_no)
        LEFT JOIN present USING (vendor, load_no, case_id)
    WHERE load_no > 1 GROUP BY ALL"""

WEEKLY_EXCEPTION_REPORT = f"""
    SELECT * EXCLUDE staged_rows,
        lag(count, 1, 0) OVER (PARTITION BY vendor, qc_rule_no ORDER BY load_date, batch_id) AS last_load_count,
        count - last_load_count AS difference
    FROM ({QC_RULE_HISTORY})"""

LOAD_CHANGES = f"""{_BASE_CTES},
    cases AS (
        SELECT vendor, load_no, case_id, list_sort(list(DISTINCT json_array({STAGING_COLUMNS})::VARCHAR)) AS now
        FROM checked WHERE case_id IS NOT NULL GROUP BY ALL),
    compared AS (
        FROM cases FULL JOIN (SELECT vendor, load_no + 1 AS load_no, case_id, now AS before FROM cases)
            USING (vendor, load_no, case_id))
    SELECT {_LOAD_KEY}, case_id,
        CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'dropped' ELSE 'changed' END AS change_type
    FROM compared JOIN loads USING (vendor, load_no) WHERE load_no > 1 AND now IS DISTINCT FROM before"""

MERGE_FACT = f"""{_BASE_CTES}
    SELECT {STAGING_COLUMNS}, vendor AS external_source, qc_passed, load_date, batch_id FROM checked"""

CARRY_FORWARD = f"""{_BASE_CTES}
    SELECT {FACT_COLUMNS} FROM case_fact
        ANTI JOIN case_history USING (case_id)
        ANTI JOIN (SELECT case_id, vendor AS external_source FROM checked WHERE load_no = 1)
            USING (case_id, external_source)
    WHERE external_source IN (SELECT vendor FROM loads)"""

REBUILD_FACT = f"{_BASE_CTES}, {MART_CTES} FROM final_fact"

ARCHIVE_HISTORY = f"{_BASE_CTES}, {MART_CTES} FROM final_history"

COMPLETENESS_AUDIT = f"""{_BASE_CTES}, {MART_CTES},
    received AS (
        SELECT vendor, case_id FROM staged_cases
        UNION SELECT external_source, case_id FROM case_fact
        UNION SELECT external_source, case_id FROM case_history),
    found AS (
        SELECT external_source, case_id, bool_or(archived_batch_id IS NULL) AS current,
            bool_or(archived_batch_id IS NULL AND qc_passed = 'N') AS failing
        FROM final GROUP BY ALL)
    SELECT vendor, count(*) AS received_cases, count(*) FILTER (current) AS in_fact,
        count(*) FILTER (failing) AS failing_qc, count(*) FILTER (NOT current) AS history_only,
        count(*) FILTER (current IS NULL) AS lost
    FROM received r LEFT JOIN found f ON r.case_id = f.case_id AND vendor IS NOT DISTINCT FROM external_source
    WHERE r.case_id IS NOT NULL GROUP BY vendor"""

CASE_CUSTODY = f"""{_BASE_CTES}, {MART_CTES},
    delivered AS (
        SELECT vendor, case_id, min(load_date) AS first_load_date, max(load_date) AS last_load_date,
            count(*) AS delivered_rows
        FROM staged_cases WHERE case_id IS NOT NULL GROUP BY ALL),
    kept AS (
        SELECT external_source AS vendor, case_id, count(*) - count(archived_batch_id) AS fact_rows,
            count(archived_batch_id) AS history_rows
        FROM final GROUP BY ALL)
    FROM delivered LEFT JOIN kept USING (vendor, case_id)"""

REPORT_AFTER_LOADS = f"""{_BASE_CTES}, {MART_CTES}
    SELECT month_start, drug, vendor,
        ifnull(old.actual_application, 0) AS applications_before,
        ifnull(new.actual_application, 0) AS applications_after,
        ifnull(old.actual_enrollment, 0) AS enrollments_before,
        ifnull(new.actual_enrollment, 0) AS enrollments_after
    FROM {actuals_sql("case_fact")} old FULL JOIN {actuals_sql("final_fact")} new USING (month_start, drug, vendor)
    WHERE [applications_before, enrollments_before] <> [applications_after, enrollments_after]"""

# The patient dimension without its surrogate keys, whose values are arbitrary.
DIMENSION_MEMBERS = """
    SELECT patient_id, first(load_date ORDER BY load_date NULLS FIRST, batch_id) AS first_load_date,
        first(batch_id ORDER BY load_date NULLS FIRST, batch_id) AS first_batch_id, count(batch_id) AS staged_rows
    FROM (SELECT patient_id, load_date, batch_id FROM staged_cases
        UNION ALL SELECT patient_id, NULL, NULL FROM case_fact)
    WHERE patient_id IS NOT NULL GROUP BY patient_id"""

UPSERT_VENDOR_CALLS = """
    FROM vendor_calls WHERE vendor IS NOT NULL AND call_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY vendor, call_date ORDER BY load_time DESC, id DESC)"""

_CALL_WEIGHTED_AVERAGES = ", ".join(
    f"round(sum({metric} * inbound_calls) / nullif(sum(inbound_calls) FILTER ({metric} NOTNULL), 0), 4) AS {metric}"
    for metric in ("asa_time", "abandonment_rate_pct", "avg_handle_talk_time")
)

MONTHLY_CALL_PERFORMANCE = f"""
    SELECT vendor, date_trunc('month', call_date)::DATE AS month_start, count(*) AS days_reported,
        sum(inbound_calls)::BIGINT AS inbound_calls, sum(outbound_calls)::BIGINT AS outbound_calls,
        {_CALL_WEIGHTED_AVERAGES}, max(max_hold_time) AS max_hold_time
    FROM ({UPSERT_VENDOR_CALLS}) GROUP BY ALL"""

CALL_REPORT_GAPS = f"""
    WITH reported AS ({UPSERT_VENDOR_CALLS}),
    due AS (
        SELECT vendor, unnest(generate_series(min(call_date), max(call_date), INTERVAL 1 DAY))::DATE AS call_date
        FROM reported GROUP BY vendor),
    missing AS (
        SELECT *, call_date - (row_number() OVER (PARTITION BY vendor ORDER BY call_date))::INT AS run
        FROM due ANTI JOIN reported USING (vendor, call_date))
    SELECT vendor, min(call_date) AS gap_start, max(call_date) AS gap_end, count(*)::INT AS missing_days
    FROM missing GROUP BY vendor, run"""
