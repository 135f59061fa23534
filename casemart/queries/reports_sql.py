"""DuckDB SQL equivalents of the ``reports`` queries."""


def label(column: str) -> str:
    return f"if(trim({column}, ' ') <> '', trim({column}, ' '), 'unknown')"


def actuals_sql(table: str, drug_expr: str = label("drug")) -> str:
    """Build a subquery of monthly actuals. Applications and enrollments with a null drug stay in separate rows."""
    valid_cases = (
        f"FROM {table} WHERE case_sub_status IS DISTINCT FROM 'Case Created in Error'"
    )
    labels = f"{drug_expr} AS drug, {label('external_source')} AS vendor"
    return f"""(
        SELECT month_start, drug, vendor,
            count(DISTINCT case_id) FILTER (kind = 'application') AS actual_application,
            count(*) FILTER (kind = 'enrollment') AS actual_enrollment,
            bool_or(kind = 'application') AS any_received
        FROM (
            SELECT 'application' AS kind, date_trunc('month', file_receipt_date_time)::DATE AS month_start,
                {labels}, case_id {valid_cases}
            UNION ALL
            SELECT 'enrollment', date_trunc('month', eligibility_start_date)::DATE, {labels}, case_id {valid_cases})
        WHERE month_start IS NOT NULL
        GROUP BY month_start, drug, vendor, if(drug IS NULL, kind, ''))"""


def _report_sql(drug_expr: str) -> str:
    return f"""
    WITH planned AS (
        SELECT if(regexp_full_match(month, '[0-9]{{4}}-[0-9]{{2}}') AND month NOT LIKE '0000%',
                try_cast(month || '-01' AS DATE), NULL) AS month_start,
            * REPLACE ({drug_expr} AS drug, {label("vendor")} AS vendor)
        FROM forecasts)
    SELECT month_start, ifnull(month, strftime(month_start, '%Y-%m')) AS month_label, drug, vendor,
        published_quarter,
        ifnull(COLUMNS('actual_application'), 0), ifnull(COLUMNS('forecasted_application'), 0),
        ifnull(COLUMNS('actual_enrollment'), 0), ifnull(COLUMNS('forecasted_enrollment'), 0)
    FROM planned FULL JOIN {actuals_sql("case_extract", drug_expr)} USING (month_start, drug, vendor)"""


FORECAST_VS_ACTUAL = _report_sql(label("drug"))

FORECAST_VS_ACTUAL_RAW_DRUG = _report_sql("drug")

MONTHLY_ACTUALS = f"SELECT * EXCLUDE any_received FROM {actuals_sql('case_extract')}"

MONTHLY_APPLICATIONS = f"""
    SELECT month_start, drug, vendor, actual_application FROM {actuals_sql("case_extract")} WHERE any_received"""

MONTHLY_ENROLLMENTS = f"""
    SELECT month_start, drug, vendor, actual_enrollment FROM {actuals_sql("case_extract")}
    WHERE actual_enrollment > 0"""

LATEST_FORECAST_VARIANCE = f"""
    SELECT month_start, drug, vendor, published_quarter,
        actual_application, forecasted_application,
        actual_application - forecasted_application AS application_variance,
        actual_enrollment, forecasted_enrollment,
        actual_enrollment - forecasted_enrollment AS enrollment_variance
    FROM ({FORECAST_VS_ACTUAL})
    WHERE month_start IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY month_start, drug, vendor
        ORDER BY published_quarter DESC NULLS LAST, forecasted_application DESC, forecasted_enrollment DESC)"""

_RECEIVED_CASES = f"""(
    SELECT case_id, month(file_receipt_date_time) AS month, drug, {label("external_source")} AS vendor
    FROM case_extract
    WHERE year(file_receipt_date_time) = 2026 AND case_sub_status IS DISTINCT FROM 'Case Created in Error')"""

_APPLICATION_RECOUNT = f"(FROM {actuals_sql('case_extract', 'drug')} WHERE any_received AND year(month_start) = 2026)"

COLLAPSE_FANOUT = f"""
    SELECT month_start, drug, vendor, count(*) AS report_rows, max(actual_application) AS actual_application,
        (sum(actual_application) - max(actual_application))::BIGINT AS overcount
    FROM ({FORECAST_VS_ACTUAL}) WHERE year(month_start) = 2026 GROUP BY ALL"""

APPLICATION_TOTALS_CHECK = f"""
    SELECT count(DISTINCT case_id) AS distinct_applications,
        (SELECT sum(actual_application + overcount) FROM ({COLLAPSE_FANOUT}))::BIGINT AS reported_applications,
        (SELECT sum(actual_application) FROM {_APPLICATION_RECOUNT})::BIGINT AS regrouped_applications,
        count(DISTINCT case_id) FILTER (drug IS NULL) AS null_drug_applications
    FROM {_RECEIVED_CASES}"""

APPLICATION_DIFF = f"""
    SELECT month_start, drug, vendor, recount.actual_application AS standalone_count,
        report.actual_application AS view_count, ifnull(standalone_count, 0) - ifnull(view_count, 0) AS diff
    FROM {_APPLICATION_RECOUNT} recount FULL JOIN ({COLLAPSE_FANOUT}) report USING (month_start, drug, vendor)
    WHERE diff <> 0"""

MULTI_COUNTED_CASES = f"""
    SELECT case_id, count(DISTINCT (month, drug, vendor)) AS key_count, count(DISTINCT month) AS month_count,
        count(DISTINCT [drug]) AS drug_count, count(DISTINCT vendor) AS vendor_count
    FROM {_RECEIVED_CASES} WHERE case_id IS NOT NULL GROUP BY case_id HAVING key_count > 1"""

FORECAST_ACCURACY = f"""
    WITH planned AS (
        SELECT try_cast(month || '-01' AS DATE) AS month_start, {label("drug")} AS drug, {label("vendor")} AS vendor,
            try_cast(published_quarter[:4] AS INT) * 4 + try_cast(published_quarter[6] AS INT) AS published,
            unnest(['application', 'enrollment']) AS measure,
            unnest([forecasted_application, forecasted_enrollment]) AS forecast
        FROM forecasts
        WHERE regexp_full_match(month, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND month BETWEEN '0001-01' AND '2026-12'
            AND regexp_full_match(published_quarter, '[0-9]{{4}}Q[1-4]')),
    compared AS (
        SELECT *, ifnull(if(measure = 'application', actual_application, actual_enrollment), 0) AS actual
        FROM planned LEFT JOIN ({MONTHLY_ACTUALS}) USING (month_start, drug, vendor) WHERE forecast IS NOT NULL)
    SELECT drug, vendor, measure, (year(month_start) * 4 + quarter(month_start) - published)::INT AS lead_quarters,
        count(*) AS forecast_count, sum(forecast)::BIGINT AS forecast_total, sum(actual)::BIGINT AS actual_total,
        sum(abs(forecast - actual))::BIGINT AS absolute_error, absolute_error / nullif(actual_total, 0) AS error_rate,
        (forecast_total - actual_total) / nullif(actual_total, 0) AS bias
    FROM compared GROUP BY 1, 2, 3, 4"""
