"""DuckDB SQL equivalents of the ``streams`` queries. A fully processed stream matches its batch counterpart."""

from casemart.queries import detectors_sql, loads_sql, reports_sql, risk_sql

STREAM_VENDOR_CALLS = loads_sql.UPSERT_VENDOR_CALLS

STREAM_QC_RULE_HISTORY = f"SELECT * EXCLUDE qc_rule FROM ({loads_sql.QC_RULE_HISTORY})"

STREAM_FORECAST_VS_ACTUAL = reports_sql.FORECAST_VS_ACTUAL

STREAM_TIMELINE_FLAGS = f"""
    WITH checks AS (FROM ({detectors_sql.TIMELINE_CHECKS}) WHERE case_id IS NOT NULL)
    SELECT case_id, 'R-401' AS rule_id, 40 AS points FROM checks WHERE determ_before_receipt
    UNION SELECT case_id, 'R-402', 10 FROM checks WHERE rapid_ship
    UNION SELECT case_id, 'R-403', 20 FROM checks WHERE ship_after_elig
    UNION SELECT case_id, 'R-404', 0 FROM checks WHERE inverted_window"""

STREAM_SCORECARD = risk_sql.SCORECARD

STREAM_SHIP_TO_CLUSTERS = detectors_sql.SHIP_TO_CLUSTERS
