"""Detectors for insurance coverage. Patients in the program are expected to be uninsured."""

from pyspark.sql import functions as F

from casemart.operators.detectors.base import RowDetector

# Status values that indicate active coverage.
ACTIVE_STATUSES = ("Active", "ACTIVE")

_PAYER = "primary_medical_insurance_payer_or_insurer"
_STATUS = "medical_insurance_primary_status"
_COVERAGE_START = "primary_medical_insurance_start_date"
_COVERAGE_END = "primary_medical_insurance_end_date"


def insurance_overlap() -> RowDetector:
    """Detect active medical coverage that overlaps the eligibility window. Coverage with no end date is open-ended."""
    starts_by_window_end = F.col(_COVERAGE_START) <= F.col("eligibility_end_date")
    not_expired = F.col("eligibility_start_date") <= F.coalesce(
        _COVERAGE_END, "eligibility_start_date"
    )
    return RowDetector(
        "insurance_overlap",
        F.col(_STATUS).isin(*ACTIVE_STATUSES) & starts_by_window_end & not_expired,
        columns=["case_id", "patient_id", _PAYER, _STATUS],
        evidence={
            "payer": _PAYER,
            "cover_start": _COVERAGE_START,
            "cover_end": _COVERAGE_END,
            "eligibility_start": "eligibility_start_date",
            "eligibility_end": "eligibility_end_date",
        },
    )


def payer_flag_conflict(
    flag_col: str = "insurance_used_for_determination", payer_col: str = _PAYER
) -> RowDetector:
    """Detect rows where ``flag_col`` indicates insurance was considered but ``payer_col`` is null, or vice versa."""
    return RowDetector(
        "payer_flag_conflict",
        F.col(flag_col) != F.isnotnull(payer_col),
        columns=["case_id", "patient_id", payer_col, flag_col],
        evidence={"payer": payer_col, "insurance_used": flag_col},
    )
