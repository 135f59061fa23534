"""Date-based detectors: invalid or suspiciously fast event sequences, and overlapping eligibility."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casemart.operators.bounded import broadcast_if_small
from casemart.operators.detectors.base import RowDetector, Threshold
from casemart.operators.intervals import assign_spans
from casemart.operators.skew import lookup_join, repeat_rows
from casemart.sources.scratch import materialize

_RECEIVED = "file_receipt_date_time"
_START = "eligibility_start_date"
_END = "eligibility_end_date"


def determined_before_receipt() -> RowDetector:
    """Detect cases whose determination date precedes the application receipt date."""
    return _short_gap_detector(
        0,
        "determined_before_receipt",
        received=_RECEIVED,
        determined="case_determination_date",
    )


def rapid_ship(days: Threshold = 2) -> RowDetector:
    """Detect shipments before application receipt or fewer than ``days`` days after it, too soon for verification."""
    return _short_gap_detector(
        days, "rapid_ship", received=_RECEIVED, shipped="last_ship_date"
    )


def ship_after_eligibility() -> RowDetector:
    """Detect shipments after the eligibility end date."""
    return _short_gap_detector(
        0, "ship_after_eligibility", shipped="last_ship_date", eligibility_end=_END
    )


def inverted_eligibility() -> RowDetector:
    """Detect eligibility windows whose end date precedes their start date."""
    return _short_gap_detector(
        0, "inverted_eligibility", eligibility_start=_START, eligibility_end=_END
    )


def timeline_checks(active: DataFrame, days: Threshold = 2) -> DataFrame:
    """Evaluate all four date checks on every row. A check is null if either of its dates is null."""
    return active.select(
        "case_id",
        "patient_id",
        determined_before_receipt().condition.alias("determ_before_receipt"),
        rapid_ship(days).condition.alias("rapid_ship"),
        ship_after_eligibility().condition.alias("ship_after_elig"),
        inverted_eligibility().condition.alias("inverted_window"),
    )


def eligibility_overlaps(active: DataFrame, running_max: bool = False) -> DataFrame:
    """Return rows that start on or before ``prev_end``, the end date of the same patient's previous row.

    Each patient's rows are ordered by start, end and case id, nulls last; null patient ids form one partition.
    With ``running_max``, ``prev_end`` is the maximum preceding end date, which also catches every window
    nested inside a longer one.
    """
    return repeat_rows(materialize(count_overlaps(active, running_max)), "copies")


def count_overlaps(active: DataFrame, running_max: bool = False) -> DataFrame:
    """Return ``eligibility_overlaps`` with duplicate rows counted in ``copies`` instead of repeated.

    Patient ids can be heavily skewed, so the window sorts only distinct (start, end) pairs, whose cardinality
    is bounded by the date range. The first row of each pair takes ``prev_end`` from the preceding pairs; the
    remaining rows are preceded by a row of their own pair.
    """
    pair_key = ["patient_id", _START, _END]
    rows = active.filter(F.isnotnull(_START)).select(*pair_key, "case_id")
    patient_window = Window.partitionBy("patient_id").orderBy(
        _START, F.asc_nulls_last(_END)
    )
    if running_max:
        prev_pair_end = F.max(_END).over(
            patient_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_pair_end = F.greatest(prev_pair_end, F.col(_END))
    else:
        prev_pair_end = F.lag(_END).over(patient_window)
        within_pair_end = F.col(_END)
    pairs = broadcast_if_small(
        rows.groupBy(*pair_key)
        .agg(F.min("case_id").alias("first_case"), F.count("*").alias("rows"))
        .withColumns({"before": prev_pair_end, "within": within_pair_end})
        .filter(f"{_START} <= before OR (rows > 1 AND {_START} <= within)")
    )
    first_rows = pairs.selectExpr(
        "patient_id",
        "first_case AS case_id",
        _START,
        "before AS prev_end",
        "1L AS copies",
    )
    remaining_rows = (
        lookup_join(rows, pairs.filter("rows > 1"), pair_key)
        .groupBy(*pair_key, "case_id", "first_case", "within")
        .agg(F.expr("count(*) - int(case_id <=> first_case) AS copies"))
        .select("patient_id", "case_id", _START, "within", "copies")
    )
    return first_rows.union(remaining_rows).filter(
        f"{_START} <= prev_end AND copies > 0"
    )


def eligibility_windows(active: DataFrame) -> DataFrame:
    """Return each patient's valid eligibility windows, from ``start`` to ``end`` inclusive."""
    valid_rows = active.filter(f"patient_id IS NOT NULL AND {_START} <= {_END}")
    return valid_rows.selectExpr(
        "patient_id", "case_id", f"{_START} AS start", f"{_END} AS end"
    )


def eligibility_spans(active: DataFrame, min_cases: int = 2) -> DataFrame:
    """Merge each patient's overlapping windows into spans, keeping those with at least ``min_cases`` cases."""
    windows = eligibility_windows(active)
    spans = broadcast_if_small(
        assign_spans(windows, ["patient_id"]).filter(F.col("span_rows") >= min_cases)
    )
    return (
        lookup_join(windows, spans, ["patient_id", "start"])
        .groupBy("patient_id", "span_start", "span_end")
        .agg(F.count_distinct("case_id").alias("cases"))
        .filter(F.col("cases") >= min_cases)
    )


def _short_gap_detector(days: Threshold, name: str, **date_columns: str) -> RowDetector:
    """Detect rows where the second of two ``date_columns`` is fewer than ``days`` calendar days after the first."""
    start_column, end_column = date_columns.values()
    condition = F.datediff(end_column, F.to_date(start_column)) < F.lit(days)
    return RowDetector(
        name,
        condition,
        ["case_id", "patient_id", start_column, end_column],
        date_columns,
    )
