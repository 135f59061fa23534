"""Streaming forecast report. For the trigger interval ``every``, see ``sinks.start_checkpointed_stream``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casemart.operators.forecast import REPORT_KEY, align_with_forecast, case_events
from casemart.schemas import DATE, LONG, TEXT, schema
from casemart.sources.store import Transaction, Snapshot, TableStore
from casemart.streaming.sinks import (
    IncrementalTable,
    aggregate_with_new_key_flag,
    start_idempotent_stream,
)


def _merge_actuals(increments: DataFrame) -> DataFrame:
    """Merge increments by key. Application counts are deltas, while enrollment counts are running totals."""
    return increments.groupBy(*REPORT_KEY).agg(
        F.sum("actual_application").alias("actual_application"),
        F.max("actual_enrollment").alias("actual_enrollment"),
    )


MONTHLY_ACTUALS = IncrementalTable(
    "live_monthly_actuals",
    schema(
        month_start=DATE,
        drug=TEXT,
        vendor=TEXT,
        actual_application=LONG,
        actual_enrollment=LONG,
    ),
    _merge_actuals,
)


def track_monthly_actuals(
    store: TableStore, cases: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``MONTHLY_ACTUALS``. State is keyed by report key and case, so each entry stays small."""
    case_totals = aggregate_with_new_key_flag(
        case_events(cases),
        [*REPORT_KEY, "case_id"],
        F.count_if("is_enrollment").alias("actual_enrollment"),
    )
    actuals = case_totals.withColumn(
        "actual_application", F.expr("bigint(is_new AND case_id IS NOT NULL)")
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        MONTHLY_ACTUALS.add(txn, _merge_actuals(batch_df))

    return start_idempotent_stream(
        actuals, store, MONTHLY_ACTUALS.name, write_batch, every
    )


def live_forecast_report(snapshot: Snapshot, forecasts: DataFrame) -> DataFrame:
    """Build the forecast report from the current actuals. New forecasts apply without restarting the stream."""
    return align_with_forecast(forecasts, MONTHLY_ACTUALS.read(snapshot))
