"""Streaming flags, risk scores and collection points. For ``every``, see ``sinks.start_checkpointed_stream``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from casemart.operators.detectors.base import Threshold, active_cases
from casemart.operators.detectors.geography import SHIP_TO
from casemart.operators.findings import row_findings
from casemart.operators.flags import findings_to_flags, timeline_rules
from casemart.operators.rules import DEFAULT_SETTINGS, Settings
from casemart.operators.scoring import merge_scorecards, scorecard
from casemart.schemas import FLAGS, LONG, TEXT, schema
from casemart.sources.store import Transaction, Snapshot, TableStore
from casemart.streaming.sinks import (
    IncrementalTable,
    aggregate_with_new_key_flag,
    start_idempotent_stream,
    sum_by,
)

# Each flag is written once, so merging only compacts small files.
TIMELINE_FLAGS = IncrementalTable("live_timeline_flags", FLAGS, lambda flags: flags)

SCORECARD = IncrementalTable(
    "live_scorecard",
    schema(
        case_id=TEXT,
        risk_score=LONG,
        rules_fired=LONG,
        rules=ArrayType(TEXT),
        tier=TEXT,
    ),
    merge_scorecards,
)

SHIP_TO_COUNTS = IncrementalTable(
    "live_ship_to_counts",
    schema(**{SHIP_TO: TEXT}, distinct_patients=LONG, cases=LONG),
    sum_by(SHIP_TO),
)


def track_timeline_flags(
    store: TableStore,
    cases: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Append a flag to ``TIMELINE_FLAGS`` the first time a case fails each date check."""
    findings = row_findings(
        active_cases(cases).filter("case_id IS NOT NULL"), timeline_rules(settings)
    )
    new_findings = aggregate_with_new_key_flag(
        findings, ["case_id", "rule_id"], F.min("evidence").alias("evidence")
    ).filter("is_new")
    flags = findings_to_flags(new_findings, settings, F.current_timestamp())
    return start_idempotent_stream(
        flags, store, TIMELINE_FLAGS.name, TIMELINE_FLAGS.add, every
    )


def track_scorecard(
    store: TableStore, flags: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``SCORECARD``. Scores are additive, so the stream needs no state outside the table."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        SCORECARD.add(txn, scorecard(batch_df))

    return start_idempotent_stream(
        flags.select("case_id", "rule_id", "points"),
        store,
        SCORECARD.name,
        write_batch,
        every,
    )


def track_ship_to_counts(
    store: TableStore,
    cases: DataFrame,
    min_patients: Threshold = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain exact ``SHIP_TO_COUNTS``, and upsert addresses that reach ``min_patients`` into ``collection_points``.

    State is keyed by address and patient or case, so a high-volume address is spread across tasks without skew.
    """
    members = active_cases(cases).selectExpr(
        SHIP_TO, "stack(2, true, patient_id, false, case_id) AS (is_patient, member)"
    )
    new_members = aggregate_with_new_key_flag(
        members.dropna(), [SHIP_TO, "is_patient", "member"]
    ).filter("is_new")

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        count_exprs = [
            F.expr("count_if(is_patient) AS distinct_patients"),
            F.expr("count_if(NOT is_patient) AS cases"),
        ]
        updated_df = SHIP_TO_COUNTS.add(
            txn, batch_df.groupBy(SHIP_TO).agg(*count_exprs)
        )
        totals_df = SHIP_TO_COUNTS.merge(
            txn.read(SHIP_TO_COUNTS.name).join(updated_df, SHIP_TO, "left_semi")
        )
        qualifying_df = totals_df.filter(
            F.col("distinct_patients") >= F.lit(min_patients)
        )
        txn.replace(
            "collection_points",
            collection_points(txn)
            .join(updated_df, SHIP_TO, "left_anti")
            .union(qualifying_df),
        )

    return start_idempotent_stream(
        new_members, store, SHIP_TO_COUNTS.name, write_batch, every
    )


def collection_points(snapshot: Snapshot) -> DataFrame:
    """Read the ship-to addresses identified as collection points as of a snapshot."""
    return snapshot.read("collection_points", SHIP_TO_COUNTS.schema)
