"""Streaming loads. For the trigger interval ``every``, see ``sinks.start_checkpointed_stream``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from casemart.operators.loads import LOAD_KEY
from casemart.operators.quality import (
    STANDARD_RULES,
    Rules,
    apply_qc_rules,
    qc_rule_history,
)
from casemart.plans.audited_load import run_audited_load
from casemart.plans.call_reports import write_calls
from casemart.schemas import LOAD, LONG, TEXT, schema
from casemart.sources.deliveries import Inbox
from casemart.sources.store import Transaction, TableStore
from casemart.streaming.sinks import (
    IncrementalTable,
    start_checkpointed_stream,
    start_idempotent_stream,
    sum_by,
)

RULE_COUNTS = IncrementalTable(
    "live_qc_rule_history",
    schema(LOAD, qc_rule_no=TEXT, count=LONG, staged_rows=LONG),
    sum_by(*LOAD_KEY, "qc_rule_no"),
)


def watch_inbox(
    store: TableStore,
    inbox: Inbox,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Run the audited load for each file with a manifest in the inbox, with one commit per file.

    A new manifest triggers a load of all pending files, in order of receipt. The load is idempotent because it skips
    processed files. It records invalid manifests in ``rejected_manifests`` and continues.
    """

    def load_pending_files(_batch_df: DataFrame, _batch_id: int) -> None:
        run_audited_load(store, inbox, rules, per_commit=1)

    return start_checkpointed_stream(
        inbox.manifest_stream(), store, "inbox", load_pending_files, every
    )


def track_vendor_calls(
    store: TableStore, reports: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert streaming call reports into ``vendor_calls``. No state is kept outside the table."""
    return start_idempotent_stream(reports, store, "vendor_calls", write_calls, every)


def track_rule_counts(
    store: TableStore,
    staged: DataFrame,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``RULE_COUNTS``. A load's rows may span any number of micro-batches."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        RULE_COUNTS.add(txn, qc_rule_history(batch_df, rules))

    qc_results = apply_qc_rules(staged, rules).select(*LOAD_KEY, "broken_rules")
    return start_idempotent_stream(
        qc_results, store, RULE_COUNTS.name, write_batch, every
    )
