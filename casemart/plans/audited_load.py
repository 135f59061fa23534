"""Load delivered files end to end, from receipt to the fact table, with an audit log.

Each delivery is staged, reconciled by row count, validated against the quality rules, reported on, and merged
into the dimension, fact and history tables. These writes are committed atomically, together with one
``process_log`` row for the delivery and one ``load_steps`` row for each of its steps.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from itertools import batched, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.functions.literals import typed_literal
from casemart.operators.bounded import create_local_df
from casemart.operators.fact import MAX_BACKLOG
from casemart.operators.loads import Load
from casemart.operators.quality import STANDARD_RULES, Rules, apply_qc_rules
from casemart.plans import staging
from casemart.plans.exception_report import write_exception_report, write_qc_results
from casemart.plans.fact_load import (
    TableSizes,
    table_sizes,
    write_fact,
    append_new_patients,
)
from casemart.plans.staging import FAILED, SUCCESS, StagingResult
from casemart.schemas import BOOLEAN, TIMESTAMP, LONG, STAGED_CASES, TEXT, schema
from casemart.session import run_concurrently
from casemart.sources.deliveries import DeliverySource, Manifest
from casemart.sources.store import Transaction, TableStore

# The steps after staging are the quality check, staging to dimension, and dimension to fact.
PROCESS_LOG = schema(
    batch_id=TEXT,
    vendor=TEXT,
    src_count=LONG,
    stg_status=TEXT,
    stage_count=LONG,
    counts_match=BOOLEAN,
    quality_check=TEXT,
    stageidim=TEXT,
    stage_dimtofact=TEXT,
    qc_failed_count=LONG,
    fact_rows=LONG,
    history_rows=LONG,
    stg_start_dt=TIMESTAMP,
    stg_end_dt=TIMESTAMP,
)
LOAD_STEPS = schema(
    batch_id=TEXT,
    step=TEXT,
    vendor=TEXT,
    load_no=LONG,
    status=TEXT,
    row_count=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
)

# Maps each step to its status column in the process log.
_STATUS_COLUMNS = {
    "staging": "stg_status",
    "quality": "quality_check",
    "dimension": "stageidim",
    "fact": "stage_dimtofact",
}


def run_audited_load(
    store: TableStore,
    source: DeliverySource,
    rules: Rules = STANDARD_RULES,
    per_commit: int = MAX_BACKLOG,
) -> DataFrame:
    """Load the pending deliveries from ``source`` and return the process log.

    A rejected file is logged and leaves the fact and history tables unchanged; a count mismatch alone does not
    fail the load. Up to ``per_commit`` deliveries are batched, sharing Spark jobs and therefore timestamps, with
    the same result as loading them one by one. A commit with a single delivery runs its steps sequentially.
    If a step fails, it is recorded in the log, the error is re-raised, and the next run retries.
    """
    with store.change() as txn:
        pending = staging.list_pending_deliveries(txn, source)
    for backlog in batched(pending, MAX_BACKLOG):
        started_at = _utc_now()
        _LoadRun(store, backlog, rules, started_at).parse(source)
        for commit_batch in batched(backlog, per_commit):
            _LoadRun(store, commit_batch, rules, started_at).load()
    return store.read("process_log", PROCESS_LOG)


@dataclass
class _LoadStep:
    """Timing, failure status and row counts for one step of a run.

    ``rows`` maps each batch id to the step's count: staged rows, QC failures, new patients or archived rows.
    """

    started_at: datetime
    ended_at: datetime | None = None
    broken: bool = True
    rows: dict[str, int] = field(default_factory=dict)


class _LoadRun:
    """Processes a batch of deliveries in one commit. Staging is timed from ``started_at``, when parsing began."""

    def __init__(
        self,
        store: TableStore,
        manifests: Sequence[Manifest],
        rules: Rules,
        started_at: datetime,
    ):
        self._store = store
        self._manifests = manifests
        self._rules = rules
        self._started = started_at
        self._steps: dict[str, _LoadStep] = {}
        self._first_load_no = 1

    def parse(self, source: DeliverySource) -> None:
        """Parse the delivered files. This is order-independent and does not modify any published table."""
        with self._logged_change() as txn, self._step("staging", self._started):
            staging.parse_deliveries(txn, source, self._manifests)

    def load(self) -> None:
        """Run all load steps on the parsed files."""
        with self._logged_change() as txn:
            sizes = table_sizes(txn)
            with self._step("staging", self._started) as staged_counts:
                accepted_df, results = staging.stage_deliveries(txn, self._manifests)
                staged_counts.update(
                    {result.batch_id: result.stg_count for result in results}
                )
            received = {
                Load(
                    manifest.vendor, manifest.received_at.date(), manifest.batch_id
                ): manifest.received_at
                for manifest, result in zip(self._manifests, results, strict=True)
                if not result.problem
            }
            qc_failed_counts, sizes_by_batch = (
                self._merge(txn, accepted_df, received) if received else ({}, {})
            )
            entries = []
            for result in results:
                sizes = sizes_by_batch.get(result.batch_id, sizes)
                entries.append(
                    _build_log_entry(
                        result, qc_failed_counts.get(result.batch_id, 0), sizes
                    )
                )
            self._write_logs(txn, entries)

    def _merge(
        self, txn: Transaction, accepted_df: DataFrame, received: dict[Load, datetime]
    ) -> list[dict]:
        """Run the steps after staging. Return the QC failure counts and table sizes, each keyed by batch id."""
        loads = list(received)
        load_dates = typed_literal(
            {load.batch_id: load.load_date for load in loads}, "map<string,date>"
        )
        staged_df = accepted_df.withColumn(
            "load_date", F.element_at(load_dates, F.col("batch_id"))
        )
        with self._step("quality"):
            checked = apply_qc_rules(staged_df.select(*STAGED_CASES.names), self._rules)

        def write_qc_and_count_failures() -> list:
            write_qc_results(txn, checked, loads)
            return (
                txn.read("qc_failed", keys=loads).groupBy("batch_id").count().collect()
            )

        def write_report() -> None:
            write_exception_report(txn, checked, loads, self._rules, received)

        def run_qc() -> dict[str, int]:
            with self._step("quality") as qc_failed_counts:
                qc_failed_counts.update(
                    run_concurrently(
                        txn.spark, write_qc_and_count_failures, write_report
                    )[0]
                )
            return qc_failed_counts

        def load_mart() -> dict[str, TableSizes]:
            with self._step("dimension") as new_patient_counts:
                new_patient_counts.update(
                    append_new_patients(txn, checked)
                    .groupBy("first_batch_id")
                    .count()
                    .collect()
                )
            with self._step("fact") as archived_counts:
                sizes = [table_sizes(txn), *write_fact(txn, checked, loads)]
                for load, (before, after) in zip(loads, pairwise(sizes), strict=True):
                    archived_counts[load.batch_id] = (
                        after.history_rows - before.history_rows
                    )
            return {
                load.batch_id: after
                for load, after in zip(loads, sizes[1:], strict=True)
            }

        return (
            [run_qc(), load_mart()]
            if len(self._manifests) == 1
            else run_concurrently(txn.spark, run_qc, load_mart)
        )

    def _write_logs(self, txn: Transaction, entries: Sequence[dict]) -> None:
        staging_step = self._steps["staging"]
        log_rows, step_rows = [], []
        for load_no, (manifest, entry) in enumerate(
            zip(self._manifests, entries, strict=True), self._first_load_no
        ):
            ids = {
                "batch_id": manifest.batch_id,
                "vendor": manifest.vendor,
                "load_no": load_no,
            }
            log_rows.append(
                ids
                | entry
                | {
                    "stg_start_dt": staging_step.started_at,
                    "stg_end_dt": staging_step.ended_at,
                }
            )
            for name, step in self._steps.items():
                if status := entry.get(_STATUS_COLUMNS[name]):
                    outcome = {
                        "step": name,
                        "status": status,
                        "row_count": step.rows.get(manifest.batch_id, 0),
                    }
                    step_rows.append(ids | vars(step) | outcome)

        def write_log(table: str, rows: Sequence[dict], log_schema: StructType) -> None:
            df = create_local_df(
                txn.spark,
                [[row.get(name) for name in log_schema.names] for row in rows],
                log_schema,
            )
            keys = [(manifest.batch_id,) for manifest in self._manifests]
            txn.replace_parts(table, df, ["batch_id"], keys, clustered=True)

        run_concurrently(
            txn.spark,
            lambda: write_log("process_log", log_rows, PROCESS_LOG),
            lambda: write_log("load_steps", step_rows, LOAD_STEPS),
        )

    @contextmanager
    def _logged_change(self) -> Iterator[Transaction]:
        """Open a transaction and, on error, log any failed steps in a separate commit.

        A failed transaction commits nothing, so only the failed steps get a status in the log.
        """
        try:
            with self._store.change() as txn:
                completed_batches = staging.staged_batches(txn)
                if not {manifest.batch_id for manifest in self._manifests}.isdisjoint(
                    completed_batches
                ):
                    raise RuntimeError(
                        "another run has loaded these deliveries in the meantime"
                    )
                self._first_load_no = len(completed_batches) + 1
                yield txn
        except Exception:
            if failed_statuses := {
                _STATUS_COLUMNS[name]: FAILED
                for name, step in self._steps.items()
                if step.broken
            }:
                with self._store.change() as txn:
                    self._write_logs(
                        txn,
                        [failed_statuses | table_sizes(txn)._asdict()]
                        * len(self._manifests),
                    )
            raise

    @contextmanager
    def _step(
        self, name: str, started_at: datetime | None = None
    ) -> Iterator[dict[str, int]]:
        """Time a step and yield a dict for recording its row counts by batch id."""
        step = self._steps[name] = _LoadStep(started_at or _utc_now())
        try:
            yield step.rows
            step.broken = False
        finally:
            step.ended_at = max(_utc_now(), step.started_at)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _build_log_entry(
    result: StagingResult, qc_failed_count: int, sizes: TableSizes
) -> dict:
    downstream_status = None if result.problem else SUCCESS
    return {
        "src_count": result.src_count,
        "stg_status": result.stg_status,
        "stage_count": result.stg_count,
        "counts_match": result.matches,
        **dict.fromkeys(
            ["quality_check", "stageidim", "stage_dimtofact"], downstream_status
        ),
        "qc_failed_count": qc_failed_count,
        **sizes._asdict(),
    }
