"""Load the patient dimension, the case fact table and its history.

Tables: ``patients``; ``case_fact``, partitioned by vendor so that a load rewrites only its own vendor's rows;
and the append-only ``case_history``. Fact rows are written with their ``patient_key``, so load the dimension
first; without it the key is null. Once ``case_fact_versions`` is initialized, every load updates it.
``archived_cases`` indexes the distinct case ids in all but the newest history partitions, so loads avoid a full
history scan.
"""

from collections.abc import Sequence
from itertools import accumulate, batched, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators.dimension import (
    PATIENT_DIMENSION,
    build_new_dimension_rows,
    with_patient_key,
)
from casemart.operators.fact import (
    MAX_BACKLOG,
    Backlog,
    archive_history,
    carry_forward,
    merge_fact,
)
from casemart.operators.loads import Load, list_pending_loads, filter_by_loads
from casemart.operators.quality import STANDARD_RULES, Rules, apply_qc_rules
from casemart.operators.versions import (
    fact_as_of_load_no,
    build_initial_versions,
    update_versions,
)
from casemart.schemas import CASE_FACT, CASE_HISTORY, TEXT, schema
from casemart.session import run_concurrently
from casemart.sources.store import Transaction, Snapshot, TableStore

HISTORY_PARTS_PER_LISTING = 16

_BY_VENDOR = ["external_source"]
_VERSIONS = "case_fact_versions"
_OPEN = "open"
_CASE_ID = schema(case_id=TEXT)


class TableSizes(NamedTuple):
    fact_rows: int = 0
    history_rows: int = 0

    def grown_by(self, delta: tuple[int, int]) -> "TableSizes":
        return TableSizes(self.fact_rows + delta[0], self.history_rows + delta[1])


def table_sizes(change: Transaction) -> TableSizes:
    """Return the fact and history row counts across all vendors, as tracked incrementally in the store metadata."""
    return TableSizes(*change.notes.get("table_sizes", []))


def initialize_fact(store: TableStore, fact: DataFrame, history: DataFrame) -> None:
    """Initialize the fact and history tables from existing data. No-op if the fact table already exists."""
    with store.change() as txn:
        if "case_fact" in txn.tables:
            return
        txn.notes["table_sizes"] = run_concurrently(
            store.spark,
            lambda: txn.replace(
                "case_fact", _attach_patient_key(txn, fact), _BY_VENDOR
            ).count(),
            lambda: txn.replace(
                "case_history", history.select(*CASE_HISTORY.names)
            ).count(),
        )


def initialize_fact_versions(store: TableStore) -> None:
    """Enable versioning with the current fact table as the baseline. No-op if already enabled."""
    with store.change() as txn:
        if _VERSIONS not in txn.tables:
            last_load_no = txn.notes["loads_before_versions"] = len(
                _get_applied_loads(txn)
            )
            versions = build_initial_versions(
                txn.read("case_fact", CASE_FACT), last_load_no
            )
            txn.replace(_VERSIONS, versions, [F.lit(_OPEN), *_BY_VENDOR])


def fact_as_of(snapshot: Snapshot, load: Load) -> DataFrame:
    """Return the fact table as it was immediately after ``load``.

    Raises ``ValueError`` unless the load was applied while versioning was enabled.
    """
    if (
        _VERSIONS not in snapshot.tables
        or load
        not in _get_applied_loads(snapshot)[snapshot.notes["loads_before_versions"] :]
    ):
        raise ValueError(f"no versions were kept for the load {load.as_text()}")
    return fact_as_of_load_no(
        snapshot.read(_VERSIONS), _get_applied_loads(snapshot).index(load) + 1
    )


def rebuild_fact(
    store: TableStore, staged_df: DataFrame, rules: Rules = STANDARD_RULES
) -> list[Load]:
    """Apply the pending staged loads in order and return them.

    The fact table, history and list of applied loads are committed atomically, so an interruption never leaves a
    load partially applied and reruns are idempotent.
    """
    pending = list_pending_loads(staged_df, _get_applied_loads(store.snapshot()))
    checked = apply_qc_rules(staged_df, rules)
    for backlog in batched(pending, MAX_BACKLOG):
        with store.change() as txn:
            write_fact(txn, checked, backlog)
    return pending


def write_fact(
    change: Transaction, checked: DataFrame, loads: Sequence[Load]
) -> list[TableSizes]:
    """Apply ``loads`` to the fact and history tables and return their row counts after each load."""
    if not set(loads).isdisjoint(_get_applied_loads(change)):
        raise RuntimeError("another run has applied these loads in the meantime")
    vendor_keys = [(vendor,) for vendor in sorted({load.vendor for load in loads})]
    fact = change.read("case_fact", CASE_FACT, vendor_keys)
    archived_ids = _archived_cases(change)
    if len(loads) == 1 and _VERSIONS not in change.tables:
        size_deltas = [_write_one_load(change, fact, archived_ids, checked, loads[0])]
    else:
        backlog = Backlog(fact, archived_ids, checked, loads)
        size_deltas, *_ = run_concurrently(
            change.spark,
            backlog.growth,
            lambda: change.replace_parts(
                "case_fact",
                _attach_patient_key(change, backlog.fact()),
                _BY_VENDOR,
                vendor_keys,
            ),
            lambda: change.append("case_history", backlog.archived()),
            lambda: _write_versions(change, backlog, loads),
        )
    _, *sizes = accumulate(
        size_deltas, TableSizes.grown_by, initial=table_sizes(change)
    )
    change.notes["table_sizes"] = sizes[-1]
    change.notes.setdefault("fact_loads", []).extend(load.as_text() for load in loads)
    return sizes


def initialize_dimension(store: TableStore, fact: DataFrame) -> None:
    """Initialize the patient dimension from an existing fact table. No-op if the dimension already exists."""
    with store.change() as txn:
        if "patients" in txn.tables:
            return
        append_new_patients(
            txn,
            fact.selectExpr(
                "patient_id", "date(NULL) AS load_date", "string(NULL) AS batch_id"
            ),
        )


def load_dimension(store: TableStore, staged_df: DataFrame) -> DataFrame:
    """Insert new patients into the dimension and return the staged rows with their ``patient_key``."""
    with store.change() as txn:
        append_new_patients(txn, staged_df)
    return with_patient_key(staged_df, txn.read("patients"))


def append_new_patients(change: Transaction, staged_df: DataFrame) -> DataFrame:
    """Append and return the new patients in ``staged_df``. Existing dimension rows are never rewritten."""
    return change.append(
        "patients",
        build_new_dimension_rows(staged_df, change.read("patients", PATIENT_DIMENSION)),
    )


def _get_applied_loads(snapshot: Snapshot) -> list[Load]:
    return [Load.from_text(entry) for entry in snapshot.notes.get("fact_loads", [])]


def _archived_cases(change: Transaction) -> DataFrame:
    """Return every ``case_id`` in history, refreshing ``archived_cases`` once enough partitions are unindexed."""
    partition_paths = change.folders("case_history")
    unindexed_paths = partition_paths[change.notes.get("history_parts_listed", 0) :]
    case_ids = change.read("archived_cases", _CASE_ID)
    if unindexed_paths:
        case_ids = case_ids.union(
            change.spark.read.schema(_CASE_ID).parquet(*unindexed_paths)
        )
    if len(unindexed_paths) < HISTORY_PARTS_PER_LISTING:
        return case_ids
    change.notes["history_parts_listed"] = len(partition_paths)
    return change.replace("archived_cases", case_ids.dropna().distinct())


def _write_versions(
    change: Transaction, backlog: Backlog, loads: Sequence[Load]
) -> None:
    """Rewrite the open versions for the vendors in ``loads``, moving closed versions to new, immutable partitions."""
    if _VERSIONS not in change.tables:
        return
    vendors = {load.vendor for load in loads}
    last_load_no = len(_get_applied_loads(change))
    open_versions = change.read(_VERSIONS, keys=[(_OPEN, vendor) for vendor in vendors])
    versions = update_versions(open_versions, backlog.movements(), loads, last_load_no)
    closed_key = f"closed after {last_load_no}"
    partition_cols = [
        F.when(F.isnull("to_load_no"), _OPEN).otherwise(closed_key),
        *_BY_VENDOR,
    ]
    change.replace_parts(
        _VERSIONS, versions, partition_cols, list(product((_OPEN, closed_key), vendors))
    )


def _attach_patient_key(change: Transaction, fact: DataFrame) -> DataFrame:
    return with_patient_key(
        fact.select(*CASE_FACT.names), change.read("patients", PATIENT_DIMENSION)
    )


def _write_one_load(
    change: Transaction,
    fact: DataFrame,
    archived_ids: DataFrame,
    checked: DataFrame,
    load: Load,
) -> tuple[int, int]:
    load_df = filter_by_loads(checked, [load])
    new_fact = merge_fact(load_df).union(
        carry_forward(fact, load_df, archived_ids, [load.vendor])
    )
    written_fact = change.replace_part(
        "case_fact", _attach_patient_key(change, new_fact), (load.vendor,)
    )
    old_count, new_count, archived_count = run_concurrently(
        change.spark,
        fact.count,
        written_fact.count,
        lambda: change.append(
            "case_history", archive_history(fact, written_fact, load.batch_id)
        ).count(),
    )
    return new_count - old_count, archived_count
