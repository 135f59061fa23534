"""Run the weekly risk cycle, from the case extract to the audit queue.

Each cycle overwrites ``case_flags``, ``case_scores`` and ``audit_queue``, and appends its flags to
``flag_history``, which is used to backtest rules and train models. A trial run writes only ``trial_flags`` and
``trial_changes``.
"""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators import scoring
from casemart.operators.detectors.base import RowDetector, active_cases
from casemart.operators.detectors.matches import identity_match_evidence
from casemart.operators.findings import case_findings
from casemart.operators.flags import (
    RULE_SETS,
    KnownFindings,
    findings_to_flags,
    detect_all,
    emit_flags,
)
from casemart.operators.rules import DEFAULT_SETTINGS, DetectorLimits, Settings
from casemart.schemas import FLAGS
from casemart.sources.store import Transaction, TableStore


def refresh_flags(
    store: TableStore,
    cases: DataFrame,
    zip_states: DataFrame,
    settings: Settings,
    limits: DetectorLimits = DetectorLimits(),
) -> DataFrame:
    """Run all detectors on the extract, then overwrite and return ``case_flags``."""
    with store.change() as txn:
        return _replace_flags(txn, "case_flags", cases, zip_states, settings, limits)


def run_risk_cycle(
    store: TableStore,
    cases: DataFrame,
    zip_states: DataFrame,
    settings: Settings,
    limits: DetectorLimits = DetectorLimits(),
    cycle: str | None = None,
    known: KnownFindings | None = None,
) -> DataFrame:
    """Run one risk cycle and return the corroborated scores.

    Overwrites the flags, scores and audit queue and appends to the flag history in a single commit.
    Passing a ``cycle`` id makes the run idempotent, so a scheduler can safely retry a completed cycle.
    ``known`` findings, which must come from the same ``cases`` and ``zip_states``, are reused instead of
    rerunning the detectors, unless a threshold or limit has changed.
    """
    cycle = cycle or uuid.uuid4().hex
    with store.change() as txn:
        if not txn.folders(
            "flag_history", [(cycle, rule_set) for rule_set in RULE_SETS]
        ):
            flags = _replace_flags(
                txn, "case_flags", cases, zip_states, settings, limits, known
            )
            for rule_set in RULE_SETS:
                txn.share_part(
                    "case_flags", (rule_set,), "flag_history", (cycle, rule_set)
                )
            scores = txn.replace("case_scores", _compute_corroborated_scores(flags))
            txn.replace(
                "audit_queue",
                scoring.with_evidence(
                    scoring.audit_queue(scores, "adjusted_tier"), flags
                ),
            )
        return txn.read("case_scores")


def read_cycle_findings(
    store: TableStore,
    cycle: str,
    settings: Settings,
    limits: DetectorLimits = DetectorLimits(),
) -> KnownFindings:
    """Read a completed cycle's flags from the history. ``settings`` and ``limits`` must be those it ran with."""
    snapshot = store.snapshot()
    keys = {rule_set: (cycle, rule_set) for rule_set in RULE_SETS}
    if not snapshot.folders("flag_history", keys.values()):
        raise KeyError(f"no cycle {cycle!r} has finished in {store.folder.root}")
    flags = {
        rule_set: snapshot.read("flag_history", keys=[key])
        for rule_set, key in keys.items()
    }
    return KnownFindings(settings, limits, flags)


def initialize_flag_history(
    store: TableStore, historical_flags: DataFrame
) -> DataFrame:
    """Backfill flags that predate the store's first cycle, unless already backfilled, and return the history."""
    with store.change() as txn:
        if not txn.folders("flag_history", [("past",)]):
            txn.replace_part("flag_history", historical_flags.to(FLAGS), ("past",))
        return txn.read("flag_history")


def run_trial(
    store: TableStore,
    cases: DataFrame,
    zip_states: DataFrame,
    settings: Settings,
    limits: DetectorLimits = DetectorLimits(),
    known: KnownFindings | None = None,
) -> DataFrame:
    """Flag the extract with proposed settings, then write and return per-case differences from the last live cycle.

    ``known`` findings are reused as in ``run_risk_cycle``.
    """
    with store.change() as txn:
        live_scores = txn.read("case_scores")
        flags = _replace_flags(
            txn, "trial_flags", cases, zip_states, settings, limits, known
        )
        return txn.replace(
            "trial_changes",
            scoring.compare_scores(live_scores, _compute_corroborated_scores(flags)),
        )


def append_identity_flags(store: TableStore, cases: DataFrame) -> DataFrame:
    """Write and return each case's best fuzzy match as ``identity_matches``, and append a flag identifying it."""
    with store.change() as txn:
        matches = txn.replace(
            "identity_matches", identity_match_evidence(active_cases(cases))
        )
        findings = case_findings(
            "R-100", "identity_pairs", matches.drop("matched_patients")
        )
        txn.append(
            "case_flags",
            findings_to_flags(findings, DEFAULT_SETTINGS, F.current_timestamp()),
        )
    return matches


def append_flags(
    store: TableStore,
    cases: DataFrame,
    detector: RowDetector,
    rule_id: str,
    points: int,
) -> DataFrame:
    """Append one detector's flags to ``case_flags``, creating the table if needed, and return the new flags."""
    flags = emit_flags(
        active_cases(cases), detector, rule_id, points, datetime.now(timezone.utc)
    )
    with store.change() as txn:
        return txn.append("case_flags", flags.to(FLAGS))


def route_to_audit(store: TableStore, flags: DataFrame) -> DataFrame:
    """Rebuild the audit queue from existing flags, without the corroboration bonus, and return the queued cases."""
    with store.change() as txn:
        queued_cases = scoring.audit_queue(
            txn.replace("case_scores", scoring.scorecard(flags))
        )
        txn.replace("audit_queue", scoring.with_evidence(queued_cases, flags))
    return queued_cases


def _replace_flags(
    txn: Transaction,
    table: str,
    cases: DataFrame,
    zip_states: DataFrame,
    settings: Settings,
    limits: DetectorLimits,
    known: KnownFindings | None = None,
) -> DataFrame:
    def write_partition(rule_set: str, flags: DataFrame) -> None:
        txn.replace_part(table, flags, (rule_set,))

    txn.drop(table)
    detect_all(
        active_cases(cases),
        zip_states,
        settings,
        limits,
        datetime.now(timezone.utc),
        write_partition,
        known,
    )
    return txn.read(table)


def _compute_corroborated_scores(flags: DataFrame) -> DataFrame:
    return scoring.corroborate(scoring.scorecard(flags, known_rules=DEFAULT_SETTINGS))
