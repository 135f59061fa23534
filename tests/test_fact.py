"""Test the fact, history and dimension loads against a row-by-row reference implementation."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest

from casemart.operators.fact import MAX_BACKLOG, completeness_audit
from casemart.operators.loads import Load
from casemart.plans import fact_load
from casemart.schemas import CASE_FACT, CASE_HISTORY, STAGED_CASES
from casemart.session import session_settings
from casemart.sources.store import Transaction
from tests.support import assert_same_rows, to_multiset, make_df, work_done

COMPARED_COLUMNS = ["case_id", "drug", "external_source"]


def generate_scenario(seed, load_count):
    """Generate fact, history and loads whose (case_id, drug, vendor) rows repeat, change, drop out and reappear."""
    rng = random.Random(seed)

    def make_extract(vendor):
        case_ids = [
            case_id for case_id in [None, *map(str, range(60))] if rng.random() < 0.6
        ]
        return [
            (case_id, rng.choice("xxxxxxxy"), vendor)
            for case_id in case_ids
            for _ in range(rng.choice([1] * 9 + [2]))
        ]

    loads = [
        Load(rng.choice("ABa"), date(2026, 1, 1) + timedelta(n), str(n % 5))
        for n in range(load_count)
    ]
    history = [(case_id, "old", "B", "0") for case_id in (None, "1", "2", "2")]
    return (
        make_extract("A") + make_extract("idle") + make_extract(None),
        history,
        {load: make_extract(load.vendor) for load in loads},
    )


def apply_loads_row_by_row(fact, history, loads):
    history = list(history)
    for load, rows in loads.items():
        known_case_ids = {row[0] for row in rows + history} - {None}
        new_fact = rows + [
            row for row in fact if row[2] != load.vendor or row[0] not in known_case_ids
        ]
        history += [
            (*row, load.batch_id)
            for row in (Counter(fact) - Counter(new_fact)).elements()
        ]
        fact = new_fact
    return fact, history


def opened(spark, store, fact, history):
    def to_dicts(rows, columns):
        return [dict(zip(columns, row, strict=True), qc_passed="N") for row in rows]

    history_df = make_df(
        spark, CASE_HISTORY, to_dicts(history, [*COMPARED_COLUMNS, "archived_batch_id"])
    )
    fact_load.initialize_fact(
        store, make_df(spark, CASE_FACT, to_dicts(fact, COMPARED_COLUMNS)), history_df
    )


def make_staged_cases(spark, loads):
    rows = [
        {**load._asdict(), "case_id": case_id, "drug": drug}
        for load, records in loads.items()
        for case_id, drug, _ in records
    ]
    return make_df(spark, STAGED_CASES, rows)


def assert_store_matches(store, fact, history):
    assert_same_rows(store.read("case_fact").select(*COMPARED_COLUMNS), fact)
    assert_same_rows(
        store.read("case_history").select(*COMPARED_COLUMNS, "archived_batch_id"),
        history,
    )
    assert store.snapshot().notes["table_sizes"] == [len(fact), len(history)]


@pytest.mark.parametrize(
    ("seed", "load_count"), [(1, 2), (2, 6), (3, 12), (4, MAX_BACKLOG + 2)]
)
def test_single_pass_backlog_matches_sequential_loads(spark, store, seed, load_count):
    fact, history, loads = generate_scenario(seed, load_count)
    opened(spark, store, fact, history)
    fact_load.rebuild_fact(store, make_staged_cases(spark, loads))
    assert_store_matches(store, *apply_loads_row_by_row(fact, history, loads))


def test_incremental_runs_apply_only_new_loads(spark, store):
    fact, history, loads = generate_scenario(5, 4)
    opened(spark, store, fact, history)
    for count, load in enumerate(loads, start=1):
        assert fact_load.rebuild_fact(
            store, make_staged_cases(spark, dict(list(loads.items())[:count]))
        ) == [load]
    version = store.snapshot().version
    opened(spark, store, fact, history)
    assert fact_load.rebuild_fact(store, make_staged_cases(spark, loads)) == []
    assert store.snapshot().version == version
    assert_store_matches(store, *apply_loads_row_by_row(fact, history, loads))


def test_history_parts_are_not_rescanned_once_case_ids_are_indexed(
    spark, store, monkeypatch
):
    monkeypatch.setattr(fact_load, "HISTORY_PARTS_PER_LISTING", 2)
    fact, history, loads = generate_scenario(8, 4)
    opened(spark, store, fact, history)
    for count in (1, 2):
        fact_load.rebuild_fact(
            store, make_staged_cases(spark, dict(list(loads.items())[:count]))
        )
    *indexed_parts, latest_part = (
        folder.rpartition("/")[2] for folder in store.snapshot().folders("case_history")
    )
    with session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ), work_done(spark) as metrics:
        fact_load.rebuild_fact(store, make_staged_cases(spark, loads))
    assert [
        part
        for part in (*indexed_parts, latest_part)
        if part in " ".join(metrics.files)
    ] == [latest_part]
    assert_store_matches(store, *apply_loads_row_by_row(fact, history, loads))


def test_fact_versions_track_row_count_changes_and_support_as_of_queries(spark, store):
    fact, history, loads = generate_scenario(7, 7)
    load_prefixes = [dict(list(loads.items())[:count]) for count in range(8)]
    states = [
        Counter(apply_loads_row_by_row(fact, history, prefix)[0])
        for prefix in load_prefixes
    ]
    opened(spark, store, fact, history)
    for count in (3, 4, 7, 7):
        fact_load.initialize_fact_versions(store)
        fact_load.rebuild_fact(store, make_staged_cases(spark, load_prefixes[count]))

    boundaries = [(None, None), *[load[1:] for load in loads], (None, None)]
    expected = []
    for row in sum(states, Counter()):
        for copies, group in groupby(
            enumerate(state[row] for state in states), key=lambda item: item[1]
        ):
            indices = [index for index, _ in group]
            expected += (
                [(*row, copies, *boundaries[indices[0]], *boundaries[indices[-1] + 1])]
                if copies
                else []
            )
    version_columns = [
        "copies",
        "valid_from",
        "from_batch_id",
        "valid_to",
        "to_batch_id",
    ]
    assert_same_rows(
        store.read("case_fact_versions").select(*COMPARED_COLUMNS, *version_columns),
        expected,
    )
    for load, state in zip(loads, states[1:], strict=True):
        assert_same_rows(
            fact_load.fact_as_of(store.snapshot(), load).select(*COMPARED_COLUMNS),
            state.elements(),
        )
    with pytest.raises(ValueError, match="no versions"):
        fact_load.fact_as_of(store.snapshot(), Load("unknown", date(2026, 1, 1), "0"))


def test_fact_and_history_commit_atomically(spark, store, monkeypatch):
    fact, history, loads = generate_scenario(6, 1)
    opened(spark, store, fact, history)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "append", lambda *_: 1 / 0)
        fact_load.rebuild_fact(store, make_staged_cases(spark, loads))
    assert_store_matches(store, fact, history)
    fact_load.rebuild_fact(store, make_staged_cases(spark, loads))
    assert_store_matches(store, *apply_loads_row_by_row(fact, history, loads))


def test_completeness_audit_detects_missing_case(spark):
    staged_df = make_df(
        spark, STAGED_CASES, [{"vendor": "A", "case_id": case_id} for case_id in "123"]
    )
    fact_df = make_df(
        spark,
        CASE_FACT,
        [
            {"external_source": v, "case_id": c, "qc_passed": "N"}
            for v, c in ["A1", "B3"]
        ],
    )
    history_df = make_df(
        spark,
        CASE_HISTORY,
        [{"external_source": "A", "case_id": case_id} for case_id in "12"],
    )
    assert_same_rows(
        completeness_audit(staged_df, fact_df, history_df), [("A", 3, 1, 1, 1, 1)]
    )


def test_patient_surrogate_keys_are_unique_and_stable(spark, store):
    def load_patients(day, patient_ids):
        rows = [
            {
                "patient_id": patient_id,
                "load_date": date(2026, 1, day),
                "batch_id": str(day),
            }
            for patient_id in patient_ids
        ]
        keyed_df = fact_load.load_dimension(store, make_df(spark, STAGED_CASES, rows))
        return dict(keyed_df["patient_id", "patient_key"].collect())

    first_keys = load_patients(1, ["a", "b", "b", None])
    second_keys = load_patients(2, ["b", "c", "A"])
    dimension_rows = to_multiset(store.read("patients"))
    assert load_patients(1, ["a", "b", None]) == first_keys
    assert to_multiset(store.read("patients")) == dimension_rows
    assert first_keys[None] is None and first_keys["b"] == second_keys["b"]
    assert len({*first_keys.values(), *second_keys.values()}) == 5
