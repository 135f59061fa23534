"""Tests for flags, risk scores, review queues and calibration."""

import json
import math
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from casemart.operators import calibration, scoring
from casemart.operators.bounded import create_local_df
from casemart.operators.detectors import geography, income
from casemart.operators.detectors.base import active_cases
from casemart.operators.flags import detect_for_configs
from casemart.operators.rules import (
    DEFAULT_SETTINGS,
    DetectorLimits,
    RuleSetting,
    read_settings,
)
from casemart.plans import risk_cycle, tuning
from casemart.schemas import FLAGS, OUTCOMES, RULE_CONFIG, ZIP_STATES
from casemart.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    to_multiset,
    cases,
    sorted_column_values,
    executed_plan,
    make_df,
)

FPL_GAP = {
    "patient_fpl_reported": Decimal("100.25"),
    "patient_fpl_validated": Decimal(160),
}
STATE_MISMATCH = {"md_state": "AA", "addr_state": "BB"}
EARLY_DETERMINATION = {
    "file_receipt_date_time": datetime(2026, 1, 2),
    "case_determination_date": date(2026, 1, 1),
}


def make_flags(spark, *rows):
    return make_df(
        spark, FLAGS, [dict(zip(FLAGS.names, row, strict=False)) for row in rows]
    )


def test_tier_lower_bounds_are_inclusive(spark):
    scores_df = scoring.scorecard(
        make_flags(
            spark, *[(str(points), "R", points) for points in (19, 20, 39, 40, 59, 60)]
        )
    )
    tiers = [row.tier for row in scores_df.orderBy("risk_score").collect()]
    assert tiers == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"]


def test_explicit_rule_ids_give_same_scorecard_without_sort(spark):
    rule_ids = [f"R-{i}" for i in range(63)]
    flag_rows = (
        [("all", rule_id, 1) for rule_id in rule_ids]
        + [("twice", "R-9", 5)] * 2
        + [("none", None, None), (None, "R-0", 2)]
    )
    scores_df = scoring.scorecard(make_flags(spark, *flag_rows), rule_ids)
    assert_same_rows(scores_df, scoring.scorecard(make_flags(spark, *flag_rows)))
    assert not re.search("ObjectHashAggregate|SortAggregate", executed_plan(scores_df))


def test_scorecard_rejects_unknown_or_too_many_rule_ids(spark):
    flags_df = make_flags(spark, ("case", "R-999", 5))
    with pytest.raises(SparkRuntimeException, match="unknown rule_id: R-999"):
        scoring.scorecard(flags_df, DEFAULT_SETTINGS).collect()
    with pytest.raises(ValueError, match="at most 63"):
        scoring.scorecard(flags_df, [f"R-{i}" for i in range(64)])


def test_corroboration_bonus_requires_three_rule_families(spark):
    three_family_flags = [
        ("spread", "R-120", 25),
        ("spread", "R-200", 22),
        ("spread", "B-003", 0),
    ]
    two_family_flags = [
        ("narrow", rule_id, 10) for rule_id in ("R-100", "R-120", "R-120", "R-200")
    ]
    scores_df = scoring.corroborate(
        scoring.scorecard(make_flags(spark, *three_family_flags, *two_family_flags))
    ).drop("rules")
    expected = [
        ("spread", 47, 3, 3, Decimal("61.1"), "HIGH", "CRITICAL"),
        ("narrow", 40, 4, 2, 40, "HIGH", "HIGH"),
    ]
    assert_same_rows(scores_df, expected)


def test_medium_tier_sample_is_ten_percent_and_stable_across_input_sizes(spark):
    def sample_case_ids(num_cases):
        flags_df = spark.range(num_cases).selectExpr(
            "string(id) AS case_id", "'R' AS rule_id", "20 + id % 2 * 20 AS points"
        )
        return set(
            map(
                int,
                sorted_column_values(
                    scoring.sample_medium_tier(scoring.scorecard(flags_df))
                ),
            )
        )

    sampled_ids = sample_case_ids(20_000)
    assert abs(len(sampled_ids) - 1000) <= 1.2 * math.sqrt(10_000)
    assert all(case_id % 2 == 0 for case_id in sampled_ids)
    assert sample_case_ids(5_000) == {
        case_id for case_id in sampled_ids if case_id < 5_000
    }


def test_append_flags_preserves_duplicates_numeric_evidence_and_existing_flags(
    spark, store
):
    cases_df = cases(
        spark,
        FPL_GAP | {"case_id": None},
        FPL_GAP | {"case_id": None},
        FPL_GAP | {"is_latest": False},
        STATE_MISMATCH,
    )
    risk_cycle.append_flags(store, cases_df, geography.state_mismatch(), "R-300", 10)
    appended_flags = risk_cycle.append_flags(
        store, cases_df, income.fpl_gap(), "R-120", 25
    ).collect()
    assert [json.loads(flag.evidence) for flag in appended_flags] == [
        {"fpl_reported": 100.25, "fpl_validated": 160}
    ] * 2
    assert appended_flags[0].scored_at == appended_flags[1].scored_at is not None
    assert store.read("case_flags").schema == FLAGS
    assert sorted_column_values(store.read("case_flags"), "points") == [10, 25, 25]


def test_cycle_overwrites_previous_results_and_applies_settings(spark, store):
    empty_zips_df = create_local_df(spark, [], ZIP_STATES)
    cases_df = cases(
        spark, FPL_GAP | STATE_MISMATCH | EARLY_DETERMINATION, STATE_MISMATCH, {}
    )
    scores_df = risk_cycle.run_risk_cycle(
        store, cases_df, empty_zips_df, DEFAULT_SETTINGS
    )
    assert_same_rows(
        scores_df["case_id", "adjusted_score"], [("C0", Decimal("97.5")), ("C1", 10)]
    )
    evidence_by_rule = {
        row.rule_id: json.loads(row.evidence)
        for row in store.read("audit_queue").collect()
    }
    assert evidence_by_rule.keys() == {"R-120", "R-300", "R-401"}
    assert evidence_by_rule["R-300"] == {
        "detector": "state_mismatch",
        "prescriber_state": "AA",
        "state": "BB",
    }

    stricter_settings = {"R-120": RuleSetting(25, Decimal(60)), "R-300": RuleSetting(1)}
    risk_cycle.run_risk_cycle(store, cases_df, empty_zips_df, stricter_settings)
    expected = [("C0", "R-300", 1), ("C0", "R-401", 0), ("C1", "R-300", 1)]
    assert_same_rows(store.read("case_flags")["case_id", "rule_id", "points"], expected)
    assert store.read("audit_queue").isEmpty()


def test_history_appends_are_idempotent_and_next_cycle_uses_calibrated_weights(
    spark, store
):
    empty_zips_df = create_local_df(spark, [], ZIP_STATES)
    cases_df = cases(spark, FPL_GAP, STATE_MISMATCH)
    config_df = create_local_df(
        spark, [("R-120", "v1", 25, None), ("R-300", "v1", 10, None)], RULE_CONFIG
    )
    outcomes_df = create_local_df(
        spark, [("C0", True, None), ("C1", False, None)], OUTCOMES
    )
    tuning.set_limits(store, "v1", {"income_ratio": "2"})
    for _ in range(2):
        risk_cycle.run_risk_cycle(
            store, cases_df, empty_zips_df, read_settings(config_df), cycle="week 1"
        )
        history_df = risk_cycle.initialize_flag_history(
            store, make_flags(spark, ("old", "R-120", 25))
        )
    assert store.latest_version() == 3

    tuning.calibrate_weights(store, history_df, outcomes_df, config_df, "v2")
    scores_df = risk_cycle.run_risk_cycle(
        store, cases_df, empty_zips_df, read_settings(store.read("rule_config"), "v2")
    )
    assert_same_rows(scores_df["case_id", "risk_score"], [("C0", 50), ("C1", 0)])
    expected_history = [("old", 25), ("C0", 25), ("C1", 10), ("C0", 50), ("C1", 0)]
    assert_same_rows(store.read("flag_history")["case_id", "points"], expected_history)
    assert tuning.read_limits(store.snapshot(), "v2") == DetectorLimits(
        income_ratio=Decimal(2)
    )
    assert set(store.unused_folders()).isdisjoint(
        store.snapshot().folders("flag_history")
    )


def test_cycle_reuses_findings_with_new_points_and_timestamp_unless_threshold_changed(
    spark, store
):
    duplicate_case = FPL_GAP | EARLY_DETERMINATION | {"case_id": "twice"}
    null_id_case = FPL_GAP | {"case_id": None}
    empty_zips_df = create_local_df(spark, [], ZIP_STATES)
    cases_df = cases(
        spark, STATE_MISMATCH, duplicate_case, duplicate_case, null_id_case, {}
    )
    risk_cycle.run_risk_cycle(
        store, cases_df, empty_zips_df, DEFAULT_SETTINGS, cycle="first"
    )
    first_flags_df = store.read("case_flags")
    prior_findings = risk_cycle.read_cycle_findings(store, "first", DEFAULT_SETTINGS)

    risk_cycle.run_risk_cycle(
        store,
        cases_df,
        empty_zips_df,
        {"R-120": RuleSetting(1), "R-300": RuleSetting(70)},
        known=prior_findings,
    )
    second_flags_df = store.read("case_flags")
    expected = [("C0", "R-300", 70), ("twice", "R-120", 1), ("twice", "R-401", 0)]
    assert_same_rows(second_flags_df["case_id", "rule_id", "points"], expected)
    assert_same_rows(
        second_flags_df["case_id", "evidence"], first_flags_df["case_id", "evidence"]
    )
    (scored_at,) = set(sorted_column_values(second_flags_df, "scored_at"))
    assert scored_at > first_flags_df.first().scored_at
    assert sorted_column_values(store.read("audit_queue")) == ["C0"]
    assert_same_rows(store.read("flag_history"), first_flags_df.union(second_flags_df))

    risk_cycle.run_risk_cycle(
        store,
        cases_df,
        empty_zips_df,
        {"R-120": RuleSetting(25, Decimal(60))},
        known=prior_findings,
    )
    assert sorted_column_values(store.read("case_flags"), "rule_id") == [
        "R-300",
        "R-401",
    ]
    assert not prior_findings.hold_under(
        DEFAULT_SETTINGS, DetectorLimits(income_ratio=Decimal(2))
    )
    with pytest.raises(KeyError):
        risk_cycle.read_cycle_findings(store, "never run", DEFAULT_SETTINGS)


def test_trial_applies_stored_limits_without_modifying_live_tables(spark, store):
    empty_zips_df = create_local_df(spark, [], ZIP_STATES)
    cases_df = cases(
        spark, {"addr1": "jail"} | EARLY_DETERMINATION, {"addr1": "Lockup"}
    )
    risk_cycle.run_risk_cycle(store, cases_df, empty_zips_df, DEFAULT_SETTINGS)
    live_tables = store.snapshot().tables
    tuning.set_limits(store, "trial", {"facility_keywords": '["lockup"]'})
    changes_df = risk_cycle.run_trial(
        store,
        cases_df,
        empty_zips_df,
        {},
        tuning.read_limits(store.snapshot(), "trial"),
    )
    expected = [
        ("C0", 40, "HIGH", 0, "LOW", [], ["B-003"]),
        ("C1", None, None, 0, "LOW", ["B-003"], []),
    ]
    assert_same_rows(changes_df, expected)
    assert live_tables.items() <= store.snapshot().tables.items()


def collect_known_rows(findings):
    return [
        row
        for findings_df in findings.by_rule_set.values()
        for row in findings_df.collect()
    ]


def test_multi_config_detection_matches_individual_runs(spark, store, tables):
    extract_df, zip_states_df = read_tables(spark, tables, "case_extract", "zip_states")
    looser_thresholds = {
        "B-001": "2.5",
        "R-110": "2",
        "R-120": "10",
        "R-200": "3",
        "R-300": "2",
    }
    stricter_thresholds = {
        "B-002": "8",
        "R-100": "0.5",
        "R-121": "250",
        "R-210": "7",
        "R-310": "10",
        "R-402": "0",
    }
    mixed_settings = {
        rule_id: RuleSetting(1, Decimal(threshold))
        for rule_id, threshold in (looser_thresholds | stricter_thresholds).items()
    }
    limits = DetectorLimits(
        shared_email_patients=Decimal(2),
        shared_phone_surnames=Decimal(3),
        facility_keywords=[],
    )
    configs = [(DEFAULT_SETTINGS, DetectorLimits()), (mixed_settings, limits)]
    rows_per_config = [
        collect_known_rows(findings)
        for findings in detect_for_configs(
            active_cases(extract_df), zip_states_df, *configs
        )
    ]
    assert to_multiset(rows_per_config[0]) - to_multiset(
        rows_per_config[1]
    ) and to_multiset(rows_per_config[1]) - to_multiset(rows_per_config[0])
    for config, actual_rows in zip(configs, rows_per_config, strict=True):
        single_config_df = risk_cycle.refresh_flags(
            store, extract_df, zip_states_df, *config
        )
        assert_same_rows(
            actual_rows, single_config_df["case_id", "rule_id", "evidence"]
        )


def test_multi_config_detection_returns_no_findings_for_empty_extract(spark):
    configs = [
        (DEFAULT_SETTINGS, DetectorLimits()),
        ({"R-200": RuleSetting(1, Decimal(0))}, DetectorLimits()),
    ]
    findings_per_config = detect_for_configs(
        cases(spark), create_local_df(spark, [], ZIP_STATES), *configs
    )
    assert [collect_known_rows(findings) for findings in findings_per_config] == [
        [],
        [],
    ]


@pytest.mark.parametrize(
    "values",
    [{"ratio": "2"}, {"income_ratio": "high"}, {"facility_keywords": '"jail"'}],
)
def test_set_limits_rejects_invalid_names_and_values(store, values):
    with pytest.raises(ValueError):
        tuning.set_limits(store, "v1", values)


def test_audit_queue_includes_matched_patient_for_duplicate_identity(spark, store):
    shared_dob = {"dob": date(1980, 1, 1)}
    cases_df = cases(
        spark,
        shared_dob | EARLY_DETERMINATION | {"lname": "Smith"},
        shared_dob | {"lname": "Smyth"},
        shared_dob | {"lname": " smith"},
    )
    matches_df = risk_cycle.append_identity_flags(store, cases_df)
    closest_matches = [("C0", "P2", 0, 2), ("C1", "P0", 1, 2), ("C2", "P0", 0, 2)]
    assert_same_rows(
        matches_df["case_id", "matched_patient_id", "lname_dist", "matched_patients"],
        closest_matches,
    )
    standalone_evidence = sorted_column_values(
        store.read("case_flags").filter("case_id = 'C0'"), "evidence"
    )

    risk_cycle.run_risk_cycle(
        store, cases_df, create_local_df(spark, [], ZIP_STATES), DEFAULT_SETTINGS
    )
    assert (
        sorted_column_values(
            store.read("audit_queue").filter("rule_id = 'R-100'"), "evidence"
        )
        == standalone_evidence
    )
    expected_fields = {
        "matched_patient_id": "P2",
        "matched_case_id": "C2",
        "matched_lname": "SMITH",
    }
    assert expected_fields.items() <= json.loads(standalone_evidence[0]).items()


def test_calibration_scales_exactly_and_keeps_earlier_configs(spark, store):
    past_flags_df = make_flags(
        spark,
        ("1", "A", 0),
        ("1", "A", 0),
        ("2", "A", 0),
        ("1", "B", 0),
        ("3", "B", 0),
        ("open", "C", 0),
    )
    outcome_rows = [
        ("1", False),
        ("1", True),
        ("2", True),
        ("3", False),
        ("open", None),
    ]
    outcomes_df = create_local_df(
        spark, [(*row, None) for row in outcome_rows], OUTCOMES
    )
    settings = [
        ("A", "v1", 30, Decimal(7)),
        ("B", "v1", 10, None),
        ("C", "v1", 5, None),
        ("D", "v1", None, None),
    ]
    config_df = create_local_df(spark, settings, RULE_CONFIG)
    for config_name in ("first", "second", "second"):
        weights_df = tuning.calibrate_weights(
            store, past_flags_df, outcomes_df, config_df, config_name
        )
    expected = [
        ("A", 2, 2, 1.0, 30, 40),
        ("B", 2, 1, 0.5, 10, 7),
        ("C", 0, 0, None, 5, 5),
        ("D", 0, 0, None, 0, 0),
    ]
    assert_same_rows(weights_df, expected)
    stored_config_df = store.read("rule_config")
    assert (
        sorted_column_values(stored_config_df, "config_name")
        == ["first"] * 4 + ["second"] * 4 + ["v1"] * 4
    )
    assert read_settings(stored_config_df, "second")["A"] == RuleSetting(40, Decimal(7))
    with pytest.raises(ValueError):
        tuning.calibrate_weights(store, past_flags_df, outcomes_df, config_df, "v1")


def test_reweighting_rounds_half_away_from_zero(spark):
    backtest_sql = "VALUES ('A', 4, 1), ('B', 4, 1), ('C', 4, 4) AS t(rule_id, labelled_cases, confirmed_cases)"
    weights_df = calibration.reweight_rules(
        {"A": RuleSetting(5), "B": RuleSetting(-5)}, spark.sql(f"FROM {backtest_sql}")
    )
    assert sorted_column_values(weights_df, "new_points") == [-3, 3]


def test_rule_is_decisive_when_removing_it_drops_case_from_queue(spark):
    past_flags_df = make_flags(
        spark,
        ("a", "top", 40),
        ("a", "minor", 10),
        *[("b", "minor", 20)] * 2,
        ("c", "minor", 10),
    )
    outcomes_df = make_df(
        spark,
        OUTCOMES,
        [{"case_id": "a", "confirmed": True}, {"case_id": "b", "confirmed": False}],
    )
    assert_same_rows(
        calibration.rule_contribution(past_flags_df, outcomes_df),
        [("top", 1, 1, 1, 0), ("minor", 2, 1, 0, 1)],
    )
