"""Risk flags, scores and review queues, and their calibration against investigation outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from casemart.operators import calibration, flags, models, scoring
from casemart.operators.detectors.base import active_cases
from casemart.operators.detectors.income import fpl_gap
from casemart.operators.rules import (
    ACTIVE_CONFIG,
    DEFAULT_POINTS,
    DEFAULT_SETTINGS,
    DetectorLimits,
    Settings,
    read_configs,
    read_settings,
)
from casemart.plans import risk_cycle, tuning
from casemart.session import run_concurrently
from casemart.sources.scratch import scratch_folder
from casemart.sources.store import TableStore
from casemart.sources.tables import read_table, read_tables

# Train/test split: cases decided on or after this date form the test set.
TEST_FROM = date(2026, 7, 1)

# Name of the trial config and its detector limit overrides.
TRIAL_CONFIG = "trial"
TRIAL_LIMITS = {
    "net_worth_fpl_cutoff": "500",
    "income_ratio": "1.5",
    "shared_email_patients": "4",
    "shared_phone_surnames": "3",
    "facility_keywords": '["JAIL", "PRISON", "CORRECTIONAL CENTER"]',
}


def refresh_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every detector with its configured points and threshold, and return the new flag table."""
    return risk_cycle.refresh_flags(
        TableStore.temporary(spark), *_read_cycle_inputs(spark, data_dir)
    )


def score_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk cycle and return the corroborated scores, also registered as the temp view ``case_scores``."""
    scores_df = risk_cycle.run_risk_cycle(
        TableStore.temporary(spark), *_read_cycle_inputs(spark, data_dir)
    )
    scores_df.createOrReplaceTempView("case_scores")
    return scores_df


def recalibration_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a risk cycle, recalibrate rule points on the updated flag history, and rerun with the new points.

    Returns each flagged case's score and tier in both cycles, and its flag count in the history.
    """
    store, (cases_df, zip_states_df, settings) = TableStore.temporary(
        spark
    ), _read_cycle_inputs(spark, data_dir)
    past_flags_df, outcomes_df, config_df = read_tables(
        spark, data_dir, "past_flags", "outcomes", "rule_config"
    )
    risk_cycle.initialize_flag_history(store, past_flags_df)
    old_df = risk_cycle.run_risk_cycle(
        store, cases_df, zip_states_df, settings, cycle="first"
    )
    tuning.calibrate_weights(
        store, store.read("flag_history"), outcomes_df, config_df, "calibrated"
    )
    new_settings = read_settings(store.read("rule_config"), "calibrated")
    findings = risk_cycle.read_cycle_findings(store, "first", settings)
    new_df = risk_cycle.run_risk_cycle(
        store, cases_df, zip_states_df, new_settings, cycle="second", known=findings
    )
    flag_counts_df = (
        store.read("flag_history")
        .groupBy("case_id")
        .count()
        .toDF("case_id", "history_flags")
    )
    return (
        old_df.selectExpr(
            "case_id", "adjusted_score AS old_score", "adjusted_tier AS old_tier"
        )
        .join(
            new_df.selectExpr(
                "case_id", "adjusted_score AS new_score", "adjusted_tier AS new_tier"
            ),
            "case_id",
        )
        .join(flag_counts_df, "case_id")
    )


def trial_risk_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the risk cycle with the live and trial settings, and compare each case's rules, score and tier."""
    store, (cases_df, zip_states_df, live_settings) = TableStore.temporary(
        spark
    ), _read_cycle_inputs(spark, data_dir)
    tuning.set_limits(store, TRIAL_CONFIG, TRIAL_LIMITS)
    trial_config = _load_settings(spark, data_dir, TRIAL_CONFIG), tuning.read_limits(
        store.snapshot(), TRIAL_CONFIG
    )
    live_findings, trial_findings = flags.detect_for_configs(
        active_cases(cases_df),
        zip_states_df,
        (live_settings, DetectorLimits()),
        trial_config,
    )
    risk_cycle.run_risk_cycle(
        store, cases_df, zip_states_df, live_settings, known=live_findings
    )
    return risk_cycle.run_trial(
        store, cases_df, zip_states_df, *trial_config, known=trial_findings
    )


def identity_match_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cases with a fuzzy identity match, and return each one's closest match and matched patient count."""
    return risk_cycle.append_identity_flags(
        TableStore.temporary(spark), read_table(spark, data_dir, "case_extract")
    )


def emit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the FPL gap detector's hits to a flag table and return them."""
    cases_df = read_table(spark, data_dir, "case_extract")
    return risk_cycle.append_flags(
        TableStore.temporary(spark),
        cases_df,
        fpl_gap(),
        "R-120",
        DEFAULT_POINTS["R-120"],
    )


def hits_to_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases linked to each flagged address, prescriber, office contact and ship-to address."""
    return flags.hits_to_cases(_active(spark, data_dir), DEFAULT_SETTINGS)


def apply_rule_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cases flagged by the tunable row-level rules under each stored config."""
    return flags.compare_configs(
        _active(spark, data_dir),
        read_configs(read_table(spark, data_dir, "rule_config")),
    )


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past flags into a risk score and tier per case, also registered as the temp view ``scorecard``."""
    scores_df = _score_past_flags(spark, data_dir)
    scores_df.createOrReplaceTempView("scorecard")
    return scores_df


def corroborated_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard with tiers assigned after applying the bonus for three or more rule families."""
    scores_df = scoring.corroborate(_score_past_flags(spark, data_dir))
    return scores_df.selectExpr(
        "case_id", "risk_score", "families", "adjusted_score", "adjusted_tier AS tier"
    )


def audit_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add CRITICAL and HIGH cases to the audit queue with their evidence, and return the queued cases."""
    queued_df = risk_cycle.route_to_audit(
        TableStore.temporary(spark), read_table(spark, data_dir, "past_flags")
    )
    return queued_df.select("case_id", "risk_score", "tier", "rules")


def medium_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the MEDIUM tier for review."""
    return scoring.sample_medium_tier(_score_past_flags(spark, data_dir)).select(
        "case_id", "risk_score"
    )


def false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of reviewed cases with no confirmed fraud, per tier."""
    return calibration.false_positive_rate(
        _score_past_flags(spark, data_dir), read_table(spark, data_dir, "outcomes")
    )


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confirmed-fraud rate among the cases flagged by each rule."""
    return calibration.rule_precision(*_read_past_flags_and_outcomes(spark, data_dir))


def rule_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rule, count the cases that would leave the audit queue without it, and their outcomes."""
    return calibration.rule_contribution(
        *_read_past_flags_and_outcomes(spark, data_dir)
    )


def evidence_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the income rule's precision at several candidate FPL gap thresholds."""
    return calibration.evidence_threshold_backtest(
        *_read_past_flags_and_outcomes(spark, data_dir)
    )


def calibrate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a new config with points reweighted by rule precision, and return the old and new points."""
    config_df = read_table(spark, data_dir, "rule_config")
    return tuning.calibrate_weights(
        TableStore.temporary(spark),
        *_read_past_flags_and_outcomes(spark, data_dir),
        config_df,
    )


def tier_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by their tier before and after recalibrating the rule points."""
    flags_and_outcomes = _read_past_flags_and_outcomes(spark, data_dir)
    weights = calibration.reweight_rules(
        _load_settings(spark, data_dir), calibration.rule_precision(*flags_and_outcomes)
    )
    return calibration.tier_shift(*flags_and_outcomes, weights)


def flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled case-by-rule feature matrix for closed cases."""
    return calibration.flag_features(
        *_read_past_flags_and_outcomes(spark, data_dir),
        read_table(spark, data_dir, "case_extract"),
    )


def risk_model_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a logistic regression model, and return its score for every flagged case."""
    return tuning.train_risk_model(
        TableStore.temporary(spark),
        *_read_past_flags_and_outcomes(spark, data_dir),
        "logistic",
        TEST_FROM,
    )


def risk_model_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a gradient-boosted tree model, and return its score for every flagged case."""
    return tuning.train_risk_model(
        TableStore.temporary(spark),
        *_read_past_flags_and_outcomes(spark, data_dir),
        "boosted",
        TEST_FROM,
    )


def model_score_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud probability of every active case using a model fitted on closed cases."""
    training_df = models.labelled_cases(*_read_past_flags_and_outcomes(spark, data_dir))
    current_flags_df, model = run_concurrently(
        spark,
        lambda: refresh_flags(spark, data_dir),
        lambda: models.fit_risk_model(
            training_df, "logistic", scratch_folder(spark, "model")
        ),
    )
    return models.score_cases(_active(spark, data_dir), current_flags_df, model)


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_cases(read_table(spark, data_dir, "case_extract"))


def _load_settings(
    spark: SparkSession, data_dir: str, name: str = ACTIVE_CONFIG
) -> Settings:
    return read_settings(read_table(spark, data_dir, "rule_config"), name)


def _read_cycle_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Settings]:
    return *read_tables(spark, data_dir, "case_extract", "zip_states"), _load_settings(
        spark, data_dir
    )


def _read_past_flags_and_outcomes(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "past_flags", "outcomes")


def _score_past_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scorecard(read_table(spark, data_dir, "past_flags"))
