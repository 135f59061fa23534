"""Calibrate rule weights and train risk models from investigation outcomes.

Tables: ``rule_config`` and ``detector_limits`` (all stored configs), ``model_scores_<kind>`` (closed cases) and
``predictions_<kind>`` (active cases). Models are saved under ``models/``.
"""

import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.operators import models
from casemart.operators.bounded import create_local_df
from casemart.operators.calibration import reweight_rules, rule_precision
from casemart.operators.detectors.base import active_cases
from casemart.operators.rules import ACTIVE_CONFIG, DetectorLimits, read_settings
from casemart.schemas import RULE_CONFIG, TEXT, schema
from casemart.sources.scratch import materialize
from casemart.sources.store import Transaction, Snapshot, TableStore

DETECTOR_LIMITS = schema(config_name=TEXT, setting=TEXT, value=TEXT)


def calibrate_weights(
    store: TableStore,
    flags_df: DataFrame,
    outcomes_df: DataFrame,
    config_df: DataFrame,
    new_name: str = "calibrated",
    base_name: str = ACTIVE_CONFIG,
) -> DataFrame:
    """Save a config ``new_name`` with the limits of ``base_name`` and points reweighted by rule precision.

    Other configs, whether in ``config_df`` or already stored, are preserved. Returns the backtest results per rule.
    """
    if new_name == base_name:
        raise ValueError("the new config needs a name of its own")
    weights_df = reweight_rules(
        read_settings(config_df, base_name), rule_precision(flags_df, outcomes_df)
    )
    name_col = F.col("config_name")
    calibrated_df = (
        config_df.filter(name_col == base_name)
        .join(weights_df, "rule_id")
        .select("rule_id", F.lit(new_name), "new_points", "threshold")
    )
    with store.change() as txn:
        txn.replace(
            "rule_config",
            read_merged_configs(txn, config_df)
            .filter(name_col != new_name)
            .union(calibrated_df),
        )
        _write_limits(txn, new_name, _read_stored_limits(txn, base_name))
    return weights_df


def set_limits(store: TableStore, config_name: str, limits: Mapping[str, str]) -> None:
    """Upsert a config's ``DetectorLimits`` settings, given as JSON strings. Other settings are unchanged."""
    DetectorLimits.from_text(limits)
    with store.change() as txn:
        _write_limits(
            txn, config_name, {**_read_stored_limits(txn, config_name), **limits}
        )


def read_limits(snapshot: Snapshot, config_name: str) -> DetectorLimits:
    """Return a config's stored limits, using the defaults for any that are unset."""
    return DetectorLimits.from_text(_read_stored_limits(snapshot, config_name))


def read_merged_configs(snapshot: Snapshot, config_df: DataFrame) -> DataFrame:
    """Merge ``config_df`` with the stored configs. ``config_df`` takes precedence when a name is in both."""
    stored_df = snapshot.read("rule_config", RULE_CONFIG).join(
        config_df, "config_name", "left_anti"
    )
    return config_df.select(*RULE_CONFIG.names).unionByName(stored_df)


def train_risk_model(
    store: TableStore,
    flags_df: DataFrame,
    outcomes_df: DataFrame,
    kind: str,
    test_start_date: date | None,
) -> DataFrame:
    """Fit and save a model, then store and return its score for every flagged case.

    The ``model_<kind>`` entry in the store's ``notes`` records the model directory and the ROC AUC on cases decided
    on or after ``test_start_date``. Unless the training data contains both classes, the previous model stays in use.
    """
    labelled_df = materialize(
        models.labelled_cases(flags_df, outcomes_df, test_start_date)
    )
    model_dir = f"models/{kind}-{uuid.uuid4().hex[:12]}"
    model = models.fit_risk_model(labelled_df, kind, store.folder.path(model_dir))
    with store.change() as txn:
        scores_df = txn.replace(
            f"model_scores_{kind}",
            models.with_probability(labelled_df, model).drop("rules"),
        )
        if model is not None:
            test_auc = models.area_under_roc(scores_df.filter("split = 'test'"))
            txn.notes[f"model_{kind}"] = {"folder": model_dir, "test_auc": test_auc}
    return scores_df


def load_risk_model(store: TableStore, kind: str) -> PipelineModel | None:
    """Load the latest saved model of the given kind, or return None if there is none."""
    metadata = store.snapshot().notes.get(f"model_{kind}")
    return (
        PipelineModel.load(store.folder.path(metadata["folder"])) if metadata else None
    )


def predict_risk(store: TableStore, cases_df: DataFrame, kind: str) -> DataFrame:
    """Store and return each active case's fraud probability, predicted from the stored flags by the saved model."""
    model = load_risk_model(store, kind)
    if model is None:
        raise ValueError(f"no {kind} model has been trained in {store.folder.root}")
    with store.change() as txn:
        scores_df = models.score_cases(
            active_cases(cases_df), txn.read("case_flags"), model
        )
        return txn.replace(f"predictions_{kind}", scores_df)


def _read_stored_limits(snapshot: Snapshot, config_name: str) -> dict[str, str]:
    return dict(
        snapshot.read("detector_limits", DETECTOR_LIMITS, [(config_name,)])
        .drop("config_name")
        .collect()
    )


def _write_limits(
    txn: Transaction, config_name: str, limits: Mapping[str, str]
) -> None:
    txn.drop_parts("detector_limits", [(config_name,)])
    if limits:
        limits_df = create_local_df(
            txn.spark,
            [(config_name, *limit) for limit in limits.items()],
            DETECTOR_LIMITS,
        )
        txn.replace_part("detector_limits", limits_df.coalesce(1), (config_name,))
