"""Tests for the risk models on held-out outcomes, using manually assigned rule points as the baseline."""

import numpy as np
import pytest

from casemart.operators import models
from casemart.plans import tuning
from casemart.queries import risk, risk_sql
from casemart.schemas import FLAGS, OUTCOMES
from casemart.sources.tables import read_tables
from tests.support import assert_same_rows, sorted_column_values, make_df, run_sql


def pairwise_auc(scores, labels):
    scores = np.array(scores, float)
    labels = np.array(labels, bool)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize("kind", models.MODEL_KINDS)
def test_model_calibration_holdout_auc_and_save_load_round_trip(
    spark, store, data_dir, kind
):
    past_flags_df, outcomes_df = read_tables(spark, data_dir, "past_flags", "outcomes")
    scores_df = tuning.train_risk_model(
        store, past_flags_df, outcomes_df, kind, risk.TEST_FROM
    )
    scores_pdf = scores_df.toPandas()
    points_by_case = {
        row[0]: row[1]
        for row in run_sql(risk_sql.SCORECARD, data_dir)[1]
        if row[0] is not None
    }
    assert sorted(scores_pdf.case_id) == sorted(points_by_case)
    assert scores_pdf.probability.between(0, 1).all()
    assert (scores_pdf.label.isna() == (scores_pdf.split == "unlabelled")).all()

    train_pdf = scores_pdf[scores_pdf.split == "train"]
    test_pdf = scores_pdf[scores_pdf.split == "test"]
    assert train_pdf.probability.mean() == pytest.approx(
        train_pdf.label.mean(), abs=0.02
    )
    auc = pairwise_auc(test_pdf.probability, test_pdf.label)
    assert (
        auc >= pairwise_auc(test_pdf.case_id.map(points_by_case), test_pdf.label) - 0.05
    )
    assert store.snapshot().notes[f"model_{kind}"]["test_auc"] == pytest.approx(auc)

    rescored_df = models.with_probability(
        models.rules_by_case(past_flags_df), tuning.load_risk_model(store, kind)
    )
    assert_same_rows(
        rescored_df["case_id", "probability"], scores_df["case_id", "probability"]
    )


def test_training_is_skipped_with_single_label(spark, store):
    past_flags_df = make_df(
        spark,
        FLAGS,
        [
            {"case_id": case_id, "rule_id": "R"}
            for case_id in ("undated", "late", "open", None)
        ],
    )
    outcome_rows = [
        {"case_id": "undated", "confirmed": True},
        {"case_id": "late", "confirmed": False},
    ]
    outcomes_df = make_df(
        spark,
        OUTCOMES,
        [*outcome_rows, {"case_id": "late", "decided_on": risk.TEST_FROM}],
    )
    scores_df = tuning.train_risk_model(
        store, past_flags_df, outcomes_df, "logistic", risk.TEST_FROM
    )
    expected = [
        ("undated", True, "train", None),
        ("late", False, "test", None),
        ("open", None, "unlabelled", None),
    ]
    assert_same_rows(scores_df, expected)
    assert tuning.load_risk_model(store, "logistic") is None


@pytest.mark.parametrize("kind", models.MODEL_KINDS)
def test_model_predicts_base_rate_for_constant_features(spark, store, kind):
    past_flags_df = make_df(
        spark, FLAGS, [{"case_id": case_id, "rule_id": ""} for case_id in "abcd"]
    )
    outcomes_df = make_df(
        spark,
        OUTCOMES,
        [{"case_id": case_id, "confirmed": case_id == "a"} for case_id in "abcd"],
    )
    scores_df = tuning.train_risk_model(store, past_flags_df, outcomes_df, kind, None)
    assert (
        sorted_column_values(scores_df, "probability")
        == [pytest.approx(0.25, abs=0.01)] * 4
    )


def test_model_trained_on_closed_cases_ranks_active_cases(spark, data_dir):
    scores_by_case = {
        row.case_id: row for row in risk.model_score_extract(spark, data_dir).collect()
    }
    reference_sql = f"""
        SELECT case_id, ifnull(rules_fired, 0), ifnull(risk_score, 0), label
        FROM (SELECT DISTINCT case_id FROM case_extract WHERE is_latest IS NOT FALSE AND case_id IS NOT NULL)
        LEFT JOIN ({risk_sql.SCORE_EXTRACT}) USING (case_id)
        LEFT JOIN (SELECT case_id, max(confirmed) AS label FROM outcomes GROUP BY case_id) USING (case_id)"""
    rows = run_sql(reference_sql, data_dir)[1]
    assert {case_id: row.rules_fired for case_id, row in scores_by_case.items()} == {
        case_id: rules_fired for case_id, rules_fired, _, _ in rows
    }
    labelled_rows = [
        (scores_by_case[case_id].probability, points, label)
        for case_id, _, points, label in rows
        if label is not None
    ]
    probabilities, points, labels = zip(*labelled_rows, strict=True)
    assert pairwise_auc(probabilities, labels) >= pairwise_auc(points, labels) - 0.1
