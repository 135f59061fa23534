import numpy as np
import pytest

from casemart.llm import queries
from casemart.llm.corpus import read_corpus_table
from casemart.llm.quality import (
    document_statistics,
    fit_quality_model,
    isotonic_fit,
    score_quality,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import sorted_column_values

LABELS_SCHEMA = "doc_id long, quality int"


def test_isotonic_fit_pools_adjacent_violators():
    knots, probabilities = isotonic_fit(
        [(0.9, 2, 2.0), (0.1, 4, 0.0), (0.4, 1, 1.0), (0.6, 3, 1.0)]
    )
    assert knots == pytest.approx([0.1, 0.55, 0.9])
    assert probabilities == pytest.approx([0, 0.5, 1])


def test_aggregated_normal_equations_match_direct_ridge_fit(spark):
    texts = [
        random_text(seed, 20 + seed) + " ###" * (seed % 2 * seed) for seed in range(60)
    ]
    stats_df = document_statistics(documents(spark, texts))
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(seed, 1 - seed % 2) for seed in range(60)] * 2
        + [(3, None), (None, 1), (99, 0)],
    )
    model = fit_quality_model(stats_df, labels_df, size=32, ridge=0.25)

    ((batch, design_matrix),) = model.features.blocks(
        stats_df.toArrow().combine_chunks().to_batches()[0]
    )
    targets = np.append(1 - batch["doc_id"].to_numpy() % 2, np.zeros(33))
    assert model.weights == pytest.approx(
        np.linalg.lstsq(np.vstack([design_matrix, 0.5 * np.eye(33)]), targets)[0],
        abs=1e-8,
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(4, 1), (5, 1)], 1.0), ([(0, 0)], 0.0)]
)
def test_edge_case_texts_get_constant_score_with_single_class_or_no_labels(
    spark, labels, score
):
    stats_df = document_statistics(documents(spark, EDGE_CASE_TEXTS))
    model = fit_quality_model(stats_df, table(spark, LABELS_SCHEMA, labels), size=16)
    assert sorted_column_values(score_quality(stats_df, model), "score") == [
        score
    ] * len(EDGE_CASE_TEXTS)
    assert (
        score_quality(document_statistics(documents(spark, [])), model).collect() == []
    )


def test_held_out_accuracy_and_calibration(spark, data_dir):
    scored_df = queries.quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    scores, predictions, labels = np.array(
        scored_df.filter("held_out").select("score", "predicted", "quality").collect()
    ).T
    assert (predictions == labels).mean() > max(0.92, labels.mean())
    assert np.mean((scores - labels) ** 2) < 0.6 * labels.var()
