from itertools import pairwise, product

import numpy as np
import pytest

from casemart.llm import queries
from casemart.llm.corpus import read_corpus_table
from casemart.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
    viterbi,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import sorted_column_values

WORDS = {
    "en": "the quick house was bright and nothing would change that thought".split(),
    "de": "der schnelle hund läuft über die straße und nichts ändert sich".split(),
    "ru": "это очень хороший дом и мы живём здесь давно".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(seed, 80, words))
        for lang, words in WORDS.items()
        for seed in range(3 + (lang == "en"))
    ]
    return fit_language_model(
        table(spark, "lang string, text string", [*rows, (None, "zzz"), ("en", None)])
    )


def predict_languages(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, texts)
        .select(identify_language("text", model))
        .collect()
    ]


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_finds_highest_scoring_path(penalty):
    lengths = np.array([4, 0, 6, 1, 6, 3])
    scores = np.random.default_rng(1).normal(size=(3, lengths.sum()))
    offsets = lengths.cumsum()[:-1]

    def score_path(emissions, path):
        return emissions[path, range(len(path))].sum() - penalty * sum(
            a != b for a, b in pairwise(path)
        )

    for emissions, path in zip(
        np.hsplit(scores, offsets),
        np.split(viterbi(scores, lengths, penalty), offsets),
        strict=True,
    ):
        best_score = max(
            score_path(emissions, np.array(candidate, int))
            for candidate in product(range(3), repeat=len(path))
        )
        assert score_path(emissions, path) == pytest.approx(best_score)


def test_segments_mixed_language_text_but_ignores_single_loanword(spark, model):
    segments = [
        (lang, random_text(9, n_words, WORDS[lang]))
        for lang, n_words in (("de", 8), ("en", 40), ("ru", 1), ("en", 9))
    ]
    text = "😀 " + ". ".join(segment for _, segment in segments)
    mixed_result, loanword_result = predict_languages(
        spark, model, [text, "the house was straße and nothing would change"]
    )
    assert [
        (span.lang, text[span.start : span.end]) for span in mixed_result.spans
    ] == segments
    assert mixed_result.lang == "en" and 0.7 < mixed_result.score < 0.95
    assert [span.lang for span in loanword_result.spans] == ["en"]


def test_handles_edge_case_texts(spark, model):
    results = predict_languages(spark, model, [*EDGE_CASE_TEXTS, "\u0301", "中文"])
    assert [tuple(result) for result in results[:4] + results[-2:-1]] == [
        ("und", 0.0, [])
    ] * 5
    assert all(
        result.lang in WORDS and 0 <= result.score <= 1 for result in results[4:-2]
    )
    assert results[-3].spans[0].end == len(EDGE_CASE_TEXTS[-1])
    assert (results[-1].lang, results[-1].score) == ("en", 0.0)
    assert predict_languages(spark, model, []) == []


def test_filter_drops_texts_in_unknown_languages(spark, model):
    docs_df = documents(spark, ["the house", None, "12 34", "中文", "der hund"])
    assert sorted_column_values(filter_by_language_score(docs_df, model), "doc_id") == [
        0,
        4,
    ]


def test_handles_model_fitted_without_language_labels(spark):
    empty_model = fit_language_model(
        table(spark, "lang string, text string", [(None, "the house")])
    )
    assert tuple(predict_languages(spark, empty_model, ["the house"])[0]) == (
        "und",
        0.0,
        [],
    )
    assert sorted_column_values(
        filter_by_language_score(
            documents(spark, ["the house", None, "1"]), empty_model
        ),
        "doc_id",
    ) == [0]


def test_held_out_accuracy(spark, data_dir):
    ground_truth_df = read_corpus_table(spark, data_dir, "documents")
    held_out_df = (
        queries.language_id(spark, data_dir)
        .join(ground_truth_df, "doc_id")
        .filter("held_out")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 250 and accuracy > 0.97
