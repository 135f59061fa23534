import pytest

import corpus_pipeline
from casemart.llm.bpe import decode
from casemart.llm.queries import load_word_vocabulary
from casemart.sources.scratch import materialize_as_table
from tests.llm.support import index_by_id, random_text, table
from tests.support import sorted_column_values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text(99, 15)


@pytest.fixture
def folder(spark, tmp_path):
    table(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (2, None)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.usefixtures("either_join")
def test_each_stage_processes_previous_stage_output(spark, folder):
    long_text = random_text(1, 20_000)
    # The email address is synthetic.
    texts = [
        None,
        "",
        "12 34",
        long_text,
        long_text + " waa",
        f"{random_text(2, 40)} {BENCHMARK_ITEM}",
        f"{random_text(3, 40)} a@b.test",
        random_text(4, 40),
    ]
    rows = [
        (n, text, "en" if n % 2 else None, None, None) for n, text in enumerate(texts)
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, rows + rows[-1:]).selectExpr(
        "*", "1 AS row", "2 AS spans", "3 AS component_id"
    )
    input_dtypes = docs_df.dtypes
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_table(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        doc_ids_per_stage.append(sorted_column_values(docs_df, "doc_id"))
    assert doc_ids_per_stage == [[3, 4, 5, 6, 7, 7], [3, 5, 6, 7], [3, 6, 7], [3, 6, 7]]

    decoded_by_id = index_by_id(
        decode(corpus_pipeline.tokenize(spark, docs_df, folder), load_word_vocabulary())
    )
    assert sorted(decoded_by_id) == [3, 6, 7] and decoded_by_id[6].decoded.endswith(
        "[</w> email</w> ]</w>"
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_resumed_run_skips_completed_stages(spark, folder, store, monkeypatch):
    table(
        spark, DOCUMENTS_SCHEMA, [(n, "word", "en", None, 4) for n in range(4)]
    ).write.parquet(f"{folder}/documents.parquet")
    stage_inputs = []

    def drop_min_doc_id(spark, docs_df, data_dir):
        stage_inputs.append(sorted_column_values(docs_df, "doc_id"))
        if len(stage_inputs) == 2:
            raise InterruptedError
        return docs_df.filter(f"doc_id > {stage_inputs[-1][0]}")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_min_doc_id), ("second", drop_min_doc_id)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_stages(store, folder)
    for _ in range(2):
        assert sorted_column_values(
            corpus_pipeline.run_stages(store, folder), "doc_id"
        ) == [2, 3]
    assert stage_inputs == [[0, 1, 2, 3], [1, 2, 3], [1, 2, 3]]


def test_rejects_checkpoints_from_different_corpus(
    spark, folder, store, data_dir, monkeypatch
):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs_df, data_dir: docs_df)]
    )
    corpus_pipeline.run_stages(store, folder)
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_stages(store, data_dir)
