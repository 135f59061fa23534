"""Check that every built-in query returns one row per input row, on empty tables and with nulls and duplicates."""

import pytest

from casemart.llm.cli import QUERIES, main
from tests.llm.support import table

TABLES = {
    "documents": ("doc_id long, text string, lang string", (2, "some words", "en")),
    "pages": (
        "page_id long, url string, html string",
        (2, "http://a.test/", "<p>some words</p>"),
    ),
    "embeddings": ("vec_id long, embedding array<float>, label int", (2, [1.0], 0)),
    "labels": ("doc_id long, quality int, toxic int", (2, 1, 0)),
    "benchmark": ("item_id long, text string, source string", (2, "words", "x")),
}
CONFLICTING_COLUMNS = "count docs found held_out host ids items node payload point rank row score shard size spans target vector"


@pytest.fixture(scope="module", params=[0, 6])
def folder_and_rows(request, spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, (schema, (key, first, second)) in TABLES.items():
        rows = [(key, first, second)] * 2 + [
            (None, first, second),
            (3, None, second),
            (4, first, None),
            (None,) * 3,
        ]
        extra_columns = [f"'' AS {column}" for column in CONFLICTING_COLUMNS.split()]
        table(spark, schema, rows[: request.param]).selectExpr(
            "*", *extra_columns
        ).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir), request.param


@pytest.mark.parametrize("name", QUERIES)
def test_one_result_row_per_input_row(spark, folder_and_rows, tmp_path, name):
    corpus_dir, row_count = folder_and_rows
    main([name, "--data", corpus_dir, "--save", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == row_count
