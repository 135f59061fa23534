"""Compare the corpus queries that can be expressed in SQL with their SQL equivalents on the sample data."""

import pytest

from casemart.llm import queries, queries_sql
from tests.support import assert_matches_sql

pytestmark = pytest.mark.usefixtures("either_join")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.warc_round_trip, queries_sql.ARCHIVED_PAGES, id="archive"),
        pytest.param(
            queries.embedding_groups, queries_sql.EMBEDDING_GROUPS, id="embeddings"
        ),
        pytest.param(
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION,
            id="contamination",
        ),
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0


def test_url_rules_match_reference_sql(spark, data_dir):
    columns = "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    verdicts_df = queries.url_verdicts(spark, data_dir).selectExpr(*columns)
    assert assert_matches_sql(verdicts_df, queries_sql.RULED_URLS, data_dir) > 0
